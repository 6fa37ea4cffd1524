"""Licences stated in documents, recognised sentence by sentence.

Texts are normalised and searched for known licence sentences, which may be wrapped over
lines, commented out or cut by colons and semicolons, as notices in files are; the
identifiers found, in text order, are then matched against ordered rules, so that a
sentence that several licences share counts for the one whose other sentences stand
around it. Only DataFrame functions are used, and no rows are moved.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.tables import read_table

#: Names of licences by SPDX identifier, in lower case, without the word licence and without zeros at the end of a version.
NAMES = {
    "MIT": ["mit", "expat", "mit expat"],
    "Apache-2.0": ["apache 2", "apache", "apache software 2", "apache software"],
    "GPL-2.0": ["gpl 2", "gnu gpl 2", "gnu general public 2"],
    "GPL-3.0": ["gpl 3", "gnu gpl 3", "gnu general public 3"],
    "LGPL-2.1": ["lgpl 2 1", "gnu lgpl 2 1", "gnu lesser general public 2 1"],
    "LGPL-3.0": ["lgpl 3", "gnu lgpl 3", "gnu lesser general public 3"],
    "AGPL-3.0": ["agpl 3", "gnu agpl 3", "gnu affero general public 3"],
    "MPL-2.0": ["mpl 2", "mozilla public 2"],
    "EPL-2.0": ["epl 2", "eclipse public 2"],
    "BSL-1.0": ["bsl 1", "boost software 1"],
    "BSD-2-Clause": ["bsd 2 clause", "2 clause bsd", "simplified bsd"],
    "BSD-3-Clause": ["bsd 3 clause", "3 clause bsd", "new bsd", "modified bsd", "bsd style"],
    "0BSD": ["0bsd", "zero clause bsd"],
    "ISC": ["isc"],
    "Zlib": ["zlib"],
    "Unlicense": ["unlicense"],
    "CC0-1.0": ["cc0 1", "cc0"],
    "CC-BY-4.0": ["cc by 4", "creative commons attribution 4"],
    "CC-BY-SA-4.0": ["cc by sa 4", "creative commons attribution sharealike 4"],
    "CC-BY-NC-4.0": ["cc by nc 4", "creative commons attribution noncommercial 4"],
}
#: Licences that can be given with all of their later versions.
WITH_LATER = ["GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "AGPL-3.0"]

#: Sentences of licence texts and of the notices that licences ask for.
TEXT_SENTENCES = {
    "grant-copy": "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
                  "documentation files the software to deal in the software without restriction including without limitation "
                  "the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to "
                  "permit persons to whom the software is furnished to do so subject to the following conditions",
    "keep-notice": "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software",
    "grant-use": "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby "
                 "granted provided that the above copyright notice and this permission notice appear in all copies",
    "bsd-conditions": "redistribution and use in source and binary forms with or without modification are permitted provided "
                      "that the following conditions are met",
    "no-endorsement": "neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
                      "promote products derived from this software without specific prior written permission",
    "apache-comply": "you may not use this file except in compliance with the license",
    "gnu-2-later": "this program is free software you can redistribute it and or modify it under the terms of the gnu general "
                   "public license as published by the free software foundation either version 2 of the license or at your option any later version",
    "gnu-3-later": "this program is free software you can redistribute it and or modify it under the terms of the gnu general "
                   "public license as published by the free software foundation either version 3 of the license or at your option any later version",
    "all-rights": "all rights reserved",
}
#: Rules in the order in which they are tried: a licence and the sentences that show it.
TEXT_RULES = [
    ("MIT", ["grant-copy", "keep-notice"]),
    ("BSD-3-Clause", ["bsd-conditions", "no-endorsement"]),
    ("Apache-2.0", ["name:Apache-2.0", "apache-comply"]),
    ("MIT", ["grant-copy"]),
    ("ISC", ["grant-use"]),
    ("BSD-2-Clause", ["bsd-conditions"]),
    ("GPL-2.0-or-later", ["gnu-2-later"]),
    ("GPL-3.0-or-later", ["gnu-3-later"]),
    ("proprietary", ["all-rights"]),
]

#: Every known sentence has one of these in it, so texts without them need no normalising.
MARKS = ("licens|licenc|permission|redistribut|reserved|"
         "under\\W+(?:\\w+\\W+){0,9}?(?:mit|expat|apache|gnu|[al]?gpl|mpl|epl|bsl|boost|mozilla|eclipse|0?bsd|isc|zlib|cc|creative)")

#: How a sentence begins that puts something under a licence, and what may follow the name.
_UNDER = ("(?:(?:\\w+ ){1,6}(?:is|are) )?(?:dual )?(?:made )?(?:licensed|released|distributed|available|published|provided) under "
          "(?:either (?:of )?)?(?:the terms (?:and conditions )?of )?(?:either )?")
_TAG = "spdx license identifier "
_AFTER = "(?: the license)?(?= (?:\\||(?:see|as|which|unless|you|for) ))"
_VERSION, _LATER = "(?:(?:(?: )?v(?: )?| version | )\\d\\b(?: \\d\\b)?)", " or later| or any later version| or at your option any later version"
_DATE = "(?: \\d{1,2})? [a-z]+ \\d{4}"


def licence_names(names: dict[str, list[str]]) -> dict[str, str]:
    """SPDX identifiers by name."""
    later = {f"{name} or later": f"{spdx}-or-later" for spdx in WITH_LATER for name in names.get(spdx, [])}
    return {name: spdx for spdx, group in names.items() for name in group} | later


def rules(names: dict[str, list[str]], text_rules: list[tuple[str, list[str]]]) -> list[tuple[str, list[str]]]:
    """All rules in order. Rights reserved right before a licence belong to its notice."""
    texts = [(name, start + run) for name, run in text_rules for start in (["all-rights"], []) if start != run]
    return texts + [(spdx, [f"name:{spdx}"]) for spdx in dict.fromkeys(licence_names(names).values())]


def _normalised(text: Column) -> Column:
    """Words in lower case with one space between them, and a bar wherever a sentence can
    start or end. The holder that a BSD notice names is replaced by the usual wording."""
    barred = F.regexp_replace(F.concat(F.lit("\n"), F.lower(text), F.lit("\n")), "[.:;!?)]\\s|\\R", " | ")
    words = F.regexp_replace(barred, "[^\\p{L}\\p{N}|]+", " ")
    gap = " (?:\\| )*+"
    return F.regexp_replace(words, f"neither{gap}the{gap}name{gap}of (?:[^ ]+ ){{1,20}}?nor ", "neither the name of the copyright holder nor ")


def _references(names: dict[str, list[str]]) -> str:
    """A pattern of sentences and titles that name licences, with plain spaces."""
    stems = sorted({re.sub("(?: \\d)+$", "", name) for group in names.values() for name in group}, key=lambda n: (-len(n), n))
    stem = f"(?:{'|'.join(stems)})"
    one = (f"(?:the |an? )?{stem}(?=\\s|v\\d)(?: licen[sc]e)?{_VERSION}?(?: international| universal)?(?: public)?(?: licen[sc]e)?(?: only|{_LATER})?")
    some = f"{one}(?: (?:or|and) {one})*"
    title = f"(?:the )?{stem} licen[sc]e{_VERSION}?(?:{_DATE})?(?= \\|)"
    return f"{_UNDER}{some}{_AFTER}|{_TAG}{some}(?= )|{title}"


def _named(sentence: Column, known: Column) -> Column:
    """The identifiers of the licences that a sentence names."""
    bare = F.regexp_replace(sentence, f"^(?:.*? under (?:either (?:of )?)?(?:the terms (?:and conditions )?of )?(?:either )?|{_TAG})|(?: the license|{_DATE})$", "")

    def identifier(name: Column) -> Column:
        for pattern, new in (("^(?:the|an?) | international(?: public)?| universal| licen[sc]e| only$", ""), (f"(?:{_LATER})$", " or later"),
                             ("(?: ?v ?| version )(?=\\d)", " "), ("(?<=\\d) 0(?= |$)", "")):
            name = F.regexp_replace(name, pattern, new)
        return F.concat(F.lit("name:"), F.try_element_at(known, name))

    return F.array_compact(F.transform(F.split(bare, " (?:or|and) (?!later|any|at )"), identifier))


def sentence_ids(text: Column, names: dict[str, list[str]] = NAMES, sentences: dict[str, str] = TEXT_SENTENCES) -> Column:
    """The identifiers of the known licence sentences in a text, in order."""
    texts = {" ".join(s.split()): key for key, s in sentences.items()}
    known, named = (F.create_map(*(F.lit(x) for pair in table.items() for x in pair)) for table in (texts, licence_names(names)))
    # Sentences may have breaks in them.
    wrapped = [s.replace(" ", " (?:\\| )*+") for s in (*texts, _references(names).replace("(?= ", "(?=\\s"))]
    pattern = f"(?<=\\| )(?:(?:{'|'.join(wrapped[:-1])})(?= \\|)|{wrapped[-1]})"
    found = F.transform(F.regexp_extract_all(_normalised(text), F.lit(pattern), F.lit(0)), lambda s: F.replace(s, F.lit("| "), F.lit("")))
    return F.flatten(F.transform(found, lambda s: F.when(F.map_contains_key(known, s), F.array(F.try_element_at(known, s))).otherwise(_named(s, named))))


def match_rules(ids: Column, ordered_rules: list[tuple[str, list[str]]]) -> Column:
    """The licences whose rules match a run of ``ids``. Rules are tried in order, and
    what one has matched is not open to the next; each licence is named once."""
    ordered = F.array(*(F.struct(F.lit(name).alias("name"), F.lit(f"<{'><'.join(run)}>").alias("run")) for name, run in ordered_rules))
    start = F.struct(F.concat(F.lit("<"), F.array_join(ids, "><"), F.lit(">")).alias("left"), F.array().cast("array<string>").alias("names"))
    done = F.aggregate(ordered, start, lambda seen, rule: F.struct(
        F.replace(seen["left"], rule["run"], F.lit("|")).alias("left"),
        F.when(F.contains(seen["left"], rule["run"]), F.array_union(seen["names"], F.array(rule["name"]))).otherwise(seen["names"]).alias("names")))
    return done["names"]


def scan_licenses(docs: DataFrame, names: dict[str, list[str]] = NAMES, sentences: dict[str, str] = TEXT_SENTENCES,
                  text_rules: list[tuple[str, list[str]]] = TEXT_RULES) -> DataFrame:
    """For each row: doc_id, sentences (identifiers found) and licenses (SPDX names, or
    ``proprietary``). NULL and empty texts, and texts without known sentences, have
    empty lists; repeated rows are scanned alike and other columns are ignored.

    ``names``, ``sentences`` and ``text_rules`` replace the tables of licence names,
    normalised sentences and rules; each sentence needs one of the words of ``MARKS``."""
    found = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    # Most texts mention no licence; one search spares them the normalising.
    ids = F.when(F.lower("text").rlike(MARKS), sentence_ids(F.col("text"), names, sentences))
    none = F.array().cast("array<string>")
    found = found.select("doc_id", F.coalesce(ids, none).alias("sentences"))
    matched = match_rules(F.col("sentences"), rules(names, text_rules))
    return found.select("doc_id", "sentences", F.when(F.size("sentences") > 0, matched).otherwise(none).alias("licenses"))


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The licences that every document states."""
    return scan_licenses(read_table(spark, sf_dir, "documents"))
