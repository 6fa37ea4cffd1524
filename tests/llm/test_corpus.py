"""Corpus operators against brute force, exact round trips and held-out accuracy, on small
tables that also hold NULLs, empty and very long texts, ties, repeated rows, and extra
columns named like those that the operators make. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import pickle
import random
import re
import time
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from quarry.llm import decontamination, embedding_duplicates, language_id, licenses, near_duplicates, packing, pages, quality, token_files, toxicity
from quarry.llm.tokens import TextEncoder, tokenizer_file
from quarry.llm.words import LETTER_OR_DIGIT, split_words, text_slices
from quarry.session import work_dir

SCHEMA = "doc_id long, text string, lang string, keys string, component_id int, score string"
ASCII_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def texts() -> list[str | None]:
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(400)]
    base = [rng.choices(words, k=n) for n in (30, 60, 200, 400)]
    out: list[str | None] = [None, "", "   ", "one", "One", "one two", "ONE two", "Ünï ünï", "a  b\n\n c\t", " x", "x " * 9000, "y" * 30_000]
    for _ in range(60):
        copy = list(rng.choice(base))
        for _ in range(rng.choice([0, 1, 2, 5, 12])):
            copy[rng.randrange(len(copy))] = rng.choice(words)
        out.append(rng.choice([" ", "\n"]).join(copy).title() if rng.random() < 0.5 else " ".join(copy))
    return out


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i * 7 % 1000, t, None, "x", i, "y") for i, t in enumerate(texts(), start=1)]
    return spark.createDataFrame([*rows, rows[20], rows[20], (None, "one", "en", "x", 1, "y")], SCHEMA).repartition(3).persist()


def test_near_duplicates_equal_brute_force(spark, docs):
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    sets = []
    for _, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWER))
        sets.append({tuple(words[i: i + 3]) for i in range(max(1, len(words) - 2))} if words else set())
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and None not in (rows[i][0], rows[j][0]) and 100 * len(a & b) >= 85 * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    expected = sorted(((d, len(s), min(r[0] for r, h in zip(rows, group) if h == g) if d is not None else None)
                       for (d, _), s, g in zip(rows, sets, group)), key=str)
    found = near_duplicates.near_duplicates(docs, 3, 85).collect()
    assert sorted(((r.doc_id, r.n_shingles, r.component_id) for r in found), key=str) == expected
    assert near_duplicates.near_duplicates(docs.limit(0)).count() == 0
    kept = near_duplicates.drop_near_duplicates(docs, 3, 85)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.where("doc_id IS NOT NULL").collect()) == sorted({e[2] for e in expected if e[2] is not None})


def test_signature_distance_and_chunks_guarantee_a_shared_key():
    distance = near_duplicates.signature_distance(85)
    masks = near_duplicates.chunk_masks(distance)
    rng = np.random.default_rng(1)
    for _ in range(200):
        wrong = rng.choice(near_duplicates.POSITIONS, distance, replace=False)
        assert (masks[:, wrong] == 0).all(axis=1).any()


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_word_by_word_ids_equal_those_of_whole_texts(name):
    whole = Tokenizer.from_file(tokenizer_file(name))
    encoder = TextEncoder(tokenizer_file(name))
    rng = random.Random(6)
    letters = [*range(32, 127), *range(160, 0x180), 0x130, 0x301, 0x307, 0x3042, 0x4E00, 0x1F600, 10, 9, 0x2003]
    odd = ["".join(chr(rng.choice(letters)) for _ in range(rng.randint(1, 60))) for _ in range(3000)]
    odd += ["ANKARA'DAK\u0130, \u0130!", "a <|endoftext|> b", "it's  a   test \n new\tline ", "   x　 y", "don't  <|endoftext|> stop", "a\x1cb \x1c c", "é ́x 12 345", "日本 語 !!! ??"]
    for text in odd + [t for t in texts() if t]:
        assert encoder.encode(text) == np.array(whole.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


def test_token_files_round_trip(spark, docs):
    path = work_dir(spark, "tokens")
    token_files.write_token_files(docs, tokenizer_file("byte_bpe_50k.json"), 2, path)
    rows = sorted(token_files.read_token_files(spark, path).collect(), key=lambda r: r.start)
    assert [r.start for r in rows] == np.cumsum([0] + [r.n_tokens for r in rows])[:-1].tolist()
    assert [r.doc_id for r in rows] == sorted((r.doc_id for r in rows), key=lambda d: (d is not None, d))
    plain = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    assert sorted(plain.decode(r.ids[:-1]) for r in rows) == sorted(r.text or "" for r in docs.collect())
    assert {r.ids[-1] for r in rows} == {2}


def test_packing_is_gapless_and_tight(spark, docs):
    pieces = packing.token_pieces(docs, tokenizer_file("word_bpe_49k.json"), 1, 256)
    rows = packing.pack(pieces, 256).collect()
    assert sorted((str(r.doc_id), r.piece, bytes(r.ids)) for r in rows) == sorted((str(r.doc_id), r.piece, bytes(r.ids)) for r in pieces.collect())
    ends: dict[int, int] = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 256
    assert len(ends) <= 1.05 * sum(r.length for r in rows) / 256 + 1
    assert packing.pack(pieces.limit(0), 256).count() == 0


def test_contamination_equals_brute_force(spark, docs, monkeypatch):
    source = [t for t in texts() if t and len(t.split()) > 40]
    items = [(1, " ".join(source[0].split()[3:20])), (2, " ".join(source[1].split()[:14]).upper()), (10, "one two"), (3, None), (4, ""), (None, "x"), (2, "one")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    split = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    expected = []
    for r in docs.collect():
        words, hit, found = split.findall((r.text or "").translate(ASCII_LOWER)), set(), set()
        for item, text in items:
            own = split.findall((text or "").translate(ASCII_LOWER))
            n = min(13, len(own))
            runs = {tuple(own[i: i + n]) for i in range(len(own) - n + 1)} if own else set()
            for i in range(len(words) - n + 1 if runs else 0):
                if tuple(words[i: i + n]) in runs:
                    hit |= set(range(i, i + n))
                    found |= {item} - {None}
        digest = hashlib.sha256(",".join(sorted(map(str, found))).encode()).hexdigest()
        expected.append((r.doc_id, len(words), len(hit), len(found), digest, bool(hit) and 20 * len(hit) >= len(words)))
    for size in (decontamination.PART_CHARS, 60):  # in one pass, and in several
        monkeypatch.setattr(decontamination, "PART_CHARS", size)
        got = decontamination.contamination(decontamination.benchmark_hits(docs, benchmark)).collect()
        assert sorted(map(str, map(tuple, got))) == sorted(map(str, expected))
        assert decontamination.drop_contaminated(docs, benchmark).count() == sum(not e[-1] for e in expected)


def test_clean_documents_are_kept_without_a_shuffle(spark):
    passage = " ".join(f"w{i}" for i in range(20))
    docs = spark.createDataFrame([(1, f"before {passage} after"), (2, "nothing of it"), (3, None), (None, passage)], "doc_id long, text string")
    kept = decontamination.drop_contaminated(docs, spark.createDataFrame([(1, passage)], "item_id long, text string"))
    assert {r.doc_id for r in kept.collect()} == {2, 3}
    assert "Exchange" not in kept._jdf.queryExecution().executedPlan().toString()


def test_splitting_words_takes_little_memory():
    column = pa.array(["some words of a long text " * 80] * 4000)  # 8 MB
    tracemalloc.start()
    for part in text_slices(column):
        split_words(part, LETTER_OR_DIGIT)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 32 << 20


def test_benchmark_windows_take_little_memory():
    rng = random.Random(1)
    items = [(i, " ".join(str(rng.randrange(10**5)) for _ in range(100))) for i in range(3000)]
    index = decontamination.WindowIndex([*items, *items[:500]], 13)
    assert len(pickle.dumps(index)) < 8 * sum(len(text) for _, text in items) + (1 << 22)


def test_embedding_links_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(30, 16))
    x = centres[rng.integers(0, 30, 600)] + rng.normal(size=(600, 16)) * rng.choice([0, 0.1, 0.3], (600, 1))
    rows = [(i, v.tolist(), int(i % 3)) for i, v in enumerate(x)]
    odd = [(900, None, 1), (901, [0.0] * 16, 1), (902, [float("nan")] * 16, 1), (903, [None] * 16, 1), (904, rows[0][1], None), (905, [1.0], 1), (906, [], 1)]
    found = {r.vec_id: r for r in embedding_duplicates.embedding_duplicates(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int"), 0.93, 60).collect()}
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.93) & (np.arange(600)[:, None] % 3 == np.arange(600) % 3) & ~np.eye(600, dtype=bool)
    assert [found[i].n_links for i in range(600)] == links.sum(axis=1).tolist()
    assert all(found[i].n_links == 0 and found[i].kept for i, _, _ in odd)


@pytest.mark.parametrize("spread", [0.02, 0.06])
def test_dense_groups_larger_than_a_cell_keep_all_links(spark, spread):
    rng = np.random.default_rng(4)
    x = np.concatenate((rng.normal(size=16) / 4 + rng.normal(size=(700, 16)) * spread, rng.normal(size=(300, 16))))
    rows = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(x)], "vec_id long, embedding array<double>, label int")
    found = {r.vec_id: r for r in embedding_duplicates.embedding_duplicates(rows, 0.93, 50).collect()}
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.93) & ~np.eye(1000, dtype=bool)
    assert links.sum(axis=1).max() > 600
    assert [found[i].n_links for i in range(1000)] == links.sum(axis=1).tolist()
    group = np.arange(1000)
    while (least := np.where(links, group, 1000).min(axis=1).clip(max=group)).tolist() != group.tolist():
        group = least
    assert [found[i].component_id for i in range(1000)] == group.tolist()


def test_licenses_follow_the_order_of_rules(spark):
    notice = licenses.TEXT_SENTENCES
    cases = {
        "Released under the MIT License.": ["MIT"],
        "text\nLicensed under the Apache License, Version 2.0.\nYou may not use this file except in compliance with the License.": ["Apache-2.0"],
        f"{notice['bsd-conditions']}. {notice['no-endorsement']}.": ["BSD-3-Clause"],
        f"{notice['bsd-conditions']}.": ["BSD-2-Clause"],
        "// SPDX-License-Identifier: GPL-3.0": ["GPL-3.0"], "SPDX-License-Identifier: MIT OR Apache-2.0": ["MIT", "Apache-2.0"],
        "# SPDX-License-Identifier: LGPL-2.1-or-later\nimport x": ["LGPL-2.1-or-later"],
        "This project is licensed under the MIT License - see the LICENSE file for details.": ["MIT"],
        "MIT License\n\nCopyright (c) 2020 Some Holder": ["MIT"], "   Apache License\n   Version 2.0, January 2004\n": ["Apache-2.0"],
        "distributed under the terms of the GNU General Public License v3.0": ["GPL-3.0"], "Released under GPLv3 or later.": ["GPL-3.0-or-later"],
        "It is not licensed under the MIT License.": [], "Licensed under the licence of a friend.": [],
        "Licensed under CC BY-NC 4.0. Licensed under CC BY-NC 4.0.": ["CC-BY-NC-4.0"],
        "nothing about a license here": [], "": [], None: [],
    }
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(cases)], "doc_id long, text string")
    found = {r.doc_id: r.licenses for r in licenses.scan_licenses(rows).collect()}
    assert [found[i] for i in range(len(cases))] == list(cases.values())
    assert all(re.search(licenses.MARKS, s) for s in licenses.TEXT_SENTENCES.values())


def test_licenses_are_found_in_notices_as_files_hold_them(spark):
    mit = """Copyright (c) 2020 Some Holder

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.
"""
    bsd = """Copyright (c) 2020, Some Holder
All rights reserved.

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.
"""
    third = """
3. Neither the name of {} nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission.
"""
    isc = """Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies."""
    gnu = """    This program is free software{0} you can redistribute it and/or modify
    it under the terms of the GNU General Public License as published by
    the Free Software Foundation{1} either version {2} of the License, or
    (at your option) any later version.
"""
    apache = """# Licensed under the Apache License, Version 2.0 (the "License");
# you may not use this file except in compliance with the License.
# You may obtain a copy of the License at
"""
    cases = [(mit, ["MIT"]), (bsd, ["BSD-2-Clause"]), (bsd + third.format("the copyright holder"), ["BSD-3-Clause"]),
             (bsd + third.format("Some Firm Inc."), ["BSD-3-Clause"]), (isc, ["ISC"]), (gnu.format(";", ";", 2), ["GPL-2.0-or-later"]),
             (gnu.format(":", ",", 3), ["GPL-3.0-or-later"]), (apache, ["Apache-2.0"]), (mit.replace("\n", "\r\n * "), ["MIT"]),
             ("A story\nReleased under\nthe MIT License\nAll rights reserved.", ["proprietary", "MIT"]),
             ("They were released under the MIT License yesterday.", [])]
    rows = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(cases)], "doc_id long, text string")
    found = {r.doc_id: r.licenses for r in licenses.scan_licenses(rows).collect()}
    assert [found[i] for i in range(len(cases))] == [names for _, names in cases]


def test_page_text_is_the_article_alone(spark):
    html = """<html><head><title>T</title><style>p{}</style></head><body><header><h1>Site</h1></header><div class="cookie-notice">We use cookies, yes, many</div>
      <nav><a href=/>Home</a></nav><div id="content"><h2>Title</h2><p>First, second &amp; third,<br>more   <b>bold</b> text.<p>Another one<form><p>Name, mail, send</form>
      <div class=comments><p>I say, no, never, ever, at all</div></div><aside>Read, this, too</aside><footer>(c)</footer><script>var t="</p>"</script>"""
    rows = spark.createDataFrame([(1, "u", html), (2, None, None), (3, "u", ""), (4, "u", "<p>plain"), (5, "u", "<div>" * 3000 + "deep")], "page_id long, url string, html string")
    found = {r.page_id: (r.text, r.n_chars) for r in pages.extract_pages(rows).collect()}
    text = "Title\nFirst, second & third, more bold text.\nAnother one"
    assert found == {1: (text, len(text)), 2: ("", 0), 3: ("", 0), 4: ("plain", 5), 5: ("deep", 4)}


@pytest.mark.parametrize("wrapper", ["page-with-sidebar", "no-sidebar", "post comments-open"])
def test_wrappers_named_after_other_parts_keep_the_article(wrapper):
    body = "<p>One, two and three are told here at some length.</p><p>Then four, five, six.</p>"
    text = "One, two and three are told here at some length.\nThen four, five, six."
    talk = "<div class=comments>" + "<p>I say, no, never, ever, at all</p>" * 4 + "</div>"
    side = "<div class=sidebar><p>Read this, too</p></div>"
    for inner in (f"<article>{body}</article>", f"<main>{body}</main>", f"<div>{body}</div>", f"<div class='{wrapper}'>{body}</div>"):
        assert pages.main_text(f"<body><div class='{wrapper}'>{side}{inner}{talk}</div><footer>(c)</footer>") == text
    teaser = "<div class=related><article><p>Another story, in short</p></article></div>"
    assert pages.main_text(f"<body><div id=content>{body}</div>{teaser}{talk}") == text
    assert pages.main_text("<body><div class=cookie-notice><p>We use cookies, yes, many</p></div>") == ""


@pytest.mark.parametrize("times", [1, 40])
def test_parts_beside_the_longest_one_stay_in_the_article(times):
    long = "One, two, three, four and five are told here at some length. " * 3
    body = f"<div class=body>{f'<p>{long}</p>' * times}</div>"
    parts = (f"<h1>Title</h1><p>By someone</p>{body}<ul><li>A point</li></ul><table><tr><td>1</td><td>2</td></tr></table>"
             "<blockquote>Said so</blockquote><section><p>In short</p></section>")
    text = "\n".join(["Title", "By someone", *[long.strip()] * times, "A point", "1 2", "Said so", "In short"])
    menu = "<ul><li><a href=/>Home</a></li><li><a href=/a>About</a></li></ul>"
    assert pages.main_text(f"<body>{menu}<article>{parts}</article><p>(c) Some Firm</p>") == text
    assert pages.main_text(f"<body>{menu}<main>{parts}</main><p>(c) Some Firm</p>") == text
    assert pages.main_text(f"<body><div>{parts}{menu}</div>") == text


def test_headings_and_sections_named_after_other_parts_stay():
    long = "One, two, three, four and five are told here at some length. " * 3
    body, text = f"<p>{long}</p>", long.strip()
    parts = (f"<h2 id=related-work>Related work</h2>{body}<h2 id=search>Search</h2>{body}<section id=comments-on-the-method><p>Said, of it</p></section>"
             "<section id=related-work><p>Others did so</p></section><p class='intro share'>In short</p>")
    beside = "<section id=comments><p>I say, no, never</p></section><section id=related><a href=/x>Another story</a></section>"
    teaser = "<article><h3>Another story</h3><p>Told, in short</p></article>"
    assert pages.main_text(f"<body><article>{parts}{beside}</article>{teaser}") == "\n".join(
        ["Related work", text, "Search", text, "Said, of it", "Others did so", "In short"])


def test_elements_inside_a_line_do_not_cut_it():
    assert pages.main_text("<p>a<svg><title>x</title></svg> b<script>1</script> c <button><div>no</div></button>d<video></video> e</p>") == "a b c d e"
    assert pages.main_text("<html><head><title>T</title><body><p>plain") == "plain"


@pytest.mark.parametrize("html", ["<b>" * 100_000 + "x", "<p>" + "<b><i>" * 50_000 + "</u>" * 50_000 + "x", "<div>" * 50_000 + "</b></section>" * 50_000 + "x"])
def test_deeply_nested_pages_take_seconds(html):
    began = time.monotonic()
    assert pages.main_text(html) == "x"
    assert time.monotonic() - began < 20


def test_signs_without_letters_have_no_language(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text", "lang")
    signs = spark.createDataFrame([(-1, "\u00bd \u00b2", None), (-2, "\u2460 12 _", None), (-3, None, None)], docs.schema)
    found = language_id.identify_languages(docs.unionByName(signs)).where("doc_id < 0").collect()
    assert {(r.lang_pred, r.score) for r in found} == {("und", 0.0)}


def test_classifiers_on_held_out_documents(spark, small_dir):
    folder = small_dir.replace("sf0.001", "sf0.1")
    documents, labels = spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet")
    odd = spark.createDataFrame([(-1, None), (-2, ""), (-3, "12 %%"), (None, "word")], "doc_id long, text string")
    some = documents.unionByName(odd, allowMissingColumns=True)
    for classify, label, least in ((quality.classify_quality, "quality", 0.97), (toxicity.classify_toxicity, "toxic", 0.95)):
        scored = classify(some, labels).persist()
        held = scored.where("held_out").join(labels, "doc_id")
        assert held.where(f"predicted = {label}").count() >= least * held.count()
        assert scored.count() == some.count() and scored.where("score BETWEEN 0 AND 1").count() == some.count()
        assert classify(odd, labels.limit(0)).count() == 4
    found = language_id.identify_languages(some).persist()
    held = found.where("held_out").join(documents.where("lang IS NOT NULL"), "doc_id")
    assert held.where("lang = lang_pred").count() >= 0.98 * held.count()
    assert {r.doc_id for r in found.where("lang_pred = 'und'").collect()} >= {-1, -2, -3}


def test_a_word_of_few_toxic_texts_is_learned_from_a_large_table(spark):
    # The texts are made up: every second one is toxic, and 16 of those have a word of their own.
    word = "CASE WHEN id % 2600 = 1 THEN 'grim' WHEN id % 2 = 1 THEN 'vile' ELSE 'kind' END"
    docs = spark.range(40_000).selectExpr("id AS doc_id", f"concat('word', id % 50, ' ', {word}) AS text")
    model = toxicity.train_toxicity_model(docs, docs.selectExpr("doc_id", "int(doc_id % 2) AS toxic"))
    buckets, _ = toxicity.word_buckets(next(text_slices(pa.array(["grim vile kind"]))))
    assert (model.row_of[buckets[:, 0]] > 0).all()


def test_checksums_are_those_of_the_ids(spark):
    rows = spark.createDataFrame([(1, 0, 2, [5, 70000]), (2, 2, 1, [2])], "doc_id long, start long, n_tokens long, ids array<int>")
    found = rows.mapInArrow(token_files.id_checksums, "doc_id long, start long, n_tokens long, ids_crc32 long").collect()
    assert [r.ids_crc32 for r in found] == [zlib.crc32(np.array(x, "<u4").tobytes()) for x in ([5, 70000], [2])]
