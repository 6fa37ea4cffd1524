"""Runs of repeated words against a comparison of all pairs of places. Texts are made up."""

from __future__ import annotations

import random

from quarry.llm.periodic_runs import collapse_repetition, repetition_report


def brute_runs(words: list[str], least: int = 12) -> list[tuple[int, int, int]]:
    found: dict[tuple[int, int], int] = {}
    for p in range(1, len(words) // 2 + 1):
        i = 0
        while i + p < len(words):
            j = i
            while j + p < len(words) and words[j] == words[j + p]:
                j += 1
            if j - i + p >= max(least, 2 * p):
                found.setdefault((i, j + p), p)
            i = j + 1
    return sorted((a, p, b - a) for (a, b), p in found.items())


def texts() -> list[str | None]:
    rng = random.Random(5)
    out: list[str | None] = [None, "", " \n ", "one", "la " * 11, "la " * 12, "La la " * 9, "a b " * 700 + "c " + "a b " * 50, "x\x0by " * 40, "x y " * 13]
    for _ in range(150):
        words: list[str] = []
        for _ in range(rng.randint(1, 5)):
            period = [rng.choice("abcdefgh"[: rng.choice([1, 2, 3, 8])]) for _ in range(rng.choice([1, 2, 3, 5, 6, 7, 11, 12, 13, 24, 40, 90]))]
            words += (period * rng.randint(1, 7))[: rng.randint(1, 400)]
            words += [str(rng.random()) for _ in range(rng.choice([0, 0, 1, 20]))]
        out.append(rng.choice([" ", "\n", " \t"]).join(words))
    return out


def test_runs_and_collapsed_texts_equal_brute_force(spark):
    source = texts()
    rows = [(i, t, 1, "clash") for i, t in enumerate(source)]
    docs = spark.createDataFrame([*rows, rows[7], (None, "a " * 20, 1, "x")], "doc_id long, text string, period int, runs string").repartition(5)
    found = collapse_repetition(docs).collect()
    assert len(found) == len(source) + 2
    for r in found:
        words = ("a " * 20 if r.doc_id is None else source[r.doc_id] or "").encode().split()
        runs = brute_runs(words)
        assert [tuple(x) for x in r.runs] == runs, r.doc_id
        kept = [w for i, w in enumerate(words) if not any(s + p <= i < s + n for s, p, n in runs)]
        assert r.text == b" ".join(kept).decode()
    report = {r.doc_id: r for r in repetition_report(collapse_repetition(docs)).collect()}
    assert (report[5].n_runs, report[5].start, report[5].length, report[5].period, report[5].exponent_milli) == (1, 0, 12, 1, 12000)
    assert (report[0].n_runs, report[0].start, report[0].exponent_milli) == (0, None, None)
    assert collapse_repetition(docs.limit(0)).count() == 0
