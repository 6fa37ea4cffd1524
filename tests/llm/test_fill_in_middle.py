"""Fill-in-the-middle against slicing of character and word lists. Texts are made up."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pytest

from quarry.llm import fill_in_middle as fim

TEXTS = [None, "", "a", "žluťoučký kůň 🐎 " * 700, "has <S> inside", "x" * 10_000, "  one two\n three ", "日本語", " ", "é 🏳️‍🌈"] + [f"text number {i} ü" for i in range(60)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "clash", 3) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[3], (None, "no id", "x", 1)], "doc_id long, text string, form string, n int").repartition(3)


@pytest.mark.parametrize("unit,pattern", [("character", r"(?s)."), ("word", r"^\s*\S+\s*|\S+\s*|^\s+$")])
def test_cuts_equal_slices_of_unit_lists(spark, docs, unit, pattern):
    rows = fim.fill_in_middle(docs, unit=unit).withColumn("restored", fim.original_text(fim.F.col("text"), fim.F.col("form"))).collect()
    assert len(rows) == len(TEXTS) + 2
    forms = set()
    for r in rows:
        text = "no id" if r.doc_id is None else TEXTS[r.doc_id] or ""
        units = re.findall(pattern, text)
        assert "".join(units) == text and r.n == len(units) and r.restored == text
        digest = hashlib.sha256(f"1:{r.doc_id}".encode()).hexdigest()
        h = [int(digest[k: k + 8], 16) for k in range(0, 32, 8)]
        forms.add(r.form)
        if not text or r.doc_id is None or "<S>" in text or h[2] % 100 >= 90:
            assert (r.form, r.prefix_chars, r.middle_chars, r.text) == ("plain", None, None, text)
            continue
        low, high = sorted((h[0] % (r.n + 1), h[1] % (r.n + 1)))
        prefix, middle, suffix = ("".join(x) for x in (units[:low], units[low:high], units[high:]))
        assert (r.prefix_chars, r.middle_chars) == (len(prefix), len(middle))
        spm = h[3] % 100 < 20
        assert r.form == ("spm" if spm else "psm")
        assert r.text == (f"<S>{suffix}<P>{prefix}<M>{middle}" if spm else f"<P>{prefix}<S>{suffix}<M>{middle}")
    assert forms == {"plain", "psm", "spm"}
    assert fim.fill_in_middle(docs.limit(0)).count() == 0


def test_every_cut_of_a_text_of_many_blocks():
    text = ("aé日🐎" * 2000).encode()
    index = fim.TextIndex(np.frombuffer(text, np.uint8), fim.character_starts)
    for k in (0, 1, 777, 1234, 4095, 7999, 8000):
        assert index.cut(k) == (len(text.decode()[:k].encode()), k)
