"""Byte-level BPE against the tiktoken library. Texts are made up."""

from __future__ import annotations

import hashlib
import os
import random

import tiktoken

from quarry.llm import byte_bpe


def texts() -> list[str | None]:
    rng = random.Random(9)
    out = [None, "", " ", "\n\n  a", "don't  we'll <|endoftext|> x", "ǅ ½ ² ٣ 日本語のテキスト", "a\x1cb \x85 c d  e", "y" * 5000, "ab" * 150 + " " + "xyz" * 99, "🏳️‍🌈🐎" * 70]
    blocks = [(32, 127), (160, 0x250), (0x370, 0x600), (0x900, 0xE80), (0x2000, 0x2200), (0x3040, 0x3100), (0x4E00, 0x4F00), (0x1F300, 0x1F600)]
    for _ in range(200):
        chars = [chr(rng.randint(*rng.choice(blocks[: rng.choice([1, 2, 8])]))) for _ in range(rng.randint(1, 300))]
        out.append("".join(c + rng.choice(["", "", "", "", " ", "\n"]) for c in chars))
    return out


def test_ids_equal_those_of_the_library_and_decode_to_the_text(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    library = tiktoken.Encoding("own", pat_str=byte_bpe.WORDS, mergeable_ranks=byte_bpe.read_ranks(path), special_tokens={})
    source = texts()
    rows = [(i, t, "clash", 1) for i, t in enumerate(source)]
    docs = spark.createDataFrame([*rows, rows[9], (None, "no id", "x", 1)], "doc_id long, text string, words string, ids int").repartition(3)
    encoded = byte_bpe.encode_texts(docs, path)
    found = encoded.collect()
    assert len(found) == len(source) + 2
    for r in found:
        assert r.ids == library.encode_ordinary("no id" if r.doc_id is None else source[r.doc_id] or ""), r.doc_id
    for r in byte_bpe.decode_texts(encoded, path).where("doc_id IS NOT NULL").collect():
        assert bytes(r.content) == (source[r.doc_id] or "").encode()
    report = {r.doc_id: r for r in byte_bpe.round_trip_report(encoded, path).collect()}
    assert report[0].n_tokens == 0 and report[0].ids_sha256 == hashlib.sha256(b"").hexdigest()
    ids = library.encode_ordinary(source[4])
    assert report[4].ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
    assert report[4].decoded_sha256 == hashlib.sha256(source[4].encode()).hexdigest()
    assert byte_bpe.encode_texts(docs.limit(0), path).count() == 0


def test_a_task_starts_a_new_list_of_words(spark, monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    ranks = byte_bpe.read_ranks(path)
    numbers = byte_bpe._Numbers(ranks)
    assert numbers["a"] == ranks[b"a"] and numbers["qzxqzx"] == len(ranks) == numbers["qzxqzx"] and numbers.new == [b"qzxqzx"]
