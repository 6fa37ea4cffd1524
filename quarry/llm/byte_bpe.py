"""Byte-level BPE on Spark: texts to token ids and back.

Merging is done by Spark's higher-order functions, once for each distinct word of a task.
A task numbers its words in the order of their first use, and a document becomes a list of
such numbers; the words that are new in it travel beside them. Their byte tokens are folded:
each step looks up the rank of every neighbouring pair and merges the leftmost pair of the
lowest rank. The ranks are a literal in the plan. The next step replaces the numbers by ids.
Nothing is shuffled, and a lost task is simply run again.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import json
import os
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.shipping import ship_package
from quarry.sources.tables import read_table

#: Splits a text into words, which are merged on their own.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Words that a task remembers before it starts a new list.
KNOWN_WORDS = 2_000_000
#: Bytes up to which a word is folded. The steps of a fold grow with the square of a word's
#: length, so the same merges of a longer one are found with a heap.
FOLDED_BYTES = 200
#: Bits of a token id, and of a byte's place in a folded word.
_ID_BITS, _PLACE_BITS = 17, 8


@lru_cache(maxsize=2)
def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and their ids from a file of lines with a base64 token and its rank."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@lru_cache(maxsize=2)
def read_pieces(path: str) -> list[bytes]:
    """The bytes of every token id."""
    ranks = read_ranks(path)
    pieces = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        pieces[rank] = token
    return pieces


@lru_cache(maxsize=2)
def pair_table(path: str) -> tuple[list[int], list[int]]:
    """(places, merged): the pair (l, r) merges to token t if merged[places[l] + r] is
    (l + 1) << 17 | t.

    The rows of all left tokens share one list. The fullest row is placed first, each at the
    first shift where none of its entries meets one that is already there.
    """
    ranks = read_ranks(path)
    rows: dict[int, dict[int, int]] = defaultdict(dict)
    for token, rank in ranks.items():
        for k in range(1, len(token)):
            left, right = ranks.get(token[:k]), ranks.get(token[k:])
            if left is not None and right is not None:
                rows[left][right] = rank
    size = max(ranks.values()) + 1
    places, merged, taken = [0] * size, {}, 0
    for left in sorted(rows, key=lambda t: -len(rows[t])):
        clashes = own = 0
        for right in rows[left]:
            clashes |= taken >> right
            own |= 1 << right
        places[left] = (~clashes & (clashes + 1)).bit_length() - 1
        taken |= own << places[left]
        merged |= {places[left] + right: left + 1 << _ID_BITS | rank for right, rank in rows[left].items()}
    return places, [merged.get(k, 0) for k in range(max(places) + size)]


def merge_words(path: str, words: Column) -> Column:
    """Fold the merges of the lowest ranks over every array of byte tokens in ``words``.

    While a word is merged, each of its pieces is one number: the rank of the pair it makes
    with the next piece, its first byte's place, and its token id. The smallest number is the
    leftmost pair of the lowest rank, and a merge changes only the pieces beside it.
    """
    places, merged = (F.from_json(F.lit(json.dumps(x, separators=(",", ":"))), "array<long>") for x in pair_table(path))
    ids_only, unmerged = (1 << _ID_BITS) - 1, 1 << _ID_BITS
    low = (1 << _ID_BITS + _PLACE_BITS) - 1

    def let(value: Column, then: Callable[[Column], Column]) -> Column:
        return F.element_at(F.transform(F.array(value), then), 1)

    def rank(places: Column, merged: Column, left: Column, right: Column) -> Column:
        # Any entry but the pair's own differs from it above the token id. After the last
        # piece there is none.
        own = F.get(merged, F.get(places, left) + right).bitwiseXOR(F.shiftleft(left + 1, _ID_BITS))
        return F.shiftleft(F.least(own, F.lit(unmerged)), _ID_BITS + _PLACE_BITS)

    def merge(word: Column, places: Column, merged: Column) -> Column:
        ranks = F.zip_with(word, F.slice(word, 2, F.size(word)), lambda a, b: rank(places, merged, a, b).bitwiseOR(a))
        start = F.transform(ranks, lambda r, i: r + F.shiftleft(i.cast("long"), _ID_BITS))

        def join(pieces: Column, best: Column, at: Column) -> Column:
            token = F.shiftright(best, _ID_BITS + _PLACE_BITS)

            def changed(piece: Column, i: Column) -> Column:
                before = rank(places, merged, piece.bitwiseAND(ids_only), token).bitwiseOR(piece.bitwiseAND(low))
                joined = rank(places, merged, token, F.get(pieces, at + 1).bitwiseAND(ids_only)).bitwiseOR(piece.bitwiseAND(low - ids_only)).bitwiseOR(token)
                return F.when((i < at - 2) | (i > at), piece).when(i == at - 2, before).when(i == at - 1, joined).otherwise(F.lit(-1).cast("long"))

            return F.filter(F.transform(pieces, changed), lambda piece: piece >= 0)

        def step(pieces: Column, _: Column) -> Column:
            return let(F.array_min(pieces), lambda best: F.when(best >= unmerged << _ID_BITS + _PLACE_BITS, pieces).otherwise(
                let(F.array_position(pieces, best).cast("int"), lambda at: join(pieces, best, at))))

        done = F.aggregate(F.sequence(F.lit(2), F.size(word)), start, step)
        return F.when(F.size(word) < 2, word).otherwise(F.transform(done, lambda piece: piece.bitwiseAND(ids_only)))

    return let(places, lambda p: let(merged, lambda m: F.transform(words, lambda word: merge(word, p, m))))


def merge_long(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The ids of one long word: the same merges, the next one always taken from a heap."""
    ends = list(range(1, len(word) + 1))  # the piece that starts at i ends before ends[i]; 0 if merged away
    before = list(range(-1, len(word) - 1))
    heap: list[tuple[int, int, int]] = []

    def offer(i: int) -> None:
        if i >= 0 and ends[i] < len(word):
            rank = ranks.get(word[i: ends[ends[i]]])
            if rank is not None:
                heapq.heappush(heap, (rank, i, ends[ends[i]]))

    for i in range(len(word) - 1):
        offer(i)
    while heap:
        _, i, end = heapq.heappop(heap)
        middle = ends[i]
        if not middle or middle >= end or ends[middle] != end:
            continue  # one of the two pieces has changed since
        ends[i], ends[middle] = end, 0
        if end < len(word):
            before[end] = i
        offer(before[i])
        offer(i)
    out, i = [], 0
    while i < len(word):
        out.append(ranks[word[i: ends[i]]])
        i = ends[i]
    return out


class _Numbers(dict):
    """Numbers of words: the id of a token, or the next free number for any other word."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.ranks, self.next, self.new = ranks, len(ranks), []

    def __missing__(self, word: str) -> int:
        content = word.encode()
        number = self.ranks.get(content)
        if number is None:
            number = self.next
            self.next += 1
            self.new.append(content)
        self[word] = number
        return number


def encode_texts(docs: DataFrame, path: str) -> DataFrame:
    """Rows doc_id and ids (array of token ids), one for each input row.

    ``path`` is a file of token ranks; every machine needs it. Texts are split by WORDS and
    never hold special tokens. NULL and empty texts have no ids. Repeated rows and rows
    without doc_id are encoded like any other. Other columns are ignored.
    """
    ship_package(docs.sparkSession)

    def number_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks, split = read_ranks(path), regex.compile(WORDS)
        single = np.array([ranks[bytes([b])] for b in range(256)], dtype=np.int64)
        numbers, fresh = _Numbers(ranks), True
        for batch in batches:
            for low in range(0, batch.num_rows, 512):
                rows = batch.slice(low, 512)
                fresh_rows, used, folded, counts, long_words = [], [], [], [0], []
                for text in rows.column("text"):
                    if len(numbers) > KNOWN_WORDS:
                        numbers, fresh = _Numbers(ranks), True
                    used.append(np.fromiter(map(numbers.__getitem__, split.findall(text.as_py() or "")), dtype=np.int32).tobytes())
                    # A long word leaves an empty place among the folded ones.
                    folded += [w if len(w) <= FOLDED_BYTES else b"" for w in numbers.new]
                    long_words.append([merge_long(w, ranks) for w in numbers.new if len(w) > FOLDED_BYTES])
                    counts.append(len(folded))
                    fresh_rows.append(fresh)
                    numbers.new, fresh = [], False
                ends = np.cumsum([0, *map(len, folded)]).astype(np.int32)
                words = pa.ListArray.from_arrays(pa.array(ends), pa.array(single[np.frombuffer(b"".join(folded), np.uint8)]))
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), pa.array(fresh_rows), pa.array(used, pa.binary()), pa.ListArray.from_arrays(pa.array(counts, pa.int32()), words),
                     pa.array(long_words, pa.list_(pa.list_(pa.int64())))], names=["doc_id", "fresh", "used", "words", "long_words"])

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = [i.to_bytes(4, "little") for i in range(len(read_ranks(path)))]
        known: list[bytes] = []
        for batch in batches:
            for low in range(0, batch.num_rows, 512):
                rows = batch.slice(low, 512)
                lists = rows.column("words")
                words = lists.flatten()
                flat, ends = words.flatten().to_numpy().astype("<i4").tobytes(), (4 * (words.offsets.to_numpy() - words.offsets[0].as_py())).tolist()
                merged = [flat[a:b] for a, b in zip(ends[:-1], ends[1:])]
                first, out = (lists.offsets.to_numpy() - lists.offsets[0].as_py()).tolist(), []
                for k, (fresh, used, long_words) in enumerate(zip(*(rows.column(c) for c in ("fresh", "used", "long_words")))):
                    if fresh.as_py():
                        known = tokens.copy()
                    new = merged[first[k]: first[k + 1]]
                    if len(long_words):
                        late = iter(long_words.as_py())
                        new = [ids or np.array(next(late), "<i4").tobytes() for ids in new]
                    known += new
                    out.append(b"".join(map(known.__getitem__, np.frombuffer(used.as_py(), np.int32).tolist())))
                ends = np.cumsum([0, *(len(x) // 4 for x in out)]).astype(np.int32)
                flat = pa.Array.from_buffers(pa.int32(), int(ends[-1]), [None, pa.py_buffer(b"".join(out))])
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.ListArray.from_arrays(pa.array(ends), flat)], names=["doc_id", "ids"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return (rows.mapInArrow(number_words, "doc_id long, fresh boolean, used binary, words array<array<long>>, long_words array<array<long>>")
            .withColumn("words", merge_words(path, F.col("words")))
            .mapInArrow(look_up, "doc_id long, ids array<int>"))


def decode_ids(ids: list[int], pieces: list[bytes]) -> bytes:
    return b"".join(map(pieces.__getitem__, ids))


def decode_texts(encoded: DataFrame, path: str) -> DataFrame:
    """Rows doc_id and content: the bytes of the ids, one after the other. NULL ids give no bytes."""
    ship_package(encoded.sparkSession)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = read_pieces(path)
        for batch in batches:
            out = [decode_ids(ids.as_py() or [], pieces) for ids in batch.column("ids")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(out, pa.binary())], names=["doc_id", "content"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, content binary")


def round_trip_report(encoded: DataFrame, path: str) -> DataFrame:
    """Per document: n_tokens and checksums of its ids and of the bytes decoded from them."""
    ship_package(encoded.sparkSession)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = read_pieces(path)
        decimals = np.array([f"{i}," for i in range(len(pieces))], dtype="S")
        decimals = decimals.view(np.uint8).reshape(len(pieces), -1)
        for batch in batches:
            lists = batch.column("ids")
            ends, out = lists.offsets.to_numpy().tolist(), []
            for a, b in zip(ends[:-1], ends[1:]):
                ids = lists.values[a:b].to_numpy()
                listed = decimals[ids]
                out.append((len(ids), hashlib.sha256(listed[listed > 0][:-1]).hexdigest(), hashlib.sha256(decode_ids(ids.tolist(), pieces)).hexdigest()))
            columns = zip(*out) if out else [[]] * 3
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.string(), pa.string())))],
                                             names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return encoded.mapInArrow(digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def document_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode all documents with the multilingual byte vocabulary and decode them again."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return round_trip_report(encode_texts(read_table(spark, sf_dir, "documents"), path), path)
