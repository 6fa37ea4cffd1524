"""Benchmark passages in training documents: find the words they cover, and remove them.

The benchmark's word windows go to every task as sorted arrays of hashes; each document's
own windows are looked up in them, and a hit counts only if the words themselves agree.
The table has a bounded size: a larger benchmark is handled in parts, one pass over
the documents for each.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.filters import drop_documents, keep_where, text_key
from quarry.llm.shipping import ship_package
from quarry.llm.words import LETTER_OR_DIGIT, LOWER, Texts, Words, split_words, text_slices, windows
from quarry.session import checkpoint_root
from quarry.sources.tables import read_table

#: Characters of benchmark text looked for in one pass; bounds what is sent to the tasks.
PART_CHARS = 16 << 20
_FILTER_BITS = 22
#: Hit windows whose items a task remembers.
_REMEMBERED = 10_000


class WindowIndex:
    """The word windows of benchmark items as arrays sorted by hash, which take about 30
    bytes a word. The texts are kept once, to check hits against the words themselves."""

    def __init__(self, items: list[tuple[int | None, str]], length: int):
        self.ids = [item for item, _ in items]
        data, starts, ends, found = [], [], [], []
        n_bytes = n_words = 0
        for texts in text_slices(pa.array([text for _, text in items], pa.large_string())):
            words = split_words(texts, LETTER_OR_DIGIT)
            counts = np.diff(words.rows)
            row = np.repeat(np.arange(len(counts)), counts)
            for size in np.unique(np.minimum(counts[counts > 0], length)).tolist():
                codes = windows(words.hashes, size)
                at = np.arange(len(codes))
                at = at[(np.minimum(counts, length)[row[at]] == size) & (at + size <= words.rows[1:][row[at]])]
                found.append((codes[at], (at + n_words).astype(np.int32), np.full(len(at), size, np.int32), (row[at] + texts.first).astype(np.int32)))
            data.append(LOWER[texts.data])
            starts.append((words.starts + n_bytes).astype(np.int32))
            ends.append((words.ends + n_bytes).astype(np.int32))
            n_bytes, n_words = n_bytes + len(texts.data), n_words + len(words.starts)
        none = np.zeros(0, np.int32)
        codes, at, size, owner = (np.concatenate(c) for c in zip(*found)) if found else (none.astype(np.uint64), none, none, none)
        order = np.argsort(codes, kind="stable")
        self.codes, self.at, self.size, self.owner = codes[order], at[order], size[order], owner[order]
        self.texts = Texts(0, np.concatenate(data or [none.astype(np.uint8)]), none)
        self.words = Words(none, np.concatenate(starts or [none]), np.concatenate(ends or [none]), none)
        self.lengths = np.unique(size).tolist()
        self.filter = np.zeros(1 << _FILTER_BITS, dtype=bool)
        self.filter[codes >> np.uint64(64 - _FILTER_BITS)] = True
        self.recent: dict[int, dict[bytes, set]] = {}

    def items(self, low: int, high: int) -> dict[bytes, set]:
        """Item ids by words, for the windows from ``low`` to ``high``, which share a hash."""
        found = self.recent.get(low)
        if found is None:
            found = defaultdict(set)
            for at, size, owner in zip(*(a[low:high].tolist() for a in (self.at, self.size, self.owner))):
                found[run_of_words(self.texts, self.words, at, size)].add(self.ids[owner])
            if len(self.recent) >= _REMEMBERED:
                self.recent.clear()
            self.recent[low] = found
        return found

    def hits(self, texts: Texts, words: Words) -> Iterator[tuple[int, int, set]]:
        """(first word, words, item ids) of every window that occurs inside one row."""
        row_ends = np.repeat(words.rows[1:], np.diff(words.rows))
        for size in self.lengths:
            codes = windows(words.hashes, size)
            near = np.flatnonzero(self.filter[codes >> np.uint64(64 - _FILTER_BITS)])
            near = near[near + size <= row_ends[near]]
            low, high = (np.searchsorted(self.codes, codes[near], side=side) for side in ("left", "right"))
            for i in np.flatnonzero(high > low).tolist():
                at = int(near[i])
                owners = self.items(int(low[i]), int(high[i])).get(run_of_words(texts, words, at, size))
                if owners:
                    yield at, size, owners


def run_of_words(texts: Texts, words: Words, at: int, size: int) -> bytes:
    """The lower-case words themselves, joined by spaces."""
    return b" ".join([LOWER[texts.data[words.starts[i]: words.ends[i]]].tobytes() for i in range(at, at + size)])


def find_windows(texts: Texts, index: WindowIndex) -> tuple[np.ndarray, dict[int, list[list[int]]], dict[int, set]]:
    """The number of words of each row, and by row the spans and item ids found in it."""
    words = split_words(texts, LETTER_OR_DIGIT)
    spans, items = defaultdict(list), defaultdict(set)
    for at, size, owners in index.hits(texts, words):
        row = int(np.searchsorted(words.rows, at, side="right")) - 1
        start = at - int(words.rows[row])
        if spans[row] and spans[row][-1][1] >= start >= spans[row][-1][0]:
            spans[row][-1][1] = max(spans[row][-1][1], start + size)
        else:
            spans[row].append([start, start + size])
        items[row] |= owners
    return np.diff(words.rows), spans, items


def _scan(docs: DataFrame, index: WindowIndex) -> DataFrame:
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch.column("text")):
                n_words, spans, items = find_windows(texts, index)
                n = len(texts.bounds) - 1
                old = batch.slice(texts.first, n)
                new_spans = [(s or []) + spans.get(i, []) for i, s in enumerate(old.column("spans").to_pylist())]
                new_items = [sorted({*(s or []), *(x for x in items.get(i, ()) if x is not None)}) for i, s in enumerate(old.column("items").to_pylist())]
                yield pa.RecordBatch.from_arrays(
                    [old.column("doc_id"), old.column("text"), pa.array(n_words),
                     pa.array(new_spans, pa.list_(pa.list_(pa.int32()))), pa.array(new_items, pa.list_(pa.int64()))],
                    names=["doc_id", "text", "n_words", "spans", "items"])

    return docs.mapInArrow(scan, "doc_id long, text string, n_words long, spans array<array<int>>, items array<long>")


def _items_and_parts(benchmark: DataFrame) -> tuple[DataFrame, int]:
    """The item_id and text of items with text, and the number of parts to look for them in."""
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text")).where("text IS NOT NULL")
    chars = items.agg(F.sum(F.length("text") + 16)).first()[0] or 0  # an id takes room as well
    return items, int(chars // PART_CHARS) + 1


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, length: int = 13) -> DataFrame:
    """Find where benchmark windows of ``length`` words occur in documents.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z
    lower-cased; an item with fewer words is one window. Returns each input row's
    doc_id, text, n_words, spans (first word and word after the last, of every covered
    stretch; they may overlap) and items (ids of the items found, ascending). NULL and
    empty texts have no words; items without text are never found, and the hits of an
    item without id count but are not listed. Other columns are ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    items, parts = _items_and_parts(benchmark)
    found = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"),
                        F.lit(None).cast("array<array<int>>").alias("spans"), F.lit(None).cast("array<long>").alias("items"))
    for part in range(parts):
        if part:
            checkpoint_root(spark)
            found = found.checkpoint()
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).collect()
        found = _scan(found, WindowIndex([(r[0], r[1]) for r in rows], length))
    return found


def covered_words(spans: list[list[int]]) -> int:
    """Words inside at least one span."""
    covered, end = 0, 0
    for a, b in sorted(spans):
        covered += max(0, b - max(a, end))
        end = max(end, b)
    return covered


def contamination(hits: DataFrame, share: int = 20) -> DataFrame:
    """Per document: n_words, n_hit (words inside an occurring window), n_items,
    items_sha256 (of the sorted, comma-joined item ids) and contaminated: some word is
    hit, and at least one in ``share`` words."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_hit = np.array([covered_words(s) for s in batch.column("spans").to_pylist()], dtype=np.int64)
            items = batch.column("items").to_pylist()
            joined = [",".join(sorted(map(str, x))).encode() for x in items]
            n_words = batch.column("n_words").to_numpy()
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n_words), pa.array(n_hit), pa.array([len(x) for x in items], pa.int64()),
                 pa.array([hashlib.sha256(x).hexdigest() for x in joined]), pa.array((n_hit > 0) & (share * n_hit >= n_words))],
                names=["doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated"])

    return hits.select("doc_id", "n_words", "spans", "items").mapInArrow(
        digest, "doc_id long, n_words long, n_hit long, n_items long, items_sha256 string, contaminated boolean")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, length: int = 13, share: int = 20) -> DataFrame:
    """Keep the documents that are not contaminated, with all columns. If the benchmark fits in
    one part, each text is judged where it is read, without a shuffle of the documents."""
    items, parts = _items_and_parts(benchmark)
    if parts > 1:
        hits = benchmark_hits(docs, benchmark, length).where(F.size("spans") > 0)
        covered = F.size(F.array_distinct(F.flatten(F.transform("spans", lambda s: F.sequence(s[0], s[1] - 1)))))
        return drop_documents(docs, text_key(hits.where(share * covered >= F.col("n_words"))))
    ship_package(docs.sparkSession)
    index = WindowIndex([(r[0], r[1]) for r in items.collect()], length)

    def clean(column: pa.Array) -> np.ndarray:
        kept = np.ones(len(column), dtype=bool)
        for texts in text_slices(column):
            n_words, spans, _ = find_windows(texts, index)
            for row, found in spans.items():
                kept[texts.first + row] = share * covered_words(found) < n_words[row]
        return kept

    return keep_where(docs, clean)


def document_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How far benchmark passages cover each document."""
    return contamination(benchmark_hits(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark")))
