"""Text quality by a generalised additive model with pairwise interactions.

Each feature of a text has a lookup table over its bins, and some pairs of features
have a small two-way table. Boosting visits the features in turn and adds a shallow
tree on the one feature to its table, so the sum stays readable feature by feature.
Scoring a text is a sum of table entries.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.filters import keep_where
from quarry.llm.shipping import ship_package
from quarry.llm.training_rows import held_out, labelled_texts
from quarry.llm.words import NOT_SPACE, Texts, split_words, text_slices
from quarry.sources.tables import read_table

#: Labelled documents learned from, at most (about half of each label).
TRAINING_ROWS = 20_000
BINS, PAIR_BINS, PAIRS = 48, 8, 10
ROUNDS, PAIR_ROUNDS, RATE, PENALTY = 120, 60, 0.15, 5.0

FEATURES = ["log_words", "word_length", "longest_word", "letters", "digits", "upper_case", "symbols", "odd_symbols",
            "non_ascii", "words_per_line", "distinct_words", "repeated_next", "capitalised_words", "closing_marks",
            "short_words", "symbol_words"]

_KINDS = np.zeros((256, 6), dtype=bool)  # letters, digits, upper case, marks, rarer marks, non-ASCII
_KINDS[[*range(65, 91), *range(97, 123), *range(128, 256)], 0] = True
_KINDS[48:58, 1] = _KINDS[65:91, 2] = True
_KINDS[list(b".,;:!?'\"()-"), 3] = True
_KINDS[33:127, 4] = True
_KINDS[:, 4] &= ~(_KINDS[:, 0] | _KINDS[:, 1] | _KINDS[:, 3])
_KINDS[128:, 5] = True


def _per_row(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    sums = np.concatenate(([0], np.cumsum(values, dtype=np.int64)))
    return sums[bounds[1:]] - sums[bounds[:-1]]


def text_features(texts: Texts) -> np.ndarray:
    """One row of FEATURES for each text; all zero without words."""
    words = split_words(texts, NOT_SPACE)
    n = np.diff(words.rows)
    some = np.maximum(n, 1)
    chars = np.maximum(np.diff(texts.bounds), 1)
    letters, digits, upper, marks, odd, wide = (_per_row(_KINDS[:, k][texts.data], texts.bounds) for k in range(6))
    lines = _per_row(texts.data == 10, texts.bounds) + 1
    sizes = words.ends - words.starts
    row = np.repeat(np.arange(len(n)), n)
    longest = np.zeros(len(n), dtype=np.int64)
    np.maximum.at(longest, row, sizes)
    order = np.lexsort((words.hashes, row))
    new = np.ones(len(order), dtype=bool)
    new[1:] = (words.hashes[order][1:] != words.hashes[order][:-1]) | (row[order][1:] != row[order][:-1])
    distinct = np.bincount(row[order][new], minlength=len(n))
    again = np.zeros(len(row), dtype=bool)
    again[1:] = (words.hashes[1:] == words.hashes[:-1]) & (row[1:] == row[:-1])
    first, last = texts.data[words.starts], texts.data[words.ends - 1]
    out = np.column_stack([
        np.log1p(n), letters / some, np.log1p(longest), letters / chars, digits / chars, upper / np.maximum(letters, 1),
        marks / some, odd / some, wide / chars, np.log1p(n / lines), distinct / some,
        _per_row(again, words.rows) / some, _per_row(_KINDS[:, 2][first], words.rows) / some,
        _per_row(np.isin(last, list(b".!?")), words.rows) / some, _per_row(sizes <= 3, words.rows) / some,
        _per_row(_KINDS[:, 4][last], words.rows) / some])
    return np.where(n[:, None] > 0, out, 0.0)


@dataclass
class AdditiveModel:
    """Bin edges, one table for each feature, and two-way tables for chosen pairs."""

    base: float
    edges: list[np.ndarray]
    tables: np.ndarray
    pairs: list[tuple[int, int]]
    pair_tables: np.ndarray

    def bins(self, x: np.ndarray) -> np.ndarray:
        return np.column_stack([np.searchsorted(e, x[:, j], side="right") for j, e in enumerate(self.edges)])

    def score(self, x: np.ndarray) -> np.ndarray:
        """The chance of label 1, from 0 to 1."""
        b = self.bins(x)
        total = self.base + self.tables[np.arange(b.shape[1]), b].sum(axis=1)
        for k, (i, j) in enumerate(self.pairs):
            total += self.pair_tables[k][b[:, i] * PAIR_BINS // BINS, b[:, j] * PAIR_BINS // BINS]
        return 1 / (1 + np.exp(-total))


def _best_cut(g: np.ndarray, h: np.ndarray) -> tuple[float, int]:
    """Gain and place of the best split of ordered bins with gradients g and weights h."""
    gl, hl = np.cumsum(g)[:-1], np.cumsum(h)[:-1]
    gain = gl**2 / (hl + PENALTY) + (g.sum() - gl) ** 2 / (h.sum() - hl + PENALTY)
    at = int(np.argmax(gain)) if len(gain) else 0
    return (float(gain[at]) if len(gain) else -1.0) - g.sum() ** 2 / (h.sum() + PENALTY), at + 1


def _shallow_tree(g: np.ndarray, h: np.ndarray) -> np.ndarray:
    """A step for each bin: up to four leaves, by two levels of splits."""
    parts = [slice(0, len(g))]
    for _ in range(2):
        parts = [p for part in parts for p in _halves(g, h, part)]
    out = np.zeros(len(g))
    for part in parts:
        out[part] = g[part].sum() / (h[part].sum() + PENALTY)
    return out


def _halves(g: np.ndarray, h: np.ndarray, part: slice) -> list[slice]:
    gain, at = _best_cut(g[part], h[part])
    return [slice(part.start, part.start + at), slice(part.start + at, part.stop)] if gain > 1e-9 else [part]


def fit(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> AdditiveModel:
    """Cyclic boosting: first the single features, then the pairs that help most."""
    features = x.shape[1]
    w = weight / weight.mean() if len(weight) else weight
    base = float(np.log(((w * y).sum() + 1) / ((w * (1 - y)).sum() + 1)))
    edges = [np.unique(np.quantile(x[:, j], np.linspace(0, 1, BINS + 1)[1:-1])) if len(x) else np.zeros(0) for j in range(features)]
    model = AdditiveModel(base, edges, np.zeros((features, BINS)), [], np.zeros((0, PAIR_BINS, PAIR_BINS)))
    if not len(x):
        return model
    b, total = model.bins(x), np.full(len(x), base)

    def slopes() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return w * (y - p), w * p * (1 - p)

    for _ in range(ROUNDS):
        for j in range(features):
            g, h = slopes()
            step = RATE * _shallow_tree(np.bincount(b[:, j], g, BINS), np.bincount(b[:, j], h, BINS))
            model.tables[j] += step
            total += step[b[:, j]]

    coarse = b * PAIR_BINS // BINS
    cells = {p: coarse[:, p[0]] * PAIR_BINS + coarse[:, p[1]] for p in combinations(range(features), 2)}
    g, h = slopes()
    gains = {p: (np.bincount(c, g, PAIR_BINS**2) ** 2 / (np.bincount(c, h, PAIR_BINS**2) + PENALTY)).sum() for p, c in cells.items()}
    model.pairs = sorted(gains, key=gains.get, reverse=True)[:PAIRS]
    model.pair_tables = np.zeros((len(model.pairs), PAIR_BINS, PAIR_BINS))
    for _ in range(PAIR_ROUNDS):
        for k, pair in enumerate(model.pairs):
            g, h = slopes()
            g, h = (np.bincount(cells[pair], v, PAIR_BINS**2).reshape(PAIR_BINS, PAIR_BINS) for v in (g, h))
            step = np.zeros_like(g)
            for rows in _halves(g.sum(axis=1), h.sum(axis=1), slice(0, PAIR_BINS)):
                for columns in _halves(g[rows].sum(axis=0), h[rows].sum(axis=0), slice(0, PAIR_BINS)):
                    step[rows, columns] = RATE * g[rows, columns].sum() / (h[rows, columns].sum() + PENALTY)
            model.pair_tables[k] += step
            total += step.ravel()[cells[pair]]
    return model


def _feature_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        x = np.concatenate([text_features(t) for t in text_slices(batch.column("text"))] or [np.zeros((0, len(FEATURES)))])
        yield pa.RecordBatch.from_arrays([batch.column("y"), batch.column("weight"), pa.array([r.tobytes() for r in x], pa.binary())],
                                         names=["y", "weight", "x"])


def train_quality_model(docs: DataFrame, labels: DataFrame) -> AdditiveModel:
    """Fit the model on labelled documents that are not held out. Without any, every
    text scores 0.5."""
    ship_package(docs.sparkSession)
    rows = (labelled_texts(docs, labels, "quality", TRAINING_ROWS).select("y", "weight", "text")
            .mapInArrow(_feature_rows, "y int, weight double, x binary").toArrow().to_pandas().sort_values(["x", "y"]))
    x = np.frombuffer(b"".join(rows["x"]), dtype=np.float64).reshape(-1, len(FEATURES))
    return fit(x, rows["y"].to_numpy(np.float64), rows["weight"].to_numpy(np.float64))


def quality_scores(column: pa.Array, model: AdditiveModel) -> np.ndarray:
    return np.concatenate([model.score(text_features(t)) for t in text_slices(column)] or [np.zeros(0)])


def classify_quality(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """Score every document: doc_id, held_out, score and predicted (1 from ``threshold`` on).

    One row for each input row. NULL and empty texts are scored as texts without words;
    a row without doc_id is not held out. Other columns are ignored.
    """
    model = train_quality_model(docs, labels)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            s = quality_scores(batch.column("text"), model)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("held_out"), pa.array(s), pa.array((s >= threshold).astype(np.int32))],
                                             names=["doc_id", "held_out", "score", "predicted"])

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), held_out().alias("held_out"), F.col("text").cast("string").alias("text"))
            .mapInArrow(score, "doc_id long, held_out boolean, score double, predicted int"))


def drop_low_quality(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """Keep the documents that score at least ``threshold``, with all columns."""
    model = train_quality_model(docs, labels)
    return keep_where(docs, lambda texts: quality_scores(texts, model) >= threshold)


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The quality of every document."""
    return classify_quality(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"))
