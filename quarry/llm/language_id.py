"""Language of a text: its family first, then a vote of linear support vector machines
that each separate two languages of that family.

Texts are counts of hashed byte trigrams, with everything but letters read as a space.
Far languages are easy to tell apart by one model for all; close ones get models that
learn only what separates the two. Tasks train machines on each block of their documents,
and the model is the mean of them. Some documents of each language are in every block, so
that a table sorted by language also has something to separate.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.shipping import ship_package
from quarry.llm.training_rows import bounded_sample, held_out, summed
from quarry.llm.words import LOWER, Texts, text_slices
from quarry.sources.tables import read_table

#: A task's own documents in a block, and those that are in every block, about.
BLOCK_ROWS, COMMON_ROWS = 1_000, 200
BUCKETS = 4096
STEPS, PENALTY = 300, 1e-4
UNKNOWN = "und"

#: Language families by ISO 639-1 code. A language that is not listed is its own family.
FAMILIES = {
    "germanic": "af da de en fy is lb nb nl nn no sv yi",
    "romance": "ca es fr gl it la oc pt ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "turkic": "az kk ky tr tt ug uz",
    "indo-aryan": "bn gu hi mr ne pa si ur",
    "uralic": "et fi hu",
    "malayo-polynesian": "id jv mg ms tl",
}
FAMILY_OF = {lang: family for family, langs in FAMILIES.items() for lang in langs.split()}

_LETTERS = LOWER.copy()
_LETTERS[[i for i in range(128) if not chr(i).isalpha()]] = 32


def trigram_buckets(texts: Texts) -> np.ndarray:
    """The bucket of the three bytes that start at each byte; the ends of rows are spaces."""
    data = np.concatenate((_LETTERS[texts.data], [32, 32])).astype(np.uint32)
    second, third = data[1:-1].copy(), data[2:].copy()
    ends = texts.bounds[1:]
    second[ends[ends > 0] - 1] = third[ends[ends > 0] - 1] = 32
    third[ends[ends > 1] - 2] = 32
    code = data[:-2] | (second << np.uint32(8)) | (third << np.uint32(16))
    return (code * np.uint32(2654435761)) >> np.uint32(32 - 12)


@dataclass
class LanguageModel:
    """One family model for each family, and one model for each pair inside a family."""

    families: list[str] = field(default_factory=list)
    members: dict[str, list[str]] = field(default_factory=dict)
    pairs: list[tuple[str, str]] = field(default_factory=list)
    weights: np.ndarray = field(default_factory=lambda: np.zeros((BUCKETS, 0), np.float32))
    biases: np.ndarray = field(default_factory=lambda: np.zeros(0))

    def predict(self, texts: Texts) -> tuple[list[str], np.ndarray]:
        """The language of each text and how sure it is, from 0 to 1."""
        n = len(texts.bounds) - 1
        if not self.families:
            return [UNKNOWN] * n, np.zeros(n)
        buckets, margins = trigram_buckets(texts), np.empty((n, len(self.biases)))
        size = np.maximum(np.diff(texts.bounds), 1)
        for k in range(len(self.biases)):
            sums = np.concatenate(([0.0], np.cumsum(self.weights[:, k][buckets], dtype=np.float64)))
            margins[:, k] = (sums[texts.bounds[1:]] - sums[texts.bounds[:-1]]) / size + self.biases[k]
        sure = 1 / (1 + np.exp(-4 * margins))
        best = np.argmax(margins[:, : len(self.families)], axis=1)
        langs, scores = [], np.empty(n)
        for i, f in enumerate(best):
            members = self.members[self.families[f]]
            votes = dict.fromkeys(members, 0.0)
            for k, (a, b) in enumerate(self.pairs, start=len(self.families)):
                if a in votes:
                    votes[a] += sure[i, k]
                    votes[b] += 1 - sure[i, k]
            lang = max(members, key=votes.get)
            langs.append(lang)
            inside = votes[lang] / (len(members) - 1) if len(members) > 1 else 1.0
            scores[i] = inside * (sure[i, f] if len(self.families) > 1 else 1.0)
        return langs, scores


def _machines(x: np.ndarray, side: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Linear support vector machines (squared hinge loss) by accelerated descent. Each column
    of ``side`` is a machine: 1 and -1 for the rows to separate, 0 for others. Weights are
    sums of rows, so descent needs only the products of rows."""
    share = sum((side == s) * np.float32(0.5) / np.maximum(1, (side == s).sum(axis=0)).astype(np.float32) for s in (1, -1))
    products = x @ x.T
    rate = 1 / (1 + share.T @ np.diag(products))
    w, v = np.zeros(side.shape, np.float32), np.zeros(side.shape, np.float32)
    bias = drift = np.zeros(side.shape[1], np.float32)
    for step in range(STEPS):
        slack = np.maximum(0, 1 - side * (products @ v + drift)) * side * share
        new_w, new_bias = v + rate * (slack - np.float32(PENALTY) * v), drift + rate * slack.sum(axis=0)
        pace = np.float32(step / (step + 3))
        v, drift = new_w + pace * (new_w - w), new_bias + pace * (new_bias - bias)
        w, bias = new_w, new_bias
    return x.T @ w, bias


def fit_block(counts: np.ndarray, side: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Weights and biases of all machines from one row of trigram shares for each text."""
    scale = (1 / np.sqrt(np.einsum("ij,ij->j", counts, counts) / len(counts) + 1e-7) / np.sqrt(counts.shape[1])).astype(np.float32)
    weights, biases = _machines(counts * scale, side)
    return weights * scale[:, None], biases


def _shares(column: pa.Array) -> np.ndarray:
    rows = np.zeros((len(column), BUCKETS), np.float32)
    for texts in text_slices(column):
        buckets = trigram_buckets(texts)
        for i, (a, b) in enumerate(zip(texts.bounds[:-1], texts.bounds[1:]), start=texts.first):
            rows[i] = np.bincount(buckets[a:b], minlength=BUCKETS) / max(1, b - a)
    return rows


def _packed_shares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        x = [row.astype(np.float16).tobytes() for row in _shares(batch.column("text"))]
        yield pa.RecordBatch.from_arrays([batch.column("lang"), pa.array(x, pa.binary())], names=["lang", "x"])


def train_language_model(docs: DataFrame) -> LanguageModel:
    """Fit the model on all documents that have a language and are not held out. A table without
    a lang column has nothing to learn from."""
    if "lang" not in docs.columns:
        return LanguageModel()
    ship_package(docs.sparkSession)
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("lang").cast("string").alias("lang"), F.col("text").cast("string").alias("text"))
    rows = rows.where("lang IS NOT NULL AND text IS NOT NULL AND doc_id IS NOT NULL").where(~held_out())
    known = sorted(r[0] for r in rows.select("lang").distinct().collect())
    if not known:
        return LanguageModel()
    members: dict[str, list[str]] = {}
    for lang in known:
        members.setdefault(FAMILY_OF.get(lang, lang), []).append(lang)
    families = sorted(members)
    pairs = [p for f in families for p in combinations(members[f], 2)]
    sides = {lang: [1 if lang in members[f] else -1 for f in families] + [(lang == a) - (lang == b) for a, b in pairs] for lang in known}
    common = bounded_sample(rows, "lang", COMMON_ROWS).select("lang", "text").mapInArrow(_packed_shares, "lang string, x binary").toArrow().to_pandas().sort_values(["lang", "x"])
    common_x = np.frombuffer(b"".join(common["x"]), dtype=np.float16).reshape(-1, BUCKETS)
    common_langs = common["lang"].tolist()

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(families) + len(pairs), BUCKETS + 2))
        for batch in batches:
            for low in range(0, batch.num_rows, BLOCK_ROWS):
                own = batch.slice(low, BLOCK_ROWS)
                side = np.array([sides[lang] for lang in common_langs + own.column("lang").to_pylist()], np.float32)
                weights, biases = fit_block(np.concatenate((common_x, _shares(own.column("text"))), dtype=np.float32), side)
                # A block without one of the two sides says nothing about what separates them.
                use = (side > 0).any(axis=0) & (side < 0).any(axis=0)
                total += own.num_rows * use[:, None] * np.column_stack((weights.T, biases, np.ones(len(use))))
        some = np.flatnonzero(total[:, -1])
        yield pa.RecordBatch.from_arrays([pa.array(some, pa.int32()), pa.array([total[k].tobytes() for k in some], pa.binary())], names=["part", "x"])

    sums = summed(rows.select("lang", "text").mapInArrow(fit, "part int, x binary"))
    fitted = np.array([sums[k][:-1] / sums[k][-1] if k in sums else np.zeros(BUCKETS + 1) for k in range(len(families) + len(pairs))])
    return LanguageModel(families, members, pairs, fitted[:, :-1].T.astype(np.float32), fitted[:, -1])


def identify_languages(docs: DataFrame) -> DataFrame:
    """Predict the language of every document: doc_id, held_out, lang_pred, score.

    One row for each input row. Texts that are NULL or hold no letter are ``und`` with
    score 0, as is every text when no document has a language to learn from.
    """
    model = train_language_model(docs)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs, scores = [], []
            for texts in text_slices(batch.column("text")):
                found, sure = model.predict(texts)
                langs += found
                scores.append(sure)
            score = np.concatenate(scores or [np.zeros(0)])
            for i, text in enumerate(batch.column("text")):
                if not any(map(str.isalpha, text.as_py() or "")):
                    langs[i], score[i] = UNKNOWN, 0.0
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("held_out"), pa.array(langs, pa.string()), pa.array(score)],
                                             names=["doc_id", "held_out", "lang_pred", "score"])

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), held_out().alias("held_out"), F.col("text").cast("string").alias("text"))
            .mapInArrow(predict, "doc_id long, held_out boolean, lang_pred string, score double"))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document."""
    return identify_languages(read_table(spark, sf_dir, "documents"))
