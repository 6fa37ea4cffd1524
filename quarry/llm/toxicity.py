"""Toxic texts by a convolutional classifier over hashed word embeddings.

A word's embedding is the sum of rows for the whole word and for its first bytes, so
inflected forms of a stem look alike. Filters of several widths slide over the words,
the strongest answer of each filter counts, and a logistic unit weighs them. Each
language has its own threshold, which is moved to a score of 0.5.

All labelled documents that are not held out are learned from. They are joined with their
labels once and stored. In each epoch every task goes on training from the common model
over its own rows, and the mean of the changes is the next model.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.filters import keep_where
from quarry.llm.language_id import LanguageModel, train_language_model
from quarry.llm.shipping import ship_package
from quarry.llm.training_rows import held_out, labelled_texts, summed
from quarry.llm.words import LETTER_OR_DIGIT, Texts, mixed, split_words, text_slices
from quarry.session import work_dir
from quarry.sources.tables import read_table

#: Labelled documents in a stored file, about; a task trains on one file or more.
FILE_ROWS = 5_000
#: Leading bytes that also have an embedding; 0 stands for the whole word.
PREFIXES = (0, 4, 5, 7)
BUCKET_BITS = 20
WIDTHS, FILTERS, SIZE = (1, 2, 3), 6, 8
EPOCHS, BATCH, RATE = 4, 32, 0.05
#: Embeddings that are added up together when the changes of all tasks are.
CHUNK = 4096
#: Signed root of the G-test statistic from which a bucket gets an embedding.
EVIDENCE = 3.0


def word_buckets(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """A row of buckets for each word, and where each text's words start."""
    words = split_words(texts, LETTER_OR_DIGIT)
    out = np.empty((len(words.hashes), len(PREFIXES)), dtype=np.int32)
    for k, size in enumerate(PREFIXES):
        codes = words.hashes
        if size:
            codes = np.zeros(len(words.starts), dtype=np.uint64)
            for at in range(size):
                place = np.minimum(words.starts + at, words.ends - 1)
                byte = np.where(words.starts + at < words.ends, texts.data[place] | 32, 0)
                codes = codes << np.uint64(8) | byte.astype(np.uint64)
            codes = mixed(codes + (np.uint64(size) << np.uint64(56)) + np.uint64(1))
        out[:, k] = codes >> np.uint64(64 - BUCKET_BITS)
    return out, words.rows


def _best(values: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """The largest value of each column within each text; 0 for texts without words."""
    out = np.zeros((len(rows) - 1, values.shape[1]), dtype=np.float32)
    some = rows[1:] > rows[:-1]
    if some.any():
        out[some] = np.maximum.reduceat(values, rows[:-1][some], axis=0)
    return np.maximum(out, 0)


@dataclass
class ToxicityModel:
    """Row 0 of ``embeddings`` is the empty word; ``row_of`` gives a bucket's row."""

    row_of: np.ndarray
    embeddings: np.ndarray
    filters: list[np.ndarray]
    biases: list[np.ndarray]
    output: np.ndarray
    base: np.ndarray
    languages: LanguageModel = field(default_factory=LanguageModel)
    thresholds: dict[str, float] = field(default_factory=dict)

    def embed(self, words: np.ndarray) -> np.ndarray:
        """The embedding of each word, given as its rows of ``embeddings``."""
        total = np.zeros((len(words), SIZE), dtype=np.float32)
        for k in range(words.shape[1]):
            total += self.embeddings[words[:, k]]
        return total

    def convolve(self, x: np.ndarray, rows: np.ndarray) -> list[np.ndarray]:
        """For each width, every filter's answer at each word; words past a text's end are empty."""
        out = []
        ends = np.repeat(rows[1:], np.diff(rows)) if len(x) else np.zeros(0, int)
        for width, filters, bias in zip(WIDTHS, self.filters, self.biases):
            z = x @ filters[0] + bias
            for k in range(1, width):
                inside = np.flatnonzero(np.arange(len(x)) + k < ends)
                z[inside] += x[inside + k] @ filters[k]
            out.append(z)
        return out

    def logits(self, words: np.ndarray, rows: np.ndarray) -> np.ndarray:
        best = [_best(z, rows) for z in self.convolve(self.embed(words), rows)]
        return np.concatenate(best, axis=1) @ self.output + self.base

    def score(self, texts: Texts) -> np.ndarray:
        """From 0 to 1, with the threshold of the text's own language at 0.5."""
        langs, _ = self.languages.predict(texts)
        shift = np.array([self.thresholds.get(lang, self.thresholds.get("", 0.0)) for lang in langs])
        buckets, rows = word_buckets(texts)
        return 1 / (1 + np.exp(-np.clip(self.logits(self.row_of[buckets], rows) - shift, -60, 60)))


def evidence(seen: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """How strongly a bucket's presence speaks for (+) or against (-) label 1, from the
    number of texts of label 0 and 1 with each bucket and in all."""
    total, share = seen.sum(axis=0), rows[1] / max(1, rows.sum())
    with np.errstate(divide="ignore", invalid="ignore"):
        g = 2 * sum(np.where(s > 0, s * np.log(s / (total * p)), 0) for s, p in zip(seen, (1 - share, share)))
    return np.sign(seen[1] - total * share) * np.sqrt(np.maximum(np.nan_to_num(g), 0))


def new_model(buckets: np.ndarray, start: np.ndarray) -> ToxicityModel:
    """A model with an embedding for each of ``buckets``, whose first number is ``start``."""
    rng = np.random.default_rng(7)
    row_of = np.zeros(1 << BUCKET_BITS, dtype=np.int32)
    row_of[buckets] = np.arange(1, len(buckets) + 1)
    embeddings = np.zeros((len(buckets) + 1, SIZE), dtype=np.float32)
    embeddings[1:] = rng.normal(0, 0.02, (len(buckets), SIZE))
    embeddings[1:, 0] += start
    filters = [rng.normal(0, 0.1, (w, SIZE, FILTERS)).astype(np.float32) for w in WIDTHS]
    for f in filters:
        f[:, 0, :] = np.abs(f[:, 0, :]) + 0.5 / len(f)
    return ToxicityModel(row_of, embeddings, filters, [np.full(FILTERS, -0.2, np.float32) for _ in WIDTHS],
                         np.full(FILTERS * len(WIDTHS), 0.3, np.float32), np.full(1, -1.0, np.float32))


def slopes(model: ToxicityModel, docs: list[np.ndarray], y: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """The rows of embeddings that a batch of texts changes, their slopes, and those of the
    filters, biases, output and base."""
    words, rows = np.concatenate(docs), np.concatenate(([0], np.cumsum([len(d) for d in docs])))
    x, some = model.embed(words), rows[1:] > rows[:-1]
    answers = model.convolve(x, rows)
    best = np.concatenate([_best(z, rows) for z in answers], axis=1)
    error = (y - 1 / (1 + np.exp(-(best @ model.output + model.base)))) / len(docs)
    back = error[:, None] * model.output * (best > 0)
    touched, pulls, of_filters = [np.zeros(0, np.int32)], [np.zeros((0, SIZE))], []
    for w, z in enumerate(answers):
        d = back[:, w * FILTERS: (w + 1) * FILTERS]
        at = np.array([a + z[a:b].argmax(axis=0) if b > a else np.zeros(FILTERS, int) for a, b in zip(rows[:-1], rows[1:])])
        of_filter = np.zeros_like(model.filters[w])
        for k in range(WIDTHS[w]):
            i, f = np.nonzero((d != 0) & (at + k < rows[1:, None]) & some[:, None])
            place, pull = at[i, f] + k, d[i, f][:, None]
            np.add.at(of_filter[k].T, f, pull * x[place])
            touched.append(words[place].ravel())
            pulls.append(np.repeat(pull * model.filters[w][k].T[f], words.shape[1], axis=0))
        of_filters.append(of_filter)
    found, which = np.unique(np.concatenate(touched), return_inverse=True)
    total = np.zeros((len(found), SIZE))
    np.add.at(total, which, np.concatenate(pulls))
    real = found > 0  # row 0 stays empty
    biases = [back[:, w * FILTERS: (w + 1) * FILTERS].sum(axis=0) for w in range(len(WIDTHS))]
    return found[real], total[real], [*of_filters, *biases, error @ best, error.sum(keepdims=True)]


def _parts(model: ToxicityModel) -> list[np.ndarray]:
    return [model.embeddings, *model.filters, *model.biases, model.output, model.base]


def train_epoch(stored: DataFrame, model: ToxicityModel, squares: list[np.ndarray], epoch: int) -> None:
    """Change ``model`` and the ``squares`` of its slopes so far by the mean of what each task
    learns from its rows. An embedding's mean is over the tasks that changed it."""
    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = replace(model, embeddings=model.embeddings.copy(), filters=[f.copy() for f in model.filters],
                      biases=[b.copy() for b in model.biases], output=model.output.copy(), base=model.base.copy())
        parts, sums, rng, learned = _parts(own), [s.copy() for s in squares], np.random.default_rng(epoch), False
        for batch in batches:
            docs, y = _words(batch.column("x")), batch.column("y").to_numpy(zero_copy_only=False)
            order = rng.permutation(len(docs))
            for low in range(0, len(order), BATCH):
                some = order[low: low + BATCH]
                rows, pull, others = slopes(own, [docs[i] for i in some], y[some])
                sums[0][rows] += pull**2
                parts[0][rows] += RATE * pull / np.sqrt(sums[0][rows])
                for p, s, g in zip(parts[1:], sums[1:], others):
                    s += g * g
                    p += RATE * g / np.sqrt(s)
                learned = True
        if learned:
            grown = [[new - old for new, old in zip(*pair)] for pair in ((parts, _parts(model)), (sums, squares))]
            packed = [np.concatenate([[1.0], *(g.ravel() for g in kind[1:])]) for kind in grown]
            out = [(-1, np.concatenate(packed))]
            changed = grown[1][0].any(axis=1, keepdims=True)
            table = np.concatenate([changed, grown[0][0], grown[1][0]], axis=1, dtype=np.float64)
            out += [(low, table[low: low + CHUNK]) for low in range(0, len(table), CHUNK) if changed[low: low + CHUNK].any()]
            yield pa.RecordBatch.from_arrays([pa.array([o[0] for o in out], pa.int32()), pa.array([o[1].tobytes() for o in out], pa.binary())], names=["part", "x"])

    found = summed(stored.where("NOT aside").select("y", "x").mapInArrow(learn, "part int, x binary"))
    if -1 in found:
        for kind, total in zip((_parts(model), squares), np.split(found.pop(-1), 2)):
            places = np.cumsum([1, *(p.size for p in kind[1:])])
            for p, low, high in zip(kind[1:], places[:-1], places[1:]):
                p += (total[low:high] / total[0]).reshape(p.shape)
    for low, total in found.items():
        total = total.reshape(-1, 1 + 2 * SIZE)
        mean = total[:, 1:] / np.maximum(total[:, :1], 1)
        model.embeddings[low: low + CHUNK] += mean[:, :SIZE]
        squares[0][low: low + CHUNK] += mean[:, SIZE:]


def best_threshold(logits: np.ndarray, y: np.ndarray, weight: np.ndarray) -> float:
    """The logit that errs least by weight; midway between its neighbours."""
    order = np.argsort(logits)
    z, y, weight = logits[order], y[order], weight[order]
    below, above = np.cumsum(np.where(y == 1, weight, 0)), np.cumsum(np.where(y == 0, weight, 0))
    errors = np.concatenate(([above[-1]], below + above[-1] - above))
    edges = np.concatenate(([z[0] - 1], (z[1:] + z[:-1]) / 2, [z[-1] + 1]))
    least = np.flatnonzero(errors <= errors.min() + 1e-9)
    return float(edges[least[len(least) // 2]])


def without_long_gaps(words: np.ndarray) -> np.ndarray:
    """Leave out words without embeddings after as many of them in a row as the widest filter
    covers. No filter's strongest answer changes."""
    place = np.arange(len(words))
    last = np.maximum.accumulate(np.where(words.any(axis=1), place, -1))
    return words[place - last <= max(WIDTHS)]


def _words(column: pa.Array) -> list[np.ndarray]:
    return [np.frombuffer(x.as_buffer(), dtype=np.int32).reshape(-1, len(PREFIXES)) for x in column]


def store_words(stored: DataFrame, row_of: np.ndarray, path: str) -> DataFrame:
    """Write the words of each text as rows of the model's embeddings, so that no epoch has to
    split texts again."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for texts in text_slices(batch.column("text")):
                buckets, rows = word_buckets(texts)
                words = row_of[buckets]
                out += [without_long_gaps(words[a:b]).tobytes() for a, b in zip(rows[:-1], rows[1:])]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("y", "lang", "aside")), pa.array(out, pa.binary())], names=["y", "lang", "aside", "x"])

    stored.select("y", "lang", "aside", "text").mapInArrow(encode, "y int, lang string, aside boolean, x binary").write.parquet(path)
    return stored.sparkSession.read.parquet(path)


def _presence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The number of texts of label 0 and 1 with each bucket."""
    seen = np.zeros(2 << BUCKET_BITS, dtype=np.int64)
    for batch in batches:
        y = batch.column("y").to_numpy(zero_copy_only=False).astype(np.int64)
        for texts in text_slices(batch.column("text")):
            buckets, rows = word_buckets(texts)
            for label, a, b in zip(y[texts.first:], rows[:-1], rows[1:]):
                seen[np.unique(buckets[a:b]) + (label << BUCKET_BITS)] += 1
    seen = seen.reshape(2, -1)
    some = np.flatnonzero(seen.any(axis=0))
    yield pa.RecordBatch.from_arrays([pa.array(some, pa.int64()), pa.array(seen[0, some]), pa.array(seen[1, some])], names=["bucket", "n0", "n1"])


def telling_buckets(rows: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The buckets with enough evidence for an embedding, and the number that it starts from:
    as far from 0 as both the evidence and the odds allow."""
    n = {r[0]: r[1] for r in rows.groupBy("y").count().collect()}
    n = np.array([n.get(0, 0), n.get(1, 0)])

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen = np.stack([batch.column(c).to_numpy(zero_copy_only=False) for c in ("n0", "n1")]).astype(np.float64)
            strength = evidence(seen, n)
            odds = np.abs(np.log((seen[1] + 0.5) / (n[1] + 1)) - np.log((seen[0] + 0.5) / (n[0] + 1)))
            start = np.sign(strength) * np.minimum(1, np.minimum(np.abs(strength) / 10, odds / 4))
            use = np.abs(strength) >= EVIDENCE
            yield pa.RecordBatch.from_arrays([batch.column("bucket").filter(pa.array(use)), pa.array(start[use])], names=["bucket", "start"])

    seen = rows.select("y", "text").mapInArrow(_presence, "bucket long, n0 long, n1 long").groupBy("bucket").agg(F.sum("n0").alias("n0"), F.sum("n1").alias("n1"))
    found = seen.mapInArrow(choose, "bucket long, start double").toArrow().sort_by("bucket")  # at most one row for each bucket
    return found.column("bucket").to_numpy(), found.column("start").to_numpy()


def set_thresholds(stored: DataFrame, model: ToxicityModel) -> None:
    """Choose the thresholds on the rows put aside, with their logits in steps of a hundredth."""
    def logits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            z = [model.logits(x, np.array([0, len(x)]))[0] for x in _words(batch.column("x"))]
            yield pa.RecordBatch.from_arrays([batch.column("lang"), batch.column("y"), pa.array(np.round(np.clip(z, -60, 60), 2), pa.float64())], names=["lang", "y", "z"])

    found = stored.where("aside").select("lang", "y", "x").mapInArrow(logits, "lang string, y int, z double").groupBy("lang", "y", "z").count().toPandas()
    found = found.sort_values(["z", "y"])
    y, z, n, langs = (found[c].to_numpy() for c in ("y", "z", "count", "lang"))
    if len(set(y)) == 2:
        model.thresholds[""] = best_threshold(z, y, n)
        for lang in {x for x in langs if x is not None}:
            own = langs == lang
            if min(n[own & (y == 1)].sum(), n[own & (y == 0)].sum()) >= 10:
                model.thresholds[lang] = best_threshold(z[own], y[own], n[own])


def train_toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train on four fifths of all labelled documents; set the thresholds on the rest."""
    ship_package(docs.sparkSession)
    rows, path = labelled_texts(docs, labels, "toxic"), work_dir(docs.sparkSession, "toxicity")
    aside = F.pmod(F.xxhash64(F.lit("aside"), F.col("doc_id")), F.lit(5)) == 0
    rows.select("y", "lang", "text", aside.alias("aside")).coalesce(max(1, round(rows.count() / FILE_ROWS))).write.parquet(f"{path}/texts")
    stored = docs.sparkSession.read.parquet(f"{path}/texts")
    model = new_model(*telling_buckets(stored.where("NOT aside")))
    stored = store_words(stored, model.row_of, f"{path}/words")
    squares = [np.full(p.shape, 1e-3, np.float32) for p in _parts(model)]
    for epoch in range(EPOCHS):
        train_epoch(stored, model, squares, epoch)
    set_thresholds(stored, model)
    model.languages = train_language_model(docs)
    return model


def toxicity_scores(column: pa.Array, model: ToxicityModel) -> np.ndarray:
    return np.concatenate([model.score(t) for t in text_slices(column)] or [np.zeros(0)]).astype(np.float64)


def classify_toxicity(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Score every document: doc_id, held_out, score and predicted (1 from ``threshold`` on).

    One row for each input row. NULL and empty texts are scored as texts without words.
    The ``lang`` column, if there is one, serves only to calibrate thresholds; a text's
    own language is predicted from its letters. Other columns are ignored.
    """
    model = train_toxicity_model(docs, labels)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            s = toxicity_scores(batch.column("text"), model)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("held_out"), pa.array(s), pa.array((s >= threshold).astype(np.int32))],
                                             names=["doc_id", "held_out", "score", "predicted"])

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), held_out().alias("held_out"), F.col("text").cast("string").alias("text"))
            .mapInArrow(score, "doc_id long, held_out boolean, score double, predicted int"))


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Keep the documents that score below ``threshold``, with all columns."""
    model = train_toxicity_model(docs, labels)
    return keep_where(docs, lambda texts: toxicity_scores(texts, model) < threshold)


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The toxicity of every document."""
    return classify_toxicity(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"))
