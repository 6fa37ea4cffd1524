"""Choosing the rows that classifiers learn from."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_UNIT = 1 << 30


def held_out() -> Column:
    """True for the fifth of the documents that no classifier learns from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))


def bounded_sample(rows: DataFrame, by: str, size: int) -> DataFrame:
    """About ``size`` rows in all, the same number for each value of ``by``, or all of a
    value's rows if it has fewer. Rows are chosen by a hash of doc_id, so every run
    takes the same ones. Adds ``weight``: how many rows a chosen one stands for."""
    counts = {r[0]: r[1] for r in rows.groupBy(by).count().collect()}
    share = size / max(1, len(counts))
    chance = F.lit(0.0)
    for value, n in counts.items():
        chance = F.when(F.col(by) == F.lit(value), F.lit(min(1.0, share / n))).otherwise(chance)
    return (rows.withColumn("chance", chance)
            .where(F.pmod(F.xxhash64(F.lit("training"), F.col("doc_id")), F.lit(_UNIT)) < F.col("chance") * _UNIT)
            .withColumn("weight", F.try_divide(F.lit(1.0), F.col("chance"))).drop("chance"))


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, size: int | None = None) -> DataFrame:
    """Rows doc_id, text, lang, y and weight of labelled documents that are not held out:
    all of them, mixed by their keys, or a bounded sample of about ``size``."""
    chosen = labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col(label).cast("int").alias("y"))
    chosen = chosen.where(F.col("y").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out())
    # A sample has about ``size`` rows, whatever the tables hold. All labels may be many; a merge
    # join deals both tables by key, so that no task has only neighbouring rows.
    chosen = chosen.withColumn("weight", F.lit(1.0)).hint("merge") if size is None else F.broadcast(bounded_sample(chosen, "y", size))
    lang = F.col("lang").cast("string") if "lang" in docs.columns else F.lit(None).cast("string")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), lang.alias("lang"))
    return texts.join(chosen, "doc_id")


def summed(parts: DataFrame) -> dict[int, np.ndarray]:
    """The sum of the packed doubles ``x`` of each ``part``. Tasks add them up, so only one
    array for each part comes back."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, total = None, None
        for batch in batches:
            for x in batch.column("x"):
                x = np.frombuffer(x.as_buffer())
                total = x.copy() if total is None else total + x
            part = batch.column("part")[:1] if batch.num_rows else part
        yield pa.RecordBatch.from_arrays([part, pa.array([total.tobytes()], pa.binary())], names=["part", "x"])

    return {r.part: np.frombuffer(r.x) for r in parts.groupBy("part").applyInArrow(add, "part int, x binary").collect()}
