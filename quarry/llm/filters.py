"""Taking documents out of a table while keeping all of its columns."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def keep_where(docs: DataFrame, decide: Callable[[pa.Array], np.ndarray]) -> DataFrame:
    """Keep the rows whose text ``decide`` answers with true, with all columns. Only texts
    are sent to Python, and only answers come back."""

    @F.arrow_udf("boolean")
    def keep(text: pa.Array) -> pa.Array:
        return pa.array(decide(text))

    return docs.where(keep(F.col("text").cast("string")))


def text_key(docs: DataFrame) -> DataFrame:
    """Columns gone_id and gone_key, which tell documents that share a doc_id apart."""
    return docs.select(F.col("doc_id").cast("long").alias("gone_id"), F.xxhash64(F.col("text").cast("string")).alias("gone_key"))


def drop_documents(docs: DataFrame, gone: DataFrame) -> DataFrame:
    """The rows of ``docs`` that are not in ``gone`` (gone_id and gone_key)."""
    same = docs["doc_id"].cast("long").eqNullSafe(gone["gone_id"]) & (F.xxhash64(docs["text"].cast("string")) == gone["gone_key"])
    return docs.join(gone, same, "left_anti")
