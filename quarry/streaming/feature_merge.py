"""Keeping a customer attribute table current from a stream of attribute changes.

Beside each attribute the table stores which change set it. Merging then means taking the
later one of two values, which gives the same table for any order of arrival, any batches
and any number of repeats, so a batch that is replayed after a restart does no harm.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.plans.feature_store import ATTRIBUTES, KEY, OLD_AND_CHANGES_SQL, attribute_table, reject_null_keys
from quarry.plans.features import subscribers
from quarry.session import unique_name, work_dir
from quarry.sources.tables import publish_table, replace_published
from quarry.streaming.jobs import file_stream, run_to_end

CHANGES_SCHEMA = T.StructType([
    T.StructField("update_id", T.LongType()),
    T.StructField("customerID", T.StringType()),
    T.StructField("updated_at", T.TimestampType()),
    T.StructField("gender", T.StringType()),
    T.StructField("Contract", T.StringType()),
    T.StructField("PaymentMethod", T.StringType()),
    T.StructField("MonthlyCharges", T.DoubleType()),
    T.StructField("tenure", T.IntegerType()),
    T.StructField("source", T.StringType()),
])
# The column that keeps, for each attribute, the time and id of the change that set it.
SET_BY = "set_by"


def _dated(attribute: str, by: Column) -> Column:
    """An attribute's value that compares by the change that set it."""
    return F.struct(by.getField("updated_at"), by.getField("update_id"), F.col(attribute).alias("value"))


def with_change_marks(table: DataFrame, attributes: Sequence[str] = ATTRIBUTES) -> DataFrame:
    """A table that no change has touched yet, with empty marks."""
    unset = F.struct(*[F.struct(F.lit(None).cast("timestamp").alias("updated_at"), F.lit(None).cast("long").alias("update_id")).alias(a) for a in attributes])
    return table.withColumns({"updated_at": F.lit(None).cast("timestamp"), SET_BY: unset})


def merge_marked(table: DataFrame, changes: DataFrame, key: str = KEY, attributes: Sequence[str] = ATTRIBUTES) -> DataFrame:
    """``table`` after ``changes``: each attribute has the value of the last change, by
    ``updated_at`` and ``update_id``, that ever carried it."""
    by = F.struct("updated_at", "update_id")
    latest = changes.groupBy(key).agg(F.max("updated_at").alias("n_updated_at"), *[
        F.max(F.when(F.col(a).isNotNull(), _dated(a, by))).alias(f"n_{a}") for a in attributes])
    # Both sides have one row for each key. Missing sides are NULL, which greatest() skips.
    stored = table.select(key, F.col("updated_at").alias("o_updated_at"), *[_dated(a, F.col(f"{SET_BY}.{a}")).alias(f"o_{a}") for a in attributes])
    merged = stored.join(latest, key, "full_outer").select(
        key, F.greatest("o_updated_at", "n_updated_at").alias("updated_at"), *[F.greatest(f"o_{a}", f"n_{a}").alias(a) for a in attributes])
    marks = F.struct(*[F.struct(F.col(f"{a}.updated_at"), F.col(f"{a}.update_id")).alias(a) for a in attributes])
    return merged.select(key, *[F.col(f"{a}.value").alias(a) for a in attributes], "updated_at", marks.alias(SET_BY))


def merge_stream(stream: DataFrame, name: str, versions: str, checkpoint: str) -> None:
    """Merge each micro-batch into the stored table ``name``.

    A merge writes a new folder below ``versions`` before the table points there, so readers
    see the table before or after a batch, and a failed merge leaves it as it was. Files are
    as few as the table needs, however many batches there were. Earlier folders stay for
    readers that still use them. A batch with a NULL key fails before anything is written."""
    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        reject_null_keys(batch, KEY)
        merged = merge_marked(spark.table(name), batch).hint("rebalance")
        replace_published(spark, merged, name, f"{versions}/batch-{batch_id}-{uuid.uuid4().hex[:12]}")

    run_to_end(stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint))


def churn_feature_merge_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The customer attribute table after a stream of attribute changes was merged into it."""
    base, name = work_dir(spark, "attribute-stream"), unique_name("churn.attributes")
    publish_table(spark, with_change_marks(attribute_table(subscribers(spark, sf_dir))), name, f"{base}/start")
    merge_stream(file_stream(spark, sf_dir, "account_updates", CHANGES_SCHEMA), name, f"{base}/versions", f"{base}/checkpoint")
    return spark.table(name).select(KEY, *ATTRIBUTES, "updated_at")


CHURN_FEATURE_MERGE_STREAM_SQL = OLD_AND_CHANGES_SQL + f""",
latest AS (SELECT "{KEY}", max(updated_at) AS updated_at, {", ".join(
    f'arg_max("{a}", (updated_at, update_id)) FILTER (WHERE "{a}" IS NOT NULL) AS "{a}"' for a in ATTRIBUTES)} FROM ch GROUP BY 1)
SELECT coalesce(o."{KEY}", l."{KEY}") AS "{KEY}", {", ".join(f'coalesce(l."{a}", o."{a}") AS "{a}"' for a in ATTRIBUTES)}, l.updated_at
FROM old o FULL OUTER JOIN latest l ON l."{KEY}" = o."{KEY}\""""
