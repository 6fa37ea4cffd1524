"""Tables that grow by micro-batches, yet keep few files.

Each micro-batch is written to a folder of its own. Every tenth one also merges the last
ten folders into a larger one, every hundredth merges ten of those, and so on. Which
folders hold the first n batches follows from the digits of n: 237 batches are two folders
of a hundred, three of ten and seven single ones. So nothing keeps a list of them, readers
of earlier folders go on undisturbed, and a batch that is replayed writes the same again.

Merged folders stand beside the table. Single ones stay where they are, for whoever still
reads them; those older than the longest-running reader can be removed at any time.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Folders that are merged into one.
FAN_IN = 10


def folders_of(batches: int) -> list[tuple[int, int]]:
    """(level, number) of the folders that together hold the first ``batches`` batches; one
    of level k holds FAN_IN ** k batches."""
    found, level = [], 0
    while batches:
        above, single = divmod(batches, FAN_IN)
        found += [(level, above * FAN_IN + i) for i in range(single)]
        batches, level = above, level + 1
    return found


def _path(table: str, level: int, number: int) -> str:
    return f"{table}-merged/level={level}/run={number}" if level else f"{table}/batch_id={number}"


def _read(spark: SparkSession, table: str, schema: T.StructType, folders: Sequence[tuple[int, int]]) -> DataFrame:
    rows = spark.createDataFrame([], schema)
    for base, merged in ((table, False), (f"{table}-merged", True)):
        paths = [_path(table, level, number) for level, number in folders if bool(level) == merged]
        if paths:
            rows = rows.unionByName(spark.read.schema(schema).option("basePath", base).parquet(*paths).select(*schema.names))
    return rows


def read_batches(spark: SparkSession, table: str, schema: T.StructType, batches: int) -> DataFrame:
    """The rows of the first ``batches`` micro-batches of ``table``."""
    return _read(spark, table, schema, folders_of(batches))


def committed_batches(spark: SparkSession, checkpoint: str) -> int:
    """How many micro-batches a stream has finished. Its checkpoint keeps a file for each of
    the last ones, named by number."""
    commits = spark.read.format("binaryFile").load(f"{checkpoint}/commits")
    last = commits.agg(F.max(F.regexp_extract("path", r"(\d+)$", 1).try_cast("long"))).first()[0]
    return 0 if last is None else last + 1


def write_batch(rows: DataFrame, table: str, batch_id: int, partition: str | None = None,
                reduce: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> None:
    """Write ``rows`` as micro-batch ``batch_id`` of ``table``, partitioned by the column
    ``partition``, and merge the folders that this batch completes. ``reduce`` may shrink
    what is written, if reducing reduced rows again loses nothing."""
    spark, schema = rows.sparkSession, rows.schema

    def write(part: DataFrame, path: str) -> None:
        # Rebalancing gathers a partition's rows into few files and still splits a busy one.
        part = reduce(part).hint("rebalance", *([partition] if partition else []))
        part.write.mode("overwrite").partitionBy(*([partition] if partition else [])).parquet(path)

    write(rows, _path(table, 0, batch_id))
    level, number = 0, batch_id
    while number % FAN_IN == FAN_IN - 1:
        parts = [(level, n) for n in range(number - FAN_IN + 1, number + 1)]
        level, number = level + 1, number // FAN_IN
        write(_read(spark, table, schema, parts), _path(table, level, number))
