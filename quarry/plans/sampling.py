"""Reproducible sampling and splitting of tables, plus set difference and head.

Random choices come from ``unit_hash`` of a row key and a seed, so membership and
order are the same for the same seed however the table is partitioned. Exact
split sizes (``ceil(0.2 m)`` test rows, say) come from a seeded permutation: the
rows are ranked by their hash with distributed running totals, so no step sends
the whole table to one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import evaluation as ev
from quarry.operators.ordering import head_rows as _head_rows
from quarry.operators.ordering import seeded_positions
from quarry.sources.tables import read_table

SEED = 42
KEY = "specimen_id"


def shells(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "shell_measures")


def specimens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Distinct specimens. Rows equal in ``specimen_id`` are copies of one another,
    so one row per key is the set of distinct rows."""
    return shells(spark, sf_dir).select(KEY).distinct()


def _hash_sql(seed: int, key: str) -> str:
    return f"CAST(('0x' || substr(md5('{seed}:' || CAST({key} AS VARCHAR)), 1, 8)) AS BIGINT) / 4294967296.0"


def shuffle_rows(spark: SparkSession, sf_dir: str, seed: int = SEED) -> DataFrame:
    """Distinct specimens in a seeded random order, with positions 0..m-1."""
    return seeded_positions(specimens(spark, sf_dir), KEY, seed).select("position", KEY)


SHUFFLE_ROWS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY {_hash_sql(SEED, "specimen_id")}, specimen_id) - 1 AS BIGINT) AS position,
       specimen_id
FROM (SELECT DISTINCT specimen_id FROM shell_measures)"""


def _ceil_frac(m: int, num: int, den: int) -> int:
    """ceil(m * num / den) in exact integer arithmetic."""
    return -(-m * num // den)


def _positions(spark: SparkSession, sf_dir: str, seed: int) -> tuple[DataFrame, int]:
    pos = seeded_positions(specimens(spark, sf_dir), KEY, seed)
    return pos, pos.count()


def split_holdout(spark: SparkSession, sf_dir: str, test_fraction: tuple[int, int] = (2, 10),
                  seed: int = SEED) -> DataFrame:
    """Exactly ceil(f m) randomly chosen specimens are 'test', the rest 'train'.
    ``test_fraction`` is a ratio of integers so the size is exact."""
    pos, m = _positions(spark, sf_dir, seed)
    t = _ceil_frac(m, *test_fraction)
    return pos.select(KEY, F.when(F.col("position") < t, "test").otherwise("train").alias("part"))


def split_three_way(spark: SparkSession, sf_dir: str, seed: int = SEED) -> DataFrame:
    """t = ceil(0.15 m) specimens 'test', then v = ceil(0.15/0.85 (m - t)) 'valid',
    the rest 'train'."""
    pos, m = _positions(spark, sf_dir, seed)
    t = _ceil_frac(m, 15, 100)
    v = _ceil_frac(m - t, 15, 85)
    p = F.col("position")
    part = F.when(p < t, "test").when(p < t + v, "valid").otherwise("train")
    return pos.select(KEY, part.alias("part"))


def split_shuffled_cuts(spark: SparkSession, sf_dir: str, seed: int = SEED) -> DataFrame:
    """Seeded shuffle, then cuts at floor(0.7 m) and floor(0.85 m)."""
    pos, m = _positions(spark, sf_dir, seed)
    a, b = m * 7 // 10, m * 85 // 100
    p = F.col("position")
    part = F.when(p < a, "train").when(p < b, "valid").otherwise("test")
    return pos.select(KEY, "position", part.alias("part"))


SPLIT_SHUFFLED_CUTS_SQL = f"""
WITH pos AS ({SHUFFLE_ROWS_SQL}), m AS (SELECT count(*) AS m FROM pos)
SELECT specimen_id, position,
       CASE WHEN position < (m.m * 7) // 10 THEN 'train' WHEN position < (m.m * 85) // 100 THEN 'valid'
            ELSE 'test' END AS part
FROM pos, m"""


NORTH_REEF = "north-reef"


def except_distinct(spark: SparkSession, sf_dir: str, station: str = NORTH_REEF) -> DataFrame:
    """Distinct rows of the shell table that equal no row from ``station``.

    ``subtract`` is EXCEPT DISTINCT (NULL equals NULL, NaN equals NaN); because the
    right side is a filter of the same scan, the optimizer turns it into a negated
    filter plus one distinct aggregation rather than a join.
    """
    a = shells(spark, sf_dir)
    return a.subtract(a.where(F.col("station") == F.lit(station)))


EXCEPT_DISTINCT_SQL = """
SELECT * FROM shell_measures EXCEPT SELECT * FROM shell_measures WHERE station = 'north-reef'"""


def head_rows(spark: SparkSession, sf_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` articles in key order (a top-n, not a sort of the table)."""
    return _head_rows(read_table(spark, sf_dir, "news_articles"), "article_id", n)


HEAD_ROWS_SQL = "SELECT * FROM news_articles ORDER BY article_id LIMIT 5"

# Stand-in ring predictor: intercept and slope on shell weight.
STAND_IN_INTERCEPT = 2.0
STAND_IN_SLOPE = 30.0


def regression_error(spark: SparkSession, sf_dir: str) -> DataFrame:
    """MSE and RMSE of the stand-in predictor over rows with rings and shell weight."""
    df = shells(spark, sf_dir)
    ok = df.where(F.col("rings").isNotNull() & F.col("shell_weight").isNotNull()
                  & ~F.isnan("shell_weight") & ~F.isnan(F.col("rings").cast("double")))
    scored = ok.select("rings", (F.lit(STAND_IN_INTERCEPT) + F.lit(STAND_IN_SLOPE) * F.col("shell_weight"))
                       .alias("prediction"))
    return ev.regression_error(scored, "rings", "prediction")


REGRESSION_ERROR_SQL = """
SELECT count(*) AS rows, avg(power(rings - (2.0 + 30.0 * shell_weight), 2)) AS mse,
       sqrt(avg(power(rings - (2.0 + 30.0 * shell_weight), 2))) AS rmse
FROM shell_measures
WHERE rings IS NOT NULL AND shell_weight IS NOT NULL AND NOT isnan(shell_weight)"""
