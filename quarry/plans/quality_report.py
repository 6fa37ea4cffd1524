"""One data-quality report over shell measurements: table shape, column profiles,
histograms, text value frequencies, correlations, repeated rows and alerts,
stacked into a single long table so it can be stored, compared between runs
and filtered by section.

Every section is one of the profiling jobs; the report only reshapes their
outputs to ``section, column_name, item, value, label``. Each section is a few
rows per column, so the union is small whatever the table size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import profile as pr
from quarry.plans import profiling
from quarry.sources.tables import read_table

PROFILE_METRICS = ["rows", "missing", "missing_share", "distinct", "zeros", "negatives", "mean", "stddev",
                   "skewness", "kurtosis", "min", "median", "max"]
TOP_VALUES = 10


def _rows(section: str, column: F.Column, item: F.Column, value: F.Column, label: F.Column | None = None):
    return [F.lit(section).alias("section"), column.cast("string").alias("column_name"),
            item.cast("string").alias("item"), value.cast("double").alias("value"),
            (label if label is not None else F.lit(None)).cast("string").alias("label")]


def shape_section(shells: DataFrame) -> DataFrame:
    return shells.agg(F.count(F.lit(1)).alias("n")).select(
        F.explode(F.array(
            F.struct(F.lit("rows").alias("k"), F.col("n").cast("double").alias("v")),
            F.struct(F.lit("columns").alias("k"), F.lit(float(len(shells.columns))).alias("v")))).alias("s")
    ).select(*_rows("table", F.lit(None), F.col("s.k"), F.col("s.v")))


def profile_section(profile: DataFrame) -> DataFrame:
    casted = profile.select("column_name", *[F.col(m).cast("double").alias(m) for m in PROFILE_METRICS])
    long = casted.unpivot("column_name", PROFILE_METRICS, "metric", "v")
    return long.select(*_rows("profile", F.col("column_name"), F.col("metric"), F.col("v")))


def histogram_section(hist: DataFrame) -> DataFrame:
    label = F.format_string("[%s, %s]", F.col("lower").cast("string"), F.col("upper").cast("string"))
    return hist.select(*_rows("histogram", F.col("column_name"), F.concat(F.lit("bin "), F.col("bin")),
                              F.col("count"), label))


def frequency_section(shells: DataFrame, cols: list[str], n: int = TOP_VALUES) -> DataFrame:
    long = pr.stack_text(shells, cols)
    top = pr.top_values(pr.value_counts(long), n)
    return top.select(*_rows("frequency", F.col(pr.KEY), F.concat(F.lit("rank "), F.col("rank")),
                             F.col("cnt"), F.col("value")))


def correlation_section(corr: DataFrame) -> DataFrame:
    return corr.select(*_rows("correlation", F.col("column_a"), F.col("column_b"), F.col("corr")))


def duplicate_section(dups: DataFrame) -> DataFrame:
    summary = dups.agg(F.count(F.lit(1)).alias("groups"), F.sum("occurrences").alias("rows"))
    return summary.select(F.explode(F.array(
        F.struct(F.lit("repeated rows").alias("k"), F.col("groups").cast("double").alias("v")),
        F.struct(F.lit("rows in repeated groups").alias("k"), F.coalesce(F.col("rows"), F.lit(0)).cast("double")
                 .alias("v")))).alias("s")).select(*_rows("duplicates", F.lit(None), F.col("s.k"), F.col("s.v")))


def alert_section(alerts: DataFrame) -> DataFrame:
    return alerts.select(*_rows("alert", F.col("column_name"), F.col("alert"), F.col("value")))


def abalone_data_quality_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The full quality report of the shell table as ``section, column_name, item,
    value, label`` rows."""
    shells = read_table(spark, sf_dir, "shell_measures")
    parts = [
        shape_section(shells),
        profile_section(profiling.column_profile(spark, sf_dir)),
        histogram_section(profiling.column_histogram(spark, sf_dir)),
        frequency_section(shells, profiling.TEXT),
        correlation_section(profiling.correlation_matrix(spark, sf_dir)),
        duplicate_section(profiling.duplicate_rows(spark, sf_dir)),
        alert_section(profiling.quality_alerts(spark, sf_dir)),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
