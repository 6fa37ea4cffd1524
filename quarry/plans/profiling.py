"""Data-quality profiling of the shellfish measurements and the customer export.

Every job stacks the profiled columns into a long ``(column_name, value)`` table
and answers the statistic for all columns in one grouped pass (see
``operators.profile``). NULL and NaN are missing; exact repeated rows count as
often as they occur. The ``*_SQL`` constants state the same results in DuckDB SQL
over tables of the same names and are used by the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.scalars import is_missing
from quarry.operators import profile as pr
from quarry.sources.tables import read_table

# The seven shell measures and the ring count, the numeric columns of the regression table.
MEASURES = ["length", "diameter", "height", "whole_weight", "shucked_weight", "viscera_weight", "shell_weight"]
NUMERIC = MEASURES + ["rings"]
TEXT = ["sex", "station"]
KEY = pr.KEY


def shells(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "shell_measures")


def _stack_sql(cols: list[str], table: str = "shell_measures") -> str:
    return "\n  UNION ALL ".join(
        f"SELECT '{c}' AS column_name, CASE WHEN isnan(CAST({c} AS DOUBLE)) THEN NULL "
        f"ELSE CAST({c} AS DOUBLE) END AS value FROM {table}" for c in cols)


def _text_stack_sql(cols: list[str], table: str) -> str:
    return "\n  UNION ALL ".join(
        f"SELECT '{c}' AS column_name, CAST(\"{c}\" AS VARCHAR) AS value FROM {table}" for c in cols)


def schema_info(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each column with its 1-based position, Spark type name and the number of rows
    where it is neither NULL nor NaN, counted in one pass."""
    df = shells(spark, sf_dir)
    fields = df.schema.fields
    counts = df.agg(*[F.count_if(~is_missing(f.name, f.dataType)).alias(f"c{i}") for i, f in enumerate(fields)])
    rows = F.array(*[F.struct(F.lit(i + 1).alias("position"), F.lit(f.name).alias("column_name"),
                              F.lit(f.dataType.simpleString()).alias("data_type"),
                              F.col(f"c{i}").cast("bigint").alias("non_null")) for i, f in enumerate(fields)])
    return counts.select(F.inline(rows))


def summary_stats_exact(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count, mean, sample deviation, min, exact non-interpolated quartiles and max
    of every numeric column."""
    long = pr.stack_numeric(shells(spark, sf_dir), NUMERIC)
    mom = pr.numeric_moments(long)
    qs = pr.exact_quantiles(pr.value_counts(long), [0.25, 0.5, 0.75], ["q1", "median", "q3"], interpolate=False)
    return mom.join(qs, KEY, "left").select(KEY, "count", "mean", "stddev", "min", "q1", "median", "q3", "max")


SUMMARY_STATS_EXACT_SQL = f"""
WITH long AS ({_stack_sql(NUMERIC)}),
ranked AS (
  SELECT column_name, value, row_number() OVER (PARTITION BY column_name ORDER BY value) AS rn,
         count(*) OVER (PARTITION BY column_name) AS n
  FROM long WHERE value IS NOT NULL
), q AS (
  SELECT column_name,
         min(value) FILTER (WHERE rn >= greatest(ceil(0.25 * n), 1)) AS q1,
         min(value) FILTER (WHERE rn >= greatest(ceil(0.5 * n), 1)) AS median,
         min(value) FILTER (WHERE rn >= greatest(ceil(0.75 * n), 1)) AS q3
  FROM ranked GROUP BY column_name
)
SELECT l.column_name, count(value) AS count, avg(value) AS mean, stddev_samp(value) AS stddev,
       min(value) AS min, any_value(q.q1) AS q1, any_value(q.median) AS median, any_value(q.q3) AS q3,
       max(value) AS max
FROM long l LEFT JOIN q USING (column_name) GROUP BY l.column_name"""


def summary_stats_approx(spark: SparkSession, sf_dir: str) -> DataFrame:
    """As ``summary_stats_exact`` with quartiles from mergeable quantile sketches:
    one aggregation pass, no sort, for tables too large to rank exactly."""
    long = pr.stack_numeric(shells(spark, sf_dir), NUMERIC)
    mom = pr.numeric_moments(long)
    qs = pr.approx_quantiles(long, [0.25, 0.5, 0.75], ["q1", "median", "q3"])
    return mom.join(qs, KEY, "left").select(KEY, "count", "mean", "stddev", "min", "q1", "median", "q3", "max")


DESCRIBE_NUMERIC = ["specimen_id"] + NUMERIC


def describe_all(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Describe numeric columns (count, mean, std, min, interpolated quartiles, max)
    and text columns (count, distinct, most frequent value and its count)."""
    df = shells(spark, sf_dir)
    long = pr.stack_numeric(df, DESCRIBE_NUMERIC)
    mom = pr.numeric_moments(long)
    qs = pr.exact_quantiles(pr.value_counts(long), [0.25, 0.5, 0.75], ["q25", "q50", "q75"], interpolate=True)
    null_s, null_l = F.lit(None).cast("string"), F.lit(None).cast("bigint")
    numeric = mom.join(qs, KEY, "left").select(
        KEY, "count", null_l.alias("unique"), null_s.alias("top"), null_l.alias("freq"),
        "mean", F.col("stddev").alias("std"), "min", "q25", "q50", "q75", "max")
    tcounts = pr.value_counts(pr.stack_text(df, TEXT))
    best = F.min(F.struct((-F.col("cnt")).alias("neg"), F.col("value").alias("value")))
    text = tcounts.groupBy(KEY).agg(F.sum("cnt").alias("count"), F.count(F.lit(1)).alias("unique"),
                                    best.alias("_b"))
    null_d = F.lit(None).cast("double")
    text = text.select(KEY, F.col("count").cast("bigint"), F.col("unique").cast("bigint"),
                       F.col("_b.value").alias("top"), (-F.col("_b.neg")).cast("bigint").alias("freq"),
                       *[null_d.alias(c) for c in ["mean", "std", "min", "q25", "q50", "q75", "max"]])
    # A text column with no present value still gets its row.
    names = spark.range(1).select(F.explode(F.array(*[F.lit(c) for c in TEXT])).alias(KEY))
    text = names.join(text, KEY, "left").select(
        KEY, F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
        F.coalesce("unique", F.lit(0)).cast("bigint").alias("unique"), *text.columns[3:])
    return numeric.unionByName(text)


DESCRIBE_ALL_SQL = f"""
WITH long AS ({_stack_sql(DESCRIBE_NUMERIC)}),
num AS (
  SELECT column_name, count(value) AS count, CAST(NULL AS BIGINT) AS unique, CAST(NULL AS VARCHAR) AS top,
         CAST(NULL AS BIGINT) AS freq, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min,
         quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS q50, quantile_cont(value, 0.75) AS q75,
         max(value) AS max
  FROM long GROUP BY column_name
), tlong AS ({_text_stack_sql(TEXT, "shell_measures")}),
tc AS (SELECT column_name, value, count(*) AS c FROM tlong WHERE value IS NOT NULL GROUP BY ALL),
top AS (
  SELECT column_name, value, c FROM tc
  QUALIFY row_number() OVER (PARTITION BY column_name ORDER BY c DESC, value) = 1
), txt AS (
  SELECT n.column_name, CAST(coalesce(sum(tc.c), 0) AS BIGINT) AS count, count(tc.value) AS unique
  FROM (SELECT DISTINCT column_name FROM tlong) n LEFT JOIN tc USING (column_name) GROUP BY n.column_name
)
SELECT * FROM num
UNION ALL
SELECT t.column_name, t.count, t.unique, top.value, top.c, NULL, NULL, NULL, NULL, NULL, NULL, NULL
FROM txt t LEFT JOIN top USING (column_name)"""


def column_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Missing share, distinct count, zeros, negatives, moments, skewness, excess
    kurtosis, min, interpolated median and max of every numeric column."""
    long = pr.stack_numeric(shells(spark, sf_dir), NUMERIC)
    mom = pr.numeric_moments(long)
    counts = pr.value_counts(long)
    distinct = counts.groupBy(KEY).agg(F.count(F.lit(1)).alias("distinct"))
    med = pr.exact_quantiles(counts, [0.5], ["median"], interpolate=True)
    return (mom.join(distinct, KEY, "left").join(med, KEY, "left").select(
        KEY, "rows", "missing", (F.col("missing") / F.col("rows")).alias("missing_share"),
        F.coalesce("distinct", F.lit(0)).cast("bigint").alias("distinct"), "zeros", "negatives",
        "mean", "stddev", "skewness", "kurtosis", "min", "median", "max"))


COLUMN_PROFILE_SQL = f"""
WITH long AS ({_stack_sql(NUMERIC)}),
m AS (
  SELECT column_name, count(*) AS rows, count(*) - count(value) AS missing, count(DISTINCT value) AS "distinct",
         count(*) FILTER (WHERE value = 0) AS zeros, count(*) FILTER (WHERE value < 0) AS negatives,
         avg(value) AS mean, stddev_samp(value) AS stddev, var_pop(value) AS m2, min(value) AS min,
         quantile_cont(value, 0.5) AS median, max(value) AS max
  FROM long GROUP BY column_name
), c AS (
  SELECT l.column_name, avg(power(value - m.mean, 3)) AS m3, avg(power(value - m.mean, 4)) AS m4
  FROM long l JOIN m USING (column_name) WHERE value IS NOT NULL GROUP BY l.column_name
)
SELECT m.column_name, CAST(rows AS BIGINT) AS rows, CAST(missing AS BIGINT) AS missing, missing / rows AS missing_share,
       CAST("distinct" AS BIGINT) AS "distinct", CAST(zeros AS BIGINT) AS zeros, CAST(negatives AS BIGINT) AS negatives,
       mean, stddev,
       CASE WHEN m2 > 0 THEN m3 / power(m2, 1.5) END AS skewness,
       CASE WHEN m2 > 0 THEN m4 / (m2 * m2) - 3 END AS kurtosis,
       min, median, max
FROM m LEFT JOIN c USING (column_name)"""


def column_histogram(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ten equal-width bins between each numeric column's minimum and maximum."""
    return pr.equal_width_histogram(pr.stack_numeric(shells(spark, sf_dir), NUMERIC), 10)


def _histogram_sql() -> str:
    w = "(hi - lo) / 10"
    steps = " + ".join(f"CASE WHEN value >= lo + {b} * {w} THEN 1 ELSE 0 END" for b in range(1, 10))
    return f"""
WITH long AS ({_stack_sql(NUMERIC)}),
b AS (SELECT column_name, min(value) AS lo, max(value) AS hi FROM long WHERE value IS NOT NULL GROUP BY ALL),
grid AS (SELECT column_name, lo, hi, bin FROM b, (SELECT unnest(range(10)) AS bin) g WHERE hi > lo OR bin = 0),
assigned AS (
  SELECT column_name, CASE WHEN hi = lo THEN 0 ELSE {steps} END AS bin
  FROM long JOIN b USING (column_name) WHERE value IS NOT NULL
)
SELECT g.column_name, CAST(g.bin AS INTEGER) AS bin, g.lo + g.bin * (g.hi - g.lo) / 10 AS lower,
       CASE WHEN g.hi = g.lo THEN g.lo ELSE g.lo + (g.bin + 1) * (g.hi - g.lo) / 10 END AS upper,
       CAST(count(a.bin) AS BIGINT) AS count
FROM grid g LEFT JOIN assigned a ON a.column_name = g.column_name AND a.bin = g.bin
GROUP BY ALL"""


COLUMN_HISTOGRAM_SQL = _histogram_sql()


def subscriber_text_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]


def value_frequencies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten most common values of each text column of the customer export, with
    counts and shares of all rows; values compare exactly as stored."""
    df = read_table(spark, sf_dir, "subscribers")
    long = pr.stack_text(df, subscriber_text_columns(df))
    rows = long.groupBy(KEY).agg(F.count(F.lit(1)).alias("_rows"))
    top = pr.top_values(pr.value_counts(long), 10)
    # One row per text column: a fixed, small broadcast.
    return top.join(F.broadcast(rows), KEY).select(
        KEY, F.col("rank").cast("int"), "value", F.col("cnt").alias("count"),
        (F.col("cnt") / F.col("_rows")).alias("share"))


def _value_frequencies_sql() -> str:
    cols = ["customerID", "gender", "Partner", "Dependents", "PhoneService", "MultipleLines", "InternetService",
            "OnlineSecurity", "OnlineBackup", "DeviceProtection", "TechSupport", "StreamingTV", "StreamingMovies",
            "Contract", "PaperlessBilling", "PaymentMethod", "TotalCharges", "Churn"]
    return f"""
WITH long AS ({_text_stack_sql(cols, "subscribers")}),
c AS (SELECT column_name, value, count(*) AS c FROM long WHERE value IS NOT NULL GROUP BY ALL)
SELECT column_name, CAST(row_number() OVER (PARTITION BY column_name ORDER BY c DESC, value) AS INTEGER) AS rank,
       value, CAST(c AS BIGINT) AS count, c / (SELECT count(*) FROM subscribers) AS share
FROM c QUALIFY rank <= 10"""


VALUE_FREQUENCIES_SQL = _value_frequencies_sql()


def correlation_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pearson correlation of every ordered pair of numeric columns over rows where
    both are present."""
    return pr.pearson_matrix(shells(spark, sf_dir), NUMERIC)


def _correlation_sql() -> str:
    def v(c: str) -> str:
        return f"CASE WHEN isnan(CAST({c} AS DOUBLE)) THEN NULL ELSE CAST({c} AS DOUBLE) END"
    parts = []
    for a in NUMERIC:
        for b in NUMERIC:
            parts.append(f"""SELECT '{a}' AS column_a, '{b}' AS column_b, count(*) AS rows,
  CASE WHEN count(*) >= 2 AND var_pop(x) > 0 AND var_pop(y) > 0 THEN corr(x, y) END AS corr
FROM (SELECT {v(a)} AS x, {v(b)} AS y FROM shell_measures) WHERE x IS NOT NULL AND y IS NOT NULL""")
    return "\nUNION ALL ".join(parts)


CORRELATION_MATRIX_SQL = _correlation_sql()


def rank_correlation_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Spearman correlation of every ordered pair of numeric columns, with average
    ranks for ties, each pair ranked over its rows where both are present."""
    return pr.spearman_matrix(shells(spark, sf_dir), NUMERIC)


def duplicate_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every distinct row that occurs more than once, with its number of occurrences.
    Grouping treats NULL as equal to NULL and NaN as equal to NaN."""
    df = shells(spark, sf_dir)
    return (df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("occurrences"))
              .where(F.col("occurrences") > 1))


DUPLICATE_ROWS_SQL = """
SELECT *, count(*) AS occurrences FROM shell_measures GROUP BY ALL HAVING count(*) > 1"""


ALERT_NUMERIC = ["specimen_id"] + NUMERIC


def quality_alerts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Alerts per column: CONSTANT, UNIQUE, MISSING (> 5%), ZEROS (> 10% of rows),
    SKEWED (|skewness| > 1) and HIGH_CORRELATION (|Pearson| > 0.9 with another
    measure), each with the value that triggered it."""
    df = shells(spark, sf_dir)
    nlong = pr.stack_numeric(df, ALERT_NUMERIC)
    num = pr.numeric_moments(nlong)
    ndist = pr.value_counts(nlong).groupBy(KEY).agg(F.count(F.lit(1)).alias("distinct"))
    num = num.join(ndist, KEY, "left").select(
        KEY, "rows", "count", "missing", "zeros", "skewness", F.coalesce("distinct", F.lit(0)).alias("distinct"))
    tlong = pr.stack_text(df, TEXT)
    tstat = tlong.groupBy(KEY).agg(F.count(F.lit(1)).alias("rows"), F.count("value").alias("count"))
    tdist = pr.value_counts(tlong).groupBy(KEY).agg(F.count(F.lit(1)).alias("distinct"))
    null_l, null_d = F.lit(None).cast("bigint"), F.lit(None).cast("double")
    txt = tstat.join(tdist, KEY, "left").select(
        KEY, "rows", "count", (F.col("rows") - F.col("count")).alias("missing"), null_l.alias("zeros"),
        null_d.alias("skewness"), F.coalesce("distinct", F.lit(0)).alias("distinct"))
    corr = pr.pearson_matrix(df, NUMERIC).where(F.col("column_a") != F.col("column_b"))
    top_corr = corr.groupBy(F.col("column_a").alias(KEY)).agg(F.max(F.abs("corr")).alias("max_corr"))
    stats = num.unionByName(txt).join(top_corr, KEY, "left")

    def share(c: str):
        return F.col(c) / F.col("rows")

    def alert(name: str, cond, value):
        return F.when(cond, F.struct(F.lit(name).alias("alert"), value.cast("double").alias("value")))

    alerts = F.array(
        alert("CONSTANT", F.col("distinct") == 1, F.lit(1.0)),
        alert("UNIQUE", (F.col("count") > 0) & (F.col("distinct") == F.col("count")), F.col("distinct")),
        alert("MISSING", share("missing") > 0.05, share("missing")),
        alert("ZEROS", share("zeros") > 0.10, share("zeros")),
        alert("SKEWED", F.abs("skewness") > 1, F.col("skewness")),
        alert("HIGH_CORRELATION", F.col("max_corr") > 0.9, F.col("max_corr")),
    )
    return stats.select(KEY, F.explode(F.filter(alerts, lambda x: x.isNotNull())).alias("_a")).select(
        KEY, "_a.alert", "_a.value")
