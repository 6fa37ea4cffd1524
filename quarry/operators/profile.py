"""Column profiling as distributed aggregations.

Wide tables are first stacked into a long ``(column_name, value)`` table so that a
single ``groupBy("column_name")`` answers a statistic for every column in one pass,
with map-side partial aggregation. Exact quantiles never gather a column into one
task: values are collapsed to ``(column, value, count)`` and ranked with
distributed running totals (``ordering.running_totals``). Missing means NULL, and
NaN too in floating columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.scalars import present
from quarry.operators.ordering import running_totals
from quarry.operators.selection import top_n_per_group

KEY = "column_name"


def stack_numeric(df: DataFrame, cols: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """One row per (input row, column): ``column_name`` and ``value`` as a double,
    NaN turned into NULL. ``keep`` columns are carried along unchanged."""
    structs = [F.struct(F.lit(c).alias(KEY), present(F.col(c).cast("double")).alias("value")) for c in cols]
    return df.select(*keep, F.inline(F.array(*structs)))


def stack_text(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row per (input row, column): ``column_name`` and the text ``value``."""
    structs = [F.struct(F.lit(c).alias(KEY), F.col(c).cast("string").alias("value")) for c in cols]
    return df.select(F.inline(F.array(*structs)))


def value_counts(long: DataFrame, by: Sequence[str] = (KEY,), value: str = "value") -> DataFrame:
    """``by`` + ``value`` + ``cnt``: how often each present value occurs."""
    return long.where(F.col(value).isNotNull()).groupBy(*by, value).agg(F.count(F.lit(1)).alias("cnt"))


def numeric_moments(long: DataFrame) -> DataFrame:
    """Per column: rows, present count, missing, mean, sample stddev, min, max,
    zeros, negatives, skewness and excess kurtosis (population moments; NULL when
    the population variance is 0)."""
    v = F.col("value")
    flat = F.var_pop(v) == 0
    return long.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(v).alias("count"),
        F.count_if(v.isNull()).alias("missing"),
        F.avg(v).alias("mean"),
        F.stddev_samp(v).alias("stddev"),
        F.min(v).alias("min"),
        F.max(v).alias("max"),
        F.count_if(v == 0).alias("zeros"),
        F.count_if(v < 0).alias("negatives"),
        F.when(~flat, F.skewness(v)).alias("skewness"),
        F.when(~flat, F.kurtosis(v)).alias("kurtosis"),
    )


def exact_quantiles(counts: DataFrame, probs: Sequence[float], names: Sequence[str],
                    interpolate: bool, by: Sequence[str] = (KEY,), value: str = "value",
                    weight: str = "cnt") -> DataFrame:
    """Exact quantiles per group from a ``by, value, weight`` count table.

    Without ``interpolate`` the q-quantile is the smallest value v with at least
    q of the weight at or below v (rank ceil(q*n), at least 1). With it, the
    value is interpolated linearly at 0-based position q*(n-1) of the sorted values.
    """
    by = list(by)
    cum = running_totals(counts, [value], sums=[weight], partition_by=by)
    # One row per group; callers group by column name, so this is a handful of rows.
    totals = counts.groupBy(*by).agg(F.sum(weight).alias("_n"))
    ranked = cum.join(F.broadcast(totals), by)
    c, n, x = F.col(f"cum_{weight}"), F.col("_n"), F.col(value)
    aggs: list[Column] = []
    if not interpolate:
        for p, name in zip(probs, names):
            k = F.greatest(F.ceil(F.lit(p) * n), F.lit(1))
            aggs.append(F.min(F.when(c >= k, x)).alias(name))
        return ranked.groupBy(*by).agg(*aggs)
    for i, p in enumerate(probs):
        h = F.lit(p) * (n - 1)
        aggs += [F.min(F.when(c > F.floor(h), x)).alias(f"_lo{i}"),
                 F.min(F.when(c > F.ceil(h), x)).alias(f"_hi{i}"),
                 F.first(h - F.floor(h)).alias(f"_fr{i}")]
    out = ranked.groupBy(*by).agg(*aggs)
    return out.select(*by, *[
        (F.col(f"_lo{i}") + F.col(f"_fr{i}") * (F.col(f"_hi{i}") - F.col(f"_lo{i}"))).alias(name)
        for i, name in enumerate(names)])


def approx_quantiles(long: DataFrame, probs: Sequence[float], names: Sequence[str],
                     accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles per column (Greenwald-Khanna sketches merged across
    tasks); the rank error is at most count / ``accuracy``."""
    q = F.percentile_approx("value", list(probs), accuracy)
    return long.groupBy(KEY).agg(q.alias("_q")).select(
        KEY, *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def top_values(counts: DataFrame, n: int, by: Sequence[str] = (KEY,), value: str = "value") -> DataFrame:
    """The ``n`` most frequent values per group, ranked by count descending and
    then by value in code-point order; each map task sends at most ``n`` rows per
    group through the shuffle."""
    return top_n_per_group(counts, by, [F.col("cnt").desc(), F.col(value).asc()], n)


def equal_width_histogram(long: DataFrame, bins: int = 10) -> DataFrame:
    """``bins`` equal-width bins per column between its present minimum and
    maximum: bin b covers [lo + b*w, lo + (b+1)*w), the maximum falls in the last
    bin, and every bin is listed. A constant column has one bin with lower = upper."""
    present_vals = long.where(F.col("value").isNotNull())
    bounds = present_vals.groupBy(KEY).agg(F.min("value").alias("lo"), F.max("value").alias("hi"))
    w = (F.col("hi") - F.col("lo")) / F.lit(bins)
    v, lo = F.col("value"), F.col("lo")
    guess = F.floor((v - lo) / w).cast("int")
    # Floating division can land one bin off; compare with the bin's own bounds.
    fixed = (F.when(v < lo + guess * w, guess - 1)
              .when(v >= lo + (guess + 1) * w, guess + 1).otherwise(guess))
    b = F.when(F.col("hi") == lo, F.lit(0)).otherwise(F.least(F.greatest(fixed, F.lit(0)), F.lit(bins - 1)))
    # bounds has one row per profiled column, so broadcasting it is always small and
    # keeps a few column-name keys from funnelling the whole table into a few tasks.
    counts = (present_vals.join(F.broadcast(bounds), KEY).select(KEY, b.alias("bin"))
              .groupBy(KEY, "bin").agg(F.count(F.lit(1)).alias("count")))
    grid = bounds.select(KEY, "lo", "hi", F.explode(
        F.when(F.col("hi") == F.col("lo"), F.array(F.lit(0))).otherwise(F.sequence(F.lit(0), F.lit(bins - 1)))
    ).alias("bin"))
    upper = F.when(F.col("hi") == lo, lo).otherwise(lo + (F.col("bin") + 1) * w)
    return (grid.join(counts, [KEY, "bin"], "left")
                .select(KEY, F.col("bin").cast("int"), (lo + F.col("bin") * w).alias("lower"),
                        upper.alias("upper"), F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count")))


def pairs(cols: Sequence[str]) -> list[tuple[str, str]]:
    """Unordered column pairs a <= b in list order, diagonal included."""
    return [(a, b) for i, a in enumerate(cols) for b in cols[i:]]


def _mirror(df: DataFrame) -> DataFrame:
    """Turn one row per unordered pair into one row per ordered pair, in one pass."""
    a, b = F.col("column_a"), F.col("column_b")
    both = F.array(F.struct(a.alias("column_a"), b.alias("column_b"), "rows", "corr"),
                   F.struct(b.alias("column_a"), a.alias("column_b"), "rows", "corr"))
    return df.select(F.inline(F.when(a == b, F.slice(both, 1, 1)).otherwise(both)))


def pearson_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson correlation for every ordered pair of ``cols`` over the rows where
    both are present, with the row count; NULL when either deviation is 0 or fewer
    than two rows qualify. One aggregation pass over the table."""
    vals = {c: present(F.col(c).cast("double")) for c in cols}
    aggs, keys = [], []
    for i, (a, b) in enumerate(pairs(cols)):
        both = vals[a].isNotNull() & vals[b].isNotNull()
        xa, xb = F.when(both, vals[a]), F.when(both, vals[b])
        aggs += [F.count_if(both).alias(f"n{i}"), F.covar_pop(xa, xb).alias(f"c{i}"),
                 F.stddev_pop(xa).alias(f"sa{i}"), F.stddev_pop(xb).alias(f"sb{i}")]
        keys.append((i, a, b))
    wide = df.agg(*aggs)
    rows = F.array(*[F.struct(
        F.lit(a).alias("column_a"), F.lit(b).alias("column_b"), F.col(f"n{i}").alias("rows"),
        F.when(F.col(f"n{i}") >= 2, F.try_divide(F.col(f"c{i}"), F.col(f"sa{i}") * F.col(f"sb{i}"))).alias("corr")) for i, a, b in keys])
    return _mirror(wide.select(F.inline(rows)))


def spearman_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Spearman correlation (Pearson over average ranks) for every ordered pair of
    ``cols``, each pair ranked over its own rows where both values are present.

    Rows are collapsed to distinct (pair, a, b) with counts, each side's values are
    ranked with distributed running totals, and the rank sums are combined in one
    aggregation per pair; no pair is gathered into a single task.
    """
    plist = pairs(cols)
    structs = [F.struct(F.lit(i).alias("pair"), present(F.col(a).cast("double")).alias("a"),
                        present(F.col(b).cast("double")).alias("b")) for i, (a, b) in enumerate(plist)]
    long = df.select(F.inline(F.array(*structs))).where(F.col("a").isNotNull() & F.col("b").isNotNull())
    joint = long.groupBy("pair", "a", "b").agg(F.count(F.lit(1)).alias("cnt"))

    def ranks(side: str) -> DataFrame:
        counts = joint.groupBy("pair", side).agg(F.sum("cnt").alias("cnt"))
        cum = running_totals(counts, [side], sums=["cnt"], partition_by=["pair"])
        avg_rank = F.col("cum_cnt") - (F.col("cnt") - 1) / 2.0
        return cum.select("pair", side, avg_rank.alias(f"r{side}"))

    ranked = joint.join(ranks("a"), ["pair", "a"]).join(ranks("b"), ["pair", "b"])
    w, ra, rb = F.col("cnt"), F.col("ra"), F.col("rb")
    sums = ranked.groupBy("pair").agg(
        F.sum(w).alias("n"), F.sum(w * ra).alias("sa"), F.sum(w * rb).alias("sb"),
        F.sum(w * ra * ra).alias("saa"), F.sum(w * rb * rb).alias("sbb"), F.sum(w * ra * rb).alias("sab"),
        ((F.min(ra) < F.max(ra)) & (F.min(rb) < F.max(rb))).alias("varied"))
    n = F.col("n").cast("double")
    cov = F.col("sab") - F.col("sa") * F.col("sb") / n
    va = F.col("saa") - F.col("sa") * F.col("sa") / n
    vb = F.col("sbb") - F.col("sb") * F.col("sb") / n
    corr = F.when(F.col("varied"), F.least(F.lit(1.0), F.greatest(F.lit(-1.0), F.try_divide(cov, F.sqrt(va) * F.sqrt(vb)))))
    names = F.array(*[F.struct(F.lit(i).alias("pair"), F.lit(a).alias("column_a"), F.lit(b).alias("column_b"))
                      for i, (a, b) in enumerate(plist)])
    grid = df.sparkSession.range(1).select(F.inline(names))
    out = grid.join(sums.select("pair", F.col("n").alias("rows"), corr.alias("corr")), "pair", "left").select(
        "column_a", "column_b", F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"), "corr")
    return _mirror(out)
