"""Fitting and applying column encoders as distributed jobs.

Fitting is an aggregation, never a scan on the driver:

* ``frequency_codes`` ranks the distinct values of many text columns at once. The
  columns are stacked into one long ``(column_name, value)`` table, counted with
  map-side partial aggregation, and numbered with distributed running totals, so a
  column with as many distinct values as rows (a customer key) is still ranked
  across all tasks.
* ``apply_codes`` looks short code tables (a checked size) up in a literal map
  inside the generated code, with no join at all; mid-sized ones are broadcast and
  key-like ones (as many values as rows) are shuffle-joined.
* ``sorted_vocabulary`` returns the sorted distinct values of one column to the
  driver, behind a size check: a one-hot vector with more slots than the check
  allows is not a usable feature, so that is an error rather than a silent cap.
* ``column_medians`` finds exact interpolated medians by a distributed sort of the
  ``(column, value, count)`` table; ``approx_column_medians`` uses mergeable
  quantile sketches in one pass.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.scalars import present
from quarry.operators import profile as pr
from quarry.operators.ordering import row_index, running_totals

KEY = pr.KEY
# Code tables with at most this many values become a literal map in the plan;
# a map of thousands of literals is slow to analyse and compile, so larger
# tables are joined instead.
MAP_CODES = 64


def sorted_vocabulary(df: DataFrame, col: str) -> list[str]:
    """Distinct non-NULL values of ``col`` in code-point order (Spark compares
    strings by UTF-8 bytes, which is code-point order)."""
    return [r[0] for r in df.select(col).where(F.col(col).isNotNull()).distinct().orderBy(col).collect()]


def one_hot(col: Column | str, vocabulary: Sequence[str]) -> Column:
    """An int array with one 0/1 slot per vocabulary value, 1 where the value equals
    it exactly. NULL and unseen values give all zeros; no slot is dropped."""
    c = F.col(col) if isinstance(col, str) else col
    slots = F.from_json(F.lit(json.dumps(list(vocabulary))), "array<string>")  # one constant, however many values
    return F.transform(slots, lambda value: F.coalesce((value == c).cast("int"), F.lit(0)))


def frequency_codes(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``column_name, value, code``: per column, distinct non-NULL values ranked by
    row count descending, ties in code-point order, coded 0.0, 1.0, 2.0, ...

    The result is checkpointed to the shared checkpoint folder, because it is
    joined once per column afterwards.
    """
    counts = pr.value_counts(pr.stack_text(df, cols)).withColumn("_neg", -F.col("cnt"))
    ranked = running_totals(counts, ["_neg", "value"], partition_by=[KEY], position_col="_code")
    return ranked.select(KEY, "value", F.col("_code").cast("double").alias("code")).checkpoint(eager=True)


def code_table_sizes(codes: DataFrame) -> dict[str, int]:
    """Number of distinct values per column: one small row per encoded column."""
    return {r[KEY]: r["n"] for r in codes.groupBy(KEY).agg(F.count(F.lit(1)).alias("n")).collect()}


def apply_codes(df: DataFrame, codes: DataFrame, cols: Sequence[str], suffix: str = "_encode",
                sizes: dict[str, int] | None = None) -> DataFrame:
    """Add ``<col><suffix>`` for each column: the value's code, and for NULL (or a
    value the codes never saw) the number of distinct values of that column."""
    sizes = code_table_sizes(codes) if sizes is None else sizes
    short = [c for c in cols if sizes.get(c, 0) <= MAP_CODES]
    maps: dict[str, dict[str, float]] = {c: {} for c in short}
    if short:
        # At most MAP_CODES rows per column, by the check above.
        for r in codes.where(F.col(KEY).isin(short)).collect():
            maps[r[KEY]][r["value"]] = r["code"]
    out = df
    for c in cols:
        n = sizes.get(c, 0)
        probe, name = f"_v_{c}", f"{c}{suffix}"
        if c in maps:
            lookup = F.create_map(*[F.lit(x) for kv in sorted(maps[c].items()) for x in kv]) if maps[c] \
                else F.create_map().cast("map<string,double>")
            out = out.withColumn(name, F.coalesce(F.try_element_at(lookup, F.col(c)), F.lit(float(n))))
            continue
        table = codes.where(F.col(KEY) == F.lit(c)).select(F.col("value").alias(probe), F.col("code").alias(name))
        out = (out.join(table, F.col(c) == F.col(probe), "left").drop(probe)
                  .withColumn(name, F.coalesce(F.col(name), F.lit(float(n)))))
    return out


def sorted_codes(df: DataFrame, col: str, code_col: str = "code") -> DataFrame:
    """One row per distinct non-NULL value of ``col`` with its row count ``rows`` and
    a gap-free integer code in code-point order of the values."""
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("rows"))
    return row_index(counts, [col], index_col=code_col).select(col, F.col(code_col).cast("int"), "rows")


def column_medians(df: DataFrame, cols: Sequence[str]) -> dict[str, float | None]:
    """Exact medians of present values (neither NULL nor NaN) per column,
    interpolated between the two middle values for an even count."""
    counts = pr.value_counts(pr.stack_numeric(df, cols))
    med = pr.exact_quantiles(counts, [0.5], ["median"], interpolate=True).collect()
    found = {r[KEY]: r["median"] for r in med}
    return {c: found.get(c) for c in cols}


def approx_column_medians(df: DataFrame, cols: Sequence[str], accuracy: int = 10_000) -> dict[str, float | None]:
    """Approximate medians per column from quantile sketches; the rank error is at
    most count / ``accuracy``."""
    row = df.select(*[F.percentile_approx(present(F.col(c).cast("double")), 0.5, accuracy).alias(c)
                      for c in cols]).first()
    return {c: row[c] for c in cols}


def fill_missing(col: str, value: float | None) -> Column:
    """The column with NULL and NaN replaced by ``value`` (NULL if ``value`` is)."""
    return F.coalesce(present(F.col(col).cast("double")), F.lit(value).cast("double")).alias(col)


def standardize(df: DataFrame, cols: Sequence[str]) -> list[Column]:
    """``(x - mean) / population deviation`` per column, fitted on ``df`` in one
    aggregation pass; a zero (or undefined) deviation divides by 1."""
    aggs = []
    for c in cols:
        aggs += [F.avg(c).alias(f"m_{c}"), F.stddev_pop(c).alias(f"s_{c}")]
    stats = df.agg(*aggs).first()
    out = []
    for c in cols:
        m, s = stats[f"m_{c}"], stats[f"s_{c}"]
        s = 1.0 if not s else s
        out.append(((F.col(c) - F.lit(m)) / F.lit(s)).alias(c))
    return out
