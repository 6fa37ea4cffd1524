"""Picking rows per group: the best row of each group and the top n of each group.

``best_per_group`` is a plain aggregate (``max`` over a struct of sort keys), so
Spark combines partial results on the map side and a group that holds a third of
all rows still sends one row per map task through the shuffle.

``top_n_per_group`` filters ``row_number() <= n``; Spark plans that as a partial
``WindowGroupLimit`` before the exchange, so each map task sends at most n rows per
group, again independent of how large a group is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def best_per_group(df: DataFrame, by: Sequence[str], order: Sequence[Column], keep: Sequence[str],
                   name: str = "_best") -> DataFrame:
    """One row per group of ``by``: the row whose ``order`` struct is largest.

    ``order`` columns are compared left to right, largest first; NULL sorts below
    any value. ``keep`` names the columns returned beside the group keys.
    """
    by = list(by)
    order = [c.alias(f"_o{i}") for i, c in enumerate(order)]
    packed = F.struct(*order, *[F.col(c).alias(c) for c in keep])
    best = df.groupBy(*by).agg(F.max(packed).alias(name))
    return best.select(*by, *[F.col(f"{name}.{c}").alias(c) for c in keep])


def top_n_per_group(df: DataFrame, by: Sequence[str], order: Sequence[Column], n: int,
                    rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows of each group in ``order``, numbered 1..n in ``rank_col``.

    Rows tied on every order column get distinct ranks in an unspecified order, so
    callers should end ``order`` with a unique key.
    """
    w = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)
