"""Global order without a single-task window: running totals, gap-free indexes,
seeded shuffles and top-n.

``running_totals`` is the building block. An unpartitioned window (or a window
over one hot group) sends every row of the group to one task. Instead the rows are
range-partitioned and sorted by Spark, materialized once with ``checkpoint()`` so
partition numbers and places in a partition are stable, summed within each partition,
and finished with a carry per partition. Only the first group of a partition can have
started in an earlier partition, so the carry table has at most one row per
partition and is safe to broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.scalars import unit_hash
from quarry.session import checkpoint_root

_ONE = "_rt_one"
_PID = "_rt_pid"
_PLACE = "_rt_place"
# monotonically_increasing_id keeps the row's place in its partition in these bits.
_PLACE_BITS = (1 << 33) - 1


def running_totals(
    df: DataFrame,
    order_by: Sequence[str],
    sums: Sequence[str] = (),
    partition_by: Sequence[str] = (),
    descending: bool = False,
    position_col: str = "_pos",
) -> DataFrame:
    """Add inclusive running sums ``cum_<c>`` of each column in ``sums`` and a
    0-based ``position_col`` within each group of ``partition_by``, in the order of
    ``order_by`` (all ascending, or all descending). Group keys must not be NULL.

    Rows that tie on every order column receive consecutive positions in an
    unspecified order. The result does not depend on the input's partitioning.
    """
    order_by, sums, partition_by = list(order_by), list(sums), list(partition_by)
    checkpoint_root(df.sparkSession)
    vals = [_ONE] + sums
    work = df.withColumn(_ONE, F.lit(1).cast("long"))
    for c in sums:
        work = work.withColumn(c, F.col(c).cast("long") if isinstance(work.schema[c].dataType, T.IntegralType)
                               else F.col(c))
    sort_exprs = [F.col(c).asc() for c in partition_by]
    sort_exprs += [F.col(c).desc() if descending else F.col(c).asc() for c in order_by]
    ordered = work.sort(*sort_exprs).select("*", F.spark_partition_id().alias(_PID),
                                            F.monotonically_increasing_id().alias(_PLACE)).checkpoint(eager=True)

    totals = ordered.groupBy(_PID, *partition_by).agg(*[F.sum(c).alias(c) for c in vals])
    w = Window.partitionBy(*partition_by).orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    carry = totals.select(
        _PID, *partition_by, *[F.sum(c).over(w).alias(f"carry_{c}") for c in vals]
    ).where(F.col(f"carry_{_ONE}").isNotNull())

    if partition_by or sums:
        own = Window.partitionBy(_PID, *partition_by).orderBy(_PLACE).rowsBetween(Window.unboundedPreceding, 0)
        local = ordered.select("*", *[F.sum(c).over(own).alias(f"cum_{c}") for c in vals])
    else:
        local = ordered.withColumn(f"cum_{_ONE}", F.col(_PLACE).bitwiseAND(F.lit(_PLACE_BITS)) + 1)
    joined = local.join(F.broadcast(carry), [_PID, *partition_by], "left")
    return joined.select(
        *[c for c in df.columns],
        *[(F.col(f"cum_{c}") + F.coalesce(F.col(f"carry_{c}"), F.lit(0))).alias(f"cum_{c}") for c in sums],
        (F.col(f"cum_{_ONE}") + F.coalesce(F.col(f"carry_{_ONE}"), F.lit(0)) - 1).alias(position_col),
    )


def row_index(df: DataFrame, order_by: Sequence[str], index_col: str = "index") -> DataFrame:
    """A gap-free index 0..n-1 over the whole table in the given (ascending) order."""
    return running_totals(df, order_by, position_col=index_col)


def seeded_positions(df: DataFrame, key: str, seed: int, position_col: str = "position") -> DataFrame:
    """A reproducible random permutation: positions 0..m-1 in ascending order of
    u(key, seed), ties broken by the key."""
    hashed = df.withColumn("_u", unit_hash(key, seed))
    return running_totals(hashed, ["_u", key], position_col=position_col).drop("_u")


def head_rows(df: DataFrame, key: Sequence[str] | str, n: int) -> DataFrame:
    """The n rows with the smallest key (a top-n, planned as TakeOrderedAndProject)."""
    keys = [key] if isinstance(key, str) else list(key)
    return df.orderBy(*keys).limit(n)
