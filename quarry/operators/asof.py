"""What was known at a time: each row gets the last values that changes carried up to then.

Rows and changes are put on one timeline for each key and spread over tasks by key and
time, so the timeline of a very busy key is cut into several parts. Values are carried
forward within a part, and each part that begins inside a key takes over what the parts
before it knew. No row is compared with every change of its key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import checkpoint_root

_AT, _SIDE, _PART, _ROW = "_as_of_at", "_as_of_side", "_as_of_part", "_as_of_row"


def as_of(rows: DataFrame, at: str, changes: DataFrame, changed_at: str, key: str, values: Sequence[str],
          order: Sequence[str] = ()) -> DataFrame:
    """Add to each row the last non-NULL value of every column in ``values`` among the
    changes of its key with ``changed_at`` not after the row's ``at``.

    Changes count in the order of ``changed_at``, then ``order``; a change without a time is
    older than all others. A value that no change carried by then is NULL. Keys must not be
    NULL. The columns of ``rows`` stay, and must not have the names in ``values``.
    """
    checkpoint_root(rows.sparkSession)
    types = {f.name: f.dataType for f in changes.schema}
    sides = [changes.select(F.col(key), F.col(changed_at).alias(_AT), F.lit(0).alias(_SIDE), *order,
                            *[F.col(v).alias(f"_v_{v}") for v in values]),
             rows.select(F.col(key), F.col(at).alias(_AT), F.lit(1).alias(_SIDE), *[F.lit(None).cast(types[o]).alias(o) for o in order],
                         *[F.lit(None).cast(types[v]).alias(f"_v_{v}") for v in values], F.struct(*rows.columns).alias(_ROW))]
    time = [_AT, _SIDE, *order]
    timeline = (sides[0].unionByName(sides[1], allowMissingColumns=True)
                .repartitionByRange(key, *time).withColumn(_PART, F.spark_partition_id()).checkpoint())

    # What each part knows at its end, of the keys that go on into another part.
    cut = timeline.groupBy(_PART).agg(F.min(key).alias(key)).select(key).distinct()  # at most one key for each part
    latest = [F.max(F.when(F.col(f"_v_{v}").isNotNull(), F.struct(*time, F.col(f"_v_{v}").alias("v")))).alias(f"_e_{v}") for v in values]
    ends = timeline.join(F.broadcast(cut), key, "left_semi").groupBy(_PART, key).agg(*latest)
    before = Window.partitionBy(key).orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select(_PART, key, *[F.max(f"_e_{v}").over(before).getField("v").alias(f"_c_{v}") for v in values])

    own = Window.partitionBy(_PART, key).orderBy(*time).rowsBetween(Window.unboundedPreceding, 0)
    known = timeline.select(_PART, key, _ROW, *[F.last(f"_v_{v}", ignorenulls=True).over(own).alias(f"_v_{v}") for v in values])
    return (known.where(F.col(_ROW).isNotNull()).join(carried, [_PART, key], "left")
            .select(f"{_ROW}.*", *[F.coalesce(f"_v_{v}", f"_c_{v}").alias(v) for v in values]))
