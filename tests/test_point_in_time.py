"""Attributes as of a time: against SQL, and for a busy customer spread over many tasks."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from quarry.operators.asof import as_of
from quarry.operators.ordering import row_index
from quarry.plans import training_sets as T
from tests.conftest import assert_same, duck


@pytest.mark.parametrize("folder", ["odd_dir", "small_dir"])
def test_training_set_agrees_with_sql(spark, request, folder):
    path = request.getfixturevalue(folder)
    assert_same(T.churn_point_in_time_training_set(spark, path).toPandas(), duck(path).execute(T.CHURN_POINT_IN_TIME_TRAINING_SET_SQL).df())


def test_values_are_carried_through_all_parts_of_a_busy_key(spark):
    rng, start = random.Random(2), dt.datetime(2025, 1, 1)
    keys = ["busy"] * 8 + ["a", "z"]
    changes = [(rng.choice(keys), start + dt.timedelta(minutes=rng.randrange(3000)), i, rng.choice([None, i]), "early" if i == 7 else None)
               for i in range(400)]
    rows = [(i, rng.choice(keys), start + dt.timedelta(minutes=rng.randrange(-9, 3000))) for i in range(3000)]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = as_of(spark.createDataFrame(rows, "id long, k string, at timestamp"), "at",
                      spark.createDataFrame(changes, "k string, t timestamp, n long, x long, y string"), "t", "k", ["x", "y"], ["n"]).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(found) == len(rows)
    for r in found:
        past = sorted((c[1:] for c in changes if c[0] == r.k and c[1] <= r["at"]), key=lambda c: c[:2])
        assert r.x == next((c[2] for c in reversed(past) if c[2] is not None), None)
        assert r.y == next((c[3] for c in reversed(past) if c[3] is not None), None)


def test_numbering_keeps_carried_columns_bit_for_bit(spark):
    big = 2**53 + 1
    df = spark.createDataFrame([(3, big), (1, None), (2, big + 2)], "k int, v long")
    assert [tuple(r) for r in row_index(df, ["k"]).orderBy("k").collect()] == [(1, None, 0), (2, big + 2, 1), (3, big, 2)]
