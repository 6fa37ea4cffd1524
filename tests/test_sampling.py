"""Splits have exact sizes and cover every specimen once; the approximate count of
customers stays close to the exact one."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from quarry.plans import sampling, scores


def test_split_sizes_are_exact(spark, odd_dir):
    m = sampling.specimens(spark, odd_dir).count()
    test = -(-m * 2 // 10)
    first = -(-m * 15 // 100)
    second = -(-(m - first) * 15 // 85)
    for split, sizes in ((sampling.split_holdout, {"test": test, "train": m - test}),
                         (sampling.split_three_way, {"test": first, "valid": second, "train": m - first - second})):
        parts = split(spark, odd_dir)
        assert {r.part: r["count"] for r in parts.groupBy("part").count().collect()} == sizes
        assert parts.select("specimen_id").distinct().count() == m


def test_distinct_customers_are_close(spark, small_dir):
    exact = {tuple(r[:2]): r[2] for r in scores.scores(spark, small_dir).groupBy(*scores.VERSION).agg(F.count_distinct("customerID")).collect()}
    near = {tuple(r[:2]): r["customers"] for r in scores.distinct_customers_approx(spark, small_dir).collect()}
    assert near == {k: pytest.approx(n, rel=0.02) for k, n in exact.items()}
