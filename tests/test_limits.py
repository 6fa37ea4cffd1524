"""Results on unusual but ordinary data: constant columns, many distinct values, and
scores squeezed into a narrow range. All rows are made up for the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from quarry.functions.scalars import decimal_text
from quarry.operators import encoding, evaluation, profile
from quarry.plans import features


def test_correlations_with_a_constant_column_are_null(spark):
    df = spark.range(100).select(F.col("id").cast("double").alias("a"), F.lit(0.1).alias("b"), (F.col("id") * 2.0).alias("c"))
    for matrix in (profile.pearson_matrix, profile.spearman_matrix):
        corr = {(r.column_a, r.column_b): r["corr"] for r in matrix(df, ["a", "b", "c"]).collect()}
        assert corr["a", "b"] is None and corr["b", "b"] is None
        assert corr["a", "c"] == pytest.approx(1.0)


def test_one_hot_has_a_slot_for_each_of_many_values(spark):
    df = spark.range(12_000).select(F.format_string("v%05d", "id").alias("v"))
    vocabulary = encoding.sorted_vocabulary(df, "v")
    assert len(vocabulary) == 12_000
    rows = df.where("v IN ('v00007', 'v11999')").unionByName(spark.createDataFrame([(None,), ("new",)], "v string"))
    found = {r.v: [i for i, x in enumerate(r.slots) if x] for r in rows.select("v", encoding.one_hot("v", vocabulary).alias("slots")).collect()}
    assert found == {"v00007": [7], "v11999": [11999], None: [], "new": []}


def test_approximate_auc_holds_for_any_scores(spark):
    u, label = F.rand(3), (F.rand(4) < 0.3).cast("double")
    rows = spark.range(20_000).select(u.alias("u"), label.alias("label")).select("label", F.explode(F.array(
        F.struct(F.lit("small").alias("g"), ((F.col("u") + 0.3 * F.col("label")) / 1000).alias("score")),
        F.struct(F.lit("ties").alias("g"), F.round(F.col("u") + 0.3 * F.col("label"), 1).alias("score")))).alias("x")).select("x.*", "label")
    rows = rows.unionByName(spark.createDataFrame([("one", 0.5, 1.0)], "g string, score double, label double")).persist()
    exact = {r.g: r.roc_auc for r in evaluation.roc_auc(rows, ["g"]).collect()}
    near = {r.g: r.roc_auc_approx for r in evaluation.roc_auc_quantiles(rows, ["g"]).collect()}
    assert exact["one"] is None and near["one"] is None
    for g in ("small", "ties"):
        assert abs(exact[g] - near[g]) <= 0.01


def test_numbers_are_written_without_exponent(spark):
    cases = {12345678.5: "12345678.5", 1e7: "10000000.0", 1.5e-5: "0.000015", -2.5e8: "-250000000.0", 18.25: "18.25", 1e30: "1.0E30"}
    rows = spark.createDataFrame([(x,) for x in cases], "x double").select("x", decimal_text("x").alias("t"))
    assert {r.x: r.t for r in rows.collect()} == cases


def test_audit_of_large_integers_and_of_no_rows(spark):
    rows = spark.createDataFrame([(2**60 + 1, float("nan")), (None, 1e7)], "n bigint, x double")
    n, x = features.audit(rows).orderBy("position").collect()
    assert (n.present, n.missing, n.min_value) == (1, 1, str(2**60 + 1))
    assert (x.present, x.missing, x.max_value) == (1, 1, "10000000.0")
    assert [(r.row_count, r.missing, r.min_value) for r in features.audit(rows.limit(0)).collect()] == [(0, 0, None)] * 2
