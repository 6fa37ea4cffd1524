"""The attribute stream and the rescoring of changed customers. The changes are made up."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from quarry.plans import rescoring
from quarry.plans.churn_models import train_classifier
from quarry.plans.feature_store import ATTRIBUTES, KEY
from quarry.session import unique_name, work_dir
from quarry.sources.tables import publish_table
from quarry.streaming import feature_merge as M
from tests.conftest import assert_same, duck


@pytest.mark.parametrize("folder", ["odd_dir", "small_dir"])
def test_merged_table_agrees_with_sql(spark, request, folder):
    path = request.getfixturevalue(folder)
    assert_same(M.churn_feature_merge_stream(spark, path).toPandas(), duck(path).execute(M.CHURN_FEATURE_MERGE_STREAM_SQL).df())


def test_order_of_arrival_repeats_and_restarts_do_not_matter(spark, odd_dir):
    changes = spark.read.parquet(f"{odd_dir}/account_updates.parquet").select(*M.CHANGES_SCHEMA.names).limit(400).collect()
    export = M.attribute_table(M.subscribers(spark, odd_dir))

    def merged(order: list, batches: int) -> list:
        base, name = work_dir(spark, "merge-order"), unique_name("merge_order")
        publish_table(spark, M.with_change_marks(export), name, f"{base}/start")
        for k in range(batches):  # each batch arrives after a restart, and half of it once more
            late = order[k::batches] + order[k::batches * 2]
            spark.createDataFrame(late, M.CHANGES_SCHEMA).coalesce(1).write.parquet(f"{base}/in/{k}/account_updates.parquet")
            stream = spark.readStream.schema(M.CHANGES_SCHEMA).parquet(f"{base}/in/*/account_updates.parquet")
            M.merge_stream(stream, name, f"{base}/versions", f"{base}/checkpoint")
        return sorted(map(str, spark.table(name).select(KEY, *ATTRIBUTES, "updated_at").collect()))

    shuffled = random.Random(4).sample(changes, len(changes))
    assert merged(changes, 1) == merged(shuffled, 3)


def test_rescoring_uses_what_was_saved(spark, small_dir):
    bronze = rescoring.subscribers(spark, small_dir)
    uri = train_classifier(spark, bronze, work_dir(spark, "rescore-test")).run.artifact_uri
    changes = spark.read.parquet(f"{small_dir}/account_updates.parquet")
    found = rescoring.rescore_changed(spark, bronze, changes, uri).persist()
    assert found.count() == changes.select(KEY).distinct().count()
    assert found.where("probability_after IS NULL OR NOT probability_after BETWEEN 0 AND 1").count() == 0
    known = M.attribute_table(bronze).join(changes, KEY, "left_semi")
    assert found.where("probability_before IS NOT NULL").count() == known.count() > 0

    # Changes that carry nothing, or what is stored already, leave the score as it is.
    same = known.limit(5).select(F.lit(1).cast("long").alias("update_id"), F.current_timestamp().alias("updated_at"), KEY,
                                 *[F.col(a) if i % 2 else F.lit(None).cast(known.schema[a].dataType).alias(a) for i, a in enumerate(ATTRIBUTES)])
    alone = {r[KEY]: r for r in rescoring.rescore_changed(spark, bronze, same, uri).collect()}
    together = {r[KEY]: r.probability_before for r in found.collect()}
    assert len(alone) == 5
    for k, r in alone.items():
        assert r.probability_before == r.probability_after == together[k]


def test_rows_of_changed_customers_take_two_joins(spark):
    values = "gender string, Contract string, PaymentMethod string, MonthlyCharges double, tenure int"
    bronze = spark.createDataFrame([("a", "F", "year", "card", 1.0, 2), ("a", "F", "year", "card", 1.0, 2), ("b", "F", "year", "card", 1.0, 2),
                                    ("b", "M", "year", "card", 1.0, 2)], f"customerID string, {values}")
    changes = spark.createDataFrame([(i, i, c, "M", None, None, None, 5) for i, c in enumerate("abc")], f"update_id int, updated_at int, customerID string, {values}")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        rows = rescoring.changed_customers(bronze, changes)
        assert rows._jdf.queryExecution().executedPlan().toString().count("SortMergeJoin") == 2
        assert sorted(map(tuple, rows.collect()), key=lambda r: (r[0], r[-1])) == [
            ("a", "F", "year", "card", 1.0, 2, 0), ("a", "M", "year", "card", 1.0, 5, 1),
            ("b", "M", None, None, None, 5, 1), ("c", "M", None, None, None, 5, 1)]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
