"""Laws of the feature-store jobs: stored tables round-trip, creation refuses to
replace a table, keys are partitioned between table and quarantine, and merging
the same changes twice changes nothing."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from quarry.plans import feature_store as fs
from quarry.plans.features import subscribers
from quarry.session import unique_name, work_dir
from tests.conftest import canonical


def test_bronze_keeps_every_row_and_refuses_an_existing_name(spark, odd_dir):
    export = subscribers(spark, odd_dir)
    name = unique_name("churn.bronze")
    fs.ingest_bronze(spark, export, name, work_dir(spark, "bronze"))
    stored = spark.table(name)
    assert stored.schema == export.schema
    assert canonical(stored.toPandas()) == canonical(export.toPandas())
    with pytest.raises(ValueError):
        fs.ingest_bronze(spark, export, name, work_dir(spark, "bronze"))


def test_bronze_from_csv_infers_types_and_keeps_blanks(spark, tmp_path):
    path = os.path.join(tmp_path, "export.csv")
    with open(path, "w") as f:
        f.write("customerID,tenure,MonthlyCharges,TotalCharges\nA-1,3,20.5, \nA-1,3,20.5, \nB-2,0,19.0,19.0\n")
    stored_name = unique_name("churn.bronze")
    fs.ingest_bronze(spark, fs.read_export(spark, path), stored_name, work_dir(spark, "bronze"))
    df = spark.table(stored_name)
    assert [(f.name, f.dataType.simpleString()) for f in df.schema.fields] == [
        ("customerID", "string"), ("tenure", "int"), ("MonthlyCharges", "double"), ("TotalCharges", "string")]
    assert df.count() == 3
    assert df.where(F.col("TotalCharges") == " ").count() == 2


def test_empty_export_gives_empty_table_with_same_columns(spark, odd_dir):
    export = subscribers(spark, odd_dir).limit(0)
    name = unique_name("churn.bronze")
    fs.ingest_bronze(spark, export, name, work_dir(spark, "bronze"))
    assert spark.table(name).count() == 0
    assert spark.table(name).columns == export.columns


def test_feature_table_keys_partition_all_keys(spark, odd_dir):
    base = work_dir(spark, "features")
    feats, quarantine = fs.create_feature_table(spark, subscribers(spark, odd_dir), unique_name("churn.features"),
                                                f"{base}/t", f"{base}/q")
    keys = [r[0] for r in feats.select(fs.KEY).collect()]
    assert None not in keys and len(keys) == len(set(keys))
    assert "Churn" not in feats.columns and "Churn_encode" not in feats.columns
    bad = {r[0] for r in quarantine.select(fs.KEY).distinct().collect()}
    every = {r[0] for r in subscribers(spark, odd_dir).select(fs.KEY).distinct().collect()}
    assert set(keys) | bad == every and not (set(keys) & bad)


def test_merging_the_same_changes_again_changes_nothing(spark, odd_dir):
    base = work_dir(spark, "attrs")
    name = unique_name("churn.attributes")
    fs.publish_table(spark, fs.attribute_table(subscribers(spark, odd_dir)), name, f"{base}/v0")
    changes = spark.read.parquet(os.path.join(odd_dir, "account_updates.parquet"))
    a = fs.upsert(spark, name, changes, f"{base}/v1").toPandas()
    b = fs.upsert(spark, name, changes, f"{base}/v2").toPandas()
    assert canonical(a) == canonical(b)
    old_keys = {r[0] for r in spark.read.parquet(f"{base}/v0").select(fs.KEY).collect()}
    new_keys = {r[0] for r in changes.select(fs.KEY).distinct().collect()} - old_keys
    assert len(a) == len(old_keys) + len(new_keys)


def test_change_batch_with_null_key_is_rejected(spark, odd_dir):
    base = work_dir(spark, "attrs")
    name = unique_name("churn.attributes")
    fs.publish_table(spark, fs.attribute_table(subscribers(spark, odd_dir)), name, f"{base}/v0")
    changes = spark.read.parquet(os.path.join(odd_dir, "account_updates.parquet"))
    bad = changes.limit(1).withColumn(fs.KEY, F.lit(None).cast("string"))
    with pytest.raises(ValueError):
        fs.upsert(spark, name, changes.unionByName(bad), f"{base}/v1")


def test_changes_merged_one_after_the_other_are_both_kept(spark, odd_dir):
    base, name = work_dir(spark, "attrs"), unique_name("churn.attributes")
    fs.publish_table(spark, fs.attribute_table(subscribers(spark, odd_dir)), name, f"{base}/v0")
    changes = spark.read.parquet(os.path.join(odd_dir, "account_updates.parquet"))
    for k, key in enumerate(["NEW-A", "NEW-B"], start=1):
        fs.upsert(spark, name, changes.limit(1).withColumn(fs.KEY, F.lit(key)), f"{base}/v{k}")
    assert spark.table(name).where(F.col(fs.KEY).isin("NEW-A", "NEW-B")).count() == 2


def test_refused_creation_leaves_the_quarantine(spark, odd_dir):
    base, name = work_dir(spark, "features"), unique_name("churn.features")
    export = subscribers(spark, odd_dir)
    _, quarantine = fs.create_feature_table(spark, export, name, f"{base}/t", f"{base}/q")
    before = quarantine.count()
    with pytest.raises(ValueError):
        fs.create_feature_table(spark, export.limit(0), name, f"{base}/t2", f"{base}/q")
    assert spark.read.parquet(f"{base}/q").count() == before
