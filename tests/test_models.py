"""Learned models: their outputs keep the promised laws (shapes, ranks, split
sizes, quality above a trivial baseline), and the early-stopping rule matches a
brute-force reading of the curve."""

from __future__ import annotations

import datetime as dt
import math
import os

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quarry.operators.gradient_trees import stopping_point
from quarry.plans import churn_models, quality_report, text_inference
from quarry.plans.features import subscribers
from quarry.session import work_dir
from quarry.sources.run_log import EVENT_SCHEMA, read_log, register_versions
from quarry.sources.tables import read_table
from tests.conftest import data_root


@pytest.fixture(scope="module")
def mid_dir() -> str:
    return os.path.join(data_root(), "sf0.01")


def brute_stop(valid: list[float], patience: int) -> tuple[int, int]:
    for run in range(1, len(valid) + 1):
        seen = valid[:run]
        best = seen.index(min(seen)) + 1
        if run - best >= patience:
            return best, run
    return valid.index(min(valid)) + 1, len(valid)


@given(st.lists(st.floats(min_value=0, max_value=10, allow_nan=False), min_size=1, max_size=60),
       st.integers(min_value=1, max_value=12))
def test_stopping_point_matches_brute_force(valid, patience):
    assert stopping_point(valid, patience) == brute_stop(valid, patience)


def test_churn_classifier_split_and_quality(spark, mid_dir):
    report = {r["split"]: r for r in churn_models.churn_train_classifier(spark, mid_dir).collect()}
    labeled = read_table(spark, mid_dir, "subscribers").where("Churn IS NOT NULL").count()
    assert set(report) == {"Train", "Test"}
    assert 0.68 <= report["Train"]["rows"] / labeled <= 0.72
    assert report["Train"]["rows"] + report["Test"]["rows"] == labeled
    assert report["Test"]["roc_auc"] >= 0.75


def test_scoring_keeps_the_category_codes_of_training(spark, small_dir, tmp_path):
    bronze = subscribers(spark, small_dir)
    trained = churn_models.train_classifier(spark, bronze, str(tmp_path / "train"))
    codes = spark.read.parquet(churn_models.codes_uri(trained.run.artifact_uri))
    rarest = bronze.where("Contract IS NOT NULL").groupBy("Contract").count().orderBy("count").first()[0]
    # Made-up customers that turn the rarest contract into the most common one.
    more = bronze.where(F.col("Contract") == rarest).crossJoin(spark.range(20)).withColumn(
        "customerID", F.concat(F.lit("made-up-"), "id", "customerID")).drop("id")

    def scores(rows, batch):
        scored = churn_models.batch_score(spark, churn_models.scoring_rows(rows, codes), 1, trained.run.artifact_uri,
                                          str(tmp_path / "predictions"), batch)
        return sorted((r.customerID, *r.probability) for r in scored.where("customerID NOT LIKE 'made-up-%'").collect())

    assert scores(bronze, "before") == scores(bronze.unionByName(more), "after")


def test_top_features_laws(spark, small_dir):
    top = churn_models.top_features(spark, small_dir).orderBy("rank").collect()
    assert [r["rank"] for r in top] == list(range(1, len(top) + 1))
    assert all(a["weight"] >= b["weight"] for a, b in zip(top, top[1:]))
    assert all(r["weight"] > 0 and r["nonzero_features"] >= len(top) for r in top)
    assert not {r["feature"] for r in top} & {"customerID_encode", "Churn_encode"}


def test_summaries_are_lead_words(spark, odd_dir):
    got = {r["article_id"]: r for r in text_inference.article_summary_inference(spark, odd_dir).collect()}
    docs = read_table(spark, odd_dir, "news_articles").select("article_id", "document").collect()
    assert len(got) == len(docs)
    for d in docs:
        row = got[d["article_id"]]
        assert row["input"] == d["document"] and row["prompt"] == ""
        expected = None if d["document"] is None else " ".join(d["document"].split()[:60])
        assert row["output"] == expected


def test_quality_report_carries_every_section(spark, small_dir):
    report = quality_report.abalone_data_quality_report(spark, small_dir)
    sections = {r["section"] for r in report.select("section").distinct().collect()}
    assert sections >= {"table", "profile", "histogram", "frequency", "correlation", "duplicates"}
    rows = report.where("section = 'table' AND item = 'rows'").first()["value"]
    assert rows == read_table(spark, small_dir, "shell_measures").count()


def test_registry_events_are_numbered_without_gaps_in_many_tasks(spark):
    events = spark.createDataFrame([(7, dt.datetime(2024, 1, 1), "m3", 4, "created", None, None, "old")], "event_id long, ts timestamp, model_name string, version int, kind string, to_stage string, archive_existing boolean, run_id string")
    chosen = spark.range(400).select(F.concat(F.lit("m"), "id").alias("model_name"), F.concat(F.lit("r"), "id").alias("run_id"),
                                     F.when(F.col("id") % 2 == 0, "None").otherwise("Staging").alias("stage"))
    path, coalesce = work_dir(spark, "registry"), "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(coalesce, "false")
    try:
        register_versions(events, chosen, "stage", path)
    finally:
        spark.conf.unset(coalesce)
    log = read_log(spark, path, EVENT_SCHEMA)
    rows = log.orderBy("event_id").collect()
    assert [r.event_id for r in rows] == list(range(8, 608))
    assert [(r.model_name, r.version, r.kind) for r in rows] == sorted((r.model_name, r.version, r.kind) for r in rows)
    assert {r.version for r in rows if r.model_name == "m3"} == {5}
    assert log.select(F.input_file_name()).distinct().count() > 1
