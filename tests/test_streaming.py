"""Stream jobs: the final result equals the batch statement of it, and a restart
from the checkpoint adds nothing."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from quarry.plans import history
from quarry.session import work_dir
from quarry.streaming import batches as B
from quarry.streaming import jobs as J
from tests.conftest import assert_same, duck

CASES = {
    "churn_scores_stream_ingest": (J.churn_scores_stream_ingest, J.CHURN_SCORES_STREAM_INGEST_SQL),
    "score_monitor_stream": (J.score_monitor_stream, J.SCORE_MONITOR_STREAM_SQL),
    "registry_stage_stream": (J.registry_stage_stream, history.MODEL_STAGES_SQL),
    "registry_webhook_router_stream": (J.registry_webhook_router_stream, J.REGISTRY_WEBHOOK_ROUTER_STREAM_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_stream_result_equals_batch(spark, odd_dir, name):
    job, sql = CASES[name]
    assert_same(job(spark, odd_dir).toPandas(), duck(odd_dir).execute(sql).df())


@pytest.fixture(scope="module")
def folders_dir(spark, few_days_dir, odd_dir):
    """The stream tables as folders of several files."""
    folder = work_dir(spark, "table-folders")
    for source, table in ((few_days_dir, "churn_scores"), (few_days_dir, "webhook_deliveries"), (few_days_dir, "webhook_subscriptions"), (odd_dir, "registry_events")):
        spark.read.parquet(f"{source}/{table}.parquet").repartition(3).write.parquet(f"{folder}/{table}.parquet")
    return folder


@pytest.mark.parametrize("name", sorted(CASES))
def test_stream_reads_tables_stored_as_folders(spark, few_days_dir, odd_dir, folders_dir, name):
    job, sql = CASES[name]
    source = odd_dir if name == "registry_stage_stream" else few_days_dir
    assert_same(job(spark, folders_dir).toPandas(), duck(source).execute(sql).df())


def test_stages_of_an_empty_log_are_empty(spark):
    folder = work_dir(spark, "no-events")
    spark.createDataFrame([], J.EVENT_SCHEMA).write.parquet(f"{folder}/registry_events.parquet")
    assert J.registry_stage_stream(spark, folder).count() == 0


def test_ingest_restart_adds_nothing(spark, odd_dir):
    base = work_dir(spark, "ingest-restart")
    args = (f"{base}/table", f"{base}/quarantine", f"{base}/checkpoint")
    J.ingest_scores(J.file_stream(spark, odd_dir, "churn_scores", J.SCORES_SCHEMA), *args)
    first = spark.read.parquet(f"{base}/table").count()
    J.ingest_scores(J.file_stream(spark, odd_dir, "churn_scores", J.SCORES_SCHEMA), *args)
    again = spark.read.parquet(f"{base}/table")
    assert again.count() == first == again.select("score_id").distinct().count()


def test_router_restart_adds_nothing(spark, odd_dir):
    base = work_dir(spark, "router-restart")
    subs = spark.read.parquet(f"{odd_dir}/webhook_subscriptions.parquet")

    def run():
        J.route_webhooks(J.file_stream(spark, odd_dir, "webhook_deliveries", J.DELIVERIES_SCHEMA), subs,
                         f"{base}/routed", f"{base}/quarantine", f"{base}/seen", f"{base}/checkpoint")
        return spark.read.parquet(f"{base}/routed").count()

    assert run() == run()


def test_stage_stream_restart_keeps_result(spark, odd_dir):
    base = work_dir(spark, "stages-restart")

    def run():
        J.maintain_stages(J.file_stream(spark, odd_dir, "registry_events", J.EVENT_SCHEMA), f"{base}/log",
                          f"{base}/stages", f"{base}/checkpoint")
        return sorted(spark.read.parquet(f"{base}/stages").select("model_name", "version", "stage").collect())

    assert run() == run()


@pytest.fixture(scope="module")
def few_days_dir(odd_dir, tmp_path_factory):
    """The stream tables cut to a few weeks, so that many micro-batches stay quick."""
    folder = str(tmp_path_factory.mktemp("few-days"))
    for table, column in (("churn_scores", "scored_at"), ("webhook_deliveries", "received_at"), ("webhook_subscriptions", "created_at")):
        before = "2025-02-01" if column != "created_at" else "2100-01-01"
        duck(odd_dir).execute(f"COPY (SELECT * FROM {table} WHERE {column} < '{before}') TO '{folder}/{table}.parquet'")
    return folder


def in_random_files(spark, table, schema, files=4):
    """The rows of ``table`` dealt at random over files that arrive one by one; the first
    file's rows are delivered again in the last one."""
    folder = work_dir(spark, "arrivals")
    part = F.pmod(F.xxhash64(F.lit("deal"), table.columns[0]), F.lit(files))
    for k in range(files):
        rows = table.where(part == k)
        rows = rows.unionByName(table.where(part == 0)) if k == files - 1 and "score_id" in table.columns else rows
        rows.coalesce(1).write.parquet(f"{folder}/{k}")
    return lambda: (spark.readStream.schema(schema).option("maxFilesPerTrigger", 1)
                    .option("recursiveFileLookup", "true").parquet(folder))


def test_ingest_of_unordered_files_equals_batch(spark, few_days_dir):
    base = work_dir(spark, "ingest-unordered")
    stream = in_random_files(spark, spark.read.parquet(f"{few_days_dir}/churn_scores.parquet"), J.SCORES_SCHEMA)
    for _ in range(2):  # the second run finds nothing new
        J.ingest_scores(stream(), f"{base}/table", f"{base}/quarantine", f"{base}/checkpoint")
    got = spark.read.parquet(f"{base}/table")
    assert got.select("batch_id").distinct().count() == 4
    assert_same(got.select(*J.SCORES_SCHEMA.names, "day").toPandas(), duck(few_days_dir).execute(J.CHURN_SCORES_STREAM_INGEST_SQL).df())


def test_monitor_of_unordered_files_equals_batch(spark, few_days_dir):
    base = work_dir(spark, "monitor-unordered")
    stream = in_random_files(spark, spark.read.parquet(f"{few_days_dir}/churn_scores.parquet"), J.SCORES_SCHEMA)
    for _ in range(2):
        J.monitor_scores(stream(), f"{base}/table", f"{base}/checkpoint")
    assert_same(J.current_monitor(spark, f"{base}/table", f"{base}/checkpoint").toPandas(), duck(few_days_dir).execute(J.SCORE_MONITOR_STREAM_SQL).df())


def test_router_of_unordered_files_equals_batch(spark, few_days_dir):
    base = work_dir(spark, "router-unordered")
    stream = in_random_files(spark, spark.read.parquet(f"{few_days_dir}/webhook_deliveries.parquet"), J.DELIVERIES_SCHEMA)
    subs = spark.read.parquet(f"{few_days_dir}/webhook_subscriptions.parquet")
    for _ in range(2):
        J.route_webhooks(stream(), subs, f"{base}/routed", f"{base}/quarantine", f"{base}/seen", f"{base}/checkpoint")
    got = spark.read.parquet(f"{base}/routed").select(*J.ROUTED_COLUMNS).toPandas()
    assert_same(got, duck(few_days_dir).execute(J.REGISTRY_WEBHOOK_ROUTER_STREAM_SQL).df())


def test_router_survives_malformed_first_batch_and_late_redelivery(spark):
    """Made-up payloads: a malformed one first, then an event, its re-delivery after 30
    days, and a version number too long for an int."""
    base = work_dir(spark, "router-odd")
    body = '{"event": "E", "webhook_id": "%s", "event_timestamp": 1735700000000, "model_name": "m", "version": "%s"}'
    rows = [(1, "2025-01-01", "{"), (3, "2025-02-01", body % ("w", "1")), (2, "2025-01-02", body % ("w", "1")), (4, "2025-01-03", body % ("x", "99999999999"))]
    for delivery, day, text in rows:
        (spark.createDataFrame([(delivery, day, "s", text)], "delivery_id long, received_at string, source string, body string")
         .withColumn("received_at", F.to_timestamp("received_at")).coalesce(1).write.parquet(f"{base}/in/{len(rows)}-{rows.index((delivery, day, text))}"))
        stream = spark.readStream.schema(J.DELIVERIES_SCHEMA).option("recursiveFileLookup", "true").parquet(f"{base}/in")
        subs = spark.createDataFrame([("s1", None, ["E"], "job:1", "ACTIVE")], "subscription_id string, model_name string, events array<string>, target string, status string")
        J.route_webhooks(stream, subs, f"{base}/routed", f"{base}/quarantine", f"{base}/seen", f"{base}/checkpoint")
    got = spark.read.schema(J.ROUTED_SCHEMA).parquet(f"{base}/routed")
    assert sorted((r.delivery_id, r.version) for r in got.collect()) == [(2, 1), (4, None)]


def test_folders_cover_every_batch_once():
    for batches in (0, 1, 9, 10, 237, 1000):
        covered = [b for level, n in B.folders_of(batches) for b in range(n * B.FAN_IN**level, (n + 1) * B.FAN_IN**level)]
        assert sorted(covered) == list(range(batches))


def test_many_small_batches_end_in_few_files(spark):
    table, schema = work_dir(spark, "small-batches"), J.IDS_SCHEMA
    for b in [*range(99), 98, 99]:  # batch 98 is replayed
        rows = spark.createDataFrame([(b * 2, None), (b * 2 + 1, None)] if b % 7 else [], schema)
        B.write_batch(rows.withColumn("day", F.date_add(F.lit("2025-01-01").cast("date"), (F.col("score_id") % 2).cast("int"))), table, b, "day")
    got = B.read_batches(spark, table, schema, 100)
    assert sorted(r.score_id for r in got.collect()) == [i for i in range(200) if i // 2 % 7]
    assert len(got.inputFiles()) == 2  # one for each day
    assert B.read_batches(spark, table, schema, 57).count() == 2 * sum(b % 7 > 0 for b in range(57))


def test_lasting_events_give_the_same_stages(spark, odd_dir):
    events = history.events(spark, odd_dir).persist()
    part = F.pmod(F.xxhash64("event_id"), F.lit(3))
    merged = events.where("false")
    for k in range(3):
        merged = history.lasting_events(merged.unionByName(events.where(part == k)))
    merged = merged.persist()
    assert merged.count() < events.count()
    assert_same(history.version_stages(merged).toPandas(), history.version_stages(events).toPandas())
