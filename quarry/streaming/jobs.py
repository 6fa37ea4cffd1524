"""Structured Streaming jobs over predictions, the registry log and webhook
deliveries.

Every source is a file stream with a declared schema, and every job keeps a
checkpoint, so a restart resumes where the last committed micro-batch ended:

- prediction ingest: each micro-batch drops the ids that earlier batches stored for
  the same scoring days, whatever their age, and writes the new rows by day; bad rows
  go to a quarantine and are remembered in the same way;
- prediction monitor: each micro-batch records the counts of its new rows per model
  version and scoring day, and readers add them up;
- registry stages: each micro-batch stores those of its events that can still matter,
  by model bucket, and only the buckets it touched are derived anew and replaced in the
  stage table;
- webhook router: valid payloads are stored by the day of their event, which a
  re-delivery repeats, and the matches of the days that a micro-batch touches are
  derived anew, so the earliest delivery counts even if it arrives last.

``foreachBatch`` writes go to folders named by batch id and are overwritten when
a batch is replayed, which makes them idempotent. Folders of small batches are merged
as they add up (``quarry.streaming.batches``), so that a lookup reads few files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter

from quarry.functions.scalars import utc_day
from quarry.plans.history import lasting_events, version_stages
from quarry.plans.webhooks import parse_events
from quarry.session import work_dir
from quarry.sources.run_log import EVENT_SCHEMA
from quarry.streaming.batches import committed_batches, read_batches, write_batch

SCORES_SCHEMA = T.StructType([
    T.StructField("score_id", T.LongType()),
    T.StructField("customerID", T.StringType()),
    T.StructField("model_name", T.StringType()),
    T.StructField("model_version", T.IntegerType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("split", T.StringType()),
    T.StructField("label", T.DoubleType()),
    T.StructField("prediction", T.DoubleType()),
    T.StructField("probability", T.ArrayType(T.DoubleType())),
    T.StructField("scored_at", T.TimestampType()),
    T.StructField("ingested_at", T.TimestampType()),
])

DELIVERIES_SCHEMA = T.StructType([
    T.StructField("delivery_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("source", T.StringType()),
    T.StructField("body", T.StringType()),
])

# Buckets of the registry stage table; a micro-batch rewrites only the buckets of
# the models it touched.
STAGE_BUCKETS = 64
STAGES_SCHEMA = "model_name string, version int, stage string, bucket int"


def file_stream(spark: SparkSession, folder: str, table: str, schema: T.StructType) -> DataFrame:
    """The Parquet files of ``table`` in ``folder`` (``<table>.parquet`` or a folder of
    that name) read as a stream with a declared schema."""
    # A stream takes a single file only by a pattern; this one matches just the table's name.
    return spark.readStream.schema(schema).parquet(f"{folder.rstrip('/')}/{table}[.]parquet")


def run_to_end(writer: DataStreamWriter) -> None:
    """Process everything available now, then stop; errors are raised."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


# --- prediction ingest --------------------------------------------------------------

def touched_days(rows: DataFrame) -> list:
    """The days of a micro-batch: one value for each calendar day in it."""
    return [r[0] for r in rows.select("day").distinct().collect()]


IDS_SCHEMA = T.StructType([T.StructField("score_id", T.LongType()), T.StructField("day", T.DateType())])
STORED_SCORES_SCHEMA = T.StructType([*SCORES_SCHEMA, T.StructField("day", T.DateType())])


def new_scores(batch: DataFrame, batch_id: int, stored: Sequence[str]) -> DataFrame:
    """Each score id of the batch once, without those that earlier batches have in the
    ``stored`` tables. Copies share their scoring time, so only the batch's own days
    are read; the batch's own folder is left out, which makes a replay safe."""
    rows = batch.dropDuplicates(["score_id"]).withColumn("day", utc_day("scored_at"))
    if batch_id == 0:
        return rows
    days = touched_days(rows)
    for table in stored:
        earlier = read_batches(batch.sparkSession, table, IDS_SCHEMA, batch_id).where(F.col("day").isin(days))
        rows = rows.join(earlier.select("score_id"), "score_id", "left_anti")
    return rows


def good_probability(probability: Column) -> Column:
    return F.coalesce(F.size(probability) == 2, F.lit(False))


def ingest_scores(stream: DataFrame, table: str, quarantine: str, checkpoint: str) -> None:
    """Write good rows once per score id to ``table`` partitioned by batch and UTC scoring
    day, and rows without a two-element probability to ``quarantine``."""
    def store(batch: DataFrame, batch_id: int) -> None:
        rows = new_scores(batch, batch_id, [table, quarantine]).persist()
        good = good_probability(F.col("probability"))
        for part, folder in ((rows.where(good), table), (rows.where(~good), quarantine)):
            write_batch(part.select(*SCORES_SCHEMA.names, "day"), folder, batch_id, "day")
        rows.unpersist()

    run_to_end(stream.writeStream.foreachBatch(store).option("checkpointLocation", checkpoint))


def churn_scores_stream_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The day-partitioned prediction table built from the prediction stream."""
    base = work_dir(spark, "scores-ingest")
    ingest_scores(file_stream(spark, sf_dir, "churn_scores", SCORES_SCHEMA), f"{base}/table",
                  f"{base}/quarantine", f"{base}/checkpoint")
    return read_batches(spark, f"{base}/table", STORED_SCORES_SCHEMA, committed_batches(spark, f"{base}/checkpoint"))


# --- prediction monitor ---------------------------------------------------------------

MONITOR_KEYS = ["model_name", "model_version", "day"]


COUNTS_SCHEMA = T.StructType([
    T.StructField("model_name", T.StringType()), T.StructField("model_version", T.IntegerType()), T.StructField("day", T.DateType()),
    *[T.StructField(c, T.LongType()) for c in ("rows", "labeled", "predicted", "positives", "correct")]])


def monitor_counts(rows: DataFrame) -> DataFrame:
    """Counts per model version and scoring day."""
    has_pred = F.col("prediction").isNotNull()
    labeled = F.col("label").isNotNull() & has_pred
    return rows.groupBy(*MONITOR_KEYS).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(labeled).alias("labeled"),
        F.count_if(has_pred).alias("predicted"),
        F.count_if(F.col("prediction") == 1.0).alias("positives"),
        F.count_if(labeled & (F.col("label") == F.col("prediction"))).alias("correct"))


def summed_counts(counts: DataFrame) -> DataFrame:
    """One row per model version and scoring day from the counts of several batches."""
    return counts.groupBy(*MONITOR_KEYS).agg(*[F.sum(c).alias(c) for c in counts.columns if c not in MONITOR_KEYS])


def monitor_rates(counts: DataFrame) -> DataFrame:
    return counts.select(
        *MONITOR_KEYS, "rows", "labeled",
        F.when(F.col("predicted") > 0, F.col("positives") / F.col("predicted")).alias("positive_rate"),
        F.when(F.col("labeled") > 0, F.col("correct") / F.col("labeled")).alias("accuracy"))


def monitor_scores(stream: DataFrame, table: str, checkpoint: str) -> None:
    """Record the counts of each micro-batch's new score ids in the batch's own folder
    below ``table``; the ids counted so far are kept by day in ``<table>-ids``."""
    ids = f"{table}-ids"

    def record(batch: DataFrame, batch_id: int) -> None:
        rows = new_scores(batch, batch_id, [ids]).persist()
        write_batch(rows.select("score_id", "day"), ids, batch_id, "day")
        write_batch(monitor_counts(rows), table, batch_id, reduce=summed_counts)
        rows.unpersist()

    run_to_end(stream.writeStream.foreachBatch(record).option("checkpointLocation", checkpoint))


def current_monitor(spark: SparkSession, table: str, checkpoint: str) -> DataFrame:
    """Counts per model version and day summed over the finished batches, as rates."""
    return monitor_rates(summed_counts(read_batches(spark, table, COUNTS_SCHEMA, committed_batches(spark, checkpoint))))


def score_monitor_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Row count, positive rate and accuracy per model version and scoring day."""
    base = work_dir(spark, "scores-monitor")
    monitor_scores(file_stream(spark, sf_dir, "churn_scores", SCORES_SCHEMA), f"{base}/table", f"{base}/checkpoint")
    return current_monitor(spark, f"{base}/table", f"{base}/checkpoint")


# --- registry stages ----------------------------------------------------------------------

def stage_bucket(model_name: Column) -> Column:
    return F.pmod(F.xxhash64(model_name), F.lit(STAGE_BUCKETS)).cast("int")


def maintain_stages(stream: DataFrame, log: str, stages: str, checkpoint: str) -> None:
    """Store the lasting events of each micro-batch in ``log`` and replace the current
    stages of the buckets it touched. Merged batches keep only events that still matter,
    so a batch reads about as many rows as its buckets have versions, not their history."""
    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        events = batch.select(*EVENT_SCHEMA.names, stage_bucket(F.col("model_name")).alias("bucket"))
        touched = [r["bucket"] for r in events.select("bucket").distinct().collect()]  # at most STAGE_BUCKETS
        write_batch(events, log, batch_id, "bucket", reduce=lasting_events)
        logged = read_batches(spark, log, events.schema, batch_id + 1).where(F.col("bucket").isin(touched))
        current = version_stages(logged).withColumn("bucket", stage_bucket(F.col("model_name")))
        (current.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("bucket").parquet(stages))

    run_to_end(stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint))


def registry_stage_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Current stage of every model version, maintained from the registry stream."""
    base = work_dir(spark, "registry-stages")
    maintain_stages(file_stream(spark, sf_dir, "registry_events", EVENT_SCHEMA), f"{base}/log",
                    f"{base}/stages", f"{base}/checkpoint")
    return spark.read.schema(STAGES_SCHEMA).parquet(f"{base}/stages").select("model_name", "version", "stage")


# --- webhook router -------------------------------------------------------------------------

ROUTED_COLUMNS = ["delivery_id", "subscription_id", "event", "model_name", "version", "to_stage", "target"]
ROUTED_SCHEMA = ("delivery_id long, subscription_id string, event string, model_name string, version int, to_stage string, "
                 "target string, day date")


def active_subscriptions(subscriptions: DataFrame) -> DataFrame:
    """One row per active subscription and event it listens to."""
    return (subscriptions.where(F.col("status") == "ACTIVE")
            .select("subscription_id", F.col("model_name").alias("sub_model"), "target",
                    F.explode_outer("events").alias("event"))
            .where(F.col("event").isNotNull()).dropDuplicates(["subscription_id", "event"]))


def match_subscriptions(deliveries: DataFrame, subs: DataFrame) -> DataFrame:
    """Deliveries matched to subscriptions listening to their event, for their model or
    for every model. Events have few different values, so subscriptions of one model are
    joined on it as well."""
    own = deliveries.join(subs.where("sub_model IS NOT NULL").withColumn("model_name", F.col("sub_model")), ["event", "model_name"])
    return own.unionByName(deliveries.join(subs.where("sub_model IS NULL"), "event"))


VALID_SCHEMA = T.StructType([
    T.StructField("delivery_id", T.LongType()), T.StructField("received_at", T.TimestampType()), T.StructField("event", T.StringType()),
    T.StructField("model_name", T.StringType()), T.StructField("version", T.IntegerType()), T.StructField("to_stage", T.StringType()),
    T.StructField("webhook_id", T.StringType()), T.StructField("day", T.DateType())])


def body_field(name: str, kind: str) -> Column:
    return F.try_variant_get(F.try_parse_json("body"), f"$.{name}", kind)


def event_day(millis: Column) -> Column:
    """The UTC day of an event time in epoch milliseconds; day 0 if it has none."""
    return F.date_add(F.lit("1970-01-01").cast("date"), F.coalesce(F.floor(millis / 86_400_000), F.lit(0)).try_cast("int"))


def route_webhooks(stream: DataFrame, subscriptions: DataFrame, out: str, quarantine: str, seen: str,
                   checkpoint: str) -> None:
    """Quarantine each micro-batch's malformed payloads, store the valid ones in ``seen``,
    and replace the matches in ``out`` of the event days that the batch touched: those of
    the earliest delivery of each webhook id with the active subscriptions."""
    subs = active_subscriptions(subscriptions)
    subs.write.mode("overwrite").parquet(f"{seen}-subscriptions")
    subs = subscriptions.sparkSession.read.parquet(f"{seen}-subscriptions")

    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        parsed = (parse_events(batch).withColumn("webhook_id", body_field("webhook_id", "string"))
                  .withColumn("day", event_day(body_field("event_timestamp", "long"))).persist())
        parsed.where("malformed").write.mode("overwrite").parquet(f"{quarantine}/batch_id={batch_id}")
        valid = parsed.where("NOT malformed")
        days = touched_days(valid)
        write_batch(valid.select(*VALID_SCHEMA.names), seen, batch_id, "day")
        parsed.unpersist()
        stored = read_batches(spark, seen, VALID_SCHEMA, batch_id + 1).where(F.col("day").isin(days))
        first = (stored.where("webhook_id IS NOT NULL").groupBy("day", "webhook_id")
                 .agg(F.min(F.struct("received_at", "delivery_id", "event", "model_name", "version", "to_stage")).alias("d"))
                 .select("day", "d.*"))
        routed = first.unionByName(stored.where("webhook_id IS NULL").select(first.columns))
        (match_subscriptions(routed, subs).select(*ROUTED_COLUMNS, "day").hint("rebalance", "day")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(out))

    run_to_end(stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint))


def registry_webhook_router_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One notification row per routed delivery and matching active subscription."""
    base = work_dir(spark, "webhook-router")
    subscriptions = spark.read.parquet(f"{sf_dir.rstrip('/')}/webhook_subscriptions.parquet")
    route_webhooks(file_stream(spark, sf_dir, "webhook_deliveries", DELIVERIES_SCHEMA), subscriptions,
                   f"{base}/routed", f"{base}/quarantine", f"{base}/seen", f"{base}/checkpoint")
    return spark.read.schema(ROUTED_SCHEMA).parquet(f"{base}/routed").select(*ROUTED_COLUMNS)


# --- batch statements of the final stream results, for checking (DuckDB SQL) -----------

CHURN_SCORES_STREAM_INGEST_SQL = """
SELECT *, CAST(scored_at AS DATE) AS day
FROM (SELECT * FROM churn_scores QUALIFY row_number() OVER (PARTITION BY score_id ORDER BY ingested_at) = 1)
WHERE coalesce(len(probability) = 2, false)"""

SCORE_MONITOR_STREAM_SQL = """
WITH d AS (SELECT * FROM churn_scores QUALIFY row_number() OVER (PARTITION BY score_id ORDER BY ingested_at) = 1),
c AS (
  SELECT model_name, model_version, CAST(scored_at AS DATE) AS day, count(*) AS rows,
         count(*) FILTER (WHERE label IS NOT NULL AND prediction IS NOT NULL) AS labeled,
         count(prediction) AS predicted, count(*) FILTER (WHERE prediction = 1.0) AS positives,
         count(*) FILTER (WHERE label IS NOT NULL AND prediction IS NOT NULL AND label = prediction) AS correct
  FROM d GROUP BY ALL
)
SELECT model_name, model_version, day, rows, labeled,
       CASE WHEN predicted > 0 THEN positives / predicted END AS positive_rate,
       CASE WHEN labeled > 0 THEN correct / labeled END AS accuracy
FROM c"""

REGISTRY_WEBHOOK_ROUTER_STREAM_SQL = r"""
WITH j AS (
  SELECT delivery_id, received_at, CASE WHEN json_valid(body) THEN body END AS body FROM webhook_deliveries
), p AS (
  SELECT *, coalesce(json_type(body) = 'OBJECT'
                  AND json_type(body, '$.event') = 'VARCHAR' AND length(body ->> '$.event') > 0
                  AND json_type(body, '$.model_name') = 'VARCHAR' AND length(body ->> '$.model_name') > 0
                  AND json_type(body, '$.version') = 'VARCHAR'
                  AND regexp_full_match(body ->> '$.version', '[0-9]+'), false) AS ok
  FROM j
), v AS (
  SELECT delivery_id, received_at, body ->> '$.event' AS event, body ->> '$.model_name' AS model_name,
         TRY_CAST(body ->> '$.version' AS INTEGER) AS version, body ->> '$.to_stage' AS to_stage,
         body ->> '$.webhook_id' AS webhook_id
  FROM p WHERE ok
), f AS (
  SELECT * FROM v
  QUALIFY webhook_id IS NULL
       OR row_number() OVER (PARTITION BY webhook_id ORDER BY received_at, delivery_id) = 1
), s AS (
  SELECT DISTINCT subscription_id, sub_model, target, event FROM (
    SELECT subscription_id, model_name AS sub_model, target, unnest(events) AS event
    FROM webhook_subscriptions WHERE status = 'ACTIVE') WHERE event IS NOT NULL
)
SELECT f.delivery_id, s.subscription_id, f.event, f.model_name, f.version, f.to_stage, s.target
FROM f JOIN s ON f.event = s.event AND (s.sub_model IS NULL OR s.sub_model = f.model_name)"""
