"""Run and registry logs as ordinary append-only tables.

A training job logs one row per run, with the same columns as the run-history
table (parameters and metrics as maps, the folder its model was saved to), and
registry actions append rows with the registry log's columns. Readers take the
given history and the appended rows together, so every history query works on
both without a tracking service.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.operators.ordering import row_index

RUN_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("experiment_id", T.StringType()),
    T.StructField("run_name", T.StringType()),
    T.StructField("start_time", T.TimestampType()),
    T.StructField("end_time", T.TimestampType()),
    T.StructField("status", T.StringType()),
    T.StructField("lifecycle_stage", T.StringType()),
    T.StructField("params", T.MapType(T.StringType(), T.StringType())),
    T.StructField("metrics", T.MapType(T.StringType(), T.DoubleType())),
    T.StructField("artifact_uri", T.StringType()),
])

EVENT_SCHEMA = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("model_name", T.StringType()),
    T.StructField("version", T.IntegerType()),
    T.StructField("kind", T.StringType()),
    T.StructField("to_stage", T.StringType()),
    T.StructField("archive_existing", T.BooleanType()),
    T.StructField("run_id", T.StringType()),
])

MODEL_FOLDER = "model"


@dataclass
class Run:
    """One training run: where its artifacts go and what it logged."""
    experiment_id: str
    run_name: str
    artifact_root: str
    run_id: str = field(default_factory=lambda: uuid.uuid4().hex)
    start_time: dt.datetime = field(default_factory=lambda: dt.datetime.now(dt.timezone.utc))
    params: dict[str, str] = field(default_factory=dict)
    metrics: dict[str, float] = field(default_factory=dict)

    @property
    def artifact_uri(self) -> str:
        return f"{self.artifact_root.rstrip('/')}/{self.run_id}/{MODEL_FOLDER}"

    def log_params(self, params: dict[str, object]) -> None:
        self.params.update({k: None if v is None else str(v) for k, v in params.items()})

    def log_metrics(self, metrics: dict[str, float | None]) -> None:
        self.metrics.update({k: float(v) for k, v in metrics.items() if v is not None})


def start_run(experiment_id: str, run_name: str, artifact_root: str) -> Run:
    return Run(experiment_id, run_name, artifact_root)


def finish_run(spark: SparkSession, run: Run, log_path: str, status: str = "FINISHED") -> DataFrame:
    """Append the run's row to the run log at ``log_path`` and return that row."""
    row = (run.run_id, run.experiment_id, run.run_name, run.start_time, dt.datetime.now(dt.timezone.utc),
           status, "active", run.params, run.metrics, run.artifact_uri)
    df = spark.createDataFrame([row], RUN_SCHEMA)
    df.write.mode("append").parquet(log_path)
    return df


def read_log(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Rows appended at ``path``; an empty table when nothing was appended yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return spark.createDataFrame([], schema)
        raise


def all_runs(spark: SparkSession, history: DataFrame, log_path: str) -> DataFrame:
    """The given run history together with the runs this library logged."""
    return history.select(*RUN_SCHEMA.names).unionByName(read_log(spark, log_path, RUN_SCHEMA))


def all_events(spark: SparkSession, history: DataFrame, log_path: str) -> DataFrame:
    """The given registry log together with the events this library appended."""
    return history.select(*EVENT_SCHEMA.names).unionByName(read_log(spark, log_path, EVENT_SCHEMA))


def register_versions(events: DataFrame, chosen: DataFrame, stage_col: str, log_path: str) -> DataFrame:
    """Register one new version per row of ``chosen`` (``model_name, run_id`` and a
    target stage) and append its 'created' event, plus a 'transitioned' event when
    the stage is not 'None', to the registry log at ``log_path``.

    New versions continue each model's highest version; new event ids continue the
    highest event id. Both are aggregations, so the registry log is never collected;
    events are numbered without gaps, in many tasks. Returns the appended events.
    """
    top_version = events.groupBy("model_name").agg(F.max("version").alias("_top"))
    top_event = events.agg(F.max("event_id")).first()[0] or 0
    now = F.current_timestamp()
    numbered = (chosen.join(top_version, "model_name", "left").withColumn("_top_event", F.lit(top_event))
                .withColumn("_version", (F.coalesce(F.col("_top"), F.lit(0))
                                         + F.row_number().over(_by_model())).cast("int")))
    created = numbered.select(
        F.lit("created").alias("kind"), F.lit(None).cast("string").alias("to_stage"),
        F.lit(None).cast("boolean").alias("archive_existing"), "*")
    moved = numbered.where(F.col(stage_col) != "None").select(
        F.lit("transitioned").alias("kind"), F.col(stage_col).alias("to_stage"),
        F.lit(True).alias("archive_existing"), "*")
    both = created.unionByName(moved, allowMissingColumns=True)
    both = row_index(both.select("_top_event", "model_name", "_version", "kind", "to_stage", "archive_existing", "run_id"),
                     ["model_name", "_version", "kind"], "_order")
    appended = both.select(
        (F.col("_top_event") + F.col("_order") + 1).cast("bigint").alias("event_id"), now.alias("ts"), "model_name",
        F.col("_version").alias("version"), "kind", "to_stage", "archive_existing", "run_id")
    appended.write.mode("append").parquet(log_path)
    return appended


def _by_model() -> WindowSpec:
    return Window.partitionBy("model_name").orderBy("run_id")
