"""Queries over training-run history (``training_runs``) and the model registry log
(``registry_events``), answered for every experiment and model at once.

Runs carry their hyper-parameters and metrics as maps. The registry log is an
append-only list of events (created, transitioned, requested, approved, rejected);
versions and stages are derived from it in event order (time, then event id).
Per-group picks are aggregates or partial window limits, so a very busy shared
experiment or model does not pile up in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.scalars import model_uri, normalize_stage, run_uri, safe_model_name
from quarry.operators.ordering import running_totals
from quarry.operators.selection import best_per_group, top_n_per_group
from quarry.sources.tables import read_table

# The metric that ranks classifier runs, matched exactly.
RANK_METRIC = "Test_ROC_AUC"
# Promotion rules for Staging: a classifier passes on accuracy OR ROC AUC, a
# regressor when its test RMSE does not exceed the limit.
MIN_ACCURACY = 0.9
MIN_ROC_AUC = 0.8
MAX_RMSE = 4.0
STAGES_ARCHIVED_BY_PROMOTION = ["Staging", "Production"]


def runs(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "training_runs")


def events(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "registry_events")


def metric(name: str) -> Column:
    return F.col("metrics").getItem(name)


def metrics_long(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One row per run and logged metric; spaces in names become underscores."""
    r = runs(spark, sf_dir).select("run_id", "experiment_id", F.explode("metrics").alias("metric", "value"))
    return r.where(F.col("value").isNotNull()).select(
        "run_id", "experiment_id", F.regexp_replace("metric", " ", "_").alias("metric"), "value")


METRICS_LONG_SQL = """
SELECT run_id, experiment_id, replace(k, ' ', '_') AS metric, metrics[k] AS value
FROM (SELECT run_id, experiment_id, metrics, unnest(map_keys(metrics)) AS k FROM training_runs)
WHERE metrics[k] IS NOT NULL"""


def params_long(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One row per run and parameter that has a value."""
    r = runs(spark, sf_dir).select("run_id", F.explode("params").alias("param", "value"))
    return r.where(F.col("value").isNotNull())


PARAMS_LONG_SQL = """
SELECT run_id, k AS param, params[k] AS value
FROM (SELECT run_id, params, unnest(map_keys(params)) AS k FROM training_runs)
WHERE params[k] IS NOT NULL"""


def _active(spark: SparkSession, sf_dir: str) -> DataFrame:
    return runs(spark, sf_dir).where(F.col("lifecycle_stage") == "active")


def best_run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per experiment, the active run with the highest Test_ROC_AUC (runs without it
    last); later start time, then larger run id, wins ties."""
    a = _active(spark, sf_dir).withColumn("metric_value", metric(RANK_METRIC))
    order = [F.col("metric_value").isNotNull(), F.col("metric_value"), F.col("start_time"), F.col("run_id")]
    return best_per_group(a, ["experiment_id"], order, ["run_id", "metric_value", "start_time"])


BEST_RUN_SQL = """
SELECT experiment_id, run_id, metrics['Test_ROC_AUC'] AS metric_value, start_time
FROM training_runs WHERE lifecycle_stage = 'active'
QUALIFY row_number() OVER (PARTITION BY experiment_id
                           ORDER BY metrics['Test_ROC_AUC'] DESC NULLS LAST, start_time DESC, run_id DESC) = 1"""


def latest_run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per experiment, the most recently started active run."""
    a = _active(spark, sf_dir)
    return best_per_group(a, ["experiment_id"], [F.col("start_time"), F.col("run_id")],
                          ["run_id", "start_time", "artifact_uri"])


LATEST_RUN_SQL = """
SELECT experiment_id, run_id, start_time, artifact_uri
FROM training_runs WHERE lifecycle_stage = 'active'
QUALIFY row_number() OVER (PARTITION BY experiment_id ORDER BY start_time DESC, run_id DESC) = 1"""


def experiment_leaderboard(spark: SparkSession, sf_dir: str, n: int = 3) -> DataFrame:
    """Per experiment, the top ``n`` finished active runs by Test_ROC_AUC."""
    a = (_active(spark, sf_dir).where(F.col("status") == "FINISHED")
         .withColumn("test_roc_auc", metric(RANK_METRIC)).where(F.col("test_roc_auc").isNotNull()))
    order = [F.col("test_roc_auc").desc(), F.col("start_time").desc(), F.col("run_id").desc()]
    top = top_n_per_group(a, ["experiment_id"], order, n)
    return top.select("experiment_id", F.col("rank").cast("int"), "run_id", "test_roc_auc",
                      F.col("params").getItem("max_depth").alias("max_depth"),
                      F.col("params").getItem("learning_rate").alias("learning_rate"))


EXPERIMENT_LEADERBOARD_SQL = """
SELECT experiment_id, CAST(rank AS INTEGER) AS rank, run_id, test_roc_auc, params['max_depth'] AS max_depth,
       params['learning_rate'] AS learning_rate
FROM (
  SELECT *, metrics['Test_ROC_AUC'] AS test_roc_auc,
         row_number() OVER (PARTITION BY experiment_id
                            ORDER BY metrics['Test_ROC_AUC'] DESC, start_time DESC, run_id DESC) AS rank
  FROM training_runs
  WHERE lifecycle_stage = 'active' AND status = 'FINISHED' AND metrics['Test_ROC_AUC'] IS NOT NULL
) WHERE rank <= 3"""


def version_numbers(created: DataFrame) -> DataFrame:
    """Number each model's created events 1, 2, ... in (ts, event_id) order.

    Uses the distributed running count, so one model with most of the registrations
    is spread over many tasks instead of one window partition.
    """
    numbered = running_totals(created, ["ts", "event_id"], partition_by=["model_name"], position_col="_pos")
    return numbered.withColumn("version", (F.col("_pos") + 1).cast("int")).drop("_pos")


def model_versions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every registration with its version number and run."""
    created = events(spark, sf_dir).where(F.col("kind") == "created").select("model_name", "ts", "event_id", "run_id")
    return version_numbers(created).select("model_name", "version", "run_id", F.col("ts").alias("created_at"),
                                           "event_id")


_MODEL_VERSIONS_SQL = """
SELECT model_name,
       CAST(row_number() OVER (PARTITION BY model_name ORDER BY ts, event_id) AS INTEGER) AS version,
       run_id, ts AS created_at, event_id
FROM registry_events WHERE kind = 'created'"""
MODEL_VERSIONS_SQL = _MODEL_VERSIONS_SQL


def lasting_events(ev: DataFrame) -> DataFrame:
    """The events that the stages of a registry log depend on, now and after any further
    events: for each version its creation, its last change of stage and its last archiving
    event for each stage. Columns stay; a busy model's log shrinks to a few rows a version."""
    stage = normalize_stage("to_stage")
    applied = F.col("kind").isin("transitioned", "approved")
    archives = applied & F.col("archive_existing") & stage.isin(*STAGES_ARCHIVED_BY_PROMOTION)
    roles = F.array_compact(F.array(F.when(F.col("kind") == "created", F.lit("created")), F.when(applied, F.lit("last")),
                                    F.when(archives, F.concat(F.lit("archives "), stage))))
    order = F.struct("ts", "event_id", stage.alias("stage"), F.struct(*ev.columns).alias("event"))
    return (ev.select("model_name", "version", order.alias("e"), F.explode(roles).alias("role"))
            .groupBy("model_name", "version", "role").agg(F.max("e").alias("e")).select("e.event.*").distinct())


def version_stages(ev: DataFrame) -> DataFrame:
    """The current stage of every created version of a registry log.

    A version takes the stage of its last transition or approval ('None' without
    one). It is archived when a later archiving event of another version of the same
    model moves into that stage. To test "a later archiving event by another version"
    without pairing versions, keep per (model, stage) the latest archiving event and
    the latest one by a version other than that event's: one of the two is the
    latest event that could archive any given version.
    """
    versions = ev.where(F.col("kind") == "created").select("model_name", "version").distinct()
    applied = (ev.where(F.col("kind").isin("transitioned", "approved"))
                 .withColumn("stage", normalize_stage("to_stage")))
    last = applied.groupBy("model_name", "version").agg(
        F.max(F.struct("ts", "event_id", "stage")).alias("last"))
    archivers = applied.where(F.col("archive_existing") & F.col("stage").isin(*STAGES_ARCHIVED_BY_PROMOTION))
    top1 = archivers.groupBy("model_name", "stage").agg(F.max(F.struct("ts", "event_id", "version")).alias("a1"))
    top2 = (archivers.join(top1, ["model_name", "stage"])
            .where(F.col("version") != F.col("a1.version"))
            .groupBy("model_name", "stage").agg(F.max(F.struct("ts", "event_id", "version")).alias("a2")))
    tops = top1.join(top2, ["model_name", "stage"], "left")

    cur = versions.join(last, ["model_name", "version"], "left").select(
        "model_name", "version", F.coalesce(F.col("last.stage"), F.lit("None")).alias("stage"),
        F.col("last.ts").alias("last_ts"), F.col("last.event_id").alias("last_id"))

    def later(a: str) -> Column:
        return (F.col(f"{a}.ts") > F.col("last_ts")) | (
            (F.col(f"{a}.ts") == F.col("last_ts")) & (F.col(f"{a}.event_id") > F.col("last_id")))

    other = F.when(F.col("a1.version") != F.col("version"), later("a1")).otherwise(
        F.coalesce(later("a2"), F.lit(False)))
    joined = cur.join(tops, ["model_name", "stage"], "left")
    archived = F.coalesce(other, F.lit(False))
    return joined.select("model_name", "version",
                         F.when(archived, F.lit("Archived")).otherwise(F.col("stage")).alias("stage"))


def model_stages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Current stage of every registered model version."""
    return version_stages(events(spark, sf_dir))


_STAGES_SQL = """
WITH ev AS (
  SELECT *, upper(substr(to_stage, 1, 1)) || lower(substr(to_stage, 2)) AS stage FROM registry_events
), versions AS (SELECT DISTINCT model_name, version FROM ev WHERE kind = 'created'),
applied AS (SELECT * FROM ev WHERE kind IN ('transitioned', 'approved')),
last AS (
  SELECT model_name, version, stage, ts, event_id FROM applied
  QUALIFY row_number() OVER (PARTITION BY model_name, version ORDER BY ts DESC, event_id DESC) = 1
), cur AS (
  SELECT v.model_name, v.version, coalesce(l.stage, 'None') AS stage, l.ts, l.event_id
  FROM versions v LEFT JOIN last l USING (model_name, version)
), stages AS (
  SELECT model_name, version,
         CASE WHEN EXISTS (
           SELECT 1 FROM applied a
           WHERE a.model_name = cur.model_name AND a.version <> cur.version AND a.archive_existing
             AND a.stage = cur.stage AND a.stage IN ('Staging', 'Production')
             AND (a.ts > cur.ts OR (a.ts = cur.ts AND a.event_id > cur.event_id))
         ) THEN 'Archived' ELSE stage END AS stage
  FROM cur
)"""

MODEL_STAGES_SQL = _STAGES_SQL + "SELECT * FROM stages"


def latest_version_by_stage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per model and stage held by some version: the highest version and the count."""
    s = model_stages(spark, sf_dir)
    return s.groupBy("model_name", "stage").agg(F.max("version").alias("version"),
                                                F.count("*").alias("versions"))


LATEST_VERSION_BY_STAGE_SQL = _STAGES_SQL + """
SELECT model_name, stage, max(version) AS version, CAST(count(*) AS BIGINT) AS versions FROM stages GROUP BY ALL"""


def gate(metrics: Column) -> tuple[Column, Column]:
    """(rule, passed) for a run's metrics map: classifier, regressor or none."""
    acc, auc, rmse = metrics.getItem("Test_accuracy"), metrics.getItem(RANK_METRIC), metrics.getItem("test_rmse")
    is_clf = acc.isNotNull() | auc.isNotNull()
    is_reg = rmse.isNotNull()
    rule = F.when(is_clf, "classifier").when(is_reg, "regressor").otherwise("none")
    clf_ok = F.coalesce(acc >= MIN_ACCURACY, F.lit(False)) | F.coalesce(auc >= MIN_ROC_AUC, F.lit(False))
    passed = F.when(is_clf, clf_ok).when(is_reg, F.coalesce(rmse <= MAX_RMSE, F.lit(False))).otherwise(F.lit(False))
    return rule, passed


def promotion_gate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whether each registered version's run passes the promotion rules for Staging."""
    v = model_versions(spark, sf_dir)
    r = runs(spark, sf_dir).select("run_id", "metrics")
    rule, passed = gate(F.col("metrics"))
    return v.join(r, "run_id", "left").select("model_name", "version", "run_id", rule.alias("rule"),
                                              passed.alias("passed"))


PROMOTION_GATE_SQL = """
WITH v AS (""" + _MODEL_VERSIONS_SQL + """),
j AS (SELECT v.*, r.metrics['Test_accuracy'] AS acc, r.metrics['Test_ROC_AUC'] AS auc, r.metrics['test_rmse'] AS rmse
      FROM v LEFT JOIN training_runs r USING (run_id))
SELECT model_name, version, run_id,
       CASE WHEN acc IS NOT NULL OR auc IS NOT NULL THEN 'classifier'
            WHEN rmse IS NOT NULL THEN 'regressor' ELSE 'none' END AS rule,
       CASE WHEN acc IS NOT NULL OR auc IS NOT NULL THEN coalesce(acc >= 0.9, false) OR coalesce(auc >= 0.8, false)
            WHEN rmse IS NOT NULL THEN rmse <= 4.0 ELSE false END AS passed
FROM j"""


def model_identifiers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Safe names and model and run URIs for every registration."""
    c = events(spark, sf_dir).where(F.col("kind") == "created")
    return c.select("event_id", safe_model_name("model_name").alias("safe_name"),
                    model_uri("model_name", "version").alias("model_uri"), run_uri("run_id").alias("run_uri"))


MODEL_IDENTIFIERS_SQL = """
SELECT event_id, translate(model_name, '/.:', '___') AS safe_name,
       'models:/' || model_name || '/' || CAST(version AS VARCHAR) AS model_uri,
       'runs:/' || run_id || '/model' AS run_uri
FROM registry_events WHERE kind = 'created'"""
