"""The churn classifier's life: train on silver with a seeded customer split and
log the run, explain it by split gain, promote the best run of each experiment,
and score every customer with the version the registry stage names.

Training data is written once to the shared folder before fitting, so the many
passes of boosting read a stored table rather than recomputing the encoding, and
a lost executor costs one stage. Metrics reuse the distributed evaluation
operators; only a handful of numbers per split reach the driver for logging.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.scalars import unit_hash
from quarry.operators import encoding as enc
from quarry.operators import evaluation as ev
from quarry.operators import learning as ml
from quarry.operators.selection import best_per_group
from quarry.plans import history
from quarry.plans.features import SUFFIX, subscribers, text_columns
from quarry.session import work_dir
from quarry.sources import run_log

KEY = "customerID"
TARGET = "Churn"
POSITIVE = "Yes"
LABEL = "label"
SPLIT = "split"
SEED = 42
TRAIN_SHARE = 0.7
EXPERIMENT = "churn-classifier"
REPORT_COLUMNS = ["split", "rows", "pr_auc", "roc_auc", "f05", "f2", "recall", "precision", "accuracy"]
# Report columns and the metric names they are logged under, after the split name.
LOGGED_METRICS = {"pr_auc": "PR_AUC", "roc_auc": "ROC_AUC", "f05": "F0.5", "f2": "F2", "recall": "recall",
                  "precision": "precision", "accuracy": "accuracy"}
SCORED_MODEL = "telco-churn-main"
SCORING_STAGES = ["Production", "Staging"]


def category_columns(bronze: DataFrame) -> list[str]:
    """The text columns that the model reads as codes: all but the key and the target."""
    return [c for c in text_columns(bronze) if c not in (KEY, TARGET)]


def labeled_silver(bronze: DataFrame, codes: DataFrame) -> tuple[DataFrame, list[str]]:
    """``bronze`` with its categories replaced by ``codes``, and the key, the raw target
    and a 0/1 ``label`` beside them; and the model input columns in silver order
    (numeric columns, then text codes)."""
    text, categories = text_columns(bronze), category_columns(bronze)
    coded = enc.apply_codes(bronze, codes, categories, SUFFIX)
    inputs = [c for c in bronze.columns if c not in text] + [f"{c}{SUFFIX}" for c in categories]
    out = coded.select(KEY, TARGET, *inputs).withColumn(
        LABEL, F.when(F.col(TARGET) == POSITIVE, 1.0).otherwise(0.0))
    return out, inputs


def customer_split(df: DataFrame, seed: int = SEED, train_share: float = TRAIN_SHARE) -> DataFrame:
    """'Train' or 'Test' by a seeded hash of the customer, so a customer's rows stay
    together and the split does not depend on partitioning."""
    return df.withColumn(SPLIT, F.when(unit_hash(KEY, seed) < train_share, "Train").otherwise("Test"))


def codes_uri(model_uri: str) -> str:
    """Where the category codes of a saved model are."""
    return f"{model_uri.rstrip('/')}-codes"


def save_model(model: PipelineModel, codes: DataFrame, uri: str) -> None:
    """Save a model at a new place, with the category codes that it was trained on beside it."""
    model.save(uri)
    codes.write.parquet(codes_uri(uri))


@dataclass(frozen=True)
class Trained:
    model: PipelineModel
    codes: DataFrame
    inputs: list[str]
    run: run_log.Run
    report: DataFrame
    scored_path: str


def train_classifier(spark: SparkSession, bronze: DataFrame, base: str, seed: int = SEED) -> Trained:
    """Fit boosted trees on the labeled silver rows of the train split, score both
    splits into ``<base>/scored``, log the run (parameters, metrics, model folder)
    to ``<base>/runs`` and save the model and its category codes with it."""
    codes = enc.frequency_codes(bronze, category_columns(bronze))
    data, inputs = labeled_silver(bronze, codes)
    prepared = customer_split(data.where(F.col(TARGET).isNotNull()), seed)
    prepared.write.mode("overwrite").parquet(f"{base}/input")
    stored = spark.read.parquet(f"{base}/input")

    run = run_log.start_run(EXPERIMENT, "classifier", f"{base}/artifacts")
    model = ml.fit_boosted_classifier(stored.where(F.col(SPLIT) == "Train"), inputs, LABEL, seed)
    scored = ml.score_binary(model, stored, keep=[KEY, SPLIT, LABEL])
    scored.write.mode("overwrite").parquet(f"{base}/scored")
    report = ev.classification_report(spark.read.parquet(f"{base}/scored"), [SPLIT], score=ml.SCORE,
                                      label=LABEL, prediction=ml.PREDICTION).select(*REPORT_COLUMNS)
    report.write.mode("overwrite").parquet(f"{base}/report")
    report = spark.read.parquet(f"{base}/report")

    run.log_params({"seed": seed, "train_fraction": TRAIN_SHARE, "max_iter": 20, "features": len(inputs)})
    for r in report.collect():  # two rows: Train and Test
        run.log_metrics({f"{r[SPLIT]}_{name}": r[col] for col, name in LOGGED_METRICS.items()})
    save_model(model, codes, run.artifact_uri)
    run_log.finish_run(spark, run, f"{base}/runs")
    return Trained(model, codes, inputs, run, report, f"{base}/scored")


def churn_train_classifier(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train and Test quality of a boosted churn classifier trained on this export."""
    return train_classifier(spark, subscribers(spark, sf_dir), work_dir(spark, "churn-train")).report


# --- explanation ------------------------------------------------------------------

def feature_gains(spark: SparkSession, trained: Trained) -> DataFrame:
    """``feature, splits, mean_gain`` for every input the trees split on."""
    gains = ml.split_gains(spark, trained.model, trained.run.artifact_uri)
    names = spark.createDataFrame(list(enumerate(trained.inputs)), "slot int, feature string")
    return (gains.join(F.broadcast(names), "slot")
                 .select("feature", F.col("splits").cast("bigint"),
                         (F.col("total_gain") / F.col("splits")).alias("mean_gain")))


def feature_importance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mean split gain of every feature the trained churn classifier uses."""
    trained = train_classifier(spark, subscribers(spark, sf_dir), work_dir(spark, "churn-importance"))
    return feature_gains(spark, trained)


def heaviest(weights: DataFrame, n: int) -> DataFrame:
    """The ``n`` largest non-zero weights ranked 1.. (ties by feature name) and the
    number of non-zero weights on every row. One row per model input, so the
    window's single partition is as small as the feature list."""
    nonzero = weights.where(F.col("weight") != 0)
    w = Window.orderBy(F.col("weight").desc(), "feature")
    ranked = nonzero.select(F.row_number().over(w).cast("int").alias("rank"), "feature", "weight",
                            F.count(F.lit(1)).over(Window.partitionBy()).alias("nonzero_features"))
    return ranked.where(F.col("rank") <= n)


def top_features(spark: SparkSession, sf_dir: str, n: int = 25) -> DataFrame:
    """The 25 heaviest non-zero mean-gain weights of the churn classifier."""
    trained = train_classifier(spark, subscribers(spark, sf_dir), work_dir(spark, "churn-top"))
    gains = feature_gains(spark, trained)
    names = spark.createDataFrame([(c,) for c in trained.inputs], "feature string")
    weights = names.join(gains, "feature", "left").select(
        "feature", F.coalesce(F.col("mean_gain"), F.lit(0.0)).alias("weight"))
    return heaviest(weights, n)


# --- promotion --------------------------------------------------------------------

def best_classifier_runs(runs: DataFrame) -> DataFrame:
    """Per experiment, the active run with the highest Test_ROC_AUC (ties: later
    start, then larger run id), with its gate decision and resulting stage."""
    auc = history.metric(history.RANK_METRIC)
    acc = history.metric("Test_accuracy")
    candidates = runs.where((F.col("lifecycle_stage") == "active") & auc.isNotNull()).select(
        "experiment_id", "run_id", "start_time", auc.alias("test_roc_auc"), acc.alias("test_accuracy"))
    best = best_per_group(candidates, ["experiment_id"],
                          [F.col("test_roc_auc"), F.col("start_time"), F.col("run_id")],
                          ["run_id", "test_roc_auc", "test_accuracy"])
    passed = (F.coalesce(F.col("test_accuracy") >= history.MIN_ACCURACY, F.lit(False))
              | F.coalesce(F.col("test_roc_auc") >= history.MIN_ROC_AUC, F.lit(False)))
    return best.select("experiment_id", "run_id", "test_roc_auc", "test_accuracy", passed.alias("passed"),
                       F.when(passed, "Staging").otherwise("None").alias("stage"))


def promoted_model_name(experiment_id: str | F.Column) -> F.Column:
    return F.concat(F.lit("churn-classifier-"), F.col(experiment_id) if isinstance(experiment_id, str)
                    else experiment_id)


def promote_best_runs(spark: SparkSession, runs: DataFrame, events: DataFrame, registry_log: str) -> DataFrame:
    """Pick and gate each experiment's best run, register it as a new version of the
    experiment's model and append the created and stage events to the registry log."""
    chosen = best_classifier_runs(runs)
    chosen.write.mode("overwrite").parquet(f"{registry_log}-chosen")
    chosen = spark.read.parquet(f"{registry_log}-chosen")
    to_register = chosen.select(promoted_model_name("experiment_id").alias("model_name"), "run_id", "stage")
    run_log.register_versions(events, to_register, "stage", registry_log)
    return chosen


def churn_promote_best_run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Best active classifier run per experiment, its gate and the stage it ends in."""
    base = work_dir(spark, "churn-promote")
    return promote_best_runs(spark, history.runs(spark, sf_dir), history.events(spark, sf_dir), f"{base}/registry")


# --- batch scoring ----------------------------------------------------------------

def resolve_staged_version(events: DataFrame, model_name: str = SCORED_MODEL,
                           stages: Sequence[str] = SCORING_STAGES) -> tuple[int, str]:
    """(version, run_id) of the highest version of ``model_name`` in the first of
    ``stages`` that holds any; an error when none does."""
    current = history.version_stages(events).where(
        (F.col("model_name") == model_name) & F.col("stage").isin(*stages))
    runs_of = events.where((F.col("kind") == "created") & (F.col("model_name") == model_name)).select(
        "version", "run_id")
    priority = F.array_position(F.array(*[F.lit(s) for s in stages]), F.col("stage"))
    row = (current.join(runs_of, "version", "left")
                  .orderBy(priority, F.col("version").desc()).select("version", "run_id").first())
    if row is None:
        raise LookupError(f"no version of {model_name} is in any of the stages {list(stages)}")
    return int(row["version"]), row["run_id"]


def scoring_rows(bronze: DataFrame, codes: DataFrame) -> DataFrame:
    """Silver rows of every customer in a model's own codes, exact repeats once."""
    data, inputs = labeled_silver(bronze, codes)
    return data.dropDuplicates([KEY, TARGET, *inputs])


def batch_score(spark: SparkSession, rows: DataFrame, version: int, model_uri: str, prediction_table: str,
                batch: str) -> DataFrame:
    """Score ``rows`` with the pipeline saved at ``model_uri`` (loaded once; Spark
    ships it to the tasks) and append them to ``prediction_table`` as the partition
    ``batch``; returns the appended rows."""
    model = PipelineModel.load(model_uri)
    scored = ml.score_binary(model, rows, keep=[KEY]).select(
        KEY, F.lit(version).cast("int").alias("model_version"), "probability", ml.PREDICTION)
    scored.withColumn("batch", F.lit(batch)).write.mode("append").partitionBy("batch").parquet(prediction_table)
    return spark.read.parquet(prediction_table).where(F.col("batch") == batch).drop("batch")


def score_by_stage(spark: SparkSession, bronze: DataFrame, events: DataFrame, runs: DataFrame,
                   prediction_table: str, model_name: str = SCORED_MODEL) -> DataFrame:
    """Resolve the staged version, find its run's saved model and score every
    customer of ``bronze`` with it, in the category codes saved with the model."""
    version, run_id = resolve_staged_version(events, model_name)
    uri = runs.where(F.col("run_id") == run_id).orderBy(F.col("start_time").desc()).select("artifact_uri").first()
    if uri is None:
        raise LookupError(f"run {run_id} of {model_name} version {version} has no saved model")
    rows = scoring_rows(bronze, spark.read.parquet(codes_uri(uri["artifact_uri"])))
    return batch_score(spark, rows, version, uri["artifact_uri"], prediction_table, f"v{version}-{uuid.uuid4().hex[:12]}")
