"""Rescoring after attribute changes: only the customers that changed, before and after."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import learning as ml
from quarry.plans.churn_models import codes_uri, labeled_silver, train_classifier
from quarry.plans.feature_store import ATTRIBUTES, KEY, latest_values, reject_null_keys
from quarry.plans.features import subscribers
from quarry.session import work_dir
from quarry.sources.tables import read_table

AFTER = "after_change"


def changed_customers(bronze: DataFrame, changes: DataFrame) -> DataFrame:
    """The export rows of changed customers as they were and, with ``after_change`` 1, as
    they are now. A customer that the export lacks, or has with conflicting rows, has only
    the second row, with nothing but the attributes that changes carried."""
    latest = latest_values(changes, KEY, ATTRIBUTES)
    export = bronze.join(latest.select(KEY), KEY, "left_semi").distinct()
    # Both rows come from one join, as each further join of a task takes memory of its own.
    held = export.groupBy(KEY).agg(F.count("*").alias("rows"), F.any_value(F.struct(*bronze.columns)).alias("old")).where("rows = 1")
    both = latest.join(held, KEY, "left")
    old = {c: F.col("old").getField(c) for c in bronze.columns}
    new = old | {KEY: F.col(KEY)} | {a: F.coalesce(F.col(a), old[a]).cast(bronze.schema[a].dataType) for a in ATTRIBUTES}
    before, after = (F.struct(*[v.alias(c) for c, v in row.items()], F.lit(k).alias(AFTER)) for k, row in enumerate((old, new)))
    return both.select(F.inline(F.array_compact(F.array(F.when(F.col("old").isNotNull(), before), after))))


def rescore_changed(spark: SparkSession, bronze: DataFrame, changes: DataFrame, model_uri: str) -> DataFrame:
    """Class-1 probability of every changed customer before and after the changes, by the
    model saved at ``model_uri`` and the category codes saved with it. Nothing is fitted, so
    a customer's result does not depend on who else is scored."""
    reject_null_keys(changes, KEY)
    rows, _ = labeled_silver(changed_customers(bronze, changes), spark.read.parquet(codes_uri(model_uri)))
    scored = ml.score_binary(PipelineModel.load(model_uri), rows, keep=[KEY, AFTER])
    return scored.groupBy(KEY).agg(F.max(F.when(F.col(AFTER) == 0, F.col(ml.SCORE))).alias("probability_before"),
                                   F.max(F.when(F.col(AFTER) == 1, F.col(ml.SCORE))).alias("probability_after"))


def churn_rescore_updated_customers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train and save the churn model, then score all changed customers with what was saved."""
    bronze = subscribers(spark, sf_dir)
    trained = train_classifier(spark, bronze, work_dir(spark, "churn-rescore"))
    return rescore_changed(spark, bronze, read_table(spark, sf_dir, "account_updates"), trained.run.artifact_uri)
