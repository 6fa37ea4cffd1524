"""Training sets whose features are what was known when each observation was made."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.asof import as_of
from quarry.plans.feature_store import ATTRIBUTES, KEY, OLD_AND_CHANGES_SQL, attribute_table
from quarry.plans.features import subscribers
from quarry.sources.tables import read_table

OBSERVED = ["score_id", KEY, "scored_at", "label"]


def labeled_observations(scores: DataFrame) -> DataFrame:
    """Scored customers whose actual churn is known, repeated deliveries once."""
    return scores.where(F.col("label").isNotNull() & ~F.isnan("label")).select(*OBSERVED).distinct()


def point_in_time_features(observations: DataFrame, table: DataFrame, changes: DataFrame) -> DataFrame:
    """Each observation with the customer's attributes as stored at its ``scored_at``.

    ``table`` holds the attributes before any change; ``changes`` carry some attributes each,
    and count from their ``updated_at`` on. ``updated_at`` is the customer's latest change by
    then. Customers that nothing was known about keep their row, with NULL attributes.
    """
    order = F.lit(None).cast("timestamp").alias("changed_at"), F.lit(None).cast("long").alias("update_id")
    start = table.select(KEY, *order, *ATTRIBUTES, F.lit(None).cast("timestamp").alias("updated_at"))
    later = changes.select(KEY, F.col("updated_at").alias("changed_at"), "update_id", *ATTRIBUTES, "updated_at")
    return as_of(observations, "scored_at", start.unionByName(later), "changed_at", KEY, [*ATTRIBUTES, "updated_at"], ["update_id"])


def churn_point_in_time_training_set(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every labeled churn observation with the customer's attributes as known at scoring time."""
    return point_in_time_features(labeled_observations(read_table(spark, sf_dir, "churn_scores")),
                                  attribute_table(subscribers(spark, sf_dir)), read_table(spark, sf_dir, "account_updates"))


CHURN_POINT_IN_TIME_TRAINING_SET_SQL = OLD_AND_CHANGES_SQL + f""",
seen AS (SELECT DISTINCT score_id, "{KEY}", scored_at, label FROM churn_scores WHERE label IS NOT NULL AND NOT isnan(label))
SELECT s.score_id, s."{KEY}", s.scored_at, s.label, {", ".join(
    f'coalesce(arg_max(c."{a}", (c.updated_at, c.update_id)) FILTER (WHERE c."{a}" IS NOT NULL), any_value(o."{a}")) AS "{a}"'
    for a in ATTRIBUTES)}, max(c.updated_at) AS updated_at
FROM seen s LEFT JOIN old o ON o."{KEY}" = s."{KEY}" LEFT JOIN ch c ON c."{KEY}" = s."{KEY}" AND c.updated_at <= s.scored_at
GROUP BY 1, 2, 3, 4"""
