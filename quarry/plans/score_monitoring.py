"""Watching churn predictions after they are made: do scores drift from those the model
was trained on, do they match what happened, were they served by a version in
production, and how much revenue do they put at risk.

Copies of a prediction (rows equal in ``score_id``) count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.scalars import normalize_stage, positive_probability, present
from quarry.operators.ordering import running_totals
from quarry.plans.feature_store import CHURN_FEATURE_UPSERT_SQL, KEY, merged_attributes
from quarry.plans.history import STAGES_ARCHIVED_BY_PROMOTION, events
from quarry.plans.scores import CUSTOMER_LATEST_SCORE_SQL, VERSION, customer_latest_score, scores
from quarry.session import checkpoint_root

# Scores are compared in this many bins or bands.
BINS = 10
# Shares below this count as this much, so that an empty bin gives a finite index.
LEAST_SHARE = 0.0001
BASELINE_SPLIT = "train"
MAIN_MODEL = "telco-churn-main"
AT_RISK = 0.5

_SCORED_SQL = """
WITH scored AS (
  SELECT *, CAST(probability[2] AS DOUBLE) AS score FROM churn_scores
  WHERE probability[2] IS NOT NULL AND NOT isnan(probability[2])
  QUALIFY row_number() OVER (PARTITION BY score_id ORDER BY ingested_at) = 1
)"""


def scored(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predictions with a class-1 score that is a number, each once."""
    rows = scores(spark, sf_dir).select("score_id", *VERSION, "split", "label", "scored_at",
                                        present(positive_probability("probability")).alias("score"))
    return rows.where(F.col("score").isNotNull()).dropDuplicates(["score_id"])


# --- drift ------------------------------------------------------------------------

def decile_cuts(baseline: DataFrame) -> DataFrame:
    """Per version, the baseline's size and its nine decile scores, from rows
    (version, score, rows) with one row for each distinct score."""
    ranked = running_totals(baseline, ["score"], sums=["rows"], partition_by=VERSION)
    sizes = baseline.groupBy(*VERSION).agg(F.sum("rows").alias("baseline_rows"))
    reached = [F.min(F.when(F.col("cum_rows") * BINS >= F.col("baseline_rows") * k, F.col("score"))) for k in range(1, BINS)]
    return ranked.join(sizes, VERSION).groupBy(*VERSION, "baseline_rows").agg(F.array(*reached).alias("cuts"))


def churn_scoring_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Population stability index of each version's scores on each scoring day against
    the scores of its training split; NULL for a version without one."""
    checkpoint_root(spark)
    day = F.when(F.col("split") != BASELINE_SPLIT, F.to_date("scored_at"))
    counts = (scored(spark, sf_dir).groupBy(*VERSION, day.alias("day"), "score")
              .agg(F.count("*").alias("rows")).checkpoint())
    cuts = decile_cuts(counts.where("day IS NULL").drop("day"))
    placed = counts.join(cuts, VERSION, "left").withColumn("bin", F.size(F.filter("cuts", lambda c: c < F.col("score"))))
    filled = [F.sum(F.when(F.col("bin") == k, F.col("rows")).otherwise(0)) for k in range(BINS)]
    bins = placed.groupBy(*VERSION, "day").agg(F.sum("rows").alias("rows"), F.array(*filled).alias("bins"))
    baseline = bins.where("day IS NULL").select(*VERSION, F.col("rows").alias("baseline_rows"), F.col("bins").alias("baseline"))

    def share(bins: str, rows: str, k: int):
        return F.greatest(F.col(bins)[k] / F.col(rows), F.lit(LEAST_SHARE))

    psi = F.lit(0.0)
    for k in range(BINS):
        a, b = share("bins", "rows", k), share("baseline", "baseline_rows", k)
        psi = psi + (a - b) * F.ln(a / b)
    return (bins.where("day IS NOT NULL").join(baseline, VERSION, "left")
            .select(*VERSION, "day", "rows", F.coalesce("baseline_rows", F.lit(0)).alias("baseline_rows"),
                    F.when(F.col("baseline_rows").isNotNull(), psi).alias("psi")))


CHURN_SCORING_DRIFT_SQL = _SCORED_SQL + """
, ranked AS (
  SELECT model_name, model_version, score,
         row_number() OVER (PARTITION BY model_name, model_version ORDER BY score) AS r,
         count(*) OVER (PARTITION BY model_name, model_version) AS n
  FROM scored WHERE split = 'train'
), cuts AS (
  SELECT model_name, model_version, k, score AS cut FROM ranked, range(1, 10) t(k) WHERE r = (k * n + 9) // 10
), binned AS (
  SELECT s.score_id, s.model_name, s.model_version, CASE WHEN split <> 'train' THEN CAST(scored_at AS DATE) END AS day,
         count(cut) FILTER (WHERE cut < score) AS bin
  FROM scored s LEFT JOIN cuts USING (model_name, model_version) GROUP BY ALL
), sizes AS (
  SELECT model_name, model_version, day, count(*) AS rows FROM binned GROUP BY ALL
), filled AS (
  SELECT z.model_name, z.model_version, z.day, k AS bin, z.rows, count(b.score_id) AS here
  FROM sizes z CROSS JOIN range(10) t(k)
  LEFT JOIN binned b ON b.model_name = z.model_name AND b.model_version = z.model_version
                    AND b.day IS NOT DISTINCT FROM z.day AND b.bin = k
  GROUP BY ALL
), shares AS (SELECT *, greatest(here / rows, 0.0001) AS share FROM filled
)
SELECT a.model_name, a.model_version, a.day, CAST(a.rows AS BIGINT) AS rows,
       CAST(coalesce(max(b.rows), 0) AS BIGINT) AS baseline_rows, sum((a.share - b.share) * ln(a.share / b.share)) AS psi
FROM shares a LEFT JOIN shares b
  ON a.model_name = b.model_name AND a.model_version = b.model_version AND a.bin = b.bin AND b.day IS NULL
WHERE a.day IS NOT NULL GROUP BY ALL"""


# --- calibration ------------------------------------------------------------------

def churn_score_calibration(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mean score against the actual churn rate in ten score bands, for each version and
    split, with the row-weighted mean gap of that version and split."""
    usable = scored(spark, sf_dir).where(F.col("score").between(0, 1) & present("label").isNotNull())
    # Compared with each lower edge: multiplying by ten would round some scores up.
    band = sum((F.col("score") >= k / BINS).cast("int") for k in range(1, BINS))
    # Summed as decimals, so that the mean is the same in whatever order rows arrive.
    total = F.sum(F.col("score").cast("decimal(38,18)")).cast("double")
    group = [*VERSION, "split"]
    bands = usable.groupBy(*group, band.alias("band")).agg(
        F.count("*").alias("rows"), (total / F.count("*")).alias("mean_score"),
        F.avg((F.col("label") == 1).cast("double")).alias("churn_rate"))
    whole = Window.partitionBy(*group)
    gap = F.abs(F.col("mean_score") - F.col("churn_rate")) * F.col("rows")
    return bands.withColumn("calibration_error", F.sum(gap).over(whole) / F.sum("rows").over(whole))


CHURN_SCORE_CALIBRATION_SQL = _SCORED_SQL + """
, bands AS (
  SELECT model_name, model_version, split,
         CAST(len(list_filter([0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]::DOUBLE[], lambda e: e <= score)) AS INTEGER) AS band,
         count(*) AS rows, CAST(sum(CAST(CAST(score AS VARCHAR) AS DECIMAL(38, 18))) AS DOUBLE) / count(*) AS mean_score,
         count(*) FILTER (WHERE label = 1) / count(*) AS churn_rate
  FROM scored WHERE score BETWEEN 0 AND 1 AND label IS NOT NULL AND NOT isnan(label) GROUP BY ALL
)
SELECT *, sum(rows * abs(mean_score - churn_rate)) OVER w / sum(rows) OVER w AS calibration_error
FROM bands WINDOW w AS (PARTITION BY model_name, model_version, split)"""


# --- stage at scoring time --------------------------------------------------------

def stage_changes(log: DataFrame) -> DataFrame:
    """Each applied stage change of a registry log, with the time at which a promotion
    of another version archives it (``archived_at``, NULL if none does).

    Only the next archiving event into the same stage matters: if it belongs to the
    same version, the version has a newer change of its own from then on.
    """
    applied = (log.where(F.col("kind").isin("transitioned", "approved") & F.col("to_stage").isNotNull())
               .select("model_name", "version", "ts", "event_id", normalize_stage("to_stage").alias("stage"),
                       F.coalesce("archive_existing", F.lit(False)).alias("archives")))
    archives = F.col("archives") & F.col("stage").isin(*STAGES_ARCHIVED_BY_PROMOTION)
    counted = running_totals(applied.withColumn("archives", archives.cast("int")), ["ts", "event_id"],
                             sums=["archives"], partition_by=["model_name", "stage"])
    archivers = counted.where("archives = 1").select(
        "model_name", "stage", (F.col("cum_archives") - 1).alias("cum_archives"),
        F.col("version").alias("by_version"), F.col("ts").alias("by_ts"))
    return counted.join(archivers, ["model_name", "stage", "cum_archives"], "left").select(
        "model_name", "version", "ts", "event_id", "stage",
        F.when(F.col("by_version") != F.col("version"), F.col("by_ts")).alias("archived_at"))


def churn_scores_stage_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predictions and customers by the registry stage that the model version held when
    it scored them, which shows scores served outside production.

    Scores and stage changes are put in one order and the changes counted, so each score
    knows the number of the change in force and finds it by an equality join. A version
    with most of the scores is spread over many tasks.
    """
    log = events(spark, sf_dir)
    changes = stage_changes(log).select(
        "model_name", F.col("version").alias("model_version"), F.col("ts").alias("at"), F.lit(1).alias("change"),
        "event_id", "stage", "archived_at")
    made = (scores(spark, sf_dir).select("score_id", KEY, *VERSION, F.col("scored_at").alias("at"))
            .dropDuplicates(["score_id"]).drop("score_id").withColumn("change", F.lit(0)).withColumn("later", F.lit(1)))
    ordered = running_totals(made.unionByName(changes.withColumn("later", F.lit(0)), allowMissingColumns=True),
                             ["at", "later", "event_id"], sums=["change"], partition_by=VERSION)
    in_force = ordered.where("change = 1").select(*VERSION, "cum_change", "stage", "archived_at")
    created = (log.where("kind = 'created'").groupBy("model_name", F.col("version").alias("model_version"))
               .agg(F.min("ts").alias("created_at")))
    stage = (F.when(F.col("created_at").isNull() | (F.col("created_at") > F.col("at")), "Unregistered")
             .when(F.col("archived_at") <= F.col("at"), "Archived")
             .otherwise(F.coalesce("stage", F.lit("None"))))
    return (ordered.where("change = 0").select(*VERSION, KEY, "at", "cum_change")
            .join(in_force, [*VERSION, "cum_change"], "left").join(created, VERSION, "left")
            .groupBy(*VERSION, stage.alias("stage"))
            .agg(F.count("*").alias("rows"), F.countDistinct(KEY).alias("customers"),
                 F.min("at").alias("first_scored_at"), F.max("at").alias("last_scored_at")))


CHURN_SCORES_STAGE_AUDIT_SQL = """
WITH s AS (
  SELECT * FROM churn_scores QUALIFY row_number() OVER (PARTITION BY score_id ORDER BY ingested_at) = 1
), moments AS (SELECT DISTINCT model_name, model_version, scored_at FROM s
), applied AS (
  SELECT *, upper(substr(to_stage, 1, 1)) || lower(substr(to_stage, 2)) AS stage
  FROM registry_events WHERE kind IN ('transitioned', 'approved') AND to_stage IS NOT NULL
), last AS (
  SELECT m.*, arg_max({'ts': a.ts, 'id': a.event_id, 'stage': a.stage}, (a.ts, a.event_id)) AS e
  FROM moments m LEFT JOIN applied a
    ON a.model_name = m.model_name AND a.version = m.model_version AND a.ts <= m.scored_at
  GROUP BY ALL
), staged AS (
  SELECT l.model_name, l.model_version, l.scored_at,
         CASE WHEN NOT EXISTS (SELECT 1 FROM registry_events c WHERE c.kind = 'created' AND c.model_name = l.model_name
                               AND c.version = l.model_version AND c.ts <= l.scored_at) THEN 'Unregistered'
              WHEN EXISTS (SELECT 1 FROM applied a WHERE a.model_name = l.model_name AND a.version <> l.model_version
                           AND a.archive_existing AND a.stage = l.e.stage AND a.stage IN ('Staging', 'Production')
                           AND a.ts <= l.scored_at AND (a.ts > l.e.ts OR (a.ts = l.e.ts AND a.event_id > l.e.id)))
              THEN 'Archived' ELSE coalesce(l.e.stage, 'None') END AS stage
  FROM last l
)
SELECT model_name, model_version, stage, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT customerID) AS BIGINT) AS customers,
       min(scored_at) AS first_scored_at, max(scored_at) AS last_scored_at
FROM s JOIN staged USING (model_name, model_version, scored_at) GROUP BY ALL"""


# --- revenue at risk --------------------------------------------------------------

def churn_revenue_at_risk(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Monthly charges and their expected loss by contract and payment method, from each
    customer's current attributes and latest score of the main churn model."""
    latest = (customer_latest_score(spark, sf_dir).where(F.col("model_name") == MAIN_MODEL)
              .select(KEY, present("p1").alias("p1")))
    charges = present("MonthlyCharges")

    def plain(column: str):
        return F.coalesce(F.lower(F.trim(column)), F.lit("unknown"))

    return (merged_attributes(spark, sf_dir).join(latest, KEY, "left")
            .groupBy(plain("Contract").alias("contract"), plain("PaymentMethod").alias("payment_method"))
            .agg(F.count("*").alias("customers"), F.count("p1").alias("scored"),
                 F.count_if(F.col("p1") >= AT_RISK).alias("at_risk"),
                 F.coalesce(F.sum(charges), F.lit(0.0)).alias("monthly_revenue"),
                 F.coalesce(F.sum(F.col("p1") * charges), F.lit(0.0)).alias("revenue_at_risk")))


CHURN_REVENUE_AT_RISK_SQL = f"""
WITH customers AS ({CHURN_FEATURE_UPSERT_SQL}), latest AS ({CUSTOMER_LATEST_SCORE_SQL}
), joined AS (
  SELECT coalesce(lower(trim("Contract")), 'unknown') AS contract,
         coalesce(lower(trim("PaymentMethod")), 'unknown') AS payment_method,
         CASE WHEN NOT isnan("MonthlyCharges") THEN "MonthlyCharges" END AS charges,
         CASE WHEN NOT isnan(p1) THEN p1 END AS p
  FROM customers LEFT JOIN (SELECT customerID, p1 FROM latest WHERE model_name = 'telco-churn-main') USING (customerID)
)
SELECT contract, payment_method, CAST(count(*) AS BIGINT) AS customers, CAST(count(p) AS BIGINT) AS scored,
       CAST(count(*) FILTER (WHERE p >= 0.5) AS BIGINT) AS at_risk,
       coalesce(sum(charges), 0) AS monthly_revenue, coalesce(sum(p * charges), 0) AS revenue_at_risk
FROM joined GROUP BY ALL"""
