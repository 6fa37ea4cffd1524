"""Jobs over the table of batch churn predictions (``churn_scores``).

Each function takes a session and the folder holding the tables and returns a
DataFrame. Metrics are computed for every model version at once. Copies of a
prediction (rows equal in ``score_id``) count once wherever a metric says so;
the monitoring account that holds a large share of rows is handled by
aggregating before any join or shuffle keyed on the customer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.scalars import is_missing, unit_hash
from quarry.functions.scalars import positive_probability as class1_probability
from quarry.operators import evaluation as ev
from quarry.operators.ordering import row_index as _row_index
from quarry.sources.tables import read_table

VERSION = ["model_name", "model_version"]

# Class-1 probability, counted once per score_id, labeled rows only (DuckDB).
_CLEAN_SQL = """
WITH dedup AS (
  SELECT * FROM churn_scores QUALIFY row_number() OVER (PARTITION BY score_id ORDER BY ingested_at) = 1
), clean AS (
  SELECT *, CAST(probability[2] AS DOUBLE) AS score FROM dedup
  WHERE label IS NOT NULL AND probability[2] IS NOT NULL
)"""


def scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "churn_scores")


def clean(spark: SparkSession, sf_dir: str, split: str | None = None) -> DataFrame:
    """Labeled predictions, each once; of one split only if it is named."""
    rows = scores(spark, sf_dir).select(
        "score_id", "model_name", "model_version", "split", "label", "prediction", "probability")
    return ev.clean_scores(rows if split is None else rows.where(F.col("split") == split))


def accuracy(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Share of predictions equal to the label, per model version and split."""
    return ev.accuracy(clean(spark, sf_dir), VERSION + ["split"])


ACCURACY_SQL = _CLEAN_SQL + """
SELECT model_name, model_version, split, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE prediction = label) AS BIGINT) AS correct,
       count(*) FILTER (WHERE prediction = label) / count(*) AS accuracy
FROM clean GROUP BY ALL"""


def confusion_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts of actual against predicted class, four cells per model version."""
    return ev.confusion_matrix(clean(spark, sf_dir), VERSION)


CONFUSION_MATRIX_SQL = _CLEAN_SQL + """
, cells AS (
  SELECT DISTINCT model_name, model_version, a.actual, p.predicted
  FROM clean, (VALUES (0.0::DOUBLE), (1.0::DOUBLE)) a(actual), (VALUES (0.0::DOUBLE), (1.0::DOUBLE)) p(predicted)
), counts AS (
  SELECT model_name, model_version, label AS actual, prediction AS predicted, count(*) AS c FROM clean GROUP BY ALL
)
SELECT c.model_name, c.model_version, c.actual, c.predicted, CAST(coalesce(k.c, 0) AS BIGINT) AS rows,
       CAST(sum(coalesce(k.c, 0)) OVER (PARTITION BY c.model_name, c.model_version) AS BIGINT) AS n
FROM cells c LEFT JOIN counts k USING (model_name, model_version, actual, predicted)"""


def precision_recall_fbeta(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Precision, recall, F0.5 and F2 of the predicted class, per model version."""
    return ev.precision_recall_fbeta(clean(spark, sf_dir), VERSION)


PRECISION_RECALL_FBETA_SQL = _CLEAN_SQL + """
, c AS (
  SELECT model_name, model_version,
         count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp,
         count(*) FILTER (WHERE label <> 1 AND prediction = 1) AS fp,
         count(*) FILTER (WHERE label = 1 AND prediction <> 1) AS fn
  FROM clean GROUP BY ALL
), r AS (
  SELECT *, coalesce(tp / nullif(tp + fp, 0), 0) AS precision, coalesce(tp / nullif(tp + fn, 0), 0) AS recall FROM c
)
SELECT model_name, model_version, CAST(tp AS BIGINT) tp, CAST(fp AS BIGINT) fp, CAST(fn AS BIGINT) fn, precision, recall,
       coalesce(1.25 * precision * recall / nullif(0.25 * precision + recall, 0), 0) AS f05,
       coalesce(5 * precision * recall / nullif(4 * precision + recall, 0), 0) AS f2
FROM r"""


def threshold_sweep(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Precision, recall and F2 at thresholds 0.1..0.9 for every version, one pass."""
    return ev.threshold_sweep(clean(spark, sf_dir), VERSION)


THRESHOLD_SWEEP_SQL = _CLEAN_SQL + """
, t AS (SELECT k / 10.0 AS threshold FROM range(1, 10) r(k))
, c AS (
  SELECT model_name, model_version, threshold,
         count(*) FILTER (WHERE score >= threshold AND label = 1) AS tp,
         count(*) FILTER (WHERE score >= threshold) AS predicted_pos,
         count(*) FILTER (WHERE label = 1) AS actual_pos
  FROM clean, t GROUP BY ALL
), r AS (
  SELECT *, coalesce(tp / nullif(predicted_pos, 0), 0) AS precision, coalesce(tp / nullif(actual_pos, 0), 0) AS recall FROM c
)
SELECT model_name, model_version, CAST(threshold AS DOUBLE) threshold, CAST(tp AS BIGINT) tp,
       CAST(predicted_pos AS BIGINT) predicted_pos, CAST(actual_pos AS BIGINT) actual_pos, precision, recall,
       coalesce(5 * precision * recall / nullif(4 * precision + recall, 0), 0) AS f2
FROM r"""


_STEPS_SQL = _CLEAN_SQL + """
, steps AS (
  SELECT model_name, model_version, score, count(*) FILTER (WHERE label = 1) AS pos,
         count(*) FILTER (WHERE label <> 1) AS neg
  FROM clean GROUP BY ALL
), cum AS (
  SELECT *, sum(pos) OVER w AS cum_pos, sum(neg) OVER w AS cum_neg,
         row_number() OVER w AS point,
         sum(pos) OVER (PARTITION BY model_name, model_version) AS P,
         sum(neg) OVER (PARTITION BY model_name, model_version) AS N
  FROM steps WINDOW w AS (PARTITION BY model_name, model_version ORDER BY score DESC
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)"""


def roc_curve(spark: SparkSession, sf_dir: str) -> DataFrame:
    """ROC points per model version at every distinct score, with both end points."""
    return ev.roc_curve(clean(spark, sf_dir), VERSION)


ROC_CURVE_SQL = _STEPS_SQL + """
SELECT model_name, model_version, CAST(point AS INTEGER) point, score AS threshold,
       coalesce(cum_neg / nullif(N, 0), 0) AS fpr, coalesce(cum_pos / nullif(P, 0), 0) AS tpr FROM cum
UNION ALL
SELECT DISTINCT model_name, model_version, 0, NULL::DOUBLE, 0.0, 0.0 FROM cum
UNION ALL
SELECT model_name, model_version, CAST(max(point) + 1 AS INTEGER), NULL::DOUBLE, 1.0, 1.0 FROM cum GROUP BY ALL"""


def roc_auc(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Exact trapezoid ROC AUC per model version, with class counts."""
    return ev.roc_auc(clean(spark, sf_dir), VERSION)


ROC_AUC_SQL = _STEPS_SQL + """
SELECT model_name, model_version, CAST(max(P) AS BIGINT) positives, CAST(max(N) AS BIGINT) negatives,
       CASE WHEN max(P) > 0 AND max(N) > 0
            THEN sum(neg * (2 * cum_pos - pos)) / (2.0 * max(P) * max(N)) END AS roc_auc
FROM cum GROUP BY ALL"""


def pr_auc(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Trapezoid area under precision against recall per model version."""
    return ev.pr_auc(clean(spark, sf_dir), VERSION)


PR_AUC_SQL = _STEPS_SQL + """
, pts AS (
  SELECT *, cum_pos / (cum_pos + cum_neg) AS prec,
         lag(cum_pos / (cum_pos + cum_neg)) OVER (PARTITION BY model_name, model_version ORDER BY score DESC) AS prev_prec
  FROM cum
)
SELECT model_name, model_version,
       CASE WHEN max(P) > 0 AND max(N) > 0
            THEN sum(pos * (prec + coalesce(prev_prec, prec)) / 2.0) / max(P) END AS pr_auc
FROM pts GROUP BY ALL"""


def classification_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train and Test quality rows per model version."""
    c = clean(spark, sf_dir).withColumn(
        "split", F.when(F.col("split") == "train", "Train").when(F.col("split") == "test", "Test")
        .otherwise(F.col("split")))
    return ev.classification_report(c, VERSION + ["split"])


CLASSIFICATION_REPORT_SQL = """
WITH dedup AS (
  SELECT * FROM churn_scores QUALIFY row_number() OVER (PARTITION BY score_id ORDER BY ingested_at) = 1
), clean AS (
  SELECT * REPLACE (CASE split WHEN 'train' THEN 'Train' WHEN 'test' THEN 'Test' ELSE split END AS split),
         CAST(probability[2] AS DOUBLE) AS score FROM dedup
  WHERE label IS NOT NULL AND probability[2] IS NOT NULL
), steps AS (
  SELECT model_name, model_version, split, score, count(*) FILTER (WHERE label = 1) AS pos,
         count(*) FILTER (WHERE label <> 1) AS neg
  FROM clean GROUP BY ALL
), cum AS (
  SELECT *, sum(pos) OVER w AS cum_pos, sum(neg) OVER w AS cum_neg,
         sum(pos) OVER (PARTITION BY model_name, model_version, split) AS P,
         sum(neg) OVER (PARTITION BY model_name, model_version, split) AS N
  FROM steps WINDOW w AS (PARTITION BY model_name, model_version, split ORDER BY score DESC
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), pts AS (
  SELECT *, cum_pos / (cum_pos + cum_neg) AS prec,
         lag(cum_pos / (cum_pos + cum_neg)) OVER (PARTITION BY model_name, model_version, split ORDER BY score DESC) AS prev_prec
  FROM cum
), areas AS (
  SELECT model_name, model_version, split,
         CASE WHEN max(P) > 0 AND max(N) > 0 THEN sum(pos * (prec + coalesce(prev_prec, prec)) / 2.0) / max(P) END AS pr_auc,
         CASE WHEN max(P) > 0 AND max(N) > 0 THEN sum(neg * (2 * cum_pos - pos)) / (2.0 * max(P) * max(N)) END AS roc_auc
  FROM pts GROUP BY ALL
), c AS (
  SELECT model_name, model_version, split, count(*) AS rows,
         count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp,
         count(*) FILTER (WHERE label <> 1 AND prediction = 1) AS fp,
         count(*) FILTER (WHERE label = 1 AND prediction <> 1) AS fn,
         count(*) FILTER (WHERE label = prediction) AS correct
  FROM clean GROUP BY ALL
), r AS (
  SELECT *, coalesce(tp / nullif(tp + fp, 0), 0) AS precision, coalesce(tp / nullif(tp + fn, 0), 0) AS recall FROM c
)
SELECT model_name, model_version, split, CAST(rows AS BIGINT) rows, pr_auc, roc_auc,
       coalesce(1.25 * precision * recall / nullif(0.25 * precision + recall, 0), 0) AS f05,
       coalesce(5 * precision * recall / nullif(4 * precision + recall, 0), 0) AS f2,
       recall, precision, correct / rows AS accuracy
FROM r JOIN areas USING (model_name, model_version, split)"""


def roc_auc_approx(spark: SparkSession, sf_dir: str) -> DataFrame:
    """ROC AUC per model version from 1,000 score quantiles, 500 of each class."""
    return ev.roc_auc_quantiles(clean(spark, sf_dir), VERSION)


def model_version_leaderboard(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Versions of each model ranked by test ROC AUC; the best is marked."""
    auc = ev.roc_auc(clean(spark, sf_dir, "test"), VERSION)
    # one row per version: a window over a model's versions is small
    w = Window.partitionBy("model_name").orderBy(F.col("roc_auc").desc_nulls_last(), F.col("model_version").desc())
    ranked = (auc.withColumn("test_rows", F.col("positives") + F.col("negatives"))
                 .withColumn("rank", F.row_number().over(w)))
    return ranked.select(*VERSION, "test_rows", "roc_auc", "rank", (F.col("rank") == 1).alias("is_best"))


MODEL_VERSION_LEADERBOARD_SQL = _CLEAN_SQL + """
, t AS (SELECT * FROM clean WHERE split = 'test')
, steps AS (
  SELECT model_name, model_version, score, count(*) FILTER (WHERE label = 1) AS pos,
         count(*) FILTER (WHERE label <> 1) AS neg
  FROM t GROUP BY ALL
), cum AS (
  SELECT *, sum(pos) OVER w AS cum_pos,
         sum(pos) OVER (PARTITION BY model_name, model_version) AS P,
         sum(neg) OVER (PARTITION BY model_name, model_version) AS N
  FROM steps WINDOW w AS (PARTITION BY model_name, model_version ORDER BY score DESC
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), a AS (
  SELECT model_name, model_version, CAST(sum(pos + neg) AS BIGINT) AS test_rows,
         CASE WHEN max(P) > 0 AND max(N) > 0 THEN sum(neg * (2 * cum_pos - pos)) / (2.0 * max(P) * max(N)) END AS roc_auc
  FROM cum GROUP BY ALL
)
SELECT *, CAST(row_number() OVER (PARTITION BY model_name ORDER BY roc_auc DESC NULLS LAST, model_version DESC) AS INTEGER) AS rank,
       row_number() OVER (PARTITION BY model_name ORDER BY roc_auc DESC NULLS LAST, model_version DESC) = 1 AS is_best
FROM a"""


def customer_latest_score(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The latest score of every customer under every model.

    ``max`` over a struct ordered by (scored_at, score_id) is a plain aggregate with
    map-side partial combine, so a very hot customer collapses before the shuffle.
    Copies of a row do not change a maximum, so no de-duplication pass is needed.
    """
    s = scores(spark, sf_dir).where(F.col("probability").isNotNull())
    best = s.groupBy("customerID", "model_name").agg(F.max(F.struct(
        "scored_at", "score_id", "model_version", class1_probability("probability").alias("p1"))).alias("b"))
    return best.select("customerID", "model_name", F.col("b.model_version").alias("model_version"),
                       F.col("b.score_id").alias("score_id"), F.col("b.scored_at").alias("scored_at"),
                       F.col("b.p1").alias("p1"))


CUSTOMER_LATEST_SCORE_SQL = """
SELECT customerID, model_name, model_version, score_id, scored_at, CAST(probability[2] AS DOUBLE) AS p1
FROM churn_scores WHERE probability IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY customerID, model_name ORDER BY scored_at DESC, score_id DESC) = 1"""


def distinct_customers_approx(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rows and an HLL sketch estimate of distinct customers per model version.

    The sketch (lgConfigK 16, about 0.4% relative error) keeps exact coupon lists
    while a group is small, so small counts come out exact.
    """
    s = scores(spark, sf_dir)
    return s.groupBy(*VERSION).agg(
        F.count("*").alias("rows"),
        F.hll_sketch_estimate(F.hll_sketch_agg("customerID", 16)).alias("customers"))


def positive_probability(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The class-1 probability of every prediction row, as a double."""
    return scores(spark, sf_dir).select("score_id", class1_probability("probability").alias("p1"))


POSITIVE_PROBABILITY_SQL = "SELECT score_id, CAST(probability[2] AS DOUBLE) AS p1 FROM churn_scores"


def null_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Missing values per column in one pass (NaN counts only in double columns)."""
    s = scores(spark, sf_dir)
    aggs = [F.count_if(is_missing(f.name, f.dataType)).alias(f.name) for f in s.schema.fields]
    wide = s.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(f.name).alias("column_name"), F.col(f.name).cast("bigint").alias("missing"))
                     for f in s.schema.fields])
    return wide.select(F.inline(rows))


NULL_AUDIT_SQL = """
SELECT column_name, CAST(missing AS BIGINT) AS missing FROM (
  SELECT count(*) FILTER (WHERE score_id IS NULL) AS score_id,
         count(*) FILTER (WHERE customerID IS NULL) AS customerID,
         count(*) FILTER (WHERE model_name IS NULL) AS model_name,
         count(*) FILTER (WHERE model_version IS NULL) AS model_version,
         count(*) FILTER (WHERE run_id IS NULL) AS run_id,
         count(*) FILTER (WHERE split IS NULL) AS split,
         count(*) FILTER (WHERE label IS NULL OR isnan(label)) AS label,
         count(*) FILTER (WHERE prediction IS NULL OR isnan(prediction)) AS prediction,
         count(*) FILTER (WHERE probability IS NULL) AS probability,
         count(*) FILTER (WHERE scored_at IS NULL) AS scored_at,
         count(*) FILTER (WHERE ingested_at IS NULL) AS ingested_at
  FROM churn_scores
) UNPIVOT (missing FOR column_name IN (COLUMNS(*)))"""


def table_shape(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rows and columns of the prediction table, per split and in total."""
    s = scores(spark, sf_dir)
    n_cols = len(s.columns)
    per = s.groupBy("split").agg(F.count("*").alias("rows"))
    rows = per.agg(F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("rows")).select(F.lit("ALL").alias("split"), "rows")
    return per.unionByName(rows).withColumn("columns", F.lit(n_cols))


TABLE_SHAPE_SQL = """
SELECT split, CAST(count(*) AS BIGINT) AS rows, 11 AS columns FROM churn_scores GROUP BY split
UNION ALL SELECT 'ALL', CAST(count(*) AS BIGINT), 11 FROM churn_scores"""


def row_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A gap-free index over all prediction rows in scoring-time order."""
    s = scores(spark, sf_dir).select("score_id", "scored_at")
    return _row_index(s, ["scored_at", "score_id"], index_col="row_index").select("row_index", "score_id", "scored_at")


ROW_INDEX_SQL = """
SELECT CAST(row_number() OVER (ORDER BY scored_at, score_id) - 1 AS BIGINT) AS row_index, score_id, scored_at
FROM churn_scores"""


def split_weighted(spark: SparkSession, sf_dir: str, seed: int = 42, train_weight: float = 0.7) -> DataFrame:
    """A reproducible 70/30 assignment that depends only on score_id and the seed."""
    s = scores(spark, sf_dir)
    part = F.when(unit_hash("score_id", seed) < F.lit(train_weight), "train").otherwise("test")
    return s.select("score_id", part.alias("part"))


SPLIT_WEIGHTED_SQL = """
SELECT score_id, CASE WHEN ('0x' || substr(md5('42:' || CAST(score_id AS VARCHAR)), 1, 8))::BIGINT / 4294967296.0 < 0.7
                      THEN 'train' ELSE 'test' END AS part
FROM churn_scores"""


def _selection_rates(spark: SparkSession, sf_dir: str) -> DataFrame:
    s = scores(spark, sf_dir).dropDuplicates(["score_id"]).where(F.col("prediction").isNotNull())
    # collapse to one row per (version, customer) before joining on the customer key
    per_customer = s.groupBy(*VERSION, "customerID").agg(
        F.count("*").alias("rows"), F.count_if(F.col("prediction") == 1.0).alias("selected"))
    groups = read_table(spark, sf_dir, "subscribers").groupBy("customerID").agg(
        F.max("SeniorCitizen").alias("grp"))
    joined = per_customer.join(groups, "customerID", "left").withColumn("grp", F.coalesce("grp", F.lit(-1)))
    return joined.groupBy(*VERSION, "grp").agg(F.sum("rows").alias("rows"), F.sum("selected").alias("selected"))


def group_selection_rate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rows and share predicted positive per senior-citizen group and model version."""
    r = _selection_rates(spark, sf_dir)
    return r.select(*VERSION, F.col("grp").cast("int"), F.col("rows").cast("bigint"),
                    ev.ratio(F.col("selected"), F.col("rows")).alias("selection_rate"))


_GROUPS_SQL = """
WITH dedup AS (
  SELECT * FROM churn_scores WHERE prediction IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY score_id ORDER BY ingested_at) = 1
), g AS (SELECT customerID, max(SeniorCitizen) AS grp FROM subscribers GROUP BY ALL),
rates AS (
  SELECT model_name, model_version, CAST(coalesce(g.grp, -1) AS INTEGER) AS grp, CAST(count(*) AS BIGINT) AS rows,
         count(*) FILTER (WHERE prediction = 1.0) / count(*) AS selection_rate
  FROM dedup LEFT JOIN g USING (customerID) GROUP BY ALL
)"""

GROUP_SELECTION_RATE_SQL = _GROUPS_SQL + "SELECT * FROM rates"


def group_disparity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Largest minus smallest selection rate and group size per model version."""
    r = group_selection_rate(spark, sf_dir)
    return r.groupBy(*VERSION).agg(
        F.count("*").cast("int").alias("groups"),
        (F.max("selection_rate") - F.min("selection_rate")).alias("rate_gap"),
        (F.max("rows") - F.min("rows")).cast("bigint").alias("count_gap"))


GROUP_DISPARITY_SQL = _GROUPS_SQL + """
SELECT model_name, model_version, CAST(count(*) AS INTEGER) AS groups,
       max(selection_rate) - min(selection_rate) AS rate_gap, CAST(max(rows) - min(rows) AS BIGINT) AS count_gap
FROM rates GROUP BY ALL"""
