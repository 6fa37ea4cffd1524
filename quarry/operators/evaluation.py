"""Classifier and regressor quality as DataFrame aggregations.

Every metric takes ``by`` columns (model, version, split, segment, ...) so one job
answers it for all groups at once. Counting metrics are a single aggregation with
map-side partial combine. Curve metrics first collapse rows to one row per
(group, distinct score) and then take distributed running totals over that much
smaller table (see ``ordering.running_totals``), so no group ever has to fit in a
single task.

Conventions: the positive class is label 1.0; a ratio with a zero denominator is 0;
an area under a curve is NULL when a group lacks positives or negatives.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.scalars import positive_probability
from quarry.operators.ordering import running_totals

# The nine decision thresholds k/10, k = 1..9, compared as doubles.
DEFAULT_THRESHOLDS = [k / 10.0 for k in range(1, 10)]


def ratio(num: Column, den: Column) -> Column:
    """num / den as a double, 0 when the denominator is 0 or NULL."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def f_beta(precision: Column, recall: Column, beta: float) -> Column:
    b2 = beta * beta
    return ratio((1 + b2) * precision * recall, b2 * precision + recall)


def clean_scores(df: DataFrame, key: str = "score_id", probability: str = "probability") -> DataFrame:
    """Keep rows with a label and a probability, count each prediction once and add
    ``score``, the class-1 probability. Rows equal in ``key`` are copies, so they are
    filtered before they are compared."""
    return (df.withColumn("score", positive_probability(probability))
              .where(F.col("label").isNotNull() & F.col("score").isNotNull())
              .dropDuplicates([key]))


def _pos(label: str = "label") -> Column:
    return F.col(label) == F.lit(1.0)


def confusion_matrix(df: DataFrame, by: Sequence[str], label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Four rows per group, one per (actual, predicted) in {0,1} x {0,1}, with the
    count (0 when empty) and the group total ``n``."""
    by = list(by)
    cells = [(a, p) for a in (0.0, 1.0) for p in (0.0, 1.0)]
    aggs = [F.count_if((F.col(label) == a) & (F.col(prediction) == p)).alias(f"c{int(a)}{int(p)}") for a, p in cells]
    counts = df.groupBy(*by).agg(*aggs)
    n = sum((F.col(f"c{int(a)}{int(p)}") for a, p in cells), F.lit(0))
    rows = F.array(*[F.struct(F.lit(a).alias("actual"), F.lit(p).alias("predicted"),
                              F.col(f"c{int(a)}{int(p)}").alias("rows")) for a, p in cells])
    return counts.select(*by, F.inline(rows), n.cast("bigint").alias("n"))


def precision_recall_fbeta(df: DataFrame, by: Sequence[str], label: str = "label", prediction: str = "prediction") -> DataFrame:
    by = list(by)
    counts = df.groupBy(*by).agg(
        F.count_if(_pos(label) & (F.col(prediction) == 1.0)).alias("tp"),
        F.count_if(~_pos(label) & (F.col(prediction) == 1.0)).alias("fp"),
        F.count_if(_pos(label) & (F.col(prediction) != 1.0)).alias("fn"),
    )
    p = ratio(F.col("tp"), F.col("tp") + F.col("fp"))
    r = ratio(F.col("tp"), F.col("tp") + F.col("fn"))
    return counts.select(*by, "tp", "fp", "fn", p.alias("precision"), r.alias("recall"),
                         f_beta(p, r, 0.5).alias("f05"), f_beta(p, r, 2.0).alias("f2"))


def accuracy(df: DataFrame, by: Sequence[str], label: str = "label", prediction: str = "prediction") -> DataFrame:
    by = list(by)
    counts = df.groupBy(*by).agg(F.count("*").alias("rows"),
                                 F.count_if(F.col(label) == F.col(prediction)).alias("correct"))
    return counts.select(*by, "rows", "correct", ratio(F.col("correct"), F.col("rows")).alias("accuracy"))


def threshold_sweep(df: DataFrame, by: Sequence[str], thresholds: Sequence[float] = DEFAULT_THRESHOLDS,
                    score: str = "score", label: str = "label") -> DataFrame:
    """Precision, recall and F2 at each threshold (``score >= t`` is positive), all
    from one aggregation pass over the rows."""
    by = list(by)
    aggs = [F.count_if(_pos(label)).alias("actual_pos")]
    for i, t in enumerate(thresholds):
        hit = F.col(score) >= F.lit(float(t))
        aggs.append(F.count_if(hit & _pos(label)).alias(f"tp{i}"))
        aggs.append(F.count_if(hit).alias(f"pp{i}"))
    wide = df.groupBy(*by).agg(*aggs)
    rows = F.array(*[F.struct(F.lit(float(t)).alias("threshold"), F.col(f"tp{i}").alias("tp"),
                              F.col(f"pp{i}").alias("predicted_pos")) for i, t in enumerate(thresholds)])
    long = wide.select(*by, "actual_pos", F.inline(rows))
    p = ratio(F.col("tp"), F.col("predicted_pos"))
    r = ratio(F.col("tp"), F.col("actual_pos"))
    return long.select(*by, "threshold", "tp", "predicted_pos", "actual_pos", p.alias("precision"),
                       r.alias("recall"), f_beta(p, r, 2.0).alias("f2"))


def score_steps(df: DataFrame, by: Sequence[str], score: str = "score", label: str = "label",
                also: Mapping[str, Column] | None = None) -> DataFrame:
    """One row per (group, distinct score) in descending score order, with the
    positives and negatives at that score and their running totals ``cum_pos`` and
    ``cum_neg`` (rows with score >= s), plus the 0-based step number ``step``.
    ``also`` names further counts to take at each score."""
    by = list(by)
    steps = df.groupBy(*by, score).agg(F.count_if(_pos(label)).alias("pos"),
                                       F.count_if(~_pos(label)).alias("neg"),
                                       *[c.alias(name) for name, c in (also or {}).items()])
    return running_totals(steps, [score], ["pos", "neg"], partition_by=by, descending=True, position_col="step")


def roc_curve(df: DataFrame, by: Sequence[str], score: str = "score", label: str = "label") -> DataFrame:
    """(fpr, tpr) at each distinct score, descending, after a leading (0, 0) and
    before a closing (1, 1); both end points have a NULL threshold."""
    by = list(by)
    steps = score_steps(df, by, score, label)
    totals = steps.groupBy(*by).agg(F.sum("pos").alias("positives"), F.sum("neg").alias("negatives"),
                                    F.count("*").alias("n_steps"))
    inner = steps.join(totals, by).select(*by, (F.col("step") + 1).cast("int").alias("point"), F.col(score).alias("threshold"),
                         ratio(F.col("cum_neg"), F.col("negatives")).alias("fpr"),
                         ratio(F.col("cum_pos"), F.col("positives")).alias("tpr"))
    first = totals.select(*by, F.lit(0).alias("point"), F.lit(None).cast("double").alias("threshold"),
                          F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr"))
    last = totals.select(*by, (F.col("n_steps") + 1).cast("int").alias("point"),
                         F.lit(None).cast("double").alias("threshold"), F.lit(1.0).alias("fpr"), F.lit(1.0).alias("tpr"))
    return first.unionByName(inner).unionByName(last)


def _areas(df: DataFrame, by: Sequence[str], score: str, label: str, also: Mapping[str, Column] | None = None) -> DataFrame:
    """Class counts and both areas per group, with the totals of the counts in ``also``."""
    by, also = list(by), also or {}
    steps = score_steps(df, by, score, label, also)
    prev_tp = F.col("cum_pos") - F.col("pos")
    prev_fp = F.col("cum_neg") - F.col("neg")
    prec = ratio(F.col("cum_pos"), F.col("cum_pos") + F.col("cum_neg"))
    prev_prec = F.when(prev_tp + prev_fp == 0, prec).otherwise(ratio(prev_tp, prev_tp + prev_fp))
    sums = steps.groupBy(*by).agg(
        F.sum("pos").alias("positives"),
        F.sum("neg").alias("negatives"),
        # trapezoid under ROC: width neg/N, mean height (cum_pos + prev_tp) / 2P
        F.sum(F.col("neg").cast("double") * (F.col("cum_pos") + prev_tp)).alias("roc_num"),
        # trapezoid under PR over recall: width pos/P, mean height of the two precisions
        F.sum(F.col("pos").cast("double") * (prec + prev_prec) / 2.0).alias("pr_num"),
        *[F.sum(name).alias(name) for name in also],
    )
    both = (F.col("positives") > 0) & (F.col("negatives") > 0)
    return sums.select(
        *by, "positives", "negatives", *also,
        F.when(both, F.col("roc_num") / (2.0 * F.col("positives") * F.col("negatives"))).alias("roc_auc"),
        F.when(both, F.col("pr_num") / F.col("positives")).alias("pr_auc"),
    )


def roc_auc(df: DataFrame, by: Sequence[str], score: str = "score", label: str = "label") -> DataFrame:
    """Trapezoid area under the exact ROC curve (tied scores form one sloped step),
    which equals P(random positive outscores random negative) with ties as half."""
    return _areas(df, by, score, label).select(*by, "positives", "negatives", "roc_auc")


def pr_auc(df: DataFrame, by: Sequence[str], score: str = "score", label: str = "label") -> DataFrame:
    """Trapezoid area under precision against recall, starting at (0, first precision)."""
    return _areas(df, by, score, label).select(*by, "pr_auc")


def roc_auc_quantiles(df: DataFrame, by: Sequence[str], quantiles: int = 500, score: str = "score",
                      label: str = "label") -> DataFrame:
    """ROC AUC from equally spaced quantiles of each class's scores.

    One aggregation keeps a bounded summary per group and class. The area is the share
    of quantile pairs in which the positive one is larger, ties as half, so its error
    depends on the number of quantiles and not on where the scores lie. NULL when a
    class is missing.
    """
    at = [(i + 0.5) / quantiles for i in range(quantiles)]
    found = df.groupBy(*by).agg(
        F.count_if(_pos(label)).alias("positives"), F.count_if(~_pos(label)).alias("negatives"),
        *[F.percentile_approx(F.when(side, F.col(score)), at, 10 * quantiles).alias(name)
          for side, name in ((_pos(label), "above"), (~_pos(label), "below"))])
    pairs = F.aggregate("above", F.lit(0.0), lambda total, a: total + F.aggregate(
        "below", F.lit(0.0), lambda wins, b: wins + F.when(a > b, 1.0).when(a == b, 0.5).otherwise(0.0)))
    return found.select(*by, "positives", "negatives", (pairs / (F.size("above") * F.size("below"))).alias("roc_auc_approx"))


def classification_report(df: DataFrame, by: Sequence[str], score: str = "score", label: str = "label",
                          prediction: str = "prediction") -> DataFrame:
    """PR AUC, ROC AUC, F0.5, F2, recall, precision and accuracy per group. All counts
    are taken at each distinct score, so the rows are read once."""
    found = _areas(df, by, score, label, {
        "rows": F.count("*"),
        "tp": F.count_if(_pos(label) & (F.col(prediction) == 1.0)),
        "fp": F.count_if(~_pos(label) & (F.col(prediction) == 1.0)),
        "fn": F.count_if(_pos(label) & (F.col(prediction) != 1.0)),
        "correct": F.count_if(F.col(label) == F.col(prediction)),
    })
    p = ratio(F.col("tp"), F.col("tp") + F.col("fp"))
    r = ratio(F.col("tp"), F.col("tp") + F.col("fn"))
    return found.select(
        *by, "rows", "pr_auc", "roc_auc", f_beta(p, r, 0.5).alias("f05"), f_beta(p, r, 2.0).alias("f2"),
        r.alias("recall"), p.alias("precision"), ratio(F.col("correct"), F.col("rows")).alias("accuracy"))


def regression_error(df: DataFrame, label: str, prediction: str, by: Sequence[str] = ()) -> DataFrame:
    """Row count, mean squared error and its root (NULL when no row qualifies)."""
    by = list(by)
    err = F.pow(F.col(label).cast("double") - F.col(prediction).cast("double"), 2)
    g = df.groupBy(*by) if by else df.groupBy()
    return g.agg(F.count("*").alias("rows"), F.avg(err).alias("mse")).withColumn("rmse", F.sqrt("mse"))
