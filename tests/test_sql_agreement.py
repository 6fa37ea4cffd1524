"""Every query that has a DuckDB statement of its result must agree with it, on the
odd table copy (NULLs, NaN, repeats, repeated keys) and on the smallest scale."""

from __future__ import annotations

import pytest

from quarry.plans import (
    feature_store,
    features,
    history,
    profiling,
    sampling,
    score_monitoring,
    scores,
    shell_pipeline,
    webhooks,
)
from tests.conftest import assert_same, duck

CASES = {
    "accuracy": (scores.accuracy, scores.ACCURACY_SQL),
    "confusion_matrix": (scores.confusion_matrix, scores.CONFUSION_MATRIX_SQL),
    "precision_recall_fbeta": (scores.precision_recall_fbeta, scores.PRECISION_RECALL_FBETA_SQL),
    "threshold_sweep": (scores.threshold_sweep, scores.THRESHOLD_SWEEP_SQL),
    "roc_curve": (scores.roc_curve, scores.ROC_CURVE_SQL),
    "roc_auc": (scores.roc_auc, scores.ROC_AUC_SQL),
    "pr_auc": (scores.pr_auc, scores.PR_AUC_SQL),
    "classification_report": (scores.classification_report, scores.CLASSIFICATION_REPORT_SQL),
    "model_version_leaderboard": (scores.model_version_leaderboard, scores.MODEL_VERSION_LEADERBOARD_SQL),
    "customer_latest_score": (scores.customer_latest_score, scores.CUSTOMER_LATEST_SCORE_SQL),
    "positive_probability": (scores.positive_probability, scores.POSITIVE_PROBABILITY_SQL),
    "null_audit": (scores.null_audit, scores.NULL_AUDIT_SQL),
    "table_shape": (scores.table_shape, scores.TABLE_SHAPE_SQL),
    "row_index": (scores.row_index, scores.ROW_INDEX_SQL),
    "split_weighted": (scores.split_weighted, scores.SPLIT_WEIGHTED_SQL),
    "group_selection_rate": (scores.group_selection_rate, scores.GROUP_SELECTION_RATE_SQL),
    "group_disparity": (scores.group_disparity, scores.GROUP_DISPARITY_SQL),
    "metrics_long": (history.metrics_long, history.METRICS_LONG_SQL),
    "params_long": (history.params_long, history.PARAMS_LONG_SQL),
    "best_run": (history.best_run, history.BEST_RUN_SQL),
    "latest_run": (history.latest_run, history.LATEST_RUN_SQL),
    "experiment_leaderboard": (history.experiment_leaderboard, history.EXPERIMENT_LEADERBOARD_SQL),
    "model_versions": (history.model_versions, history.MODEL_VERSIONS_SQL),
    "model_stages": (history.model_stages, history.MODEL_STAGES_SQL),
    "latest_version_by_stage": (history.latest_version_by_stage, history.LATEST_VERSION_BY_STAGE_SQL),
    "promotion_gate": (history.promotion_gate, history.PROMOTION_GATE_SQL),
    "model_identifiers": (history.model_identifiers, history.MODEL_IDENTIFIERS_SQL),
    "summary_stats_exact": (profiling.summary_stats_exact, profiling.SUMMARY_STATS_EXACT_SQL),
    "describe_all": (profiling.describe_all, profiling.DESCRIBE_ALL_SQL),
    "column_profile": (profiling.column_profile, profiling.COLUMN_PROFILE_SQL),
    "column_histogram": (profiling.column_histogram, profiling.COLUMN_HISTOGRAM_SQL),
    "value_frequencies": (profiling.value_frequencies, profiling.VALUE_FREQUENCIES_SQL),
    "correlation_matrix": (profiling.correlation_matrix, profiling.CORRELATION_MATRIX_SQL),
    "duplicate_rows": (profiling.duplicate_rows, profiling.DUPLICATE_ROWS_SQL),
    "churn_bronze_audit": (features.churn_bronze_audit, features.CHURN_BRONZE_AUDIT_SQL),
    "churn_encode_silver": (features.churn_encode_silver, features.CHURN_ENCODE_SILVER_SQL),
    "conditional_update": (features.conditional_update, features.CONDITIONAL_UPDATE_SQL),
    "total_charges_cast": (features.total_charges_cast, features.TOTAL_CHARGES_CAST_SQL),
    "impute_constant": (features.impute_constant, features.IMPUTE_CONSTANT_SQL),
    "one_hot_encode": (features.one_hot_encode, features.ONE_HOT_ENCODE_SQL),
    "label_encode": (features.label_encode, features.LABEL_ENCODE_SQL),
    "impute_median": (features.impute_median, features.IMPUTE_MEDIAN_SQL),
    "column_transform": (features.column_transform, features.COLUMN_TRANSFORM_SQL),
    "shuffle_rows": (sampling.shuffle_rows, sampling.SHUFFLE_ROWS_SQL),
    "split_shuffled_cuts": (sampling.split_shuffled_cuts, sampling.SPLIT_SHUFFLED_CUTS_SQL),
    "except_distinct": (sampling.except_distinct, sampling.EXCEPT_DISTINCT_SQL),
    "head_rows": (sampling.head_rows, sampling.HEAD_ROWS_SQL),
    "regression_error": (sampling.regression_error, sampling.REGRESSION_ERROR_SQL),
    "parse_model_events": (webhooks.parse_model_events, webhooks.PARSE_MODEL_EVENTS_SQL),
    "churn_feature_table_create": (feature_store.churn_feature_table_create,
                                   feature_store.CHURN_FEATURE_TABLE_CREATE_SQL),
    "churn_feature_upsert": (feature_store.churn_feature_upsert, feature_store.CHURN_FEATURE_UPSERT_SQL),
    "churn_feature_key_lookup": (feature_store.churn_feature_key_lookup,
                                 feature_store.CHURN_FEATURE_KEY_LOOKUP_SQL),
    "abalone_prepare_features": (shell_pipeline.abalone_prepare_features,
                                 shell_pipeline.ABALONE_PREPARE_FEATURES_SQL),
    "abalone_feature_table_create": (shell_pipeline.abalone_feature_table_create,
                                     shell_pipeline.ABALONE_FEATURE_TABLE_CREATE_SQL),
    "abalone_split_store": (shell_pipeline.abalone_split_store, shell_pipeline.ABALONE_SPLIT_STORE_SQL),
    "abalone_training_set": (shell_pipeline.abalone_training_set, shell_pipeline.ABALONE_TRAINING_SET_SQL),
    "churn_scoring_drift": (score_monitoring.churn_scoring_drift, score_monitoring.CHURN_SCORING_DRIFT_SQL),
    "churn_score_calibration": (score_monitoring.churn_score_calibration, score_monitoring.CHURN_SCORE_CALIBRATION_SQL),
    "churn_scores_stage_audit": (score_monitoring.churn_scores_stage_audit, score_monitoring.CHURN_SCORES_STAGE_AUDIT_SQL),
    "churn_revenue_at_risk": (score_monitoring.churn_revenue_at_risk, score_monitoring.CHURN_REVENUE_AT_RISK_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_odd_tables_agree_with_sql(spark, odd_dir, name):
    job, sql = CASES[name]
    assert_same(job(spark, odd_dir).toPandas(), duck(odd_dir).execute(sql).df())


@pytest.mark.parametrize("name", sorted(CASES))
def test_small_scale_agrees_with_sql(spark, small_dir, name):
    job, sql = CASES[name]
    assert_same(job(spark, small_dir).toPandas(), duck(small_dir).execute(sql).df())
