"""Validate each built-in query that has a SQL equivalent against DuckDB."""

import pytest

from foldwise.queries import (
    classifier_logs,
    folding,
    intake,
    regressor_logs,
    scoring,
    training,
)
from tests.comparison import assert_matches_sql

SQL_BY_QUERY = {
    folding.fold_regression_table: folding.CONTIGUOUS_FOLDS_SQL,
    folding.fold_classification_table: folding.FOLDS_BY_STRAIN_SQL,
    folding.stratified_folds_text_classes: folding.FOLDS_BY_ACTIVITY_SQL,
    folding.stratified_folds_many_classes: folding.FOLDS_BY_MEMBER_SQL,
    folding.refold_with_strategy: folding.REFOLDED_SQL,
    folding.grouped_folds: folding.GROUPED_MEMBER_FOLDS_SQL,
    folding.fold_split_rows: folding.FOLD_ROLES_SQL,
    folding.fold_complement: folding.FOLD_SIZES_SQL,
    folding.fold_balance_report: folding.FOLD_BALANCE_SQL,
    folding.fold_leakage_report: folding.LEAKED_ROWS_SQL,
    intake.csv_scan: intake.TYPED_UPLOADS_SQL,
    intake.csv_infer_types: intake.UPLOAD_TYPES_SQL,
    intake.csv_round_trip: intake.ALL_WORKOUTS_SQL,
    intake.table_shape_preview: intake.PREVIEW_SQL,
    intake.check_training_columns: intake.COLUMN_PROFILE_SQL,
    intake.feature_matrix: intake.FEATURE_MATRIX_SQL,
    intake.feature_drift_report: intake.FEATURE_DRIFT_SQL,
    intake.check_run_settings: intake.REQUEST_STATUS_SQL,
    intake.check_model_store: intake.VERSION_READINESS_SQL,
    intake.model_store_upsert: intake.STORED_FEATURES_SQL,
    training.naive_bayes_fold_statistics: training.CLASS_STATISTICS_SQL,
    training.feature_drop_study: training.AUC_WITHOUT_FEATURE_SQL,
    training.classification_end_to_end: training.STRAIN_SUBMISSION_SQL,
    scoring.score_probability_per_fold: scoring.FOLD_SCORES_SQL,
    scoring.score_margin_ensemble: scoring.MARGIN_SUBMISSION_SQL,
    scoring.score_boosted_trees: scoring.BOOSTED_SUBMISSION_SQL,
    scoring.score_forest_probability: scoring.FOREST_SUBMISSION_SQL,
    scoring.score_all_linear_versions: scoring.LINEAR_SUBMISSIONS_SQL,
    scoring.fold_disagreement_top: scoring.TOP_DISAGREEMENTS_SQL,
    scoring.blend_submissions: scoring.RANK_BLEND_SQL,
    scoring.backtest_saved_model: scoring.MONTHLY_QUALITY_SQL,
    classifier_logs.accuracy_by_fold: classifier_logs.ACCURACY_SQL,
    classifier_logs.precision_recall_f1_by_fold: classifier_logs.PRECISION_RECALL_SQL,
    classifier_logs.logloss_by_fold: classifier_logs.LOG_LOSS_SQL,
    classifier_logs.auc_by_fold: classifier_logs.FOLD_AUC_SQL,
    classifier_logs.auc_by_member: classifier_logs.MEMBER_AUC_SQL,
    classifier_logs.confusion_matrix: classifier_logs.CONFUSION_SQL,
    classifier_logs.cross_validation_leaderboard: classifier_logs.LEADERBOARD_SQL,
    classifier_logs.roc_curve: classifier_logs.ROC_CURVE_SQL,
    classifier_logs.best_f1_threshold: classifier_logs.BEST_THRESHOLD_SQL,
    classifier_logs.calibration_table: classifier_logs.CALIBRATION_BANDS_SQL,
    regressor_logs.rmse_by_fold: regressor_logs.RMSE_SQL,
    regressor_logs.rmsle_by_fold: regressor_logs.LOG_ERROR_SQL,
    regressor_logs.evaluate_by_name: regressor_logs.REQUESTED_METRICS_SQL,
    regressor_logs.error_by_segment: regressor_logs.SEGMENT_ERROR_SQL,
    regressor_logs.worst_predictions_top: regressor_logs.WORST_PREDICTIONS_SQL,
    regressor_logs.paired_run_comparison: regressor_logs.RUN_PAIRS_SQL,
}


@pytest.mark.filterwarnings("ignore:.*missing from some folds")
@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, tiny_data, query):
    assert_matches_sql(query(spark, tiny_data), SQL_BY_QUERY[query], tiny_data)
