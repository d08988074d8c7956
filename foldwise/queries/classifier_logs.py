"""Evaluate classifier runs from the ``class_predictions`` log.

A run is identified by an exact match on (``model_name``, ``model_version``). All logged rows are used, including
duplicates, unless a job states that it uses the latest prediction per id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from foldwise.functions.metrics import FALSE_NEGATIVES, FALSE_POSITIVES, TRUE_POSITIVES
from foldwise.operators import calibration, curves, evaluation, run_reports
from foldwise.operators.bootstrap import auc_interval
from foldwise.operators.folds import FOLD, in_folds
from foldwise.operators.run_reports import RUN_KEY
from foldwise.plans import studies
from foldwise.queries import sql_parts as sql
from foldwise.queries.datasets import N_FOLDS
from foldwise.sources.tables import read_table

_IN_FOLDS = "class_predictions WHERE kfold BETWEEN 0 AND 4"
_SCORED_ROWS = f"class_predictions WHERE {sql.HAS_VALID_SCORE}"


def _read_prediction_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "class_predictions")


def _evaluate_by_fold(spark: SparkSession, data_dir: str, metrics: list) -> DataFrame:
    predictions = _read_prediction_log(spark, data_dir).filter(in_folds(N_FOLDS))
    return evaluation.evaluate(
        predictions, metrics, "y_true", "y_pred", "y_proba", [*RUN_KEY, FOLD]
    )


def accuracy_by_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy per run and fold, for any number of classes."""
    return _evaluate_by_fold(spark, data_dir, ["accuracy"])


ACCURACY_SQL = f"""
    SELECT {sql.RUN}, kfold, count(y_true = y_pred) AS n_valid, count(*) - n_valid AS n_rejected,
           avg((y_true = y_pred)::INT) AS accuracy
    FROM {_IN_FOLDS} GROUP BY 1, 2, 3"""


def precision_recall_f1_by_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and F1 for class 1 per run and fold, with the TP, FP and FN counts."""
    return _evaluate_by_fold(
        spark,
        data_dir,
        [TRUE_POSITIVES, FALSE_POSITIVES, FALSE_NEGATIVES, "precision", "recall", "f1"],
    )


PRECISION_RECALL_SQL = f"""
    SELECT {sql.RUN}, kfold, count(*) FILTER (y_true IN (0, 1) AND y_pred IN (0, 1)) AS n_valid,
           count(*) - n_valid AS n_rejected, count(*) FILTER (y_true = 1 AND y_pred = 1) AS tp,
           count(*) FILTER (y_true = 0 AND y_pred = 1) AS fp, count(*) FILTER (y_true = 1 AND y_pred = 0) AS fn,
           tp / greatest(tp + fp, 1) AS precision, tp / greatest(tp + fn, 1) AS recall,
           2 * tp / greatest(2 * tp + fp + fn, 1) AS f1
    FROM {_IN_FOLDS} GROUP BY 1, 2, 3"""


def logloss_by_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute log loss per run and fold. Scores of exactly 0 or 1 are clipped rather than skipped."""
    return _evaluate_by_fold(spark, data_dir, ["logloss"])


LOG_LOSS_SQL = f"""
    SELECT {sql.RUN}, kfold, count(*) FILTER ({sql.HAS_VALID_SCORE}) AS n_valid, count(*) - n_valid AS n_rejected,
           avg({sql.log_loss("y_true", "y_proba")}) FILTER ({sql.HAS_VALID_SCORE}) AS logloss
    FROM {_IN_FOLDS} GROUP BY 1, 2, 3"""


def auc_by_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC per run and fold."""
    return curves.auc(
        _read_prediction_log(spark, data_dir).filter(in_folds(N_FOLDS)),
        "y_true",
        "y_proba",
        [*RUN_KEY, FOLD],
    )


FOLD_AUC_SQL = f"""
    SELECT * FROM (
        SELECT {sql.RUN}, kfold, count(*) FILTER ({sql.HAS_VALID_SCORE}) AS n_valid, count(*) - n_valid AS n_rejected,
               count(*) FILTER ({sql.HAS_VALID_SCORE} AND y_true = 1) AS n_positive
        FROM {_IN_FOLDS} GROUP BY 1, 2, 3)
    LEFT JOIN {sql.auc(_SCORED_ROWS, f"{sql.RUN}, kfold")} USING ({sql.RUN}, kfold)"""


def auc_by_member(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact AUC per run and member. The data is skewed: many small groups and one huge guest account."""
    group_keys = [*RUN_KEY, "member_id"]
    valid_df = curves.filter_valid_scores(
        _read_prediction_log(spark, data_dir).filter("member_id IS NOT NULL"),
        "y_true",
        "y_proba",
        group_keys,
    )
    return curves.auc(valid_df, "label", "score", group_keys).drop("n_rejected")


MEMBER_AUC_SQL = f"""
    SELECT * FROM (
        SELECT {sql.RUN}, member_id, count(*) AS n_valid, count(*) FILTER (y_true = 1) AS n_positive
        FROM {_SCORED_ROWS} GROUP BY ALL)
    JOIN {sql.auc(_SCORED_ROWS, f"{sql.RUN}, member_id")} USING ({sql.RUN}, member_id)"""


def approx_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each run's AUC to within 0.001 without sorting the log."""
    return curves.approximate_auc(
        _read_prediction_log(spark, data_dir), "y_true", "y_proba", RUN_KEY
    )


def bootstrap_auc_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 95% confidence interval for the AUC of each run's latest predictions, to tell real gains from noise."""
    predictions = _read_prediction_log(spark, data_dir)
    ranges = curves.score_ranges(predictions, "y_proba")
    return auc_interval(
        run_reports.latest_predictions(predictions),
        "y_true",
        "y_proba",
        RUN_KEY,
        ranges=ranges,
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix for each run."""
    return evaluation.confusion_matrix(
        _read_prediction_log(spark, data_dir), "y_true", "y_pred", RUN_KEY
    )


CONFUSION_SQL = f"""
    SELECT *, n_rows / sum(n_rows) OVER (PARTITION BY {sql.RUN}, y_true) AS share_of_true,
           n_rows / sum(n_rows) OVER (PARTITION BY {sql.RUN}, y_pred) AS share_of_predicted
    FROM (SELECT {sql.RUN}, y_true, y_pred, count(*) AS n_rows FROM class_predictions
          WHERE y_true IS NOT NULL AND y_pred IS NOT NULL GROUP BY ALL)"""


def cross_validation_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank runs by the mean per-fold AUC of their latest predictions."""
    return run_reports.leaderboard(_read_prediction_log(spark, data_dir), N_FOLDS)


LEADERBOARD_SQL = f"""
    WITH kept AS (SELECT * FROM {sql.latest_predictions("class_predictions")} WHERE kfold BETWEEN 0 AND 4 AND {sql.HAS_VALID_SCORE}),
    runs AS (
        SELECT {sql.RUN}, coalesce(max(n), 0) AS n_rows, count(f.auc)::INT AS n_folds, avg(f.auc) AS mean_auc,
               stddev_pop(f.auc) AS std_auc, max(p.auc) AS pooled_auc
        FROM (SELECT DISTINCT {sql.RUN} FROM class_predictions)
        LEFT JOIN (SELECT {sql.RUN}, count(*) AS n FROM kept GROUP BY ALL) USING ({sql.RUN})
        LEFT JOIN {sql.auc("kept", f"{sql.RUN}, kfold")} f USING ({sql.RUN})
        LEFT JOIN {sql.auc("kept", sql.RUN)} p USING ({sql.RUN}) GROUP BY ALL)
    SELECT *, CASE WHEN n_folds = 5 THEN
               row_number() OVER (ORDER BY n_folds DESC, round(mean_auc, 9) DESC, {sql.RUN}) END::INT AS place
    FROM runs"""


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full ROC and precision-recall curves for each run."""
    return curves.roc_curve(
        _read_prediction_log(spark, data_dir), "y_true", "y_proba", RUN_KEY
    )


_THRESHOLD_COUNTS = f"""(
    SELECT DISTINCT {sql.RUN}, y_proba AS threshold, (sum(y_true) OVER above)::BIGINT AS tp,
           (sum(1 - y_true) OVER above)::BIGINT AS fp, sum(y_true) OVER run AS pos, sum(1 - y_true) OVER run AS neg
    FROM {_SCORED_ROWS}
    WINDOW run AS (PARTITION BY {sql.RUN}), above AS (PARTITION BY {sql.RUN} ORDER BY y_proba DESC))"""
ROC_CURVE_SQL = f"""
    SELECT * EXCLUDE (pos, neg), {sql.safe_divide("tp", "pos")} AS tpr, {sql.safe_divide("fp", "neg")} AS fpr,
           tp / (tp + fp) AS precision
    FROM {_THRESHOLD_COUNTS}"""


def best_f1_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the threshold that maximizes each run's F1, and include the F1 at 0.5 for comparison."""
    return curves.best_f1_threshold(
        _read_prediction_log(spark, data_dir), "y_true", "y_proba", RUN_KEY
    )


BEST_THRESHOLD_SQL = f"""
    SELECT * FROM (
        SELECT {sql.RUN}, threshold, 2 * tp / (tp + fp + pos) AS best_f1, tp + fp AS n_flagged FROM {_THRESHOLD_COUNTS}
        QUALIFY row_number() OVER (PARTITION BY {sql.RUN} ORDER BY best_f1 DESC, threshold DESC) = 1)
    JOIN (SELECT {sql.RUN}, 2 * count(*) FILTER (y_proba > 0.5 AND y_true = 1)
                            / greatest(count(*) FILTER (y_proba > 0.5) + sum(y_true), 1) AS default_f1
          FROM {_SCORED_ROWS} GROUP BY ALL) USING ({sql.RUN})"""


def calibration_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each run's mean score with the observed positive rate in ten score bins."""
    return calibration.calibration_table(
        _read_prediction_log(spark, data_dir), "y_true", "y_proba", RUN_KEY
    )


CALIBRATION_BANDS_SQL = f"""
    SELECT {sql.RUN}, least(floor(10 * y_proba), 9)::INT AS band, count(*) AS n_rows,
           count(*) / sum(count(*)) OVER (PARTITION BY {sql.RUN}) AS row_share,
           avg(y_proba) AS mean_score, avg(y_true) AS positive_share
    FROM {_SCORED_ROWS} GROUP BY 1, 2, 3"""


def calibrate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a slope and intercept per run to map the log-odds of its scores to calibrated probabilities."""
    return calibration.fit_calibration(
        _read_prediction_log(spark, data_dir), "y_true", "y_proba", RUN_KEY
    )


def stack_classifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return out-of-fold scores from a logistic meta-model fitted on all v1 classifiers' latest out-of-fold scores."""
    return studies.stack_classifiers(
        _read_prediction_log(spark, data_dir), "v1", N_FOLDS
    )
