"""Regression evaluation queries on ``value_predictions``, plus requested metrics from both prediction logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from foldwise.operators import blending, run_reports
from foldwise.operators.evaluation import evaluate
from foldwise.operators.folds import FOLD, in_folds
from foldwise.operators.run_pairs import compare_run_pairs
from foldwise.operators.run_reports import RUN_KEY
from foldwise.plans.requests import compute_requested_metrics
from foldwise.queries import sql_parts as sql
from foldwise.queries.datasets import N_FOLDS
from foldwise.sources.tables import read_table

_IN_FOLDS = "value_predictions WHERE kfold BETWEEN 0 AND 4"
_IN_LOG_DOMAIN = f"({sql.HAS_VALID_PREDICTION} AND y_true > -1 AND y_pred > -1)"
_SQUARED_ERROR = f"CASE WHEN {sql.HAS_VALID_PREDICTION} THEN (y_true - y_pred) ** 2 END"
_SQUARED_LOG_ERROR = (
    f"CASE WHEN {_IN_LOG_DOMAIN} THEN (ln(1 + y_true) - ln(1 + y_pred)) ** 2 END"
)
_LATEST_ERRORS = f"(SELECT *, y_pred - y_true AS error FROM {sql.latest_predictions('value_predictions')} WHERE {sql.HAS_VALID_PREDICTION})"


def _read_prediction_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "value_predictions")


def _evaluate_by_fold(spark: SparkSession, data_dir: str, metrics: list) -> DataFrame:
    return evaluate(
        _read_prediction_log(spark, data_dir).filter(in_folds(N_FOLDS)),
        metrics,
        "y_true",
        "y_pred",
        by=[*RUN_KEY, FOLD],
    )


def rmse_by_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the root mean squared error (RMSE) per run and fold."""
    return _evaluate_by_fold(spark, data_dir, ["rmse"])


RMSE_SQL = f"""
    SELECT {sql.RUN}, kfold, count({_SQUARED_ERROR}) AS n_valid, count(*) - n_valid AS n_rejected,
           sqrt(avg({_SQUARED_ERROR})) AS rmse
    FROM {_IN_FOLDS} GROUP BY 1, 2, 3"""


def rmsle_by_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean squared logarithmic error (MSLE) and its square root (RMSLE) per run and fold."""
    return _evaluate_by_fold(spark, data_dir, ["msle", "rmsle"])


LOG_ERROR_SQL = f"""
    SELECT {sql.RUN}, kfold, count({_SQUARED_LOG_ERROR}) AS n_valid, count(*) - n_valid AS n_rejected,
           avg({_SQUARED_LOG_ERROR}) AS msle, sqrt(msle) AS rmsle
    FROM {_IN_FOLDS} GROUP BY 1, 2, 3"""


def evaluate_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the metric named in each launch request from that run's logged predictions."""
    table_names = ("run_settings", "class_predictions", "value_predictions")
    return compute_requested_metrics(
        *(read_table(spark, data_dir, name) for name in table_names)
    )


REQUESTED_METRICS_SQL = f"""
    WITH binary_counts AS (
        SELECT {sql.RUN}, count(*) AS n, sum(y_true * y_pred) AS tp, sum(y_true) AS actual, sum(y_pred) AS flagged
        FROM class_predictions WHERE y_true IN (0, 1) AND y_pred IN (0, 1) GROUP BY ALL),
    losses AS (
        SELECT {sql.RUN}, count(*) AS n, avg({sql.log_loss("y_true", "y_proba")}) AS loss
        FROM class_predictions WHERE {sql.HAS_VALID_SCORE} GROUP BY ALL),
    measured ({sql.RUN}, eval_metric, n, value) AS (
        SELECT {sql.RUN}, 'accuracy', count(y_true = y_pred), avg((y_true = y_pred)::INT)
        FROM class_predictions GROUP BY ALL
        UNION ALL SELECT {sql.RUN}, 'precision', n, tp / greatest(flagged, 1) FROM binary_counts
        UNION ALL SELECT {sql.RUN}, 'recall', n, tp / greatest(actual, 1) FROM binary_counts
        UNION ALL SELECT {sql.RUN}, 'f1', n, 2 * tp / greatest(actual + flagged, 1) FROM binary_counts
        UNION ALL SELECT {sql.RUN}, 'logloss', n, loss FROM losses
        UNION ALL SELECT {sql.RUN}, 'auc', n, auc
        FROM losses JOIN {sql.auc(f"class_predictions WHERE {sql.HAS_VALID_SCORE}", sql.RUN)} USING ({sql.RUN})
        UNION ALL SELECT {sql.RUN}, 'rmse', count({_SQUARED_ERROR}), sqrt(avg({_SQUARED_ERROR}))
        FROM value_predictions GROUP BY ALL
        UNION ALL SELECT {sql.RUN}, 'rmsle', count({_SQUARED_LOG_ERROR}), avg({_SQUARED_LOG_ERROR})
        FROM value_predictions GROUP BY ALL)
    SELECT request_id,
           CASE WHEN n > 0 THEN 'ok'
                WHEN eval_metric IN ('accuracy', 'f1', 'precision', 'recall', 'auc', 'logloss', 'rmse', 'rmsle')
                THEN 'no_rows' ELSE 'unknown_metric' END AS status,
           coalesce(n, 0) AS n_valid, value AS metric_value,
           CASE WHEN eval_metric = 'rmsle' THEN sqrt(value) END AS rooted_value
    FROM run_settings LEFT JOIN measured USING ({sql.RUN}, eval_metric)"""


def error_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's error metrics grouped by sex, which is not a feature of any model."""
    return run_reports.error_by_segment(_read_prediction_log(spark, data_dir), "sex")


SEGMENT_ERROR_SQL = f"""
    SELECT {sql.RUN}, coalesce(nullif(translate(trim(sex, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                                                'abcdefghijklmnopqrstuvwxyz'), ''), 'unknown') AS segment,
           count(*) AS n_valid, avg(y_true) AS mean_true, avg(y_pred) AS mean_pred, sqrt(avg(square)) AS rmse,
           {sql.safe_divide("sum(square)", f"sum(sum(square)) OVER (PARTITION BY {sql.RUN})")} AS error_share
    FROM (SELECT *, {_SQUARED_ERROR} AS square FROM value_predictions WHERE {sql.HAS_VALID_PREDICTION}) GROUP BY 1, 2, 3"""


def worst_predictions_top(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 largest errors among each run's latest predictions, with their shares of its squared error."""
    return run_reports.worst_predictions(_read_prediction_log(spark, data_dir), 20)


WORST_PREDICTIONS_SQL = f"""
    SELECT {sql.RUN}, (row_number() OVER (PARTITION BY {sql.RUN} ORDER BY abs(error) DESC, id))::INT AS place,
           id, y_true, y_pred, abs(error) AS abs_error,
           {sql.safe_divide("error ** 2", f"sum(error ** 2) OVER (PARTITION BY {sql.RUN})")} AS error_share
    FROM {_LATEST_ERRORS} QUALIFY place <= 20"""


def paired_run_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each pair of runs on their shared ids, reporting RMSE, win counts and error correlation."""
    return compare_run_pairs(_read_prediction_log(spark, data_dir))


RUN_PAIRS_SQL = f"""
    SELECT a.model_name AS model_a, a.model_version AS version_a, b.model_name AS model_b,
           b.model_version AS version_b, count(*) AS n_shared,
           sqrt(avg(a.error ** 2)) AS rmse_a, sqrt(avg(b.error ** 2)) AS rmse_b,
           count(*) FILTER (abs(a.error) < abs(b.error)) AS n_a_better,
           count(*) FILTER (abs(b.error) < abs(a.error)) AS n_b_better,
           CASE WHEN min(a.error) < max(a.error) AND min(b.error) < max(b.error)
                THEN corr(a.error, b.error) END AS error_correlation,
           sqrt(avg(((a.error + b.error) / 2) ** 2)) AS blend_rmse
    FROM {_LATEST_ERRORS} a JOIN {_LATEST_ERRORS} b
    ON a.id = b.id AND (a.model_name, a.model_version) < (b.model_name, b.model_version) GROUP BY ALL"""


def approx_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the p50, p90 and p99 absolute error per run, with a relative rank error of 0.001."""
    return run_reports.error_quantiles(
        _read_prediction_log(spark, data_dir), {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    )


def blend_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the blend weights that minimize the error of the v1 regressors' held-out predictions."""
    return blending.blend_weights(_read_prediction_log(spark, data_dir), "v1")
