"""Validate run requests before training and compute their metrics from prediction logs.

A request has a ``request_id`` and the raw string fields ``model_name``, ``model_version``, ``target_column``,
``fold`` (null for all folds), ``total_folds`` and ``eval_metric``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, trim, when

from foldwise.functions.metrics import METRICS
from foldwise.models.presets import PRESETS
from foldwise.operators.evaluation import metric_table
from foldwise.operators.joins import join_lookup
from foldwise.operators.run_reports import RUN_KEY

REQUIRED_SETTINGS = (
    "model_name",
    "model_version",
    "target_column",
    "total_folds",
    "eval_metric",
)
# Requests use "rmsle" for both MSLE and RMSLE, and the result includes both values.
REQUEST_METRICS = {name: metric for name, metric in METRICS.items() if name != "msle"}
REQUEST_METRICS["rmsle"] = replace(METRICS["msle"], name="rmsle")


def _parse_non_negative_int(column_name: str) -> Column:
    trimmed = trim(column_name)
    return when(trimmed.rlike(r"\A[0-9]{1,9}\z"), trimmed.try_cast("int"))


def validate_requests(requests: DataFrame, targets: Sequence[str]) -> DataFrame:
    """Return each request's ``status`` ('ok' or its first validation error) and the number of fits it requires."""
    fold = _parse_non_negative_int("fold")
    n_folds = _parse_non_negative_int("total_folds")
    all_folds = col("fold").isNull()
    folds_are_valid = coalesce(
        (n_folds >= 2) & (all_folds | (fold < n_folds)), lit(False)
    )
    status = (
        when(
            expr(
                " OR ".join(f"coalesce({name}, '') = ''" for name in REQUIRED_SETTINGS)
            ),
            "missing_setting",
        )
        .when(~folds_are_valid, "bad_folds")
        .when(~col("target_column").isin(*targets), "unknown_target")
        .when(~col("model_name").isin(*PRESETS), "unknown_model")
        .when(~col("eval_metric").isin(*REQUEST_METRICS), "unknown_metric")
        .otherwise("ok")
    )
    n_fits = when(col("status") != "ok", 0).when(all_folds, n_folds).otherwise(1)
    return requests.withColumn("status", status).select(
        "request_id", "status", n_fits.alias("n_fits")
    )


def compute_requested_metrics(
    requests: DataFrame, class_log: DataFrame, value_log: DataFrame
) -> DataFrame:
    """Compute each request's metric over all logged predictions for its run.

    For 'rmsle', ``metric_value`` is the mean squared log error and ``rooted_value`` is its square root.
    """

    def evaluate_log(
        log: DataFrame, names: list[str], score_col: str | None
    ) -> DataFrame:
        requested_runs = (
            requests.filter(col("eval_metric").isin(*names)).select(*RUN_KEY).distinct()
        )
        df = join_lookup(log, requested_runs, RUN_KEY, col("id"), "left_semi")
        return metric_table(
            df,
            [REQUEST_METRICS[name] for name in names],
            "y_true",
            "y_pred",
            score_col,
            RUN_KEY,
        )

    reg_metrics = [
        name for name, metric in REQUEST_METRICS.items() if metric.estimate == "value"
    ]
    clf_metrics = [name for name in REQUEST_METRICS if name not in reg_metrics]
    metrics_df = evaluate_log(class_log, clf_metrics, "y_proba").unionByName(
        evaluate_log(value_log, reg_metrics, None)
    )
    is_known = col("eval_metric").isin(*REQUEST_METRICS)
    return requests.join(
        metrics_df.filter("n_valid > 0").withColumnRenamed("metric", "eval_metric"),
        [*RUN_KEY, "eval_metric"],
        "left",
    ).select(
        "request_id",
        when(col("n_valid") > 0, "ok")
        .when(is_known, "no_rows")
        .otherwise("unknown_metric")
        .alias("status"),
        expr("coalesce(n_valid, 0) AS n_valid"),
        "metric_value",
        expr("if(eval_metric = 'rmsle', sqrt(metric_value), null) AS rooted_value"),
    )
