"""Evaluation reports built from logs of held-out predictions.

A log has one row per prediction: the run key (``model_name``, ``model_version``), the input row's ``id``,
``scored_at``, ``kfold``, ``y_true``, ``y_pred`` and, for classifiers, ``y_proba``.
"""

from __future__ import annotations

import string
from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    nullif,
    percentile_approx,
    row_number,
    translate,
    trim,
    try_divide,
    when,
)

from foldwise.functions.metrics import both_finite
from foldwise.functions.numeric import column
from foldwise.operators import curves
from foldwise.operators.folds import FOLD, in_folds
from foldwise.operators.ordering import latest_rows
from foldwise.runtime import materialize

RUN_KEY = ["model_name", "model_version"]
_POOLED_FOLD = -1


def latest_predictions(log_df: DataFrame) -> DataFrame:
    """Deduplicate redelivered and rescored predictions, keeping the latest for each run and id."""
    return latest_rows(log_df, [*RUN_KEY, "id"], "scored_at")


def with_errors(log_df: DataFrame) -> DataFrame:
    """Filter to rows with a finite label and prediction, and add the signed ``error``."""
    return log_df.filter(both_finite(col("y_true"), col("y_pred"))).withColumn(
        "error", expr("y_pred - y_true")
    )


def leaderboard(log_df: DataFrame, n_folds: int) -> DataFrame:
    """Report fold AUC mean and stddev and pooled AUC per classifier run, ranking runs with an AUC for every fold."""
    scopes = array(when(in_folds(n_folds), col(FOLD)), lit(_POOLED_FOLD))
    scores_df = latest_predictions(log_df).select(
        *RUN_KEY,
        explode(scopes).alias("scope"),
        "y_true",
        when(in_folds(n_folds), col("y_proba")).alias("score"),
    )
    ranges = curves.score_ranges(log_df, "y_proba")
    fold_auc_sql = f"if(scope != {_POOLED_FOLD}, auc, null)"
    is_complete = col("n_folds") == n_folds
    rank_window = Window.partitionBy(is_complete).orderBy(
        F.round("mean_auc", 9).desc(), *RUN_KEY
    )
    return (
        curves.auc(scores_df, "y_true", "score", [*RUN_KEY, "scope"], ranges)
        .groupBy(*RUN_KEY)
        .agg(
            expr(f"max(if(scope = {_POOLED_FOLD}, n_valid, 0)) AS n_rows"),
            expr(f"int(count({fold_auc_sql})) AS n_folds"),
            expr(f"avg({fold_auc_sql}) AS mean_auc"),
            expr(f"stddev_pop({fold_auc_sql}) AS std_auc"),
            expr(f"max(if(scope = {_POOLED_FOLD}, auc, null)) AS pooled_auc"),
        )
        .withColumn("place", when(is_complete, row_number().over(rank_window)))
    )


def error_by_segment(log_df: DataFrame, segment: str) -> DataFrame:
    """Aggregate each regressor run's errors by a string column, after trimming spaces and lowercasing ASCII letters."""
    normalized_segment = translate(
        trim(column(segment)), string.ascii_uppercase, string.ascii_lowercase
    )
    segments_df = materialize(
        with_errors(log_df)
        .groupBy(
            *RUN_KEY,
            coalesce(nullif(normalized_segment, lit("")), lit("unknown")).alias(
                "segment"
            ),
        )
        .agg(
            expr("count(*) AS n_valid"),
            expr("avg(y_true) AS mean_true"),
            expr("avg(y_pred) AS mean_pred"),
            expr("sqrt(avg(error * error)) AS rmse"),
            expr("sum(error * error) AS squared_error"),
        )
    )
    return _with_error_share(segments_df, segments_df)


def _with_error_share(df: DataFrame, all_errors_df: DataFrame) -> DataFrame:
    """Replace each row's ``squared_error`` with its fraction of the run's total in ``all_errors_df``."""
    totals_df = all_errors_df.groupBy(*RUN_KEY).agg(
        F.sum("squared_error").alias("total")
    )
    joined_df = df.join(totals_df, RUN_KEY).withColumn(
        "error_share", try_divide("squared_error", "total")
    )
    return joined_df.drop("squared_error", "total")


def worst_predictions(log_df: DataFrame, n_rows: int) -> DataFrame:
    """Return each regressor run's largest absolute errors. Spark applies the limit per task before shuffling by run."""
    errors_df = with_errors(latest_predictions(log_df)).selectExpr(
        *RUN_KEY,
        "id",
        "y_true",
        "y_pred",
        "abs(error) AS abs_error",
        "error * error AS squared_error",
    )
    rank = row_number().over(
        Window.partitionBy(*RUN_KEY).orderBy(desc("abs_error"), "id")
    )
    worst_df = errors_df.select(
        *RUN_KEY, rank.alias("place"), *errors_df.columns[len(RUN_KEY) :]
    ).filter(f"place <= {n_rows}")
    return _with_error_share(worst_df, errors_df)


def error_quantiles(
    log_df: DataFrame, quantiles: Mapping[str, float], rank_error: float = 0.001
) -> DataFrame:
    """Compute the exact maximum and the named approximate quantiles of absolute error for each regressor run."""
    abs_error = F.abs("error")
    approx_quantiles = percentile_approx(
        abs_error, list(quantiles.values()), round(10 / rank_error)
    )
    return (
        with_errors(log_df)
        .groupBy(*RUN_KEY)
        .agg(
            count("*").alias("n_valid"),
            F.max(abs_error).alias("max_error"),
            *(approx_quantiles[i].alias(name) for i, name in enumerate(quantiles)),
        )
    )
