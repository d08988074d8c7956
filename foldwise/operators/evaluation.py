"""Evaluate named metrics over any grouping, so that one job covers all folds, runs or months."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    expr,
    inline,
    lit,
    struct,
    when,
)

from foldwise.functions.metrics import Metric, both_present, get_metric, predicted_class
from foldwise.functions.numeric import column
from foldwise.operators import curves
from foldwise.operators.joins import join_null_safe


def _prediction_for_metric(
    metric: Metric, prediction: str | None, score: str | None
) -> Column:
    """Return the column a metric compares with the label. Without predictions, classes are derived from scores."""
    if prediction and metric.estimate != "score":
        return column(prediction)
    if score is None:
        raise ValueError(
            f"{metric.name} needs {'scores' if metric.estimate == 'score' else 'predictions'}"
        )
    return (
        predicted_class(column(score)) if metric.estimate == "class" else column(score)
    )


def evaluate(
    df: DataFrame,
    metrics: Sequence[str | Metric],
    label: str,
    prediction: str | None = None,
    score: str | None = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return one row per group with ``n_valid``, ``n_rejected`` and a column per metric.

    A row is valid if every listed metric accepts it. Without AUC this is a single aggregation, which also
    works on streaming DataFrames.
    """
    resolved_metrics = [get_metric(metric) for metric in metrics]
    y_true = column(label)
    predictions = {
        metric: _prediction_for_metric(metric, prediction, score)
        for metric in resolved_metrics
    }
    valid_condition = reduce(
        operator.and_,
        (metric.accepts(y_true, y_pred) for metric, y_pred in predictions.items()),
    )
    is_valid = col("_valid")
    inputs_df = df.withColumn("_valid", coalesce(valid_condition, lit(False))).select(
        *by,
        is_valid,
        when(is_valid, y_true).alias("_label"),
        *(
            when(is_valid, y_pred).alias(metric.name)
            for metric, y_pred in predictions.items()
        ),
    )
    columns = [
        *by,
        "n_valid",
        "n_rejected",
        *(metric.name for metric in resolved_metrics),
    ]
    aggregates = [
        metric.aggregate(col("_label"), column(metric.name)).alias(metric.name)
        for metric in resolved_metrics
        if metric.aggregate
    ]
    if not aggregates:
        return curves.auc(df, label, score, by).select(*columns)
    agg_df = inputs_df.groupBy(*by).agg(
        count_if(is_valid).alias("n_valid"),
        count_if(~is_valid).alias("n_rejected"),
        *aggregates,
    )
    if len(aggregates) == len(resolved_metrics):
        return agg_df
    auc_df = curves.auc(inputs_df, "_label", "auc", by).select(*by, "auc")
    return (
        join_null_safe(agg_df, auc_df, by)
        if by
        else agg_df.withColumn("auc", auc_df.scalar())
    ).select(*columns)


def metric_table(
    df: DataFrame,
    metrics: Sequence[str | Metric],
    label: str,
    prediction: str | None = None,
    score: str | None = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return one row per group and ``metric``, computed over the ``n_valid`` rows that are valid for that metric."""
    resolved_metrics = [get_metric(metric) for metric in metrics]
    y_true = column(label)

    def build_metric_struct(metric: Metric) -> Column:
        y_pred = _prediction_for_metric(metric, prediction, score)
        is_valid = metric.accepts(y_true, y_pred)
        value = metric.aggregate(when(is_valid, y_true), when(is_valid, y_pred)).cast(
            "double"
        )
        return struct(
            lit(metric.name).alias("metric"),
            count_if(is_valid).alias("n_valid"),
            value.alias("metric_value"),
        )

    metric_dfs = [
        evaluate(df, [metric], label, prediction, score, by).select(
            *by,
            lit(metric.name).alias("metric"),
            "n_valid",
            col(metric.name).alias("metric_value"),
        )
        for metric in resolved_metrics
        if not metric.aggregate
    ]
    if structs := [
        build_metric_struct(metric) for metric in resolved_metrics if metric.aggregate
    ]:
        metric_dfs.append(
            df.groupBy(*by)
            .agg(array(*structs).alias("entries"))
            .select(*by, inline("entries"))
        )
    return reduce(DataFrame.unionByName, metric_dfs)


def confusion_matrix(
    df: DataFrame, label: str, prediction: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute a multiclass confusion matrix, with counts also normalised by true and by predicted class."""
    valid_df = df.filter(both_present(column(label), column(prediction)))
    counts_df = valid_df.groupBy(*by, label, prediction).agg(count("*").alias("n_rows"))
    result_df = counts_df
    for key, share_column in (
        (label, "share_of_true"),
        (prediction, "share_of_predicted"),
    ):
        totals_df = counts_df.groupBy(*by, key).agg(F.sum("n_rows").alias("total"))
        result_df = join_null_safe(result_df, totals_df, [*by, key]).withColumn(
            share_column, expr("n_rows / total")
        )
        result_df = result_df.drop("total")
    return result_df
