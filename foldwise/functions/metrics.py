"""Registry of evaluation metrics, each defined by a row validity predicate and an aggregate expression."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    count_if,
    isnan,
    lit,
    log,
    log1p,
    sqrt,
    try_divide,
    when,
)

from foldwise.functions.numeric import clip_probability, is_finite, squared

PairExpression = Callable[[Column, Column], Column]

DEFAULT_THRESHOLD = 0.5


@dataclass(frozen=True)
class Metric:
    """A metric comparing a label with an ``estimate``: a predicted 'class', a positive-class 'score', or a 'value'.

    ``aggregate`` receives null for both inputs in rows that fail ``accepts``. It is None for AUC, which requires
    sorting and cannot be computed as a single aggregate.
    """

    name: str
    accepts: PairExpression
    aggregate: PairExpression | None
    estimate: Literal["class", "score", "value"] = "class"


def predicted_class(score: Column) -> Column:
    """Return class 1 for scores above 0.5 and class 0 for scores at or below it."""
    return when(~isnan(score), (score > DEFAULT_THRESHOLD).cast("int"))


def both_present(label: Column, prediction: Column) -> Column:
    return label.isNotNull() & prediction.isNotNull()


def both_binary(label: Column, prediction: Column) -> Column:
    return label.isin(0, 1) & prediction.isin(0, 1)


def binary_with_score(label: Column, score: Column) -> Column:
    return label.isin(0, 1) & score.between(0.0, 1.0)


def both_finite(label: Column, prediction: Column) -> Column:
    return is_finite(label) & is_finite(prediction)


def both_above_minus_one(label: Column, prediction: Column) -> Column:
    return both_finite(label, prediction) & (label > -1) & (prediction > -1)


def accuracy(label: Column, prediction: Column) -> Column:
    return avg((label == prediction).cast("double"))


def true_positives(label: Column, prediction: Column) -> Column:
    return count_if(label + prediction == 2)


def false_positives(label: Column, prediction: Column) -> Column:
    return count_if(label < prediction)


def false_negatives(label: Column, prediction: Column) -> Column:
    return count_if(label > prediction)


def divide_or_zero(numerator: Column, denominator: Column) -> Column:
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def precision(label: Column, prediction: Column) -> Column:
    return divide_or_zero(true_positives(label, prediction), F.sum(prediction))


def recall(label: Column, prediction: Column) -> Column:
    return divide_or_zero(true_positives(label, prediction), F.sum(label))


def f1(label: Column, prediction: Column) -> Column:
    return divide_or_zero(
        2 * true_positives(label, prediction), F.sum(label) + F.sum(prediction)
    )


def log_loss(label: Column, score: Column) -> Column:
    clipped = clip_probability(score.cast("double"))
    return avg(-log(when(label == 1, clipped).otherwise(1.0 - clipped)))


def rmse(label: Column, prediction: Column) -> Column:
    return sqrt(avg(squared(label.cast("double") - prediction)))


def max_abs_error(label: Column, prediction: Column) -> Column:
    return F.max(F.abs(label.cast("double") - prediction))


def msle(label: Column, prediction: Column) -> Column:
    return avg(squared(log1p(label) - log1p(prediction)))


def rmsle(label: Column, prediction: Column) -> Column:
    return sqrt(msle(label, prediction))


METRICS = {
    metric.name: metric
    for metric in (
        Metric("accuracy", both_present, accuracy),
        Metric("f1", both_binary, f1),
        Metric("precision", both_binary, precision),
        Metric("recall", both_binary, recall),
        Metric("auc", binary_with_score, None, "score"),
        Metric("logloss", binary_with_score, log_loss, "score"),
        Metric("rmse", both_finite, rmse, "value"),
        Metric("msle", both_above_minus_one, msle, "value"),
        Metric("rmsle", both_above_minus_one, rmsle, "value"),
    )
}

# Auxiliary metrics used in reports.
TRUE_POSITIVES = Metric("tp", both_binary, true_positives)
FALSE_POSITIVES = Metric("fp", both_binary, false_positives)
FALSE_NEGATIVES = Metric("fn", both_binary, false_negatives)
MAX_ABS_ERROR = Metric("max_abs_error", both_finite, max_abs_error, "value")


def get_metric(metric: str | Metric) -> Metric:
    """Look up a metric by its exact name, or return a custom ``Metric`` unchanged."""
    if isinstance(metric, Metric):
        return metric
    if metric not in METRICS:
        raise ValueError(f"unknown metric {metric!r}; choose from {', '.join(METRICS)}")
    return METRICS[metric]
