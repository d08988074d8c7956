"""Ranking metrics: exact and approximate AUC, ROC and precision-recall curves, and threshold selection.

Tied scores are aggregated before sorting, and sorting is done per score range, so neither a very large group nor
a very frequent score causes partition skew.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, percentile_approx, when

from foldwise.functions.metrics import (
    DEFAULT_THRESHOLD,
    binary_with_score,
    divide_or_zero,
)
from foldwise.functions.numeric import column, constant_array
from foldwise.operators.ordering import RANGE_COLUMN, KeyRanges, running_totals


def filter_valid_scores(
    table: DataFrame, label: str, score: str, by: Sequence[str] = ()
) -> DataFrame:
    """Select the group columns, ``label`` and ``score`` from rows with a 0/1 label and a score in [0, 1]."""
    return table.filter(binary_with_score(column(label), column(score))).select(
        *by,
        column(label).cast("int").alias("label"),
        column(score).cast("double").alias("score"),
    )


def score_ranges(table: DataFrame, score: str) -> KeyRanges:
    """Compute balanced ranges of the valid scores. Any cheaper DataFrame with the same scores can be used."""
    value = column(score).cast("double")
    return KeyRanges.of(
        table.select(when(value.between(0.0, 1.0), value).alias("score")), "score"
    )


def score_counts(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count positive (``pos``), negative (``neg``) and null (``rejected``) labels per group and distinct score."""
    return df.groupBy(*by, "score").agg(
        expr("count_if(label = 1) AS pos"),
        expr("count_if(label = 0) AS neg"),
        expr("count_if(label IS NULL) AS rejected"),
    )


def _negatives_below(partition_by: Sequence[str], order_by: str) -> Column:
    window = (
        Window.partitionBy(*partition_by)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (F.sum("neg").over(window) - col("neg")).cast("double")


def _pair_sums() -> list[Column]:
    return [
        expr(f"coalesce(sum({name}), 0) AS {name}")
        for name in ("pos", "neg", "rejected", "wins")
    ]


def auc(
    table: DataFrame,
    label: str,
    score: str,
    by: Sequence[str] = (),
    ranges: KeyRanges | None = None,
) -> DataFrame:
    """Return ``n_valid``, ``n_rejected``, ``n_positive`` and the exact ``auc`` (null for a single class) per group.

    A (positive, negative) pair is concordant if the positive scores higher, and a tie counts as half. Pairs
    within a score range are counted locally; pairs across ranges need only the range totals.
    """
    is_valid = binary_with_score(column(label), column(score))
    scores_df = table.select(
        *by,
        when(is_valid, column(label)).alias("label"),
        when(is_valid, column(score).cast("double")).alias("score"),
    )
    counts_df = (ranges or score_ranges(table, score)).number(
        score_counts(scores_df, by), "score"
    )
    concordant = col("pos") * (
        _negatives_below([*by, RANGE_COLUMN], "score") + col("neg") / 2
    )
    return auc_across_ranges(
        counts_df.withColumn("wins", concordant)
        .groupBy(*by, RANGE_COLUMN)
        .agg(*_pair_sums()),
        by,
    )


def auc_across_ranges(totals_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute AUC from each score range's ``pos``, ``neg``, ``rejected`` and concordant pair (``wins``) counts."""
    return (
        totals_df.withColumn(
            "wins", col("wins") + col("pos") * _negatives_below(by, RANGE_COLUMN)
        )
        .groupBy(*by)
        .agg(*_pair_sums())
        .select(
            *by,
            expr("pos + neg AS n_valid"),
            expr("rejected AS n_rejected"),
            expr("pos AS n_positive"),
            expr("try_divide(wins, double(pos) * neg) AS auc"),
        )
    )


def approximate_auc(
    table: DataFrame,
    label: str,
    score: str,
    by: Sequence[str] = (),
    error: float = 0.001,
) -> DataFrame:
    """Estimate AUC to within ``error`` in one scan, shuffling only a quantile sketch per group and class.

    Each class is approximated by evenly spaced quantiles. The error in its CDF is at most half a quantile
    step plus the sketch's rank error, and the AUC error is at most the sum of the two CDF errors.
    """
    n_quantiles = math.ceil(2 / error)
    accuracy = math.ceil(10 / error)
    probabilities = constant_array(
        [(i + 0.5) / n_quantiles for i in range(n_quantiles)], "array<double>"
    )
    quantiles_df = (
        filter_valid_scores(table, label, score, by)
        .groupBy(*by, "label")
        .agg(
            count("*").alias("n"),
            percentile_approx("score", probabilities, accuracy).alias("quantiles"),
        )
        .select(*by, "label", "n", explode("quantiles").alias("score"))
    )
    window = Window.partitionBy(*by).orderBy("score")
    n_neg = F.sum(1 - col("label"))
    negatives_below = n_neg.over(window) - n_neg.over(window.rangeBetween(0, 0)) / 2
    return (
        quantiles_df.withColumn("wins", col("label") * negatives_below)
        .groupBy(*by)
        .agg(
            expr("max(n * label) + max(n * (1 - label)) AS n_valid"),
            expr("max(n * label) AS n_positive"),
            expr("try_divide(sum(wins), sum(label) * sum(1 - label)) AS auc"),
        )
    )


def _counts_by_threshold(
    table: DataFrame, label: str, score: str, by: Sequence[str]
) -> DataFrame:
    """Return the class counts at or above each distinct score (``_so_far``) and overall (``_total``)."""
    counts_df = score_counts(filter_valid_scores(table, label, score, by), by).drop(
        "rejected"
    )
    return running_totals(
        counts_df,
        "score",
        ["pos", "neg"],
        by,
        descending=True,
        ranges=score_ranges(table, score),
    )


def roc_curve(
    table: DataFrame, label: str, score: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the full ROC and precision-recall curves, using each distinct score as an inclusive threshold."""
    return _counts_by_threshold(table, label, score, by).select(
        *by,
        expr("score AS threshold"),
        expr("pos_so_far AS tp"),
        expr("neg_so_far AS fp"),
        expr("try_divide(pos_so_far, pos_total) AS tpr"),
        expr("try_divide(neg_so_far, neg_total) AS fpr"),
        expr("pos_so_far / (pos_so_far + neg_so_far) AS precision"),
    )


def best_f1_threshold(
    table: DataFrame, label: str, score: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return the threshold that maximises F1 (the highest if tied), along with F1 at the default threshold."""
    positive_sql = f"score > {DEFAULT_THRESHOLD}D"
    return (
        _counts_by_threshold(table, label, score, by)
        .withColumn("n_flagged", expr("pos_so_far + neg_so_far"))
        .withColumn("f1", expr("2 * pos_so_far / (n_flagged + pos_total)"))
        .groupBy(*by)
        .agg(
            expr("max(struct(f1, score, n_flagged)) AS best"),
            divide_or_zero(
                expr(f"2 * sum(if({positive_sql}, pos, 0))"),
                expr(f"sum(pos + if({positive_sql}, pos + neg, 0))"),
            ).alias("default_f1"),
        )
        .select(
            *by,
            expr("best.score AS threshold"),
            expr("best.f1 AS best_f1"),
            "best.n_flagged",
            "default_f1",
        )
    )
