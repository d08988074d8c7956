"""Validity checks for held-out metrics: data leakage from duplicates across folds, and feature drift."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, posexplode

from foldwise.operators.features import feature_array, require_features
from foldwise.operators.folds import FOLD, check_fold_count, in_folds
from foldwise.operators.ordering import running_totals
from foldwise.runtime import materialize


def fold_leakage(
    folded_df: DataFrame, features: Sequence[str], n_folds: int
) -> DataFrame:
    """Count the rows in each non-empty fold whose feature vector also appears in that fold's training set.

    A high-capacity model can memorize duplicates, making its held-out metric optimistic. Missing values compare equal.
    """
    check_fold_count(n_folds)
    require_features(folded_df, features)
    fold_counts_sql = ", ".join(f"count_if({FOLD} = {fold})" for fold in range(n_folds))
    return (
        folded_df.filter(in_folds(n_folds))
        .groupBy(feature_array(features).alias("features"))
        .agg(expr("count(*) AS n_twins"), expr(f"array({fold_counts_sql}) AS per_fold"))
        .selectExpr("n_twins", f"posexplode(per_fold) AS ({FOLD}, n)")
        .filter("n > 0")
        .groupBy(FOLD)
        .agg(expr("sum(n) AS n_rows"), expr("sum(if(n < n_twins, n, 0)) AS n_leaked"))
        .selectExpr("*", "n_leaked / n_rows AS leaked_share")
    )


def feature_drift(
    train_df: DataFrame, new_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Compare each feature's missing rate and non-missing distribution between the training and new data.

    ``ks_distance`` is the exact two-sample Kolmogorov-Smirnov statistic. ``n_outside`` counts the new values
    outside the training range, where a linear model extrapolates and a tree's prediction stays constant.
    """

    def unpivot_features(df: DataFrame, is_new: bool) -> DataFrame:
        require_features(df, features)
        return df.select(
            lit(is_new).alias("is_new"),
            posexplode(feature_array(features)).alias("feature", "x"),
        )

    counts_df = materialize(
        unpivot_features(train_df, False)
        .union(unpivot_features(new_df, True))
        .groupBy("feature", "x")
        .agg(expr("count_if(NOT is_new) AS train"), expr("count_if(is_new) AS new"))
    )
    non_null_df = counts_df.filter("x IS NOT NULL")
    cdf_diff_sql = (
        "abs(try_divide(train_so_far, train_total) - try_divide(new_so_far, new_total))"
    )
    distances_df = (
        running_totals(non_null_df, "x", ["train", "new"], ["feature"])
        .groupBy("feature")
        .agg(
            expr(f"max({cdf_diff_sql}) AS ks_distance"),
            expr(
                "sum(if(train = 0 AND train_so_far IN (0, train_total), new, 0)) AS n_outside"
            ),
        )
    )
    missing_rates = (
        expr(
            f"try_divide(sum(if(x IS NULL, {dataset}, 0)), sum({dataset})) AS {dataset}_missing_share"
        )
        for dataset in ("train", "new")
    )
    return (
        counts_df.groupBy("feature")
        .agg(*missing_rates)
        .join(distances_df, "feature", "left")
        .fillna(0, ["n_outside"])
        .select(lit(list(features))[col("feature")].alias("feature_name"), "*")
        .drop("feature")
    )
