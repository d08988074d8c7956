"""Model ensembling: rank averaging, weighted blending and stacking."""

from __future__ import annotations

import itertools
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_position, col, count, expr, lit

from foldwise.functions.metrics import binary_with_score, both_finite
from foldwise.functions.numeric import quoted
from foldwise.operators.folds import FOLD, in_folds
from foldwise.operators.joins import join_lookup
from foldwise.operators.ordering import KeyRanges, latest_rows, running_totals
from foldwise.runtime import materialize, create_small_dataframe

# Each model in a blend becomes a column, and the model names are collected to the driver.
MAX_MEMBERS = 1000


def rank_blend(
    df: DataFrame, score_columns: Sequence[str], id_column: str = "id"
) -> DataFrame:
    """Compute ``target`` for each unique id: its mean rank across score columns divided by the number of ranked ids.

    Ties get their average rank. An id with any null score is not ranked and gets a null target.
    """
    not_null_sql = " AND ".join(f"{quoted(name)} IS NOT NULL" for name in score_columns)
    scores_sql = ", ".join(
        f"if({not_null_sql}, {quoted(name)}, null)" for name in score_columns
    )
    scores_df = df.selectExpr(
        f"{quoted(id_column)} AS id", f"array({scores_sql}) AS scores"
    )
    scores_df = materialize(scores_df).selectExpr(
        "id", "posexplode(scores) AS (member, score)"
    )
    counts_df = (
        scores_df.filter("score IS NOT NULL")
        .groupBy("member", "score")
        .agg(count("*").alias("n"))
    )
    ranks_df = running_totals(
        counts_df, "score", ["n"], ["member"], ranges=KeyRanges.of(scores_df, "score")
    ).selectExpr("member", "score", "n_so_far - (n - 1) / 2 AS rank", "n_total")
    joined_df = join_lookup(scores_df, ranks_df, ["member", "score"], col("id"))
    return joined_df.groupBy("id").agg(expr("avg(rank) / max(n_total) AS target"))


def _pivot_latest_predictions(
    log_df: DataFrame,
    version: str,
    value_column: str,
    is_valid: Column,
    group_columns: Sequence[str],
) -> tuple[DataFrame, list[str]]:
    """Pivot a version's latest predictions per id into ``x0``, ``x1``, ... and list the models in column order.

    An id is kept only if every model's latest row satisfies ``is_valid`` and all rows match on ``group_columns``.
    """
    version_df = log_df.filter(col("model_version") == version)
    models = sorted(
        row[0]
        for row in version_df.select("model_name").distinct().take(MAX_MEMBERS + 1)
    )
    if len(models) > MAX_MEMBERS:
        raise ValueError(f"more than {MAX_MEMBERS} models have version {version!r}")
    pivot_exprs = [
        expr(f"max(if(member = {i}, {value_column}, null)) AS x{i}")
        for i in range(len(models))
    ]
    wide_df = (
        latest_rows(version_df, ["id", "model_name"], "scored_at")
        .filter(is_valid)
        .withColumn(
            "member",
            array_position(lit(models).cast("array<string>"), col("model_name")) - 1,
        )
        .groupBy("id", *group_columns)
        .agg(expr("count(*) AS n"), *pivot_exprs)
        .filter(f"n = {len(models)}")
        .drop("n")
    )
    return wide_df, models


def build_stacking_table(
    log_df: DataFrame, version: str, n_folds: int
) -> tuple[DataFrame, list[str]]:
    """Return a training table of out-of-fold classifier scores with their folds, and each feature's model name."""
    is_valid = binary_with_score(col("y_true"), col("y_proba")) & in_folds(n_folds)
    return _pivot_latest_predictions(
        log_df, version, "y_proba", is_valid, [FOLD, "y_true"]
    )


def blend_weights(log_df: DataFrame, version: str) -> DataFrame:
    """Find the non-negative weights, summing to 1, that minimise the blended RMSE of a version's regressors.

    The blend's squared error is a quadratic form in the Gram matrix of the models' residuals, so the
    optimisation needs only one aggregation over the rows.
    """
    wide_df, models = _pivot_latest_predictions(
        log_df, version, "y_pred", both_finite(col("y_true"), col("y_pred")), ["y_true"]
    )
    pairs = list(itertools.combinations_with_replacement(range(len(models)), 2))
    gram_sql = ", ".join(f"avg((x{i} - y_true) * (x{j} - y_true))" for i, j in pairs)
    n_ids, products = wide_df.selectExpr("count(*)", f"array({gram_sql})").first()
    rows = []
    if n_ids:
        gram = np.zeros((len(models), len(models)))
        for (i, j), product in zip(pairs, products):
            gram[i, j] = gram[j, i] = product
        weights = minimize_on_simplex(gram)
        blend_rmse = np.sqrt(
            np.clip(weights @ gram @ weights, 0.0, gram.diagonal().min())
        )
        rows = [
            (name, n_ids, np.sqrt(gram[i, i]), blend_rmse, weights[i])
            for i, name in enumerate(models)
        ]
    schema = "model_name string, n_ids bigint, own_rmse double, blend_rmse double, weight double"
    return create_small_dataframe(log_df.sparkSession, rows, schema)


def minimize_on_simplex(gram: np.ndarray) -> np.ndarray:
    """Find the point w on the simplex that minimises w'Gw, using Wolfe's (1976) active-set method."""
    weights = np.eye(len(gram))[gram.diagonal().argmin()]
    while True:
        objective = weights @ gram @ weights
        if (gram @ weights).min() >= objective * (1 - 1e-12) or objective <= 0:
            return weights
        active, feasible = weights > 0, weights.copy()
        active[(gram @ weights).argmin()] = True
        while True:
            # Adding a constant keeps the system non-singular and preserves the minimiser, as the weights sum to 1.
            system = gram[np.ix_(active, active)] + objective
            scale = system.diagonal() ** -0.5
            candidate = np.zeros(len(gram))
            candidate[active] = (
                scale * np.linalg.lstsq(system * np.outer(scale, scale), scale)[0]
            )
            candidate /= candidate.sum()
            if (candidate >= 0).all():
                break
            negative_idx = np.flatnonzero(candidate < 0)
            step_sizes = feasible[negative_idx] / (
                feasible[negative_idx] - candidate[negative_idx]
            )
            feasible += step_sizes.min() * (candidate - feasible)
            active[negative_idx[step_sizes.argmin()]] = False
        if candidate @ gram @ candidate >= objective:
            return weights
        weights = candidate
