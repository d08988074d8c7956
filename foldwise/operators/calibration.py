"""Probability calibration per group: reliability tables and Platt scaling (Platt, 1999)."""

from __future__ import annotations

import warnings
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, log, struct

from foldwise.functions.numeric import clip_probability, sigmoid, softplus
from foldwise.operators.curves import score_counts, filter_valid_scores
from foldwise.operators.joins import fits_broadcast, broadcast_or_salted_join
from foldwise.runtime import materialize

MAX_PASSES = 100
# The final step is applied unchecked. Newton's method converges quadratically, so the error left is far below this.
TOLERANCE = 1e-8


def calibration_table(
    df: DataFrame, label: str, score: str, by: Sequence[str] = (), n_bins: int = 10
) -> DataFrame:
    """Return the row count, row share, mean score and positive rate per group and equal-width score bin."""
    return (
        filter_valid_scores(df, label, score, by)
        .groupBy(*by, expr(f"least(int({n_bins} * score), {n_bins - 1}) AS band"))
        .agg(
            expr("count(*) AS n_rows"),
            expr("avg(score) AS mean_score"),
            expr("avg(label) AS positive"),
        )
        .select(
            *by,
            "band",
            "n_rows",
            (col("n_rows") / F.sum("n_rows").over(Window.partitionBy(*by))).alias(
                "row_share"
            ),
            "mean_score",
            col("positive").alias("positive_share"),
        )
    )


def fit_calibration(
    df: DataFrame, label: str, score: str, by: Sequence[str] = ()
) -> DataFrame:
    """Fit an L2-regularised logistic regression of the label on the score's log-odds z for each group.

    The calibrated score is ``sigmoid(slope * z + intercept)``, and ``objective`` is the minimised objective per
    row. The optimiser state is a DataFrame, so one aggregation per iteration updates any number of groups.
    """
    clipped_score = clip_probability(col("score"))
    counts_df = materialize(
        score_counts(filter_valid_scores(df, label, score, by), by).select(
            struct(lit(0).alias("_all"), *by).alias("group"),
            log(clipped_score / (1 - clipped_score)).alias("z"),
            "pos",
            "neg",
        )
    )
    z = col("z")
    state_df = materialize(
        counts_df.withColumn(
            "loss", col("pos") * softplus(-z) + col("neg") * softplus(z)
        )
        .groupBy("group")
        .agg(
            expr("sum(pos + neg) AS n_valid"),
            expr("sum(loss) / sum(pos + neg) AS logloss_before"),
        )
        .selectExpr(
            "*",
            "0D AS a",
            "0D AS b",
            "0D AS step_a",
            "0D AS step_b",
            "double('inf') AS best",
            "0D AS drop",
        )
    )
    can_broadcast = fits_broadcast(state_df)
    for _ in range(MAX_PASSES):
        joined_df = broadcast_or_salted_join(
            counts_df, state_df, can_broadcast, ["group"], z, "inner"
        )
        state_df = materialize(_newton_step(joined_df, state_df.columns))
        if state_df.filter(f"drop > {TOLERANCE}D * best").isEmpty():
            break
    else:
        warnings.warn(
            f"calibration did not converge in {MAX_PASSES} passes", stacklevel=2
        )
    return state_df.selectExpr(
        "group.*",
        "n_valid",
        "logloss_before",
        "(best - drop / 2) / n_valid AS objective",
        "a + step_a AS slope",
        "b + step_b AS intercept",
    ).drop("_all")


def _newton_step(joined_df: DataFrame, state_columns: Sequence[str]) -> DataFrame:
    """Run one Newton iteration with backtracking for each group.

    If the step from (a, b) decreases the objective enough, accept it and compute the next one. Otherwise halve it.
    """
    margin = col("margin")
    loss = col("pos") * softplus(-margin) + col("neg") * softplus(margin)
    return (
        joined_df.selectExpr("*", "(a + step_a) * z + b + step_b AS margin")
        .select("*", loss.alias("loss"), sigmoid(margin).alias("p"))
        .selectExpr(
            "*",
            "(pos + neg) * p - pos AS slope",
            "(pos + neg) * p * (1 - p) AS curvature",
        )
        .groupBy("group")
        .agg(
            expr(
                f"struct({', '.join(f'first({name}) AS {name}' for name in state_columns[1:])}) AS state"
            ),
            expr(
                """struct(sum(loss) AS loss, sum(slope * z) AS slope_a, sum(slope) AS slope_b,
                          1 + sum(curvature * z * z) AS h_aa, sum(curvature * z) AS h_ab,
                          1 + sum(curvature) AS h_bb) AS sums"""
            ),
        )
        .selectExpr(
            "group",
            "state.*",
            "sums.*",
            "state.a + state.step_a AS new_a",
            "state.b + state.step_b AS new_b",
        )
        .selectExpr(
            "*",
            "loss + (new_a * new_a + new_b * new_b) / 2 AS objective",
            "slope_a + new_a AS g_a",
            "slope_b + new_b AS g_b",
            "greatest(h_aa * h_bb - h_ab * h_ab, h_aa + h_bb - 1) AS determinant",
        )
        .selectExpr(
            "*",
            "objective <= best - 1e-4 * drop AS pays",
            "(h_ab * g_b - h_bb * g_a) / determinant AS next_a",
            "(h_ab * g_a - h_aa * g_b) / determinant AS next_b",
        )
        .selectExpr(
            "group",
            "n_valid",
            "logloss_before",
            "if(pays, new_a, a) AS a",
            "if(pays, new_b, b) AS b",
            "if(pays, next_a, step_a / 2) AS step_a",
            "if(pays, next_b, step_b / 2) AS step_b",
            "if(pays, objective, best) AS best",
            "if(pays, -(g_a * next_a + g_b * next_b), drop / 2) AS drop",
        )
    )
