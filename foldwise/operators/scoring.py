"""Scoring with fold models. Scores are added as columns rather than joined by id, so duplicate ids are preserved."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    col,
    desc,
    expr,
    first,
    get,
    greatest,
    least,
    posexplode,
    posexplode_outer,
    row_number,
)

from foldwise.functions.numeric import column, constant_array
from foldwise.models.base import MarginModel, Model
from foldwise.operators.features import require_columns, require_features
from foldwise.operators.folds import FOLD

VARIANT = "_variant"


def _distinct_features(models: Sequence[Model]) -> tuple[str, ...]:
    return tuple(dict.fromkeys(name for model in models for name in model.features))


def _with_fold_scores(
    df: DataFrame, models: Sequence[Model]
) -> tuple[DataFrame, list[str]]:
    require_features(df, _distinct_features(models))
    score_columns = [f"_score{fold}" for fold in range(len(models))]
    model_cls = type(models[0]) if len(set(map(type, models))) == 1 else Model
    return model_cls.with_scores(df, dict(zip(score_columns, models))), score_columns


def _mean(columns: Sequence[str]) -> Column:
    return expr(f"({' + '.join(columns)}) / {len(columns)}")


def with_ensemble_score(
    df: DataFrame, models: Sequence[Model], output_column: str = "target"
) -> DataFrame:
    """Add the unweighted mean of the models' scores, or null if any score is null."""
    scored_df, score_columns = _with_fold_scores(df, models)
    return scored_df.withColumn(output_column, _mean(score_columns)).drop(
        *score_columns
    )


def submission(
    df: DataFrame, models: Sequence[Model], id_column: str = "id"
) -> DataFrame:
    """Return each row's ``id`` and its ensemble score as ``target``."""
    require_columns(df, [id_column])
    return with_ensemble_score(df, models).select(
        column(id_column).alias("id"), "target"
    )


def scores_per_fold(
    df: DataFrame, models: Sequence[Model], keep_columns: Sequence[str]
) -> DataFrame:
    """Return one row per input row and model, containing ``keep_columns``, ``fold`` and ``score``."""
    scored_df, score_columns = _with_fold_scores(df, models)
    return scored_df.select(
        *keep_columns, posexplode(array(*score_columns)).alias("fold", "score")
    )


def held_out_scores(
    folded_df: DataFrame, models: Mapping[int, Model], output_column: str = "score"
) -> DataFrame:
    """Compute out-of-fold scores for the folds in ``models``, scoring each row with the model that held it out."""
    if all(isinstance(model, MarginModel) for model in models.values()):
        return variant_scores(folded_df, [models], output_column).drop(VARIANT)
    # Spark evaluates Python UDFs on every row, even inside a conditional, so filter by fold and union instead.
    fold_dfs = (
        model.with_score(folded_df.filter(col(FOLD) == fold), output_column)
        for fold, model in models.items()
    )
    return reduce(DataFrame.unionByName, fold_dfs)


def variant_scores(
    folded_df: DataFrame,
    variants: Sequence[Mapping[int, MarginModel]],
    output_column: str,
) -> DataFrame:
    """Compute out-of-fold scores for several runs of one model type in a single scan. ``VARIANT`` is the run index.

    Each row looks up its fold's coefficients, so Spark generates code for only a single model.
    """
    folds = sorted(variants[0])
    models = [model for variant in variants for model in variant.values()]
    features = _distinct_features(models)
    coefs_by_fold = [
        (
            [variant[fold].coefficients(features) for variant in variants]
            if fold in folds
            else []
        )
        for fold in range(folds[-1] + 1)
    ]
    row_coefs = get(
        constant_array(coefs_by_fold, "array<array<array<double>>>"),
        col(FOLD).cast("int"),
    )
    coef_exprs = [
        f"coalesce(get(_coefficients, {i}), 0D)"
        for i in range(len(coefs_by_fold[-1][0]))
    ]
    return (
        folded_df.filter(col(FOLD).isin(folds))
        .select("*", posexplode_outer(row_coefs).alias(VARIANT, "_coefficients"))
        .withColumn(output_column, models[0].score_from(features, coef_exprs))
        .drop("_coefficients")
    )


def top_disagreements(
    df: DataFrame, models: Sequence[Model], key_columns: Sequence[str], n_rows: int
) -> DataFrame:
    """Return the scorable keys with the widest spread of fold scores. Rows sharing a key must be exact duplicates."""
    scored_df, score_columns = _with_fold_scores(df, models)
    sort_order = [desc("spread"), *key_columns]
    return (
        scored_df.groupBy(*key_columns)
        .agg(
            first(least(*score_columns)).alias("min_score"),
            first(greatest(*score_columns)).alias("max_score"),
            first(_mean(score_columns)).alias("target"),
        )
        .filter("target IS NOT NULL")
        .select(
            *key_columns,
            "min_score",
            "max_score",
            expr("max_score - min_score AS spread"),
            "target",
        )
        .orderBy(*sort_order)
        .limit(n_rows)
        .select(row_number().over(Window.orderBy(*sort_order)).alias("place"), "*")
    )
