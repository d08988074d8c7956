"""Mean imputation and target encoding, fitted per fold and saved with the fold's model.

All statistics come from the model's training folds only. A training row's encoding also excludes its own fold to
prevent target leakage, as the encoded value would otherwise include the row's label (Micci-Barreca, 2001).
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    count,
    expr,
    lit,
    struct,
    when,
    zeroifnull,
)

from foldwise.functions.numeric import column, double_sql, feature_sql, quoted
from foldwise.models.base import Learner, Model, ModelParameters
from foldwise.models.training_set import TrainingSet
from foldwise.operators.features import require_columns
from foldwise.operators.folds import FOLD
from foldwise.operators.joins import join_lookup
from foldwise.runtime import cached, stored

_RATE_SCHEMA = "_category string, rate double"


def rate_name(category: str) -> str:
    return f"{category}_rate"


def _impute_features(fill_values: Mapping[str, float]) -> list[Column]:
    return [
        expr(f"coalesce({feature_sql(name)}, {double_sql(value)}) {quoted(name)}")
        for name, value in fill_values.items()
    ]


def _look_up(df: DataFrame, category: str, lookup_df: DataFrame) -> DataFrame:
    """Join a lookup table on ``_category``. The join key is cast to string so that CSV and table inputs match."""
    keyed_df = df.withColumn("_category", column(category).cast("string"))
    return join_lookup(
        keyed_df, lookup_df, ["_category"], struct("*").cast("string")
    ).drop("_category")


@dataclass(frozen=True, eq=False)
class PreprocessedModel(Model):
    """A model that imputes features from ``fills`` and target-encodes categories, falling back to ``prior``."""

    model: Model
    fills: Mapping[str, float]
    rates: Mapping[str, DataFrame]
    prior: float
    routes_missing = True

    @property
    def features(self) -> tuple[str, ...]:
        return tuple(self.fills)

    @property
    def categories(self) -> tuple[str, ...]:
        return tuple(self.rates)

    def with_score(self, df: DataFrame, name: str = "score") -> DataFrame:
        return self.with_scores(df, {name: self})

    @classmethod
    def with_scores(
        cls,
        df: DataFrame,
        models: Mapping[str, PreprocessedModel],
        keep_rates: bool = False,
    ) -> DataFrame:
        """Score all models with one join per categorical column. ``keep_rates`` adds its mean rate as ``rate_name``."""
        all_models = list(models.values())
        categories = list(
            dict.fromkeys(name for model in all_models for name in model.categories)
        )
        require_columns(df, categories)
        rates: dict[str, dict[int, Column]] = {}
        for category_idx, category in enumerate(categories):
            category_models = {
                i: model
                for i, model in enumerate(all_models)
                if category in model.rates
            }
            rate_dfs = (
                model.rates[category].withColumn("model", lit(i))
                for i, model in category_models.items()
            )
            rates_by_model = array(
                *(
                    F.max(when(col("model") == i, col("rate")))
                    for i in range(len(models))
                )
            )
            lookup_df = (
                reduce(DataFrame.union, rate_dfs)
                .groupBy("_category")
                .agg(rates_by_model.alias(f"_rates{category_idx}"))
            )
            df, rates_col = _look_up(df, category, lookup_df), col(
                f"_rates{category_idx}"
            )
            rates[category] = {
                i: coalesce(rates_col[i], lit(model.prior))
                for i, model in category_models.items()
            }
        for i, (name, model) in enumerate(models.items()):
            encoded_cols = (
                rates[category][i].alias(rate_name(category))
                for category in model.categories
            )
            preprocessed_df = df.select(
                struct("*").alias("_row"), *_impute_features(model.fills), *encoded_cols
            )
            scored_df = model.model.with_score(preprocessed_df, "_own").select(
                "_row.*", "_own"
            )
            df = scored_df.withColumn(name, col("_own")).drop("_own")
        if keep_rates:
            df = df.withColumns(
                {
                    rate_name(name): sum(rate_cols.values()) / len(rate_cols)
                    for name, rate_cols in rates.items()
                }
            )
        return df.drop(
            *(f"_rates{category_idx}" for category_idx in range(len(categories)))
        )

    def parameters(self, files: str) -> ModelParameters:
        for i, rates_df in enumerate(self.rates.values()):
            rates_df.write.parquet(f"{files}/rates{i}")
        inner_params = self.model.parameters(f"{files}/model")
        manifest = {
            "fills": self.fills,
            "categories": self.categories,
            "prior": self.prior,
        }
        manifest |= {
            "has_files": bool(inner_params.files),
            "model": inner_params.manifest,
        }
        return replace(inner_params, files=files, manifest=manifest)


def restore(learner: Learner, params: ModelParameters) -> Model:
    """Load a saved model along with its preprocessing state, if any."""
    if "fills" not in (manifest := params.manifest or {}):
        return learner.restore(params)
    reader = SparkSession.active().read.schema(_RATE_SCHEMA)
    rates = {
        name: reader.parquet(f"{params.files}/rates{i}")
        for i, name in enumerate(manifest["categories"])
    }
    inner_params = replace(
        params,
        files=f"{params.files}/model" if manifest["has_files"] else None,
        manifest=manifest["model"],
    )
    return PreprocessedModel(
        learner.restore(inner_params), manifest["fills"], rates, manifest["prior"]
    )


@dataclass(frozen=True)
class PreprocessingLearner(Learner):
    """Wraps a learner with mean imputation (0 for a feature with no values) and target encoding.

    A category with n rows and label sum s is encoded as ``(s + smoothing * prior) / (n + smoothing)``, where the
    prior is the mean training label. Null categories never match in the lookup.
    """

    learner: Learner
    smoothing: float = 20.0
    routes_missing = True

    def __post_init__(self) -> None:
        if self.smoothing <= 0:
            raise ValueError("smoothing must be positive")

    @property
    def is_classifier(self) -> bool:
        return self.learner.is_classifier

    def settings(self) -> dict:
        return self.learner.settings() | {
            "smoothing": self.smoothing,
            "n_steps": self.learner.n_steps,
        }

    def fit_each(
        self, data: TrainingSet, folds: Sequence[int]
    ) -> Iterator[tuple[int, Model]]:
        features = (*data.features, *map(rate_name, data.categories))
        if conflicting_cols := set(features[len(data.features) :]) & set(
            data.rows.columns
        ):
            raise ValueError(
                f"the table already has a column {min(conflicting_cols)!r}"
            )
        fill_values_by_fold = _compute_fill_values(data, folds)
        category_stats = {}
        df = data.rows
        for i, category in enumerate(data.categories):
            category_stats[category] = stored(_aggregate_category_stats(data, category))
            df = _look_up(
                df,
                category,
                category_stats[category].withColumnRenamed("tally", f"_tally{i}"),
            )
        with cached(df):
            for fold in folds:
                fill_values, prior = fill_values_by_fold[fold], data.label_mean(fold)
                encoded_cols = (
                    self._rate(col(f"_tally{i}"), prior, lit(fold), col(FOLD)).alias(
                        rate_name(category)
                    )
                    for i, category in enumerate(data.categories)
                )
                preprocessed_df = df.select(
                    *map(column, (data.id_column, FOLD, data.target)),
                    *_impute_features(fill_values),
                    *encoded_cols,
                )
                model = self.learner.fit(
                    replace(
                        data, rows=preprocessed_df, features=features, categories=()
                    ),
                    [fold],
                )[fold]
                rate = self._rate(col("tally"), prior, lit(fold)).alias("rate")
                rates = {
                    category: stats_df.select("_category", rate)
                    for category, stats_df in category_stats.items()
                }
                yield fold, PreprocessedModel(model, fill_values, rates, prior)

    def _rate(
        self, fold_stats: Column, prior: float, *excluded_folds: Column
    ) -> Column:
        train_stats = F.filter(fold_stats, lambda _, fold: ~fold.isin(*excluded_folds))
        n, s = (
            zeroifnull(aggregate(train_stats[name], lit(0.0), lambda acc, x: acc + x))
            for name in "ns"
        )
        return (s + self.smoothing * prior) / (n + self.smoothing)

    def restore(self, params: ModelParameters) -> Model:
        return restore(self.learner, params)


def _compute_fill_values(
    data: TrainingSet, folds: Sequence[int]
) -> dict[int, dict[str, float]]:
    """Compute the mean of each feature's finite training values for every fold model in a single scan."""
    totals_sql = ", ".join(
        f"struct(sum({value}) s, count({value}) n)"
        for value in map(feature_sql, data.features)
    )
    stats_by_fold = sorted(
        data.rows.groupBy(FOLD).agg(expr(f"array({totals_sql})")).collect()
    )

    def compute_mean(fold: int, feature_idx: int) -> float:
        train_stats = [
            fold_stats[feature_idx]
            for other_fold, fold_stats in stats_by_fold
            if other_fold != fold
        ]
        return sum(stats.s or 0.0 for stats in train_stats) / max(
            1, sum(stats.n for stats in train_stats)
        )

    return {
        fold: {name: compute_mean(fold, i) for i, name in enumerate(data.features)}
        for fold in folds
    }


def _aggregate_category_stats(data: TrainingSet, category: str) -> DataFrame:
    """Return the row count ``n`` and label sum ``s`` for each ``_category``, as an array indexed by fold."""
    labels = (
        when(col(FOLD) == fold, column(data.target).cast("double"))
        for fold in range(data.n_folds)
    )
    fold_stats = array(
        *(
            struct(count(label).alias("n"), zeroifnull(F.sum(label)).alias("s"))
            for label in labels
        )
    )
    non_null_df = data.rows.filter(column(category).isNotNull())
    return non_null_df.groupBy(column(category).cast("string").alias("_category")).agg(
        fold_stats.alias("tally")
    )
