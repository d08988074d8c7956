"""Gaussian naive Bayes. The models for all folds are fitted from a single aggregation by fold and class."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, Row
from pyspark.sql.functions import expr

from foldwise.functions.numeric import column, quoted, sum_sql
from foldwise.models.base import Learner, MarginModel, Model, ModelParameters
from foldwise.models.training_set import TrainingSet
from foldwise.operators.folds import FOLD

# This fraction of the largest feature variance is added to every variance to avoid zero variances.
VARIANCE_SMOOTHING = 1e-9
STATISTICS_SCHEMA = "feature_name string, n_rows bigint, class_share double, mean_value double, variance_value double"


def moment_aggregates(features: Sequence[str]) -> list[Column]:
    """Return the per-class aggregate expressions: ``n``, ``means`` and population ``variances``."""
    values = [f"double({quoted(name)})" for name in features]
    return [
        expr("count(*) AS n"),
        expr(f"array({', '.join(f'avg({value})' for value in values)}) AS means"),
        expr(
            f"array({', '.join(f'var_pop({value})' for value in values)}) AS variances"
        ),
    ]


def _pool_moments(
    counts: np.ndarray, means: np.ndarray, variances: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Combine per-group moments into the overall mean and population variance."""
    weights = counts / max(counts.sum(), 1)
    mean = weights @ means
    return mean, weights @ (variances + (means - mean) ** 2)


@dataclass(frozen=True, eq=False)
class NaiveBayesModel(MarginModel):
    """Binary Gaussian naive Bayes model. Arrays are indexed by class (0 or 1); ``variances`` are unsmoothed."""

    features: tuple[str, ...]
    counts: np.ndarray
    means: np.ndarray
    variances: np.ndarray

    @classmethod
    def from_moments(
        cls, features: Sequence[str], groups: Sequence[Row]
    ) -> NaiveBayesModel:
        """Build a model from ``moment_aggregates`` rows, pooling those that have the same ``label``."""
        counts = np.zeros(2)
        means = np.zeros((2, len(features)))
        variances = np.zeros((2, len(features)))
        for label in (0, 1):
            if partials := [
                (group.n, group.means, group.variances)
                for group in groups
                if group.label == label
            ]:
                group_counts, *group_moments = map(np.array, zip(*partials))
                counts[label] = group_counts.sum()
                means[label], variances[label] = _pool_moments(
                    group_counts, *group_moments
                )
        return cls(tuple(features), counts, means, variances)

    def smoothed_variances(self) -> np.ndarray:
        _, overall_variances = _pool_moments(self.counts, self.means, self.variances)
        return self.variances + VARIANCE_SMOOTHING * overall_variances.max(initial=0.0)

    def without(self, feature: str) -> NaiveBayesModel:
        """Return a model equivalent to refitting on the same rows without ``feature``."""
        indices = [i for i, name in enumerate(self.features) if name != feature]
        names = tuple(self.features[i] for i in indices)
        return NaiveBayesModel(
            names, self.counts, self.means[:, indices], self.variances[:, indices]
        )

    def statistics(self) -> list[tuple]:
        """Return the label and the ``STATISTICS_SCHEMA`` fields for each feature and non-empty class."""
        variances = self.smoothed_variances()
        return [
            (
                label,
                name,
                int(count),
                count / self.counts.sum(),
                self.means[label, i],
                variances[label, i],
            )
            for label, count in enumerate(self.counts)
            for i, name in enumerate(self.features)
            if count
        ]

    def coefficients(self, features: Sequence[str]) -> list[float]:
        """Return the intercept, followed by each feature's two class means and two squared-distance factors."""
        variances, (mean, total_var) = self.smoothed_variances(), _pool_moments(
            self.counts, self.means, self.variances
        )
        # Constant features are uninformative, but rounding error can give them a tiny non-zero variance.
        non_constant = total_var > (1e-12 * mean) ** 2
        with np.errstate(divide="ignore"):
            biases = np.log(self.counts) - 0.5 * np.log(variances[:, non_constant]).sum(
                axis=1
            )
            factors = np.where(non_constant, 0.5 / variances, 0.0)
        by_name = dict(
            zip(self.features, np.concatenate([self.means, factors]).T.tolist())
        )
        return [
            float(biases[1] - biases[0]),
            *(value for name in features for value in by_name.get(name, [0.0] * 4)),
        ]

    @staticmethod
    def margin_sql(values: Sequence[str], coefficients: Sequence[str]) -> str:
        terms = [coefficients[0]]
        for i, x in enumerate(values):
            mean0, mean1, factor0, factor1 = coefficients[1 + 4 * i : 5 + 4 * i]
            terms.append(
                f"({factor0} * pow({x} - {mean0}, 2D) - {factor1} * pow({x} - {mean1}, 2D))"
            )
        return sum_sql(terms)

    def parameters(self, files: str) -> ModelParameters:
        """Flatten the model into weights: the two class counts, then the means, then the variances, in class order."""
        weights = np.concatenate(
            [self.counts, self.means.ravel(), self.variances.ravel()]
        )
        return ModelParameters(self.features, weights=weights.tolist())


@dataclass(frozen=True)
class GaussianNaiveBayes(Learner):
    is_classifier = True

    def fit_each(
        self, data: TrainingSet, folds: Sequence[int]
    ) -> Iterator[tuple[int, Model]]:
        by_class = data.rows.groupBy(FOLD, column(data.target).alias("label"))
        groups = sorted(by_class.agg(*moment_aggregates(data.features)).collect())
        for fold in folds:
            yield fold, NaiveBayesModel.from_moments(
                data.features, [group for group in groups if group[FOLD] != fold]
            )

    def restore(self, saved: ModelParameters) -> NaiveBayesModel:
        weights = np.array(saved.weights)
        means, variances = weights[2:].reshape(2, 2, len(saved.feature_names))
        return NaiveBayesModel(saved.feature_names, weights[:2], means, variances)
