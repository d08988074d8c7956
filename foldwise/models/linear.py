"""L2-penalised linear classifiers: logistic regression and the squared-hinge support vector machine.

Both minimise ``0.5 * (|w|^2 + b^2) + C * sum(loss)`` on unscaled features, with the bias penalised like a
weight (Fan et al., 2008). MLlib's estimators do not penalise the bias and lack the squared hinge, so they solve a
different problem. Newton's method needs about ten passes over the data, shared across all folds and values of C.
"""

from __future__ import annotations

import math
import warnings
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np

from foldwise.functions.numeric import array_softplus, sum_sql
from foldwise.models.base import Learner, MarginModel, Model, ModelParameters
from foldwise.models.one_vs_rest import OneVsRestModel
from foldwise.models.passes import (
    Batch,
    PassRunner,
    repartition_training_rows,
    pack_batches,
)
from foldwise.models.training_set import TrainingSet

# Each pass aggregates one Hessian per model, and its size is quadratic in the number of features.
MAX_FEATURES = 4096
_SUFFICIENT_DECREASE = 1e-4
_RARE_LOG_ODDS = 2
# Rows are processed in chunks of about this many margins or pairwise feature products, to fit in the CPU cache.
_MARGINS_AT_ONCE = 2**14
_PRODUCTS_AT_ONCE = 2**17
_LEAST_ROWS = 2**8


@dataclass(frozen=True)
class LinearModel(MarginModel):
    features: tuple[str, ...]
    weights: tuple[float, ...]
    bias: float
    objective: float | None = None

    def coefficients(self, features: Sequence[str]) -> list[float]:
        # Scaling by a power of two is exact, and keeps huge terms of opposite sign from summing to NaN.
        scale = 2.0 ** math.frexp(1 + abs(self.bias) + sum(map(abs, self.weights)))[1]
        by_name = dict(zip(self.features, self.weights))
        weights = (
            self.weights
            if features == self.features
            else [by_name.get(name, 0.0) for name in features]
        )
        return [scale, *(value / scale for value in (self.bias, *weights))]

    @staticmethod
    def margin_sql(values: Sequence[str], coefficients: Sequence[str]) -> str:
        scale, bias, *weights = coefficients
        return f"{scale} * {sum_sql([bias, *(f'{weight} * {x}' for weight, x in zip(weights, values))])}"

    def parameters(self, files: str) -> ModelParameters:
        return ModelParameters(self.features, self.bias, self.weights)


def _logistic(margin: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    loss = array_softplus(-margin)
    error_prob = -np.expm1(-loss)
    return loss, -error_prob, error_prob * (1.0 - error_prob)


def _squared_hinge(margin: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    slack = np.maximum(1.0 - margin, 0.0)
    return slack**2, -2.0 * slack, 2.0 * (slack > 0)


# Each function maps the margin, signed by the true class, to the loss and its first two derivatives.
LOSSES = {"logistic": _logistic, "squared_hinge": _squared_hinge}


def _accumulate_loss_terms(
    sums: np.ndarray, loss: str, coefs: np.ndarray, pos_labels: np.ndarray, rows: Batch
) -> None:
    """Add a batch's Hessian, gradient and loss to ``sums``, vectorised over the models in ``coefs``.

    With many models, pairwise feature products are computed once and a single matrix product gives all Hessians.
    """
    n_models, size = coefs.shape
    chunk_size = max(_MARGINS_AT_ONCE // n_models, _LEAST_ROWS)
    n_products = size * (size + 1) // 2
    reuse_products = (
        2 * n_models > size and n_products * _LEAST_ROWS <= _PRODUCTS_AT_ONCE
    )
    if reuse_products:
        chunk_size = min(chunk_size, _PRODUCTS_AT_ONCE // n_products)
        hessian_upper = np.zeros((n_models, n_products))
    for chunk in rows.pieces(chunk_size):
        x = np.vstack([chunk.x, np.ones(len(chunk.label))])
        sign = 2.0 * (chunk.label == pos_labels[:, None]) - 1.0
        losses, slope, curvature = LOSSES[loss](coefs @ x * sign)
        sums[:, size] += (slope * sign) @ x.T
        sums[:, -1, 0] += losses.sum(axis=1)
        if reuse_products:
            hessian_upper += (
                curvature
                @ np.concatenate([feature * x[i:] for i, feature in enumerate(x)]).T
            )
        else:
            for model_sums, weights in zip(sums, curvature):
                model_sums[:size] += (x * weights) @ x.T
    if reuse_products:
        row_idx, col_idx = np.triu_indices(size)
        sums[:, row_idx, col_idx] += hessian_upper
        sums[:, col_idx, row_idx] = sums[:, row_idx, col_idx]


class _NewtonSearch:
    """Newton solver state for one binary problem (``positive`` label vs. the rest), updated once per pass."""

    def __init__(self, fold: int, c: float, size: int, positive: int = 1):
        self.fold = fold
        self.c = c
        self.positive = positive
        self.point = self.step = np.zeros(size)
        self.objective, self.expected_drop = math.inf, 0.0
        self.done = False

    @property
    def trial(self) -> np.ndarray:
        return self.point + self.step

    def model(self, features: tuple[str, ...]) -> LinearModel:
        *weights, bias = (self.trial if self.done else self.point).tolist()
        return LinearModel(features, tuple(weights), bias, float(self.objective))

    def start_at_base_rate(self, sums: np.ndarray) -> bool:
        """Initialise the bias to the prior log-odds if the classes are imbalanced, and return whether it was set.

        ``sums`` must hold the log loss terms at zero. From there, Newton's method needs one pass per unit of log-odds.
        """
        n_rows = 4 * sums[len(self.point) - 1, -1]
        bias_gradient = sums[len(self.point), -1]
        log_odds = math.log(
            (n_rows / 2 - bias_gradient + 1) / (n_rows / 2 + bias_gradient + 1)
        )
        if is_imbalanced := abs(log_odds) > _RARE_LOG_ODDS:
            self.point = np.append(self.point[:-1], log_odds)
        return is_imbalanced

    def advance(self, sums: np.ndarray, tolerance: float) -> None:
        """Take a Newton step or backtrack. ``sums`` stacks the Hessian, gradient and loss at the trial point."""
        trial, size = self.trial, len(self.point)
        objective = 0.5 * trial @ trial + self.c * sums[-1, 0]
        if objective <= self.objective - _SUFFICIENT_DECREASE * self.expected_drop:
            gradient = trial + self.c * sums[size]
            hessian = np.eye(size) + self.c * sums[:size]
            if not np.isfinite(hessian).all():
                raise ValueError("feature values are too large to fit a linear model")
            # Apply diagonal preconditioning, since unscaled features make the system ill-conditioned.
            scale = np.diag(hessian) ** -0.5
            self.step = (
                -scale
                * np.linalg.lstsq(hessian * np.outer(scale, scale), gradient * scale)[0]
            )
            self.point, self.objective, self.expected_drop = (
                trial,
                objective,
                -gradient @ self.step,
            )
        else:
            self.step, self.expected_drop = self.step / 2, self.expected_drop / 2
        self.done = self.expected_drop <= tolerance * self.objective


@dataclass(frozen=True)
class LinearClassifier(Learner):
    loss: str = "logistic"
    c: float = 1.0
    max_passes: int = 1000
    tolerance: float = 1e-13
    is_classifier = True

    def fit_each(
        self, data: TrainingSet, folds: Sequence[int]
    ) -> Iterator[tuple[int, Model]]:
        for fold, (model,) in self._solve(
            data, {fold: [(self.c, 1)] for fold in folds}
        ):
            yield fold, model

    def fit_grid(
        self, data: TrainingSet, folds: Sequence[int], c_values: Sequence[float]
    ) -> dict[float, dict[int, LinearModel]]:
        """Fit one model per fold for each value of C."""
        models = dict(
            self._solve(data, {fold: [(c, 1) for c in c_values] for fold in folds})
        )
        return {
            c: {fold: models[fold][i] for fold in folds} for i, c in enumerate(c_values)
        }

    def fit_one_vs_rest(
        self, data: TrainingSet, classes: Mapping[int, Mapping[int, str]]
    ) -> Iterator[tuple[int, OneVsRestModel]]:
        """Fit a multiclass model per fold. ``classes`` maps each fold to its class indices and their names."""
        for fold, models in self._solve(
            data,
            {fold: [(self.c, label) for label in classes[fold]] for fold in classes},
        ):
            weights = np.array([(*model.weights, model.bias) for model in models])
            yield fold, OneVsRestModel(
                data.features, tuple(classes[fold].values()), weights
            )

    def _solve(
        self, data: TrainingSet, problems: Mapping[int, Sequence[tuple[float, int]]]
    ) -> Iterator[tuple[int, list[LinearModel]]]:
        """Fit a model per (C, positive label) pair, yielding each fold as soon as all its models converge."""
        if len(data.features) > MAX_FEATURES:
            raise ValueError(
                f"{len(data.features)} features exceed {MAX_FEATURES}; use an MLlib estimator"
            )
        size = len(data.features) + 1
        solvers = {
            fold: [_NewtonSearch(fold, c, size, label) for c, label in grid]
            for fold, grid in problems.items()
        }
        with PassRunner(
            *pack_batches(*repartition_training_rows(data, list(problems)))
        ) as passes:
            for pass_no in range(self.max_passes):
                active = [
                    solver
                    for group in solvers.values()
                    for solver in group
                    if not solver.done
                ]
                for solver, sums in zip(active, self._sum_losses(passes, active, size)):
                    if (
                        pass_no
                        or self.loss != "logistic"
                        or not solver.start_at_base_rate(sums)
                    ):
                        solver.advance(sums, self.tolerance)
                for fold in [
                    fold
                    for fold, group in solvers.items()
                    if all(solver.done for solver in group)
                ]:
                    yield fold, [
                        solver.model(data.features) for solver in solvers.pop(fold)
                    ]
                if not solvers:
                    return
        warnings.warn(
            f"the linear fit did not converge in {self.max_passes} passes", stacklevel=2
        )
        for fold, group in solvers.items():
            yield fold, [solver.model(data.features) for solver in group]

    def _sum_losses(
        self, passes: PassRunner, solvers: list[_NewtonSearch], size: int
    ) -> np.ndarray:
        folds, pos_labels = np.array(
            [(solver.fold, solver.positive) for solver in solvers]
        ).T
        coefs = np.array([solver.trial for solver in solvers])
        shape = (len(solvers), size + 2, size)
        bounds = [0, *(np.flatnonzero(np.diff(folds)) + 1), len(folds)]

        def accumulate(batch: Batch, totals: np.ndarray) -> None:
            for span in map(slice, bounds, bounds[1:]):
                if len((rows := batch.training(folds[span.start])).label):
                    _accumulate_loss_terms(
                        totals.reshape(shape)[span],
                        self.loss,
                        coefs[span],
                        pos_labels[span],
                        rows,
                    )

        return passes.aggregate(accumulate, (shape[0] * shape[1], size)).reshape(shape)

    def restore(self, saved: ModelParameters) -> Model:
        if saved.classes:
            weights = np.reshape(
                saved.weights, (len(saved.classes), len(saved.feature_names) + 1)
            )
            return OneVsRestModel(saved.feature_names, tuple(saved.classes), weights)
        if len(saved.weights) != len(saved.feature_names):
            raise ValueError(
                f"{len(saved.weights)} weights were saved for {len(saved.feature_names)} features"
            )
        return LinearModel(saved.feature_names, tuple(saved.weights), saved.bias)
