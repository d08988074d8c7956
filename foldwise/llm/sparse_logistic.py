"""Logistic regression on sparse binary features, with elastic net regularization and a score difference penalty."""

from __future__ import annotations

import logging
from dataclasses import dataclass

import numpy as np

logger = logging.getLogger(__name__)

_NEW_FEATURES_PER_ROUND = 64
_SWEEPS_PER_ROUND = 10
_MAX_ROUNDS = 400
_TOLERANCE = 2e-3


@dataclass(frozen=True)
class SparseMatrix:
    """A matrix in compressed sparse column (CSC) format."""

    n_rows: int
    rows: np.ndarray
    values: np.ndarray
    column_starts: np.ndarray

    @classmethod
    def of(
        cls,
        shape: tuple[int, int],
        rows: np.ndarray,
        columns: np.ndarray,
        values: np.ndarray,
    ) -> SparseMatrix:
        order = np.argsort(columns, kind="stable")
        return cls(
            shape[0],
            rows[order],
            values[order],
            np.searchsorted(columns[order], np.arange(shape[1] + 1)),
        )

    def beside(self, other: SparseMatrix) -> SparseMatrix:
        """Return the horizontal concatenation of this matrix and ``other``."""
        rows = np.concatenate([self.rows, other.rows])
        values = np.concatenate([self.values, other.values])
        starts = np.append(self.column_starts, len(self.rows) + other.column_starts[1:])
        return SparseMatrix(self.n_rows, rows, values, starts)

    def column(self, index: int) -> tuple[np.ndarray, np.ndarray]:
        entries = slice(self.column_starts[index], self.column_starts[index + 1])
        return self.rows[entries], self.values[entries]

    def times(self, vector: np.ndarray) -> np.ndarray:
        product = np.zeros(self.n_rows)
        for index in np.flatnonzero(vector):
            rows, values = self.column(index)
            product[rows] += vector[index] * values
        return product

    def transposed_times(self, vector: np.ndarray) -> np.ndarray:
        products = vector[self.rows]
        sums = np.zeros(len(self.column_starts) - 1)
        products *= self.values
        nonempty_columns = np.flatnonzero(np.diff(self.column_starts))
        sums[nonempty_columns] = np.add.reduceat(
            products, self.column_starts[nonempty_columns]
        )
        return sums


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def fit(
    examples: SparseMatrix,
    labels: np.ndarray,
    differences: SparseMatrix,
    l1: float,
    l2: float,
    start: tuple[np.ndarray, float] | None = None,
) -> tuple[np.ndarray, float]:
    """Return the weights w and bias that minimize total log loss + l1 |w| + l2 |w|^2 / 2 + |differences @ w|^2 / 2.

    Uses coordinate descent on a working set, adding the features with the largest absolute gradients each round.
    The L2 penalty also applies to the bias, which keeps it finite when there is only one class. ``start`` is an
    optional warm start from a previous fit on the leading columns.
    """
    weights = np.zeros(len(examples.column_starts) - 1)
    bias = float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 1.0)))
    if start:
        weights[: len(start[0])], bias = start
    logits, score_diffs = bias + examples.times(weights), differences.times(weights)

    def update_weight(feature: int) -> float:
        (rows, _), (pairs, feature_diffs) = examples.column(
            feature
        ), differences.column(feature)
        probs = sigmoid(logits[rows])
        gradient = (
            (probs - labels[rows]).sum()
            + feature_diffs @ score_diffs[pairs]
            + l2 * weights[feature]
        )
        curvature = probs @ (1.0 - probs) + feature_diffs @ feature_diffs + l2
        newton_weight = weights[feature] - gradient / curvature
        target_weight = np.sign(newton_weight) * max(
            abs(newton_weight) - l1 / curvature, 0.0
        )
        # Clip the step: far from the decision boundary the loss is nearly flat, so a full Newton step would overshoot.
        step = min(max(target_weight - weights[feature], -1.0), 1.0)
        weights[feature] += step
        logits[rows] += step
        score_diffs[pairs] += step * feature_diffs
        return abs(step)

    if not len(labels):
        return weights, bias
    for _ in range(_MAX_ROUNDS):
        gradients = examples.transposed_times(
            sigmoid(logits) - labels
        ) + differences.transposed_times(score_diffs)
        priority = np.abs(gradients) * (weights == 0)
        candidates = np.argsort(-priority, kind="stable")[
            : max(_NEW_FEATURES_PER_ROUND, np.count_nonzero(weights))
        ]
        working_set = np.union1d(
            np.flatnonzero(weights), candidates[priority[candidates] > l1]
        ).tolist()
        largest_step = 0.0
        for _ in range(_SWEEPS_PER_ROUND):
            largest_step = max([largest_step, *map(update_weight, working_set)])
            probs = sigmoid(logits)
            step = np.clip(
                ((labels - probs).sum() - l2 * bias) / (probs @ (1.0 - probs) + l2),
                -1.0,
                1.0,
            )
            bias += float(step)
            logits += step
        if largest_step < _TOLERANCE:
            break
    else:
        logger.warning(
            "the fit stopped after %d rounds, with weights still moving by %.3g",
            _MAX_ROUNDS,
            largest_step,
        )
    return weights, bias
