"""Brute-force reference implementations for checking the library's results on small inputs."""

from __future__ import annotations

import numpy as np


def contiguous_folds(n_rows: int, n_folds: int) -> list[int]:
    return sorted(position % n_folds for position in range(n_rows))


def stratified_folds(labels: list, n_folds: int) -> list[int]:
    folds, n_assigned = [-1] * len(labels), 0
    for label in dict.fromkeys(label for label in labels if label is not None):
        indices = [i for i, row_label in enumerate(labels) if row_label == label]
        for i, fold in zip(
            indices,
            sorted((n_assigned + offset) % n_folds for offset in range(len(indices))),
        ):
            folds[i] = fold
        n_assigned += len(indices)
    return folds


def auc(labels, scores) -> float | None:
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    differences = scores[labels == 1, None] - scores[labels == 0]
    return float((np.sign(differences).mean() + 1) / 2) if differences.size else None


def sigmoid(margin):
    return np.exp(-np.logaddexp(0, -margin))


def log_loss(labels, scores) -> float:
    clipped = np.clip(scores, 2.0**-52, 1 - 2.0**-52)
    return float(-np.log(np.where(labels == 1, clipped, 1 - clipped)).mean())


def rmse(labels, predictions) -> float:
    return float(np.sqrt(np.mean((np.asarray(labels) - predictions) ** 2)))


def with_ones(x) -> np.ndarray:
    return np.column_stack([np.asarray(x, float), np.ones(len(x))])


def linear_objective(coefs, x, labels, loss: str, c: float = 1.0) -> float:
    margins = (2 * np.asarray(labels) - 1) * (with_ones(x) @ coefs)
    losses = (
        np.logaddexp(0, -margins)
        if loss == "logistic"
        else np.maximum(0, 1 - margins) ** 2
    )
    return float(0.5 * np.dot(coefs, coefs) + c * losses.sum())


def fit_linear(x, labels, loss: str, c: float = 1.0) -> np.ndarray:
    """Fit by heavily damped iteratively reweighted least squares (IRLS). Return the weights followed by the bias."""
    design = with_ones(x)
    signs = 2.0 * np.asarray(labels) - 1
    coefs = np.zeros(design.shape[1])
    for _ in range(150):
        margins = design @ coefs
        if loss == "logistic":
            weights = np.maximum(sigmoid(margins) * sigmoid(-margins), 1e-12)
            targets = margins + signs * sigmoid(-signs * margins) / weights
        else:
            weights = 2.0 * (signs * margins < 1)
            targets = signs
        sqrt_weights = np.sqrt(c * weights)
        augmented_design = np.vstack(
            [design * sqrt_weights[:, None], np.eye(len(coefs))]
        )
        coefs += 0.25 * (
            np.linalg.lstsq(
                augmented_design, np.append(targets * sqrt_weights, 0 * coefs)
            )[0]
            - coefs
        )
    return coefs


def greedy_tree(
    x, residuals, weights, hessians, depth: int, penalty: float
) -> np.ndarray:
    """Return each row's Newton step from an exact greedy tree, trying every split and both missing-value directions."""
    best_score = residuals.sum() ** 2 / (weights.sum() + penalty)
    best_left = None
    for values in x.T if depth else ():
        for threshold in [-np.inf, *np.unique(values[~np.isnan(values)])]:
            for left in (~(values > threshold), values <= threshold):
                if min(weights[left].sum(), weights[~left].sum()) >= 1:
                    score = sum(
                        residuals[mask].sum() ** 2 / (weights[mask].sum() + penalty)
                        for mask in (left, ~left)
                    )
                    if score > best_score * (1 + 1e-12):
                        best_score, best_left = score, left
    steps = np.full(len(x), residuals.sum() / (hessians.sum() + penalty))
    for mask in () if best_left is None else (best_left, ~best_left):
        steps[mask] = greedy_tree(
            x[mask], residuals[mask], weights[mask], hessians[mask], depth - 1, penalty
        )
    return steps


def iter_node_masks(nodes: np.ndarray, tree_no: int, x: np.ndarray):
    """Yield each node of the given tree with a boolean mask of the rows that reach it."""
    masks = {1: np.ones(len(x), bool)}
    for node in nodes[nodes["tree_no"] == tree_no]:
        node_no = int(node["node_no"])
        yield node, masks[node_no]
        if node["feature"] >= 0:
            values = x[:, node["feature"]]
            left = np.where(
                np.isnan(values), node["missing_left"], values <= node["threshold"]
            )
            masks[2 * node_no], masks[2 * node_no + 1] = (
                masks[node_no] & left,
                masks[node_no] & ~left,
            )
