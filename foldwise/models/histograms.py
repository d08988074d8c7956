"""Feature binning and histogram-based split finding.

Features are discretised into quantile bins once. A node's best split then depends only on sums per (feature, bin),
which are additive across partitions, so rows never have to be sorted or shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import NamedTuple

import numpy as np

from foldwise.models.passes import PassRunner
from foldwise.models.quantiles import compute_value_ranges
from foldwise.models.trees import LEAF

MISSING_BIN = 0
MAX_BINS = 255
# Bins are built by merging value ranges that are this many times finer.
_RANGES_PER_BIN = 2
# Relative tolerance for tied scores, so that floating-point summation order cannot change a tree.
TIE_TOLERANCE = 1e-12
_CELLS_PER_CHUNK = 2**13
_VALUES_PER_CHUNK = 2**14
_TINY = np.finfo(float).tiny
# Weights below this after histogram subtraction are treated as rounding error.
_MIN_WEIGHT = 1e-9

# ``gains`` is true if both children meet the minimum weight and the split improves on the node. ``totals`` holds the
# node's per-channel sums, and ``left`` those of its left child. The exact searches also set the maximised ``score``.
SPLIT_DTYPE = np.dtype(
    [
        ("gains", "?"),
        ("missing_left", "?"),
        ("choice", "i4"),
        ("threshold", "f8"),
        ("score", "f8"),
        ("left", "f8", 2),
        ("totals", "f8", 2),
    ],
    align=True,
)


def compute_bin_edges(
    runner: PassRunner, folds: Sequence[int], n_features: int, n_bins: int
) -> dict[int, np.ndarray]:
    """Compute each feature's upper bin edges per fold model, using all of that model's training rows."""
    if not 3 <= n_bins <= MAX_BINS:
        raise ValueError(f"the number of bins must lie between 3 and {MAX_BINS}")
    edges = {fold: np.full((n_features, n_bins), np.inf) for fold in folds}
    for fold, feature_ranges in compute_value_ranges(
        runner, folds, n_features, _RANGES_PER_BIN * n_bins
    ).items():
        for upper_edges, ranges in zip(edges[fold], feature_ranges):
            inner_edges = ranges.bin_ends(n_bins - 1)[:-1]
            upper_edges[MISSING_BIN], upper_edges[1 : 1 + len(inner_edges)] = (
                -np.inf,
                inner_edges,
            )
    return edges


def to_bins(
    x: np.ndarray, edges: Iterable[np.ndarray], dtype: np.dtype = np.dtype(np.uint8)
) -> np.ndarray:
    bins = np.stack(
        [np.searchsorted(upper_edges, values) for upper_edges, values in zip(edges, x)]
    )
    return np.where(np.isnan(x), MISSING_BIN, bins).astype(dtype)


def unbin_thresholds(nodes: np.ndarray, edges: np.ndarray) -> None:
    """Convert split thresholds from bin indices to the bins' upper edges, in place."""
    is_split = nodes["feature"] != LEAF
    nodes["threshold"][is_split] = edges[
        nodes["feature"][is_split], nodes["threshold"][is_split].astype(int)
    ]


def accumulate_histograms(
    totals: np.ndarray,
    slot: np.ndarray,
    bins: np.ndarray,
    channels: Sequence[np.ndarray | None],
) -> None:
    """Accumulate rows into ``totals[item, channel, bin]``, where items are ordered by feature, then by node.

    A channel of None counts rows. With enough rows, features are paired into joint histograms whose marginals
    are the per-feature histograms, which halves the additions per row.
    """
    if not len(slot):
        return
    min_slot = int(slot.min())
    n_bins = totals.shape[2]
    by_feature = totals.reshape(len(bins), -1, *totals.shape[1:])[
        :, min_slot : int(slot.max()) + 1
    ]
    # Pack both channels into a complex number so that one indexed add updates both sums.
    sums = np.zeros((*by_feature.shape[:2], n_bins), complex)
    packed = np.empty(len(slot), complex)
    packed.real, packed.imag = (
        1.0 if values is None else values for values in channels
    )
    n_cells = sums[0].size
    offsets = (slot - min_slot).astype(
        np.min_scalar_type(n_cells * n_bins - 1)
    ) * n_bins
    n_paired = len(bins) // 2 * 2 if len(slot) >= n_cells * n_bins else 0
    for start in range(0, n_paired, 2):
        joint = np.zeros((*sums.shape[1:], n_bins), complex)
        ones = np.ones(n_bins)
        np.add.at(
            joint.reshape(-1),
            ((offsets + bins[start]) * n_bins + bins[start + 1]).astype(np.intp),
            packed,
        )
        sums[start], sums[start + 1] = joint.sum(axis=2), (
            ones @ joint.view(float)
        ).view(complex)
    stride = max(1, min(_VALUES_PER_CHUNK // len(slot), len(bins) - n_paired))
    if stride > 1:
        packed = np.tile(packed, stride)
        offsets = offsets + n_cells * np.arange(stride)[:, None]
    for start in range(n_paired, len(bins), stride):
        chunk = bins[start : start + stride]
        flat_idx = (
            (chunk + np.atleast_2d(offsets)[: len(chunk)])
            .ravel()
            .astype(np.intp, copy=False)
        )
        np.add.at(sums[start:].reshape(-1), flat_idx, packed[: len(flat_idx)])
    by_feature[:, :, 0] += sums.real
    by_feature[:, :, 1] += sums.imag


class SiblingSubtraction(NamedTuple):
    """Histogram subtraction: aggregate only the ``lighter`` child and subtract it from the parent to get its sibling.

    ``parents`` holds indices into the previous level, and ``order`` selects the requested nodes from the lighter
    children followed by the heavier ones.
    """

    lighter: np.ndarray
    parents: np.ndarray
    order: np.ndarray

    @classmethod
    def of(
        cls,
        parents: np.ndarray,
        weights: np.ndarray,
        requested: np.ndarray,
        first_child: int,
    ) -> SiblingSubtraction:
        """Plan the subtraction for the ``requested`` children. Siblings are stored in pairs from ``first_child`` on."""
        pairs, pair_idx = np.unique(requested // 2, return_inverse=True)
        lighter = 2 * pairs + (weights[2 * pairs + 1] < weights[2 * pairs])
        return cls(
            first_child + lighter,
            parents[pairs],
            pair_idx + len(pairs) * (requested != lighter[pair_idx]),
        )

    def complete(
        self, parent_histograms: np.ndarray, lighter_histograms: np.ndarray
    ) -> np.ndarray:
        """Return the histograms of the requested nodes, in the layout used by ``accumulate_histograms``."""
        shape = (
            len(lighter_histograms) // len(self.lighter),
            -1,
            *lighter_histograms.shape[1:],
        )
        lighter = lighter_histograms.reshape(shape)
        heavier = parent_histograms.reshape(shape).take(self.parents, axis=1) - lighter
        # Zero out rounding error, but keep completely misclassified rows, which have no weight but a residual of one.
        heavier *= (heavier[:, :, 1:] > _MIN_WEIGHT) | (np.abs(heavier[:, :, :1]) > 0.5)
        return (
            np.concatenate([lighter, heavier], axis=1)
            .take(self.order, axis=1)
            .reshape(shape[1:])
        )


def find_best_splits(
    histograms: np.ndarray, penalty: float, min_weight: float
) -> np.ndarray:
    """For each histogram, find the split that maximises the sum of ``G^2 / (W + penalty)`` over both sides.

    G and W are the two channels; with gradients and Hessians this is the second-order gain. Missing values are tried
    on both sides, and ties go to the lower bin. Each result row holds the score, the last bin on the left, whether
    missing values go left, and G and W for the left side and for the whole node.
    """
    stride = max(1, _CELLS_PER_CHUNK // histograms.shape[2])
    starts = range(0, len(histograms), stride)
    return np.concatenate(
        [
            _search_histograms(histograms[i : i + stride], penalty, min_weight)
            for i in starts
        ]
    )


def _search_histograms(
    histograms: np.ndarray, penalty: float, min_weight: float
) -> np.ndarray:
    n_items, _, n_bins = histograms.shape
    missing = histograms[:, :, MISSING_BIN].T
    left = np.empty((2, n_items, 1 + missing[1].any(), n_bins))
    np.cumsum(histograms.swapaxes(0, 1), axis=2, out=left[:, :, 0])
    left[:, :, 1:] = left[:, :, :1] - missing[:, :, None, None]
    totals = left[:, :, 0, -1]
    right = totals[:, :, None, None] - left
    with np.errstate(divide="ignore", invalid="ignore"):
        scores = left[0] ** 2 / (left[1] + penalty) + right[0] ** 2 / (
            right[1] + penalty
        )
    is_valid = np.minimum(left[1], right[1]) >= max(min_weight, _TINY)
    scores = np.where(is_valid, scores, -1.0).reshape(n_items, -1)
    item_idx = np.arange(n_items)
    best_score = scores.max(axis=1)
    missing_side, last_bin = np.divmod(
        (scores >= best_score[:, None] * (1 - TIE_TOLERANCE)).argmax(axis=1), n_bins
    )
    best_left = left[:, item_idx, missing_side, last_bin]
    # If no missing values were seen in training, send them to the heavier child at prediction time.
    missing_left = np.where(
        missing[1] > 0,
        missing_side == 0,
        2 * best_left[1] >= totals[1] * (1 - TIE_TOLERANCE),
    )
    return np.array([best_score, last_bin, missing_left, *best_left, *totals]).T


def best_splits(candidates: np.ndarray, n_nodes: int, penalty: float) -> np.ndarray:
    """Reduce ``find_best_splits`` results to one ``SPLIT_DTYPE`` record per node. Ties go to the earlier feature."""
    candidates = candidates.reshape(-1, n_nodes, candidates.shape[1])
    splits = np.zeros(n_nodes, SPLIT_DTYPE)
    score_cutoff = candidates[:, :, 0].max(axis=0) * (1 - TIE_TOLERANCE)
    splits["choice"] = best_feature = (candidates[:, :, 0] >= score_cutoff).argmax(
        axis=0
    )
    selected = candidates[best_feature, np.arange(n_nodes)]
    splits["threshold"], splits["missing_left"] = selected[:, 1], selected[:, 2]
    splits["left"], splits["totals"] = selected[:, 3:5], selected[:, 5:]
    splits["gains"] = score_cutoff * (selected[:, 6] + penalty) > selected[:, 5] ** 2
    return splits


def child_sums(splits: np.ndarray) -> np.ndarray:
    """Return the channel sums of each split's left and right child, interleaved."""
    return np.hstack([splits["left"], splits["totals"] - splits["left"]]).reshape(-1, 2)
