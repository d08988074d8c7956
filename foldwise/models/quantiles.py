"""Per-feature quantiles over all training rows, independent of row order and partitioning.

Each pass counts rows per value range, and the next pass subdivides the ranges with high counts. Ranges are split on
the bit representation of a double, so features of any scale or offset need only a few passes, and no task ever holds
more than a few thousand counts per feature.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from foldwise.models.passes import Batch, PassRunner

CUTS_PER_PASS = 4096
_MAGNITUDE_MASK = np.int64(2**63 - 1)


def flip_sortable_bits(bits: np.ndarray) -> np.ndarray:
    """Map the bit patterns of doubles to order-preserving integers. The mapping is its own inverse."""
    return bits ^ ((bits >> 63) & _MAGNITUDE_MASK)


class ValueRanges(NamedTuple):
    """A feature's histogram as ascending value ranges, each with its minimum, maximum and row count."""

    low: np.ndarray
    high: np.ndarray
    count: np.ndarray

    def finer_cuts(self, n_ranges: int) -> np.ndarray | None:
        """Return upper bounds that subdivide the coarse ranges, or None if there is nothing left to refine.

        A range is coarse if it holds over 1 / ``n_ranges`` of the rows, or if there are fewer than ``n_ranges`` ranges.
        """
        is_coarse = (self.count * n_ranges > self.count.sum()) | (
            len(self.count) < n_ranges
        )
        coarse_idx = np.flatnonzero(is_coarse & (self.low < self.high))
        if not len(coarse_idx):
            return None
        n_subranges = max(CUTS_PER_PASS // len(coarse_idx), 8)
        low, high = (
            flip_sortable_bits(bounds[coarse_idx].view(np.int64)).view(np.uint64)[
                :, None
            ]
            for bounds in (self.low, self.high)
        )
        inner_cuts = low + (high - low) // np.uint64(n_subranges) * np.arange(
            n_subranges, dtype=np.uint64
        )
        return np.union1d(
            self.high, flip_sortable_bits(inner_cuts.view(np.int64)).view(float)
        )

    def quantiles(self, probabilities: np.ndarray) -> np.ndarray:
        """Return the quantiles at ``probabilities``, interpolated within a range, or NaN if there are no values."""
        if not len(self.count):
            return np.full(len(probabilities), np.nan)
        cum_counts = np.cumsum(self.count)
        ranks = probabilities * self.count.sum()
        idx = np.searchsorted(cum_counts, ranks)
        return (
            self.high[idx]
            - (self.high - self.low)[idx] * (cum_counts[idx] - ranks) / self.count[idx]
        )

    def bin_ends(self, n_bins: int) -> np.ndarray:
        """Return upper edges for up to ``n_bins`` roughly equal-frequency bins. A frequent value uses only one bin."""
        if len(self.count) <= n_bins:
            return self.high
        top_counts = np.sort(self.count)[::-1][:n_bins]
        bin_size = (
            (self.count.sum() - np.cumsum(top_counts) + top_counts)
            / np.arange(n_bins, 0, -1)
        ).min()
        cum_counts = np.cumsum(np.minimum(self.count, bin_size))
        return np.unique(
            self.high[
                np.searchsorted(
                    cum_counts, np.arange(1, n_bins + 1) / n_bins * cum_counts[-1]
                )
            ]
        )


def compute_value_ranges(
    runner: PassRunner, folds: Sequence[int], n_features: int, n_ranges: int
) -> dict[int, list[ValueRanges]]:
    """Compute the value ranges for each fold model and feature.

    Each range holds either a single distinct value or at most 1 / ``n_ranges`` of the model's training rows.
    """
    max_float = np.array([np.finfo(float).max])
    ranges = [ValueRanges(-max_float, max_float, np.ones(1))] * (
        len(folds) * n_features
    )
    while cuts := {
        key: feature_cuts
        for key, feature_ranges in enumerate(ranges)
        if (feature_cuts := feature_ranges.finer_cuts(n_ranges)) is not None
    }:
        for key, feature_ranges in _count_between_cuts(runner, folds, n_features, cuts):
            ranges[key] = feature_ranges
    return {
        fold: ranges[model * n_features : (model + 1) * n_features]
        for model, fold in enumerate(folds)
    }


def _count_between_cuts(
    runner: PassRunner,
    folds: Sequence[int],
    n_features: int,
    cuts: dict[int, np.ndarray],
) -> list[tuple[int, ValueRanges]]:
    def count_partition(batches: Iterator[Batch]) -> Iterator[tuple[int, tuple]]:
        for batch in batches:
            for key, feature_cuts in cuts.items():
                model, feature = divmod(key, n_features)
                values = np.sort(batch.x[feature][batch.fold != folds[model]] + 0.0)
                ends = np.searchsorted(values, feature_cuts, side="right")
                counts = np.diff(ends, prepend=0)
                nonempty = np.flatnonzero(counts)
                yield key, (
                    nonempty,
                    values[(ends - counts)[nonempty]],
                    values[ends[nonempty] - 1],
                    counts[nonempty],
                )

    def merge_counts(key: int, partials: Iterator[tuple]) -> tuple[int, ValueRanges]:
        low, high, total = (
            np.full(len(cuts[key]), initial) for initial in (np.inf, -np.inf, 0)
        )
        for nonempty, min_values, max_values, counts in partials:
            low[nonempty], high[nonempty] = np.minimum(
                low[nonempty], min_values
            ), np.maximum(high[nonempty], max_values)
            total[nonempty] += counts
        return key, ValueRanges(low[total > 0], high[total > 0], total[total > 0])

    merged = runner.shuffle(
        count_partition, merge_counts, min(len(cuts), runner.n_tasks)
    )
    if not merged:
        raise ValueError("there are no rows to learn from")
    return merged
