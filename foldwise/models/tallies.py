"""Exact split search for low-cardinality features, such as counts and rounded measurements.

These features are dictionary-encoded: their distinct values are collected once, and each row stores its value's index,
or code. A single pass then aggregates a node's rows by value and scores every midpoint without sorting.
High-cardinality features fall back to the searches in ``thresholds``; which features are encoded never changes a split.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from foldwise.models.histograms import SPLIT_DTYPE, TIE_TOLERANCE
from foldwise.models.lockstep import AggregationSpec, DistributedRows
from foldwise.models.passes import Batch, PassRunner
from foldwise.models.thresholds import (
    CandidateLane,
    Sample,
    DistributedSplitSearch,
    build_candidate_lanes,
    midpoint,
    split_score,
)

# A feature is dictionary-encoded if it has at most this many distinct values and at least this many rows per value.
MAX_VALUES = 2**13
MIN_ROWS_PER_VALUE = 4


class DistinctValues:
    """A dictionary of sorted distinct values for each feature, empty if the feature is not encoded."""

    def __init__(self, lists: Sequence[Sequence[float]]):
        self.sizes = np.array([len(values) for values in lists])
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.values = np.concatenate(lists)
        self.is_listed = self.sizes > 0

    @classmethod
    def of(
        cls, runner: PassRunner, n_rows: int, n_features: int, max_total_values: int
    ) -> DistinctValues:
        """Build the dictionaries in one pass over all rows, dropping the largest to fit ``max_total_values``."""
        max_distinct = min(MAX_VALUES, n_rows // MIN_ROWS_PER_VALUE)

        def merge_distinct(acc: Sequence[float], values: np.ndarray) -> Sequence[float]:
            return (
                acc
                if len(acc) > max_distinct
                else np.union1d(acc, values + 0.0)[: max_distinct + 1]
            )

        def collect_distinct(
            batches: Iterator[Batch],
        ) -> Iterable[tuple[int, np.ndarray]]:
            dictionaries = [np.zeros(0)] * n_features
            for batch in batches:
                dictionaries = list(map(merge_distinct, dictionaries, batch.x))
            return enumerate(dictionaries)

        dictionaries = runner.shuffle(
            collect_distinct,
            lambda _, partials: reduce(merge_distinct, partials),
            min(n_features, runner.n_tasks),
        )
        sizes = np.array([len(values) for values in dictionaries])
        order = np.argsort(sizes, kind="stable")
        encoded_features = set(
            order[
                (sizes[order] <= max_distinct)
                & (np.cumsum(sizes[order]) <= max_total_values)
            ]
        )
        return cls(
            [
                values if feature in encoded_features else ()
                for feature, values in enumerate(dictionaries)
            ]
        )

    @classmethod
    def coded(cls, x: np.ndarray) -> tuple[np.ndarray, DistinctValues]:
        """Encode every feature of ``x`` and return the codes and their dictionaries. Requires fewer than 2^16 rows."""
        dictionaries, codes = zip(
            *(np.unique(values, return_inverse=True) for values in x)
        )
        return np.array(codes, np.uint16), cls(dictionaries)

    def encode(self, x: np.ndarray) -> np.ndarray:
        """Return the dictionary code of each value, or 0 for features that are not encoded."""
        codes = np.zeros(x.shape, np.uint16)
        for feature in np.flatnonzero(self.is_listed):
            # Adding zero normalizes -0.0 to 0.0; the hash lookup would otherwise treat them as distinct.
            codes[feature] = pc.index_in(
                x[feature] + 0.0, pa.array(self._of(feature) + 0.0)
            ).fill_null(0)
        return codes

    def _of(self, feature: int) -> np.ndarray:
        return self.values[self.starts[feature] :][: self.sizes[feature]]

    def decode(self, feature: np.ndarray, code: np.ndarray) -> np.ndarray:
        return self.values.take(self.starts[feature] + code, mode="clip")

    def count_up_to(self, feature: np.ndarray, threshold: np.ndarray) -> np.ndarray:
        """Count each feature's distinct values at or below its threshold. This is also the first code above it."""
        counts = np.zeros(len(feature), np.uint16)
        for feature_idx in np.flatnonzero(np.bincount(feature)):
            mask = feature == feature_idx
            counts[mask] = self._of(feature_idx).searchsorted(
                threshold[mask], side="right"
            )
        return counts

    def count_all_up_to(self, threshold: np.ndarray) -> np.ndarray:
        """Like ``count_up_to``, but with an array of thresholds per feature."""
        return np.array(
            [
                self._of(feature).searchsorted(thresholds, side="right")
                for feature, thresholds in enumerate(threshold)
            ],
            np.uint16,
        )

    def most_cells(self, n_candidates: int) -> int:
        """Return an upper bound on the histogram size of a node with ``n_candidates`` candidate features."""
        return int(
            self.sizes.sum()
            if n_candidates == len(self.sizes)
            else n_candidates * self.sizes.max()
        )


@dataclass(frozen=True)
class DiscreteSplitSearch:
    """Split search over each node's dictionary-encoded ``candidates``. Arguments follow ``DistributedSplitSearch``.

    Each node has a histogram with one bin per distinct value of each candidate. A bin sums the deviations from the
    node's mean and the weights. One extra bin sums the absolute deviations.
    """

    samples: Callable[..., Iterable[Sample]]
    means: np.ndarray
    candidates: np.ndarray
    lists: DistinctValues
    min_weight: float = 1.0

    @cached_property
    def _lanes(self) -> list[CandidateLane]:
        return [
            lane
            for lane in build_candidate_lanes(self.candidates)
            if self.lists.is_listed[lane.feature].any()
        ]

    @cached_property
    def _bounds(self) -> np.ndarray:
        return np.cumsum(
            [0, *(self.lists.sizes[lane.feature].max() for lane in self._lanes)]
        )

    def question(self) -> AggregationSpec:
        """Build the aggregation that returns a ``SPLIT_DTYPE`` record per node, with score 0 if no split is valid."""
        n_bins = int(self._bounds[-1]) + 1
        return AggregationSpec(
            (len(self.means), n_bins, 2), n_bins, self._add, self._judge
        )

    def _add(self, histograms: np.ndarray, *block) -> None:
        # View a bin's two sums as one complex number so they are indexed and updated together.
        bins = histograms.view(complex).reshape(-1)
        for sample in self.samples(*block):
            deviation = (sample.label - self.means.take(sample.slot)) * sample.weight
            channels = np.empty(len(deviation), complex)
            node_offsets = sample.slot * histograms.shape[1]
            channels.real, channels.imag = deviation, sample.weight
            for lane, lane_start in zip(self._lanes, self._bounds):
                np.add.at(
                    bins[lane_start:],
                    node_offsets
                    + lane.read(sample.codes, sample.in_codes, sample.slot),
                    channels,
                )
            histograms[:, -1, 0] += np.bincount(
                sample.slot, np.abs(deviation), len(histograms)
            )

    def _judge(self, histograms: np.ndarray, node_slice: slice) -> np.ndarray:
        bins = histograms.view(complex)[:, :, 0]
        node = np.arange(len(histograms))
        lane_starts = self._bounds[:-1]
        cum_sums = bins[:, :-1].cumsum(axis=1)
        widths = np.diff(self._bounds)
        left = cum_sums - np.where(
            lane_starts > 0, cum_sums[:, lane_starts - 1], 0
        ).repeat(widths, axis=1)
        left_weight = left.imag.copy()
        total = cum_sums[:, widths[0] - 1, None]
        node_totals = total.real, total.imag, bins[:, -1:].real
        scores = split_score(left.real, left_weight, node_totals)
        # If all labels fall on one side of their mean, they are constant up to rounding error and all splits tie.
        scores[
            (np.abs(node_totals[0]) >= node_totals[2] * (1 - TIE_TOLERANCE))[:, 0]
        ] = 1
        scores[
            np.minimum(left_weight, total.imag - left_weight) < max(self.min_weight, 1)
        ] = 0

        lane_scores = np.maximum.reduceat(scores, lane_starts, axis=1)
        tie_cutoff = lane_scores.max(axis=1, keepdims=True) * (1 - TIE_TOLERANCE)
        items = np.stack([lane.item[node_slice] for lane in self._lanes], axis=1)
        lane = np.where(lane_scores >= tie_cutoff, items, self.candidates.size).argmin(
            axis=1
        )
        split_bin = (
            (scores >= tie_cutoff)
            & (np.arange(scores.shape[1]) >= lane_starts[lane, None])
        ).argmax(axis=1)
        next_nonempty = (cum_sums.imag > cum_sums.imag[node, split_bin, None]).argmax(
            axis=1
        )

        splits = np.zeros(len(node), SPLIT_DTYPE)
        feature = self.candidates.take(items[node, lane])
        splits["score"], splits["choice"] = scores[node, split_bin], feature
        splits["gains"] = splits["score"] > 1 + TIE_TOLERANCE
        splits["threshold"] = midpoint(
            *(
                self.lists.decode(feature, bin_idx - lane_starts[lane])
                for bin_idx in (split_bin, next_nonempty)
            )
        )
        for name, sums in (("left", left[node, split_bin]), ("totals", total[:, 0])):
            splits[name][:, 0], splits[name][:, 1] = (
                sums.real + self.means[node_slice] * sums.imag,
                sums.imag,
            )
        return splits


def best_splits(
    search: DistributedSplitSearch, lists: DistinctValues, rows: DistributedRows
) -> np.ndarray:
    """Return the same splits as ``search``, using the single-pass search for dictionary-encoded candidates."""
    is_encoded = lists.is_listed[search.candidates]
    if not is_encoded.any():
        return search.best_splits(rows)
    discrete_search = DiscreteSplitSearch(
        search.samples, search.means, search.candidates, lists, search.min_weight
    )
    discrete_splits = np.concatenate(
        rows.ask(discrete_search.question()), dtype=SPLIT_DTYPE
    )
    if is_encoded.all():
        return discrete_splits
    fallback_idx = np.sort(
        np.argsort(is_encoded, kind="stable")[:, : (~is_encoded).sum(axis=1).max()]
    )
    fallback_splits = replace(
        search, candidates=np.take_along_axis(search.candidates, fallback_idx, axis=1)
    ).best_splits(rows)
    positions = [
        (search.candidates == splits["choice"][:, None]).argmax(axis=1)
        for splits in (discrete_splits, fallback_splits)
    ]
    earlier, later = (
        np.where(positions[0] <= positions[1], *pair)
        for pair in (
            (discrete_splits, fallback_splits),
            (fallback_splits, discrete_splits),
        )
    )
    return np.where(
        earlier["score"] >= later["score"] * (1 - TIE_TOLERANCE), earlier, later
    )
