"""Exact split search over all midpoints of a node's values, by squared error (Gini impurity for 0/1 labels).

Rows local to one task are simply sorted. Distributed rows are aggregated in place: the first pass builds histograms,
which give the score of every split between two bins and an upper bound for any split inside a bin. Each later pass
refines only the bins whose bound reaches the best score so far, until none remain (cf. Alsabti et al., 1998).
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from foldwise.models.histograms import SPLIT_DTYPE, TIE_TOLERANCE
from foldwise.models.lockstep import AggregationSpec, DistributedRows
from foldwise.models.quantiles import flip_sortable_bits

# Maximum number of statistics a task holds at once; larger searches take multiple passes.
STATISTICS_PER_PASS = 2**23
# Each histogram bin sums deviations from the node's mean, weights and absolute deviations. It also tracks its negated
# minimum value and its maximum value.
_N_SUMS = 3
N_CHANNELS = _N_SUMS + 2
_DEVIATION, _WEIGHT, _SPREAD = range(_N_SUMS)
# Rows are sorted or binned in chunks of about this size so they fit in the CPU cache.
_ROWS_PER_CHUNK = 2**13

# Either a split between the values ``low`` and ``high`` with its ``score``, or the interval from ``low`` to ``high``
# with an upper bound on the score of any split inside it. ``item`` indexes the (node, candidate feature) pair, ``left``
# sums the node's rows below the split or interval, and ``totals`` sums all of the node's rows.
_INTERVAL_DTYPE = np.dtype(
    [
        ("item", "i4"),
        ("bin", "i4"),
        ("low", "f8"),
        ("high", "f8"),
        ("score", "f8"),
        ("left", "f8", _N_SUMS),
        ("totals", "f8", _N_SUMS),
    ]
)


class Sample(NamedTuple):
    """Rows of the nodes being split. ``slot`` is each row's node index, and weights are integer-valued.

    ``x``, ``bins`` and the dictionary ``codes`` are feature-major arrays, with the rows at indices ``in_x``,
    ``in_bins`` and ``in_codes`` respectively. ``in_codes`` may be a slice if every node considers every feature.
    """

    x: np.ndarray
    in_x: np.ndarray
    bins: np.ndarray
    in_bins: np.ndarray
    slot: np.ndarray
    label: np.ndarray
    weight: np.ndarray
    codes: np.ndarray | None = None
    in_codes: np.ndarray | slice | None = None


def _iter_chunks(sample: Sample) -> Iterator[Sample]:
    row_fields = {
        name: getattr(sample, name)
        for name in ("in_x", "in_bins", "slot", "label", "weight")
    }
    for start in range(0, len(sample.slot), _ROWS_PER_CHUNK):
        yield sample._replace(
            **{
                name: values[start : start + _ROWS_PER_CHUNK]
                for name, values in row_fields.items()
            }
        )


class CandidateLane(NamedTuple):
    """One candidate per node, given by its flat index in the candidates array (``item``) and its ``feature``."""

    item: np.ndarray
    feature: np.ndarray
    is_one_feature: bool

    def read(
        self, matrix: np.ndarray, at: np.ndarray | slice, slot: np.ndarray
    ) -> np.ndarray:
        """For each row index in ``at``, read the candidate feature of its node (``slot``) from ``matrix``."""
        if self.is_one_feature:
            return (
                matrix[self.feature[0], at]
                if isinstance(at, slice)
                else matrix[self.feature[0]].take(at)
            )
        return matrix.take(self.feature.take(slot) * matrix.shape[1] + at)


def build_candidate_lanes(candidates: np.ndarray) -> list[CandidateLane]:
    """Group candidates into lanes in feature order, so nodes that consider all features read one feature per lane."""
    items = np.argsort(candidates).T + np.arange(
        0, candidates.size, candidates.shape[1]
    )
    return [
        CandidateLane(item.copy(), features, bool((features == features[0]).all()))
        for item, features in zip(items, candidates.take(items))
    ]


def split_score(
    left_deviation: np.ndarray, left_weight: np.ndarray, node_totals: np.ndarray
) -> np.ndarray:
    """Return one plus the squared error reduction, given the left child's sums and the node's first three channels.

    The reduction is normalized by the node's spread, so the same tolerance detects ties at any scale.
    """
    total_weight = node_totals[_WEIGHT]
    with np.errstate(divide="ignore", invalid="ignore"):
        excess = (
            left_deviation * total_weight - left_weight * node_totals[_DEVIATION]
        ) / node_totals[_SPREAD]
        return 1 + excess**2 / (left_weight * (total_weight - left_weight))


def midpoint(low: np.ndarray, high: np.ndarray) -> np.ndarray:
    middle = low / 2 + high / 2
    return np.where((low <= middle) & (middle < high), middle, low)


def find_sorted_splits(
    x: np.ndarray,
    ranks: np.ndarray,
    deviation: np.ndarray,
    weight: np.ndarray,
    node_sizes: np.ndarray,
    candidates: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's best feature and threshold. Ties go to the earlier candidate, then the lower threshold.

    Rows must be grouped by node, with row counts in ``node_sizes``. ``deviation`` holds their weighted deviations from
    the node's mean, and ``ranks`` orders each feature's values. Every node must have non-constant labels and at least
    one non-constant candidate.
    """
    node_starts = np.append(0, np.cumsum(node_sizes))
    results = []
    group_starts = np.flatnonzero(
        np.diff(node_starts[:-1] // _ROWS_PER_CHUNK, prepend=-1)
    )
    for start, end in pairwise([*group_starts, len(node_sizes)]):
        rows = (
            array[..., node_starts[start] : node_starts[end]]
            for array in (x, ranks, deviation, weight)
        )
        results.append(
            _find_group_splits(*rows, node_sizes[start:end], candidates[start:end])
        )
    return tuple(map(np.concatenate, zip(*results)))


def _find_group_splits(
    x: np.ndarray,
    ranks: np.ndarray,
    deviation: np.ndarray,
    weight: np.ndarray,
    node_sizes: np.ndarray,
    candidates: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    n_rows = len(weight)
    node_starts = np.cumsum(node_sizes) - node_sizes
    row_idx = np.arange(n_rows)
    slot = np.arange(len(node_sizes)).repeat(node_sizes)
    # Normalized deviations sum to about zero per node, so the cumulative sum carries little error into the next node.
    deviation = deviation / np.add.reduceat(np.abs(deviation), node_starts).repeat(
        node_sizes
    )
    # Pack both channels into one complex number so they are gathered and summed together.
    channels = deviation + 1j * weight
    totals = np.add.reduceat(channels, node_starts)
    preceding_sums = (np.cumsum(totals) - totals).repeat(node_sizes)
    node_totals = totals.real.repeat(node_sizes), totals.imag.repeat(node_sizes), 1.0

    if candidates.shape[1] == len(ranks):
        candidate_lanes = candidates.T
    else:
        ranks = ranks.take((candidates.T * n_rows).repeat(node_sizes, axis=1) + row_idx)
        candidate_lanes = np.indices(candidates.T.shape)[0]
    row_bits = n_rows.bit_length()
    rank_bits = int(ranks.max()).bit_length()
    key_dtype = (
        np.int32
        if row_bits + rank_bits + len(node_sizes).bit_length() < 32
        else np.int64
    )
    sort_keys = ranks.astype(key_dtype)
    scores = np.zeros(ranks.shape)
    sort_keys <<= row_bits
    sort_keys += ((slot << (rank_bits + row_bits)) + row_idx).astype(key_dtype)
    sort_keys.sort()
    row_mask = (1 << row_bits) - 1
    for key, score in zip(sort_keys, scores):
        left = channels.take(key & row_mask).cumsum() - preceding_sums
        node_rank = key >> row_bits
        np.copyto(
            score[:-1],
            split_score(left.real, left.imag.copy(), node_totals)[:-1],
            where=node_rank[:-1] != node_rank[1:],
        )
    scores[:, node_starts + node_sizes - 1] = 0

    candidate_scores = np.take_along_axis(
        np.maximum.reduceat(scores, node_starts, axis=1), candidate_lanes, axis=0
    )
    tie_cutoff = candidate_scores.max(axis=0) * (1 - TIE_TOLERANCE)
    best_idx = (candidate_scores >= tie_cutoff).argmax(axis=0), np.arange(
        len(node_sizes)
    )
    lane = candidate_lanes[best_idx]
    feature = candidates.T[best_idx]
    ties = np.flatnonzero(
        scores.take((lane * n_rows).repeat(node_sizes) + row_idx)
        >= tie_cutoff.repeat(node_sizes)
    )
    split_idx = ties[np.searchsorted(ties, node_starts)]
    return feature, midpoint(
        x[feature, sort_keys[lane, split_idx] & row_mask],
        x[feature, sort_keys[lane, split_idx + 1] & row_mask],
    )


@dataclass(frozen=True)
class DistributedSplitSearch:
    """Split search that leaves rows in their partitions. Nodes are defined by their ``means`` and ``candidates``.

    ``samples(fixed, state)`` selects the nodes' rows from a block.
    """

    samples: Callable[..., Iterable[Sample]]
    means: np.ndarray
    candidates: np.ndarray
    n_bins: int
    min_weight: float = 1.0

    def best_splits(self, rows: DistributedRows) -> np.ndarray:
        """Return a ``SPLIT_DTYPE`` record per node, with the feature index in ``choice``.

        Ties are broken as in ``find_sorted_splits``.
        """
        best_scores = np.zeros(len(self.means))
        cuts = np.zeros(0, _INTERVAL_DTYPE)
        pending = np.zeros(0, _INTERVAL_DTYPE)
        intervals = np.zeros(self.candidates.size, _INTERVAL_DTYPE)
        accumulate = self._add_to_bins
        intervals["item"] = np.arange(len(intervals))
        intervals_per_pass = max(1, STATISTICS_PER_PASS // (N_CHANNELS * self.n_bins))
        while len(intervals):
            shape = len(intervals), N_CHANNELS, self.n_bins
            spec = AggregationSpec(
                shape, _N_SUMS, accumulate, partial(self._judge, intervals, best_scores)
            )
            new_cuts, subintervals = zip(*rows.ask(spec))
            cuts = np.concatenate([cuts, *new_cuts], dtype=_INTERVAL_DTYPE)
            best_scores = best_scores.copy()
            np.maximum.at(best_scores, self._nodes(cuts), cuts["score"])
            cuts = self._rivals(cuts, best_scores)
            pending = self._rivals(
                np.concatenate([pending, *subintervals], dtype=_INTERVAL_DTYPE),
                best_scores,
            )
            # Refine depth-first to keep the number of pending intervals small.
            intervals = pending[-intervals_per_pass:]
            pending = pending[:-intervals_per_pass]
            intervals = intervals[np.lexsort((intervals["low"], intervals["item"]))]
            accumulate = partial(self._add_to_spans, intervals)
        return self._splits(cuts[np.lexsort((cuts["low"], cuts["item"]))])

    def _nodes(self, intervals: np.ndarray) -> np.ndarray:
        return intervals["item"] // self.candidates.shape[1]

    def _rivals(self, intervals: np.ndarray, best_scores: np.ndarray) -> np.ndarray:
        return intervals[
            intervals["score"]
            >= best_scores[self._nodes(intervals)] * (1 - TIE_TOLERANCE)
        ]

    def _splits(self, cuts: np.ndarray) -> np.ndarray:
        nodes, first_idx = np.unique(self._nodes(cuts), return_index=True)
        cuts = cuts[first_idx]
        splits = np.zeros(len(self.means), SPLIT_DTYPE)
        splits["gains"][nodes], splits["choice"][nodes] = cuts[
            "score"
        ] > 1 + TIE_TOLERANCE, self.candidates.take(cuts["item"])
        splits["threshold"][nodes], splits["score"][nodes] = (
            midpoint(cuts["low"], cuts["high"]),
            cuts["score"],
        )
        for name in ("left", "totals"):
            splits[name][nodes] = cuts[name][:, [_DEVIATION, _WEIGHT]]
            splits[name][:, 0] += self.means * splits[name][:, 1]
        return splits

    @cached_property
    def _lanes(self) -> list[CandidateLane]:
        return build_candidate_lanes(self.candidates)

    def _channels(self, sample: Sample, rows: np.ndarray | slice) -> list[np.ndarray]:
        weight = sample.weight[rows]
        deviation = (sample.label[rows] - self.means.take(sample.slot[rows])) * weight
        return [deviation, weight, np.abs(deviation)]

    def _add(
        self,
        histograms: np.ndarray,
        at: np.ndarray,
        value: np.ndarray,
        channels: list[np.ndarray],
    ) -> None:
        """Accumulate rows into bins. ``at`` indexes each bin's first channel in the flattened ``histograms``."""
        flat = histograms.reshape(-1)
        for channel, updates in enumerate(channels):
            np.add.at(flat[channel * self.n_bins :], at, updates)
        for channel, updates in enumerate((-value, value), _N_SUMS):
            np.maximum.at(flat[channel * self.n_bins :], at, updates)

    def _add_to_bins(self, histograms: np.ndarray, *block) -> None:
        lane_offsets = [lane.item * histograms[0].size for lane in self._lanes]
        for sample in self.samples(*block):
            for chunk in _iter_chunks(sample):
                channels = self._channels(chunk, slice(None))
                for lane, offsets in zip(self._lanes, lane_offsets):
                    flat_idx = offsets.take(chunk.slot)
                    value = lane.read(chunk.x, chunk.in_x, chunk.slot)
                    flat_idx += lane.read(chunk.bins, chunk.in_bins, chunk.slot)
                    self._add(histograms, flat_idx, value + 0.0, channels)

    def _add_to_spans(
        self, intervals: np.ndarray, histograms: np.ndarray, *block
    ) -> None:
        """Accumulate the values in each interval into its histogram, skipping features that have no interval.

        Intervals are binned on the bit representation of a double, so values of any scale separate within a few passes.
        """
        is_active = np.zeros((self.candidates.size, self.n_bins), bool)
        is_active[intervals["item"], intervals["bin"]] = True
        active_lanes = [
            (lane, active_bins)
            for lane in self._lanes
            if (active_bins := is_active[lane.item]).any()
        ]
        low, high = (
            flip_sortable_bits(intervals[bound].view(np.int64)).view(np.uint64)
            for bound in ("low", "high")
        )
        bin_width = (high - low) // np.uint64(self.n_bins) + np.uint64(1)
        # Complex numbers sort by real part first, so one binary search covers the composite (item, value) key.
        search_keys = intervals["item"] + 1j * intervals["low"]
        for sample in self.samples(*block):
            first_bin = sample.slot * self.n_bins
            for lane, active_bins in active_lanes:
                row_idx = np.flatnonzero(
                    active_bins.take(
                        first_bin + lane.read(sample.bins, sample.in_bins, sample.slot)
                    )
                )
                if not len(row_idx):
                    continue
                slot = sample.slot[row_idx]
                item = lane.item[slot]
                value = lane.read(sample.x, sample.in_x[row_idx], slot) + 0.0
                interval_idx = (
                    np.searchsorted(search_keys, item + 1j * value, side="right") - 1
                )
                matched = np.flatnonzero(
                    (interval_idx >= 0)
                    & (intervals["item"][interval_idx] == item)
                    & (value <= intervals["high"][interval_idx])
                )
                interval_idx = interval_idx[matched]
                value = value[matched]
                row_idx = row_idx[matched]
                bin_idx = (
                    flip_sortable_bits(value.view(np.int64)).view(np.uint64)
                    - low[interval_idx]
                ) // bin_width[interval_idx]
                self._add(
                    histograms,
                    interval_idx * histograms[0].size + bin_idx.view(np.int64),
                    value,
                    self._channels(sample, row_idx),
                )

    def _judge(
        self,
        intervals: np.ndarray,
        best_scores: np.ndarray,
        histograms: np.ndarray,
        interval_slice: slice,
    ) -> tuple[np.ndarray, ...]:
        """Return each interval's best split, and the bins whose upper bound reaches the best score so far."""
        intervals = intervals[interval_slice]
        sums = histograms[:, :_N_SUMS]
        interval_idx, bin_idx = np.nonzero(sums[:, _WEIGHT])
        # Node totals are unknown only in the first pass, where each interval covers a feature's full range.
        cum_sums = sums.cumsum(axis=2)
        is_first_pass = not intervals["totals"].any()
        node_totals = (cum_sums[:, :, -1] if is_first_pass else intervals["totals"])[
            interval_idx
        ].T
        bin_sums = sums[interval_idx, :, bin_idx].T
        left = (cum_sums[interval_idx, :, bin_idx] + intervals["left"][interval_idx]).T
        low = -histograms[interval_idx, -2, bin_idx]
        high = histograms[interval_idx, -1, bin_idx]

        # If all labels fall on one side of their mean, they are constant up to rounding error and all splits tie.
        is_pure = np.abs(node_totals[_DEVIATION]) >= node_totals[_SPREAD] * (
            1 - TIE_TOLERANCE
        )
        is_valid_split = np.diff(interval_idx, append=-1) == 0
        is_valid_split &= (
            np.minimum(left[_WEIGHT], node_totals[_WEIGHT] - left[_WEIGHT])
            >= self.min_weight
        )
        scores = np.where(
            is_valid_split,
            np.where(
                is_pure, 1.0, split_score(left[_DEVIATION], left[_WEIGHT], node_totals)
            ),
            0.0,
        )
        upper_bounds = np.where(
            is_pure, 0.5, _score_upper_bound(left - bin_sums, bin_sums, node_totals)
        )

        interval_scores = np.zeros(len(intervals))
        best_scores = best_scores.copy()
        node = self._nodes(intervals)
        np.maximum.at(interval_scores, interval_idx, scores)
        np.maximum.at(best_scores, node, interval_scores)
        ties = np.flatnonzero(
            scores >= interval_scores[interval_idx] * (1 - TIE_TOLERANCE)
        )
        best_idx = ties[np.diff(interval_idx[ties], prepend=-1) > 0]
        refine_idx = np.flatnonzero(
            (low < high)
            & (upper_bounds >= best_scores[node[interval_idx]] * (1 - TIE_TOLERANCE))
        )

        cuts = intervals[interval_idx[best_idx]]
        subintervals = intervals[interval_idx[refine_idx]]
        cuts["low"], cuts["high"], cuts["score"] = (
            high[best_idx],
            low.take(best_idx + 1, mode="clip"),
            scores[best_idx],
        )
        subintervals["low"], subintervals["high"], subintervals["score"] = (
            low[refine_idx],
            high[refine_idx],
            upper_bounds[refine_idx],
        )
        if is_first_pass:
            subintervals["bin"] = bin_idx[refine_idx]
        for records, idx, preceding_sums in (
            (cuts, best_idx, left),
            (subintervals, refine_idx, left - bin_sums),
        ):
            records["left"], records["totals"] = (
                preceding_sums[:, idx].T,
                node_totals[:, idx].T,
            )
        return cuts, subintervals


def _score_upper_bound(
    preceding_sums: np.ndarray, bin_sums: np.ndarray, node_totals: np.ndarray
) -> np.ndarray:
    """Return an upper bound on the score of any split inside a bin.

    The left child takes between one and all but one of the bin's rows, and their total deviation lies between the sums
    of the bin's negative and positive deviations. The score is convex in both quantities, so it peaks at a corner.
    """
    deviations = (
        preceding_sums[_DEVIATION]
        + (bin_sums[_DEVIATION] + np.array([[-1], [1]]) * bin_sums[_SPREAD]) / 2
    )
    weights = preceding_sums[_WEIGHT] + np.stack(
        [np.ones_like(bin_sums[_WEIGHT]), bin_sums[_WEIGHT] - 1]
    )
    return split_score(deviations[:, None], weights, node_totals).max(axis=(0, 1))
