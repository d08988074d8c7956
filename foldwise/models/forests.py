"""Random forests (Breiman, 2001) and extremely randomised trees (Geurts et al., 2006).

Many trees are grown together, level by level, as in PLANET (Panda et al., 2009). The large nodes at the top of each
tree are split from aggregated statistics, without a shuffle; each task keeps its rows grouped by node for every tree.
Once a node is small enough, its rows may be shuffled to a single task, which grows the subtree locally and writes its
nodes. Random draws depend only on the seed, the tree, and the node or row, and both the distributed and the local
split search are exact, so the forest does not depend on when that switch happens. Rows are shuffled in waves of a few
trees, and each wave's shuffle data is released before the next. Features with known distinct values are
dictionary-encoded for the shuffle.
"""

from __future__ import annotations

import math
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import pairwise
from typing import ClassVar, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from foldwise.functions import draws
from foldwise.models import histograms, node_table, tallies, thresholds, trees
from foldwise.models.base import Learner, Model, ModelParameters
from foldwise.models.lockstep import LockstepRunner, AggregationSpec, DistributedRows
from foldwise.models.node_table import ForestTable
from foldwise.models.passes import (
    Batch,
    PassRunner,
    repartition_training_rows,
    pack_batches,
)
from foldwise.models.tallies import DiscreteSplitSearch, DistinctValues
from foldwise.models.thresholds import CandidateLane
from foldwise.models.training_set import TrainingSet
from foldwise.models.trees import TreeModel
from foldwise.runtime import materialize_and_union

# A node is grown locally once it has at most this many feature values and this fraction of the training rows.
SUBTREE_VALUES = 2**20
SUBTREE_SHARE = 0.4
# Maximum number of (row, tree) node assignments tracked per task; remaining trees are grown in later groups.
PLACES_PER_TASK = 2**25
# Above this total of distinct values, exchanging a node's per-value histogram would cost more than computing it.
LISTED_VALUES = 2**14
# Size of a shuffled row, excluding its features.
_ROW_BYTES = 13
# Approximate number of rows per bundle of subtrees (for training) and per part (for scoring).
ROWS_PER_BUNDLE = 2**14
ROWS_PER_PART = 2**19
_ROWS_PER_TASK = 2**22
# At this block size, row indices and dictionary codes fit in two bytes.
BLOCK_ROWS = 2**16 - 1
# Probing this many rows per node is nearly always enough to show that its features are not constant.
_RANGE_PROBE_ROWS = 8
# Minimum average number of rows per (node, outcome bitmask) needed to aggregate eight splits at a time instead of four.
_ROWS_PER_OUTCOME = 4


class _TrainingBlock(NamedTuple):
    """A block of training rows. If ``lists`` covers all features, ``codes`` replaces ``x`` at a quarter of the size.

    When every node reads all features, each row's codes are stored contiguously and fetched together.
    """

    key: np.ndarray | None
    label: np.ndarray
    x: np.ndarray | None
    bins: np.ndarray | None
    codes: np.ndarray | None
    lists: DistinctValues | None = None

    @property
    def lines(self) -> np.ndarray:
        return self.codes if self.lists else self.x

    @property
    def is_by_row(self) -> bool:
        return np.isfortran(self.lines)

    def fetch(self, rows: np.ndarray) -> np.ndarray:
        """Return the feature matrix (``lines``) for the given rows."""
        if self.is_by_row:
            return np.ascontiguousarray(self.lines.T.take(rows, axis=0).T)
        return self.lines.take(rows, axis=1)

    def limits(self, feature: np.ndarray, threshold: np.ndarray) -> np.ndarray:
        """Convert inclusive thresholds on feature values to exclusive upper bounds on the entries of ``lines``."""
        return (
            self.lists.count_up_to(feature, threshold)
            if self.lists
            else np.nextafter(threshold, np.inf)
        )

    def all_limits(self, threshold: np.ndarray) -> np.ndarray:
        """Return the ``limits`` for a matrix with one row of thresholds per feature."""
        return (
            self.lists.count_all_up_to(threshold)
            if self.lists
            else np.nextafter(threshold, np.inf)
        )


class _NodeRowGroups(NamedTuple):
    """A block's row indices (``rows``) grouped by node for one tree, with their sample counts (``weight``).

    ``slots`` identifies the nodes that have rows in the block, and ``sizes`` holds the row count of each.
    """

    rows: np.ndarray
    weight: np.ndarray
    slots: np.ndarray
    sizes: np.ndarray

    @classmethod
    def at_root(cls, slot: int, weight: np.ndarray) -> _NodeRowGroups:
        rows = np.flatnonzero(weight > 0)
        sizes = np.array([len(rows)])
        return cls(
            rows.astype(np.min_scalar_type(len(weight))),
            weight[rows],
            np.array([slot]),
            sizes,
        ).only(sizes > 0)

    @property
    def firsts(self) -> np.ndarray:
        return np.cumsum(self.sizes) - self.sizes

    def only(self, is_kept: np.ndarray) -> _NodeRowGroups:
        if is_kept.all():
            return self
        row_mask = is_kept.repeat(self.sizes)
        return _NodeRowGroups(
            self.rows[row_mask],
            self.weight[row_mask],
            self.slots[is_kept],
            self.sizes[is_kept],
        )

    def renamed(self, slots: np.ndarray) -> _NodeRowGroups:
        """Remap the nodes to new slots, dropping those mapped to -1."""
        new_slots = slots.take(self.slots)
        return self._replace(slots=new_slots).only(new_slots >= 0)

    def per_row(self, slot_values: np.ndarray) -> np.ndarray:
        return slot_values[self.slots].repeat(self.sizes)

    def goes_left(
        self, block: _TrainingBlock, feature: np.ndarray, threshold: np.ndarray
    ) -> np.ndarray:
        """Return a mask of rows at or below their threshold, given a feature and threshold for each of ``slots``."""
        if len(feature) and (feature == feature[0]).all():
            values = block.lines[feature[0]].take(self.rows)
        elif block.is_by_row:
            flat_idx = self.rows * np.int32(len(block.lines)) + feature.astype(
                np.int32
            ).repeat(self.sizes)
            values = block.lines.T.take(flat_idx)
        else:
            values = block.lines.take(
                (feature.astype(np.intp) * len(block.label)).repeat(self.sizes)
                + self.rows
            )
        return values < block.limits(feature, threshold).repeat(self.sizes)

    def split(
        self,
        block: _TrainingBlock,
        feature: np.ndarray,
        threshold: np.ndarray,
        left: np.ndarray,
    ) -> _NodeRowGroups:
        """Partition each node's rows into the child slots ``left`` and ``left + 1``, without sorting."""
        goes_left = self.goes_left(block, feature[self.slots], threshold[self.slots])
        order = np.concatenate([np.flatnonzero(goes_left), np.flatnonzero(~goes_left)])
        n_left = np.add.reduceat(goes_left, self.firsts, dtype=np.int32)
        left_slots = left[self.slots]
        slots = np.concatenate([left_slots, left_slots + 1])
        sizes = np.concatenate([n_left, self.sizes - n_left])
        return _NodeRowGroups(
            self.rows.take(order),
            self.weight.take(order),
            slots[sizes > 0],
            sizes[sizes > 0],
        )


def _sort_rows_by_slot(slot: np.ndarray) -> np.ndarray:
    """Return the indices of the rows that have a slot, sorted by slot."""
    rows = np.flatnonzero(slot >= 0)
    if not len(rows):
        return rows
    sort_key = slot.take(rows)
    sort_key -= sort_key.min()
    return rows.take(
        np.argsort(sort_key.astype(np.min_scalar_type(sort_key.max())), kind="stable")
    )


class _NodeStats(NamedTuple):
    """Per-node sample count, mean label, and min/max of each feature, with the label's range in the last column."""

    weight: np.ndarray
    mean: np.ndarray
    low: np.ndarray
    high: np.ndarray


def _update_feature_ranges(
    totals: np.ndarray,
    block: _TrainingBlock,
    rows: np.ndarray,
    slots: np.ndarray,
    offsets: np.ndarray,
) -> None:
    """Update each node's per-feature min and max with the given rows. Minimums are stored negated."""
    bounds = np.full((2, len(block.lines) + 1, len(slots)), -np.inf)
    values = block.fetch(rows)
    for bound, reducer in zip(bounds, (np.minimum, np.maximum)):
        extrema = reducer.reduceat(values, offsets, axis=1)
        bound[:-1] = (
            block.lists.decode(np.arange(len(values))[:, None], extrema)
            if block.lists
            else extrema
        )
    bounds[0, :-1] *= -1
    totals[slots, 2:, 0] = np.maximum(
        totals[slots, 2:, 0], bounds.reshape(-1, len(slots)).T
    )


def _accumulate_node_stats(
    n_varying: float, totals: np.ndarray, block: _TrainingBlock, runs: _NodeRowGroups
) -> None:
    def needs_range_scan() -> np.ndarray:
        bounds = totals[slots, 2:, 0]
        return (
            np.count_nonzero(
                -bounds[:, :n_features] < bounds[:, n_features + 1 : -1], axis=1
            )
            < n_varying
        )

    rows = runs.rows.astype(np.intp)
    slots = runs.slots
    offsets = runs.firsts
    n_features = len(block.lines)
    label = block.label.take(rows)
    weight = runs.weight.astype(float)
    for channel, values in enumerate((weight, label * weight)):
        totals[slots, channel, 0] += np.add.reduceat(values, offsets)
    label_bounds = {
        n_features + 2: -np.minimum.reduceat(label, offsets),
        -1: np.maximum.reduceat(label, offsets),
    }
    for channel, values in label_bounds.items():
        totals[slots, channel, 0] = np.maximum(totals[slots, channel, 0], values)
    if n_varying <= n_features:
        if len(rows) > 2 * _RANGE_PROBE_ROWS * len(slots) and needs_range_scan().any():
            probe_idx = (
                offsets[:, None] + np.arange(_RANGE_PROBE_ROWS) % runs.sizes[:, None]
            ).ravel()
            _update_feature_ranges(
                totals,
                block,
                rows.take(probe_idx),
                slots,
                np.arange(0, len(probe_idx), _RANGE_PROBE_ROWS),
            )
        runs = runs.only(needs_range_scan())
    if len(runs.slots):
        _update_feature_ranges(
            totals, block, runs.rows.astype(np.intp), runs.slots, runs.firsts
        )


def _compute_left_sums(
    left_masks: list[np.ndarray], values: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Return the sum of values and the row count on the left of each candidate split, per node.

    The outcomes of up to eight splits are packed into a bitmask. Rows are aggregated once by bitmask, and each split
    then sums the groups in which its bit is set.
    """
    n_bits = (
        8
        if len(values) >= _ROWS_PER_OUTCOME * len(sizes) * 2 ** min(len(left_masks), 8)
        else 4
    )
    sums = np.empty((2, len(left_masks), len(sizes)))
    for start in range(0, len(left_masks), n_bits):
        chunk = left_masks[start : start + n_bits]
        bitmask = np.zeros(len(values), np.uint8)
        for is_left in reversed(chunk):
            bitmask += bitmask
            bitmask += is_left.view(np.uint8)
        n_bitmasks = 2 ** len(chunk)
        group_key = (n_bitmasks * np.arange(len(sizes))).repeat(sizes)
        group_key += bitmask
        is_bit_set = (
            np.arange(n_bitmasks) >> np.arange(len(chunk))[:, None] & 1
        ).astype(float)
        for out, weights in zip(sums[:, start : start + n_bits], (values, None)):
            out[:] = (
                is_bit_set
                @ np.bincount(group_key, weights, len(sizes) * n_bitmasks)
                .reshape(len(sizes), -1)
                .T
            )
    return sums


def _accumulate_split_stats(
    means: np.ndarray,
    lanes: list[CandidateLane],
    cuts: np.ndarray,
    totals: np.ndarray,
    block: _TrainingBlock,
    runs: _NodeRowGroups,
) -> None:
    """Accumulate deviations from the node mean and row counts on the left of each lane's threshold.

    The last column holds the totals for the whole node, including the sum of absolute deviations.
    """
    runs, offsets = runs._replace(rows=runs.rows.astype(np.intp)), runs.firsts
    deviation = block.label.take(runs.rows) - runs.per_row(means)
    sums = np.zeros((*totals.shape[1:], len(offsets)))
    if len(lanes) == len(block.lines):
        limits = block.all_limits(cuts.take([lane.item[runs.slots] for lane in lanes]))
        left_masks = [
            values < limit.repeat(runs.sizes)
            for values, limit in zip(block.fetch(runs.rows), limits)
        ]
    else:
        left_masks = [
            runs.goes_left(
                block, lane.feature[runs.slots], cuts.take(lane.item[runs.slots])
            )
            for lane in lanes
        ]
    sums[:2, :-1] = _compute_left_sums(left_masks, deviation, runs.sizes)
    sums[:, -1] = (
        np.add.reduceat(deviation, offsets),
        runs.sizes,
        np.add.reduceat(np.abs(deviation), offsets),
    )
    totals[runs.slots] += sums.transpose(2, 0, 1)


def _select_best_splits(
    lanes: list[CandidateLane], totals: np.ndarray, own: slice
) -> np.ndarray:
    """Return the flat candidate index of each node's best split. Ties go to the earlier candidate."""
    left = totals[:, :, :-1].swapaxes(0, 1)
    parent = totals[:, :, -1:].swapaxes(0, 1)
    scores = np.where(
        left[1] < parent[1], thresholds.split_score(left[0], left[1], parent), 0.0
    )
    items = np.stack([lane.item[own] for lane in lanes], axis=1)
    return np.where(
        scores < scores.max(axis=1, keepdims=True) * (1 - histograms.TIE_TOLERANCE),
        items.max(),
        items,
    ).min(axis=1)


def _sample(block: _TrainingBlock, runs: _NodeRowGroups) -> thresholds.Sample:
    rows = runs.rows.astype(np.intp)
    slot = runs.slots.repeat(runs.sizes)
    weight = runs.weight.astype(float)
    return thresholds.Sample(
        block.x,
        rows,
        block.bins,
        rows,
        slot,
        block.label.take(rows),
        weight,
        block.codes,
        rows,
    )


class _TreeLevel(ABC):
    """The rows at the current level of a group of trees. Nodes are identified by their index within the level."""

    @abstractmethod
    def ask(self, nodes: np.ndarray, spec: AggregationSpec) -> np.ndarray:
        """Run an aggregation over the given nodes, accumulating one block's ``_NodeRowGroups`` at a time."""

    @abstractmethod
    def best_splits(
        self, nodes: np.ndarray, means: np.ndarray, candidates: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the candidate feature and threshold that minimise the squared error of each given node."""

    @abstractmethod
    def descend(
        self,
        n_nodes: int,
        nodes: np.ndarray,
        feature: np.ndarray,
        threshold: np.ndarray,
    ) -> None:
        """Advance to the next level: route the given nodes' rows to their children and drop all other rows."""

    def summarise(
        self, nodes: np.ndarray, n_features: int, n_varying: float
    ) -> _NodeStats:
        """Compute node statistics. Feature ranges may be partial once ``n_varying`` features are known to vary."""
        shape = (len(nodes), 2 * n_features + 4, 1)
        accumulate = partial(_accumulate_node_stats, n_varying)
        totals = self.ask(
            nodes,
            AggregationSpec(shape, 2, accumulate, lambda totals, _: totals[:, :, 0]),
        )
        low = -totals[:, 2 : n_features + 3]
        high = totals[:, n_features + 3 :]
        mean = np.clip(
            totals[:, 1] / np.maximum(totals[:, 0], 1), low[:, -1], high[:, -1]
        )
        return _NodeStats(totals[:, 0], mean, low, high)


@dataclass(frozen=True)
class Forest(Learner):
    """Base forest learner. Each split considers ``isqrt(n_features)`` features in a classifier and all in a regressor.

    ``max_depth`` keeps the model size independent of the table size. With None, nodes are split until
    their rows have the same label or identical feature values.
    """

    is_classifier: bool
    n_trees: int
    max_depth: int | None = 12
    seed: int = 7
    row_order: ClassVar[tuple[str, ...]] = ("key",)

    def __post_init__(self) -> None:
        if self.n_trees < 1 or (self.max_depth is not None and self.max_depth < 1):
            raise ValueError(
                "a forest needs at least one tree and a depth of at least 1"
            )

    @abstractmethod
    def value_lists(
        self, runner: PassRunner, n_rows: int, n_features: int
    ) -> DistinctValues:
        """Return the distinct values of the features whose splits are found from per-value histograms."""

    @abstractmethod
    def edges(
        self, runner: PassRunner, folds: Sequence[int], n_features: int
    ) -> dict[int, np.ndarray]:
        """Return the bin edges for each fold model, or an empty dict if the split search does not use bins."""

    @abstractmethod
    def row_weights(self, tree_id: int | np.ndarray, keys: np.ndarray) -> np.ndarray:
        """Return the number of times each row is sampled for a tree."""

    @abstractmethod
    def statistics_per_node(self, n_features: int) -> int:
        """Return the number of statistics a task sends per node in the distributed split search."""

    @abstractmethod
    def enough_varying(self, n_features: int) -> float:
        """Return how many features must be known to vary in a node before ``choose`` can work with partial ranges."""

    @abstractmethod
    def choose(
        self,
        level: _TreeLevel,
        nodes: np.ndarray,
        stats: _NodeStats,
        uniforms: np.ndarray,
    ) -> tuple[np.ndarray, ...]:
        """Select a feature and threshold for each splittable node, given two uniform draws per node and feature."""

    def n_candidates(self, n_features: int) -> int:
        return math.isqrt(n_features) if self.is_classifier else n_features

    def numbers_per_node(self, lists: DistinctValues) -> int:
        """Return the size of a node's statistics or of its per-value histogram, whichever is greater."""
        n_features = len(lists.sizes)
        return max(
            self.statistics_per_node(n_features),
            2 * lists.most_cells(self.n_candidates(n_features)),
        )

    def handover_rows(self, n_rows: int, lists: DistinctValues, n_tasks: int) -> float:
        """Return the maximum size of a node whose subtree is grown in a single task.

        Returns 0 if exchanging statistics down to the last level takes fewer bytes than shuffling the rows.
        """
        statistics_bytes = (
            8
            * self.numbers_per_node(lists)
            * 2 ** min(self.max_depth or 64, 64)
            * n_tasks
        )
        if (
            n_rows * (_ROW_BYTES + int(np.where(lists.is_listed, 2, 8).sum()))
            > statistics_bytes
        ):
            return 0.0
        return min(SUBTREE_VALUES / max(len(lists.sizes), 2), SUBTREE_SHARE * n_rows)

    def fit_each(
        self, data: TrainingSet, folds: Sequence[int]
    ) -> Iterator[tuple[int, Model]]:
        n_features, (train_df, n_tasks) = len(data.features), repartition_training_rows(
            data, folds
        )
        with PassRunner(
            *pack_batches(train_df.sortWithinPartitions(*self.row_order), n_tasks)
        ) as runner:
            lists = self.value_lists(runner, data.n_train(*folds), n_features)
            edges = (
                {} if lists.is_listed.all() else self.edges(runner, folds, n_features)
            )
            group_size = max(
                1, PLACES_PER_TASK * runner.n_tasks // data.n_train(*folds)
            )
            for fold in folds:
                builder = _ForestBuilder(
                    self,
                    fold,
                    n_features,
                    data.label_mean(fold),
                    edges.get(fold),
                    lists,
                )
                max_local_rows = self.handover_rows(
                    data.n_train(fold), lists, runner.n_tasks
                )
                with LockstepRunner(runner) as lockstep:
                    top_nodes, is_pending = builder.grow_crown(
                        group_size, max_local_rows, lockstep
                    )
                yield fold, ForestTable.of(
                    data.features,
                    materialize_and_union(
                        builder.finish(runner, top_nodes, is_pending)
                    ),
                )

    def restore(self, saved: ModelParameters) -> Model:
        if saved.files:
            return ForestTable.restore(saved)
        return TreeModel(saved.feature_names, trees.read_nodes(saved), averaged=True)


@dataclass(frozen=True)
class RandomForest(Forest):
    """Trains each tree on a Poisson bootstrap sample, splitting at the best midpoint between candidate feature values.

    ``n_bins`` only controls how finely each pass of the split search divides the values of a large node.
    """

    n_bins: int = 64

    def value_lists(
        self, runner: PassRunner, n_rows: int, n_features: int
    ) -> DistinctValues:
        return DistinctValues.of(runner, n_rows, n_features, LISTED_VALUES)

    def edges(
        self, runner: PassRunner, folds: Sequence[int], n_features: int
    ) -> dict[int, np.ndarray]:
        return histograms.compute_bin_edges(runner, folds, n_features, self.n_bins)

    def row_weights(self, tree_id: int | np.ndarray, keys: np.ndarray) -> np.ndarray:
        return draws.poisson(1, self.seed, tree_id, keys).astype(np.uint8)

    def statistics_per_node(self, n_features: int) -> int:
        return (
            2 * n_features
            + self.n_candidates(n_features) * thresholds.N_CHANNELS * self.n_bins
        )

    def enough_varying(self, n_features: int) -> float:
        return n_features - self.n_candidates(n_features) + 1

    def choose(
        self,
        level: _TreeLevel,
        nodes: np.ndarray,
        stats: _NodeStats,
        uniforms: np.ndarray,
    ) -> tuple[np.ndarray, ...]:
        order = np.argsort(uniforms[0])
        n_candidates = self.n_candidates(uniforms.shape[-1])
        # If all candidates are constant in the node, replace the last one with the next non-constant feature.
        first_varying = np.take_along_axis(
            stats.low < stats.high, order, axis=1
        ).argmax(axis=1)
        order[:, n_candidates - 1] = order[
            np.arange(len(order)), np.maximum(first_varying, n_candidates - 1)
        ]
        return level.best_splits(
            nodes, stats.mean, np.ascontiguousarray(order[:, :n_candidates])
        )


@dataclass(frozen=True)
class ExtraTrees(Forest):
    """Trains each tree on all rows, drawing one random threshold per candidate feature from its range in the node."""

    # Rows with similar labels tend to reach the same nodes, so sorting by label improves memory locality.
    row_order = ("label", "key")

    def value_lists(
        self, runner: PassRunner, n_rows: int, n_features: int
    ) -> DistinctValues:
        return DistinctValues([()] * n_features)

    def edges(
        self, runner: PassRunner, folds: Sequence[int], n_features: int
    ) -> dict[int, np.ndarray]:
        return {}

    def row_weights(self, tree_id: int | np.ndarray, keys: np.ndarray) -> np.ndarray:
        return np.ones(len(keys), np.uint8)

    def statistics_per_node(self, n_features: int) -> int:
        return 2 * n_features + 3 * self.n_candidates(n_features)

    def enough_varying(self, n_features: int) -> float:
        return math.inf

    def choose(
        self,
        level: _TreeLevel,
        nodes: np.ndarray,
        stats: _NodeStats,
        uniforms: np.ndarray,
    ) -> tuple[np.ndarray, ...]:
        low = stats.low[:, :-1]
        high = stats.high[:, :-1]
        n_candidates = self.n_candidates(uniforms.shape[-1])
        cuts = (1 - uniforms[1]) * low + uniforms[1] * high
        # Features that are constant in the node are selected only when no others remain.
        candidates = np.argsort(uniforms[0] + (low >= high))[:, :n_candidates]
        cuts = np.take_along_axis(
            np.where((low < cuts) & (cuts < high), cuts, low), candidates, axis=1
        )
        shape = (len(nodes), 3, n_candidates + 1)
        lanes = thresholds.build_candidate_lanes(candidates)
        accumulate = partial(
            _accumulate_split_stats, stats.mean, lanes, np.ascontiguousarray(cuts)
        )
        best_idx = level.ask(
            nodes,
            AggregationSpec(shape, 3, accumulate, partial(_select_best_splits, lanes)),
        )
        return candidates.take(best_idx), cuts.take(best_idx)


@dataclass(frozen=True)
class _ForestBuilder:
    """Trains the forest for one held-out fold."""

    forest: Forest
    fold: int
    n_features: int
    mean: float
    edges: np.ndarray | None
    lists: DistinctValues

    def load(self, batch: Batch) -> Iterator[tuple[_TrainingBlock, None]]:
        train_batch = batch.training(self.fold)
        for rows in train_batch.pieces(BLOCK_ROWS) if len(train_batch.key) else ():
            if self.lists.is_listed.all():
                yield _TrainingBlock(
                    rows.key,
                    rows.label,
                    None,
                    None,
                    self.lists.encode(rows.x),
                    self.lists,
                ), None
            elif self.edges is None:
                codes, lists = DistinctValues.coded(rows.x)
                yield _TrainingBlock(
                    rows.key, rows.label, None, None, np.asfortranarray(codes), lists
                ), None
            else:
                x = np.ascontiguousarray(rows.x)
                codes = self.lists.encode(rows.x)
                yield _TrainingBlock(
                    rows.key, rows.label, x, histograms.to_bins(x, self.edges), codes
                ), None

    def grow_crown(
        self, group_size: int, max_local_rows: float, lockstep: LockstepRunner
    ) -> tuple[np.ndarray, np.ndarray]:
        """Grow the top of each tree, stopping at nodes with at most ``max_local_rows`` samples.

        Returns the nodes, roots first, and a mask of those that can still be split. Each group of trees is a
        separate run, which limits both task duration and the work lost on failure to one group.
        """

        def grow_group(
            tree_ids: np.ndarray, rows: DistributedRows
        ) -> tuple[np.ndarray, np.ndarray]:
            return self._grow(
                trees.create_leaves(tree_ids),
                _DistributedLevel(self.forest, rows, tree_ids, self.lists),
                max_local_rows,
            )

        tables, pending_masks = [], []
        for start in range(0, self.forest.n_trees, group_size):
            tree_ids = np.arange(start, min(start + group_size, self.forest.n_trees))
            nodes, is_pending = lockstep.run(self.load, partial(grow_group, tree_ids))
            tables.append(nodes)
            pending_masks.append(is_pending)
            trees.check_model_size(sum(map(len, tables)))
        top_nodes = trees.concat_node_tables(tables)
        order = np.argsort(top_nodes["depth"], kind="stable")
        return trees.take_nodes(top_nodes, order), np.concatenate(pending_masks)[order]

    def _grow(
        self, nodes: np.ndarray, level: _TreeLevel, max_local_rows: float = 0.0
    ) -> tuple[np.ndarray, np.ndarray]:
        """Split the given leaves and their descendants while they have more than ``max_local_rows`` samples.

        Returns all nodes and a mask of those that can still be split.
        """
        stride = max(
            1,
            thresholds.STATISTICS_PER_PASS // self.forest.numbers_per_node(self.lists),
        )
        start, pending_masks = 0, []
        while n_nodes := len(nodes) - start:
            indices = np.arange(n_nodes)
            results = (
                self._try(nodes[start:], indices[i : i + stride], level, max_local_rows)
                for i in range(0, n_nodes, stride)
            )
            is_pending, split_idx, feature, threshold = map(
                np.concatenate, zip(*results)
            )
            pending_masks.append(is_pending)
            level.descend(n_nodes, split_idx, feature, threshold)
            start, nodes = len(nodes), trees.split_leaves(
                nodes, start + split_idx, feature, threshold
            )
            trees.check_model_size(len(nodes))
        return nodes, np.concatenate(pending_masks)

    def _try(
        self,
        nodes: np.ndarray,
        at: np.ndarray,
        level: _TreeLevel,
        max_local_rows: float,
    ) -> tuple[np.ndarray, ...]:
        """Set the weight and mean of the nodes at indices ``at``, and find splits for those that are large enough.

        Returns a mask of the nodes left pending, and the indices, features and thresholds of the nodes to split.
        """
        is_shallow = nodes["depth"][at] < (self.forest.max_depth or np.inf)
        n_varying = (
            self.forest.enough_varying(self.n_features) if is_shallow.any() else 0
        )
        stats = level.summarise(at, self.n_features, n_varying)
        # A bootstrap sample of a very small table may be empty.
        nodes["weight"][at], nodes["value"][at] = stats.weight, np.where(
            stats.weight > 0, stats.mean, self.mean
        )
        varies = stats.low < stats.high
        can_split = varies[:, -1] & varies[:, :-1].any(axis=1) & is_shallow
        is_large = stats.weight > max_local_rows
        split_idx, stats = at[can_split & is_large], _NodeStats(
            *(field[can_split & is_large] for field in stats)
        )
        if not len(split_idx):
            return can_split, split_idx, split_idx, np.zeros(0)
        tree_ids = nodes["tree_no"][split_idx, None]
        node_ids = nodes["node_no"][split_idx, None]
        uniforms = draws.uniform(
            self.forest.seed,
            tree_ids,
            node_ids,
            np.arange(2 * self.n_features).reshape(2, 1, -1),
        )
        return (
            can_split & ~is_large,
            split_idx,
            *self.forest.choose(level, split_idx, stats, uniforms),
        )

    def finish(
        self, runner: PassRunner, top_nodes: np.ndarray, is_pending: np.ndarray
    ) -> Iterator[DataFrame]:
        """Yield the node table in waves: the top nodes, plus the subtrees grown locally from shuffled rows."""
        trees.check_model_size(len(top_nodes))
        final_records = node_table.to_records(
            top_nodes, np.arange(len(top_nodes)), node_table.TOP_TREE_PART
        ).filter(~is_pending)
        top_df = runner.rows.sparkSession.createDataFrame(
            pa.table(final_records), node_table.NODE_SCHEMA
        ).coalesce(1)
        pending = np.flatnonzero(is_pending)
        wave_dfs = (
            self._subtrees(
                runner,
                top_nodes,
                pending[np.argsort(top_nodes["tree_no"][pending], kind="stable")],
            )
            if len(pending)
            else []
        )
        yield wave_dfs[0].union(top_df) if wave_dfs else top_df
        yield from wave_dfs[1:]

    def _subtrees(
        self, runner: PassRunner, top_nodes: np.ndarray, at: np.ndarray
    ) -> list[DataFrame]:
        sc = runner.rows.sparkSession.sparkContext
        cum_weight = np.cumsum(top_nodes["weight"][at])
        _, bundle_ids = np.unique(cum_weight // ROWS_PER_BUNDLE, return_inverse=True)
        slots = trees.build_slot_index(len(top_nodes), at).astype(np.int32)
        subtree_roots = top_nodes[at]
        part_ids = cum_weight // ROWS_PER_PART
        is_encoded = self.lists.is_listed

        def key_by_bundle(
            wave: range, batches: Iterator[Batch]
        ) -> Iterator[tuple[int, tuple]]:
            first_tree, last_tree = subtree_roots["tree_no"][[wave[0], wave[-1]]]
            wave_slots = np.where(
                (wave.start <= slots) & (slots < wave.stop), slots, -1
            )
            for rows in (batch.training(self.fold) for batch in batches):
                codes = self.lists.encode(rows.x)
                block = _TrainingBlock(
                    rows.key,
                    rows.label,
                    rows.x,
                    None,
                    codes,
                    self.lists if is_encoded.all() else None,
                )
                payload = codes[is_encoded], rows.x[~is_encoded], rows.label
                for tree_id in range(first_tree, last_tree + 1):
                    runs = _route_to_slots(
                        top_nodes,
                        wave_slots,
                        block,
                        _NodeRowGroups.at_root(
                            tree_id, self.forest.row_weights(tree_id, rows.key)
                        ),
                    )
                    sampled = [column.take(runs.rows, axis=-1) for column in payload]
                    columns = *sampled, runs.weight, runs.slots.repeat(runs.sizes)
                    bundles, offsets = np.unique(
                        bundle_ids[runs.slots], return_index=True
                    )
                    for bundle_id, bounds in zip(
                        bundles, pairwise([*runs.firsts[offsets], len(runs.rows)])
                    ):
                        yield bundle_id, [
                            column[..., slice(*bounds)].copy() for column in columns
                        ]

        def grow_subtrees(
            bundles: Iterator[tuple[int, Iterator]],
        ) -> Iterator[pa.RecordBatch]:
            for bundle_id, chunks in bundles:
                encoded, raw, label, weight, slot = (
                    np.concatenate(parts, axis=-1) for parts in zip(*chunks)
                )
                x, codes = (
                    np.zeros((self.n_features, len(label)), dtype)
                    for dtype in (float, np.uint16)
                )
                x[~is_encoded], codes[is_encoded] = raw, encoded
                for feature in np.flatnonzero(is_encoded):
                    x[feature] = self.lists.decode(feature, codes[feature])
                start, end = np.searchsorted(bundle_ids, [bundle_id, bundle_id + 1])
                level = _LocalLevel(
                    _TrainingBlock(None, label, x, None, codes),
                    weight,
                    slot - start,
                    self.lists,
                )
                nodes, _ = self._grow(subtree_roots[start:end].copy(), level)
                descendant_ids = (
                    bundle_id + 1
                ) * node_table.TOP_TREE_NODE_NUMBERS + np.arange(
                    len(nodes) - (end - start)
                )
                yield node_table.to_records(
                    nodes, np.append(at[start:end], descendant_ids), part_ids[start]
                )

        n_samples = top_nodes["weight"].max()
        n_waves = math.ceil(
            cum_weight[-1]
            / (
                n_samples
                * node_table.trees_per_wave(runner.rows.sparkSession, n_samples)
            )
        )
        # Align waves to bundle boundaries so that no bundle spans two waves.
        starts = np.searchsorted(
            bundle_ids,
            bundle_ids[
                np.searchsorted(
                    cum_weight, np.arange(n_waves) * cum_weight[-1] / n_waves
                )
            ],
        )
        n_tasks = max(
            sc.defaultParallelism, math.ceil(cum_weight[-1] / n_waves / _ROWS_PER_TASK)
        )
        n_reducers = int(min(bundle_ids[-1] + 1, n_tasks))
        waves = (range(*bounds) for bounds in pairwise([*np.unique(starts), len(at)]))
        return [
            runner.regroup(
                partial(key_by_bundle, wave),
                grow_subtrees,
                n_reducers,
                node_table.NODE_SCHEMA,
            )
            for wave in waves
        ]


def _route_to_slots(
    top_nodes: np.ndarray,
    slots: np.ndarray,
    block: _TrainingBlock,
    runs: _NodeRowGroups,
) -> _NodeRowGroups:
    """Route rows from the root through the top nodes. Return those that reach a node with a slot, sorted by slot."""
    routed = [runs.renamed(slots)]
    while len(
        (runs := runs.only(top_nodes["feature"][runs.slots] != trees.LEAF)).slots
    ):
        runs = runs.split(
            block, top_nodes["feature"], top_nodes["threshold"], top_nodes["left"]
        )
        routed.append(runs.renamed(slots))
    runs = _NodeRowGroups(*map(np.concatenate, zip(*routed)))
    order = np.argsort(runs.slots)
    sizes = runs.sizes[order]
    row_idx = (runs.firsts[order] - np.cumsum(sizes) + sizes).repeat(sizes) + np.arange(
        len(runs.rows)
    )
    return _NodeRowGroups(
        runs.rows.take(row_idx).astype(np.intp),
        runs.weight.take(row_idx),
        runs.slots[order],
        sizes,
    )


class _DistributedLevel(_TreeLevel):
    """A level distributed across the cluster. A block's state maps each active tree to its ``_NodeRowGroups``."""

    def __init__(
        self,
        forest: Forest,
        rows: DistributedRows,
        tree_ids: np.ndarray,
        lists: DistinctValues,
    ):
        def init_state(block: _TrainingBlock, _: object) -> dict[int, _NodeRowGroups]:
            return {
                tree_id: _NodeRowGroups.at_root(
                    root, forest.row_weights(tree_id, block.key)
                )
                for root, tree_id in enumerate(tree_ids)
            }

        self.forest = forest
        self.rows = rows
        self.tree_of = tree_ids
        self.lists = lists
        rows.move(init_state)

    def _finder(
        self, nodes: np.ndarray
    ) -> Callable[[dict[int, _NodeRowGroups]], Iterator[_NodeRowGroups]]:
        """Return a function that yields a block's rows in the given nodes, one tree at a time."""
        slots = trees.build_slot_index(len(self.tree_of), nodes)
        tree_ids = np.unique(self.tree_of[nodes])
        return lambda state: (
            runs
            for tree_id in tree_ids
            if len((runs := state[tree_id].renamed(slots)).slots)
        )

    def ask(self, nodes: np.ndarray, spec: AggregationSpec) -> np.ndarray:
        find_row_groups = self._finder(nodes)

        def accumulate(
            totals: np.ndarray, block: _TrainingBlock, state: dict[int, _NodeRowGroups]
        ) -> None:
            for runs in find_row_groups(state):
                spec.add(totals, block, runs)

        return np.concatenate(self.rows.ask(spec._replace(add=accumulate)))

    def best_splits(
        self, nodes: np.ndarray, means: np.ndarray, candidates: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        find_row_groups = self._finder(nodes)

        def iter_samples(
            block: _TrainingBlock, state: dict[int, _NodeRowGroups]
        ) -> Iterator[thresholds.Sample]:
            return (_sample(block, runs) for runs in find_row_groups(state))

        search = thresholds.DistributedSplitSearch(
            iter_samples, means, candidates, self.forest.n_bins
        )
        splits = tallies.best_splits(search, self.lists, self.rows)
        return splits["choice"], splits["threshold"]

    def descend(
        self,
        n_nodes: int,
        nodes: np.ndarray,
        feature: np.ndarray,
        threshold: np.ndarray,
    ) -> None:
        self.tree_of = self.tree_of[nodes].repeat(2)
        slots = trees.build_slot_index(n_nodes, nodes)
        left = 2 * np.arange(len(nodes))
        tree_ids = np.unique(self.tree_of)

        def apply_splits(
            block: _TrainingBlock, state: dict[int, _NodeRowGroups]
        ) -> dict[int, _NodeRowGroups]:
            return {
                tree_id: state[tree_id]
                .renamed(slots)
                .split(block, feature, threshold, left)
                for tree_id in tree_ids
            }

        self.rows.move(apply_splits)


class _LocalLevel(_TreeLevel):
    """A level of a few small subtrees held in a single task.

    Nodes with fewer rows than distinct values are searched by sorting instead of with per-value histograms.
    """

    def __init__(
        self,
        block: _TrainingBlock,
        weight: np.ndarray,
        slot: np.ndarray,
        lists: DistinctValues,
    ):
        rows = _sort_rows_by_slot(slot)
        sizes = np.bincount(slot)
        self.block = block
        self.lists = lists
        self.runs = _NodeRowGroups(
            rows, weight.take(rows), np.arange(len(sizes)), sizes
        )

    @cached_property
    def _ranks(self) -> np.ndarray:
        ranks = self.block.codes.astype(np.int32)
        for feature in np.flatnonzero(~self.lists.is_listed):
            ranks[feature] = np.unique(self.block.x[feature], return_inverse=True)[1]
        return ranks

    def _within(self, nodes: np.ndarray) -> _NodeRowGroups:
        return self.runs.renamed(trees.build_slot_index(len(self.runs.slots), nodes))

    def ask(self, nodes: np.ndarray, spec: AggregationSpec) -> np.ndarray:
        return spec.answer(
            spec.measure([(self.block, self._within(nodes))]), slice(None)
        )

    def best_splits(
        self, nodes: np.ndarray, means: np.ndarray, candidates: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        runs = self._within(nodes)
        n_candidates = candidates.shape[1]
        n_cells = len(nodes) * self.lists.most_cells(n_candidates)
        if self.lists.is_listed.all() and n_cells <= len(runs.rows) * n_candidates:
            search = DiscreteSplitSearch(
                lambda *own: [_sample(*own)], means, candidates, self.lists
            )
            splits = self.ask(nodes, search.question())
            return splits["choice"], splits["threshold"]
        x, ranks, label = (
            array.take(runs.rows, axis=-1)
            for array in (self.block.x, self._ranks, self.block.label)
        )
        deviation = (label - runs.per_row(means)) * runs.weight
        results = thresholds.find_sorted_splits(
            x, ranks, deviation, runs.weight, runs.sizes, candidates[runs.slots]
        )
        return tuple(
            array.take(trees.build_slot_index(len(nodes), runs.slots))
            for array in results
        )

    def descend(
        self,
        n_nodes: int,
        nodes: np.ndarray,
        feature: np.ndarray,
        threshold: np.ndarray,
    ) -> None:
        self.runs = self._within(nodes).split(
            self.block, feature, threshold, 2 * np.arange(len(nodes))
        )
