"""Gradient boosting (Friedman, 2001) on exact values, and second-order boosting (Chen and Guestrin, 2016) on bins.

Each tree is fitted to the residuals of the preceding trees. All fold models grow their next tree together, level by
level. Each row tracks its running margin, residual and current node for every model it trains. Statistics are merged
and searched for splits on the executors, one slice per task. Second-order boosting builds histograms only for the
lower-weight child of each split, and derives the sibling's by histogram subtraction.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np

from foldwise.models import histograms, tallies, trees
from foldwise.models.base import Learner, Model, ModelParameters, FitProgress
from foldwise.models.histograms import SiblingSubtraction
from foldwise.models.lockstep import (
    LockstepRunner,
    StateUpdate,
    AggregationSpec,
    DistributedRows,
)
from foldwise.models.passes import Batch, PassRunner, spread, choose_task_count
from foldwise.models.tallies import DistinctValues
from foldwise.models.thresholds import (
    STATISTICS_PER_PASS,
    Sample,
    DistributedSplitSearch,
)
from foldwise.models.training_set import TrainingSet
from foldwise.models.trees import LEAF, Router, TreeModel

# Minimum feature values per task, across all models. Below this, exchanging histograms costs more than building them.
MIN_TASK_VALUES = 80_000
# Feature values per block, sized so that a pass's temporary arrays fit in the CPU cache.
BLOCK_VALUES = 2**18
# Maximum (row, model) pairs per binned block at any feature count, since bins are read one or two features at a time.
BINNED_PAIRS = 2**17
# Above this many pairs each model gets its own block, so that a block's rows span fewer nodes.
SHARED_PAIRS = 2**16
# With few splits and this many pairs per split, a block evaluates every split on all pairs instead of per-pair lookups.
_FEW_SPLITS, _PAIRS_PER_TEST = 16, 2**11
# Depth is capped because the number of histograms doubles with each level.
MAX_DEPTH = 12


class _TrainingBlock(NamedTuple):
    """A block of (row, ``model``) training pairs. ``label``, ``codes`` and ``bins`` have one column per pair.

    The raw values ``x`` and each pair's ``row`` index into them are only needed to find exact thresholds for features
    without a list of distinct values.
    """

    label: np.ndarray
    x: np.ndarray | None
    codes: np.ndarray | None
    row: np.ndarray | None
    model: np.ndarray
    bins: np.ndarray | None


class _BlockState(NamedTuple):
    """State per (row, model) pair: the margin from completed trees, the residual, and the node in the current tree."""

    margin: np.ndarray
    residual: np.ndarray
    node: np.ndarray


def _build_routing_update(
    nodes: np.ndarray, first_child: int, lists: DistinctValues, n_bins: int | None
) -> StateUpdate:
    """Build an update that routes pairs to the child nodes starting at ``first_child``, by bin, code or raw value."""
    is_split = nodes["feature"] != LEAF
    feature = np.where(is_split, nodes["feature"], 0).astype(int)
    threshold = np.where(is_split, nodes["threshold"], np.inf)
    left = np.where(is_split, nodes["left"], np.arange(len(nodes))).astype(
        np.min_scalar_type(len(nodes))
    )

    def route_by_value(block: _TrainingBlock, state: _BlockState) -> _BlockState:
        node_ids = state.node.astype(np.intp)
        value = block.x.take((feature * block.x.shape[1]).take(node_ids) + block.row)
        return state._replace(
            node=left.take(node_ids) + (value > threshold.take(node_ids))
        )

    def route_by_code(
        code_threshold: np.ndarray, block: _TrainingBlock, state: _BlockState
    ) -> _BlockState:
        node_ids = state.node.astype(np.intp)
        return state._replace(
            node=left.take(node_ids)
            + (gather(block.codes, node_ids) >= code_threshold.take(node_ids))
        )

    def gather(matrix: np.ndarray, node_ids: np.ndarray) -> np.ndarray:
        flat_indices = (feature * len(node_ids)).take(node_ids)
        flat_indices += np.arange(len(node_ids))
        return matrix.take(flat_indices)

    if not n_bins:
        return (
            partial(route_by_code, lists.count_up_to(feature, threshold))
            if lists.is_listed.all()
            else route_by_value
        )
    children = left[:, None] + (np.arange(n_bins) > threshold[:, None])
    children[:, histograms.MISSING_BIN] += is_split & ~nodes["missing_left"]
    new_splits = np.flatnonzero(is_split & (nodes["left"] >= first_child))

    def route_by_masks(
        splits: np.ndarray, block: _TrainingBlock, state: _BlockState
    ) -> _BlockState:
        goes_right = np.zeros(len(state.node), bool)
        for split in splits.tolist():
            bins = block.bins[feature[split]]
            right_mask = bins > int(threshold[split])
            if not nodes["missing_left"][split]:
                right_mask |= bins == histograms.MISSING_BIN
            right_mask &= state.node == split
            goes_right |= right_mask
        return state._replace(node=left.take(state.node) + goes_right)

    def route_by_bin(block: _TrainingBlock, state: _BlockState) -> _BlockState:
        model_ids = nodes["tree_no"][new_splits]
        splits = new_splits[
            (block.model[0] <= model_ids) & (model_ids <= block.model[-1])
        ]
        if len(splits) <= min(_FEW_SPLITS, len(block.model) // _PAIRS_PER_TEST):
            return route_by_masks(splits, block, state)
        node_ids = state.node.astype(np.intp)
        flat_indices = state.node.astype(
            np.min_scalar_type(children.size)
        ) * n_bins + gather(block.bins, node_ids)
        return state._replace(node=children.take(flat_indices))

    return route_by_bin


def _select_active_pairs(
    slots: np.ndarray, state: _BlockState
) -> tuple[np.ndarray, ...]:
    """Return the indices, slots and residuals of the pairs whose current node has a slot."""
    slot = slots.take(state.node)
    if (is_active := slot >= 0).all():
        return np.arange(len(slot)), slot, state.residual
    pairs = np.flatnonzero(is_active)
    return pairs, slot.take(pairs), state.residual.take(pairs)


def _sum_node_derivatives(rows: DistributedRows, nodes: np.ndarray) -> np.ndarray:
    """Sum the residuals and log-loss Hessians of the rows in each node of the completed trees."""

    def accumulate(totals: np.ndarray, _: _TrainingBlock, state: _BlockState) -> None:
        for channel, values in enumerate(
            (state.residual, _log_loss_hessian(state.residual))
        ):
            totals[0, channel] += np.bincount(state.node, values, len(nodes))

    (sums,) = rows.ask(
        AggregationSpec(
            (1, 2, len(nodes)), 2, accumulate, lambda totals, _: totals[0].T
        )
    )
    for depth in reversed(range(nodes["depth"].max())):
        parents = np.flatnonzero((nodes["depth"] == depth) & (nodes["feature"] != LEAF))
        sums[parents] = sums[nodes["left"][parents]] + sums[nodes["left"][parents] + 1]
    return sums


def _log_loss_hessian(residual: np.ndarray) -> np.ndarray:
    """Return the second derivative of the log loss. The absolute residual is the probability of the wrong class."""
    error_prob = np.abs(residual)
    return error_prob * (1.0 - error_prob)


@dataclass(frozen=True)
class Boosting(Learner):
    """Gradient-boosted trees for squared error or log loss, initialised with the training mean or its log-odds.

    Leaf values always use a Newton step. By default, splits minimise the squared error of the residuals over all
    midpoints of a node's values, and ``n_bins`` only guides the search. With ``second_order``, splits maximise the
    second-order gain over the edges of ``n_bins`` bins and learn a default direction for missing values. A checkpoint
    is yielded every ``trees_per_draft`` trees.
    """

    is_classifier: bool
    n_trees: int
    max_depth: int
    learning_rate: float
    second_order: bool = False
    leaf_penalty: float = 0.0
    min_child_weight: float = 1.0
    n_bins: int = histograms.MAX_BINS
    trees_per_draft: int = 40

    def __post_init__(self) -> None:
        if (
            min(self.n_trees, self.trees_per_draft) < 1
            or not 1 <= (self.max_depth or 0) <= MAX_DEPTH
        ):
            raise ValueError(
                f"boosting needs at least one tree, and a depth of at least 1 and at most {MAX_DEPTH}"
            )

    @property
    def routes_missing(self) -> bool:
        return self.second_order

    def settings(self) -> dict:
        return {
            name: value
            for name, value in super().settings().items()
            if name not in ("n_trees", "trees_per_draft")
        }

    @property
    def n_steps(self) -> int:
        return self.n_trees

    def fit_each(
        self, data: TrainingSet, folds: Sequence[int]
    ) -> Iterator[tuple[int, Model]]:
        with closing(self.fit_in_steps(data, folds, {})) as steps:
            yield from ((step.fold, step.model) for step in steps if step.is_finished)

    def fit_in_steps(
        self, data: TrainingSet, folds: Sequence[int], checkpoints: Mapping[int, Model]
    ) -> Iterator[FitProgress]:
        rows = data.numeric_rows(folds)
        n_features = len(data.features)
        models = {
            fold: checkpoints.get(fold) or self._without_trees(data, fold)
            for fold in folds
        }
        # For each model, a binned row caches a label, a margin, a residual and one byte per feature.
        cached_values = (
            len(folds) * (3 + n_features / 8) if self.second_order else math.inf
        )
        n_tasks = choose_task_count(
            rows,
            data.n_train(*folds),
            MIN_TASK_VALUES / (len(folds) * n_features),
            cached_values,
        )
        with PassRunner(*spread(rows, n_tasks)) as runner:
            lists = self._value_lists(runner, data, folds)
            edges = (
                {}
                if lists.is_listed.all()
                else histograms.compute_bin_edges(
                    runner, folds, n_features, self.n_bins
                )
            )
            # A run interrupted while saving can leave checkpoints with different tree counts.
            for n_fitted in sorted({model.n_trees for model in models.values()}):
                model_group = {
                    fold: model
                    for fold, model in models.items()
                    if model.n_trees == n_fitted
                }
                yield from self._boost(runner, model_group, edges, lists, n_fitted)

    def _value_lists(
        self, runner: PassRunner, data: TrainingSet, folds: Sequence[int]
    ) -> DistinctValues:
        """Select features to aggregate by distinct value, capped so the widest level of all models fits in one pass."""
        if self.second_order:
            return DistinctValues([()] * len(data.features))
        max_total_values = STATISTICS_PER_PASS // (len(folds) * 2**self.max_depth)
        return DistinctValues.of(
            runner, data.n_train(*folds), len(data.features), max_total_values
        )

    def _boost(
        self,
        runner: PassRunner,
        models: dict[int, TreeModel],
        edges: dict[int, np.ndarray],
        lists: DistinctValues,
        n_fitted: int,
    ) -> Iterator[FitProgress]:
        n_features = len(lists.sizes)
        with LockstepRunner(runner) as lockstep:
            for first_tree in range(n_fitted, self.n_trees, self.trees_per_draft):
                tree_ids = range(
                    first_tree, min(first_tree + self.trees_per_draft, self.n_trees)
                )
                ensembles = {
                    fold: (model.bias, Router(model.nodes, n_features))
                    for fold, model in models.items()
                }
                load, grow = partial(self._load, ensembles, edges, lists), partial(
                    self._grow, tree_ids, len(models), lists
                )
                # Binned rows are small, so caching them is cheaper than routing them through all earlier trees again.
                cache_rows = self.second_order and tree_ids.stop < self.n_trees
                for fold, nodes in zip(models, lockstep.run(load, grow, cache_rows)):
                    if self.second_order:
                        histograms.unbin_thresholds(nodes, edges[fold])
                    nodes = trees.concat_node_tables([models[fold].nodes, nodes])
                    trees.check_model_size(len(nodes))
                    models[fold] = self._model(
                        models[fold].features, nodes, models[fold].bias
                    )
                    yield FitProgress(
                        fold, models[fold], tree_ids.stop, tree_ids.stop == self.n_trees
                    )

    def _load(
        self,
        ensembles: dict[int, tuple[float, Router]],
        edges: dict[int, np.ndarray],
        lists: DistinctValues,
        batch: Batch,
    ) -> Iterator[tuple[_TrainingBlock, _BlockState]]:
        """Yield training blocks and their state, with margins initialised from each model's existing trees."""
        n_rows = max(
            BLOCK_VALUES // (len(batch.x) * len(ensembles)),
            2**self.max_depth * self.n_bins,
        )
        for chunk in batch.pieces(BINNED_PAIRS if self.second_order else n_rows):
            parts, bins = [], []
            for model_id, (fold, (bias, router)) in enumerate(ensembles.items()):
                row_indices = np.flatnonzero(chunk.fold != fold).astype(np.int32)
                x = chunk.x.take(row_indices, axis=1)
                margin = np.full(len(row_indices), bias, float)
                for leaf in router.leaves(trees.to_routing_matrix(x)):
                    margin += router.value.take(leaf)
                model_ids = np.full(
                    len(row_indices), model_id, np.min_scalar_type(len(ensembles))
                )
                parts.append((row_indices, model_ids, margin))
                if edges:
                    bins.append(histograms.to_bins(x, edges[fold]))
            row_indices, model_ids, margin = map(np.concatenate, zip(*parts))
            if len(row_indices) and self.second_order:
                columns = (
                    chunk.label.take(row_indices),
                    model_ids,
                    np.hstack(bins),
                    margin,
                )
                boundaries = (
                    np.flatnonzero(np.diff(model_ids)) + 1
                    if len(row_indices) > SHARED_PAIRS
                    else []
                )
                for label, model_ids, block_bins, margin in zip(
                    *(np.split(col, boundaries, axis=-1) for col in columns)
                ):
                    block = _TrainingBlock(
                        label,
                        None,
                        None,
                        None,
                        model_ids,
                        np.ascontiguousarray(block_bins),
                    )
                    yield block, self._at_roots(block, margin)
            elif len(row_indices):
                codes = (
                    lists.encode(chunk.x).take(row_indices, axis=1)
                    if lists.is_listed.any()
                    else None
                )
                block = _TrainingBlock(
                    chunk.label.take(row_indices), None, codes, None, model_ids, None
                )
                if edges:
                    block = block._replace(
                        x=np.ascontiguousarray(chunk.x),
                        row=row_indices,
                        bins=np.hstack(bins),
                    )
                yield block, self._at_roots(block, margin)

    def _at_roots(self, block: _TrainingBlock, margin: np.ndarray) -> _BlockState:
        prediction = 0.5 + 0.5 * np.tanh(0.5 * margin) if self.is_classifier else margin
        return _BlockState(margin, block.label - prediction, block.model)

    def _add_leaves(
        self, values: np.ndarray, block: _TrainingBlock, state: _BlockState
    ) -> _BlockState:
        return self._at_roots(block, state.margin + values.take(state.node))

    def _grow(
        self,
        tree_ids: range,
        n_models: int,
        lists: DistinctValues,
        rows: DistributedRows,
    ) -> list[np.ndarray]:
        """Grow the trees in ``tree_ids`` and return one node table per model."""
        rounds = [self._next_trees(rows, n_models, lists) for _ in tree_ids]
        nodes = trees.concat_node_tables(rounds)
        model_ids = nodes["tree_no"].copy()
        nodes["tree_no"] = np.repeat(tree_ids, [len(table) for table in rounds])
        return [
            trees.take_nodes(nodes, np.flatnonzero(model_ids == model_id))
            for model_id in range(n_models)
        ]

    def _next_trees(
        self, rows: DistributedRows, n_models: int, lists: DistinctValues
    ) -> np.ndarray:
        """Grow one tree per model, with the model index as its ``tree_no``, and add its leaf values to the margins."""
        frontier = np.arange(n_models)
        means = np.zeros(n_models)
        nodes = trees.create_leaves(frontier)
        binned_search = partial(self._binned_splits, n_features=len(lists.sizes))
        search = (
            binned_search
            if self.second_order
            else partial(self._exact_splits, lists=lists)
        )
        for _ in range(self.max_depth):
            splits = search(rows, trees.build_slot_index(len(nodes), frontier), means)
            first_child = len(nodes)
            parents = frontier[splits["gains"]]
            accepted = splits.compress(splits["gains"])
            nodes = trees.split_leaves(
                nodes, parents, accepted["choice"], accepted["threshold"]
            )
            sums = histograms.child_sums(accepted)
            nodes["missing_left"][parents] = accepted["missing_left"]
            nodes["value"][frontier], nodes["value"][first_child:] = self._steps(
                splits["totals"]
            ), self._steps(sums)
            rows.move(
                _build_routing_update(
                    nodes,
                    first_child,
                    lists,
                    self.n_bins if self.second_order else None,
                )
            )
            splittable = np.flatnonzero(sums[:, 1] >= 2 * self.min_child_weight)
            if not len(splittable):
                break
            frontier = first_child + splittable
            means = sums[splittable, 0] / sums[splittable, 1]
            if self.second_order:
                siblings = SiblingSubtraction.of(
                    np.flatnonzero(splits["gains"]), sums[:, 1], splittable, first_child
                )
                search = partial(binned_search, siblings=siblings)
        if self.is_classifier and not self.second_order:
            nodes["value"] = self._steps(_sum_node_derivatives(rows, nodes))
        rows.move(partial(self._add_leaves, nodes["value"].copy()))
        return nodes

    def _binned_splits(
        self,
        rows: DistributedRows,
        slots: np.ndarray,
        means: np.ndarray,
        n_features: int,
        siblings: SiblingSubtraction | None = None,
    ) -> np.ndarray:
        histogram_slots = (
            trees.build_slot_index(len(slots), siblings.lighter) if siblings else slots
        )
        histogram_slots = histogram_slots.astype(
            np.min_scalar_type(-len(histogram_slots))
        )

        def accumulate(
            totals: np.ndarray, block: _TrainingBlock, state: _BlockState
        ) -> None:
            pairs, slot, residual = _select_active_pairs(histogram_slots, state)
            derivatives = residual, (
                _log_loss_hessian(residual) if self.is_classifier else None
            )
            bins = (
                block.bins
                if len(pairs) == len(block.model)
                else block.bins.take(pairs, axis=1)
            )
            histograms.accumulate_histograms(totals, slot, bins, derivatives)

        def find_splits(totals: np.ndarray, _: slice) -> np.ndarray:
            return histograms.find_best_splits(
                totals, self.leaf_penalty, self.min_child_weight
            )

        spec = AggregationSpec(
            (n_features * len(means), 2, self.n_bins),
            2,
            accumulate,
            find_splits,
            is_kept=True,
        )
        if siblings:
            spec = spec._replace(
                n_measured=n_features * len(siblings.lighter),
                complete=siblings.complete,
            )
        return histograms.best_splits(
            np.concatenate(rows.ask(spec)), len(means), self.leaf_penalty
        )

    def _exact_splits(
        self,
        rows: DistributedRows,
        slots: np.ndarray,
        means: np.ndarray,
        lists: DistinctValues,
    ) -> np.ndarray:
        def iter_samples(block: _TrainingBlock, state: _BlockState) -> Iterator[Sample]:
            pairs, slot, residual = _select_active_pairs(slots, state)
            if len(pairs):
                row_indices = (
                    None if block.x is None else block.row.take(pairs).astype(np.intp)
                )
                weight = np.broadcast_to(1.0, len(pairs))
                indexer = slice(None) if len(pairs) == len(block.model) else pairs
                yield Sample(
                    block.x,
                    row_indices,
                    block.bins,
                    pairs,
                    slot,
                    residual,
                    weight,
                    block.codes,
                    indexer,
                )

        candidates = np.tile(np.arange(len(lists.sizes)), (len(means), 1))
        search = DistributedSplitSearch(
            iter_samples, means, candidates, self.n_bins, self.min_child_weight
        )
        return tallies.best_splits(search, lists, rows)

    def _steps(self, sums: np.ndarray) -> np.ndarray:
        """Compute leaf values (scaled Newton steps) from the residual and Hessian sums."""
        hessian = sums[:, 1] + self.leaf_penalty
        return (
            self.learning_rate * sums[:, 0] / np.where(hessian > 1e-12, hessian, np.inf)
        )

    def restore(self, params: ModelParameters) -> TreeModel:
        return self._model(params.feature_names, trees.read_nodes(params), params.bias)

    def _without_trees(self, data: TrainingSet, fold: int) -> TreeModel:
        mean = data.label_mean(fold)
        bias = math.log(mean / (1 - mean)) if self.is_classifier else mean
        return self._model(data.features, trees.create_leaves([]), bias)

    def _model(
        self, features: tuple[str, ...], nodes: np.ndarray, bias: float
    ) -> TreeModel:
        return TreeModel(
            features,
            nodes,
            bias,
            log_odds=self.is_classifier,
            routes_missing=self.routes_missing,
        )
