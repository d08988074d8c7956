"""Tree ensembles stored as flat node tables and scored in Arrow batches.

The children of a split are adjacent in the table, starting at index ``left``. Node 1 is the root of a tree, and
until node numbers wrap around, node n has children 2n and 2n + 1. A row goes left if its value is less than or
equal to the threshold.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, expr, lit, when

from foldwise.functions.numeric import (
    all_finite_sql,
    array_softplus,
    feature_sql,
    sigmoid,
)
from foldwise.models.base import Model, ModelParameters
from foldwise.runtime import ship_package

LEAF = -1
NODE_DTYPE = np.dtype(
    [
        ("tree_no", "i4"),
        ("left", "i4"),
        ("feature", "i4"),
        ("depth", "u2"),
        ("missing_left", "?"),
        ("node_no", "i8"),
        ("threshold", "f8"),
        ("value", "f8"),
        ("weight", "f8"),
    ],
    align=True,
)
# Models are broadcast for scoring at 32 bytes per node. Training fails if a model exceeds this limit.
MAX_MODEL_NODES = 2**24
_ROUTING_BATCH_SIZE = 12_000
# With at least this many rows, evaluating every split in a tree's top levels is faster than per-row lookups.
_MANY_ROWS, _TOP_LEVELS = 4_000, 3
_TOP_NODES = 2**_TOP_LEVELS - 1
# Beyond level 62, node numbers wrap around modulo this prime and serve only as identifiers.
_NODE_NUMBER_MODULUS = 2**62 - 57
_MAX_SAVED_NUMBER_DEPTH = 30


def check_model_size(n_nodes: int) -> None:
    if n_nodes > MAX_MODEL_NODES:
        raise ValueError(
            f"a model of {n_nodes} nodes exceeds {MAX_MODEL_NODES}; use fewer trees or a lower max_depth"
        )


def create_leaves(tree_no, node_no=1, value=0.0, weight=0.0) -> np.ndarray:
    leaves = np.zeros(np.size(tree_no), NODE_DTYPE)
    leaves["tree_no"], leaves["node_no"], leaves["feature"] = tree_no, node_no, LEAF
    leaves["value"], leaves["weight"] = value, weight
    return leaves


def child_numbers(parents: np.ndarray) -> np.ndarray:
    return (2 * (parents["node_no"][:, None] % _NODE_NUMBER_MODULUS) + (0, 1)).ravel()


def split_leaves(
    nodes: np.ndarray, at: np.ndarray, feature: np.ndarray, threshold: np.ndarray
) -> np.ndarray:
    """Return a new node table with the leaves at indices ``at`` split and their children appended."""
    expanded = np.zeros(len(nodes) + 2 * len(at), NODE_DTYPE)
    # Use a byte view to copy the nodes in bulk rather than field by field.
    expanded[: len(nodes)].view(np.uint8)[:] = np.ascontiguousarray(
        nodes, NODE_DTYPE
    ).view(np.uint8)
    parents = nodes.take(at)
    children = expanded[len(nodes) :]
    expanded["feature"][at], expanded["threshold"][at] = feature, threshold
    expanded["left"][at] = np.arange(len(nodes), len(expanded), 2)
    children["tree_no"], children["node_no"] = parents["tree_no"].repeat(
        2
    ), child_numbers(parents)
    children["feature"], children["depth"] = LEAF, parents["depth"].repeat(2) + 1
    return expanded


def concat_node_tables(tables: Sequence[np.ndarray]) -> np.ndarray:
    """Concatenate node tables, offsetting their child indices."""
    sizes = np.array([len(table) for table in tables])
    nodes = np.concatenate(tables, dtype=NODE_DTYPE)
    nodes["left"] += np.where(
        nodes["feature"] == LEAF, 0, (np.cumsum(sizes) - sizes).repeat(sizes)
    )
    return nodes


def build_slot_index(n_nodes: int, at: np.ndarray) -> np.ndarray:
    """Map each node index to its position in ``at``, or -1 if it is absent."""
    slots = np.full(n_nodes, -1)
    slots[at] = np.arange(len(at))
    return slots


def take_nodes(nodes: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Select and reindex the nodes at ``indices``, which must cover whole trees and keep siblings adjacent."""
    new_indices = np.zeros(len(nodes), np.int32)
    new_indices[indices] = np.arange(len(indices))
    selected = nodes.take(indices)
    selected["left"] = np.where(
        selected["feature"] == LEAF, 0, new_indices[selected["left"]]
    )
    return selected


def sort_nodes(nodes: np.ndarray) -> np.ndarray:
    return take_nodes(
        nodes, np.lexsort((nodes["node_no"], nodes["depth"], nodes["tree_no"]))
    )


def link_nodes(nodes: np.ndarray, left_numbers: np.ndarray) -> np.ndarray:
    """Build a node table from unordered nodes, given the node number of each split's left child."""
    tree_keys = nodes["tree_no"].astype(np.int64) << 32
    order = np.argsort(tree_keys + nodes["node_no"], kind="stable")
    sorted_keys = (tree_keys + nodes["node_no"])[order]

    def find_indices(lookup_keys: np.ndarray) -> np.ndarray:
        positions = np.searchsorted(sorted_keys, lookup_keys).clip(
            max=len(sorted_keys) - 1
        )
        if (sorted_keys[positions] != lookup_keys).any():
            raise ValueError("a saved tree lacks its root or a child of a split")
        return order[positions]

    level = find_indices(np.unique(tree_keys) + 1)
    visited = np.zeros(len(nodes), bool)
    while len(level):
        if visited[level].any():
            raise ValueError("a saved tree reaches one of its nodes twice")
        visited[level] = True
        splits = level[nodes["feature"][level] != LEAF]
        level = find_indices(
            ((tree_keys[splits] + left_numbers[splits])[:, None] + (0, 1)).ravel()
        )
        nodes["left"][splits], nodes["depth"][level] = (
            level[::2],
            nodes["depth"][splits].repeat(2) + 1,
        )
    return take_nodes(nodes, order[visited[order]])


class Router:
    """Vectorised traversal of many trees for many rows.

    Leaves point to themselves, so unbalanced trees need no special handling.

    ``columns`` has one row per feature. If ``n_features`` is given, ``columns`` must come from
    ``to_routing_matrix``, and each split reads the copy that matches its missing-value direction.
    """

    def __init__(self, nodes: np.ndarray, n_features: int = 0):
        is_split = nodes["feature"] != LEAF
        self.left = np.where(is_split, nodes["left"], np.arange(len(nodes)))
        self.column = np.where(
            is_split, nodes["feature"] + n_features * ~nodes["missing_left"], 0
        )
        self.threshold = np.where(
            is_split, np.minimum(nodes["threshold"], np.finfo(float).max), np.inf
        )
        self.value = nodes["value"].copy()
        self.roots = np.flatnonzero(nodes["depth"] == 0)
        tree_numbers = np.unique(nodes["tree_no"])
        self.depths = np.zeros(len(tree_numbers), int)
        np.maximum.at(
            self.depths,
            np.searchsorted(tree_numbers, nodes["tree_no"]),
            nodes["depth"].astype(int),
        )

    def descend(self, at: np.ndarray, columns: np.ndarray, n_steps: int) -> np.ndarray:
        n_rows = columns.shape[1]
        values = columns.ravel()
        row_idx = np.arange(n_rows)
        for _ in range(n_steps):
            at = self.left.take(at) + (
                values.take(self.column.take(at) * n_rows + row_idx)
                > self.threshold.take(at)
            )
        return at

    @cached_property
    def _tops(self) -> tuple[np.ndarray, np.ndarray]:
        """Each tree's top-level nodes, and a lookup table from a bitmask of split outcomes to the node reached."""
        nodes = [self.roots]
        bitmasks = np.arange(2**_TOP_NODES)
        heap_idx = 0
        for i in range(_TOP_NODES):
            left = self.left[nodes[i]]
            nodes += left, left + (self.threshold[nodes[i]] < np.inf)
        for _ in range(_TOP_LEVELS):
            heap_idx = 2 * heap_idx + 1 + (bitmasks >> heap_idx & 1)
        node_indices = np.stack(nodes, axis=1)
        return node_indices[:, :_TOP_NODES], node_indices.take(heap_idx, axis=1)

    def _pattern(self, top_nodes: np.ndarray, columns: np.ndarray) -> np.ndarray:
        """Return a bitmask per row, with a bit set for each node where the row would go right."""
        bitmask = np.zeros(columns.shape[1], np.uint8)
        for node in top_nodes[::-1]:
            bitmask += bitmask
            bitmask += (columns[self.column[node]] > self.threshold[node]).view(
                np.uint8
            )
        return bitmask

    def leaves(
        self, columns: np.ndarray, trees: slice = slice(None)
    ) -> Iterator[np.ndarray]:
        """Yield the node table index of every row's leaf, for each tree in order."""
        roots = self.roots[trees]
        depths = self.depths[trees]
        if columns.shape[1] >= _MANY_ROWS:
            for top_nodes, lookup, depth in zip(
                *(array[trees] for array in self._tops), depths
            ):
                yield self.descend(
                    lookup.take(self._pattern(top_nodes, columns)),
                    columns,
                    depth - _TOP_LEVELS,
                )
            return
        batch_size = max(1, _ROUTING_BATCH_SIZE // max(columns.shape[1], 1))
        for start in range(0, len(roots), batch_size):
            root_idx = roots[start : start + batch_size]
            node_idx = self.left[root_idx, None] + (
                columns[self.column[root_idx]] > self.threshold[root_idx, None]
            )
            yield from self.descend(
                node_idx, columns, depths[start : start + batch_size].max() - 1
            )


def to_routing_matrix(features: Sequence[pa.Array | np.ndarray]) -> np.ndarray:
    """Stack two copies of the features, with missing values set to -inf in the first and +inf in the second."""
    x = np.stack([np.asarray(values) for values in features])
    return np.concatenate([np.fmax(x, -np.inf), np.fmin(x, np.inf)])


def _input_columns(features: Sequence[str]) -> list[Column]:
    return [expr(feature_sql(name)) for name in features] or [lit(0.0)]


def _log_loss(margin: np.ndarray, label: np.ndarray) -> np.ndarray:
    return array_softplus((1 - 2 * label) * margin)


def _squared_error(margin: np.ndarray, label: np.ndarray) -> np.ndarray:
    return (margin - label) ** 2


@dataclass(frozen=True, eq=False)
class TreeModel(Model):
    """A forest (mean of the tree outputs) or a boosted model (bias plus their sum, as a raw value or log-odds)."""

    features: tuple[str, ...]
    nodes: np.ndarray
    bias: float = 0.0
    averaged: bool = False
    log_odds: bool = False
    routes_missing: bool = False

    @property
    def n_trees(self) -> int:
        return int(np.count_nonzero(self.nodes["depth"] == 0))

    @property
    def depth(self) -> int:
        return int(self.nodes["depth"].max(initial=0))

    def share_router(self, spark: SparkSession) -> Broadcast:
        check_model_size(len(self.nodes))
        ship_package(spark)
        return spark.sparkContext.broadcast(Router(self.nodes, len(self.features)))

    def with_score(self, df: DataFrame, name: str = "score") -> DataFrame:
        return self.with_scores(df, {name: self})

    @classmethod
    def with_scores(cls, df: DataFrame, models: Mapping[str, TreeModel]) -> DataFrame:
        """Add a score column per model using a single UDF, since each task starts a Python worker per UDF."""
        feature_names = list(
            dict.fromkeys(name for model in models.values() for name in model.features)
        )
        broadcast_routers = [
            model.share_router(df.sparkSession) for model in models.values()
        ]
        feature_indices = [
            [feature_names.index(name) for name in model.features] or [0]
            for model in models.values()
        ]
        fields = [f"total{i}" for i in range(len(models))]

        def sum_leaf_values(*features: pa.Array) -> pa.Array:
            totals = np.zeros((len(broadcast_routers), len(features[0])))
            for total, broadcast_router, indices in zip(
                totals, broadcast_routers, feature_indices
            ):
                for leaf_idx in broadcast_router.value.leaves(
                    to_routing_matrix([features[i] for i in indices])
                ):
                    total += broadcast_router.value.value.take(leaf_idx)
            return pa.StructArray.from_arrays(list(totals), fields)

        # Marked non-deterministic only to stop a downstream filter on the score from re-evaluating the trees.
        sum_udf = arrow_udf(
            sum_leaf_values, ", ".join(f"{field} double" for field in fields)
        ).asNondeterministic()
        scores = {
            name: model._score(col("_totals")[field])
            for (name, model), field in zip(models.items(), fields)
        }
        return (
            df.withColumn("_totals", sum_udf(*_input_columns(feature_names)))
            .withColumns(scores)
            .drop("_totals")
        )

    def _score(self, total: Column) -> Column:
        score = total / self.n_trees if self.averaged else self.bias + total
        if self.log_odds:
            score = sigmoid(score)
        if not self.routes_missing:
            score = when(expr(all_finite_sql(self.features)), score)
        return score

    def first_trees(self, n_trees: int) -> TreeModel:
        """Return a copy of the model truncated to its first ``n_trees`` trees."""
        if not 1 <= n_trees <= self.n_trees:
            raise ValueError(f"cannot keep {n_trees} of {self.n_trees} trees")
        last_tree_no = np.unique(self.nodes["tree_no"])[n_trees - 1]
        return replace(
            self,
            nodes=take_nodes(
                self.nodes, np.flatnonzero(self.nodes["tree_no"] <= last_tree_no)
            ),
        )

    def staged_losses(
        self, df: DataFrame, label: Column, held_out: Column
    ) -> DataFrame:
        """Compute ``train_loss`` and ``valid_loss`` at each boosting stage, from ``n_trees`` = 0, in one scan.

        The loss is mean log loss for classifiers and mean squared error for regressors. It is null for an empty set.
        """
        broadcast_router = self.share_router(df.sparkSession)
        bias = self.bias
        loss_fn = _log_loss if self.log_odds else _squared_error

        def sum_losses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            router = broadcast_router.value
            sums = np.zeros((len(router.roots) + 1, 2))
            row_counts = np.zeros(2)
            for batch in batches:
                y_true, is_held_out = (
                    values.to_numpy(zero_copy_only=False)
                    for values in batch.columns[:2]
                )
                masks = np.stack([~is_held_out, is_held_out]).astype(float)
                margin = np.full(len(y_true), bias, float)
                row_counts += masks.sum(axis=1)
                sums[0] += masks @ loss_fn(margin, y_true)
                for stage, leaf_idx in enumerate(
                    router.leaves(to_routing_matrix(batch.columns[2:])), 1
                ):
                    margin += router.value[leaf_idx]
                    sums[stage] += masks @ loss_fn(margin, y_true)
            arrays = [
                np.arange(len(sums), dtype=np.int32),
                *sums.T,
                *np.tile(row_counts, (len(sums), 1)).T,
            ]
            yield pa.record_batch(
                arrays, ["n_trees", "train", "valid", "n_train", "n_valid"]
            )

        return (
            df.select(
                label.cast("double").alias("label"),
                held_out.alias("held_out"),
                *_input_columns(self.features),
            )
            .toDF("label", "held_out", *(f"x{i}" for i in range(len(self.features))))
            .mapInArrow(
                sum_losses,
                "n_trees int, train double, valid double, n_train double, n_valid double",
            )
            .groupBy("n_trees")
            .agg(
                expr("try_divide(sum(train), sum(n_train)) AS train_loss"),
                expr("try_divide(sum(valid), sum(n_valid)) AS valid_loss"),
            )
        )

    def staged_rmse(self, df: DataFrame, label: Column, held_out: Column) -> DataFrame:
        """Compute a boosted regressor's ``train_rmse`` and ``valid_rmse`` for each value of ``n_trees``."""
        losses_df = self.staged_losses(df, label, held_out)
        return losses_df.selectExpr(
            "n_trees",
            "sqrt(train_loss) AS train_rmse",
            "sqrt(valid_loss) AS valid_rmse",
        )

    def parameters(self, files: str) -> ModelParameters:
        nodes = self.nodes
        is_leaf = self.nodes["feature"] == LEAF
        numbers = nodes["node_no"].astype(np.int32)
        left_numbers = None
        if self.depth > _MAX_SAVED_NUMBER_DEPTH:
            numbers = (
                np.arange(len(nodes))
                + 1
                - np.searchsorted(nodes["tree_no"], nodes["tree_no"])
            ).astype(np.int32)
            left_numbers = pa.array(np.where(is_leaf, 0, numbers[nodes["left"]]))
        fields = {
            "tree_no": pa.array(nodes["tree_no"]),
            "node_no": pa.array(numbers),
            "feature_name": pa.array(self.features, pa.string()).take(
                pa.array(nodes["feature"], mask=is_leaf)
            ),
            "threshold": pa.array(nodes["threshold"], mask=is_leaf),
            "missing_left": pa.array(nodes["missing_left"], mask=is_leaf),
            "leaf_value": pa.array(nodes["value"], mask=~is_leaf),
        }
        saved_nodes = pa.StructArray.from_arrays(fields.values(), fields)
        return ModelParameters(
            self.features, self.bias, nodes=saved_nodes, left_numbers=left_numbers
        )


def read_nodes(params: ModelParameters) -> np.ndarray:
    """Rebuild the node table from saved nodes in any order. Raise ``ValueError`` if a tree is incomplete."""
    if params.nodes is None:
        return create_leaves([])
    feature_names = params.nodes.field("feature_name")
    feature_indices = pc.index_in(
        feature_names, pa.array(params.feature_names, pa.string())
    )
    if feature_indices.null_count != feature_names.null_count:
        raise ValueError(
            "a saved tree tests a feature that is not on the model's feature list"
        )
    nodes = create_leaves(
        np.asarray(params.nodes.field("tree_no")),
        np.asarray(params.nodes.field("node_no")),
    )
    nodes["feature"] = feature_indices.fill_null(LEAF)
    nodes["threshold"] = params.nodes.field("threshold")
    nodes["missing_left"] = params.nodes.field("missing_left").fill_null(False)
    nodes["value"] = params.nodes.field("leaf_value")
    return link_nodes(
        nodes,
        (
            2 * nodes["node_no"]
            if params.left_numbers is None
            else np.asarray(params.left_numbers)
        ),
    )
