"""Forests stored as Parquet node tables that are written, copied and read on the executors.

A forest without a depth limit has about two nodes per training row per tree, so it must not need to fit on one machine.
The table holds a small top tree (the nodes near the roots) and many parts, each a bounded group of complete subtrees of
consecutive trees. Scoring routes a row through the top tree, then shuffles it to each part holding one of its subtrees.
Rows are shuffled as binary payloads, in waves of a few trees, so a shuffle never holds a copy of the input per tree.
A forest is broadcast instead, and scored without a shuffle, only if its depth guarantees that it is small.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property, partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count,
    expr,
    monotonically_increasing_id,
    struct,
    try_divide,
)

from foldwise.functions.numeric import all_finite_sql, quoted
from foldwise.models.base import Model, ModelParameters
from foldwise.models.trees import (
    LEAF,
    Router,
    TreeModel,
    check_model_size,
    child_numbers,
    create_leaves,
    to_routing_matrix,
)
from foldwise.operators.joins import join_lookup
from foldwise.runtime import (
    ship_package,
    create_small_dataframe,
    stored,
    materialize_and_union,
)

# ``node_no`` is unique within the forest, and a split's right child is ``left_no + 1``. ``feature`` is an index
# into the feature list, and ``value`` is the mean label of the ``n_draws`` samples that reach the node.
NODE_SCHEMA = """part int, tree_no int, node_no bigint, depth int, n_draws bigint, value double,
    feature int, threshold double, left_no bigint"""
# Top-tree nodes, including subtree roots, are numbered from 0. All other node numbers are at least this value.
TOP_TREE_NODE_NUMBERS = 2**32
# Part ID for top-tree nodes that are not subtree roots.
TOP_TREE_PART = -1
# Broadcast a forest if complete trees of its depth would have at most this many nodes (64 MB).
BROADCAST_NODES = 2**21
# Target number of feature values per task. A part that receives more is replicated across several tasks.
VALUES_PER_VISIT = 2**22
# Each wave (one shuffle) covers enough trees to give each core about this many rows, subject to a minimum tree count.
WAVE_ROWS_PER_CORE, MIN_WAVE_TREES = 2**21, 4
# The shuffle key ``stop`` identifies either a part or one of at most this many buckets of consecutive top-tree nodes.
_TOP_TREE_BUCKETS = 2**14
_ROWS_PER_BUCKET = 2**15
_LEVELS_PER_STEP = 4
_PARTIAL_SCORE_DTYPE = np.dtype([("_tag", "i8"), ("_total", "f8"), ("_n_trees", "i8")])

# Maps a tree number and row keys to each row's sample count in that tree.
WeightFn = Callable[[int, np.ndarray], np.ndarray]
# For each tree of a stop: the indices of the rows routed there, their weights, and their leaf indices.
_LeafAssignments = Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]


def trees_per_wave(spark: SparkSession, n_rows: float) -> int:
    return max(
        MIN_WAVE_TREES,
        int(
            WAVE_ROWS_PER_CORE * spark.sparkContext.defaultParallelism / max(n_rows, 1)
        ),
    )


def to_records(
    nodes: np.ndarray, node_numbers: np.ndarray, part: int
) -> pa.RecordBatch:
    """Convert nodes to ``NODE_SCHEMA`` records with the given ``node_numbers``."""
    is_leaf = nodes["feature"] == LEAF
    columns = {
        "part": np.full(len(nodes), part, np.int32),
        "tree_no": nodes["tree_no"],
        "node_no": node_numbers,
        "depth": nodes["depth"].astype(np.int32),
        "n_draws": nodes["weight"].astype(np.int64),
        "value": nodes["value"],
        "feature": pa.array(nodes["feature"], mask=is_leaf),
        "threshold": pa.array(nodes["threshold"], mask=is_leaf),
        "left_no": pa.array(node_numbers[nodes["left"]], mask=is_leaf),
    }
    return pa.record_batch(columns)


def _to_nodes(records: pa.Table) -> np.ndarray:
    """Convert records to a node array sorted by node number, with each split linked to its children."""
    node_numbers = records["node_no"].to_numpy()
    order = np.argsort(node_numbers, kind="stable")
    nodes = create_leaves(
        records["tree_no"].to_numpy()[order],
        node_numbers[order],
        records["value"].to_numpy()[order],
    )
    for name, default in (("feature", LEAF), ("threshold", 0.0), ("depth", 0)):
        nodes[name] = records[name].fill_null(default).to_numpy()[order]
    nodes["left"] = np.searchsorted(
        node_numbers[order], records["left_no"].fill_null(0).to_numpy()[order]
    )
    return nodes


def _to_feature_major(vectors: pa.Array) -> np.ndarray:
    """Convert feature vectors to a matrix with one row per feature."""
    return np.ascontiguousarray(
        vectors.flatten().to_numpy().reshape(len(vectors), -1).T
    )


def _unit_weights(tree: int, keys: np.ndarray) -> np.ndarray:
    return np.ones(len(keys), np.uint8)


def _routed_row_dtype(n_features: int) -> np.dtype:
    return np.dtype([("key", "i8"), ("x", "f8", (n_features,))])


def _decode_payloads(parcels: pa.Table, kind: np.dtype) -> np.ndarray:
    return np.frombuffer(
        b"".join(content.as_buffer() for content in parcels["content"]), kind
    )


def _group_consecutive(
    keys: np.ndarray, values: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Return a (key, values) pair for each run of equal keys."""
    starts = np.flatnonzero(np.diff(keys, prepend=keys[:1] - 1))
    return zip(keys[starts].tolist(), np.split(values, starts[1:]))


def _route_to_leaves(
    router: Router, at: np.ndarray, x: np.ndarray, rows: np.ndarray
) -> np.ndarray:
    """Return the leaves that ``rows`` of ``x`` reach from the nodes ``at``. Later iterations skip finished rows."""
    leaves = np.empty_like(at)
    active = np.arange(len(at))
    while len(at):
        for _ in range(_LEVELS_PER_STEP):
            at = router.left.take(at) + (
                x.take(router.column.take(at) * x.shape[1] + rows)
                > router.threshold.take(at)
            )
        leaves[active], remaining = at, np.flatnonzero(router.left.take(at) != at)
        at = at.take(remaining)
        rows = rows.take(remaining)
        active = active.take(remaining)
    return leaves


class _TopTree(NamedTuple):
    router: Router
    stop: np.ndarray
    nodes_per_stop: int

    @classmethod
    def of(cls, records: pa.Table) -> _TopTree:
        """Build the top tree from node records, treating each subtree root as a leaf."""
        nodes = _to_nodes(records)
        part = records.sort_by("node_no")["part"].to_numpy()
        nodes["feature"][part != TOP_TREE_PART] = LEAF
        bucket_size = len(nodes) // _TOP_TREE_BUCKETS + 1
        return cls(
            Router(nodes),
            np.where(part == TOP_TREE_PART, -1 - nodes["node_no"] // bucket_size, part),
            bucket_size,
        )

    def stop_of_node(self) -> Column:
        return expr(
            f"if(part = {TOP_TREE_PART}, -1 - node_no div {self.nodes_per_stop}, part) AS stop"
        )

    def _ends(self, trees: range, x: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        return zip(trees, self.router.leaves(x, slice(trees.start, trees.stop)))

    def visitors(
        self, trees: range, weight_fn: WeightFn, keys: np.ndarray, x: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Route rows through the given trees and group the row indices by the shuffle key ``stop``."""
        last_stop = np.full(len(keys), TOP_TREE_NODE_NUMBERS)
        pairs = []
        for tree, top_leaves in self._ends(trees, x):
            stop = self.stop.take(top_leaves)
            rows = np.flatnonzero((stop != last_stop) & (weight_fn(tree, keys) > 0))
            last_stop[rows] = stop = stop.take(rows)
            pairs.append(stop << 32 | rows)
        pairs = np.sort(np.concatenate(pairs))
        pairs = pairs.compress(np.diff(pairs, prepend=pairs[:1] - 1))
        return _group_consecutive(pairs >> 32, pairs & (2**32 - 1))

    def arrivals(
        self, stop: int, nodes: np.ndarray, weight_fn: WeightFn, routed_rows: np.ndarray
    ) -> _LeafAssignments:
        router = Router(nodes)
        node_numbers = nodes["node_no"].compress(
            nodes["node_no"] < TOP_TREE_NODE_NUMBERS
        )
        trees = range(nodes["tree_no"].min(), nodes["tree_no"].max() + 1)
        for start in range(0, len(routed_rows), _ROWS_PER_BUCKET):
            chunk = routed_rows[start : start + _ROWS_PER_BUCKET]
            x = np.ascontiguousarray(chunk["x"].T)
            for tree, top_leaves in self._ends(trees, x):
                weights = weight_fn(tree, chunk["key"])
                rows = np.flatnonzero(
                    (self.stop.take(top_leaves) == stop) & (weights > 0)
                )
                yield start + rows, weights[rows], _route_to_leaves(
                    router, np.searchsorted(node_numbers, top_leaves[rows]), x, rows
                )


def _route_from_roots(
    router: Router, weight_fn: WeightFn, keys: np.ndarray, x: np.ndarray
) -> _LeafAssignments:
    for tree, root in enumerate(router.roots):
        rows = np.flatnonzero(weights := weight_fn(tree, keys))
        yield rows, weights[rows], _route_to_leaves(
            router, np.full(len(rows), root), x, rows
        )


def _compute_partial_scores(
    n_rows: int, values: np.ndarray, arrivals: _LeafAssignments
) -> np.ndarray:
    partial_scores = np.zeros(n_rows, _PARTIAL_SCORE_DTYPE)
    for rows, weights, leaves in arrivals:
        partial_scores["_total"][rows] += weights * values.take(leaves)
        partial_scores["_n_trees"][rows] += weights
    return partial_scores


def _emit_partial_scores(
    tags: pa.Array, nodes: pa.Table, arrivals: _LeafAssignments
) -> pa.Table:
    partial_scores = _compute_partial_scores(
        len(tags), nodes["value"].to_numpy(), arrivals
    )
    partial_scores["_tag"] = tags.to_numpy()
    groups = _group_consecutive(
        partial_scores["_tag"] // _ROWS_PER_BUCKET, partial_scores
    )
    payloads = [
        {"bucket": bucket, "content": scores.tobytes()} for bucket, scores in groups
    ]
    return pa.Table.from_pylist(
        payloads, pa.schema({"bucket": pa.int64(), "content": pa.binary()})
    )


def _merge_partial_scores(parcels: pa.Table) -> pa.Table:
    partial_scores = _decode_payloads(parcels, _PARTIAL_SCORE_DTYPE)
    offsets = partial_scores["_tag"] - (min_tag := partial_scores["_tag"].min())
    total, n_trees = (
        np.bincount(offsets, partial_scores[name]) for name in ("_total", "_n_trees")
    )
    indices = np.flatnonzero(n_trees)
    return pa.table(
        {
            "_tag": min_tag + indices,
            "_total": total[indices],
            "_n_trees": n_trees[indices].astype(np.int64),
        }
    )


def _collect_leaf_members(
    tags: pa.Array, nodes: pa.Table, arrivals: _LeafAssignments
) -> pa.Table:
    pairs = [
        (leaves.astype(np.int64) << 32 | rows).repeat(weights)
        for rows, weights, leaves in arrivals
    ]
    leaves, rows = np.divmod(
        np.sort(np.concatenate([np.zeros(0, np.int64), *pairs])), 2**32
    )
    is_empty = pa.array(np.bincount(leaves, minlength=len(nodes)) == 0)
    has_tag = tags.is_valid().to_numpy(zero_copy_only=False).take(rows)
    offsets = np.append(0, np.bincount(leaves[has_tag], minlength=len(nodes)).cumsum())
    return nodes.append_column(
        "members",
        pa.ListArray.from_arrays(offsets, tags.take(rows[has_tag]), mask=is_empty),
    )


@dataclass(frozen=True, eq=False)
class ForestTable(Model):
    """A forest that averages its trees' predictions and stores one node per row of ``table``."""

    features: tuple[str, ...]
    table: DataFrame
    n_trees: int
    n_nodes: int
    depth: int

    @classmethod
    def of(cls, features: tuple[str, ...], nodes_df: DataFrame) -> ForestTable:
        return cls(
            features,
            nodes_df,
            *nodes_df.selectExpr(
                "count_if(depth = 0)", "count(*)", "max(depth)"
            ).first(),
        )

    @property
    def _manifest(self) -> dict:
        return {"n_trees": self.n_trees, "n_nodes": self.n_nodes, "depth": self.depth}

    def parameters(self, files: str) -> ModelParameters:
        self.table.write.parquet(files)
        return ModelParameters(self.features, files=files, manifest=self._manifest)

    @classmethod
    def restore(cls, params: ModelParameters) -> ForestTable:
        """Load a saved forest, raising ``ValueError`` if its files do not match the manifest."""
        forest = cls.of(
            params.feature_names,
            SparkSession.active().read.schema(NODE_SCHEMA).parquet(params.files),
        )
        if forest._manifest != params.manifest:
            raise ValueError(
                f"the saved forest in {params.files} has {forest._manifest} instead of {params.manifest}"
            )
        return forest

    @cached_property
    def gathered(self) -> TreeModel:
        """The forest collected to the driver. Raises if it is too large to broadcast."""
        check_model_size(self.n_nodes)
        nodes = _to_nodes(self.table.drop("part", "n_draws").toArrow())
        level = np.arange(self.n_trees)
        nodes["node_no"][level] = 1
        while len(splits := level[nodes["feature"][level] != LEAF]):
            level = (nodes["left"][splits, None] + (0, 1)).ravel()
            nodes["node_no"][level] = child_numbers(nodes.take(splits))
        return TreeModel(self.features, nodes, averaged=True)

    def feature_importance(self) -> DataFrame:
        """Return ``n_splits`` and ``importance`` (share of the squared error reduction) for each ``feature_name``.

        For classification this is the decrease in Gini impurity. Values are normalized per tree and averaged over the
        trees that reduce the error, or are 0 if none does. Reads only the node table and works at any forest size.
        """
        left_children_df = self.table.selectExpr(
            "node_no AS left_no", "n_draws AS n_left", "value AS left_value"
        )
        splits_df = self.table.join(left_children_df.hint("merge"), "left_no")
        gain = expr(
            "sum(pow(left_value - value, 2) * n_left * n_draws / (n_draws - n_left)) AS drop"
        )
        gains_df = splits_df.groupBy("tree_no", "feature").agg(
            count("*").alias("n_splits"), gain
        )
        normalized_df = gains_df.withColumn(
            "share",
            try_divide("drop", F.sum("drop").over(Window.partitionBy("tree_no"))),
        )
        totals_df = normalized_df.groupBy("feature").agg(
            F.sum("n_splits").alias("n_splits"), F.sum("share").alias("share")
        )
        feature_stats = {
            row.feature: (row.n_splits, row.share or 0.0) for row in totals_df.collect()
        }
        n_splits, importances = zip(
            *(feature_stats.get(i, (0, 0.0)) for i in range(len(self.features)))
        )
        rows = zip(
            self.features, n_splits, np.divide(importances, sum(importances) or 1.0)
        )
        return create_small_dataframe(
            self.table.sparkSession,
            rows,
            "feature_name string, n_splits bigint, importance double",
        )

    def _is_broadcast_to(self, df: DataFrame) -> bool:
        # Streams cannot use shuffle-based scoring; use ``foreachBatch`` if the forest is too large to broadcast.
        return df.isStreaming or self.n_trees * 2 ** (self.depth + 1) <= BROADCAST_NODES

    def with_score(self, df: DataFrame, name: str = "score") -> DataFrame:
        if self._is_broadcast_to(df):
            return self.gathered.with_score(df, name)
        return self.with_scores(df, {name: self})

    @classmethod
    def with_scores(cls, df: DataFrame, models: Mapping[str, ForestTable]) -> DataFrame:
        """Add a score column per forest, scoring each distinct feature vector once and joining back only once."""
        first_model, *_ = models.values()
        if all(model._is_broadcast_to(df) for model in models.values()):
            return TreeModel.with_scores(
                df, {name: model.gathered for name, model in models.items()}
            )
        if any(
            model._is_broadcast_to(df) or model.features != first_model.features
            for model in models.values()
        ):
            return super().with_scores(df, models)
        distinct_df = df.select(first_model._point()).dropna().distinct()
        vectors_df = stored(
            distinct_df.selectExpr(
                "monotonically_increasing_id() AS _tag", "0L AS _key", "_point"
            )
        )
        partial_score_dfs = (
            forest._leaf_shares(vectors_df, _unit_weights).selectExpr(
                "*", f"{i} AS model"
            )
            for i, forest in enumerate(models.values())
        )
        means = [
            expr(
                f"sum(_total) FILTER (WHERE model = {i}) / {forest.n_trees} AS _mean{i}"
            )
            for i, forest in enumerate(models.values())
        ]
        means_df = (
            reduce(DataFrame.union, partial_score_dfs).groupBy("_tag").agg(*means)
        )
        scored_df = first_model._joined(
            df, vectors_df.join(means_df.hint("merge"), "_tag").drop("_tag", "_key")
        )
        mean_cols = {name: f"_mean{i}" for i, name in enumerate(models)}
        return scored_df.withColumns(
            {name: col(mean_col) for name, mean_col in mean_cols.items()}
        ).drop(*mean_cols.values())

    def with_leaf_totals(
        self, df: DataFrame, key: Column, weight_fn: WeightFn
    ) -> DataFrame:
        """Add the weighted leaf sum ``_total`` and tree count ``_n_trees``, dropping rows with missing features."""
        rows = df.select("*", key.alias("_key"), self._point()).filter(
            "_point IS NOT NULL"
        )
        if self._is_broadcast_to(df):
            router_bc = self.gathered.share_router(df.sparkSession)

            def sum_leaf_values(keys: pa.Array, vectors: pa.Array) -> pa.Array:
                router = router_bc.value
                x = to_routing_matrix(_to_feature_major(vectors))
                scores = _compute_partial_scores(
                    len(keys),
                    router.value,
                    _route_from_roots(router, weight_fn, keys.to_numpy(), x),
                )
                return pa.StructArray.from_arrays(
                    [scores["_total"], scores["_n_trees"]], ["_total", "_n_trees"]
                )

            sums = arrow_udf(
                sum_leaf_values, "_total double, _n_trees long"
            ).asNondeterministic()("_key", "_point")
            return rows.withColumn("_sums", sums).select(
                *map(quoted, df.columns), "_sums.*"
            )
        rows = stored(rows.withColumn("_tag", monotonically_increasing_id()))
        sums = (
            self._leaf_shares(rows, weight_fn)
            .groupBy("_tag")
            .sum("_total", "_n_trees")
            .toDF(*_PARTIAL_SCORE_DTYPE.names)
        )
        joined_df = rows.join(sums.hint("merge"), "_tag", "left").fillna(
            0, ["_total", "_n_trees"]
        )
        return joined_df.drop("_tag", "_key", "_point")

    def leaf_members(
        self, df: DataFrame, name: Column, key: Column, weight_fn: WeightFn
    ) -> DataFrame:
        """Return the node table with ``members``: the ``name`` of each row in a leaf, repeated by its sample weight.

        One task processes all rows routed to a part, so this is intended for the training rows the parts were sized for.
        """
        rows = stored(
            df.select(name.alias("_tag"), key.alias("_key"), self._point()).filter(
                "_point IS NOT NULL"
            )
        )
        schema = f"{NODE_SCHEMA}, members array<{rows.schema['_tag'].dataType.simpleString()}>"
        return materialize_and_union(
            self._visits(
                self._share_crown(), rows, weight_fn, {}, _collect_leaf_members, schema
            )
        )

    def _point(self) -> Column:
        values = ", ".join(f"double({quoted(name)}) + 0D" for name in self.features)
        return expr(
            f"if({all_finite_sql(self.features)}, array({values}), null) AS _point"
        )

    def _joined(self, df: DataFrame, lookup_df: DataFrame) -> DataFrame:
        whole_row = struct("*").cast("string")
        return join_lookup(
            df.select("*", self._point()), lookup_df, ["_point"], whole_row
        ).drop("_point")

    def _share_crown(self) -> Broadcast:
        spark = self.table.sparkSession
        ship_package(spark)
        # Training never produces a top tree larger than ``check_model_size`` allows.
        return spark.sparkContext.broadcast(
            _TopTree.of(
                self.table.filter(col("node_no") < TOP_TREE_NODE_NUMBERS).toArrow()
            )
        )

    def _leaf_shares(self, rows: DataFrame, weight_fn: WeightFn) -> DataFrame:
        """Return partial scores per wave and row ID (``_tag``): the leaf sum ``_total`` over ``_n_trees`` trees."""
        top_tree_bc = self._share_crown()
        trees = range(self.n_trees)

        def count_routed_rows(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                groups = top_tree_bc.value.visitors(
                    trees,
                    weight_fn,
                    batch["_key"].to_numpy(),
                    _to_feature_major(batch["_point"]),
                )
                if counts := [
                    {"stop": stop, "n_rows": len(indices)} for stop, indices in groups
                ]:
                    yield pa.RecordBatch.from_pylist(counts)

        counts_df = rows.select("_key", "_point").mapInArrow(
            count_routed_rows, "stop long, n_rows long"
        )
        # Safe to collect: the number of stops is bounded by the number of top-tree nodes.
        totals = counts_df.groupBy("stop").sum("n_rows").collect()
        n_replicas = {
            stop: math.ceil(n_rows * len(self.features) / VALUES_PER_VISIT)
            for stop, n_rows in totals
        }
        waves = self._visits(
            top_tree_bc,
            rows,
            weight_fn,
            n_replicas,
            _emit_partial_scores,
            "bucket long, content binary",
        )
        schema = "_tag long, _total double, _n_trees long"
        return materialize_and_union(
            wave.groupBy("bucket").applyInArrow(_merge_partial_scores, schema)
            for wave in waves
        )

    def _visits(
        self,
        top_tree_bc: Broadcast,
        rows: DataFrame,
        weight_fn: WeightFn,
        n_replicas: Mapping[int, int],
        reduce_fn: Callable[[pa.Array, pa.Table, _LeafAssignments], pa.Table],
        schema: str,
    ) -> Iterator[DataFrame]:
        """Yield a DataFrame per wave by applying ``reduce_fn`` to each stop's row tags, nodes and leaf assignments.

        ``rows`` needs ``_tag``, ``_key`` and ``_point`` columns. Stops not listed in ``n_replicas`` have one replica.
        """
        spark = rows.sparkSession
        row_dtype = _routed_row_dtype(len(self.features))
        rows = rows.select("_tag", "_key", "_point")
        columns = self.table.columns

        def emit_payloads(
            trees: range, batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            for salt, batch in enumerate(batches, TaskContext.get().partitionId()):
                routed_rows = np.empty(len(batch), row_dtype)
                x = _to_feature_major(batch["_point"])
                routed_rows["key"], routed_rows["x"] = batch["_key"].to_numpy(), x.T
                for stop, indices in top_tree_bc.value.visitors(
                    trees, weight_fn, routed_rows["key"], x
                ):
                    shuffle_key = {
                        "stop": [stop],
                        "copy": [salt % n_replicas.get(stop, 1)],
                    }
                    tags = pa.ListArray.from_arrays(
                        [0, len(indices)], batch["_tag"].take(indices)
                    )
                    yield pa.record_batch(
                        shuffle_key
                        | {
                            "content": [routed_rows.take(indices).tobytes()],
                            "tags": tags,
                        }
                    )

        def process_cogroup(
            key: tuple, parcels: pa.Table, records: pa.Table
        ) -> pa.Table:
            records = records.select(columns).sort_by("node_no")
            assignments = top_tree_bc.value.arrivals(
                key[0].as_py(),
                _to_nodes(records),
                weight_fn,
                _decode_payloads(parcels, row_dtype),
            )
            return reduce_fn(
                parcels["tags"].combine_chunks().flatten(), records, assignments
            )

        replicas_df = create_small_dataframe(
            spark,
            [item for item in n_replicas.items() if item[1] > 1],
            "stop long, n_copies long",
        )
        nodes_df = self.table.select("*", top_tree_bc.value.stop_of_node()).join(
            broadcast(replicas_df), "stop", "left"
        )
        nodes_df = nodes_df.selectExpr(
            *columns, "stop", "explode(sequence(0L, coalesce(n_copies, 1) - 1)) AS copy"
        )
        payload_schema = f"stop long, copy long, content binary, tags array<{rows.schema['_tag'].dataType.simpleString()}>"
        n_waves = math.ceil(self.n_trees / trees_per_wave(spark, rows.count()))
        for wave in range(n_waves):
            trees = range(
                self.n_trees * wave // n_waves, self.n_trees * (wave + 1) // n_waves
            )
            grouped_nodes = nodes_df.filter(
                col("tree_no").between(trees[0], trees[-1])
            ).groupBy("stop", "copy")
            payloads_df = rows.mapInArrow(partial(emit_payloads, trees), payload_schema)
            yield payloads_df.groupBy("stop", "copy").cogroup(
                grouped_nodes
            ).applyInArrow(process_cogroup, schema)
