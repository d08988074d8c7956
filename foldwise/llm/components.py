"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from foldwise.runtime import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` (a representative node) for each endpoint of the undirected edges ``a``-``b``.

    Each iteration merges every node into its lowest-hash neighbour, which shrinks any graph by a constant factor: a
    chain of n nodes takes about log n iterations, not n. Each iteration is materialised as a table because a checkpoint
    would retain Spark's size estimate, whose digit count triples per iteration. Broadcast joins are avoided because the
    broadcasts would accumulate across iterations.
    """
    edges = stored(_deduplicate_edges(edges))
    leader_history = []
    while not edges.isEmpty():
        leaders = stored(_find_leaders(edges, seed=len(leader_history)))
        edges = stored(
            _deduplicate_edges(
                _relabel_endpoint(_relabel_endpoint(edges, "a", leaders), "b", leaders)
            )
        )
        leader_history.append(leaders)

    labels = leader_history.pop() if leader_history else edges.toDF("node", "leader")
    for leaders in reversed(leader_history):
        joined = leaders.join(
            labels.toDF("leader", "last_leader").hint("merge"), "leader", "left"
        )
        labels = joined.select(
            "node", coalesce("last_leader", "leader").alias("leader")
        )
    return labels.toDF("node", "component")


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops and duplicate undirected edges."""
    non_loop_edges = edges.filter(col("a") != col("b"))
    return non_loop_edges.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()


def _find_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Return each node's leader: the lowest-hash node among itself and its neighbours."""
    rank_a, rank_b = (xxhash64(lit(seed), endpoint) for endpoint in "ab")
    candidates = edges.select(
        explode(array("a", "b")).alias("node"),
        when(rank_a < rank_b, col("a")).otherwise(col("b")).alias("leader"),
        least(rank_a, rank_b).alias("rank"),
    )
    return candidates.groupBy("node").agg(min_by("leader", "rank").alias("leader"))


def _relabel_endpoint(edges: DataFrame, column: str, leaders: DataFrame) -> DataFrame:
    return (
        edges.join(leaders.toDF(column, "leader").hint("merge"), column)
        .drop(column)
        .withColumnRenamed("leader", column)
    )
