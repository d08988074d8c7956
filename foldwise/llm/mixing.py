"""Mix sources to target weights using a multivariate hypergeometric splitting tree.

1. Each source's documents are hashed into small blocks. The blocks are reshuffled for every epoch and taken in order
   until the source's target is reached. The number of blocks taken is the source's block quota.
2. The range of output shards is recursively bisected. At each split, a multivariate hypergeometric draw divides the
   quotas between the two halves. The result is equivalent to a global shuffle of the blocks, with exact totals.
3. Each shard takes a disjoint range of every source's permuted blocks and shuffles its documents locally.

Only blocks are globally sorted, never all documents of a source. If the sampled block list is small enough to
broadcast, texts are shuffled once, directly to their shards; otherwise they first go through a sort-merge join with
that list. Everything runs as DataFrame operations.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    asc_nulls_last,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    get,
    inline,
    inline_outer,
    least,
    lit,
    max_by,
    pmod,
    row_number,
    sequence,
    shiftleft,
    shiftrightunsigned,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from foldwise.functions.numeric import constant_array
from foldwise.llm.documents import let, text_or_empty, word_count
from foldwise.llm.hypergeometric import array_total, multivariate_hypergeometric
from foldwise.llm.prefix_sums import add_prefix_sums
from foldwise.operators.joins import fits_broadcast
from foldwise.runtime import materialize, get_shuffle_partitions

# Limit the number of sources because the source table is broadcast and every tree node holds a list of them.
MAX_SOURCES = 50_000
_CELL_BITS = 10
_LEVELS_PER_JOB = 6

Weights = Mapping[str | None, float] | Sequence[float]


@dataclass(frozen=True)
class Mixture:
    """A sampled mixture of sources.

    ``documents`` has one row per input row: ``doc_id``, the original ``row``, its ``size`` in words, its source's
    ``source_size`` and ``target``, and ``draws``, an array of (epoch, shard, words).
    """

    documents: DataFrame

    def usage(self) -> DataFrame:
        """Return each input row's sizes, target, words ``taken`` (including repeats) and output ``shards``."""
        words_taken = array_total(col("draws.words")).alias("taken")
        shards = col("draws.shard").alias("shards")
        return self.documents.select(
            "doc_id", "size", "source_size", "target", words_taken, shards
        )

    def rows(self, shard_column: str | None = None) -> DataFrame:
        """Return each input row once per draw, partitioned by shard and shuffled within each shard.

        If ``shard_column`` is set, the shard number is written to it, replacing any existing column of that name.
        """
        sampled_df = self.documents.select("row", "size", "lot", inline("draws"))
        sharded_df = sampled_df.repartitionById(
            get_shuffle_partitions(sampled_df.sparkSession), col("shard").cast("int")
        )
        shuffled_df = sharded_df.sortWithinPartitions("shard", xxhash64("lot", "epoch"))
        words_with_spacing = split("row.text", r"(?<=\S)(?=\s)")
        truncated_text = array_join(
            F.slice(words_with_spacing, 1, col("words").cast("int")), ""
        )
        text = when(col("words") < col("size"), truncated_text).otherwise(
            col("row.text")
        )
        row = col("row").withField("text", text)
        if shard_column:
            row = row.withField(shard_column, col("shard"))
        return shuffled_df.select(row.alias("row")).select("row.*")


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    sample_fraction: float = 1.0,
    max_epochs: int = 3,
    whole_documents: bool = True,
    block_documents: int = 16,
    shard_blocks: int = 256,
    seed: int = 0,
) -> Mixture:
    """Sample ``sample_fraction`` times the input's word count, split across ``source`` values by weight.

    ``weights`` is either a mapping from source to weight (0 for unlisted sources) or a list assigned cyclically to
    the sources in code point order, nulls last. Each target is capped at ``max_epochs`` times the source's size, and
    the excess is redistributed to the other sources by weight. Within a source, draw counts differ by at most one.

    The document that crosses a source's target is included if it brings the total closer to the target. If
    ``whole_documents`` is false, it is truncated instead so the target is met exactly. Documents with no words or
    null text are never sampled, long texts count in full, and duplicate rows count as separate documents. The result
    is deterministic.
    """
    if min(max_epochs, block_documents, shard_blocks) < 1 or sample_fraction < 0:
        raise ValueError(
            "max_epochs, block_documents and shard_blocks must be positive, and total_share not negative"
        )
    sources_df = _index_sources(docs, _weight_column(weights), block_documents)
    rows_df = docs.select(
        "doc_id",
        struct("*").alias("row"),
        struct("source").alias("origin"),
        xxhash64(lit(seed), "doc_id", "text").alias("lot"),
    )
    rows_df = rows_df.join(broadcast(sources_df), "origin").withColumn(
        "block", pmod("lot", "n_blocks")
    )
    blocks_df = materialize(
        rows_df.groupBy("source_no", "weight", "block").agg(
            F.sum(_document_size()).alias("block_size")
        )
    )
    targets_df = materialize(_compute_targets(blocks_df, sample_fraction, max_epochs))
    sampled_df = materialize(_sample_blocks(blocks_df, targets_df, seed))
    block_draws_df = materialize(
        sampled_df.join(
            _assign_draws_to_shards(sampled_df, shard_blocks, seed),
            ["source_no", "draw"],
        )
        .groupBy("source_no", "block")
        .agg(sort_array(collect_list(struct("epoch", "shard", "room"))).alias("visits"))
    )

    last_blocks_df = sampled_df.groupBy("source_no").agg(
        max_by("block", "draw").alias("last_block")
    )
    rows_df = rows_df.join(
        broadcast(materialize(targets_df.join(last_blocks_df, "source_no", "left"))),
        "source_no",
    )
    block_draws_df = block_draws_df.hint(
        "broadcast" if fits_broadcast(block_draws_df) else "merge"
    )
    joined_df = _with_sizes(rows_df).join(
        block_draws_df, ["source_no", "block"], "left"
    )
    draws = _document_draws(whole_documents).alias("draws")
    return Mixture(
        joined_df.select("doc_id", "row", "lot", "size", "source_size", "target", draws)
    )


def _document_size() -> Column:
    return word_count(text_or_empty("row.text"))


def _with_sizes(rows: DataFrame) -> DataFrame:
    """Add each row's word count (``size``) and its word offset within its block (``ahead``).

    The offset only matters in a source's last block, since all others are taken whole, so only those rows are sorted.
    """
    is_last = col("block").eqNullSafe(col("last_block"))
    preceding_rows = (
        Window.partitionBy("source_no")
        .orderBy("lot")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    last_df, others_df = (
        rows.filter(condition).withColumn("size", _document_size())
        for condition in (is_last, ~is_last)
    )
    word_offset = zeroifnull(F.sum("size").over(preceding_rows))
    return others_df.withColumn("ahead", lit(0)).unionByName(
        last_df.withColumn("ahead", word_offset)
    )


def _weight_column(weights: Weights) -> Column:
    values = [
        float(weight)
        for weight in (weights.values() if isinstance(weights, Mapping) else weights)
    ]
    if not values or min(values) < 0 or not sum(values):
        raise ValueError("weights must not be negative, and one must be positive")
    weight_array = constant_array(values, "array<double>")
    if not isinstance(weights, Mapping):
        return weight_array[col("source_no") % len(values)]
    names = constant_array(
        [{"source": name} for name in weights], "array<struct<source: string>>"
    )
    return zeroifnull(
        get(weight_array, array_position(names, col("origin")).cast("int") - 1)
    )


def _index_sources(docs: DataFrame, weight: Column, block_documents: int) -> DataFrame:
    counts_df = materialize(docs.groupBy("source").count())
    if counts_df.count() > MAX_SOURCES:
        raise ValueError(
            f"cannot mix more than {MAX_SOURCES} sources; group them first"
        )
    indexed_df = counts_df.select(
        struct("source").alias("origin"),
        (row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1).alias(
            "source_no"
        ),
        ceil(col("count") / block_documents).alias("n_blocks"),
    )
    return indexed_df.withColumn("weight", weight)


def _compute_targets(
    blocks_df: DataFrame, sample_fraction: float, max_epochs: int
) -> DataFrame:
    """Compute each source's ``source_size`` and ``target`` word count.

    Sources are sorted by cap-to-weight ratio. For each source, capping all preceding sources gives a rate in words
    per unit of weight for the rest. Redistributing until no source exceeds its cap converges to the maximum rate.
    """
    sources_df = blocks_df.groupBy("source_no", "weight").agg(
        F.sum("block_size").alias("source_size")
    )
    cap = col("source_size") * max_epochs
    window = Window.orderBy(try_divide(cap, "weight").asc_nulls_last(), "source_no")
    all_sources = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    capped_words = zeroifnull(
        F.sum(cap).over(window.rowsBetween(Window.unboundedPreceding, -1))
    )
    remaining_weight = F.sum("weight").over(
        window.rowsBetween(0, Window.unboundedFollowing)
    )
    rate = try_divide(
        sample_fraction * F.sum("source_size").over(all_sources) - capped_words,
        remaining_weight,
    )
    target = least(
        cap.cast("double"), col("weight") * zeroifnull(F.max("rate").over(all_sources))
    )
    return sources_df.withColumn("rate", rate).select(
        "source_no", "source_size", target.alias("target")
    )


def _sample_blocks(blocks_df: DataFrame, targets: DataFrame, seed: int) -> DataFrame:
    """Sample permuted blocks up to each target, indexed by ``draw``, with the quota left before each as ``room``."""
    quotas_df = targets.withColumn("quota", F.round("target").cast("long")).filter(
        col("quota") > 0
    )
    epochs = sequence(lit(0), expr("int((quota - 1) div greatest(source_size, 1))"))
    permuted_df = (
        blocks_df.join(broadcast(quotas_df), "source_no")
        .withColumn("epoch", explode(epochs))
        .withColumn("rank", xxhash64(lit(seed), "source_no", "epoch", "block"))
        .withColumn(
            "cell",
            shiftleft("epoch", _CELL_BITS)
            + shiftrightunsigned("rank", 64 - _CELL_BITS),
        )
    )
    sums = {"draw": lit(1), "words_before": col("block_size")}
    cumulative_df = add_prefix_sums(
        permuted_df, "source_no", "cell", ["rank", "block"], sums
    )
    remaining_quota = (col("quota") - col("words_before")).alias("room")
    return cumulative_df.select(
        "source_no", "draw", "epoch", "block", remaining_quota
    ).filter(col("room") > 0)


def _assign_draws_to_shards(
    sampled_df: DataFrame, shard_blocks: int, seed: int
) -> DataFrame:
    quotas_df = sampled_df.groupBy("source_no").agg(F.count("*").alias("n_draws"))
    ranges_df = split_quotas(
        quotas_df, max(-(-sampled_df.count() // shard_blocks), 1), seed
    )
    draws = sequence("first_draw", col("first_draw") + col("n_draws") - 1)
    return ranges_df.select("source_no", explode(draws).alias("draw"), "shard")


def split_quotas(quotas_df: DataFrame, n_shards: int, seed: int) -> DataFrame:
    """Split the ``n_draws`` of each ``source_no`` across shards whose sizes differ by at most one.

    Returns ``shard``, ``source_no``, ``first_draw`` and ``n_draws``. A source's ranges cover each draw exactly once.
    """
    full_range = struct("source_no", lit(0).cast("long").alias("first_draw"), "n_draws")
    root_df = quotas_df.agg(sort_array(collect_list(full_range)).alias("quotas"))
    nodes_df = root_df.select(
        lit(0).cast("long").alias("shard"),
        lit(n_shards).cast("long").alias("n_shards"),
        "quotas",
    )
    children = _split_node(seed)
    for level in range(1, (n_shards - 1).bit_length() + 1):
        nodes_df = nodes_df.select(inline_outer(children)).filter(col("n_shards") > 0)
        if level % _LEVELS_PER_JOB == 0:
            nodes_df = materialize(
                nodes_df.repartition(
                    get_shuffle_partitions(nodes_df.sparkSession), "shard"
                )
            )
    return nodes_df.select("shard", inline("quotas"))


def _split_node(seed: int) -> Column:
    """Split a node into two children. A node holds the ``quotas`` of ``n_shards`` shards starting at ``shard``."""
    shard = col("shard")
    n_shards = col("n_shards")
    quotas = col("quotas")
    n_left = ceil(n_shards / 2)
    left_draws = call_function("div", array_total(quotas.n_draws) * n_left, n_shards)

    def make_range(quota: Column, offset: Column, n_draws: Column) -> Column:
        first_draw = (quota.first_draw + offset).alias("first_draw")
        return struct(
            quota.source_no.alias("source_no"), first_draw, n_draws.alias("n_draws")
        )

    def make_node(first_shard: Column, shard_count: Column, ranges: Column) -> Column:
        non_empty = F.filter(ranges, lambda draw_range: draw_range.n_draws > 0)
        return struct(
            first_shard.alias("shard"),
            shard_count.alias("n_shards"),
            non_empty.alias("quotas"),
        )

    def make_children(left_counts: Column) -> Column:
        left = zip_with(
            quotas, left_counts, lambda quota, count: make_range(quota, lit(0), count)
        )
        right = zip_with(
            quotas,
            left_counts,
            lambda quota, count: make_range(quota, count, quota.n_draws - count),
        )
        return array(
            make_node(shard, n_left, left),
            make_node(shard + n_left, n_shards - n_left, right),
        )

    node_seed = xxhash64(lit(seed), shard, n_shards)
    return let(
        multivariate_hypergeometric(quotas.n_draws, left_draws, node_seed),
        make_children,
    )


def _document_draws(whole_documents: bool) -> Column:
    """Compute the words taken from a document in each draw of its block, given its word offset (``ahead``)."""
    size = col("size")

    def to_document_draw(block_draw: Column) -> Column:
        remaining = block_draw.room - col("ahead")
        words_taken = (
            when(2 * remaining >= size, size).otherwise(0)
            if whole_documents
            else least(size, remaining)
        )
        return struct(
            block_draw.epoch.alias("epoch"),
            block_draw.shard.alias("shard"),
            words_taken.alias("words"),
        )

    return coalesce(
        F.filter(transform("visits", to_document_draw), lambda draw: draw.words > 0),
        array(),
    )
