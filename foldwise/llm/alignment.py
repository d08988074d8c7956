"""Token alignment between two tokenizers over a corpus, used to transfer a model from one tokenizer to the other.

The first pass aligns every document and counts its linked id pairs. The distinct pairs are indexed by a minimal
perfect hash, so each task's counts form one dense vector, and the vectors are summed with a tree reduce. The second
pass realigns the documents and looks up their links. Every lookup verifies its key. Texts and links are never shuffled.

Only tokens with overlapping byte spans can be linked, so the number of pairs is small relative to the corpus. Pairs
are counted before being collected; if they do not fit in one lookup table, the second pass runs once per A id range.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import make_valid_utf8, shiftright

from foldwise.llm.documents import join_binaries, run_starts, slices, text_or_empty
from foldwise.llm.perfect_hash import PerfectHash
from foldwise.llm.token_links import ID_BITS, Alignment, TokenizerPair, sums
from foldwise.runtime import ship_package, stored, materialize_steps

_BYTES_PER_BATCH = 2**22
_LINK_COUNTS_PER_BATCH = 2**20
_TREE_DEPTH = 3
_ALIGNMENT_STATS_SCHEMA = (
    "n_a long, n_b long, n_groups long, n_links long, groups string"
)


class _PairCounts(NamedTuple):
    """Each pair's document frequency and whether it is the maximum for the pair's A id, indexed by hash slot."""

    index: PerfectHash
    n_documents: np.ndarray
    is_best: np.ndarray


def align_tokenizers(
    docs: DataFrame,
    byte_level_path: str,
    sentencepiece_path: str,
    pairs_per_table: int = 2**22,
) -> DataFrame:
    """Align each text's byte-level BPE (A) and SentencePiece (B) tokens, adding a prefix space for both.

    Returns ``doc_id``, the token counts ``n_a`` and ``n_b``, and the following columns:

    - ``groups``: the token ids, grouped at boundaries shared by both tokenizers, e.g. ``a1,a2|b1;a3|b2,b3``.
      ``n_groups`` is the number of groups.
    - ``n_links``: the number of (A, B) token pairs with overlapping byte spans.
    - ``count_sum``: the document frequency of each link's id pair, summed over the links.
    - ``n_best``: the number of links with the highest document frequency for their A id, including ties.

    Each lookup table holds about ``pairs_per_table`` pairs at 18 bytes each. Special token strings are treated as plain
    text. Texts that are null, empty, or not encoded losslessly by both tokenizers get zero counts and empty ``groups``.
    Texts are never truncated. Each input row counts as a document and produces one output row, even with duplicate
    rows or duplicate or null ids. Other columns are ignored, and empty input produces empty output.
    """
    spark = docs.sparkSession
    ship_package(spark)
    pair = spark.sparkContext.broadcast(
        TokenizerPair.load(byte_level_path, sentencepiece_path)
    )
    texts = docs.select("doc_id", make_valid_utf8(text_or_empty()).alias("text"))
    partial_counts = stored(
        texts.select("text").mapInArrow(
            partial(_count_links, pair), "link long, n_documents long"
        )
    )
    links = stored(partial_counts.select("link").distinct())

    def add_counts(
        id_filter: Column, df: DataFrame, is_last: bool = False
    ) -> DataFrame:
        counts = spark.sparkContext.broadcast(
            _count(links.filter(id_filter), partial_counts.filter(id_filter))
        )
        schema = (
            f"{df.drop('text').schema.toDDL()}, {_ALIGNMENT_STATS_SCHEMA}"
            if is_last
            else df.schema
        )
        return df.mapInArrow(partial(_look_up, pair, counts, is_last), schema)

    *earlier_filters, last_filter = _id_range_filters(links, pairs_per_table)
    totals = texts.selectExpr("*", "0L AS n_best", "0L AS count_sum")
    totals = materialize_steps(
        totals, (partial(add_counts, id_filter) for id_filter in earlier_filters)
    )
    output_columns = (
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        "n_best",
        "count_sum",
        "groups",
    )
    return add_counts(last_filter, totals, is_last=True).select(*output_columns)


def _align_batches(
    pair: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[tuple[pa.RecordBatch, Alignment]]:
    for batch in (
        full_batch[rows]
        for full_batch in batches
        for rows in slices(full_batch["text"], _BYTES_PER_BATCH)
    ):
        yield batch, pair.value.align(batch["text"])
        pa.default_memory_pool().release_unused()


def _count_links(
    pair: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield partial document counts per link for one partition. A link may be emitted more than once."""
    links = np.zeros(0, np.int64)
    n_documents = np.zeros(0, np.int64)
    for batch, aligned in _align_batches(pair, batches):
        chunk_links = aligned.chunks["links"]
        encoded = pa.concat_arrays(
            [pa.array(links), chunk_links.values]
        ).dictionary_encode()
        codes = pa.ListArray.from_arrays(
            chunk_links.offsets, encoded.indices[len(links) :]
        ).take(aligned.sequence)
        n_links = np.diff(codes.offsets.to_numpy()[aligned.offsets])
        occurrences = np.sort(
            (np.arange(len(batch)) << 32).repeat(n_links) | codes.values.to_numpy()
        )
        links = encoded.dictionary.to_numpy()
        batch_counts = np.bincount(
            occurrences[run_starts(occurrences)] & (2**32 - 1), minlength=len(links)
        )
        n_documents = batch_counts + np.pad(
            n_documents, (0, len(links) - len(n_documents))
        )
        if len(links) >= _LINK_COUNTS_PER_BATCH:
            yield pa.record_batch({"link": links, "n_documents": n_documents})
            links, n_documents = links[:0], n_documents[:0]
    yield pa.record_batch({"link": links, "n_documents": n_documents})


def _id_range_filters(links: DataFrame, pairs_per_table: int) -> list[Column]:
    """Build A id range filters, each matching at most ``pairs_per_table`` links plus those of its last id."""
    a_id = shiftright("link", ID_BITS)
    ids, sizes = (
        col.to_numpy()
        for col in links.groupBy(a_id.alias("a")).count().toArrow().sort_by("a").columns
    )
    boundaries = ids[
        run_starts((sizes.cumsum() - sizes) // pairs_per_table)[1:]
    ].tolist()
    return [
        a_id.between(start, end - 1)
        for start, end in zip([0, *boundaries], [*boundaries, 2**ID_BITS])
    ]


def _count(links: DataFrame, partial_counts: DataFrame) -> _PairCounts:
    sc = links.sparkSession.sparkContext
    index = PerfectHash.of(links.toArrow()["link"].to_numpy())
    if not len(index.keys):
        return _PairCounts(index, np.zeros(0, np.int64), np.zeros(0, bool))
    broadcast_index = sc.broadcast(index)

    def to_vector(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vector = np.zeros(len(broadcast_index.value.keys), np.int64)
        for batch in batches:
            np.add.at(
                vector,
                broadcast_index.value.slots(batch["link"].to_numpy()),
                batch["n_documents"].to_numpy(),
            )
        yield pa.record_batch({"vector": [vector.tobytes()]})

    vectors = (
        partial_counts.coalesce(sc.defaultParallelism)
        .mapInArrow(to_vector, "vector binary")
        .rdd
    )
    n_documents = vectors.map(
        lambda row: np.frombuffer(row.vector, np.int64)
    ).treeReduce(np.add, _TREE_DEPTH)
    broadcast_index.unpersist()
    a_id = index.keys >> ID_BITS
    max_counts = np.zeros(a_id.max() + 1, np.int64)
    np.maximum.at(max_counts, a_id, n_documents)
    return _PairCounts(index, n_documents, n_documents == max_counts[a_id])


def _look_up(
    pair: Broadcast, counts: Broadcast, is_last: bool, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Add one lookup table's counts to ``n_best`` and ``count_sum``. The last pass replaces ``text`` with the stats."""
    index, n_documents, is_best = counts.value
    a_ids = index.keys >> ID_BITS
    min_id, max_id = (a_ids.min(), a_ids.max()) if len(a_ids) else (0, 2**ID_BITS)
    for batch, aligned in _align_batches(pair, batches):
        links = aligned.chunks["links"].values.dictionary_encode()
        offsets = aligned.chunks["links"].offsets.to_numpy()
        distinct_links = links.dictionary.to_numpy()
        in_range = (min_id <= distinct_links >> ID_BITS) & (
            distinct_links >> ID_BITS <= max_id
        )
        slots = index.slots(distinct_links[in_range])
        columns = dict(zip(batch.column_names, batch.columns))
        for name, slot_values in (("n_best", is_best), ("count_sum", n_documents)):
            link_values = np.zeros(len(distinct_links), np.int64)
            link_values[in_range] = slot_values[slots]
            columns[name] = batch[name].to_numpy() + aligned.totals(
                sums(link_values.take(links.indices), offsets)
            )
        if is_last:
            del columns["text"]
            columns |= {
                name: aligned.totals(aligned.chunks[name].to_numpy())
                for name in ("n_a", "n_b", "n_groups")
            }
            groups = join_binaries(
                aligned.chunks["groups"].take(aligned.sequence), aligned.offsets
            )
            columns["n_links"] = aligned.totals(np.diff(offsets))
            columns["groups"] = pc.ascii_rtrim(groups.view(pa.string()), ";")
        yield pa.record_batch(columns)
