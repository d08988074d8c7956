"""Prefilter a corpus to the passages that may share a fixed-length substring with another document.

Each substring is represented by its anchor, the half-length window with the minimum hash, as in winnowing (Schleimer
et al., 2003). Equal substrings have equal anchors, so a substring whose anchor is unique to one document cannot occur
in another. Adjacent substrings usually share an anchor, which makes anchors far cheaper to shuffle than substrings.
The filter has no false negatives.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from foldwise.functions import draws
from foldwise.llm import parcels
from foldwise.llm.documents import to_byte_buffer, concat_ranges, run_starts, slices
from foldwise.runtime import stored

# Substring start positions per chunk. Texts are split into overlapping chunks so a long text cannot overload a task.
PIECE_STARTS = 2**16
_BYTES_IN_CACHE, _BYTES_PER_BATCH = 2**15, 2**22
# An anchor that occurs at least this often in one batch is treated as repeated, to avoid bucket skew.
_HOT_ANCHOR_THRESHOLD = 64
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_32_MASK = np.uint64(2**32 - 1)
# An anchor shared by ``size`` consecutive substrings from ``start``. The lowest hash bit flags a known repeat.
_ANCHOR_DTYPE = np.dtype(
    [("hash", "u8"), ("start", "i4"), ("size", "u2"), ("doc", "i8")]
)


class AnchorRuns(NamedTuple):
    """Runs of ``size`` consecutive substrings, starting at ``first``, that share an anchor position."""

    first: np.ndarray
    size: np.ndarray
    anchor: np.ndarray
    hash: np.ndarray


def anchor_width(length: int) -> int:
    return (length + 1) // 2


def _rolling_hashes(content: np.ndarray, width: int) -> np.ndarray:
    """Hash the ``width``-byte window starting at each position."""
    padded = np.append(content, np.zeros(width + 8, np.uint8))
    # For widths below eight, the shift drops the bytes outside the window from the product.
    multiplier = _ODD_MULTIPLIER << np.uint64(8 * max(8 - width, 0))
    words = np.ndarray(len(padded) - 7, "<u8", padded, strides=1) * multiplier
    words ^= words >> np.uint64(32)
    hashes = np.zeros(len(content), np.uint64)
    for offset in (*range(0, width - 8, 8), max(width - 8, 0)):
        hashes += words[offset : offset + len(content)]
        hashes *= _ODD_MULTIPLIER
    return hashes


def find_anchor_runs(
    content: np.ndarray, offsets: np.ndarray, length: int
) -> AnchorRuns:
    """Group all ``length``-byte substrings into runs that share an anchor.

    ``content`` and ``offsets`` use the ``to_byte_buffer`` format. Each text must have at least ``length`` bytes.
    """
    hashes = _rolling_hashes(content, anchor_width(length))
    n_candidates = length - anchor_width(length) + 1
    covered = 1
    minima = hashes & ~_LOW_32_MASK | np.arange(len(content), dtype=np.uint64)
    while step := min(covered, n_candidates - covered):
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step
    # Substrings that cross a text boundary form separate runs, which are filtered out below.
    minima[
        concat_ranges(offsets[1:-1] - length + 1, np.full(len(offsets) - 2, length - 1))
    ] = _LOW_32_MASK
    starts = run_starts(minima)
    anchors = (minima.take(starts) & _LOW_32_MASK).view(np.int64)
    sizes = np.diff(starts, append=len(minima))
    is_valid = anchors < len(content)
    return AnchorRuns(
        starts[is_valid],
        sizes[is_valid],
        anchors[is_valid],
        hashes.take(anchors[is_valid]),
    )


def _extract_anchors(chunks: pa.RecordBatch, length: int) -> np.ndarray:
    content, offsets = to_byte_buffer(chunks["bytes"])
    runs = find_anchor_runs(content, offsets, length)
    runs_per_chunk = np.diff(np.searchsorted(runs.first, offsets))
    anchors = np.empty(len(runs.first), _ANCHOR_DTYPE)
    anchors["hash"], anchors["size"] = runs.hash << np.uint64(1), runs.size
    anchors["start"] = runs.first + (chunks["start"].to_numpy() - offsets[:-1]).repeat(
        runs_per_chunk
    )
    anchors["doc"] = chunks["doc"].to_numpy().repeat(runs_per_chunk)
    return anchors


def _mark_repeats(anchors: np.ndarray) -> np.ndarray:
    """Flag, in place, the anchors that are hot or occur in multiple documents.

    Return the indices of all but one occurrence of each flagged anchor.
    """
    order = np.argsort(hashes := anchors["hash"].copy())
    is_duplicate = np.diff(hashes.take(order) >> np.uint64(1)) == 0
    order = order[np.append(is_duplicate, False) | np.append(False, is_duplicate)]
    hashes = hashes.take(order)
    docs = anchors["doc"][order]
    starts = run_starts(hashes >> np.uint64(1))
    sizes = np.diff(starts, append=len(order))
    is_known_repeat = (docs != docs[starts].repeat(sizes)) | (hashes & np.uint64(1) > 0)
    repeat_mask = (
        np.logical_or.reduceat(is_known_repeat, starts)
        | (sizes >= _HOT_ANCHOR_THRESHOLD)
    ).repeat(sizes)
    anchors["hash"][order[repeat_mask]] |= np.uint64(1)
    repeat_mask[starts] = False
    return order[repeat_mask]


def find_candidate_passages(texts: DataFrame, length: int, n_buckets: int) -> DataFrame:
    """Return passages, with their ``start`` offsets, that cover every substring shared between documents.

    ``texts`` must have the columns ``doc``, ``part`` and ``bytes``. Substrings are ``length`` bytes long.
    """

    def emit_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (
            full_batch[rows]
            for full_batch in batches
            for rows in slices(full_batch["bytes"], _BYTES_PER_BATCH)
        ):
            anchor_arrays = [
                _extract_anchors(batch[rows], length)
                for rows in slices(batch["bytes"], _BYTES_IN_CACHE)
            ]
            anchors = np.concatenate(anchor_arrays, dtype=_ANCHOR_DTYPE)
            shuffle_keys = anchors["hash"] >> np.uint64(1)
            # Only one occurrence of a flagged anchor must reach its hash bucket; the rest can go to any bucket.
            duplicate_indices = _mark_repeats(anchors)
            shuffle_keys[duplicate_indices] = draws.random_bits(
                duplicate_indices, anchors["doc"][duplicate_indices]
            )
            yield parcels.pack_by_bucket(
                anchors, (shuffle_keys >> np.uint64(16)) % np.uint64(n_buckets)
            )

    def emit_repeats(anchors: np.ndarray) -> pa.RecordBatch:
        _mark_repeats(anchors)
        repeats = anchors.compress(anchors["hash"] & np.uint64(1))
        spans = parcels.make_spans(
            repeats["doc"],
            repeats["start"] // PIECE_STARTS,
            repeats["start"],
            repeats["size"],
        )
        return parcels.pack_by_bucket(
            spans := parcels.merge_spans(spans), parcels.span_buckets(spans, n_buckets)
        )

    chunk_indices = expr(
        f"explode(sequence(0, (length(bytes) - {length}) div {PIECE_STARTS})) AS piece"
    )
    chunks = (
        texts.filter(F.length("bytes") >= length)
        .select("*", chunk_indices)
        .withColumn("start", (col("piece") * PIECE_STARTS).cast("int"))
        .withColumn(
            "bytes", expr(f"substring(bytes, start + 1, {PIECE_STARTS + length - 1})")
        )
    )
    anchors = chunks.select("doc", "start", "bytes").mapInArrow(
        emit_anchors, parcels.PACKED_SCHEMA
    )
    starts = parcels.merge_packed_spans(
        parcels.map_buckets(anchors, _ANCHOR_DTYPE, emit_repeats, parcels.PACKED_SCHEMA)
    )
    starts = starts.groupBy("doc", col("part").alias("piece")).agg(
        expr("collect_list((start, end)) AS runs")
    )
    return (
        chunks.join(stored(starts).hint("merge"), ["doc", "piece"])
        .select("doc", "part", expr(_EXTRACT_PASSAGES_SQL.format(overlap=length - 1)))
        # Anchors carry only the document id, so one text's runs also join to shorter texts with the same id.
        .filter(F.length("bytes") >= length)
        .distinct()
    )


_EXTRACT_PASSAGES_SQL = """inline(transform(runs, run -> struct(
    run.start AS start, substring(bytes, run.start - start + 1, run.end - run.start + {overlap}) AS bytes)))"""
