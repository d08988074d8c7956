"""Exact substring deduplication across documents by suffix sorting (Lee et al., 2022).

Suffixes are range-partitioned into buckets by their leading bytes, using sampled splitters. Each bucket is sorted with
multikey quicksort, which groups suffixes with the same prefix; all but those from the earliest document are duplicates.
The first and last suffixes of each bucket are then compared across bucket boundaries. Splitters break ties by document,
so a passage shared by many documents is spread over many buckets, which avoids skew.

A shuffled suffix record is 70 times the size of the byte it represents, so only the suffixes needed for an exact result
are sorted. A prefilter drops text that cannot occur in another document. A first, sparse pass sorts one suffix per
anchor run (consecutive substrings with the same anchor). It finds fully duplicated runs directly, and partially
duplicated runs from the longest common prefixes (LCP) of adjacent suffixes. A second, dense pass sorts every suffix,
but only for anchors at the first pass's bucket boundaries.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, expr, lit, xxhash64, zeroifnull

from foldwise.llm import parcels
from foldwise.llm.documents import (
    from_byte_buffer,
    to_byte_buffer,
    concat_ranges,
    run_starts,
    text_bytes,
)
from foldwise.llm.multikey import sorted_ranks
from foldwise.llm.repeat_sieve import (
    anchor_width,
    find_anchor_runs,
    find_candidate_passages,
)
from foldwise.llm.splitters import RecordSelector, RangeBuckets
from foldwise.runtime import scratch_folder, ship_package, stored, tidy_step

MAX_MIN_BYTES = 500
# Buckets are filled in multiple passes (waves), each shuffling at most this many bytes per byte of input text.
WAVE_SHARE = 2.5
_TEXT_BYTES_PER_BUCKET = 2**22
_NULL_ID = 2**63 - 1
_PASSAGES_SCHEMA = "doc long, part long, start int, bytes binary"

_KEPT_SQL = """binary(concat_ws('', transform(
    array_prepend(removed.end, 0),
    (first, gap) -> string(substring(bytes, first + 1, coalesce(get(removed, gap).start, length(bytes)) - first)))))"""


def remove_earlier_matches(
    docs: DataFrame, min_bytes: int = 50, bucket_suffixes: int = 2**18
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` bytes that also occurs in a document with a smaller id.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``removed`` (maximal spans, with ``start`` and ``end`` as UTF-8 byte
    offsets) and ``kept`` (the remaining bytes). A span may end inside a multibyte character. Matches are computed on
    the original input and never cross document boundaries. Each task sorts about ``bucket_suffixes`` suffixes at once.

    Each input row produces one output row, and extra columns are ignored. Null text is treated as empty, and texts are
    never truncated. Rows with the same id, including duplicate rows, are not deduplicated against each other. Null ids
    sort last. An empty input produces an empty result.
    """
    if not 1 <= min_bytes <= MAX_MIN_BYTES:
        raise ValueError(f"min_bytes must lie between 1 and {MAX_MIN_BYTES}")
    spark = docs.sparkSession
    ship_package(spark)
    # The content hash distinguishes different texts that share an id.
    texts = docs.select("doc_id", text_bytes().alias("bytes")).withColumns(
        {
            "doc": coalesce(col("doc_id").cast("long"), lit(_NULL_ID)),
            "part": xxhash64("bytes"),
        }
    )
    n_bytes = texts.agg(zeroifnull(F.sum(F.length("bytes")))).first()[0]
    path = scratch_folder(spark, "repeats")
    with tidy_step(spark):
        spans = _SuffixSearch(min_bytes, bucket_suffixes, n_bytes).repeated_spans(
            texts.drop("doc_id")
        )
        doc_spans = stored(
            spans.groupBy("doc", "part").agg(
                expr("sort_array(collect_list((start, end))) removed")
            ),
            path,
        )
    return (
        texts.join(doc_spans.hint("merge"), ["doc", "part"], "left")
        .withColumn("removed", coalesce("removed", array()))
        .selectExpr(
            "doc_id",
            "bigint(length(bytes)) AS n_bytes",
            "aggregate(removed, 0L, (total, run) -> total + run.end - run.start) AS n_removed",
            "removed",
            f"{_KEPT_SQL} AS kept",
        )
    )


def _suffix_dtype(key_bytes: int) -> np.dtype:
    """Return the dtype of a shuffled suffix record. Splitters are compared with the whole record, not just ``key``."""
    return np.dtype(
        [("key", "u1", (key_bytes,)), ("part", "i8"), ("start", "i4"), ("doc", "i8")]
    )


def _build_suffix_records(
    passages: pa.RecordBatch, offsets: np.ndarray, starts: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Build suffix records with the given keys. ``starts`` holds ascending positions in the passages' byte buffer."""
    suffixes = np.empty(len(starts), _suffix_dtype(keys.shape[1]))
    counts = np.diff(np.searchsorted(starts, offsets))
    suffixes["key"], suffixes["start"] = keys, starts + (
        passages["start"].to_numpy() - offsets[:-1]
    ).repeat(counts)
    suffixes["doc"], suffixes["part"] = (
        passages[name].to_numpy().repeat(counts) for name in ("doc", "part")
    )
    return suffixes


def _has_earlier_match(ranks: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    """Return a mask of the entries whose rank also occurs in an earlier document."""
    min_doc_ids = np.full(len(ranks), _NULL_ID)
    np.minimum.at(min_doc_ids, ranks, doc_ids)
    return doc_ids > min_doc_ids.take(ranks)


def _common_prefix_lengths(keys: np.ndarray) -> np.ndarray:
    """Return the LCP length in bytes of each pair of adjacent keys, padded with a 0 at both ends."""
    is_mismatch = np.ones((len(keys) + 1, keys.shape[1] + 1), bool)
    is_mismatch[1:-1, :-1] = keys[1:] != keys[:-1]
    return is_mismatch.argmax(axis=1).astype(np.int16)


def _sort_and_split_duplicates(suffixes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffixes whose key also occurs in an earlier document, and the remaining suffixes sorted by key."""
    ranks = sorted_ranks(suffixes["key"])
    is_duplicate = _has_earlier_match(ranks, suffixes["doc"].copy())
    remaining_idx = np.flatnonzero(~is_duplicate)
    return suffixes.compress(is_duplicate), suffixes.take(
        remaining_idx[np.argsort(ranks[remaining_idx])]
    )


def _key_prefixes(suffixes: np.ndarray, n_bytes: int) -> np.ndarray:
    return np.ascontiguousarray(suffixes["key"][:, :n_bytes]).view(f"S{n_bytes}")[:, 0]


@dataclass(frozen=True)
class _SuffixSearch:
    """Finds suffixes whose first ``length`` bytes are duplicated in a corpus of ``n_bytes`` bytes."""

    length: int
    bucket_suffixes: int
    n_bytes: int

    @property
    def _reach(self) -> int:
        """Maximum number of bytes a run can extend on either side of its anchor."""
        return self.length - anchor_width(self.length)

    @property
    def _n_span_buckets(self) -> int:
        return max(1, math.ceil(self.n_bytes / _TEXT_BYTES_PER_BUCKET))

    def repeated_spans(self, texts: DataFrame) -> DataFrame:
        sizes = self.bucket_suffixes, WAVE_SHARE * self.n_bytes
        candidates = stored(
            find_candidate_passages(texts, self.length, self._n_span_buckets)
        )
        sparse = RangeBuckets(
            _suffix_dtype(self.length + self._reach + 2), self._anchor_suffixes, *sizes
        )
        first_pass = sparse.apply(
            candidates,
            self._settle_stretches,
            f"{parcels.PACKED_SCHEMA}, {_PASSAGES_SCHEMA}",
        )
        unresolved = first_pass.filter("bytes IS NOT NULL").drop("bucket", "content")
        dense = RangeBuckets(_suffix_dtype(self.length), self._all_suffixes, *sizes)
        second_pass = dense.apply(
            unresolved,
            self._settle_strings,
            f"{parcels.PACKED_SCHEMA}, at_boundary binary, doc long",
        )

        # Each bucket emits at most two boundary values, each only for its earliest document within the bucket.
        min_doc_id = F.min("doc").over(Window.partitionBy("at_boundary"))
        cross_bucket = (
            second_pass.filter("at_boundary IS NOT NULL")
            .withColumn("earliest", min_doc_id)
            .filter("doc > earliest")
        )
        span_dfs = (
            first_pass.filter("content IS NOT NULL"),
            second_pass.filter("at_boundary IS NULL"),
            cross_bucket,
        )
        return parcels.merge_packed_spans(
            reduce(DataFrame.union, (df.select("bucket", "content") for df in span_dfs))
        )

    def _within(self, n_before: np.ndarray, n_after: np.ndarray) -> np.ndarray:
        """Return a mask of the bytes around each anchor that belong to its run, given the run's extent on each side."""
        pos = np.arange(self.length + self._reach, dtype=np.int16)
        return (pos >= self._reach - n_before[:, None]) & (
            pos < self.length + n_after[:, None].astype(np.int16)
        )

    def _anchor_suffixes(
        self, passages: pa.RecordBatch, selector: RecordSelector
    ) -> np.ndarray:
        """Build one record per selected run. Key layout: bytes from the anchor on, bytes before it, both extents."""
        content, offsets = to_byte_buffer(passages["bytes"])
        runs = find_anchor_runs(content, offsets, self.length)
        selection = selector(len(runs.first))
        start, size, anchor, _ = (field[selection] for field in runs)
        n_before = (anchor - start).astype(np.uint8)
        n_after = (start + size - 1 + self._reach - anchor).astype(np.uint8)
        context = sliding_window_view(
            np.pad(content, (self._reach, self.length)), self.length + self._reach
        )[anchor]
        context *= self._within(n_before, n_after)
        keys = np.column_stack(
            [context[:, self._reach :], context[:, : self._reach], n_before, n_after]
        )
        return _build_suffix_records(passages, offsets, start, keys)

    def _settle_stretches(self, bucket: np.ndarray) -> pa.Table:
        """Return packed duplicate spans, plus the remaining runs of the bucket's first and last anchors as passages."""
        duplicates, remaining = _sort_and_split_duplicates(bucket)
        starts = run_starts(_key_prefixes(remaining, anchor_width(self.length)))
        is_shared = np.minimum.reduceat(remaining["doc"], starts) < np.maximum.reduceat(
            remaining["doc"], starts
        )
        # The first and last anchors may continue into an adjacent bucket.
        is_boundary = np.isin(starts, starts[[0, -1]])
        run_counts = np.diff(starts, append=len(remaining))
        partial_spans = self._repeated_parts(
            remaining.compress((is_shared & ~is_boundary).repeat(run_counts))
        )
        remaining = remaining.compress(is_boundary.repeat(run_counts))
        run_mask = self._within(*remaining["key"][:, -2:].T)
        content = np.roll(remaining["key"][:, :-2], self._reach, axis=1)[run_mask]
        passages = {name: remaining[name].copy() for name in ("doc", "part", "start")}
        passages["bytes"] = from_byte_buffer(
            content, np.append(0, run_mask.sum(axis=1).cumsum())
        )
        sizes = anchor_width(self.length) + duplicates["key"][:, -2:].sum(
            axis=1, dtype=np.int32
        )
        full_spans = parcels.make_spans(
            duplicates["doc"], duplicates["part"], duplicates["start"], sizes
        )
        return self._with_repeats(np.concatenate([full_spans, partial_spans]), passages)

    def _repeated_parts(self, suffixes: np.ndarray) -> np.ndarray:
        """Return the spans of these sorted runs that also occur in a run from an earlier document.

        Two substrings starting ``offset`` bytes before their anchors are equal if their runs match for ``offset`` bytes
        backward and for the remaining length forward. Such runs are adjacent when sorted in either direction.
        """
        keys = suffixes["key"]
        doc_ids = suffixes["doc"].copy()
        width = anchor_width(self.length)
        right_lcp = _common_prefix_lengths(keys[:, : self.length])
        anchor_ids = (
            np.cumsum(right_lcp[:-1] < width).astype(">u4")[:, None].view(np.uint8)
        )
        left_keys = np.column_stack([anchor_ids, keys[:, self.length : -2][:, ::-1]])
        order = np.argsort(sorted_ranks(left_keys))
        left_lcp = _common_prefix_lengths(left_keys[order]) - anchor_ids.shape[1]
        left_ranks = np.argsort(order)
        n_before = np.minimum(
            keys[:, -2], np.maximum(left_lcp[:-1], left_lcp[1:])[left_ranks]
        )
        n_after = np.minimum(
            keys[:, -1], np.maximum(right_lcp[:-1], right_lcp[1:]) - width
        )

        min_offset = np.full(len(doc_ids), self._reach)
        max_offset = np.full(len(doc_ids), -1)
        for offset in range(self._reach + 1):
            idx = np.flatnonzero(
                (n_before >= offset) & (n_after >= self._reach - offset)
            )
            left_group = np.cumsum(left_lcp < offset)[left_ranks[idx]]
            right_group = np.cumsum(right_lcp < self.length - offset)[idx]
            idx = idx[
                _has_earlier_match(
                    np.unique(left_group << 32 | right_group, return_inverse=True)[1],
                    doc_ids[idx],
                )
            ]
            min_offset[idx], max_offset[idx] = (
                np.minimum(min_offset[idx], offset),
                offset,
            )
        # Every substring in a run contains the anchor, so the duplicates merge into a single span.
        start = suffixes["start"] + keys[:, -2] - max_offset
        return parcels.make_spans(
            doc_ids, suffixes["part"], start, self.length + max_offset - min_offset
        ).compress(max_offset >= 0)

    def _all_suffixes(
        self, passages: pa.RecordBatch, selector: RecordSelector
    ) -> np.ndarray:
        content, offsets = to_byte_buffer(passages["bytes"])
        starts = concat_ranges(offsets[:-1], np.diff(offsets) - self.length + 1)
        starts = starts[selector(len(starts))]
        return _build_suffix_records(
            passages, offsets, starts, sliding_window_view(content, self.length)[starts]
        )

    def _settle_strings(self, bucket: np.ndarray) -> pa.Table:
        """Return packed duplicate spans, plus one row per ``at_boundary`` substring that may match across buckets."""
        duplicates, remaining = _sort_and_split_duplicates(bucket)
        substrings = _key_prefixes(remaining, self.length)
        is_boundary = (substrings == substrings[:1]) | (substrings == substrings[-1:])
        boundary_rows = remaining.compress(is_boundary)
        spans = parcels.make_spans(
            boundary_rows["doc"],
            boundary_rows["part"],
            boundary_rows["start"],
            self.length,
        )
        deferred = {
            "bucket": parcels.span_buckets(spans, self._n_span_buckets).astype(
                np.int64
            ),
            "content": parcels.serialize_records(spans),
            "at_boundary": parcels.serialize_records(substrings[is_boundary]),
            "doc": spans["doc"],
        }
        return self._with_repeats(
            parcels.make_spans(
                duplicates["doc"], duplicates["part"], duplicates["start"], self.length
            ),
            deferred,
        )

    def _with_repeats(self, spans: np.ndarray, other_rows: dict) -> pa.Table:
        packed = parcels.pack_by_bucket(
            spans, parcels.span_buckets(spans, self._n_span_buckets)
        )
        return pa.concat_tables(
            [pa.table(packed), pa.table(other_rows)], promote_options="default"
        )
