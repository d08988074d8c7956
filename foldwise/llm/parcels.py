"""Pack small records so that Spark shuffles one row per batch and bucket instead of one row per record."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from foldwise.functions import draws
from foldwise.llm.documents import from_byte_buffer, to_byte_buffer, run_starts

PACKED_SCHEMA = "bucket long, content binary"
# A span is the half-open range from ``start`` to ``end`` within one ``part`` of a document.
SPAN_DTYPE = np.dtype([("doc", "i8"), ("part", "i8"), ("start", "i4"), ("end", "i4")])
SPANS_SCHEMA = "doc long, part long, start int, end int"


def pack_by_bucket(records: np.ndarray, bucket_ids: np.ndarray) -> pa.RecordBatch:
    """Pack records into one ``PACKED_SCHEMA`` row per non-empty bucket."""
    order = np.argsort(
        bucket_ids.astype(np.min_scalar_type(bucket_ids.max(initial=0))), kind="stable"
    )
    starts = run_starts(bucket_ids := bucket_ids[order])
    content = from_byte_buffer(
        records.take(order), np.append(starts, len(order)) * records.itemsize
    )
    return pa.record_batch(
        {"bucket": bucket_ids[starts].astype(np.int64), "content": content}
    )


def serialize_records(records: np.ndarray) -> pa.Array:
    """Serialize each record as a separate binary value."""
    return from_byte_buffer(records, np.arange(len(records) + 1) * records.itemsize)


def map_buckets(
    packed_df: DataFrame,
    dtype: np.dtype,
    func: Callable[[np.ndarray], pa.RecordBatch | pa.Table],
    schema: str,
) -> DataFrame:
    """Unpack the records and apply ``func`` once per bucket."""

    def unpack_and_apply(group: pa.Table) -> pa.Table:
        return pa.table(
            func(
                np.concatenate(
                    [to_byte_buffer(chunk)[0] for chunk in group["content"].chunks]
                ).view(dtype)
            )
        )

    return packed_df.groupBy("bucket").applyInArrow(unpack_and_apply, schema)


def make_spans(
    doc: np.ndarray, part: np.ndarray, start: np.ndarray, length: np.ndarray | int
) -> np.ndarray:
    spans = np.empty(len(doc), SPAN_DTYPE)
    spans["doc"], spans["part"], spans["start"], spans["end"] = (
        doc,
        part,
        start,
        start + length,
    )
    return spans


def merge_spans(spans: np.ndarray) -> np.ndarray:
    """Merge overlapping and adjacent spans within each document part."""
    spans = spans.take(np.lexsort((spans["start"], spans["part"], spans["doc"])))
    group_offset = np.zeros(len(spans), np.int64)
    group_offset[run_starts(spans["doc"], spans["part"])] = 1 << 32
    group_offset = group_offset.cumsum()
    running_max_end = np.maximum.accumulate(group_offset + spans["end"])
    first_idx = np.flatnonzero(
        group_offset + spans["start"] > np.append(0, running_max_end)[:-1]
    )
    merged = spans.take(first_idx)
    merged["end"] = np.maximum.reduceat(spans["end"], first_idx)
    return merged


def span_buckets(spans: np.ndarray, n_buckets: int) -> np.ndarray:
    return draws.random_bits(spans["doc"], spans["part"]) % np.uint64(n_buckets)


def merge_packed_spans(packed_df: DataFrame) -> DataFrame:
    """Merge packed spans, bucketed by ``span_buckets``, into disjoint, non-adjacent ``SPANS_SCHEMA`` rows."""

    def merge_bucket(spans: np.ndarray) -> pa.RecordBatch:
        spans = merge_spans(spans)
        return pa.record_batch({name: spans[name] for name in SPAN_DTYPE.names})

    return map_buckets(packed_df, SPAN_DTYPE, merge_bucket, SPANS_SCHEMA)
