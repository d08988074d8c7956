"""Shared operator helpers for tokenisation, document keys and size-bounded batching."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    regexp_count,
    regexp_extract_all,
    row_number,
    struct,
    transform,
    xxhash64,
)

# A word is a run of characters other than space, tab, line feed, vertical tab, form feed or carriage return. This
# matches both the JVM's interpretation of the pattern and Python's ``bytes.split``.
WORD = r"\S+"
_BYTES_PER_BATCH = 2**21


def text_or_empty(column: str = "text") -> Column:
    return coalesce(col(column), lit(""))


def text_bytes() -> Column:
    return text_or_empty().cast("binary")


def words(text: Column) -> Column:
    return regexp_extract_all(text, lit(WORD), 0)


def word_count(text: Column) -> Column:
    return regexp_count(text, lit(WORD)).cast("long")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once; inside a lambda Spark would re-evaluate it per element."""
    return transform(array(value), lambda bound_value: body(bound_value))[0]


def document_key() -> Column:
    """Build a key that distinguishes documents even with duplicate or null ids. Joins on this struct are null-safe."""
    return struct("doc_id", xxhash64(text_or_empty()).alias("text_hash"))


def distinct_documents(docs: DataFrame) -> DataFrame:
    """Deduplicate by document key, returning ``document`` and ``row``. Spark prunes duplicates before the shuffle."""
    keyed = docs.select(document_key().alias("document"), struct("*").alias("row"))
    tiebreaker = col("row").dropFields("text").cast("string")
    ranked = keyed.withColumn(
        "copy", row_number().over(Window.partitionBy("document").orderBy(tiebreaker))
    )
    return ranked.filter(col("copy") == 1).drop("copy")


def slices(values: pa.Array, target_bytes: int) -> Iterator[slice]:
    """Split a string or binary array into slices of about ``target_bytes``; a single value is never split."""
    slice_ids = (
        np.cumsum(pc.binary_length(values).fill_null(0).to_numpy(), dtype=np.int64)
        // target_bytes
    )
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return (slice(start, end) for start, end in pairwise([*starts, len(values)]))


def map_slices(
    func: Callable[[pa.Array], pa.Array], values: pa.Array, return_type: pa.DataType
) -> pa.Array:
    """Apply ``func`` to a batch of texts slice by slice, then release unused memory so idle workers do not hold it."""
    chunks = [func(values[row_slice]) for row_slice in slices(values, _BYTES_PER_BATCH)]
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()
    return pa.chunked_array(chunks, return_type).combine_chunks()


def to_byte_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the contiguous bytes of a string or binary array and its value offsets, including the final end offset."""
    values = values.cast(pa.binary())
    if not len(values):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(values.buffers()[1], np.int32)[values.offset :][
        : len(values) + 1
    ].astype(np.int64)
    return (
        np.frombuffer(values.buffers()[2], np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets; the inverse of ``to_byte_buffer``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int32)),
        pa.py_buffer(data.view(np.uint8)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def join_binaries(
    values: pa.Array, offsets: pa.Array | np.ndarray, separator: bytes = b""
) -> pa.Array:
    """Concatenate the binary values between each pair of consecutive offsets."""
    return pc.binary_join(pa.ListArray.from_arrays(offsets, values), separator)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``sizes``."""
    return np.arange(sizes.sum()) + (starts - (np.cumsum(sizes) - sizes)).repeat(sizes)


def run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the indices where any key differs from its previous value, including index 0."""
    is_run_start = np.ones(len(keys[0]), bool)
    is_run_start[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_run_start)
