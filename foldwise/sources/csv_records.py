"""Parallel record parsing for CSV files whose quoted values may contain line breaks.

Spark can split a text file at any line, but a task cannot tell whether its first line starts inside quotes. The first
pass therefore scans each split under both initial quote states, computing the record count and final state for each.
Chaining these summaries from the start of each file resolves the actual state, and the second pass joins the lines
into numbered records. Only the few records that cross a split or batch boundary are shuffled.

As in Spark's CSV reader, a quote opens a value only at the start of a field; elsewhere, as in ``70"``, it is a literal.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, array_sort, col, collect_list, struct

from foldwise.runtime import ship_package, stored

# Minimum split size when distributing files across all cores.
MIN_SPLIT_BYTES = 2**16
_QUOTE, _COMMA = b'",'
_SPLIT_SUMMARY_SCHEMA = (
    "file string, offset long, ends_quoted array<boolean>, n_records array<long>"
)
_FRAGMENT_SCHEMA = (
    "record_no long, is_header boolean, text binary, is_whole boolean, offset long"
)


class Records(NamedTuple):
    """File headers (``text``) and data records (zero-based ``record_no`` and ``text``)."""

    headers: DataFrame
    rows: DataFrame


class _SplitStart(NamedTuple):
    """Initial state of a split: its quote state, first new record number, and the record number of its file's header."""

    is_quoted: bool
    record_no: int
    header_no: int


def _read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each ``line`` with its ``file`` and split ``offset``. Splits are stable even if the executor count changes."""
    scan_session = spark._jsparkSession.cloneSession()
    scan_session.conf().set("spark.sql.files.openCostInBytes", str(MIN_SPLIT_BYTES))
    scan = DataFrame(scan_session.read().option("lineSep", "\n").text(path), spark)
    lines = scan.selectExpr(
        "_metadata.file_path file",
        "_metadata.file_block_start offset",
        "binary(value) line",
    )._jdf
    return DataFrame(
        spark._jsparkSession.createDataFrame(lines.rdd(), lines.schema()), spark
    )


def _group_by_split(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[tuple[str, int], Iterator[pa.Array]]]:
    def iter_chunks(
        batch: pa.RecordBatch,
    ) -> Iterator[tuple[tuple[str, int], pa.Array]]:
        file, offset, lines = batch.columns
        is_boundary = pc.or_(
            pc.not_equal(file[1:], file[:-1]), pc.not_equal(offset[1:], offset[:-1])
        )
        for start, end in pairwise([0, *(np.flatnonzero(is_boundary) + 1), len(lines)]):
            yield (file[start].as_py(), offset[start].as_py()), lines[start:end].cast(
                pa.binary()
            )

    chunks = (chunk for batch in batches if len(batch) for chunk in iter_chunks(batch))
    return (
        (split, map(itemgetter(1), group))
        for split, group in groupby(chunks, itemgetter(0))
    )


def _starts_quoted(lines: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the quote state before each line and after the last, for an unquoted and a quoted initial state.

    An even-length run of quotes leaves the state unchanged. An odd-length run closes an open value. If none is open, it
    opens one at the start of a field and is a literal elsewhere, so a mid-field odd run always ends unquoted.
    """
    offsets = np.frombuffer(lines.buffers()[1], np.int32)[lines.offset :][
        : len(lines) + 1
    ]
    content = np.frombuffer(lines.buffers()[2], np.uint8)
    quote_positions = offsets[0] + np.flatnonzero(
        content[offsets[0] : offsets[-1]] == _QUOTE
    )
    starts_line = offsets[np.searchsorted(offsets, quote_positions)] == quote_positions
    run_starts = np.flatnonzero(
        starts_line | (np.diff(quote_positions, prepend=-2) > 1)
    )
    odd_runs = run_starts[np.diff(run_starts, append=len(quote_positions)) % 2 == 1]
    starts_field = starts_line[odd_runs] | (
        content[quote_positions[odd_runs] - 1] == _COMMA
    )
    last_reset = np.maximum.accumulate(
        np.append(0, np.where(starts_field, 0, np.arange(1, len(odd_runs) + 1)))
    )
    n_runs_before = np.searchsorted(quote_positions[odd_runs], offsets)
    is_quoted = (n_runs_before - last_reset[n_runs_before]) % 2 == 1
    return is_quoted, is_quoted ^ (last_reset[n_runs_before] == 0)


def _is_blank(lines: pa.Array) -> np.ndarray:
    return pc.is_in(lines, pa.array([b"", b"\r"])).to_numpy(zero_copy_only=False)


def _summarise_splits(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for (file, offset), chunks in _group_by_split(batches):
        in_quotes, n_records = [False, True], [0, 0]
        for lines in chunks:
            quote_states = _starts_quoted(lines)
            is_blank = _is_blank(lines)
            for initial_state in (False, True):
                is_quoted = quote_states[in_quotes[initial_state]]
                n_records[initial_state] += np.count_nonzero(
                    ~(is_quoted[:-1] | is_blank)
                )
                in_quotes[initial_state] = bool(is_quoted[-1])
        summary = {
            "file": file,
            "offset": offset,
            "ends_quoted": in_quotes,
            "n_records": n_records,
        }
        yield pa.RecordBatch.from_pylist([summary])


def _resolve_split_starts(
    summaries: Iterable[tuple],
) -> dict[tuple[str, int], _SplitStart] | None:
    """Return the initial state of each split, or None if a file has an unterminated quote."""
    starts, n_rows = {}, 0
    for _, splits in groupby(sorted(summaries), itemgetter(0)):
        start = _SplitStart(False, n_rows - 1, n_rows - 1)
        for file, offset, ends_quoted, n_records in splits:
            starts[file, offset] = start
            start = _SplitStart(
                ends_quoted[start.is_quoted],
                start.record_no + n_records[start.is_quoted],
                start.header_no,
            )
        if start.is_quoted:
            return None
        n_rows = max(n_rows, start.record_no)
    return starts


def _extract_record_fragments(
    chunks: Iterator[pa.Array], offset: int, start: _SplitStart
) -> Iterator[pa.RecordBatch]:
    """Yield the records in a split. Records that span chunks are emitted as fragments with ``is_whole`` set to false."""
    in_quotes = start.is_quoted
    record_no = start.record_no
    for chunk_no, lines in enumerate(chunks):
        is_quoted = _starts_quoted(lines)[in_quotes]
        is_blank = _is_blank(lines)
        bounds = np.union1d(np.flatnonzero(~is_quoted), [0, len(lines)])
        is_start = ~is_quoted[bounds[:-1]]
        is_end = ~is_quoted[bounds[1:]]
        keep_mask = ~(is_start & is_blank[bounds[:-1]])
        record_nos = record_no - 1 + np.cumsum(is_start & keep_mask)
        texts = pc.binary_join(pa.ListArray.from_arrays(bounds, lines), b"\n")
        texts = pc.if_else(
            pc.and_(pc.ends_with(texts, "\r"), is_end),
            pc.binary_slice(texts, 0, -1),
            texts,
        )
        columns = [
            record_nos,
            record_nos == start.header_no,
            texts,
            is_start & is_end,
            np.full(len(texts), offset + chunk_no),
        ]
        yield pa.record_batch(
            columns, ["record_no", "is_header", "text", "is_whole", "offset"]
        ).filter(keep_mask)
        in_quotes = bool(is_quoted[-1])
        record_no = record_nos[-1] + 1


def read_records(spark: SparkSession, path: str) -> Records | None:
    """Read records numbered in file path order, skipping blank lines. Return None if a quote is unterminated.

    The records are materialized in the shared directory, so later scans do not need Python workers.
    """
    ship_package(spark)
    lines = _read_lines(spark, path)
    # Safe to collect: only a few numbers per split, and the driver already holds the list of splits.
    if (
        starts := _resolve_split_starts(
            lines.mapInArrow(_summarise_splits, _SPLIT_SUMMARY_SCHEMA).collect()
        )
    ) is None:
        return None
    broadcast_starts = spark.sparkContext.broadcast(starts)

    def extract_fragments(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for (file, offset), chunks in _group_by_split(batches):
            yield from _extract_record_fragments(
                chunks, offset, broadcast_starts.value[file, offset]
            )

    fragments = stored(
        lines.mapInArrow(extract_fragments, _FRAGMENT_SCHEMA)
    ).withColumn("text", col("text").cast("string"))
    sorted_texts = array_sort(collect_list(struct("offset", "text")))["text"]
    reassembled = (
        fragments.filter("NOT is_whole")
        .groupBy("record_no", "is_header")
        .agg(array_join(sorted_texts, "\n"))
    )
    records = (
        fragments.filter("is_whole")
        .select("record_no", "is_header", "text")
        .union(reassembled)
    )
    return Records(
        records.filter("is_header").select("text"),
        records.filter("NOT is_header").drop("is_header"),
    )
