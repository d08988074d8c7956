"""Repeated passes over cached training rows for iterative learners.

Rows stay on the executors. Each pass reduces every partition to an array of statistics whose size depends on the
model rather than the row count, and Spark combines those arrays.
"""

from __future__ import annotations

import itertools
import math
import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import reduce
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import BinaryType, LongType, StructType

from foldwise.models.training_set import TrainingSet
from foldwise.runtime import ship_package

MIN_TASK_ROWS = 6_000
MAX_TASK_VALUES = 2**25
BATCH_VALUES = 2**21
# Partial aggregates with more than this many values in total are merged by a shuffle instead of on the driver.
MAX_COLLECTED_VALUES = 2**22
SLICE_VALUES = 2**15
_PACKED_BYTES = 2**17

_fit_counter = itertools.count()
_MESSAGE_SCHEMA = (
    StructType()
    .add("key", LongType())
    .add("order", LongType())
    .add("content", BinaryType())
)


class Batch(NamedTuple):
    """A batch of training rows. ``x`` has one row per feature, with NaN for missing values."""

    key: np.ndarray
    fold: np.ndarray
    label: np.ndarray
    x: np.ndarray

    def training(self, fold: int) -> Batch:
        """Return the training rows for the model that holds out ``fold``."""
        train_mask = self.fold != fold
        return (
            self
            if train_mask.all()
            else Batch(*(array.compress(train_mask, axis=-1) for array in self))
        )

    def pieces(self, n_rows: int) -> Iterator[Batch]:
        """Split the batch into evenly sized chunks of at most ``n_rows`` rows."""
        return map(
            Batch,
            *(
                np.array_split(array, math.ceil(len(self.key) / n_rows), axis=-1)
                for array in self
            ),
        )


def _as_batch(records: list[pa.RecordBatch]) -> Batch:
    key, fold, label, *features = (
        values.to_numpy() for values in pa.Table.from_batches(records).columns
    )
    x = np.stack(features)
    x[np.isinf(x)] = np.nan
    return Batch(key, fold, label, x)


def _chunk_by_size(
    items: Iterable, size_fn: Callable[[Any], int], target_size: int
) -> Iterator[list]:
    """Group consecutive items into chunks, ending each chunk once its total size reaches ``target_size``."""
    chunk, size = [], 0
    for item in items:
        chunk.append(item)
        size += size_fn(item)
        if size >= target_size:
            yield chunk
            chunk, size = [], 0
    if size:
        yield chunk


def _iter_batches(records: Iterable[pa.RecordBatch]) -> Iterator[Batch]:
    return map(
        _as_batch,
        _chunk_by_size(
            records, lambda record: record.num_rows * record.num_columns, BATCH_VALUES
        ),
    )


def _serialize_messages(
    messages: Iterable[tuple[int, Any]],
) -> Iterator[pa.RecordBatch]:
    """Pickle messages and number them by partition and position so they sort deterministically after a shuffle."""
    numbered = enumerate(messages, TaskContext.get().partitionId() << 32)
    rows = (
        {"key": int(key), "order": order, "content": pickle.dumps(content)}
        for order, (key, content) in numbered
    )
    return map(
        pa.RecordBatch.from_pylist,
        _chunk_by_size(rows, lambda row: len(row["content"]), _PACKED_BYTES),
    )


def _deserialize_messages(
    records: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, Any]]:
    for record in records:
        for key, content in zip(record["key"].to_pylist(), record["content"]):
            yield key, pickle.loads(content.as_buffer())


def map_batches(
    rows: DataFrame,
    map_fn: Callable[[Iterator[Batch]], Iterable[tuple[int, Any]]],
    all_at_once: bool = False,
) -> DataFrame:
    """Apply ``map_fn`` to each partition's batches and return the (``key``, pickled ``content``) messages."""
    ship_package(rows.sparkSession)
    is_packed = rows.columns == _MESSAGE_SCHEMA.names

    def map_partition(records: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _serialize_messages(
            map_fn(
                _iter_batches(
                    (record for _, record in _deserialize_messages(records))
                    if is_packed
                    else records
                )
            )
        )

    return rows.mapInArrow(map_partition, _MESSAGE_SCHEMA, barrier=all_at_once)


def pack_batches(rows: DataFrame, n_tasks: int) -> tuple[DataFrame, int]:
    """Serialize each Arrow batch as a single value to avoid row-by-row conversion on every pass."""
    ship_package(rows.sparkSession)
    return (
        rows.mapInArrow(
            lambda records: _serialize_messages((0, record) for record in records),
            _MESSAGE_SCHEMA,
        ),
        n_tasks,
    )


def choose_task_count(
    rows: DataFrame,
    n_rows: int,
    min_task_rows: float | None = None,
    kept_values: float = math.inf,
) -> int:
    """Choose one task per core, or fewer if tasks would be too small to justify the overhead, or more if too large.

    Learners that compress their rows pass ``kept_values``, the number of 8-byte values retained per row.
    """
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    parallelism = min(n_cores, math.ceil(n_rows / (min_task_rows or MIN_TASK_ROWS)))
    return max(
        2,
        parallelism,
        math.ceil(n_rows * min(len(rows.columns), kept_values) / MAX_TASK_VALUES),
    )


def spread(rows: DataFrame, n_tasks: int) -> tuple[DataFrame, int]:
    """Repartition numeric rows evenly, sort them deterministically, and return them with the partition count."""
    return rows.repartition(n_tasks, "key").sortWithinPartitions("key"), n_tasks


def repartition_training_rows(
    data: TrainingSet, folds: Sequence[int]
) -> tuple[DataFrame, int]:
    """Repartition the training rows for the given folds, choosing the task count from the data size."""
    rows = data.numeric_rows(folds)
    return spread(rows, choose_task_count(rows, data.n_train(*folds)))


def init_totals(shape: tuple[int, ...], combine: np.ufunc) -> np.ndarray:
    """Return the initial accumulator: zeros for a sum, or negative infinity for a maximum."""
    return np.zeros(shape) if combine is np.add else np.full(shape, -np.inf)


class PassRunner:
    """Context manager that caches numeric training rows and runs passes over them."""

    def __init__(self, rows: DataFrame, n_tasks: int):
        # Spark shares one cache between identical plans; a unique ID stops a concurrent fit from unpersisting this one.
        self._cached = rows.withColumn("_fit", lit(next(_fit_counter)))
        self.rows = self._cached.drop("_fit")
        self.n_tasks = n_tasks

    def __enter__(self) -> PassRunner:
        self._cached.persist()
        return self

    def __exit__(self, *_) -> None:
        self._cached.unpersist()

    def aggregate(
        self,
        accumulate: Callable[[Batch, np.ndarray], None],
        shape: tuple[int, ...],
        combine: np.ufunc = np.add,
        finalize: Callable[[np.ndarray], np.ndarray] = np.asarray,
    ) -> np.ndarray:
        """Run one pass that accumulates each task's batches into an array, then merges the arrays by sum or maximum.

        ``finalize`` reduces the result and must treat entries along the first axis independently, because
        large results are split along that axis and finalized on the executors.
        """

        def aggregate_partition(batches: Iterator[Batch]) -> np.ndarray:
            totals = init_totals(shape, combine)
            for batch in batches:
                accumulate(batch, totals)
            return totals

        if self.n_tasks * math.prod(shape) <= MAX_COLLECTED_VALUES:
            partials = map_batches(
                self.rows, lambda batches: [(0, aggregate_partition(batches))]
            ).collect()
            return finalize(
                reduce(combine, (pickle.loads(row.content) for row in partials))
            )
        n_slices = min(
            shape[0], self.n_tasks, math.ceil(math.prod(shape) / SLICE_VALUES)
        )
        slices = self.shuffle(
            lambda batches: enumerate(
                np.array_split(aggregate_partition(batches), n_slices)
            ),
            lambda _, partials: finalize(reduce(combine, partials)),
            n_slices,
        )
        return np.concatenate(slices)

    def shuffle(
        self,
        map_fn: Callable[[Iterator[Batch]], Iterable[tuple[int, Any]]],
        reduce_fn: Callable[[int, Iterator[Any]], Any],
        n_reducers: int,
    ) -> list:
        """Run one map-reduce pass over (key, content) pairs and return the reduced results, sorted by key."""

        def reduce_groups(
            groups: Iterator[tuple[int, Iterator]],
        ) -> Iterator[pa.RecordBatch]:
            return _serialize_messages(
                (key, reduce_fn(key, contents)) for key, contents in groups
            )

        results = self.regroup(
            map_fn, reduce_groups, n_reducers, _MESSAGE_SCHEMA
        ).collect()
        return [
            pickle.loads(row.content)
            for row in sorted(results, key=lambda row: row.key)
        ]

    def regroup(
        self,
        map_fn: Callable[[Iterator[Batch]], Iterable[tuple[int, Any]]],
        to_records: Callable[
            [Iterator[tuple[int, Iterator]]], Iterable[pa.RecordBatch]
        ],
        n_reducers: int,
        schema: StructType | str,
    ) -> DataFrame:
        """Group the output of ``map_fn`` by key and convert the groups to a DataFrame with ``to_records``."""

        def read_groups(records: Iterator[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
            groups = itertools.groupby(
                _deserialize_messages(records), key=lambda message: message[0]
            )
            return to_records(
                (key, (content for _, content in group)) for key, group in groups
            )

        messages_df = map_batches(self.rows, map_fn)
        return (
            messages_df.repartitionById(n_reducers, messages_df["key"].cast("int"))
            .sortWithinPartitions("key", "order")
            .mapInArrow(read_groups, schema)
        )
