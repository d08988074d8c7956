"""Range partitioning of packed records using sampled splitters, run in multiple passes (waves) to cap shuffle size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id

from foldwise.llm import parcels
from foldwise.llm.documents import slices
from foldwise.runtime import stored

SAMPLES_PER_BUCKET = 32
# Capped because the current wave's splitters are sent to every task.
MAX_BUCKETS_PER_WAVE = 2**18
_BYTES_PER_BATCH = 2**18
_SAMPLES_PER_TASK = 2**18
# Buffer this many bytes before packing, so packed rows stay large even with thousands of buckets.
_BYTES_PER_SCATTER = 2**24

# Takes a record count and returns a NumPy index that selects from those records.
RecordSelector = Callable[[int], np.ndarray | slice]


@dataclass(frozen=True)
class RangeBuckets:
    """Range partitioner that splits records of dtype ``kind`` into buckets of about ``bucket_size``, in byte order.

    ``to_records(batch, selector)`` builds the selected records from a batch with a ``bytes`` column.
    """

    kind: np.dtype
    to_records: Callable[[pa.RecordBatch, RecordSelector], np.ndarray]
    bucket_size: int
    wave_bytes: float

    def apply(
        self, df: DataFrame, func: Callable[[np.ndarray], pa.Table], schema: str
    ) -> DataFrame:
        """Apply ``func`` to each bucket and union the results. Scans ``df`` once for sampling and once per wave."""
        packed_dfs = (
            df.mapInArrow(partial(self._deal, wave), parcels.PACKED_SCHEMA)
            for wave in self._waves(df)
        )
        return reduce(
            DataFrame.union,
            (
                stored(parcels.map_buckets(wave, self.kind, func, schema))
                for wave in packed_dfs
            ),
        )

    def _records(
        self, batches: Iterable[pa.RecordBatch], selector: RecordSelector
    ) -> Iterator[np.ndarray]:
        for batch in batches:
            yield from (
                self.to_records(batch[rows], selector)
                for rows in slices(batch["bytes"], _BYTES_PER_BATCH)
            )

    def _sample(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rng = np.random.default_rng(TaskContext.get().partitionId())
        fraction = SAMPLES_PER_BUCKET / self.bucket_size
        for records in self._records(
            batches, lambda n_records: rng.random(n_records) < fraction
        ):
            yield pa.record_batch({"record": parcels.serialize_records(records)})

    def _waves(self, df: DataFrame) -> Iterator[np.ndarray]:
        """Yield the splitters for each wave. Each wave starts with the last splitter of the previous one."""
        sample_df = stored(df.mapInArrow(self._sample, "record binary"))
        record_size = self.kind.itemsize
        # Splitters are selected at a fixed stride within each partition, so partitions must be much longer than it.
        sorted_df = sample_df.orderBy("record").coalesce(
            sample_df.count() // _SAMPLES_PER_TASK + 1
        )
        splitters_df = sorted_df.filter(
            monotonically_increasing_id() % SAMPLES_PER_BUCKET
            == SAMPLES_PER_BUCKET // 2
        )
        splitters = chain(
            (bytes(row.record) for row in splitters_df.toLocalIterator()),
            [b"\xff" * record_size],
        )
        bucket_budget = int(self.wave_bytes / (self.bucket_size * record_size))
        wave_size = min(
            max(bucket_budget, 2 * df.sparkSession.sparkContext.defaultParallelism),
            MAX_BUCKETS_PER_WAVE,
        )
        wave = [bytes(record_size)]
        while next_splitters := list(islice(splitters, wave_size)):
            # Any non-decreasing splitters give a correct result, even if a retried task selects different ones.
            wave = [
                wave[-1],
                *sorted(max(splitter, wave[-1]) for splitter in next_splitters),
            ]
            yield np.array(wave, f"S{record_size}")

    def _deal(
        self, splitters: np.ndarray, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        buffer, n_bytes = [], 0
        for records in self._records(batches, slice):
            bucket_ids = np.searchsorted(
                splitters, records.view(splitters.dtype), side="right"
            )
            is_in_wave = (0 < bucket_ids) & (bucket_ids < len(splitters))
            buffer.append((records.compress(is_in_wave), bucket_ids[is_in_wave]))
            n_bytes += buffer[-1][0].nbytes
            if n_bytes >= _BYTES_PER_SCATTER:
                yield parcels.pack_by_bucket(*map(np.concatenate, zip(*buffer)))
                buffer, n_bytes = [], 0
        if buffer:
            yield parcels.pack_by_bucket(*map(np.concatenate, zip(*buffer)))
