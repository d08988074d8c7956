"""Helpers for reading file streams and starting checkpointed streaming queries."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

MAX_BATCH_BYTES = 64 * 2**30
# By default Spark skips files a week older than the newest one seen; late-arriving files must never be dropped.
_MAX_FILE_AGE = "36500d"
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def create_file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Create a file stream reader, limiting file listing to two tasks per core unless already configured.

    By default every listing launches one task per path, and each task result is far larger than the name it returns.
    A running query keeps reading this setting from its session, so it is not restored.
    """
    if spark.conf.get(_LISTING_PARALLELISM_KEY, None) is None:
        spark.conf.set(
            _LISTING_PARALLELISM_KEY, 2 * spark.sparkContext.defaultParallelism
        )
    return spark.readStream.options(
        maxBytesPerTrigger=MAX_BATCH_BYTES, maxFileAge=_MAX_FILE_AGE
    )


def read_parquet_stream(
    spark: SparkSession, input_dir: str, schema: StructType | str
) -> DataFrame:
    """Stream Parquet files from ``input_dir`` and its subdirectories."""
    return (
        create_file_stream_reader(spark)
        .schema(schema)
        .parquet(input_dir, recursiveFileLookup=True)
    )


def deduplicate_stream(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Deduplicate by key over the lifetime of the stream. Rows with the same key must be identical.

    Spark shuffles all duplicates of a key to one stateful task, so each Arrow batch is deduplicated first to limit skew.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = pa.Table.from_batches([batch])
            yield from table.group_by(table.column_names, use_threads=False).aggregate(
                []
            ).to_batches()

    return df.mapInArrow(deduplicate_batches, df.schema).dropDuplicates(
        list(key_columns)
    )


def start(
    writer: DataStreamWriter, job_dir: str, trigger_interval: str | None
) -> StreamingQuery:
    """Start or resume a streaming query checkpointed under ``job_dir``.

    With a trigger interval such as '1 minute', it runs indefinitely; otherwise it processes the available data and stops.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        writer.option("checkpointLocation", f"{job_dir}/progress")
        .trigger(**trigger)
        .start()
    )


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Use the RocksDB state store for queries started in this context, unless another provider is configured.

    Deduplicating without a watermark retains every key, so in-memory state would exhaust the executor heap.
    """
    unset_keys = [
        name for name in _ROCKSDB_STATE_CONFIG if spark.conf.get(name, None) is None
    ]
    for name in unset_keys:
        spark.conf.set(name, _ROCKSDB_STATE_CONFIG[name])
    try:
        yield
    finally:
        for name in unset_keys:
            spark.conf.unset(name)
