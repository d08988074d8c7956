"""Spark session utilities for shared storage, checkpointing and distributing this package to executors."""

from __future__ import annotations

import atexit
import io
import shutil
import tempfile
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from foldwise import filesystem

_lock = threading.RLock()
_applications_with_package: set[str] = set()
_step_folder: ContextVar[str | None] = ContextVar("step_folder", default=None)
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_running_writes: dict[tuple[SparkSession, str], tuple[int, str]] = {}


def get_session(app_name: str = "foldwise") -> SparkSession:
    """Return the active session, or create one with the master and resource settings from ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .getOrCreate()
    )


def shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset; it then gets a temporary folder for the life of the process.
    """
    sc = spark.sparkContext
    with _lock:
        checkpoint_dir = (
            spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
        )
        if not checkpoint_dir:
            if sc.master.partition("[")[0] != "local":
                raise RuntimeError(
                    "set spark.checkpoint.dir to a folder that all executors can reach"
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="foldwise-")
            atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{shared_folder(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def materialize(table: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to shared storage so it can be reused without recomputation, even after executor loss."""
    if _step_folder.get():
        return stored(table)
    shared_folder(table.sparkSession)
    return table.checkpoint()


@contextmanager
def temporary_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Yield a unique path under the shared directory and delete that path on exit."""
    temp_dir = scratch_folder(spark, label)
    try:
        yield temp_dir
    finally:
        filesystem.remove_temp_dir(spark, temp_dir)


@contextmanager
def tidy_step(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the data written in this block by ``materialize``, or by ``stored`` without a path."""
    with temporary_folder(spark, "step") as step_dir:
        token = _step_folder.set(step_dir)
        try:
            yield
        finally:
            _step_folder.reset(token)


def stored(
    table: DataFrame,
    path: str | None = None,
    compression: str | None = None,
    partition_by: str | None = None,
) -> DataFrame:
    """Write a DataFrame to a new Parquet path and read it back; an alternative to ``materialize`` for large tables.

    Later scans benefit from column pruning, and upstream shuffle files are cleaned up immediately.
    """
    spark = table.sparkSession
    path = path or _new_table_path(spark)
    with _shuffle_cleanup(spark):
        table.write.parquet(path, compression=compression, partitionBy=partition_by)
    return spark.read.schema(table.schema).parquet(path)


def materialize_and_union(tables: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by appending each to Parquet, so shuffle files exist for only one at a time."""
    path = None
    for table in tables:
        spark = table.sparkSession
        path = path or _new_table_path(spark)
        with _shuffle_cleanup(spark):
            table.write.parquet(path, mode="append", compression="zstd")
    return spark.read.schema(table.schema).parquet(path)


def _shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    return write_option(spark, _SHUFFLE_CLEANUP, "true")


@contextmanager
def write_option(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily set a session config that Spark does not offer as a per-write option.

    Overlapping writes are reference-counted, and the last one to finish restores the original value.
    """
    with _lock:
        n_writes, original_value = _running_writes.get((spark, name)) or (
            0,
            spark.conf.get(name),
        )
        spark.conf.set(name, value)
        _running_writes[spark, name] = n_writes + 1, original_value
    try:
        yield
    finally:
        with _lock:
            n_writes, _ = _running_writes.pop((spark, name))
            if n_writes > 1:
                _running_writes[spark, name] = n_writes - 1, original_value
            else:
                spark.conf.set(name, original_value)


def materialize_steps(
    table: DataFrame, steps: Iterable[Callable[[DataFrame], DataFrame]]
) -> DataFrame:
    """Apply the steps in order, writing each result to Parquet and deleting it once the next one is written."""
    spark, previous_path = table.sparkSession, None
    for step in steps:
        path = _new_table_path(spark)
        try:
            with tidy_step(spark):
                table = stored(step(table), path, "zstd")
        finally:
            if previous_path:
                filesystem.remove_temp_dir(spark, previous_path)
        previous_path = path
    return table


def _new_table_path(spark: SparkSession) -> str:
    return f"{_step_folder.get() or shared_folder(spark)}/table-{uuid.uuid4().hex[:12]}"


@contextmanager
def cached(table: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for the duration of a ``with`` block."""
    table.persist()
    try:
        yield table
    finally:
        table.unpersist()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the Python workers, once per application."""
    sc = spark.sparkContext
    with _lock:
        if sc.applicationId in _applications_with_package:
            return
        package_dir = Path(__file__).parent
        # A package imported from an archive was already distributed with --py-files.
        if package_dir.is_dir():
            buffer = io.BytesIO()
            with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
                for source in sorted(package_dir.rglob("*.py")):
                    archive.writestr(
                        source.relative_to(package_dir.parent).as_posix(),
                        source.read_bytes(),
                    )
            path = scratch_folder(spark, package_dir.name) + ".zip"
            filesystem.write_bytes(spark, path, buffer.getvalue())
            sc.addPyFile(path)
        _applications_with_package.add(sc.applicationId)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow to avoid starting Python workers."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )
