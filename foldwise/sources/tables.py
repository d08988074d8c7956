"""Batch readers and writers for Parquet and CSV tables."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from contextlib import nullcontext

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import array, col, from_csv, inline
from pyspark.sql.types import StringType, StructField, StructType

from foldwise import filesystem
from foldwise.functions.csv_fields import ANY_NON_FINITE, infer_column_type
from foldwise.functions.numeric import column, quoted
from foldwise.operators.ordering import with_row_ids
from foldwise.runtime import write_option
from foldwise.sources import csv_records

# RFC 4180 with a header, preserving whitespace and microsecond precision.
_CSV_FORMAT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_CSV_TIMESTAMPS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
# Cap the file size, since a multiline CSV file is cheapest to read in a single task.
_CSV_ROWS_PER_FILE = 2_000_000
# Files up to this size are not worth splitting on record boundaries.
MAX_WHOLE_FILE_BYTES = 2**24
# Finding record boundaries costs more than parsing, so a file must be this many times the bytes per core to justify it.
_FILE_SKEW_FACTOR = 2
# Name prefixes Spark uses for data files, commit markers and uncommitted task attempts.
_OUTPUT_PREFIXES = ("part-", "_SUCCESS", "_temporary")
# Each open Parquet file buffers a compressed row group. At this limit, a task falls back to sorting its remaining rows.
_MAX_OPEN_FILES = 16


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def repartition_to_cores(df: DataFrame) -> DataFrame:
    """Repartition a scan with few partitions across all cores, ahead of expensive per-row work."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(n_cores) if 2 * df.rdd.getNumPartitions() <= n_cores else df


def _parser_options() -> dict:
    # Spark reads any field equal to nullValue as null, even when quoted, so use a sentinel that no field will match.
    sentinels = {
        "nullValue": uuid.uuid4().hex,
        "positiveInf": "inf",
        "negativeInf": "-inf",
    }
    return _CSV_FORMAT | sentinels | {"mode": "FAILFAST"}


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    multiline: bool = True,
    needs_type: Callable[[str], bool] = lambda name: True,
    id_column: str | None = None,
) -> DataFrame:
    """Read RFC 4180 CSV files that share the same header.

    An unquoted empty field is null and a quoted one is the empty string. Records that do not match the schema raise an
    error. Without a schema, an extra scan infers types for the columns selected by ``needs_type``; the others remain
    strings. If the files lack ``id_column``, it is added with IDs that increase in record order.

    A file that is large relative to the input size per core is split across tasks, unless it has an unterminated quote.
    Disable ``multiline`` if no value contains a line break to skip the two scans that find its record boundaries.
    """
    df = None
    if (
        multiline
        and _has_oversized_file(spark, path)
        and (records := csv_records.read_records(spark, path))
    ):
        df = _parse_records(
            records, _scan_csv(spark, path, schema, multiline), id_column
        )
    df = _scan_csv(spark, path, schema, multiline) if df is None else df
    df = df if schema else _with_inferred_types(df, needs_type)
    return with_row_ids(df, id_column) if id_column else df


def read_numbered_csv(
    spark: SparkSession,
    path: str,
    name: str,
    needs_type: Callable[[str], bool] = lambda name: True,
) -> DataFrame:
    """Read like ``read_csv``, but in parallel at any file size, adding a zero-based record index as column ``name``."""
    scan_df = _scan_csv(spark, path, None, multiline=True)
    if name.lower() in map(str.lower, scan_df.columns):
        raise ValueError(f"{path} already has a column {name!r}")
    if not (records := csv_records.read_records(spark, path)):
        raise ValueError(f"{path} has a quote that is never closed")
    return _with_inferred_types(_parse_records(records, scan_df, name), needs_type)


def _scan_csv(
    spark: SparkSession, path: str, schema: StructType | str | None, multiline: bool
) -> DataFrame:
    """Read with Spark's built-in CSV reader, which cannot split files in multiline mode."""
    reader = spark.read.options(
        **_parser_options(), multiLine=multiline, enforceSchema=False
    )
    if multiline:
        # Set lineSep explicitly, since Spark's auto-detection also normalizes line breaks inside values.
        header = spark.read.text(path, lineSep="\n").first()
        reader = reader.option(
            "lineSep", "\r\n" if header and header.value.endswith("\r") else "\n"
        )
    return reader.csv(path, schema)


def _has_oversized_file(spark: SparkSession, path: str) -> bool:
    files_df = spark.read.format("binaryFile").load(path)
    # Leave inputs with partition columns to Spark's built-in reader.
    if files_df.columns[-1] != "content":
        return False
    max_bytes, total_bytes = files_df.selectExpr(
        "zeroifnull(max(length))", "zeroifnull(sum(length))"
    ).first()
    bytes_per_core = total_bytes / spark.sparkContext.defaultParallelism
    return (
        max_bytes > MAX_WHOLE_FILE_BYTES
        and max_bytes >= _FILE_SKEW_FACTOR * bytes_per_core
    )


def _parse_records(
    records: csv_records.Records, scan_df: DataFrame, id_column: str | None
) -> DataFrame:
    """Parse records with the schema of ``scan_df``, adding record numbers as ``id_column`` unless it already exists."""
    header_schema = StructType(
        [StructField(name, StringType()) for name in scan_df.columns]
    )
    headers = (
        records.headers.select(
            from_csv("text", header_schema.toDDL(), _parser_options())
        )
        .distinct()
        .take(2)
    )
    for (header,) in headers:
        if any(
            actual and actual.lower() != expected.lower()
            for actual, expected in zip(header, scan_df.columns)
        ):
            raise ValueError(
                f"the CSV header {list(header)} does not name the columns {scan_df.columns}"
            )
    fields = inline(array(from_csv("text", scan_df.schema.toDDL(), _parser_options())))
    needs_id = id_column and id_column.lower() not in map(str.lower, scan_df.columns)
    return records.rows.select(
        fields, *([col("record_no").alias(id_column)] if needs_id else [])
    )


def _with_inferred_types(df: DataFrame, needs_type: Callable[[str], bool]) -> DataFrame:
    """Infer and cast column types. Spark's inference accepts one spelling of NaN and falls back to string for others."""
    if not (
        names := [
            name for name, dtype in df.dtypes if dtype == "string" and needs_type(name)
        ]
    ):
        return df
    fields_df = df.selectExpr(
        f"posexplode(array({', '.join(map(quoted, names))})) AS (position, text)"
    )
    dtypes = dict(
        fields_df.groupBy("position")
        .agg(infer_column_type(col("text"), ANY_NON_FINITE))
        .collect()
    )
    return df.withColumns(
        {
            name: column(name).try_cast(dtypes.get(i, "string"))
            for i, name in enumerate(names)
        }
    )


def _create_overwrite_writer(
    df: DataFrame, path: str, partition_by: Sequence[str]
) -> DataFrameWriter:
    """Create an overwrite-mode writer. Spark clears the directory first, so it must contain only previous output."""
    prefixes = (*_OUTPUT_PREFIXES, *(f"{name}=" for name in partition_by))
    if unexpected := [
        name
        for name in filesystem.list_directory(df.sparkSession, path)
        if not name.startswith(prefixes)
    ]:
        raise ValueError(
            f"will not replace {path}: {unexpected[0]!r} is not earlier output"
        )
    return (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy(*partition_by)
    )


def write_csv(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    single_file: bool = False,
) -> None:
    """Write CSV files with headers, overwriting previous output. ``single_file`` runs the write in a single task."""
    writer = _create_overwrite_writer(
        df.coalesce(1) if single_file else df, path, partition_by
    )
    max_records = 0 if single_file else _CSV_ROWS_PER_FILE
    writer.options(
        **_CSV_FORMAT, **_CSV_TIMESTAMPS, lineSep="\n", maxRecordsPerFile=max_records
    ).csv(path)


def is_parquet(path: str) -> bool:
    return path.rstrip("/").endswith(".parquet")


def read_data(
    spark: SparkSession, path: str, *csv_settings, **csv_options
) -> DataFrame:
    """Read Parquet if the path ends in ``.parquet``; otherwise read CSV, forwarding extra arguments to ``read_csv``."""
    return (
        spark.read.parquet(path)
        if is_parquet(path)
        else read_csv(spark, path, *csv_settings, **csv_options)
    )


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write Parquet, overwriting previous output, and return a DataFrame backed by the written files.

    Each task keeps one file open per ``partition_by`` value, avoiding Spark's default sort before a partitioned write.
    """
    spark = df.sparkSession
    concurrent_writers = write_option(
        spark, "spark.sql.maxConcurrentOutputFileWriters", str(_MAX_OPEN_FILES)
    )
    with concurrent_writers if partition_by else nullcontext():
        _create_overwrite_writer(df, path, partition_by).parquet(path)
    written_df = spark.read.schema(df.schema).parquet(path)
    return written_df.select(*map(quoted, df.columns))
