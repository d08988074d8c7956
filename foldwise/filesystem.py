"""File operations that DataFrame readers and writers do not provide, for any Hadoop-compatible filesystem."""

from __future__ import annotations

from pyspark.sql import SparkSession

_BYTES_PER_CALL = 2**22


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def list_directory(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def write_bytes(spark: SparkSession, path: str, content: bytes = b"") -> None:
    """Create a file, failing if it already exists."""
    fs, hadoop_path = _resolve_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        for start in range(0, len(content), _BYTES_PER_CALL):
            stream.write(content[start : start + _BYTES_PER_CALL])
    finally:
        stream.close()


def commit_file(spark: SparkSession, staged: str, path: str) -> None:
    """Rename a staged file to its final path, overwriting any existing file."""
    hadoop = spark._jvm.org.apache.hadoop.fs
    fs, hadoop_path = _resolve_path(spark, path)
    options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    options[0] = hadoop.Options.Rename.OVERWRITE
    file_context = hadoop.FileContext.getFileContext(
        fs.getUri(), spark._jsc.hadoopConfiguration()
    )
    file_context.rename(
        fs.makeQualified(hadoop.Path(staged)), fs.makeQualified(hadoop_path), options
    )


def remove_temp_dir(spark: SparkSession, path: str) -> None:
    """Recursively delete a uniquely named directory that the caller created earlier in this run."""
    fs, hadoop_path = _resolve_path(spark, path)
    fs.delete(hadoop_path, True)
