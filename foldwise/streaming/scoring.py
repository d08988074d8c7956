"""Streaming scoring of rows and uploaded files. Each job stores its checkpoint and output under one directory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from foldwise import filesystem
from foldwise.models.base import Model
from foldwise.operators.scoring import with_ensemble_score
from foldwise.plans.prediction import default_layout, score_uploads
from foldwise.runtime import create_small_dataframe
from foldwise.sources import uploads
from foldwise.streaming.arrivals import (
    deduplicate_stream,
    create_file_stream_reader,
    start,
    state_on_disk,
)

RECEIPT_SCHEMA = "file_id string, n_scored bigint, n_refused bigint, mean_target double"


def score_rows(
    df: DataFrame,
    models: Sequence[Model],
    key_columns: Sequence[str],
    job_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Append each key and its ensemble score (``target``) to a table, dropping duplicates however late they arrive."""
    scores_df = deduplicate_stream(
        with_ensemble_score(df, models).select(*key_columns, "target"), key_columns
    )
    with state_on_disk(df.sparkSession):
        return start(
            scores_df.writeStream.format("parquet").option("path", f"{job_dir}/scores"),
            job_dir,
            trigger_interval,
        )


def _read_output(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a streaming query's output, or return an empty DataFrame before its first batch."""
    return (
        spark.read.schema(schema).parquet(path)
        if filesystem.exists(spark, path)
        else create_small_dataframe(spark, [], schema)
    )


def read_scores(spark: SparkSession, job_dir: str, key_schema: str) -> DataFrame:
    return _read_output(spark, f"{job_dir}/scores", f"{key_schema}, target double")


def score_upload_folder(
    spark: SparkSession,
    input_dir: str,
    models: Sequence[Model],
    job_dir: str,
    layout: uploads.Layout | None = None,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Score each CSV file that lands in ``input_dir``, writing to ``scores``, ``quarantine`` and ``receipts``.

    Each micro-batch contains whole files and overwrites its own output partitions, so retries are idempotent.
    """

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        output_paths = (
            f"{job_dir}/{name}/batch={batch_id}"
            for name in ("scores", "quarantine", "receipts")
        )
        score_uploads(batch_df, models, layout or default_layout(models), *output_paths)

    lines_df = uploads.read_lines(create_file_stream_reader(spark), input_dir)
    return start(
        lines_df.writeStream.foreachBatch(score_batch), job_dir, trigger_interval
    )


def read_receipts(spark: SparkSession, job_dir: str) -> DataFrame:
    """Return one summary row per scored file, with the file path as ``file_id``."""
    return _read_output(spark, f"{job_dir}/receipts", RECEIPT_SCHEMA).drop("batch")
