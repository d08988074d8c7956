"""Streaming metrics over prediction logs.

The state store holds the running sums for each metric, and every micro-batch upserts the updated groups into a
metrics table. There is no watermark, so late-arriving rows are always counted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.streaming import StreamingQuery

from foldwise.functions.metrics import MAX_ABS_ERROR
from foldwise.operators.evaluation import evaluate
from foldwise.operators.run_reports import RUN_KEY
from foldwise.runtime import create_small_dataframe
from foldwise.sources.keyed_table import KeyedTable
from foldwise.streaming.arrivals import deduplicate_stream, start, state_on_disk

CLASS_METRICS = ["accuracy", "precision", "recall", "f1", "logloss"]
RUN_DAY_KEY = [*RUN_KEY, "score_date"]


def _metrics_table(
    spark: SparkSession, job_dir: str, key_columns: Sequence[str]
) -> KeyedTable:
    """Return the metrics table. Rows are versioned by batch ID, which makes batch retries idempotent."""
    return KeyedTable(spark, f"{job_dir}/metrics", key_columns, "batch_id")


def _start_metrics_upsert(
    metrics_df: DataFrame,
    key_columns: Sequence[str],
    job_dir: str,
    trigger_interval: str | None,
) -> StreamingQuery:
    table = _metrics_table(metrics_df.sparkSession, job_dir, key_columns)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.merge(batch_df.withColumn("batch_id", lit(batch_id).cast("bigint")))

    return start(
        metrics_df.writeStream.outputMode("update").foreachBatch(upsert_batch),
        job_dir,
        trigger_interval,
    )


def _read(
    spark: SparkSession, job_dir: str, key_columns: Sequence[str], columns_ddl: str
) -> DataFrame:
    table = _metrics_table(spark, job_dir, key_columns)
    if not table.parts():
        return create_small_dataframe(
            spark, [], f"model_name string, model_version string, {columns_ddl}"
        )
    return table.read().drop("batch_id")


def track_class_metrics(
    log_df: DataFrame, job_dir: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Track cumulative metrics for each classifier run, deriving predicted classes from the scores."""
    metrics_df = evaluate(log_df, CLASS_METRICS, "y_true", score="y_proba", by=RUN_KEY)
    masked_df = metrics_df.withColumns(
        {name: expr(f"if(n_valid > 0, {name}, null)") for name in CLASS_METRICS}
    )
    return _start_metrics_upsert(masked_df, RUN_KEY, job_dir, trigger_interval)


def read_class_metrics(spark: SparkSession, job_dir: str) -> DataFrame:
    metrics_ddl = ", ".join(f"{name} double" for name in CLASS_METRICS)
    return _read(
        spark, job_dir, RUN_KEY, f"n_valid bigint, n_rejected bigint, {metrics_ddl}"
    )


def track_daily_error(
    log_df: DataFrame, job_dir: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Track each regressor run's error by ``scored_at`` date, deduplicating redelivered rows."""
    dedup_key = ["id", *RUN_KEY, "scored_at"]
    deduplicated_df = deduplicate_stream(
        log_df.select(*dedup_key, "y_true", "y_pred"), dedup_key
    )
    dated_df = deduplicated_df.withColumn("score_date", col("scored_at").cast("date"))
    metrics_df = evaluate(
        dated_df, ["rmse", MAX_ABS_ERROR], "y_true", "y_pred", by=RUN_DAY_KEY
    )
    with state_on_disk(log_df.sparkSession):
        return _start_metrics_upsert(metrics_df, RUN_DAY_KEY, job_dir, trigger_interval)


def read_daily_error(spark: SparkSession, job_dir: str) -> DataFrame:
    columns_ddl = "score_date date, n_valid bigint, n_rejected bigint, rmse double, max_abs_error double"
    return _read(spark, job_dir, RUN_DAY_KEY, columns_ddl)
