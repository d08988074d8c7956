"""Tests that per-task memory during fold assignment does not grow with the table size."""

import json
from contextlib import contextmanager

import pytest

from foldwise.operators import folds
from foldwise.sources.tables import write_table
from tests import brute_force


@contextmanager
def finished_tasks(spark, folder):
    """Yield a list that is filled on exit with the block's task metrics, read from an event log in ``folder``."""
    jvm = spark._jvm
    sc = spark._jsc.sc()
    task_metrics = []
    conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), jvm.java.net.URI(folder.as_uri()), conf
    )
    listener.start()
    sc.listenerBus().waitUntilEmpty()
    sc.addSparkListener(listener)
    try:
        yield task_metrics
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()
    events = map(json.loads, (folder / "events").read_bytes().splitlines())
    task_metrics.extend(
        event["Task Metrics"] for event in events if "Task Metrics" in event
    )


def get_writer_peak_memory(task_metrics):
    return {
        task["Peak Execution Memory"]
        for task in task_metrics
        if task["Output Metrics"]["Records Written"]
    }


def test_write_preserves_rows_when_folds_exceed_open_file_limit(spark, tmp_path):
    df = spark.range(200, numPartitions=1).selectExpr("id", "int(id % 40) AS kfold")
    assert sorted(write_table(df, str(tmp_path), ["kfold"]).collect()) == [
        (key, key % 40) for key in range(200)
    ]


def test_failed_write_restores_session_config(spark, tmp_path):
    original_max_writers = spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")
    df = spark.range(3).selectExpr(
        "id", "if(id = 2, raise_error('no fold'), 0) AS kfold"
    )
    with pytest.raises(Exception, match="no fold"):
        write_table(df, str(tmp_path), ["kfold"])
    assert (
        spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")
        == original_max_writers
        == "0"
    )


@pytest.mark.parametrize("n_rows", [20_003, 80_003])
def test_fold_boundary_search_has_bounded_shuffle_read_per_task(
    spark, tmp_path, monkeypatch, n_rows
):
    monkeypatch.setattr(folds, "KEYS_PER_RANGE", 200, raising=False)
    with finished_tasks(spark, tmp_path) as task_metrics:
        folds_df = folds.contiguous_folds(spark.range(n_rows, numPartitions=4), 5)
    assert (
        max(task["Shuffle Read Metrics"]["Total Records Read"] for task in task_metrics)
        <= 4 * 300
    )
    assert sorted(folds_df.collect()) == list(
        enumerate(brute_force.contiguous_folds(n_rows, 5))
    )
