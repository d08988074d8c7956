import math
from datetime import date

import numpy as np
import pytest
from pytest import approx

from foldwise import ModelStore
from foldwise.models.linear import LinearModel
from foldwise.runtime import create_small_dataframe
from foldwise.streaming import learning, monitoring, scoring
from foldwise.streaming.arrivals import read_parquet_stream
from tests.builders import (
    FEATURES,
    make_labelled_rows,
    make_log_table,
    make_log_row,
    to_spark,
)

MODELS = [LinearModel(("x",), (1.0,), 0.0)]


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "job")


def remove_last_commit(tmp_path):
    """Delete the latest checkpoint commit to simulate a crash between writing and committing a micro-batch."""
    commits_dir = tmp_path / "job" / "progress" / "commits"
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


def run_with_restarts(spark, tmp_path, batch_dfs, start_query):
    """Restart the streaming query for each input batch, forcing a replay of the previous micro-batch."""
    input_dir = str(tmp_path / "inbox")
    for batch_index, batch_df in enumerate(batch_dfs):
        if batch_index:
            remove_last_commit(tmp_path)
        batch_df.coalesce(1).write.mode("append").parquet(input_dir)
        for _ in range(2 if batch_index else 1):
            start_query(
                read_parquet_stream(spark, input_dir, batch_df.schema)
            ).awaitTermination()


def test_each_key_is_scored_exactly_once(spark, tmp_path, folder):
    batches = [[(1, 0.0), (1, 0.0), (2, None)], [(1, 0.0), (3, 1000.0)]]
    batch_dfs = [
        create_small_dataframe(spark, rows, "id int, x double") for rows in batches
    ]
    run_with_restarts(
        spark,
        tmp_path,
        batch_dfs,
        lambda stream_df: scoring.score_rows(stream_df, MODELS, ["id"], folder),
    )
    assert sorted(scoring.read_scores(spark, folder, "id int").collect()) == [
        (1, 0.5),
        (2, None),
        (3, 1.0),
    ]


def test_each_file_is_scored_exactly_once_with_audit_record(spark, tmp_path, folder):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()

    def run_query():
        scoring.score_upload_folder(
            spark, str(input_dir), MODELS, folder
        ).awaitTermination()

    assert scoring.read_receipts(spark, folder).isEmpty()
    # Synthetic input files, including an intentionally malformed record.
    (input_dir / "a.csv").write_text("id,x\n1,0\n2,1000\n3,n/a\n")
    (input_dir / "b.csv").write_text("id,x\n")
    run_query()
    remove_last_commit(tmp_path)
    run_query()
    (input_dir / "c.csv").write_text("x,id\n-1000,4\n")
    run_query()
    audit_records = {
        row.file_id[-5:]: row[1:]
        for row in scoring.read_receipts(spark, folder).collect()
    }
    assert audit_records == {
        "a.csv": (2, 1, 0.75),
        "b.csv": (0, 0, None),
        "c.csv": (1, 0, 0.0),
    }
    assert sorted(
        row.id for row in spark.read.csv(f"{folder}/scores", header=True).collect()
    ) == ["1", "2", "4"]
    assert [
        row.line_text for row in spark.read.parquet(f"{folder}/quarantine").collect()
    ] == ["3,n/a"]


def test_classification_metrics_count_each_row_exactly_once(spark, tmp_path, folder):
    first_batch = [
        make_log_row(0, "a", 1, 0.75),
        make_log_row(1, "a", 1, 0.5),
        make_log_row(0, "unusable", 1, math.nan),
    ]
    batch_dfs = [
        make_log_table(spark, rows)
        for rows in (
            first_batch,
            [first_batch[0], make_log_row(2, "a", None, 0.5, day=-400)],
        )
    ]
    run_with_restarts(
        spark,
        tmp_path,
        batch_dfs,
        lambda stream_df: monitoring.track_class_metrics(stream_df, folder),
    )
    assert sorted(monitoring.read_class_metrics(spark, folder).collect()) == [
        (
            "a",
            "v1",
            3,
            1,
            2 / 3,
            1.0,
            2 / 3,
            0.8,
            approx(-math.log(0.75 * 0.75 * 0.5) / 3),
        ),
        ("unusable", "v1", 0, 1, None, None, None, None, None),
    ]


def test_daily_error_includes_late_rows_and_ignores_duplicates(spark, tmp_path, folder):
    first_batch = [
        make_log_row(0, "a", 0, 3),
        make_log_row(0, "a", 0, math.inf, day=365),
    ]
    batch_dfs = [
        make_log_table(spark, rows)
        for rows in (first_batch, [*first_batch, make_log_row(1, "a", 0, -4, day=0.99)])
    ]
    run_with_restarts(
        spark,
        tmp_path,
        batch_dfs,
        lambda stream_df: monitoring.track_daily_error(stream_df, folder),
    )
    assert sorted(monitoring.read_daily_error(spark, folder).collect()) == [
        ("a", "v1", date(2025, 1, 1), 2, 0, approx(12.5**0.5), 4.0),
        ("a", "v1", date(2026, 1, 1), 0, 1, None, None),
    ]


def test_streaming_naive_bayes_matches_batch_fit(spark, tmp_path, folder):
    pdf = make_labelled_rows(missing=0.05)
    store = ModelStore(spark, str(tmp_path / "models"))

    def start_query(stream_df):
        return learning.train_streaming_naive_bayes(
            stream_df, "y", (0, 1), FEATURES, store, "v1", folder
        )

    in_first_batch = (pdf.y == 0) & (pdf.id < 700)
    run_with_restarts(
        spark,
        tmp_path,
        [to_spark(spark, pdf[in_first_batch]), to_spark(spark, pdf[~in_first_batch])],
        start_query,
    )
    valid_pdf = pdf.dropna()
    statistics = learning.read_class_statistics(store, "v1").collect()
    assert len(statistics) == 6
    for row in statistics:
        values = valid_pdf.loc[valid_pdf.y == row.label, row.feature_name]
        variance = np.var(values) + 1e-9 * valid_pdf[FEATURES].var(ddof=0).max()
        assert row[2:] == approx(
            (len(values), len(values) / len(valid_pdf), values.mean(), variance),
            rel=1e-12,
        )
