import pytest
from pyspark.sql.functions import raise_error

from foldwise import filesystem
from foldwise.runtime import create_small_dataframe
from foldwise.sources import keyed_table
from foldwise.sources.keyed_table import KeyedTable
from tests.builders import get_physical_plan


@pytest.fixture
def table(spark, tmp_path):
    return KeyedTable(spark, str(tmp_path), ["id"], "revision")


def make_update_batch(table, *rows):
    return create_small_dataframe(
        table.spark, rows, "id int, revision int, target double"
    )


def test_stored_versions_aggregates_only_rows_matching_batch_keys(table):
    table.merge(make_update_batch(table, (1, 1, 0.1), (2, 1, 0.2)))
    table.merge(make_update_batch(table, (1, 5, 0.5), (3, 1, 0.3)))
    versions_df = table.stored_versions(
        make_update_batch(table, (1, 9, 0.9)).select("id")
    )
    join_subplan = get_physical_plan(versions_df).partition("BroadcastHashJoin")[2]
    assert (
        versions_df.collect() == [(1, 5)]
        and "FileScan" in join_subplan
        and "hashpartitioning" not in join_subplan
    )


def test_merge_updates_row_only_for_higher_version(table, tmp_path):
    initial_df = make_update_batch(
        table, (1, 2, 0.2), (1, 1, 0.1), (2, 1, 0.5), (2, 1, 0.5)
    )
    assert table.merge(initial_df)
    assert table.merge(make_update_batch(table, (1, 2, 0.9), (2, 3, None), (3, 1, 0.3)))
    files_before_replay = sorted(tmp_path.rglob("*"))
    assert not table.merge(initial_df)
    assert sorted(tmp_path.rglob("*")) == files_before_replay
    assert sorted(table.read().collect()) == [(1, 2, 0.2), (2, 3, None), (3, 1, 0.3)]


def test_empty_first_batch_creates_empty_table(table):
    assert not table.merge(make_update_batch(table))
    assert (
        table.read().columns == ["id", "revision", "target"] and table.read().isEmpty()
    )


def test_failed_merge_leaves_table_unchanged(table, monkeypatch):
    def fail_write(*_):
        raise OSError("stopped")

    table.merge(make_update_batch(table, (1, 1, 0.1)))
    update_df = make_update_batch(table, (1, 2, 0.2))
    with pytest.raises(Exception, match="stopped"):
        table.merge(
            update_df.repartition(2).withColumn(
                "target", raise_error("stopped").cast("double")
            )
        )
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(filesystem, "write_bytes", fail_write)
        table.merge(update_df)
    assert table.read().collect() == [(1, 1, 0.1)]
    assert table.merge(update_df) and table.read().collect() == [(1, 2, 0.2)]


def test_compaction_limits_part_count_and_retains_files_from_previous_runs(
    table, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed_table, "MAX_PARTS", 2)
    KeyedTable(table.spark, table.folder, table.key, table.version).merge(
        make_update_batch(table, (0, 1, 0.0))
    )
    (previous_run_part,) = table.parts()
    for revision in range(1, 5):
        table.merge(make_update_batch(table, (1, revision, revision)))
    assert sorted(table.read().collect()) == [(0, 1, 0.0), (1, 4, 4.0)]
    assert len(table.parts()) == 1 and (tmp_path / "parts" / previous_run_part).exists()
    assert len(list((tmp_path / "parts").iterdir())) == 5
