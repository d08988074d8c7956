from types import SimpleNamespace

import pytest

from foldwise import filesystem, runtime
from foldwise.runtime import materialize, shared_folder, materialize_steps


def make_fake_session(master, conf):
    """Return a fake SparkSession and a list that records the checkpoint directories set on it."""
    checkpoint_dirs = []
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(conf=conf, sparkContext=context), checkpoint_dirs


def test_cluster_uses_configured_checkpoint_dir():
    spark, checkpoint_dirs = make_fake_session(
        "yarn", {"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert [shared_folder(spark)] == checkpoint_dirs == ["hdfs:///shared"]


def test_cluster_without_checkpoint_dir_raises():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(make_fake_session("yarn", {})[0])


def test_local_session_uses_temporary_checkpoint_dir():
    spark, checkpoint_dirs = make_fake_session("local[2]", {})
    assert [shared_folder(spark)] == checkpoint_dirs


def test_materialize_steps_cleans_up_intermediate_results(spark):
    def double_ids(df):
        return materialize(df).selectExpr("2 * id AS id")

    checkpoint_dir = shared_folder(spark)
    existing_paths = set(filesystem.list_directory(spark, checkpoint_dir))
    result_df = materialize_steps(spark.range(3), [double_ids] * 3)
    assert sorted(result_df.collect()) == [(0,), (8,), (16,)]
    assert (
        len(set(filesystem.list_directory(spark, checkpoint_dir)) - existing_paths) == 1
    )


def test_overlapping_shuffle_cleanup_contexts_restore_session_config(spark):
    original_value = spark.conf.get(runtime._SHUFFLE_CLEANUP)
    first = runtime._shuffle_cleanup(spark)
    second = runtime._shuffle_cleanup(spark)
    first.__enter__()
    with second:
        first.__exit__(None, None, None)
        assert spark.conf.get(runtime._SHUFFLE_CLEANUP) == "true"
    assert spark.conf.get(runtime._SHUFFLE_CLEANUP) == original_value == "false"
