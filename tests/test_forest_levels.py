"""Tests for how much training data a forest scans and stores while building each tree level."""

import numpy as np
import pytest

from foldwise import get_learner
from foldwise.models import forests
from foldwise.models.passes import Batch
from foldwise.models.tallies import DistinctValues
from tests.builders import REGRESSION_PROBLEM, make_continuous_rows, to_spark


def test_rows_are_sampled_once_per_tree_regardless_of_depth(spark, monkeypatch):
    n_sampled = spark.sparkContext.accumulator(0)

    class CountingExtraTrees(forests.ExtraTrees):
        def row_weights(self, tree, keys):
            n_sampled.add(len(keys))
            return np.ones(len(keys), np.uint8)

    monkeypatch.setattr(forests, "SUBTREE_SHARE", 0)
    learner = CountingExtraTrees(is_classifier=False, n_trees=2, max_depth=5)
    training_set = REGRESSION_PROBLEM.training_set(
        to_spark(spark, make_continuous_rows(300)), learner
    )
    learner.fit(training_set, [0])
    assert n_sampled.value == 2 * training_set.n_train(0)


def test_node_is_fully_scanned_only_if_first_rows_are_constant():
    x = np.zeros((2, 200))
    node_slots = np.arange(200) // 100
    x[:, :100], x[1, -1] = np.arange(100), 5
    block = forests._TrainingBlock(None, np.arange(200.0), x, None, None)
    level = forests._LocalLevel(
        block, np.ones(200, np.uint8), node_slots, DistinctValues([(), ()])
    )
    summary = level.summarise(np.arange(2), 2, n_varying=1)
    assert (0 < summary.high[0, :2]).all() and (summary.high[0, :2] < 99).all()
    assert summary.high[1].tolist() == [0, 5, 199] and summary.mean.tolist() == [
        49.5,
        149.5,
    ]
    assert level.summarise(np.arange(2), 2, n_varying=np.inf).high[0].tolist() == [
        99,
        99,
        99,
    ]


def test_blocks_use_two_bytes_per_value_and_preserve_threshold_comparisons():
    x = np.random.default_rng(0).normal(size=(2, 2 * forests.BLOCK_ROWS))
    keys = np.arange(2 * forests.BLOCK_ROWS)
    builder = forests._ForestBuilder(
        get_learner("extratrees_reg"), 1, 2, 0.0, None, DistinctValues([(), ()])
    )
    for block, _ in builder.load(Batch(keys, 0 * keys, x[0], x)):
        assert block.x is None and block.lines.itemsize == 2
        row_groups = forests._NodeRowGroups.at_root(
            0, np.ones(len(block.key), np.uint8)
        )
        for threshold in (-9.0, x[1, 17], 0.25, 9.0):
            assert (
                row_groups.goes_left(block, np.array([1]), np.array([threshold]))
                == (x[1, block.key] <= threshold)
            ).all()


@pytest.mark.parametrize("n_tests", [1, 6, 8, 11])
@pytest.mark.parametrize("sizes", [[1], [3, 1, 40], [5_000, 2]])
def test_batched_left_sums_match_per_split_sums(n_tests, sizes):
    rng = np.random.default_rng(0)
    node_ids = np.arange(len(sizes)).repeat(sizes)
    left_masks = rng.random((n_tests, len(node_ids))) < 0.3
    values = rng.normal(size=len(node_ids))
    expected = [
        [np.bincount(node_ids, is_left * weights) for is_left in left_masks]
        for weights in (values, 1)
    ]
    assert forests._compute_left_sums(
        list(left_masks), values, np.array(sizes)
    ) == pytest.approx(np.array(expected), abs=1e-10)
