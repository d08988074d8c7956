"""Compare tally-based splits with sort-based splits and check the reduced number of data passes."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pytest import approx

from foldwise import cross_validate
from foldwise.models import forests, gang, lockstep, tallies, trees
from foldwise.models.tallies import DistinctValues
from foldwise.models.thresholds import (
    Sample,
    DistributedSplitSearch,
    find_sorted_splits,
)
from tests.builders import (
    CLASSIFICATION_PROBLEM,
    FEATURES,
    REGRESSION_PROBLEM,
    make_labelled_rows,
    to_spark,
)
from tests.test_thresholds import N_BINS, ROWS, TwoBlocks

TREE_STRUCTURE_COLUMNS = ["tree_no", "node_no", "feature", "threshold"]


def make_rounded_table(spark):
    """Build a DataFrame with 96 distinct values per feature, more than the bin count used in these tests."""
    rows = make_labelled_rows(900)
    rows[FEATURES] += np.random.default_rng(1).integers(0, 8, (len(rows), 3)) / 32
    return to_spark(spark, rows)


def fit_and_count_passes(monkeypatch, fit):
    """Return the result of `fit` and the number of data passes used to train its trees."""
    original_ask = lockstep._RDDRows.ask
    aggregations = []
    with monkeypatch.context() as patch:
        patch.setattr(gang, "MAX_TASKS", 0)
        patch.setattr(
            lockstep._RDDRows,
            "ask",
            lambda rows, agg: aggregations.append(agg) or original_ask(rows, agg),
        )
        return fit(), len(aggregations)


@settings(deadline=None, max_examples=300)
@given(ROWS, st.tuples(st.booleans(), st.booleans()), st.permutations([0, 1]))
def test_tally_split_matches_sorted_split_for_any_encoded_feature_subset(
    rows, encoded_mask, feature_order
):
    *x, label, weight = np.array(rows, float).T
    x, candidates = np.array(x), np.array([feature_order])
    if np.ptp(label) and (x != x[:, :1]).any():
        distinct_values = DistinctValues(
            [
                np.unique(values) if is_encoded else ()
                for values, is_encoded in zip(x, encoded_mask)
            ]
        )
        ranks = DistinctValues.coded(x)[0].astype(int)
        mean = np.average(label, weights=weight)
        bins = ranks * N_BINS // (ranks.max() + 1)

        def iter_samples(block):
            indices = np.arange(block, len(label), 2)
            yield Sample(
                x,
                indices,
                bins,
                indices,
                0 * indices,
                label[indices],
                weight[indices],
                distinct_values.encode(x),
                indices,
            )

        (split,) = tallies.best_splits(
            DistributedSplitSearch(iter_samples, mean[None], candidates, N_BINS),
            distinct_values,
            TwoBlocks(),
        )
        expected = find_sorted_splits(
            x,
            ranks,
            (label - mean) * weight,
            weight,
            np.array([len(label)]),
            candidates,
        )
        assert (split["choice"], split["threshold"]) == expected


def test_boosted_classifier_takes_one_pass_per_level_plus_one_for_leaves(
    spark, monkeypatch
):
    def fit():
        run = cross_validate(
            make_rounded_table(spark),
            CLASSIFICATION_PROBLEM,
            "gradientboost_clf",
            folds=[0],
            n_trees=1,
            n_bins=8,
        )
        return run.models[0].nodes

    nodes, n_passes = fit_and_count_passes(monkeypatch, fit)
    monkeypatch.setattr(tallies, "MAX_VALUES", 0)
    expected = fit()
    assert (
        n_passes == 4
        and nodes[TREE_STRUCTURE_COLUMNS].tolist()
        == expected[TREE_STRUCTURE_COLUMNS].tolist()
    )
    assert nodes["value"] == approx(expected["value"])


def test_random_forest_takes_two_passes_per_level_plus_one_for_leaves(
    spark, monkeypatch
):
    def fit():
        options = {"folds": [0], "n_trees": 2, "max_depth": 2, "n_bins": 8}
        run = cross_validate(
            make_rounded_table(spark), REGRESSION_PROBLEM, "randomforest_reg", **options
        )
        return trees.sort_nodes(run.models[0].gathered.nodes)

    monkeypatch.setattr(forests, "SUBTREE_SHARE", 0)
    nodes, n_passes = fit_and_count_passes(monkeypatch, fit)
    monkeypatch.setattr(forests, "LISTED_VALUES", 100)
    monkeypatch.setattr(forests, "SUBTREE_SHARE", 0.8)
    assert (
        n_passes == 5
        and nodes[TREE_STRUCTURE_COLUMNS].tolist()
        == fit()[TREE_STRUCTURE_COLUMNS].tolist()
    )


def test_positive_and_negative_zero_have_same_encoding():
    x = np.array([[-0.0, 2.0, 0.0, -1.0], [5.0, 6.0, 7.0, 8.0]])
    assert DistinctValues([[-1.0, 0.0, 2.0], ()]).encode(x).tolist() == [
        [1, 2, 1, 0],
        [0, 0, 0, 0],
    ]
