"""Compare the sort-based and distributed exact split searches with brute force, without Spark."""

import tracemalloc

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pytest import approx

from foldwise.models.thresholds import (
    Sample,
    DistributedSplitSearch,
    find_sorted_splits,
)

N_BINS = 4
VALUES = st.one_of(
    st.integers(-3, 3).map(float), st.floats(allow_nan=False, allow_infinity=False)
)
ROWS = st.lists(
    st.tuples(VALUES, VALUES, st.integers(0, 9), st.integers(1, 3)),
    min_size=2,
    max_size=60,
)


class TwoBlocks:
    """Test double that runs aggregations over two blocks (even and odd rows) and counts the passes."""

    n_passes = 0

    def ask(self, aggregation):
        self.n_passes += 1
        totals = aggregation.merge(
            np.stack([aggregation.measure([(block,)]) for block in (0, 1)])
        )
        return [
            aggregation.answer(totals[items], items)
            for items in aggregation.slices(min(2, len(totals)))
        ]


def find_distributed_split(x, label, weight, n_bins=N_BINS):
    edges = np.sort(x)[:, :: x.shape[1] // (n_bins - 1) + 1]
    bins = np.stack([*map(np.searchsorted, edges, x)])
    blocks = TwoBlocks()

    def iter_samples(block):
        indices = np.arange(block, len(label), 2)
        yield Sample(
            x, indices, bins, indices, 0 * indices, label[indices], weight[indices]
        )

    search = DistributedSplitSearch(
        iter_samples,
        np.average(label, weights=weight)[None],
        np.arange(len(x))[None],
        n_bins,
    )
    (split,) = search.best_splits(blocks)
    return split, blocks.n_passes


def squared_error(label, weight, is_left):
    sides = ((label[mask], weight[mask]) for mask in (is_left, ~is_left))
    return sum(
        weights @ (labels - np.average(labels, weights=weights)) ** 2
        for labels, weights in sides
    )


@settings(deadline=None, max_examples=300)
@given(ROWS)
def test_sorted_and_distributed_searches_find_same_optimal_split(rows):
    *x, label, weight = np.array(rows, float).T
    x = np.array(x)
    errors = [
        squared_error(label, weight, values <= split_value)
        for values in x
        for split_value in np.unique(values)[:-1]
    ]
    if errors and np.ptp(label):
        ranks = np.stack([np.unique(values, return_inverse=True)[1] for values in x])
        weighted_residuals = (label - np.average(label, weights=weight)) * weight
        sizes = np.array([len(label)])
        candidates = np.array([[0, 1]])
        (feature,), (threshold,) = find_sorted_splits(
            x, ranks, weighted_residuals, weight, sizes, candidates
        )
        assert squared_error(label, weight, x[feature] <= threshold) == approx(
            min(errors), abs=1e-9
        )
        assert find_distributed_split(x, label, weight)[0][
            ["choice", "threshold"]
        ].tolist() == (feature, threshold)


def test_search_takes_few_passes_for_random_labels_and_one_for_constant_labels():
    rng = np.random.default_rng(0)
    x = rng.normal(size=(3, 200_000))
    label = rng.normal(size=200_000)
    ones = np.ones(200_000)
    split, n_passes = find_distributed_split(x, label, ones, n_bins=64)
    ranks = x.argsort().argsort()
    sizes = np.array([len(label)])
    expected = find_sorted_splits(
        x, ranks, label - label.mean(), ones, sizes, np.arange(3)[None]
    )
    assert (split["choice"], split["threshold"]) == expected and n_passes <= 4

    split, n_passes = find_distributed_split(x, 0.1 * ones, ones, n_bins=64)
    assert not split["gains"] and n_passes == 1


def test_search_does_not_allocate_arrays_of_feature_matrix_size():
    rng = np.random.default_rng(1)
    indices = np.arange(50_000)
    bins = rng.integers(16, size=(40, len(indices)), dtype=np.uint8)
    label = rng.normal(size=len(indices))
    sample = Sample(
        bins + rng.random(bins.shape),
        indices,
        bins,
        indices,
        0 * indices,
        label + bins[7],
        np.ones(len(indices)),
    )
    search = DistributedSplitSearch(
        lambda _: [sample], sample.label.mean()[None], np.arange(len(bins))[None], 16
    )
    tracemalloc.start()
    try:
        (split,) = search.best_splits(TwoBlocks())
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert split["choice"] == 7 and peak_bytes < sample.x.nbytes / 2
