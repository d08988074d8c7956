import tracemalloc

import numpy as np
import pytest

from foldwise.models import passes
from foldwise.models.histograms import accumulate_histograms


@pytest.mark.parametrize("n_rows", [0, 50, 1_000, 50_000])
def test_histograms_are_accumulated_with_bounded_memory(n_rows):
    rng, n_features = np.random.default_rng(0), 41
    bins = rng.integers(32, size=(n_features, n_rows), dtype=np.uint8)
    node_slots = rng.integers(1, 4, n_rows)
    values = rng.normal(size=n_rows)
    histograms, expected = np.zeros((2, n_features * 5, 2, 32))
    for feature, feature_bins in enumerate(bins):
        for channel, weights in enumerate((values, 1)):
            np.add.at(
                expected, (feature * 5 + node_slots, channel, feature_bins), weights
            )
    tracemalloc.start()
    try:
        accumulate_histograms(histograms, node_slots, bins, [values, None])
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert np.abs(histograms - expected).max() < 1e-9 and peak_bytes < 2**22


def test_compact_rows_need_only_one_task_per_core(spark):
    df = spark.range(1).select(*["id"] * 40)
    n_cores = max(2, spark.sparkContext.defaultParallelism)
    n_rows = n_cores * passes.MAX_TASK_VALUES // 8
    assert passes.choose_task_count(df, n_rows) == 5 * n_cores
    assert passes.choose_task_count(df, n_rows, kept_values=8) == n_cores
