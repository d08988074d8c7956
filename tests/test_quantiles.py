import numpy as np
from pytest import approx

from foldwise import Problem, cross_validate
from foldwise.models.histograms import compute_bin_edges
from foldwise.models.passes import PassRunner
from tests.builders import collect_scores

DISTRIBUTION_EXPRS = [
    "sin(id)",
    "1.7e9 + id % 2000 * 1e-4",
    "exp(id / 40 - 250)",
    "if(id % 3 = 0, id, -0D)",
    "double('nan')",
]


def test_tree_splits_on_rare_value_in_large_dataset(spark):
    df = spark.range(400_000).selectExpr(
        "id",
        "1 AS kfold",
        "if(id = 123456, 3, id % 2 * 5) AS x",
        "if(id = 123456, 1000D, 0D) AS z",
    )
    run = cross_validate(
        df,
        Problem("z", 2),
        "gradientboost_reg",
        folds=[0],
        n_trees=1,
        learning_rate=1.0,
    )
    assert collect_scores(
        run.models[0], df.where("id BETWEEN 123455 AND 123458")
    ) == approx([0, 1000, 0, 0], abs=1e-6)


def test_bins_are_balanced_regardless_of_scale_and_partitioning(spark):
    features = (
        f"double({expr}) AS x{index}" for index, expr in enumerate(DISTRIBUTION_EXPRS)
    )
    df = spark.range(20_000).selectExpr(
        "id AS key", "1 AS fold", "0D AS label", *features
    )
    edges, repartitioned_edges = (
        compute_bin_edges(
            PassRunner(df.repartition(n), n), [0], len(DISTRIBUTION_EXPRS), 33
        )[0]
        for n in (2, 7)
    )
    assert np.array_equal(edges, repartitioned_edges)

    *dense_feature_bins, sparse_feature_bins, _ = map(
        np.searchsorted, edges, df.toPandas().to_numpy().T[3:]
    )
    for bins in dense_feature_bins:
        assert np.bincount(bins)[1:] == approx([20_000 / 32] * 32, rel=0.5)
    assert len(set(sparse_feature_bins)) >= 31 and np.isinf(edges[-1]).all()
