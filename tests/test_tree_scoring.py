import numpy as np
from pytest import approx

from foldwise import submission
from foldwise.models import trees
from tests.builders import (
    make_labelled_rows,
    get_physical_plan,
    to_spark,
    collect_values_by_id,
)


def make_stump(features, threshold):
    nodes = trees.split_leaves(
        trees.create_leaves([0]), np.array([0]), np.array([0]), np.array([threshold])
    )
    nodes["value"][2] = 1.0
    return trees.TreeModel(features, nodes, averaged=True)


def test_fold_models_share_one_python_worker_and_use_per_model_features(spark):
    rows = make_labelled_rows()
    feature_lists = [("a", "b"), ("b", "a"), ("c",)]
    scores_df = submission(
        to_spark(spark, rows),
        [make_stump(features, rows[features[0]].mean()) for features in feature_lists],
    )
    assert get_physical_plan(scores_df).count("ArrowEvalPython") == 1
    expected = np.mean(
        [rows[features[0]] > rows[features[0]].mean() for features in feature_lists],
        axis=0,
    )
    assert collect_values_by_id(scores_df, "target") == approx(list(expected))
