from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pytest import approx

from foldwise import ModelStore, cross_validate, get_learner, submission
from foldwise.functions import draws
from foldwise.models import (
    forests,
    gang,
    lockstep,
    node_table,
    passes,
    thresholds,
    trees,
)
from foldwise.queries.training import (
    forest_feature_importance,
    forest_out_of_bag_scores,
)
from tests import brute_force
from tests.builders import (
    CLASSIFICATION_PROBLEM,
    FEATURES,
    REGRESSION_PROBLEM,
    make_continuous_rows,
    make_labelled_rows,
    collect_scores,
    to_spark,
    collect_values_by_id,
)

PRESETS = ["randomforest_clf", "randomforest_reg", "extratrees_clf", "extratrees_reg"]


def problem_for(name):
    return (
        CLASSIFICATION_PROBLEM
        if get_learner(name).is_classifier
        else REGRESSION_PROBLEM
    )


def assert_same_trees(model, expected):
    structure_fields = ["tree_no", "node_no", "feature", "threshold"]
    nodes, expected_nodes = (
        trees.sort_nodes(forest.gathered.nodes) for forest in (model, expected)
    )
    assert nodes[structure_fields].tolist() == expected_nodes[structure_fields].tolist()
    assert nodes["value"] == approx(expected_nodes["value"])


def bootstrap_sample(spark, rows, name):
    """Return the bootstrap sample for the first tree of the model that holds out fold 0."""
    train_rows = rows[rows.kfold != 0]
    keys = np.array(
        to_spark(spark, train_rows).selectExpr("xxhash64(id)").collect()
    ).ravel()
    return train_rows.loc[
        train_rows.index.repeat(get_learner(name).row_weights(0, keys))
    ]


@pytest.mark.parametrize("name", PRESETS)
def test_leaf_values_are_weighted_label_means_and_generalise_to_validation_rows(
    spark, name
):
    rows = make_labelled_rows(600)
    learner = get_learner(name)
    problem = problem_for(name)
    model = cross_validate(
        to_spark(spark, rows), problem, name, folds=[0], n_trees=12, max_depth=7
    ).models[0]
    train_rows = rows[rows.kfold != 0]
    validation_rows = rows[rows.kfold == 0]
    x = train_rows[FEATURES].to_numpy()
    labels = train_rows[problem.target].to_numpy()
    keys = np.array(
        to_spark(spark, train_rows).selectExpr("xxhash64(id)").collect()
    ).ravel()
    for tree_no in range(12):
        weights = learner.row_weights(tree_no, keys)
        for node, node_mask in brute_force.iter_node_masks(
            model.gathered.nodes, tree_no, x
        ):
            if node["feature"] < 0:
                assert node["value"] == approx(
                    np.average(labels[node_mask], weights=weights[node_mask])
                )
            else:
                values = x[node_mask & (weights > 0), node["feature"]]
                assert values.min() <= node["threshold"] < values.max()

    scores = collect_scores(model, to_spark(spark, validation_rows))
    if learner.is_classifier:
        assert brute_force.auc(validation_rows.y, scores) > 0.85
    else:
        assert (
            brute_force.rmse(validation_rows.z, scores) < 0.25 * validation_rows.z.std()
        )


@pytest.mark.parametrize(
    ("rows", "share"),
    [
        (make_labelled_rows(), 0.4),
        (make_continuous_rows(1600), 0.4),
        (make_continuous_rows(1600), 0),
    ],
)
def test_regression_tree_matches_greedy_reference_on_bootstrap_sample(
    spark, monkeypatch, rows, share
):
    monkeypatch.setattr(forests, "SUBTREE_SHARE", share)
    params = {"folds": [0], "n_trees": 1, "max_depth": 4, "n_bins": 8}
    model = cross_validate(
        to_spark(spark, rows), REGRESSION_PROBLEM, "randomforest_reg", **params
    ).models[0]
    sample = bootstrap_sample(spark, rows, "randomforest_reg")
    ones = np.ones(len(sample))
    expected = brute_force.greedy_tree(
        sample[FEATURES].to_numpy(), sample.z.to_numpy(), ones, ones, 4, 0.0
    )
    assert collect_scores(model, to_spark(spark, sample)) == approx(expected)


@pytest.mark.parametrize("name", ["randomforest_clf", "extratrees_reg"])
@pytest.mark.parametrize("as_jobs", [False, True])
def test_forest_is_independent_of_partitioning_and_execution_mode(
    spark, monkeypatch, name, as_jobs
):
    df = to_spark(spark, make_labelled_rows() if as_jobs else make_continuous_rows(300))
    params = {"n_trees": 3, "max_depth": 4 if as_jobs else None}
    expected = cross_validate(df, problem_for(name), name, folds=[1], **params).models[
        1
    ]

    monkeypatch.setattr(forests, "SUBTREE_SHARE", 0)
    monkeypatch.setattr(forests, "PLACES_PER_TASK", 200)
    monkeypatch.setattr(
        thresholds, "STATISTICS_PER_PASS", 20 * get_learner(name).statistics_per_node(3)
    )
    monkeypatch.setattr(passes, "MIN_TASK_ROWS", 100)
    monkeypatch.setattr(lockstep, "SLICE_VALUES", 100)
    monkeypatch.setattr(gang, "MAX_TASKS", 0 if as_jobs else 3)
    cv_result = cross_validate(
        df.repartition(5),
        problem_for(name),
        name,
        folds=[1] if as_jobs else None,
        **params,
    )
    assert_same_trees(cv_result.models[1], expected)


@pytest.mark.parametrize("name", ["randomforest_reg", "extratrees_reg"])
def test_handles_duplicate_feature_rows_constant_features_and_constant_target(
    spark, name
):
    rows = make_labelled_rows(90).assign(b=1.0)
    rows.loc[:45, ["a", "c"]] = 0.5
    df = to_spark(spark, rows)
    scores = collect_scores(
        cross_validate(
            df, REGRESSION_PROBLEM, name, folds=[0], n_trees=3, max_depth=4
        ).models[0],
        df,
    )
    assert (
        len(set(scores[:45])) == 1
        and rows.z.min() <= scores.min()
        and scores.max() <= rows.z.max()
    )

    constant_model = cross_validate(
        to_spark(spark, rows.assign(z=0.1)),
        REGRESSION_PROBLEM,
        name,
        folds=[0],
        n_trees=3,
    ).models[0]
    assert constant_model.n_nodes == 3 and collect_scores(constant_model, df) == approx(
        0.1
    )


def test_extra_trees_handle_large_values_consistently_in_training_and_scoring(spark):
    rows = make_labelled_rows().assign(
        a=lambda pdf: 1.7e9 + pdf.index % 256, z=lambda pdf: pdf.a - 1.7e9
    )
    model = cross_validate(
        to_spark(spark, rows),
        REGRESSION_PROBLEM,
        "extratrees_reg",
        folds=[0],
        n_trees=1,
        max_depth=5,
    ).models[0]
    train_rows = rows[rows.kfold != 0]
    scores = collect_scores(model, to_spark(spark, train_rows))
    assert (
        scores == approx(train_rows.z.groupby(scores).transform("mean"))
        and brute_force.rmse(train_rows.z, scores) < 15
    )


@pytest.mark.parametrize("name", PRESETS)
@pytest.mark.parametrize(
    "rows", [make_labelled_rows(600), make_continuous_rows(2400).assign(b=0.0, c=0.0)]
)
def test_unlimited_depth_produces_pure_or_unsplittable_leaves(spark, name, rows):
    rows = rows.assign(z=rows.z.round())
    problem = problem_for(name)
    model = cross_validate(
        to_spark(spark, rows), problem, name, folds=[0], n_trees=1, max_depth=None
    ).models[0]
    sample = bootstrap_sample(spark, rows, name)
    expected = sample.groupby(FEATURES)[problem.target].transform("mean").to_numpy()
    assert collect_scores(model.gathered, to_spark(spark, sample)) == approx(
        expected, abs=1e-9
    )


def test_large_forests_are_saved_and_scored_without_collecting_to_driver(
    spark, tmp_path, monkeypatch, no_broadcasts
):
    rows = make_continuous_rows(400)
    store = ModelStore(spark, str(tmp_path))
    monkeypatch.setattr(forests, "ROWS_PER_BUNDLE", 60)
    monkeypatch.setattr(forests, "ROWS_PER_PART", 120)
    monkeypatch.setattr(node_table, "VALUES_PER_VISIT", 300)
    monkeypatch.setattr(node_table, "BROADCAST_NODES", 0)
    cross_validate(
        to_spark(spark, rows),
        CLASSIFICATION_PROBLEM,
        "randomforest_clf",
        store,
        folds=[0, 1],
        n_trees=4,
        max_depth=None,
    )

    new_rows = make_continuous_rows(500, seed=3)
    new_rows.loc[:200, FEATURES], new_rows.loc[450:, "b"] = 0.0, np.nan
    df = to_spark(spark, new_rows)
    models = store.load_ensemble("randomforest_clf", "v1", 2)
    scores = collect_values_by_id(submission(df, models), "target")
    assert not any("gathered" in vars(model) for model in models)
    assert scores == approx(
        collect_values_by_id(
            submission(df, [model.gathered for model in models]), "target"
        )
    )
    assert (
        scores[450:] == [None] * 50 and models[0].with_score(df.limit(0)).count() == 0
    )


def test_load_rejects_forest_with_missing_file(spark, tmp_path):
    store = ModelStore(spark, str(tmp_path))
    cross_validate(
        to_spark(spark, make_labelled_rows()),
        REGRESSION_PROBLEM,
        "extratrees_reg",
        store,
        folds=[0],
        n_trees=3,
    )
    max(
        tmp_path.glob("_files/*/*.parquet"), key=lambda path: path.stat().st_size
    ).unlink()
    with pytest.raises(ValueError, match="the saved forest .* instead of"):
        store.load_ensemble("extratrees_reg", "v1", 1)


def test_very_deep_trees_are_saved_and_limited_only_by_node_count(
    spark, tmp_path, monkeypatch
):
    rows = make_labelled_rows(80).assign(
        a=lambda pdf: 1e3**pdf.index, b=0.0, c=0.0, kfold=1
    )
    df = to_spark(spark, rows)
    store = ModelStore(spark, str(tmp_path))
    monkeypatch.setattr(forests, "SUBTREE_SHARE", 0.98)
    cross_validate(
        df,
        REGRESSION_PROBLEM,
        "extratrees_reg",
        store,
        folds=[0],
        n_trees=2,
        max_depth=None,
    )
    (model,) = store.load_ensemble("extratrees_reg", "v1", 1)
    assert model.depth > 70 and collect_scores(model, df) == approx(rows.z.to_numpy())

    monkeypatch.setattr(trees, "MAX_MODEL_NODES", 5)
    with pytest.raises(ValueError, match="nodes exceeds 5"):
        cross_validate(df, REGRESSION_PROBLEM, "extratrees_reg", folds=[0], n_trees=2)


@pytest.mark.parametrize("mean", [1, 3, 50, 10**9])
def test_bootstrap_counts_have_poisson_moments(mean):
    counts = draws.poisson(mean, 7, np.arange(200_000))
    assert (counts.mean(), counts.var()) == approx((mean, mean), rel=0.02)


def test_random_values_for_adjacent_keys_are_uncorrelated():
    values = draws.uniform(7, np.arange(3)[:, None], np.arange(100_000))
    assert np.corrcoef([*values[:, 1:], values[1, :-1]]) == approx(np.eye(4), abs=0.015)


def test_feature_importance_is_normalised_squared_error_reduction(spark):
    rows = make_labelled_rows().assign(c=1.0)
    model = cross_validate(
        to_spark(spark, rows),
        REGRESSION_PROBLEM,
        "extratrees_reg",
        folds=[0],
        n_trees=3,
    ).models[0]
    x = rows[rows.kfold != 0][FEATURES].to_numpy()
    labels = rows[rows.kfold != 0].z.to_numpy()
    gains = np.zeros((3, len(FEATURES)))
    n_splits = np.zeros(len(FEATURES))
    for tree_no in range(3):
        for node, node_mask in brute_force.iter_node_masks(
            model.gathered.nodes, tree_no, x
        ):
            if (feature := node["feature"]) >= 0:
                goes_left = x[:, feature] <= node["threshold"]
                masks = node_mask, node_mask & goes_left, node_mask & ~goes_left
                parent_sse, left_sse, right_sse = (
                    labels[mask].var() * mask.sum() for mask in masks
                )
                gains[tree_no, feature] += parent_sse - left_sse - right_sse
                n_splits[feature] += 1
    expected_importance = (gains / gains.sum(axis=1, keepdims=True)).mean(axis=0)
    assert model.feature_importance().collect() == list(
        zip(FEATURES, n_splits, map(approx, expected_importance))
    )


def test_most_important_feature_for_calories_has_best_single_split(spark, tiny_data):
    importance = {
        row.feature_name: row.importance
        for row in forest_feature_importance(spark, tiny_data).collect()
    }
    rows = pd.read_parquet(f"{tiny_data}/lab_workouts.parquet").query(
        "1 <= kfold <= 4"
    )[[*importance, "calories"]]
    rows = rows[np.isfinite(rows.astype(float)).all(axis=1)]

    def compute_best_split_gain(feature):
        left_stats = (
            (rows.calories - rows.calories.mean())
            .groupby(rows[feature])
            .agg(["sum", "count"])
            .cumsum()
            .iloc[:-1]
        )
        return (
            left_stats["sum"] ** 2
            / (left_stats["count"] * (len(rows) - left_stats["count"]))
        ).max()

    assert max(importance, key=importance.get) == max(
        importance, key=compute_best_split_gain
    )
    assert sum(importance.values()) == approx(1)


def test_workout_out_of_bag_scores_are_predictive_without_label_leakage(
    spark, tiny_data
):
    scores = forest_out_of_bag_scores(spark, tiny_data).toPandas()
    assert scores.id.is_unique and scores.n_trees.mean() == approx(150 / np.e, rel=0.03)
    assert 0.7 < brute_force.auc(scores.label, scores.score) < 0.98


def test_batched_scoring_of_large_forest_materialises_rows_once(spark, monkeypatch):
    df = to_spark(spark, make_continuous_rows(400))
    stored_row_counts = []
    original_stored = node_table.stored
    monkeypatch.setattr(forests, "ROWS_PER_BUNDLE", 60)
    monkeypatch.setattr(forests, "ROWS_PER_PART", 120)
    monkeypatch.setattr(node_table, "BROADCAST_NODES", 0)
    monkeypatch.setattr(
        node_table,
        "stored",
        lambda input_df: stored_row_counts.append(input_df.count())
        or original_stored(input_df),
    )
    model = cross_validate(
        df, REGRESSION_PROBLEM, "extratrees_reg", folds=[0], n_trees=6, max_depth=None
    ).models[0]
    assert collect_scores(model, df) == approx(collect_scores(model.gathered, df))
    assert stored_row_counts == [400]


def test_each_tree_group_is_trained_in_a_separate_stage(spark, monkeypatch):
    rows = make_labelled_rows()
    stages = []
    original_run = gang.run
    df = to_spark(spark, rows)
    params = {"folds": [0], "n_trees": 3, "max_depth": 4}
    expected = cross_validate(
        df, CLASSIFICATION_PROBLEM, "extratrees_clf", **params
    ).models[0]
    monkeypatch.setattr(forests, "PLACES_PER_TASK", 1)
    monkeypatch.setattr(
        gang, "run", lambda *args: stages.append(args) or original_run(*args)
    )
    assert_same_trees(
        cross_validate(df, CLASSIFICATION_PROBLEM, "extratrees_clf", **params).models[
            0
        ],
        expected,
    )
    assert len(stages) == 3
