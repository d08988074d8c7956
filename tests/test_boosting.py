import numpy as np
import pytest
from pytest import approx

from foldwise import ModelStore, Problem, cross_validate, filesystem, get_learner
from foldwise.models import boosting, gang, lockstep
from foldwise.queries.training import trim_boosted_classifier
from foldwise.runtime import shared_folder, create_small_dataframe
from tests import brute_force
from tests.builders import (
    CLASSIFICATION_PROBLEM,
    FEATURES,
    REGRESSION_PROBLEM,
    make_continuous_rows,
    make_labelled_rows,
    collect_scores,
    to_spark,
)

PRESETS = [
    "gradientboost_reg",
    "gradientboost_clf",
    "newtonboost_reg",
    "newtonboost_clf",
]


def fit(spark, name, **overrides):
    """Fit the model for fold 0 and return it with its training rows, features and labels."""
    learner = get_learner(name)
    pdf = make_labelled_rows(missing=0.1 * learner.routes_missing)
    problem = CLASSIFICATION_PROBLEM if learner.is_classifier else REGRESSION_PROBLEM
    model = cross_validate(
        to_spark(spark, pdf), problem, name, folds=[0], **overrides
    ).models[0]
    train_pdf = pdf[pdf.kfold != 0]
    return (
        model,
        train_pdf,
        train_pdf[FEATURES].to_numpy(),
        train_pdf[problem.target].to_numpy(),
    )


def derivatives(learner, labels, margins):
    if not learner.is_classifier:
        return labels - margins, np.ones(len(labels))
    probabilities = brute_force.sigmoid(margins)
    return labels - probabilities, probabilities * (1 - probabilities)


@pytest.mark.parametrize(
    ("name", "expected"), [("newtonboost_reg", 0.003375), ("gradientboost_reg", 0.45)]
)
def test_single_stump_matches_worked_example(spark, name, expected):
    rows = [(x, 1, x, z) for x, z in enumerate([1, 2, 3, 10, 11, 12])]
    df = create_small_dataframe(spark, rows, "id int, kfold int, x double, z double")
    model = cross_validate(
        df, Problem("z", 2), name, folds=[0], n_trees=1, max_depth=1
    ).models[0]
    assert collect_scores(model, df) == approx(
        [6.5 - expected] * 3 + [6.5 + expected] * 3
    )


@pytest.mark.parametrize("name", PRESETS)
def test_predictions_match_greedy_trees_fit_on_residuals(spark, name):
    learner = get_learner(name)
    model, train_pdf, x, labels = fit(spark, name, n_trees=8)
    mean = labels.mean()
    margins = np.full(
        len(x), np.log(mean / (1 - mean)) if learner.is_classifier else mean
    )
    for _ in range(8):
        residuals, hessians = derivatives(learner, labels, margins)
        weights = hessians if learner.second_order else np.ones(len(x))
        step = brute_force.greedy_tree(
            x, residuals, weights, hessians, learner.max_depth, learner.leaf_penalty
        )
        margins += learner.learning_rate * step
    expected = brute_force.sigmoid(margins) if learner.is_classifier else margins
    assert collect_scores(model, to_spark(spark, train_pdf)) == approx(
        expected, rel=1e-9
    )


@pytest.mark.parametrize("name", PRESETS)
def test_leaf_values_match_exact_newton_step(spark, name):
    learner = get_learner(name)
    model, _, x, labels = fit(spark, name, n_trees=20)
    assert model.n_trees == 20 and model.nodes["node_no"].max() < 2 ** (
        learner.max_depth + 1
    )
    margins = np.full(len(x), model.bias)
    for tree_no in range(20):
        residuals, hessians = derivatives(learner, labels, margins)
        for node, mask in brute_force.iter_node_masks(model.nodes, tree_no, x):
            if node["feature"] < 0:
                step = residuals[mask].sum() / (
                    hessians[mask].sum() + learner.leaf_penalty
                )
                assert node["value"] == approx(
                    learner.learning_rate * step, rel=1e-7, abs=1e-12
                )
                assert (
                    hessians[mask].sum() if learner.second_order else mask.sum()
                ) >= 1
                margins[mask] += node["value"]


@pytest.mark.parametrize(
    ("name", "n_bins"), [("gradientboost_reg", 255), ("gradientboost_clf", 5)]
)
def test_first_order_thresholds_are_exact_optimal_midpoints(spark, name, n_bins):
    learner = get_learner(name)
    pdf = make_continuous_rows(900)
    problem = CLASSIFICATION_PROBLEM if learner.is_classifier else REGRESSION_PROBLEM
    train_pdf = pdf[pdf.kfold != 0]
    model = cross_validate(
        to_spark(spark, pdf), problem, name, folds=[0], n_trees=4, n_bins=n_bins
    ).models[0]
    x = train_pdf[FEATURES].to_numpy()
    labels = train_pdf[problem.target].to_numpy()
    margins = np.full(len(x), model.bias)
    for tree_no in range(4):
        residuals, hessians = derivatives(learner, labels, margins)
        expected = margins + 0.1 * brute_force.greedy_tree(
            x, residuals, np.ones(len(x)), hessians, 3, 0.0
        )
        for node, mask in brute_force.iter_node_masks(model.nodes, tree_no, x):
            if node["feature"] < 0:
                margins[mask] += node["value"]
            else:
                values = x[mask, node["feature"]]
                threshold = node["threshold"]
                assert (
                    threshold
                    == (
                        values[values <= threshold].max()
                        + values[values > threshold].min()
                    )
                    / 2
                )
        assert margins == approx(expected, rel=1e-9)


def test_job_count_does_not_grow_with_tree_count(spark):
    def count_jobs(n_trees):
        spark.sparkContext.setJobGroup(
            f"{n_trees} trees", "a fit whose jobs are counted"
        )
        model, *_ = fit(spark, "newtonboost_reg", n_trees=n_trees)
        spark.sparkContext.setJobGroup("others", "")
        assert (model.n_trees, model.depth) == (n_trees, 6)
        return len(
            spark.sparkContext.statusTracker().getJobIdsForGroup(f"{n_trees} trees")
        )

    assert count_jobs(60) == count_jobs(12) < 3 * 12


@pytest.mark.parametrize("name", ["gradientboost_clf", "newtonboost_clf"])
def test_job_per_pass_mode_matches_barrier_mode(spark, monkeypatch, name):
    settings = {"n_trees": 3, "max_depth": 2, "n_bins": 8, "trees_per_draft": 2}
    expected, train_pdf, *_ = fit(spark, name, **settings)
    monkeypatch.setattr(gang, "MAX_TASKS", 0)
    monkeypatch.setattr(lockstep, "SLICE_VALUES", 1)
    model, *_ = fit(spark, name, **settings)
    structure_fields = ["tree_no", "node_no", "feature", "threshold", "missing_left"]
    assert (
        model.nodes[structure_fields].tolist()
        == expected.nodes[structure_fields].tolist()
    )
    assert model.nodes["value"] == approx(expected.nodes["value"], rel=1e-9)


def test_fit_recovers_from_barrier_task_failure(spark, monkeypatch, caplog):
    settings = {"n_trees": 3, "max_depth": 2, "trees_per_draft": 2}
    expected, *_ = fit(spark, "newtonboost_reg", **settings)
    original_run = gang.run
    failure_rounds = iter([None, 3])

    def run_with_task_failure(passes, task_fn):
        failure_round = next(failure_rounds)

        def failing_task(batches, comm):
            gather = comm.gather
            comm.gather = lambda value: (
                1 / 0
                if (comm.rank, comm.turn + 2) == (1, failure_round)
                else gather(value)
            )
            return task_fn(batches, comm)

        return original_run(passes, failing_task)

    monkeypatch.setattr(gang, "run", run_with_task_failure)
    model, *_ = fit(spark, "newtonboost_reg", **settings)
    assert (
        "a task was lost" in caplog.text
        and model.nodes.tolist() == expected.nodes.tolist()
    )


def test_fold_model_depends_only_on_its_training_rows(spark, monkeypatch):
    pdf = make_labelled_rows(missing=0.1)
    df = to_spark(spark, pdf)
    single_fold_model = cross_validate(
        df, CLASSIFICATION_PROBLEM, "newtonboost_clf", folds=[0], n_trees=8
    ).models[0]

    held_out = pdf.kfold == 0
    modified_pdf = pdf.assign(
        y=pdf.y.mask(held_out, 1 - pdf.y), a=pdf.a.mask(held_out, 0.1)
    )[::-1]
    monkeypatch.setattr(boosting, "MIN_TASK_VALUES", 450)
    full_cv_model = cross_validate(
        to_spark(spark, modified_pdf),
        CLASSIFICATION_PROBLEM,
        "newtonboost_clf",
        n_trees=8,
    ).models[0]
    assert collect_scores(full_cv_model, df) == approx(
        collect_scores(single_fold_model, df), rel=1e-9
    )


@pytest.mark.parametrize(
    ("name", "settings"),
    [
        ("gradientboost_reg", {"n_trees": 10}),
        ("newtonboost_reg", {"n_trees": 2, "max_depth": 4}),
    ],
)
def test_fit_recovers_from_cache_eviction_and_unpersists_rdds(
    spark, monkeypatch, name, settings
):
    def get_cached_rdds():
        return spark.sparkContext._jsc.getPersistentRDDs()

    initial_rdd_ids = set(get_cached_rdds())
    expected, *_ = fit(spark, name, **settings)
    assert set(get_cached_rdds()) <= initial_rdd_ids

    original_ask = lockstep._RDDRows.ask

    def ask_after_eviction(rows, request):
        for rdd in get_cached_rdds().values():
            rdd.unpersist(True)
        return original_ask(rows, request)

    monkeypatch.setattr(gang, "MAX_TASKS", 0)
    monkeypatch.setattr(lockstep._RDDRows, "ask", ask_after_eviction)
    monkeypatch.setattr(lockstep, "MOVES_PER_CHECKPOINT", 2)
    model, *_ = fit(spark, name, **settings)
    assert (
        model.nodes.tolist() == expected.nodes.tolist()
        and set(get_cached_rdds()) <= initial_rdd_ids
    )


@pytest.mark.parametrize(
    ("settings", "message"),
    [
        ({"n_trees": 0}, "at least one"),
        ({"max_depth": 13}, "at most 12"),
        ({"depth": 3}, "no setting 'depth'"),
    ],
)
def test_rejects_out_of_range_and_unknown_settings(settings, message):
    with pytest.raises(ValueError, match=message):
        get_learner("newtonboost_reg", **settings)


@pytest.mark.parametrize("name", ["gradientboost_reg", "newtonboost_clf"])
def test_resuming_with_more_trees_matches_uninterrupted_fit(spark, tmp_path, name):
    store = ModelStore(spark, str(tmp_path))
    fit(spark, name, store=store, n_trees=3)
    _, train_pdf, *_ = fit(spark, name, store=store, resume=True, n_trees=7)
    (resumed,), (uninterrupted, *_) = store.load_ensemble(name, "v1", 1), fit(
        spark, name, n_trees=7
    )
    df = to_spark(spark, train_pdf)
    assert collect_scores(resumed, df) == approx(
        collect_scores(uninterrupted, df), rel=1e-12
    )
    assert store.settings_of(name, "v1", [0])[0]["history"] == [[1, 3], [2, 7]]
    with pytest.raises(ValueError, match="cannot resume.*more than 5 steps"):
        fit(spark, name, store=store, resume=True, n_trees=5)


def test_200_trees_overfit_small_dataset(spark, tiny_data):
    curve = trim_boosted_classifier(spark, tiny_data).toPandas()
    assert (
        list(curve.n_trees) == list(range(1, 201))
        and curve.train_loss.is_monotonic_decreasing
    )
    assert list(curve.index[curve.is_best]) == [curve.valid_loss.idxmin()] != [199]


def test_rows_are_binned_once_across_checkpoints(spark):
    n_loaded = spark.sparkContext.accumulator(0)

    class RowCountingBoosting(boosting.Boosting):
        def _load(self, initial_models, bin_edges, distinct_values, batch):
            n_loaded.add(len(batch.key))
            return boosting.Boosting._load(
                self, initial_models, bin_edges, distinct_values, batch
            )

    baseline_learner = get_learner("newtonboost_reg", n_trees=5)
    data = REGRESSION_PROBLEM.training_set(
        to_spark(spark, make_labelled_rows(missing=0.1)), baseline_learner
    )
    model = RowCountingBoosting(**vars(baseline_learner) | {"trees_per_draft": 2}).fit(
        data, [0]
    )[0]
    assert n_loaded.value == data.n_train(0)
    assert model.nodes.tolist() == baseline_learner.fit(data, [0])[0].nodes.tolist()
    assert not [
        name
        for name in filesystem.list_directory(spark, shared_folder(spark))
        if name.startswith("kept-rows")
    ]
