"""Validate built-in queries with no SQL equivalent against NumPy references or held-out metrics."""

import numpy as np
import pandas as pd
import pytest
from pytest import approx

from foldwise.models import presets
from foldwise.queries import classifier_logs, folding, regressor_logs, training
from foldwise.queries.datasets import ROUTINE_TESTS, WORKOUT_FEATURES
from tests import brute_force
from tests.builders import collect_values_by_id

FEATURES = list(WORKOUT_FEATURES)
RUN = ["model_name", "model_version"]


def read_valid_rows(data_dir, table_name, columns):
    """Read rows with a valid fold and finite values in ``columns``, sorted by id."""
    pdf = pd.read_parquet(f"{data_dir}/{table_name}.parquet").sort_values("id")
    if "outcome" in pdf:
        pdf["outcome"] = pdf.outcome.map({"clear": 0, "refer": 1})
    pdf[columns] = pdf[columns].astype(float)
    return pdf[pdf.kfold.between(0, 4) & np.isfinite(pdf[columns]).all(axis=1)]


def held_out_linear_scores(pdf, features, target, loss="logistic", c=1.0):
    train_splits = [pdf[pdf.kfold != fold] for fold in range(5)]
    coefs = np.array(
        [
            brute_force.fit_linear(train_pdf[features], train_pdf[target], loss, c)
            for train_pdf in train_splits
        ]
    )
    return brute_force.sigmoid(
        (brute_force.with_ones(pdf[features]) * coefs[pdf.kfold.astype(int)]).sum(
            axis=1
        )
    )


def read_latest_predictions(data_dir, table_name):
    log_pdf = pd.read_parquet(f"{data_dir}/{table_name}.parquet")
    return log_pdf.sort_values("scored_at").drop_duplicates([*RUN, "id"], keep="last")


def filter_valid_scores(log_pdf):
    return log_pdf[log_pdf.y_true.isin([0, 1]) & log_pdf.y_proba.between(0, 1)]


@pytest.mark.parametrize(
    ("query", "loss"),
    [
        (training.svm_fold_weights, "squared_hinge"),
        (training.logistic_fold_weights, "logistic"),
    ],
)
def test_fold_weights_minimize_objective(spark, tiny_data, query, loss):
    pdf = read_valid_rows(tiny_data, "screenings", [*ROUTINE_TESTS, "outcome"])
    results = query(spark, tiny_data).collect()
    assert [result.fold for result in results] == [0, 1, 2, 3, 4]
    for result in results:
        train_pdf = pdf[pdf.kfold != result.fold]
        fit_args = (train_pdf[list(ROUTINE_TESTS)], train_pdf.outcome, loss)
        min_objective = brute_force.linear_objective(
            brute_force.fit_linear(*fit_args), *fit_args
        )
        actual_objective = brute_force.linear_objective(
            [*result.weights, result.bias], *fit_args
        )
        assert (result.n_train, result.objective, actual_objective) == approx(
            (len(train_pdf), min_objective, min_objective), rel=1e-9
        )


def test_out_of_fold_scores_and_tuning_match_reference(spark, tiny_data):
    pdf = read_valid_rows(tiny_data, "lab_workouts", [*FEATURES, "strained"])
    expected = held_out_linear_scores(pdf, FEATURES, "strained")
    assert collect_values_by_id(
        training.out_of_fold_scores(spark, tiny_data), "score"
    ) == approx(expected, rel=1e-9)

    tuning_pdf = training.tune_logistic_penalty(spark, tiny_data).toPandas()
    assert len(tuning_pdf) == 35 and tuning_pdf.is_best.equals(
        tuning_pdf.mean_logloss == tuning_pdf.mean_logloss.min()
    )
    for exponent, results in tuning_pdf.groupby("c_exponent"):
        scores = held_out_linear_scores(pdf, FEATURES, "strained", c=10.0**exponent)
        for result in results.itertuples():
            is_held_out = pdf.kfold == result.fold
            assert result.logloss == approx(
                brute_force.log_loss(pdf.strained[is_held_out], scores[is_held_out])
            )


def test_stacked_scores_match_reference(spark, tiny_data):
    log_pdf = read_latest_predictions(tiny_data, "class_predictions").query(
        "model_version == 'v1'"
    )
    valid_pdf = filter_valid_scores(log_pdf[log_pdf.kfold.between(0, 4)])
    wide_pdf = valid_pdf.pivot(
        index=["id", "kfold", "y_true"], columns="model_name", values="y_proba"
    ).dropna()
    expected = held_out_linear_scores(
        wide_pdf.reset_index(), list(wide_pdf.columns), "y_true"
    )
    assert collect_values_by_id(
        classifier_logs.stack_classifiers(spark, tiny_data), "score"
    ) == approx(expected)


def test_blend_weights_are_optimal(spark, tiny_data):
    log_pdf = read_latest_predictions(tiny_data, "value_predictions").query(
        "model_version == 'v1'"
    )
    log_pdf = log_pdf[np.isfinite(log_pdf.y_true) & np.isfinite(log_pdf.y_pred)].eval(
        "error = y_pred - y_true"
    )
    errors = log_pdf.pivot(
        index=["id", "y_true"], columns="model_name", values="error"
    ).dropna()
    result = (
        regressor_logs.blend_weights(spark, tiny_data)
        .toPandas()
        .set_index("model_name")
    )
    blended_errors = errors @ result.weight
    assert result.weight.sum() == approx(1) and list(result.blend_rmse) == approx(
        [brute_force.rmse(blended_errors, 0)] * 4
    )
    assert (errors.T @ blended_errors).min() >= (blended_errors @ blended_errors) * (
        1 - 1e-9
    )


def test_classifier_log_auc_and_calibration_match_reference(spark, tiny_data):
    runs = dict(
        list(
            filter_valid_scores(
                pd.read_parquet(f"{tiny_data}/class_predictions.parquet")
            ).groupby(RUN)
        )
    )
    assert {
        row[:2]: row.auc
        for row in classifier_logs.approx_auc(spark, tiny_data).collect()
    } == {
        run: approx(brute_force.auc(run_pdf.y_true, run_pdf.y_proba), abs=0.001)
        for run, run_pdf in runs.items()
    }
    for row in classifier_logs.calibrate_scores(spark, tiny_data).collect():
        run_pdf = runs.pop(row[:2])
        clipped = run_pdf.y_proba.clip(2.0**-52, 1 - 2.0**-52)
        expected_coefs = brute_force.fit_linear(
            np.log(clipped / (1 - clipped)), run_pdf.y_true, "logistic"
        )
        assert (row.slope, row.intercept) == approx(expected_coefs, abs=1e-6)
    assert not runs

    by_run = filter_valid_scores(
        read_latest_predictions(tiny_data, "class_predictions")
    ).groupby(RUN)
    intervals = classifier_logs.bootstrap_auc_interval(spark, tiny_data).collect()
    assert all(row.auc_low < row.auc < row.auc_high for row in intervals)
    assert {row[:2]: row.auc for row in intervals} == {
        run: approx(brute_force.auc(run_pdf.y_true, run_pdf.y_proba))
        for run, run_pdf in by_run
        if run_pdf.y_true.nunique() == 2
    }


def test_error_quantiles_are_within_rank_tolerance(spark, small_data):
    log_pdf = pd.read_parquet(f"{small_data}/value_predictions.parquet").eval(
        "error = abs(y_pred - y_true)"
    )
    runs = dict(list(log_pdf[np.isfinite(log_pdf.error)].groupby(RUN).error))
    for row in regressor_logs.approx_error_quantiles(spark, small_data).collect():
        errors = runs.pop(row[:2])
        assert (row.n_valid, row.max_error) == (len(errors), errors.max())
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[-3:]):
            assert (errors < estimate).sum() - 1 <= (quantile + 0.001) * len(errors)
            assert (errors <= estimate).sum() + 1 >= (quantile - 0.001) * len(errors)
    assert not runs


def test_shuffled_and_approximate_folds_are_balanced(spark, tiny_data):
    exact = brute_force.contiguous_folds(
        len(pd.read_parquet(f"{tiny_data}/workouts.parquet")), 5
    )
    assert (
        sorted(collect_values_by_id(folding.shuffled_folds(spark, tiny_data), "kfold"))
        == exact
    )
    approximate = collect_values_by_id(
        folding.approx_contiguous_folds(spark, tiny_data), "kfold"
    )
    assert approximate == sorted(approximate)
    assert (
        abs(np.bincount(approximate).cumsum() - np.arange(1, 6) * len(exact) / 5).max()
        <= 0.001 * len(exact) + 1
    )


@pytest.mark.parametrize(
    ("query", "table", "columns", "least_auc"),
    [
        (
            training.random_forest_classifier,
            "lab_workouts",
            [*FEATURES, "strained"],
            0.8,
        ),
        (training.extra_trees_classifier, "lab_workouts", [*FEATURES, "strained"], 0.8),
        (
            training.gradient_boost_classifier,
            "lab_workouts",
            [*FEATURES, "strained"],
            0.82,
        ),
        pytest.param(
            training.newton_boost_classifier,
            "screenings",
            ["outcome"],
            0.83,
            marks=pytest.mark.slow,
        ),
    ],
)
def test_tree_classifiers_meet_minimum_held_out_auc(
    spark, small_data, query, table, columns, least_auc
):
    result = query(spark, small_data).toPandas().sort_values("id")
    assert list(result.id) == list(
        read_valid_rows(small_data, table, columns).query("kfold == 0").id
    )
    assert (
        result.score.between(0, 1).all()
        and abs(result.score.mean() - result.label.mean()) < 0.06
    )
    assert brute_force.auc(result.label, result.score) >= least_auc


@pytest.mark.parametrize(
    ("query", "features", "low", "high"),
    [
        (training.random_forest_regressor, FEATURES, 0, 0.35),
        (training.extra_trees_regressor, FEATURES, 0, 0.35),
        (training.gradient_boost_regressor, FEATURES, 0, 0.3),
        pytest.param(
            training.newton_boost_regressor, [], 0.4, 0.62, marks=pytest.mark.slow
        ),
    ],
)
def test_tree_regressors_outperform_mean_baseline(
    spark, small_data, query, features, low, high
):
    pdf = read_valid_rows(small_data, "lab_workouts", [*features, "calories"])
    result = query(spark, small_data).toPandas().sort_values("id")
    assert list(result.id) == list(pdf.id[pdf.kfold == 0])
    baseline_rmse = brute_force.rmse(result.label, pdf.calories[pdf.kfold != 0].mean())
    assert (
        low
        <= brute_force.rmse(result.label, result.prediction.to_numpy()) / baseline_rmse
        <= high
    )


@pytest.fixture
def few_trees(monkeypatch):
    """Limit tree presets to five trees. Tests marked slow check the same queries' metric bounds at full size."""
    for name, learner in presets.PRESETS.items():
        if hasattr(learner, "n_trees"):
            monkeypatch.setitem(
                presets.PRESETS, name, presets.get_learner(name, n_trees=5)
            )


def test_newton_boost_queries_keep_rows_with_missing_values(
    spark, tiny_data, few_trees
):
    scores = (
        training.newton_boost_classifier(spark, tiny_data).toPandas().sort_values("id")
    )
    assert list(scores.id) == list(
        read_valid_rows(tiny_data, "screenings", ["outcome"]).query("kfold == 0").id
    )
    assert scores.score.between(0, 1).all() and scores.score.nunique() > 5

    result = (
        training.newton_boost_regressor(spark, tiny_data).toPandas().sort_values("id")
    )
    assert list(result.id) == list(
        read_valid_rows(tiny_data, "lab_workouts", ["calories"]).query("kfold == 0").id
    )
    assert (
        result.prediction.notna().all() and result.prediction.corr(result.label) > 0.7
    )


def test_all_presets_are_compared_on_the_same_rows(spark, tiny_data, few_trees):
    classifiers = training.compare_classifiers(spark, tiny_data).toPandas()
    regressors = training.compare_regressors(spark, tiny_data).toPandas()
    for result, n_models in ((classifiers, 7), (regressors, 4)):
        assert (
            len(result) == 5 * n_models
            and (result.groupby("fold").n_valid.nunique() == 1).all()
        )
    assert (
        classifiers.sort_values("place").mean_auc.is_monotonic_decreasing
        and (classifiers.mean_auc > 0.55).all()
    )
    assert regressors.sort_values("place").mean_rmse.is_monotonic_increasing
    assert (regressors.rmse < regressors.baseline_rmse).all()


def test_regression_submission_includes_all_new_rows(spark, tiny_data, few_trees):
    result = dict(
        list(
            training.regression_end_to_end(spark, tiny_data)
            .toPandas()
            .groupby("origin")
        )
    )
    assert result["held_out"].target.corr(result["held_out"].label) > 0.8
    assert sorted(result["submission"].id) == sorted(
        pd.read_parquet(f"{tiny_data}/new_workouts.parquet").id
    )


def test_full_depth_extra_trees_memorize_training_data(spark, tiny_data):
    pdf = read_valid_rows(
        tiny_data, "lab_workouts", [*FEATURES, "strained", "calories"]
    )
    result = (
        training.full_depth_forests(spark, tiny_data)
        .toPandas()
        .merge(pdf[["id", *FEATURES]], how="outer")
    )
    assert len(result) == 4 * len(pdf) and (result.depth > 12).all()
    train_pdf = result[
        result.model_name.str.startswith("extratrees") & (result.kfold != 0)
    ]
    expected = train_pdf.groupby(["model_name", *FEATURES]).label.transform("mean")
    assert list(train_pdf.prediction) == approx(list(expected), abs=1e-9)


def test_node_table_stores_bootstrap_samples_in_pure_leaves(spark, tiny_data):
    train_pdf = read_valid_rows(
        tiny_data, "lab_workouts", [*FEATURES, "strained"]
    ).query("kfold != 0")
    nodes = training.forest_node_table(spark, tiny_data).toPandas()
    roots = nodes[nodes.node_no == 0]
    leaves = nodes[nodes.feature_name.isna()]
    samples = (
        leaves.explode("row_ids")
        .astype({"row_ids": "int64"})
        .merge(train_pdf, left_on="row_ids", right_on="id")
    )
    assert (
        len(nodes) == 2 * len(leaves) - 150
        and len(samples) == roots.n_draws.sum() == leaves.n_draws.sum()
    )
    assert samples.groupby("tree_no").id.nunique().mean() == approx(
        0.632 * len(train_pdf), rel=0.02
    )
    positive_rates = samples.groupby(["tree_no", *FEATURES]).strained.transform("mean")
    assert (
        list(samples.positive_share) == approx(list(positive_rates))
        and roots.feature_name.nunique() >= 4
    )


@pytest.mark.filterwarnings("ignore:.*missing from some folds")
def test_multiclass_predictions_match_one_vs_rest_reference(spark, tiny_data):
    pdf = (
        pd.read_parquet(f"{tiny_data}/workouts.parquet")
        .sort_values("id")
        .dropna(subset="activity")
    )
    pdf = pdf[np.isfinite(pdf[FEATURES].astype(float)).all(axis=1)]
    folds = np.array(brute_force.stratified_folds(list(pdf.activity), 5))
    test_pdf = pd.read_parquet(f"{tiny_data}/new_workouts.parquet").drop_duplicates(
        ["id", "revision"]
    )
    result = (
        training.multiclass_end_to_end(spark, tiny_data)
        .toPandas()
        .merge(test_pdf, on=["id", "revision"])
    )
    is_complete = np.isfinite(result[FEATURES].astype(float)).all(axis=1)
    assert len(result) == len(test_pdf) and result.activity.notna().equals(is_complete)

    result = result[is_complete]
    x_test = brute_force.with_ones(result[FEATURES].astype(float))
    mean_probs = pd.DataFrame()
    for train_pdf in (pdf[folds != fold] for fold in range(5)):
        classes, x_train = train_pdf.activity.unique(), train_pdf[FEATURES].astype(
            float
        )
        coefs = [
            brute_force.fit_linear(
                x_train, 1.0 * (train_pdf.activity == label), "logistic"
            )
            for label in classes
        ]
        log_probs = -np.logaddexp(0, -x_test @ np.transpose(coefs))
        probs = np.exp(
            log_probs - np.logaddexp.reduce(log_probs, axis=1, keepdims=True)
        )
        mean_probs = mean_probs.add(
            pd.DataFrame(probs / 5, columns=classes), fill_value=0
        )
    assert list(result.activity) == list(mean_probs.idxmax(axis=1))
    assert list(result.probability) == approx(list(mean_probs.max(axis=1)))


@pytest.mark.slow
def test_tree_presets_outperform_other_classifiers(spark, small_data):
    result = training.compare_classifiers(spark, small_data).toPandas()
    is_tree = ~result.model_name.isin(["svm", "logistic_clf", "nb_clf"])
    assert len(result) == 35 and (result.groupby("fold").n_valid.nunique() == 1).all()
    assert (result.place <= 4).equals(is_tree) and (
        result.mean_auc >= np.where(is_tree, 0.8, 0.58)
    ).all()


@pytest.mark.slow
def test_newton_boost_preset_ranks_last_among_regressors(spark, small_data):
    result = training.compare_regressors(spark, small_data).toPandas()
    rmse_ratio = result.mean_rmse / result.baseline_rmse.mean()
    is_newton_boost = result.model_name == "newtonboost_reg"
    assert len(result) == 20 and (result.groupby("fold").n_valid.nunique() == 1).all()
    assert (result.place == 4).equals(is_newton_boost) and rmse_ratio[
        is_newton_boost
    ].between(0.4, 0.62).all()
    assert (rmse_ratio[~is_newton_boost] <= 0.35).all()


def test_training_error_decreases_with_each_boosting_round(spark, small_data):
    curve = (
        training.boosting_round_curve(spark, small_data)
        .toPandas()
        .set_index("round_no")
        .sort_index()
    )
    assert list(curve.index) == list(range(201)) and list(
        curve.index[curve.is_best]
    ) == [curve.valid_rmse.idxmin()]
    assert (curve.train_rmse / curve.train_rmse.shift()).dropna().between(0.9, 1).all()
    assert curve.valid_rmse[200] <= 0.3 * curve.valid_rmse[0]


@pytest.mark.slow
def test_regression_end_to_end(spark, small_data):
    result = dict(
        list(
            training.regression_end_to_end(spark, small_data)
            .toPandas()
            .groupby("origin")
        )
    )
    held_out_pdf = result["held_out"].sort_values("id")
    submission_pdf = result["submission"]
    assert list(held_out_pdf.kfold) == brute_force.contiguous_folds(
        len(held_out_pdf), 5
    )
    assert (
        brute_force.rmse(held_out_pdf.label, held_out_pdf.target.to_numpy())
        <= 0.3 * held_out_pdf.label.std()
    )
    is_complete = np.isfinite(
        pd.read_parquet(f"{small_data}/new_workouts.parquet")[FEATURES].astype(float)
    ).all(axis=1)
    assert (len(submission_pdf), submission_pdf.target.count()) == (
        len(is_complete),
        is_complete.sum(),
    )
    assert submission_pdf.target.mean() == approx(held_out_pdf.target.mean(), rel=0.1)
