import math

import numpy as np
import pytest
from hypothesis import Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import avg
from pytest import approx

from foldwise import Metric, evaluate
from foldwise.functions.metrics import both_finite
from foldwise.operators import curves
from foldwise.operators.bootstrap import auc_interval
from foldwise.operators.calibration import fit_calibration
from foldwise.operators.evaluation import confusion_matrix, metric_table
from foldwise.runtime import create_small_dataframe
from tests import brute_force
from tests.builders import get_physical_plan


def make_prediction_table(spark, rows):
    return create_small_dataframe(spark, rows, "y double, p double")


def make_noisy_scores(n_rows, seed=0):
    rng = np.random.default_rng(seed)
    labels = (rng.random(n_rows) < 0.3).astype(float)
    return labels, brute_force.sigmoid(rng.normal(2 * labels - 1, 1.5))


def test_classification_metrics_match_known_values(spark):
    df = make_prediction_table(
        spark,
        [
            (1, 0.9),
            (0, 0.8),
            (1, 0.8),
            (1, 0.5),
            (0, 0.3),
            (0, 0.1),
            (1, 0.2),
            (0, 0.5),
        ],
    )
    result = evaluate(
        df, ["accuracy", "precision", "recall", "f1", "auc", "logloss"], "y", score="p"
    ).first()
    assert result == approx(
        (8, 0, 0.625, 2 / 3, 0.5, 4 / 7, 0.6875, 0.674464), abs=1e-6
    )


def test_regression_metrics_match_known_values(spark):
    df = make_prediction_table(spark, [(3, 2.5), (5, 5), (2.5, 4), (7, 8)])
    result = evaluate(df, ["rmse", "msle", "rmsle"], "y", "p").first()
    assert result == approx((4, 0, 0.935414, 0.039730, 0.199324), abs=1e-6)


def test_invalid_rows_are_excluded_per_metric(spark):
    df = make_prediction_table(
        spark,
        [
            (1, 0.0),
            (None, 0.5),
            (1, None),
            (1, math.nan),
            (1, math.inf),
            (2, 0.5),
            (0, -1.0),
        ],
    )
    results = metric_table(
        df, ["logloss", "auc", "rmse", "rmsle"], "y", "p", "p"
    ).collect()
    assert {row.metric: row.n_valid for row in results} == {
        "logloss": 1,
        "auc": 1,
        "rmse": 3,
        "rmsle": 2,
    }
    assert evaluate(df, ["logloss", "auc", "f1"], "y", score="p").first() == (
        1,
        6,
        approx(36.043653),
        None,
        0,
    )


def test_metrics_are_undefined_for_empty_input(spark):
    assert evaluate(
        make_prediction_table(spark, []), ["auc", "logloss", "recall"], "y", score="p"
    ).first() == (0, 0, None, None, 0)


def test_evaluate_rejects_unknown_metrics_and_missing_scores(spark):
    with pytest.raises(ValueError, match="unknown metric 'AUC'"):
        evaluate(make_prediction_table(spark, []), ["AUC"], "y", score="p")
    with pytest.raises(ValueError, match="logloss needs scores"):
        evaluate(make_prediction_table(spark, []), ["logloss"], "y", prediction="p")


def test_evaluate_supports_custom_metrics(spark):
    mae = Metric(
        "mae",
        both_finite,
        lambda label, prediction: avg(F.abs(label - prediction)),
        "value",
    )
    assert evaluate(
        make_prediction_table(spark, [(1, 2), (5, 2), (None, 1)]), [mae], "y", "p"
    ).first() == (2, 1, 2.0)


@settings(max_examples=10, deadline=None, derandomize=True, phases=[Phase.generate])
@given(
    st.lists(
        st.tuples(
            st.integers(0, 1), st.sampled_from([-0.0, 0.0, 0.5, 1.0]) | st.floats(0, 1)
        ),
        max_size=200,
    )
)
def test_auc_matches_pairwise_reference(spark, rows):
    expected = brute_force.auc(
        [label for label, _ in rows], [score for _, score in rows]
    )
    assert curves.auc(
        make_prediction_table(spark, rows), "y", "p"
    ).first().auc == approx(expected)


def test_grouped_auc_avoids_single_partition_shuffle(spark):
    df = spark.range(1000).selectExpr("id % 2 AS y", "id / 1000 AS p", "id % 3 AS g")
    assert "SinglePartition" not in get_physical_plan(curves.auc(df, "y", "p", ["g"]))


@pytest.mark.parametrize(
    "squeeze", [lambda p: p**200, lambda p: 0.5 + p * 1e-9, np.round]
)
def test_approximate_auc_is_accurate_for_clustered_scores(spark, squeeze):
    labels, scores = make_noisy_scores(40_000)
    df = make_prediction_table(spark, zip(labels, squeeze(scores)))
    estimate, exact = (
        auc_fn(df, "y", "p").first() for auc_fn in (curves.approximate_auc, curves.auc)
    )
    assert estimate == (exact.n_valid, exact.n_positive, approx(exact.auc, abs=0.001))


def test_best_f1_threshold_breaks_ties_by_highest_threshold(spark):
    df = make_prediction_table(spark, [(1, 0.9), (0, 0.7), (0, 0.5), (1, 0.3)])
    assert curves.best_f1_threshold(df, "y", "p").first() == (0.9, 2 / 3, 1, 0.5)


def test_confusion_matrix_supports_string_labels(spark):
    df = create_small_dataframe(
        spark,
        [("a", "a"), ("a", "b"), ("b", "b"), ("b", "b"), (None, "a")],
        "y string, p string",
    )
    assert sorted(confusion_matrix(df, "y", "p").collect()) == [
        ("a", "a", 1, 0.5, 1.0),
        ("a", "b", 1, 0.5, 1 / 3),
        ("b", "b", 2, 1.0, 2 / 3),
    ]


@pytest.mark.parametrize("decimals", [1, 9])
def test_bootstrap_interval_matches_row_resampling(spark, decimals):
    labels, scores = make_noisy_scores(300)
    scores = scores.round(decimals)
    resamples = np.random.default_rng(1).integers(0, 300, (3000, 300))
    bounds = np.quantile(
        [brute_force.auc(labels[indices], scores[indices]) for indices in resamples],
        [0.002, 0.08, 0.92, 0.998],
    )
    df = make_prediction_table(
        spark, [*zip(labels, scores), (None, 0.5), (1, math.nan)]
    )
    result = auc_interval(df, "y", "p").first()
    assert (result.n_rows, result.auc) == (300, approx(brute_force.auc(labels, scores)))
    assert (
        bounds[0] < result.auc_low < bounds[1]
        and bounds[2] < result.auc_high < bounds[3]
    )
    assert auc_interval(df.repartition(3), "y", "p").first() == result


def make_calibration_groups():
    labels, scores = make_noisy_scores(400)
    return {
        "overconfident": (labels, np.where(scores > 0.7, 1.0, scores**9)),
        "one class": (0 * labels, scores),
        None: (labels, 1 - scores.round(1)),
    }


def assert_calibrated(spark, groups):
    rows = [(name, *row) for name, columns in groups.items() for row in zip(*columns)]
    df = create_small_dataframe(
        spark, [*rows, ("unusable", 1, math.nan)], "g string, y double, p double"
    )
    fits = {row.g: row for row in fit_calibration(df, "y", "p", ["g"]).collect()}
    assert fits.keys() == groups.keys()
    for name, (labels, scores) in groups.items():
        clipped = np.clip(scores, 2.0**-52, 1 - 2.0**-52)
        logits = np.log(clipped / (1 - clipped))
        expected_coefs = brute_force.fit_linear(logits, labels, "logistic")
        assert (fits[name].slope, fits[name].intercept) == approx(
            expected_coefs, abs=1e-6
        )
        assert fits[name].objective == approx(
            brute_force.linear_objective(expected_coefs, logits, labels, "logistic")
            / 400,
            1e-10,
        )
        assert fits[name].logloss_before == approx(brute_force.log_loss(labels, scores))


def test_calibration_minimizes_objective_per_group(spark):
    assert_calibrated(spark, make_calibration_groups())


def test_calibration_without_broadcast(spark, no_broadcasts):
    assert_calibrated(spark, {None: make_calibration_groups()[None]})
