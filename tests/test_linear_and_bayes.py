import math

import numpy as np
import pandas as pd
import pytest
from pytest import approx

from foldwise import Problem, cross_validate, submission
from foldwise.models import passes
from foldwise.models.linear import LinearModel
from foldwise.runtime import create_small_dataframe
from tests import brute_force
from tests.builders import (
    CLASSIFICATION_PROBLEM,
    make_labelled_rows,
    get_physical_plan,
    collect_scores,
    to_spark,
    collect_values_by_id,
)


def fit_worked_example(spark, model_name):
    rows = [(x, 1, x, y) for x, y in enumerate([0, 0, 1, 0, 1, 1])]
    df = create_small_dataframe(spark, rows, "id int, kfold int, x double, y int")
    return cross_validate(df, Problem("y", 2), model_name, folds=[0]).models[0]


@pytest.mark.parametrize(
    ("name", "expected"),
    [("svm", (0.335175, -0.773481)), ("logistic_clf", (0.412375, -0.586975))],
)
def test_linear_weights_match_worked_example(spark, name, expected):
    model = fit_worked_example(spark, name)
    assert (*model.weights, model.bias) == approx(expected, abs=1e-6)


@pytest.mark.parametrize(
    ("name", "loss"), [("svm", "squared_hinge"), ("logistic_clf", "logistic")]
)
def test_converges_with_constant_collinear_and_large_magnitude_features(
    spark, name, loss
):
    rows = make_labelled_rows().assign(
        constant=1.5,
        twin=lambda pdf: 2 * pdf.a + 10,
        amount=lambda pdf: np.exp(7 * pdf.c),
    )
    cv_result = cross_validate(to_spark(spark, rows), CLASSIFICATION_PROBLEM, name)
    for fold, model in cv_result.models.items():
        x = rows.loc[rows.kfold != fold, list(model.features)]
        y = rows.y[rows.kfold != fold]
        min_objective = brute_force.linear_objective(
            brute_force.fit_linear(x, y, loss), x, y, loss
        )
        assert model.objective == approx(min_objective, rel=1e-10)
        assert brute_force.linear_objective(
            [*model.weights, model.bias], x, y, loss
        ) == approx(min_objective, rel=1e-10)


def test_sums_too_large_to_collect_use_shuffle_aggregation(spark, monkeypatch):
    expected = fit_worked_example(spark, "svm")
    monkeypatch.setattr(passes, "MAX_COLLECTED_VALUES", 0)
    monkeypatch.setattr(passes, "SLICE_VALUES", 1)
    assert fit_worked_example(spark, "svm") == expected


def test_naive_bayes_matches_worked_example(spark):
    model = fit_worked_example(spark, "nb_clf")
    assert [row[2:] for row in model.statistics()] == [
        approx((3, 0.5, mean, 14 / 9)) for mean in (4 / 3, 11 / 3)
    ]
    df = create_small_dataframe(spark, enumerate([0.0, 2.5, 4.0]), "id int, x double")
    assert collect_scores(model, df) == approx([0.022977, 0.5, 0.904651], abs=1e-6)


def test_naive_bayes_ignores_constant_features_and_drops_features_without_refitting(
    spark,
):
    df = to_spark(spark, make_labelled_rows().assign(constant=0.1))
    full_model = cross_validate(df, CLASSIFICATION_PROBLEM, "nb_clf").models[0]
    refitted_model = cross_validate(
        df, CLASSIFICATION_PROBLEM.excluding("constant", "b"), "nb_clf"
    ).models[0]
    assert collect_scores(full_model.without("b"), df) == approx(
        collect_scores(refitted_model, df)
    )
    constant_only_model = full_model.without("a").without("b").without("c")
    assert collect_scores(constant_only_model, df) == approx(
        full_model.counts[1] / full_model.counts.sum()
    )


@pytest.mark.parametrize("name", ["nb_clf", "logistic_clf"])
def test_handles_wide_table_with_reserved_and_special_character_column_names(
    spark, name
):
    rng = np.random.default_rng(0)
    feature_names = [
        "label",
        "score",
        "key",
        "fold",
        "a.b",
        "c `d`",
        *(f"f {i}" for i in range(150)),
    ]
    rows = pd.DataFrame(
        rng.normal(size=(600, len(feature_names))), columns=feature_names
    )
    rows = rows.assign(id=range(600), kfold=np.arange(600) % 2, y=rng.random(600) < 0.5)
    rows["a.b"] += 5 * rows.y
    report_df = cross_validate(to_spark(spark, rows), Problem("y", 2), name).report(
        "accuracy"
    )
    assert min(row.metric_value for row in report_df.collect()) > 0.9


def test_margins_are_converted_to_scores_before_averaging(spark):
    models = [
        LinearModel(("x",), (1.0,), 0.0),
        LinearModel(("flag", "x"), (2.0, 0.0), 0.0),
    ]
    rows = [
        (0, -1000.0, False),
        (1, 1000.0, True),
        (1, 1000.0, True),
        (2, math.inf, True),
        (3, 0.0, None),
    ]
    scores_df = submission(
        create_small_dataframe(spark, rows, "id int, x double, flag boolean"), models
    )
    assert collect_values_by_id(scores_df, "target") == [
        0.25,
        approx(0.940399),
        approx(0.940399),
        None,
        None,
    ]


def test_overflowing_terms_of_opposite_sign_do_not_produce_nan(spark):
    df = create_small_dataframe(
        spark, [(0, 1e308, 1e308)], "id int, a double, b double"
    )
    assert collect_scores(LinearModel(("a", "b"), (5.0, -4.0), 0.0), df) == [1.0]


def test_linear_scoring_prunes_columns_and_avoids_shuffles_and_python_udfs(
    spark, tiny_data
):
    scores_df = submission(
        spark.read.parquet(f"{tiny_data}/new_workouts.parquet"),
        [LinearModel(("age",), (0.1,), 0.0)],
    )
    plan = get_physical_plan(scores_df)
    assert (
        "Exchange" not in plan
        and "Python" not in plan
        and "struct<id:bigint,age:int>" in plan
    )


def test_feature_names_are_case_sensitive(spark):
    with pytest.raises(ValueError, match="no column 'x'"):
        submission(
            spark.range(1).selectExpr("id", "1D AS X"),
            [LinearModel(("x",), (1.0,), 0.0)],
        )
