import math
from decimal import Decimal

import pytest

from foldwise.operators.features import feature_matrix
from foldwise.operators.validity import feature_drift, fold_leakage
from foldwise.plans.requests import validate_requests
from foldwise.runtime import create_small_dataframe


@pytest.fixture
def mixed(spark):
    rows = [
        (2, "", math.inf, Decimal("1.50"), True, "b", 0),
        (1, None, None, Decimal("1.50"), False, "B", None),
    ]
    return create_small_dataframe(
        spark,
        rows,
        "id int, note string, x float, cost decimal(5,2), ok boolean, y string, kfold int",
    )


def test_feature_matrix_stores_feature_names_and_rejects_string_columns(mixed):
    matrix_df = feature_matrix(mixed, "y", ("b", "a"), exclude=["note"])
    assert matrix_df.schema["features"].metadata == {
        "feature_names": ["x", "cost", "ok"]
    }
    assert matrix_df.collect() == [
        (2, 0, 1, [None, 1.5, 1.0]),
        (1, None, None, [None, 1.5, 0.0]),
    ]
    with pytest.raises(ValueError, match="exclude 'note'"):
        feature_matrix(mixed, "y", ("a", "b"))


def test_validate_requests_requires_plain_digit_fold_numbers(spark):
    cases = {
        (None, " 05 "): 5,
        ("4", "5"): 1,
        ("5", "5"): 0,
        ("", "5"): 0,
        (None, "5\n"): 0,
        (None, "9" * 10): 0,
    }
    rows = [
        (request_id, "svm", "v1", "y", "auc", *folds)
        for request_id, folds in enumerate(cases)
    ]
    string_columns = (
        "model_name",
        "model_version",
        "target_column",
        "eval_metric",
        "fold",
        "total_folds",
    )
    requests_df = create_small_dataframe(
        spark,
        rows,
        ", ".join(["request_id int", *(f"{name} string" for name in string_columns)]),
    )
    assert [row[1:] for row in validate_requests(requests_df, ["y"]).collect()] == [
        ("ok" if n_fits else "bad_folds", n_fits) for n_fits in cases.values()
    ]


def test_fold_leakage_counts_only_duplicates_across_valid_folds(spark):
    rows = [
        (0, 1.0),
        (0, 1.0),
        (7, 1.0),
        (0, 0.0),
        (1, -0.0),
        (0, None),
        (1, math.nan),
        (1, math.inf),
        (1, 5.0),
    ]
    report_df = fold_leakage(
        create_small_dataframe(spark, rows, "kfold int, x double"), ["x"], 3
    )
    assert sorted(report_df.collect()) == [(0, 4, 2, 0.5), (1, 4, 3, 0.75)]


def test_feature_drift_matches_hand_computed_values(spark):
    train_df = create_small_dataframe(
        spark, [(x, None) for x in (1, 2, 2, 4, math.nan)], "x double, empty double"
    )
    new_df = create_small_dataframe(
        spark, [(None, x) for x in (0, 3, 4, 9)], "empty double, x int"
    )
    assert sorted(feature_drift(train_df, new_df, ["x", "empty"]).collect()) == [
        ("empty", 1.0, 1.0, None, 0),
        ("x", 0.2, 0.0, 0.5, 2),
    ]
