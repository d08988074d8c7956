"""Check the built-in queries against hand-computed results on small tables."""

import math
from datetime import datetime

import pytest
from pytest import approx

from foldwise.queries import classifier_logs, regressor_logs, scoring, training
from foldwise.queries.datasets import WORKOUT_FEATURES
from foldwise.runtime import create_small_dataframe

RUN_SCHEMA = "model_name string, model_version string"
# With a weight of ln 3, values of -1, 0, 1 and 2 score 1/4, 1/2, 3/4 and 9/10. Fold 4 always scores 1/2.
WEIGHTS = [math.log(3)] * 4 + [0.0]
MARCH = datetime(2024, 3, 31, 23, 59)
TABLES = {
    "class_predictions": (
        f"{RUN_SCHEMA}, y_true int, y_pred int, y_proba double",
        [
            ("m", "v", *row)
            for row in [
                (1, 1, 1.0),
                (0, 1, 0.9),
                (1, 0, 0.3),
                (0, 0, 0.3),
                (0, 0, 0.0),
                (2, 2, 0.5),
            ]
        ],
    ),
    "value_predictions": (
        f"{RUN_SCHEMA}, sex string, y_true double, y_pred double",
        [
            ("m", "v", *row)
            for row in [
                (" F", 1, 2),
                ("f", 0, 7),
                ("", 5, 0),
                (None, 1, 6),
                ("m", 1, math.inf),
            ]
        ],
    ),
    "run_settings": (
        f"request_id long, {RUN_SCHEMA}, eval_metric string",
        [
            *(
                (request_id, "m", "v", metric)
                for request_id, metric in enumerate(
                    ["accuracy", "f1", "auc", "rmse", "AUC"]
                )
            ),
            (5, "m", "V", "auc"),
        ],
    ),
    "saved_models": (
        f"save_id long, {RUN_SCHEMA}, fold int, feature_names array<string>, bias double, weights array<double>",
        [
            (fold, "logistic_clf", version, fold, ["age"], 0.0, [weight])
            for version in ("v1", "v2")
            for fold, weight in enumerate(WEIGHTS)
        ],
    ),
    "new_workouts": (
        "id long, revision int, age int",
        [(1, 1, -1), (1, 1, -1), (1, 2, 2), (2, 1, None)],
    ),
    "workouts": (
        "recorded_at timestamp_ntz, age int, strained int",
        [(MARCH, 1, 1), (MARCH, 1, 0), (MARCH, -1, 0), (MARCH, None, 1), (None, 0, 1)],
    ),
    # Only age separates the classes; height has the same distribution in both.
    "lab_workouts": (
        f"id long, sex string, calories double, strained int, kfold int, {' int, '.join(WORKOUT_FEATURES)} int",
        [
            (
                row,
                "f",
                1.0,
                row % 2,
                row // 4,
                20 + 40 * (row % 2),
                row // 2 % 2,
                *[1] * 6,
            )
            for row in range(20)
        ],
    ),
}


@pytest.fixture(scope="module")
def result_of(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("tables")
    for name, (schema, rows) in TABLES.items():
        create_small_dataframe(spark, rows, schema).write.parquet(
            f"{data_dir}/{name}.parquet"
        )
    return lambda query: sorted(
        query(spark, str(data_dir)).drop("model_name", "model_version").collect()
    )


def rows(*expected):
    return [approx(row) for row in expected]


def test_roc_curve(result_of):
    assert result_of(classifier_logs.roc_curve) == rows(
        (0.0, 2, 3, 1, 1, 2 / 5),
        (0.3, 2, 2, 1, 2 / 3, 1 / 2),
        (0.9, 1, 1, 1 / 2, 1 / 3, 1 / 2),
        (1, 1, 0, 1 / 2, 0, 1),
    )


def test_calibration_table(result_of):
    assert result_of(classifier_logs.calibration_table) == rows(
        (0, 1, 0.2, 0.0, 0.0), (3, 2, 0.4, 0.3, 0.5), (9, 2, 0.4, 0.95, 0.5)
    )


def test_metrics_by_name(result_of):
    assert result_of(regressor_logs.evaluate_by_name) == rows(
        (0, "ok", 6, 4 / 6, None),
        (1, "ok", 5, 1 / 2, None),
        (2, "ok", 5, 4.5 / 6, None),
        (3, "ok", 4, 5.0, None),
        (4, "unknown_metric", 0, None, None),
        (5, "no_rows", 0, None, None),
    )


def test_error_by_segment(result_of):
    assert result_of(regressor_logs.error_by_segment) == rows(
        ("f", 2, 0.5, 4.5, 5, 0.5), ("unknown", 2, 3, 3, 5, 0.5)
    )


def test_scores_per_fold(result_of):
    actual = [row[2:] for row in result_of(scoring.score_probability_per_fold)]
    duplicate_scores = [
        (fold, 0.25 if fold < 4 else 0.5) for fold in range(5) for _ in range(2)
    ]
    assert actual == rows(
        *duplicate_scores, *enumerate([0.9] * 4 + [0.5]), *enumerate([None] * 5)
    )


def test_fold_disagreement(result_of):
    assert result_of(scoring.fold_disagreement_top) == rows(
        (1, 1, 2, 0.5, 0.9, 0.4, 0.82), (2, 1, 1, 0.25, 0.5, 0.25, 0.3)
    )


def test_backtest(result_of):
    march_loss = -(2 * math.log(0.7) + math.log(0.3)) / 3
    assert result_of(scoring.backtest_saved_model) == rows(
        ("2024-03", 3, 1, 2 / 3, march_loss, 0.75),
        ("unknown", 1, 0, 0.0, math.log(2), None),
    )


def test_feature_drop_study(result_of):
    expected = [
        (name, *[0.5 if name == "age" else 1.0] * 2)
        for name in sorted(["none", *WORKOUT_FEATURES])
    ]
    assert result_of(training.feature_drop_study) == rows(*expected)
