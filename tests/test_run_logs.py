import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pytest import approx

from foldwise.operators import blending, run_reports
from foldwise.operators.run_pairs import compare_run_pairs
from foldwise.runtime import create_small_dataframe
from tests import brute_force
from tests.builders import (
    make_log_table,
    make_log_row,
    get_physical_plan,
    collect_values_by_id,
)


def test_error_correlation_is_numerically_stable_with_large_offset(spark):
    errors = np.random.default_rng(0).normal(size=(2, 30_000)).cumsum(axis=0)
    rows = [
        make_log_row(row_id, run, 0, 1e9 + error)
        for run, run_errors in zip("ab", errors)
        for row_id, error in enumerate(run_errors)
    ]
    assert compare_run_pairs(
        make_log_table(spark, rows)
    ).first().error_correlation == approx(np.corrcoef(errors)[0, 1])


def test_run_pairs_use_only_latest_valid_shared_rows(spark):
    rows = [
        make_log_row(row_id, "a", 0, error)
        for row_id, error in enumerate([1, -2, 3, 9])
    ]
    rows += [make_log_row(row_id, "B", 0, 0.1) for row_id in range(4)] + [
        make_log_row(3, "B", 0, math.nan, day=1)
    ]
    rows += [make_log_row(0, "a", 0, 1), make_log_row(50, "alone", 0, 1)]
    result_df = compare_run_pairs(make_log_table(spark, rows))
    blend_rmse = math.sqrt((0.55**2 + 0.95**2 + 1.55**2) / 3)
    assert result_df.collect() == [
        approx(("B", "v1", "a", "v1", 3, 0.1, (14 / 3) ** 0.5, 3, 0, None, blend_rmse))
    ]
    assert "Join" not in get_physical_plan(result_df)


def test_leaderboard_ranks_only_complete_runs(spark):
    def make_run_rows(name, folds):
        return [
            make_log_row(2 * fold + label, name, label, label, kfold=fold)
            for fold in folds
            for label in (0, 1)
        ]

    rows = [
        *make_run_rows("b", [0, 1]),
        *make_run_rows("a", [0, 1]),
        *make_run_rows("partial", [0]),
        *make_run_rows("unfolded", [7]),
    ]
    leaderboard = {
        row.model_name: row[2:]
        for row in run_reports.leaderboard(make_log_table(spark, rows), 2).collect()
    }
    assert leaderboard == {
        "a": (4, 2, 1.0, 0.0, 1.0, 1),
        "b": (4, 2, 1.0, 0.0, 1.0, 2),
        "partial": (2, 1, 1.0, 0.0, 1.0, None),
        "unfolded": (0, 0, None, None, None, None),
    }


def test_worst_predictions_are_limited_before_shuffle(spark):
    log_df = make_log_table(
        spark, [make_log_row(row_id, "exact", 1, 1) for row_id in range(5)]
    ).repartition(2)
    worst_df = run_reports.worst_predictions(log_df, 2)
    assert sorted(worst_df.select("place", "id", "error_share").collect()) == [
        (1, 0, None),
        (2, 1, None),
    ]
    assert "WindowGroupLimit" in get_physical_plan(worst_df)


def test_error_quantiles_are_within_rank_tolerance(spark):
    log_df = (
        spark.range(100_000)
        .selectExpr("'m'", "'v'", "0D", "-double(id)")
        .toDF(*run_reports.RUN_KEY, "y_true", "y_pred")
    )
    result = run_reports.error_quantiles(log_df, {"p50": 0.5, "p99": 0.99}).first()
    assert result[2:] == (
        100_000,
        99_999,
        approx(50_000, abs=100),
        approx(99_000, abs=100),
    )


@settings(max_examples=200, deadline=None, derandomize=True)
@given(st.integers(0, 10_000), st.integers(1, 9), st.integers(1, 30), st.booleans())
def test_minimize_on_simplex_returns_optimal_weights(
    seed, n_models, n_rows, include_duplicate
):
    rng = np.random.default_rng(seed)
    errors = rng.normal(size=(n_models, n_rows)) * rng.lognormal(0, 2, (n_models, 1))
    errors += rng.normal(size=n_rows)
    errors = np.vstack([errors, errors[:1]]) if include_duplicate else errors
    gram = errors @ errors.T / n_rows
    weights = blending.minimize_on_simplex(gram)
    assert weights.min() >= 0 and weights.sum() == approx(1)
    assert (gram @ weights).min() >= weights @ gram @ weights - 1e-8 * gram.max()


def test_blend_weights_use_only_shared_ids_with_matching_labels(spark):
    rows = [
        make_log_row(row_id, name, 10, 10 + error)
        for row_id in range(4)
        for name, error in (("high", 1), ("low", -3))
    ]
    rows += [
        make_log_row(2, "low", 11, 0, day=1),
        make_log_row(3, "low", 10, None, day=1),
        make_log_row(0, "other/v2", 0, 0),
    ]
    assert blending.blend_weights(make_log_table(spark, rows), "v1").collect() == [
        ("high", 2, 1.0, approx(0, abs=1e-7), approx(0.75)),
        ("low", 2, 3.0, approx(0, abs=1e-7), approx(0.25)),
    ]


@pytest.mark.parametrize("broadcast", [True, False])
def test_rank_blend_assigns_average_rank_to_ties(spark, broadcast, request):
    if not broadcast:
        request.getfixturevalue("no_broadcasts")
    rows = [
        (0, 0.1, 30.0),
        (1, 0.1, 10.0),
        (2, 0.9, 20.0),
        (3, 0.0, None),
        (4, 0.1, 40.0),
    ]
    blended_df = blending.rank_blend(
        create_small_dataframe(spark, rows, "id int, a double, b double"), ["a", "b"]
    )
    assert collect_values_by_id(blended_df, "target") == [
        5 / 8,
        3 / 8,
        6 / 8,
        None,
        6 / 8,
    ]
