import warnings
from datetime import datetime, timedelta

import numpy as np
import pytest
from hypothesis import Phase, assume, given, settings
from hypothesis import strategies as st

from foldwise import assign_folds, split_fold
from foldwise.operators import folds
from foldwise.runtime import create_small_dataframe
from tests import brute_force
from tests.builders import get_physical_plan, collect_values_by_id


def make_label_table(spark, labels, label_type="int"):
    rows = [(3 * position**2 - 50, label) for position, label in enumerate(labels)]
    return create_small_dataframe(spark, rows[::-1], f"id bigint, y {label_type}")


def collect_assigned_folds(df, *args, **kwargs):
    with warnings.catch_warnings():
        warnings.simplefilter("ignore")
        return collect_values_by_id(assign_folds(df, "y", *args, **kwargs), "kfold")


def test_target_type_determines_default_strategy(spark):
    labels = [1] * 4 + [0] * 7
    assert collect_assigned_folds(make_label_table(spark, labels, "double"), 3) == [
        0,
        0,
        0,
        0,
        1,
        1,
        1,
        1,
        2,
        2,
        2,
    ]
    assert collect_assigned_folds(make_label_table(spark, labels), 3) == [
        0,
        0,
        1,
        2,
        0,
        0,
        1,
        1,
        1,
        2,
        2,
    ]


@settings(max_examples=5, deadline=None, derandomize=True, phases=[Phase.generate])
@given(
    st.lists(
        st.sampled_from(["a", "a", "a", "A", "a ", "", None]), min_size=20, max_size=90
    ),
    st.integers(2, 7),
)
def test_stratified_folds_match_reference(spark, labels, n_folds):
    assume(labels.count("a") >= n_folds)
    assert collect_assigned_folds(
        make_label_table(spark, labels, "string"), n_folds
    ) == brute_force.stratified_folds(labels, n_folds)


def test_stratifies_skewed_high_cardinality_labels_without_broadcast(
    spark, no_broadcasts
):
    raw_labels = np.random.default_rng(1).integers(-150, 250, 900).tolist()
    labels = [None if label < -130 else max(label, 0) for label in raw_labels]
    assert collect_assigned_folds(
        make_label_table(spark, labels).repartition(5), 5
    ) == brute_force.stratified_folds(labels, 5)


@pytest.mark.parametrize(
    ("kind", "keys"),
    [
        ("bigint", [-(2**63), *range(2**62, 2**62 + 40), 2**63 - 1]),
        ("double", [-1e300, -0.5, *(i * 1e-300 for i in range(40)), float("inf")]),
        ("string", ["", *(f"row-{i:05d}" for i in range(40)), "é"]),
        ("string", [f"a-long-shared-prefix-{i:05d}" for i in range(43)]),
        (
            "timestamp_ntz",
            [
                datetime(2024, 3, 31) + timedelta(seconds=60.000001 * i**2)
                for i in range(44)
            ],
        ),
    ],
)
def test_contiguous_folds_support_orderable_key_types(spark, kind, keys):
    df = create_small_dataframe(spark, [(key,) for key in reversed(keys)], f"id {kind}")
    assert collect_values_by_id(
        folds.contiguous_folds(df, 5), "kfold"
    ) == brute_force.contiguous_folds(len(keys), 5)


def test_fold_count_can_equal_row_count(spark):
    assert collect_assigned_folds(
        make_label_table(spark, [0.5, None, float("nan")], "double"), 3
    ) == [0, 1, 2]


def test_fold_assignment_does_not_shuffle_input(spark):
    df = spark.range(500).selectExpr("id", "int(id % 2) AS y")
    for strategy in ("contiguous", "stratified"):
        plan = get_physical_plan(assign_folds(df, "y", 5, strategy=strategy))
        assert "Exchange" not in plan.replace("BroadcastExchange", "")


@pytest.mark.parametrize(
    ("labels", "kind", "n_folds", "message"),
    [
        ([0.0] * 4, "double", 1, "at least 2"),
        ([0.0] * 4, "double", 5, "cannot cut 4 rows"),
        ([], "double", 2, "cannot cut 0 rows"),
        ([None] * 4, "int", 2, "cannot cut 0 rows"),
        ([0, 0, 1, 1, 2, 2], "int", 3, "every class"),
    ],
)
def test_rejects_invalid_fold_counts(spark, labels, kind, n_folds, message):
    with pytest.raises(ValueError, match=message):
        assign_folds(make_label_table(spark, labels, kind), "y", n_folds)


def test_warns_when_class_has_fewer_rows_than_folds(spark):
    with pytest.warns(UserWarning, match="1 of the 2 classes"):
        assign_folds(make_label_table(spark, [0, 0, 0, 1]), "y", 3)


def test_shuffled_folds_are_balanced_randomised_and_reproducible(spark):
    n_rows = 5003
    df = spark.range(n_rows)
    fold_ids = np.array(collect_values_by_id(folds.shuffled_folds(df, 5), "kfold"))
    assert sorted(fold_ids) == brute_force.contiguous_folds(n_rows, 5)
    assert 0.15 < (fold_ids[1:] == fold_ids[:-1]).mean() < 0.25
    assert all(
        abs(np.bincount(chunk) - n_rows / 25).max() < n_rows**0.5
        for chunk in np.array_split(fold_ids, 5)
    )
    assert collect_values_by_id(
        folds.shuffled_folds(df.repartition(3), 5), "kfold"
    ) == list(fold_ids)
    assert collect_values_by_id(folds.shuffled_folds(df, 5, seed=1), "kfold") != list(
        fold_ids
    )


@pytest.mark.parametrize("key", ["id * id * id", "4611686018427387904 + id"])
def test_approximate_folds_stay_within_error_bound(spark, key):
    n_rows = 30_001
    fold_ids = collect_values_by_id(
        folds.approximate_folds(spark.range(n_rows).selectExpr(f"{key} AS id"), 5),
        "kfold",
    )
    assert fold_ids == sorted(fold_ids)
    assert (
        abs(np.bincount(fold_ids).cumsum() - np.arange(1, 6) * n_rows / 5).max()
        <= 0.001 * n_rows + 1
    )


def test_grouped_folds_never_split_a_group(spark, no_broadcasts):
    df = spark.range(3000).selectExpr(
        "id", "CASE WHEN id < 1000 THEN 0 WHEN id < 2900 THEN id div 4 END AS member"
    )
    rows = folds.grouped_folds(df, "member", 2).toPandas()
    assert (rows.groupby("member").kfold.nunique() == 1).all() and (
        rows.kfold == -1
    ).equals(rows.member.isna())
    assert len(rows) == 3000 and abs((rows.kfold == 0).sum() - 1450) <= 500


def test_split_fold_excludes_rows_with_invalid_fold_ids(spark):
    df = create_small_dataframe(
        spark, enumerate([0, 1, 2, -1, 3, None]), "id bigint, kfold int"
    )
    train_df, validation_df = split_fold(df, 0, 3)
    assert (
        collect_values_by_id(train_df, "kfold"),
        collect_values_by_id(validation_df, "kfold"),
    ) == ([1, 2], [0])
    with pytest.raises(ValueError, match="out of range"):
        split_fold(df, 3, 3)


def test_reports_include_empty_folds(spark):
    df = create_small_dataframe(
        spark,
        [(0, 0, float("nan")), (0, 7, 2.0), (9, 1, 1.0)],
        "kfold int, y int, z double",
    )
    assert sorted(map(tuple, folds.fold_sizes(df, 2).collect())) == [
        (0, [1], 0, 2, 1),
        (1, [0], 2, 0, 1),
    ]
    assert sorted(map(tuple, folds.fold_balance(df, 2, "y", "z").collect())) == [
        (0, 2, 1.0, 1, 0.0, None, 2.0, 0.0),
        (1, 0, 0.0, 0, None, None, None, None),
    ]
