import math
import shutil

import pytest

from foldwise import ModelStore, cross_validate, get_learner, submission
from foldwise.models.linear import LinearModel
from foldwise.runtime import create_small_dataframe
from foldwise.sources.model_store import SAVE_SCHEMA, load_ensemble
from tests.builders import (
    CLASSIFICATION_PROBLEM,
    REGRESSION_PROBLEM,
    make_labelled_rows,
    to_spark,
    collect_values_by_id,
)

STUMP = [
    (0, 3, None, None, None, 30.0),
    (0, 1, "x", 1.0, False, None),
    (0, 2, None, None, None, 20.0),
]
NULL_OPTIONAL_FIELDS = [None] * 5


def make_linear_model(bias, features=("a",)):
    return LinearModel(features, (1.0,) * len(features), bias)


def make_saved_tree_table(spark, model_name, nodes):
    return create_small_dataframe(
        spark,
        [
            (
                1,
                model_name,
                0,
                "v1",
                ["x", "unused"],
                100.0,
                [],
                nodes,
                *NULL_OPTIONAL_FIELDS,
            )
        ],
        SAVE_SCHEMA,
    )


@pytest.fixture
def store(spark, tmp_path):
    return ModelStore(spark, str(tmp_path / "models"))


@pytest.mark.parametrize(
    "name", ["svm", "nb_clf", "extratrees_reg", "gradientboost_clf", "newtonboost_reg"]
)
def test_save_load_round_trip_preserves_scores(spark, store, name):
    learner = get_learner(name)
    df = to_spark(spark, make_labelled_rows(missing=0.05))
    overrides = {"n_trees": 3, "max_depth": 2} if hasattr(learner, "n_trees") else {}
    run = cross_validate(
        df,
        CLASSIFICATION_PROBLEM if learner.is_classifier else REGRESSION_PROBLEM,
        name,
        store,
        **overrides
    )
    reloaded_scores_df = submission(
        df.select(*reversed(df.columns)), store.load_ensemble(name, "v1", 3)
    )
    assert collect_values_by_id(reloaded_scores_df, "target") == collect_values_by_id(
        submission(df, list(run.models.values())), "target"
    )


def test_save_overwrites_only_matching_key(store):
    versions = ["v1", "V1", "", "../v 1/="]
    for bias, version in enumerate(versions):
        store.save(
            "svm",
            version,
            {0: make_linear_model(bias, ("a", "b")), 1: make_linear_model(bias)},
        )
    store.save("svm", "v1", {0: make_linear_model(9)})
    assert store.load_ensemble("svm", "v1", 2) == [
        make_linear_model(9),
        make_linear_model(0),
    ]
    assert [
        store.load_ensemble("svm", version, 1)[0].bias for version in versions[1:]
    ] == [1, 2, 3]
    assert store.saves().count() == 8


def test_load_raises_on_missing_or_corrupt_fold(store, tmp_path):
    with pytest.raises(LookupError, match="svm_0_v1"):
        store.load_ensemble("svm", "v1", 1)
    store.save("svm", "v1", {0: make_linear_model(0), 1: make_linear_model(1)})
    with pytest.raises(LookupError, match="no saved model svm_2_v1"):
        store.load_ensemble("svm", "v1", 3)
    (corrupt_file,) = tmp_path.glob("models/key=svm_1_v1*/*.parquet")
    corrupt_file.write_bytes(corrupt_file.read_bytes()[:100])
    with pytest.raises(Exception, match="FAILED_READ_FILE.*svm_1_v1"):
        store.load_ensemble("svm", "v1", 2)
    assert store.load_ensemble("svm", "v1", 1) == [make_linear_model(0)]
    store.save("svm", "v1", {1: make_linear_model(2)})
    assert store.load_ensemble("svm", "v1", 2) == [
        make_linear_model(0),
        make_linear_model(2),
    ]


def test_upsert_ignores_replayed_and_stale_saves(spark, store, tmp_path):
    rows = [
        (save_id, "svm", 0, "v1", ["a"], save_id, [1.0], [], *NULL_OPTIONAL_FIELDS)
        for save_id in (2, 3, 1)
    ]
    saves_df = create_small_dataframe(spark, rows, SAVE_SCHEMA)
    store.apply(saves_df)
    files = sorted(tmp_path.rglob("*.parquet"))
    store.apply(saves_df)
    store.apply(saves_df.filter("save_id = 1"))
    assert sorted(tmp_path.rglob("*.parquet")) == files
    shutil.copytree(store.folder, tmp_path / "copy")
    assert ModelStore(spark, str(tmp_path / "copy")).load_ensemble("svm", "v1", 1) == [
        make_linear_model(3)
    ]


def test_saved_trees_route_threshold_and_missing_values(spark):
    rows = [
        (0, 1.0, 0.0),
        (1, 1.5, 0.0),
        (2, None, 0.0),
        (3, -math.inf, 0.0),
        (4, 0.0, math.nan),
    ]
    df = create_small_dataframe(spark, rows, "id int, x double, unused double")
    nodes = [(7, 1, None, None, None, 2.0), *STUMP]
    for name, expected in [
        ("newtonboost_reg", [122, 132, 132, 132, 122]),
        ("randomforest_reg", [11, 16, *[None] * 3]),
    ]:
        models = load_ensemble(make_saved_tree_table(spark, name, nodes), name, "v1", 1)
        assert collect_values_by_id(submission(df, models), "target") == expected


@pytest.mark.parametrize(
    "nodes", [STUMP[1:], STUMP[::2], [*STUMP[::2], (0, 1, "other", 1.0, True, None)]]
)
def test_load_rejects_malformed_trees(spark, nodes):
    with pytest.raises(ValueError, match="a saved tree"):
        load_ensemble(
            make_saved_tree_table(spark, "newtonboost_reg", nodes),
            "newtonboost_reg",
            "v1",
            1,
        )
