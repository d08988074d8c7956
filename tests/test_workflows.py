import csv
import math
from dataclasses import replace
from pathlib import Path
from unittest import mock

import pandas as pd
import pytest
from pytest import approx

from foldwise import (
    ModelStore,
    Problem,
    cross_validate,
    filesystem,
    register,
    submission,
    train_fold,
)
from foldwise.cli import main
from foldwise.models import presets
from foldwise.sources.tables import read_csv, read_table, write_csv
from tests import brute_force
from tests.builders import (
    CLASSIFICATION_PROBLEM,
    FEATURES,
    make_labelled_rows,
    to_spark,
    collect_values_by_id,
)


@pytest.fixture
def own_presets():
    """Remove any learner presets registered during the test on teardown."""
    original_names = set(presets.PRESETS)
    yield
    for name in set(presets.PRESETS) - original_names:
        del presets.PRESETS[name]


@pytest.fixture
def store(spark, tmp_path):
    return ModelStore(spark, str(tmp_path / "models"))


def read_submission(output_dir):
    return [
        row
        for path in output_dir.glob("*.csv")
        for row in csv.DictReader(path.read_text().splitlines())
    ]


def test_train_fold_from_csv_skips_invalid_rows(spark, store, tmp_path):
    rows = make_labelled_rows()
    invalid_rows = rows.head(5).assign(
        id=range(-5, 0),
        kfold=[-1, 3, None, 1, 1],
        y=[0, 1, 0, 2, 1],
        a=[1, 1, 1, 1, math.inf],
    )
    pd.concat([rows, invalid_rows]).assign(sex="two\nlines").to_csv(
        tmp_path / "rows.csv", index=False
    )
    settings = (
        str(tmp_path / "rows.csv"),
        "y",
        "logistic_clf",
        store.folder,
        0,
        3,
        "v1",
        "logloss",
    )
    report = train_fold(
        spark, *settings, exclude=["z", "sex"], classes=(0, 1)
    ).collect()

    train = rows[rows.kfold != 0]
    validation = rows[rows.kfold == 0]
    coefficients = brute_force.fit_linear(train[FEATURES], train.y, "logistic")
    loss = brute_force.log_loss(
        validation.y,
        brute_force.sigmoid(brute_force.with_ones(validation[FEATURES]) @ coefficients),
    )
    assert report == [
        (
            0,
            "logistic_clf_0_v1",
            FEATURES,
            False,
            len(train),
            len(validation),
            5,
            0,
            approx(loss),
        )
    ]
    (saved_model,) = store.load_ensemble("logistic_clf", "v1", 1)
    assert (*saved_model.weights, saved_model.bias) == approx(coefficients)


@pytest.mark.parametrize(
    ("model", "fold", "metric", "message"),
    [
        ("SVM", 0, "auc", "unknown model"),
        ("svm", 0, "gini", "unknown metric"),
        ("svm", 3, "auc", "out of range"),
        ("extratrees_reg", 0, "auc", "cannot judge a regressor"),
    ],
)
def test_train_fold_rejects_invalid_settings_before_reading_data(
    spark, model, fold, metric, message
):
    with pytest.raises(ValueError, match=message):
        train_fold(spark, "absent.csv", "y", model, "absent", fold, 3, "v1", metric)


@pytest.mark.parametrize(
    ("change", "problem", "message"),
    [
        ({"note": "text"}, CLASSIFICATION_PROBLEM, "exclude 'note'"),
        (
            {"y": lambda rows: (rows.kfold == 0).astype(int)},
            CLASSIFICATION_PROBLEM,
            "fold 0 lack one of the two classes",
        ),
        ({"y": lambda rows: rows.id % 3}, Problem("y", 3), "exactly two classes"),
        ({"kfold": 0}, CLASSIFICATION_PROBLEM, "fold 0 has no usable training rows"),
        ({}, CLASSIFICATION_PROBLEM.excluding("Z"), "no column 'Z'"),
    ],
)
def test_cross_validate_rejects_invalid_training_data(spark, change, problem, message):
    with pytest.raises(ValueError, match=message):
        cross_validate(
            to_spark(spark, make_labelled_rows(30).assign(**change)), problem, "nb_clf"
        )


def test_cross_validate_generates_ids_and_folds_and_treats_greater_class_as_positive(
    spark,
):
    rows = make_labelled_rows()
    df = to_spark(spark, rows[FEATURES].assign(y=rows.y.map({0: "no", 1: "yes"})))
    scores_df = cross_validate(df, Problem("y", 4), "nb_clf").held_out_scores()
    assert collect_values_by_id(scores_df, "label") == list(rows.y)
    assert collect_values_by_id(scores_df, "kfold") == brute_force.stratified_folds(
        list(rows.y), 4
    )


def test_resume_reuses_completed_folds_and_matches_uninterrupted_run(
    spark, store, tmp_path
):
    df = to_spark(spark, make_labelled_rows())
    write_bytes = filesystem.write_bytes

    def failing_write(session, path, content):
        write_bytes(session, path, content[:200] if "nb_clf_2_v1" in path else content)
        if "nb_clf_2_v1" in path:
            raise OSError("the disk is full")

    with mock.patch.object(filesystem, "write_bytes", failing_write), pytest.raises(
        OSError, match="disk is full"
    ):
        cross_validate(df, CLASSIFICATION_PROBLEM, "nb_clf", store)
    mtimes = {path: path.stat().st_mtime_ns for path in tmp_path.rglob("*.parquet")}

    resumed = cross_validate(df, CLASSIFICATION_PROBLEM, "nb_clf", store, resume=True)
    assert resumed.reused == {0, 1} and mtimes == {
        path: path.stat().st_mtime_ns for path in mtimes
    }
    assert len(store.load_ensemble("nb_clf", "v1", 3)) == 3
    uninterrupted = cross_validate(df, CLASSIFICATION_PROBLEM, "nb_clf")
    assert sorted(resumed.held_out_scores().collect()) == sorted(
        uninterrupted.held_out_scores().collect()
    )


def test_resume_rejects_changed_values_and_accepts_reordered_rows(spark, store):
    rows = make_labelled_rows()
    cross_validate(to_spark(spark, rows), CLASSIFICATION_PROBLEM, "nb_clf", store)
    first_row_mask = rows.index == 0
    swap_row_mask = rows.index == rows.index[rows.kfold != rows.kfold[0]][0]
    changes = [
        {"y": 1 - rows.y},
        {"b": rows.b.mask(first_row_mask, 0.01)},
        {"id": rows.id.mask(first_row_mask, -1)},
        {
            "kfold": rows.kfold.mask(
                first_row_mask, rows.kfold[swap_row_mask].item()
            ).mask(swap_row_mask, rows.kfold[0])
        },
    ]
    for change in changes:
        with pytest.raises(
            ValueError, match="cannot resume: nb_clf_0_v1 has other fold_digests"
        ):
            cross_validate(
                to_spark(spark, rows.assign(**change)),
                CLASSIFICATION_PROBLEM,
                "nb_clf",
                store,
                resume=True,
            )
    equivalent_df = to_spark(
        spark, rows.astype({"id": "int32", "a": "float32"}).assign(z=0.0)[::-1]
    ).repartition(3)
    assert cross_validate(
        equivalent_df, CLASSIFICATION_PROBLEM, "nb_clf", store, resume=True
    ).reused == {0, 1, 2}


def test_resume_rejects_mismatched_run_metadata(spark, store):
    df = to_spark(spark, make_labelled_rows())
    cross_validate(df, CLASSIFICATION_PROBLEM, "svm", store, folds=[0])
    changes = {
        "features": (df, CLASSIFICATION_PROBLEM.excluding("a"), {}),
        "target": (
            df.withColumnRenamed("y", "other"),
            replace(CLASSIFICATION_PROBLEM, target="other"),
            {},
        ),
        "n_folds": (df, replace(CLASSIFICATION_PROBLEM, n_folds=2), {}),
        "fold_sizes": (df.where("id > 0"), CLASSIFICATION_PROBLEM, {}),
        "c": (df, CLASSIFICATION_PROBLEM, {"c": 0.5}),
    }
    for field, (input_df, problem, overrides) in changes.items():
        with pytest.raises(ValueError, match=f"svm_0_v1 has other {field}"):
            cross_validate(input_df, problem, "svm", store, resume=True, **overrides)


def test_cli_handles_multiline_csv_export(spark, tiny_data, tmp_path):
    workouts_df = read_table(spark, tiny_data, "workouts")
    write_csv(workouts_df, f"{tmp_path}/export")
    model_args = f"--model nb_clf --model-folder {tmp_path}/models --version v1"
    exclude_args = "--exclude member_id sex recorded_at calories activity note"
    main(
        f"fold --data {tmp_path}/export --target strained --output {tmp_path}/folded".split()
    )
    main(
        f"train --data {tmp_path}/folded --target strained --metric f1 {model_args} {exclude_args}".split()
    )
    main(
        f"predict --data {tmp_path}/export --multiline {model_args} --output {tmp_path}/out".split()
    )
    assert collect_values_by_id(
        read_csv(spark, f"{tmp_path}/folded"), "note"
    ) == collect_values_by_id(workouts_df, "note")
    assert sorted(
        int(row["id"]) for row in read_submission(tmp_path / "out")
    ) == collect_values_by_id(workouts_df, "id")


def test_cli_runs_fold_train_and_predict_commands(spark, tmp_path, capsys):
    rows = make_labelled_rows()
    rows.drop(columns="kfold").to_csv(tmp_path / "rows.csv", index=False)
    model_args = f"--model gradientboost_reg --model-folder {tmp_path}/models --version v2 --folds 2"
    main(
        f"fold --data {tmp_path}/rows.csv --target z --folds 2 --output {tmp_path}/folded.parquet".split()
    )
    main(
        f"train --data {tmp_path}/folded.parquet --target z --exclude y --metric rmse {model_args} --set n_trees=4".split()
    )
    main(
        f"predict --data {tmp_path}/rows.csv {model_args} --output {tmp_path}/out".split()
    )
    assert "gradientboost_reg_1_v2" in capsys.readouterr().out
    predictions = (
        pd.DataFrame(read_submission(tmp_path / "out"))
        .astype(float)
        .merge(rows, on="id")
    )
    assert (
        len(predictions) == len(rows) and predictions.target.corr(predictions.z) > 0.8
    )

    with pytest.raises(SystemExit):
        main(
            f"predict --data {tmp_path}/rows.csv {model_args} --folds 3 --output {tmp_path}/out".split()
        )
    assert "no saved model gradientboost_reg_2_v2" in capsys.readouterr().err
