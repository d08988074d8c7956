"""End-to-end multiclass classification pipeline: fold assignment, training and prediction."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from contextlib import closing
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, broadcast, col, collect_set, expr

from foldwise.functions.numeric import all_finite_sql, column
from foldwise.models.one_vs_rest import OneVsRestModel, with_predicted_class
from foldwise.models.presets import get_learner
from foldwise.models.training_set import TrainingSet
from foldwise.operators.features import require_features
from foldwise.operators.folds import FOLD
from foldwise.plans.folding import fold_table
from foldwise.plans.training import Problem
from foldwise.runtime import create_small_dataframe
from foldwise.sources.model_store import ModelStore, model_key
from foldwise.sources.tables import read_csv, write_csv, write_table

logger = logging.getLogger(__name__)

MODEL_NAME = "logistic_clf"
# Limit target cardinality: each class needs a model per fold, and the class list is broadcast.
MAX_CLASSES = 1000


def fold_train_classify(
    labelled_df: DataFrame,
    new_df: DataFrame,
    problem: Problem,
    output_dir: str,
    keep_columns: Sequence[str] = ("id",),
    version: str = "v1",
    **overrides,
) -> DataFrame:
    """Stratify the valid rows, fit a one-vs-rest model per fold, and classify ``new_df`` by the ensemble mean.

    Each distinct target value, cast to string, is a class. Writes ``folded.parquet``, ``models``,
    ``report.parquet`` (held-out accuracy per fold) and ``predictions`` to ``output_dir``.

    Returns the predictions: ``keep_columns``, the predicted class under the target's name, and its
    ``probability``. The class and probability are null for rows with a missing feature.
    """
    spark = labelled_df.sparkSession
    target = problem.target
    features = problem.features(labelled_df)
    require_features(new_df, features)
    clean_df = labelled_df.filter(
        column(target).isNotNull() & expr(all_finite_sql(features))
    )
    clean_df = clean_df.withColumn(target, column(target).cast("string"))
    folded_df = fold_table(
        clean_df,
        target,
        problem.n_folds,
        f"{output_dir}/folded.parquet",
        problem.id_column,
        "stratified",
    )

    store = ModelStore(spark, f"{output_dir}/models")
    with closing(
        get_learner(MODEL_NAME, **overrides).fit_one_vs_rest(
            *_encode_classes(folded_df, problem)
        )
    ) as fitted:
        for fold, model in fitted:
            store.save(MODEL_NAME, version, {fold: model})
    models = store.load_ensemble(MODEL_NAME, version, problem.n_folds)
    for fold, accuracy in sorted(
        write_table(
            _accuracy_by_fold(folded_df, target, models), f"{output_dir}/report.parquet"
        ).collect()
    ):
        logger.info(
            "%s: held-out accuracy = %s", model_key(MODEL_NAME, fold, version), accuracy
        )

    classified_df = with_predicted_class(new_df, models, "_best")
    predictions_df = classified_df.select(
        *map(column, keep_columns),
        col("_best.class").alias(target),
        "_best.probability",
    )
    write_csv(predictions_df, f"{output_dir}/predictions")
    return read_csv(spark, f"{output_dir}/predictions", predictions_df.schema)


def _encode_classes(
    folded_df: DataFrame, problem: Problem
) -> tuple[TrainingSet, dict[int, Mapping[int, str]]]:
    """Label-encode the target. Return the training set and an index-to-label map of each fold's training classes."""
    target = problem.target
    class_folds = sorted(
        folded_df.groupBy(column(target)).agg(collect_set(FOLD)).take(MAX_CLASSES + 1)
    )
    if len(class_folds) > MAX_CLASSES:
        raise ValueError(f"{target!r} has more than {MAX_CLASSES} classes")
    classes_by_fold = {
        fold: {
            index: label
            for index, (label, folds) in enumerate(class_folds)
            if folds != [fold]
        }
        for fold in range(problem.n_folds)
    }
    if invalid_folds := [
        fold for fold, classes in classes_by_fold.items() if len(classes) < 2
    ]:
        raise ValueError(
            f"the training rows of fold {invalid_folds[0]} have fewer than two classes"
        )
    lookup_df = create_small_dataframe(
        folded_df.sparkSession,
        enumerate(label for label, _ in class_folds),
        "_number int, _class string",
    )
    encoded_df = folded_df.join(broadcast(lookup_df), column(target) == col("_class"))
    training_set = TrainingSet.of(
        encoded_df,
        "_number",
        problem.features(folded_df),
        problem.n_folds,
        id_column=problem.id_column,
    )
    return training_set, classes_by_fold


def _accuracy_by_fold(
    folded_df: DataFrame, target: str, models: Sequence[OneVsRestModel]
) -> DataFrame:
    fold_dfs = (
        with_predicted_class(folded_df.filter(col(FOLD) == fold), [model], "_best")
        for fold, model in enumerate(models)
    )
    is_correct = (col("_best.class") == column(target)).cast("double")
    return (
        reduce(DataFrame.unionByName, fold_dfs)
        .groupBy(FOLD)
        .agg(avg(is_correct).alias("accuracy"))
    )
