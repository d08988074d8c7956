"""Train a classifier after oversampling the minority class with synthetic rows."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from foldwise.functions.numeric import column
from foldwise.models.base import Model
from foldwise.models.diffusion import TabularDiffusion
from foldwise.models.presets import get_learner
from foldwise.operators.evaluation import evaluate
from foldwise.operators.folds import FOLD, split_fold, training_folds
from foldwise.plans.training import Problem, cross_validate
from foldwise.sources.model_store import ModelStore, model_key
from foldwise.sources.tables import write_table

logger = logging.getLogger(__name__)

SYNTHETIC = "is_synthetic"


@dataclass(frozen=True)
class RebalanceResult:
    """The fitted model, its oversampled training set, and its held-out rows and metrics.

    Both DataFrames contain the id, ``kfold``, the features, the target encoded as 0 or 1, and ``SYNTHETIC``.
    """

    model: Model
    enlarged: DataFrame
    held_out: DataFrame
    auc: float | None
    recall: float | None


def rebalance(
    df: DataFrame,
    problem: Problem,
    model_name: str,
    fold: int,
    output_dir: str,
    version: str = "v1",
    diffusion: TabularDiffusion = TabularDiffusion(balance_classes=True),
) -> RebalanceResult:
    """Oversample the minority class to match the majority class, then fit and save the model for ``fold``.

    Synthetic row ids start at 0. The held-out set contains only real rows and is not used to train either the
    diffusion model or the classifier. Writes ``enlarged.parquet`` and ``models`` under ``output_dir``.
    """
    spark = df.sparkSession
    learner = get_learner(model_name)
    if not learner.is_classifier:
        raise ValueError(f"{model_name} has no classes to balance")
    data = problem.training_set(df, learner)
    data.check_trainable([fold], needs_both_classes=True)
    train_df, held_out_df = split_fold(
        data.rows.withColumn(SYNTHETIC, lit(False)), fold, problem.n_folds
    )

    class_count_diff = round((2 * data.label_mean(fold) - 1) * data.n_train(fold))
    generator = diffusion.fit(train_df, data.features, data.target, data.id_column)
    sampled_df = generator.sample(
        spark,
        abs(class_count_diff),
        of_class=int(class_count_diff < 0),
        seed=diffusion.seed,
    )
    metadata_columns = {
        data.id_column: col("synthetic_id").cast(
            train_df.schema[data.id_column].dataType
        ),
        FOLD: lit(training_folds(fold, problem.n_folds)[0]),
        SYNTHETIC: lit(True),
    }
    synthetic_df = sampled_df.withColumns(metadata_columns).drop("synthetic_id")
    balanced_df = write_table(
        train_df.unionByName(synthetic_df), f"{output_dir}/enlarged.parquet"
    )

    cv_problem = Problem(
        data.target, problem.n_folds, [SYNTHETIC], (0, 1), data.id_column
    )
    run = cross_validate(
        balanced_df,
        cv_problem,
        model_name,
        ModelStore(spark, f"{output_dir}/models"),
        version,
        [fold],
    )
    scores = (
        run.models[fold]
        .with_score(held_out_df, "_score")
        .select(column(data.target).alias("label"), "_score")
    )
    auc, recall = (
        evaluate(scores, ["auc", "recall"], "label", score="_score")
        .select("auc", "recall")
        .first()
    )
    logger.info(
        "%s: held-out auc = %s, recall = %s",
        model_key(model_name, fold, version),
        auc,
        recall,
    )
    return RebalanceResult(run.models[fold], balanced_df, held_out_df, auc, recall)
