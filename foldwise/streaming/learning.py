"""Incremental naive Bayes training on a labelled stream, equivalent to a batch fit on all rows seen so far."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from foldwise.models.naive_bayes import (
    STATISTICS_SCHEMA,
    NaiveBayesModel,
    moment_aggregates,
)
from foldwise.models.training_set import is_usable
from foldwise.operators.features import binary_label, require_features
from foldwise.runtime import create_small_dataframe
from foldwise.sources.model_store import ModelStore, find_models
from foldwise.streaming.arrivals import start

MODEL_NAME = "nb_clf"
# There is no holdout set. The model is saved as the only fold of its version so that ``predict`` can use it.
ONLY_FOLD = 0


def train_streaming_naive_bayes(
    df: DataFrame,
    target: str,
    classes: Sequence,
    features: Sequence[str],
    store: ModelStore,
    version: str,
    job_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Update the saved model after each micro-batch. The streaming state is just one row of moments per class."""
    require_features(df, features)
    class_moments_df = (
        df.filter(is_usable(target, features, classes))
        .groupBy(binary_label(target, classes).alias("label"))
        .agg(*moment_aggregates(features))
    )

    def save_model(batch_df: DataFrame, _: int) -> None:
        if moments := batch_df.collect():
            store.save(
                MODEL_NAME,
                version,
                {ONLY_FOLD: NaiveBayesModel.from_moments(features, moments)},
            )

    return start(
        class_moments_df.writeStream.outputMode("complete").foreachBatch(save_model),
        job_dir,
        trigger_interval,
    )


def read_class_statistics(store: ModelStore, version: str) -> DataFrame:
    """Return the latest saved model's class statistics, or an empty DataFrame if no usable rows have arrived."""
    models = find_models(store.saves(), MODEL_NAME, version, [ONLY_FOLD])
    rows = [row for model in models.values() for row in model.statistics()]
    return create_small_dataframe(store.spark, rows, f"label int, {STATISTICS_SCHEMA}")
