"""Adapter that wraps any ``pyspark.ml`` estimator as a learner. Add it to the presets with ``register``."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, when

from foldwise.functions.numeric import all_finite_sql, column, feature_sql, sigmoid
from foldwise.models.base import Learner, Model, ModelParameters
from foldwise.models.training_set import TrainingSet
from foldwise.operators.folds import split_fold

# The estimator uses internal column names to avoid collisions with the input columns.
_COLUMNS = {
    "featuresCol": "_features",
    "labelCol": "_label",
    "probabilityCol": "_probability",
    "rawPredictionCol": "_margin",
    "predictionCol": "_prediction",
}


def _assemble_features(features: Sequence[str]) -> Column:
    values = ", ".join(f"coalesce({feature_sql(name)}, 0D)" for name in features)
    return array_to_vector(expr(f"array({values})")).alias("_features")


@dataclass(frozen=True)
class MLlibModel(Model):
    features: tuple[str, ...]
    pipeline: PipelineModel

    def with_score(self, df: DataFrame, name: str = "score") -> DataFrame:
        """Add a score column: the class 1 probability if available, else the margin's sigmoid, else the prediction."""
        scored = self.pipeline.transform(
            df.select("*", _assemble_features(self.features))
        )
        if "_probability" in scored.columns:
            score = vector_to_array(col("_probability"))[1]
        elif "_margin" in scored.columns:
            score = sigmoid(vector_to_array(col("_margin"))[1])
        else:
            score = col("_prediction")
        return scored.withColumn(
            name, when(expr(all_finite_sql(self.features)), score)
        ).drop(*_COLUMNS.values())

    def parameters(self, files: str) -> ModelParameters:
        self.pipeline.save(files)
        return ModelParameters(self.features, files=files)


@dataclass(frozen=True)
class MLlibLearner(Learner):
    estimator: Estimator
    is_classifier: bool

    def fit_each(
        self, data: TrainingSet, folds: Sequence[int]
    ) -> Iterator[tuple[int, Model]]:
        column_params = {
            param: _COLUMNS[param.name]
            for param in self.estimator.params
            if param.name in _COLUMNS
        }
        label = column(data.target).cast("double").alias("_label")
        pipeline = Pipeline(stages=[self.estimator.copy(column_params)])
        for fold in folds:
            train_df, _ = split_fold(data.rows, fold, data.n_folds)
            yield fold, MLlibModel(
                data.features,
                pipeline.fit(train_df.select(_assemble_features(data.features), label)),
            )

    def settings(self) -> dict:
        estimator = self.estimator
        params = {
            param.name: estimator.getOrDefault(param)
            for param in estimator.params
            if estimator.isSet(param)
        }
        return {
            "estimator": type(estimator).__name__,
            "is_classifier": self.is_classifier,
            **params,
        }

    def restore(self, saved: ModelParameters) -> MLlibModel:
        return MLlibModel(saved.feature_names, PipelineModel.load(saved.files))
