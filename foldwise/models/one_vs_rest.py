"""One-vs-rest logistic regression for multiclass targets."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr, when

from foldwise.functions.numeric import all_finite_sql, feature_sql
from foldwise.models.base import Model, ModelParameters
from foldwise.operators.features import require_features
from foldwise.runtime import ship_package


@dataclass(frozen=True, eq=False)
class OneVsRestModel(Model):
    """A multiclass model whose ``weights`` has one row per class: the feature weights followed by the bias."""

    features: tuple[str, ...]
    classes: tuple[str, ...]
    weights: np.ndarray

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        """Return class probabilities normalized to sum to 1, computed in log space to avoid underflow."""
        with np.errstate(over="ignore", invalid="ignore"):
            margins = np.nan_to_num(self.weights[:, :-1] @ x + self.weights[:, -1:])
        log_probs = -np.logaddexp(0.0, -margins)
        scaled_probs = np.exp(log_probs - log_probs.max(axis=0))
        return scaled_probs / scaled_probs.sum(axis=0)

    def with_score(self, df: DataFrame, name: str = "score") -> DataFrame:
        raise ValueError(
            "a model of many classes has no single score; use with_likeliest_class"
        )

    def parameters(self, files: str) -> ModelParameters:
        return ModelParameters(
            self.features, weights=self.weights.ravel().tolist(), classes=self.classes
        )


def with_predicted_class(
    df: DataFrame, models: Sequence[OneVsRestModel], name: str
) -> DataFrame:
    """Add a struct column holding the ``class`` with the highest mean ``probability`` across the models.

    Features and classes are matched by name, and a model assigns probability 0 to classes not seen in training.
    The struct is null if any feature is missing.
    """
    features = list(
        dict.fromkeys(feature for model in models for feature in model.features)
    )
    classes = sorted({label for model in models for label in model.classes})
    require_features(df, features)
    ship_package(df.sparkSession)

    @arrow_udf("class string, probability double")
    def predict_class(*columns: pa.Array) -> pa.Array:
        x = np.stack([values.to_numpy() for values in columns])
        mean_probs = np.zeros((len(classes), x.shape[1]))
        for model in models:
            probs = model.probabilities(x[list(map(features.index, model.features))])
            mean_probs[list(map(classes.index, model.classes))] += probs / len(models)
        predictions = pa.array(classes).take(mean_probs.argmax(axis=0)), pa.array(
            mean_probs.max(axis=0)
        )
        return pa.StructArray.from_arrays(predictions, ["class", "probability"])

    feature_cols = (
        expr(f"coalesce({feature_sql(feature)}, 0D)") for feature in features
    )
    return df.withColumn(
        name, when(expr(all_finite_sql(features)), predict_class(*feature_cols))
    )
