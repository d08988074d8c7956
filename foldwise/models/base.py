"""Base classes for learners and fitted models."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from foldwise.functions.numeric import double_sql, nan_if_missing_sql
from foldwise.models.training_set import TrainingSet


@dataclass(frozen=True)
class ModelParameters:
    """The serialisable form of a model: its numeric parameters and ordered feature names.

    ``left_numbers`` holds each node's left child id for trees too deep for 2n / 2n + 1 numbering. ``classes`` holds
    the class labels of a multiclass model. ``manifest`` describes the required contents of the ``files`` directory.
    """

    feature_names: tuple[str, ...]
    bias: float = 0.0
    weights: Sequence[float] = ()
    nodes: pa.StructArray | None = None
    files: str | None = None
    left_numbers: pa.Array | None = None
    classes: Sequence[str] | None = None
    manifest: Mapping | None = None


class Model(ABC):
    """A fitted model. Its score is the probability of class 1 for a classifier, and the prediction otherwise.

    ``features`` lists the numeric input columns, and ``categories`` the categorical ones, which may have any type.
    """

    features: tuple[str, ...]
    categories: tuple[str, ...] = ()
    routes_missing: bool = False

    @abstractmethod
    def with_score(self, df: DataFrame, output_col: str = "score") -> DataFrame:
        """Add a score column, matching features by name. Missing values the model cannot handle give a null score."""

    @classmethod
    def with_scores(cls, df: DataFrame, models: Mapping[str, Model]) -> DataFrame:
        """Add one score column per model of this type, named after its key in ``models``."""
        for output_col, model in models.items():
            df = model.with_score(df, output_col)
        return df

    @abstractmethod
    def parameters(self, artifact_dir: str) -> ModelParameters:
        """Return the parameters to persist. Extra artifacts may be written to the new directory ``artifact_dir``."""


class MarginModel(Model):
    """A classifier whose score is the sigmoid of a SQL expression, so scoring runs in generated JVM code.

    The expression is separate from its coefficients, so the same generated code can be reused across models.
    """

    @abstractmethod
    def coefficients(self, features: Sequence[str]) -> list[float]:
        """Return the coefficients for an expression over ``features``. Features unused by the model have no effect."""

    @staticmethod
    @abstractmethod
    def margin_sql(values: Sequence[str], coefficients: Sequence[str]) -> str:
        """Build the margin SQL from feature value and coefficient expressions. It is NaN if any value is NaN."""

    @classmethod
    def score_from(cls, features: Sequence[str], coefficients: Sequence[str]) -> Column:
        margin = cls.margin_sql(
            [nan_if_missing_sql(name) for name in features], coefficients
        )
        return expr(f"nanvl(1D / (1D + exp(-({margin}))), null)")

    def with_score(self, df: DataFrame, output_col: str = "score") -> DataFrame:
        literals = [double_sql(value) for value in self.coefficients(self.features)]
        return df.withColumn(output_col, self.score_from(self.features, literals))


class FitProgress(NamedTuple):
    """A fold's model after ``n_steps`` training steps. It is an intermediate checkpoint unless ``is_finished``."""

    fold: int
    model: Model
    n_steps: int = 1
    is_finished: bool = True


class Learner(ABC):
    """An immutable estimator, so no state can leak from one fit to the next."""

    is_classifier: bool
    routes_missing: bool = False

    @abstractmethod
    def fit_each(
        self, data: TrainingSet, folds: Sequence[int]
    ) -> Iterator[tuple[int, Model]]:
        """Yield ``(fold, model)`` for each of ``folds`` as soon as it is ready, training on all the other folds."""

    def fit_in_steps(
        self, data: TrainingSet, folds: Sequence[int], checkpoints: Mapping[int, Model]
    ) -> Iterator[FitProgress]:
        """Fit like ``fit_each``. Long-running learners also yield checkpoints and resume from ``checkpoints``."""
        with closing(self.fit_each(data, folds)) as fitted:
            yield from (FitProgress(fold, model) for fold, model in fitted)

    def fit(self, data: TrainingSet, folds: Sequence[int]) -> dict[int, Model]:
        return dict(sorted(self.fit_each(data, folds)))

    def settings(self) -> dict:
        """Return the hyperparameters that must match for two learners to take identical training steps."""
        return dict(vars(self))

    @property
    def n_steps(self) -> int:
        """Number of steps in a complete fit. This learner treats a model with fewer steps as a checkpoint."""
        return 1

    @abstractmethod
    def restore(self, params: ModelParameters) -> Model:
        """Rebuild a model from its saved parameters."""
