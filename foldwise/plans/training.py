"""Cross-validation: fit a named model for some or all folds, evaluate it on held-out rows, and save it."""

from __future__ import annotations

import json
import logging
from collections.abc import Mapping, Sequence
from contextlib import closing, nullcontext
from dataclasses import dataclass, replace
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, lit, sequence
from pyspark.sql.types import StructType

from foldwise.functions.metrics import Metric, get_metric
from foldwise.functions.numeric import column
from foldwise.models.base import Learner, Model
from foldwise.models.preparation import PreprocessingLearner
from foldwise.models.presets import get_learner
from foldwise.models.training_set import TrainingSet
from foldwise.operators.evaluation import evaluate
from foldwise.operators.features import feature_columns, find_classes, require_columns
from foldwise.operators.folds import FOLD, assign_folds, check_fold, check_fold_count
from foldwise.operators.ordering import with_row_ids
from foldwise.operators.scoring import held_out_scores
from foldwise.runtime import cached, create_small_dataframe, tidy_step
from foldwise.sources.model_store import (
    ModelStore,
    find_models,
    get_latest_saves,
    model_key,
)
from foldwise.sources.tables import is_parquet, read_data

logger = logging.getLogger(__name__)

REPORT_SCHEMA = """
    fold int, model_key string, feature_names array<string>, reused boolean,
    n_train bigint, n_valid bigint, n_skipped bigint, n_rejected bigint, metric_value double
"""


@dataclass(frozen=True)
class Problem:
    """A supervised learning task: the target column and the columns to exclude from the features.

    ``classes`` lists the two labels of a classification target; rows with any other value are skipped.
    If omitted, a classifier's target must have exactly two distinct values. ``strategy`` controls fold assignment
    when the input has no fold column. With ``fill_missing`` or any ``categories``, missing-value imputation and
    smoothed target encoding of the categorical columns are fitted per fold and saved with the model.
    """

    target: str
    n_folds: int = 5
    exclude: Sequence[str] = ()
    classes: Sequence | None = None
    id_column: str = "id"
    strategy: str = "auto"
    fill_missing: bool = False
    categories: Sequence[str] = ()
    smoothing: float = 20.0

    def excluding(self, *names: str) -> Problem:
        return replace(self, exclude=(*self.exclude, *names))

    def features(self, df: DataFrame) -> tuple[str, ...]:
        return feature_columns(
            df, self.target, (*self.exclude, *self.categories), self.id_column
        )

    def learner(self, model_name: str, **overrides) -> Learner:
        """Return the learner for the named preset, wrapped with feature preprocessing if configured."""
        learner = get_learner(model_name, **overrides)
        return (
            PreprocessingLearner(learner, self.smoothing)
            if self.fill_missing or self.categories
            else learner
        )

    def classes_for(self, df: DataFrame, learner: Learner) -> Sequence | None:
        return (
            (self.classes or find_classes(df, self.target))
            if learner.is_classifier
            else None
        )

    def folded(self, df: DataFrame) -> DataFrame:
        """Add the id and ``kfold`` columns if they are missing."""
        df = with_row_ids(df, self.id_column)
        if FOLD in df.columns:
            return df
        return assign_folds(
            df, self.target, self.n_folds, self.id_column, self.strategy
        )

    def training_set(self, df: DataFrame, learner: Learner) -> TrainingSet:
        """Build a training set from the rows that the learner can use."""
        features = self.features(df)
        classes = self.classes_for(df, learner)
        options = classes, learner.routes_missing, self.id_column, self.categories
        return TrainingSet.of(
            self.folded(df), self.target, features, self.n_folds, *options
        )


@dataclass(frozen=True)
class FoldRun:
    """The fitted models for one model name and version, keyed by held-out fold."""

    model_name: str
    version: str
    learner: Learner
    data: TrainingSet
    models: Mapping[int, Model]
    reused: frozenset[int] = frozenset()

    def held_out_scores(self) -> DataFrame:
        """Return the id, ``kfold``, ``label`` and out-of-fold ``score`` for every usable row."""
        scored_df = held_out_scores(self.data.rows, self.models, "_score")
        label = column(self.data.target).alias("label")
        score = column("_score").alias("score")
        return scored_df.select(column(self.data.id_column), FOLD, label, score)

    def report(self, metric: str | Metric) -> DataFrame:
        """Log and return one row per model with its key, features, row counts and held-out ``metric_value``.

        ``n_rejected`` counts the held-out rows for which the metric is undefined.
        """
        metric = check_metric(metric, self.learner)
        with cached(self.held_out_scores().select(FOLD, "label", "score")) as scores:
            results = evaluate(
                scores, [metric], "label", score="score", by=[FOLD]
            ).collect()
        by_fold = {row[FOLD]: (row.n_rejected, row[metric.name]) for row in results}
        rows = []
        for fold, model in self.models.items():
            key, (n_rejected, value) = model_key(
                self.model_name, fold, self.version
            ), by_fold.get(fold, (0, None))
            logger.info("%s: held-out %s = %s", key, metric.name, value)
            row_counts = (
                self.data.n_train(fold),
                self.data.fold_sizes[fold],
                self.data.n_skipped,
                n_rejected,
            )
            rows.append(
                (fold, key, model.features, fold in self.reused, *row_counts, value)
            )
        return create_small_dataframe(self.data.rows.sparkSession, rows, REPORT_SCHEMA)


def check_metric(metric: str | Metric, learner: Learner) -> Metric:
    metric = get_metric(metric)
    if not learner.is_classifier and metric.estimate != "value":
        raise ValueError(f"{metric.name} cannot judge a regressor")
    return metric


def cross_validate(
    df: DataFrame,
    problem: Problem,
    model_name: str,
    store: ModelStore | None = None,
    version: str = "v1",
    folds: Sequence[int] | None = None,
    resume: bool = False,
    attempt: int | None = None,
    **overrides,
) -> FoldRun:
    """Fit the named model once per fold (or only for ``folds``), without refitting on the full dataset.

    Each model is saved as soon as it is fitted, and boosted models are also checkpointed during training. With
    ``resume``, completed folds are reused, checkpointed folds continue training, and the rest start from scratch.
    Resuming fails if the target, settings or any usable row differ from the saved run. ``attempt`` is recorded with
    the new steps for ``fit_history`` and defaults to the last attempt plus one. ``overrides`` replace preset settings.

    Resuming a boosted run with a larger ``n_trees`` also continues training its completed models.
    """
    learner = problem.learner(model_name, **overrides)
    check_fold_count(problem.n_folds)
    folds = sorted(set(range(problem.n_folds) if folds is None else folds))
    for fold in folds:
        check_fold(fold, problem.n_folds)
    if resume and store is None:
        raise ValueError("a run can only be resumed from a model store")
    data = problem.training_set(df, learner)
    data.check_trainable(folds, learner.is_classifier)

    settings = _run_settings(data, learner)
    reused, checkpoints, history = {}, {}, {}
    if resume:
        reused, checkpoints, history = _load_saved_progress(
            store, model_name, version, folds, settings, learner.n_steps
        )
    if attempt is None:
        attempt = 1 + max(
            (
                prior_attempt
                for entries in history.values()
                for prior_attempt, _ in entries
            ),
            default=0,
        )
    models = dict(reused)
    if pending_folds := [fold for fold in folds if fold not in reused]:
        with closing(learner.fit_in_steps(data, pending_folds, checkpoints)) as steps:
            for fold, model, n_steps, is_finished in steps:
                if store is not None:
                    metadata = settings | {
                        "history": [*history.get(fold, []), [attempt, n_steps]]
                    }
                    (store if is_finished else store.drafts).save(
                        model_name, version, {fold: model}, metadata
                    )
                models[fold] = model
    return FoldRun(
        model_name,
        version,
        learner,
        data,
        dict(sorted(models.items())),
        frozenset(reused),
    )


def _run_settings(data: TrainingSet, learner: Learner) -> dict:
    """Return all settings that determine a run's models, round-tripped through JSON to match their saved form."""
    names = (
        "target",
        "classes",
        "n_folds",
        "features",
        "categories",
        "fold_sizes",
        "fold_digests",
    )
    return json.loads(
        json.dumps(
            {name: getattr(data, name) for name in names} | learner.settings(),
            default=str,
        )
    )


def _load_saved_progress(
    store: ModelStore,
    model_name: str,
    version: str,
    folds: Sequence[int],
    settings: dict,
    n_steps: int,
) -> tuple[dict[int, Model], dict[int, Model], dict[int, list]]:
    """Return completed models (``n_steps`` steps), checkpoints and history by fold, using each fold's latest save."""
    saves = store.saves_of(model_name, version, folds).withColumn(
        "is_draft", lit(False)
    )
    saves = saves.union(
        store.drafts.saves_of(model_name, version, folds).withColumn(
            "is_draft", lit(True)
        )
    )
    history, incomplete_folds = {}, set()
    for fold, is_draft, raw_json in sorted(
        get_latest_saves(saves).select("fold", "is_draft", "settings").collect()
    ):
        metadata, key = json.loads(raw_json or "{}"), model_key(
            model_name, fold, version
        )
        if mismatched := [
            name for name, value in settings.items() if metadata.get(name) != value
        ]:
            raise ValueError(f"cannot resume: {key} has other {', '.join(mismatched)}")
        history[fold] = metadata["history"]
        _, completed_steps = history[fold][-1]
        if completed_steps > n_steps or (completed_steps == n_steps and is_draft):
            raise ValueError(
                f"cannot resume: {key} belongs to a fit of more than {n_steps} steps"
            )
        if completed_steps < n_steps:
            incomplete_folds.add(fold)
    models = find_models(saves, model_name, version, folds)
    checkpoints = {fold: models.pop(fold) for fold in incomplete_folds}
    return models, checkpoints, history


def fit_history(
    store: ModelStore, model_name: str, version: str, n_folds: int
) -> DataFrame:
    """Return the ``attempt`` that trained each ``step`` (1-based; one per boosted tree) of each saved ``fold``."""
    rows = [
        (fold, attempt, prev_step + 1, last_step)
        for fold, metadata in store.settings_of(
            model_name, version, range(n_folds)
        ).items()
        for (_, prev_step), (attempt, last_step) in pairwise(
            [(None, 0), *metadata.get("history", [])]
        )
    ]
    step_ranges = create_small_dataframe(
        store.spark, rows, "fold int, attempt int, first_step int, last_step int"
    )
    return step_ranges.select(
        "fold", explode(sequence("first_step", "last_step")).alias("step"), "attempt"
    )


def train_folds(
    spark: SparkSession,
    data_path: str,
    target: str,
    model_name: str,
    model_folder: str,
    n_folds: int,
    version: str,
    metric: str,
    *,
    exclude: Sequence[str] = (),
    classes: Sequence | None = None,
    id_column: str = "id",
    schema: StructType | str | None = None,
    multiline: bool = True,
    fill_missing: bool = False,
    categories: Sequence[str] = (),
    **options,
) -> DataFrame:
    """Run cross-validation end to end: read CSV or Parquet, then fit, save and evaluate a model for every fold.

    ``schema`` and ``multiline`` are passed to ``read_csv``, and ``options`` to ``cross_validate``.
    """
    check_metric(metric, get_learner(model_name))
    check_fold_count(n_folds)
    unused_columns = set(exclude) - {target, id_column, FOLD}
    problem = Problem(
        target,
        n_folds,
        (),
        classes,
        id_column,
        fill_missing=fill_missing,
        categories=categories,
    )
    with tidy_step(spark):
        string_columns = {*unused_columns, *categories}
        df = read_data(
            spark,
            data_path,
            schema,
            multiline,
            lambda name: name not in string_columns,
            id_column,
        )
        require_columns(df, exclude)
        df = df.drop(*unused_columns)
        # Training scans the input several times. That is cheap for Parquet, but CSV is cached to avoid reparsing.
        with nullcontext() if is_parquet(data_path) else cached(df):
            run = cross_validate(
                df,
                problem,
                model_name,
                ModelStore(spark, model_folder),
                version,
                **options,
            )
            return run.report(metric)


def train_fold(
    spark: SparkSession,
    data_path: str,
    target: str,
    model_name: str,
    model_folder: str,
    fold: int,
    n_folds: int,
    version: str,
    metric: str,
    **options,
) -> DataFrame:
    """Run ``train_folds`` for a single held-out ``fold``."""
    check_fold(fold, n_folds)
    args = (data_path, target, model_name, model_folder, n_folds, version, metric)
    return train_folds(spark, *args, folds=[fold], **options)
