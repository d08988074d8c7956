"""Select valid training rows from a DataFrame with fold assignments and count them per fold."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, expr, to_json, when, xxhash64

from foldwise.functions.numeric import (
    all_finite_sql,
    column,
    feature_sql,
    nan_if_missing_sql,
    quoted,
)
from foldwise.operators.features import binary_label, require_columns, require_features
from foldwise.operators.folds import FOLD, check_fold_count, in_folds, training_folds


def _numeric_label(target: str, classes: Sequence | None) -> Column:
    return binary_label(target, classes) if classes else expr(feature_sql(target))


def is_usable(
    target: str,
    features: Sequence[str],
    classes: Sequence | None = None,
    keep_missing: bool = False,
) -> Column:
    """Return a predicate for rows with a valid target and, unless ``keep_missing``, all features finite.

    A target is valid if it is in ``classes``, or if it is finite when no classes are given.
    """
    has_target = (
        column(target).isin(*classes) if classes else expr(all_finite_sql([target]))
    )
    return has_target if keep_missing else has_target & expr(all_finite_sql(features))


def _row_hash(
    key_columns: Sequence[str], features: Sequence[str], label: Column
) -> Column:
    """Hash a row's keys, label and features, casting them first so the hash does not depend on column types."""
    key_strings = array(*(column(name).cast("string") for name in key_columns))
    feature_values = expr(
        f"array({', '.join(map(nan_if_missing_sql, features)) or '0D'})"
    )
    return xxhash64(to_json(key_strings), label.cast("double"), feature_values).cast(
        "decimal(20, 0)"
    )


@dataclass(frozen=True)
class TrainingSet:
    """Training rows and their per-fold statistics.

    ``rows`` contains the unique id, ``kfold``, the features, any ``categories``, and the numeric target.
    ``fold_digests`` are per-fold sums of row hashes, so they fingerprint the data regardless of row order.
    """

    rows: DataFrame
    target: str
    features: tuple[str, ...]
    id_column: str
    fold_sizes: tuple[int, ...]
    label_sums: tuple[float, ...]
    n_skipped: int
    classes: tuple | None = None
    fold_digests: tuple[str, ...] = ()
    categories: tuple[str, ...] = ()

    @classmethod
    def of(
        cls,
        df: DataFrame,
        target: str,
        features: Sequence[str],
        n_folds: int,
        classes: Sequence | None = None,
        keep_missing: bool = False,
        id_column: str = "id",
        categories: Sequence[str] = (),
    ) -> TrainingSet:
        """Build a training set from the usable rows whose fold is in range.

        If ``classes`` is given, the target is encoded as 1 for the larger class value and 0 for the smaller.
        """
        check_fold_count(n_folds)
        require_columns(df, [id_column, target, FOLD, *categories])
        require_features(df, [*features] if classes else [*features, target])
        label = _numeric_label(target, classes)
        is_valid = in_folds(n_folds) & is_usable(
            target, features, classes, keep_missing
        )

        agg_exprs = (
            count("*"),
            F.sum(label),
            F.sum(_row_hash([id_column, *categories], features, label)),
        )
        fold_stats = df.groupBy(when(is_valid, col(FOLD))).agg(*agg_exprs).collect()
        sizes, sums, digests = (
            {row[0]: row[idx] for row in fold_stats} for idx in (1, 2, 3)
        )
        selected_columns = map(column, (id_column, FOLD, *features, *categories))
        valid_df = df.filter(is_valid).select(*selected_columns, label.alias(target))
        return cls(
            valid_df,
            target,
            tuple(features),
            id_column,
            tuple(sizes.get(fold, 0) for fold in range(n_folds)),
            tuple(sums.get(fold, 0) for fold in range(n_folds)),
            sizes.get(None, 0),
            tuple(sorted(classes)) if classes else None,
            tuple(
                f"{int(digests.get(fold, 0)) % 2**64:016x}" for fold in range(n_folds)
            ),
            tuple(categories),
        )

    @property
    def n_folds(self) -> int:
        return len(self.fold_sizes)

    def folds_training(self, folds: Sequence[int]) -> list[int]:
        """Return the union of the training folds for the given holdout ``folds``."""
        return sorted(
            {
                train_fold
                for fold in folds
                for train_fold in training_folds(fold, self.n_folds)
            }
        )

    def n_train(self, *folds: int) -> int:
        return sum(
            self.fold_sizes[train_fold] for train_fold in self.folds_training(folds)
        )

    def label_mean(self, fold: int) -> float:
        """Return the mean label of a fold model's training rows (the positive rate for classification)."""
        return sum(
            self.label_sums[train_fold] for train_fold in self.folds_training([fold])
        ) / self.n_train(fold)

    def check_trainable(self, folds: Sequence[int], needs_both_classes: bool) -> None:
        for fold in folds:
            if not self.n_train(fold):
                raise ValueError(f"fold {fold} has no usable training rows")
            if needs_both_classes and self.label_mean(fold) in (0, 1):
                raise ValueError(
                    f"the training rows of fold {fold} lack one of the two classes"
                )

    def numeric_rows(self, folds: Sequence[int]) -> DataFrame:
        """Return the training rows for ``folds`` as ``key`` (hashed id), ``fold``, ``label`` and ``x0``, ``x1``, ...

        Random draws are derived from the key, so they do not depend on partitioning or row order.
        """
        return self.rows.filter(col(FOLD).isin(self.folds_training(folds))).selectExpr(
            f"xxhash64({quoted(self.id_column)}) AS key",
            f"int({FOLD}) AS fold",
            f"double({quoted(self.target)}) AS label",
            *(
                f"double({quoted(name)}) AS x{position}"
                for position, name in enumerate(self.features)
            ),
        )
