"""Prepare ordered features and a numeric label for training from a flat table."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, transform, when
from pyspark.sql.types import BooleanType, DataType, FractionalType, NumericType

from foldwise.functions.numeric import column, feature_sql, is_finite, quoted
from foldwise.operators.folds import FOLD


def is_feature_type(data_type: DataType) -> bool:
    return isinstance(data_type, (NumericType, BooleanType))


def require_columns(df: DataFrame, names: Iterable[str]) -> None:
    """Raise ``ValueError`` if any column is missing. Unlike Spark's column resolution, this is case-sensitive."""
    columns = set(df.columns)
    if missing := [name for name in names if name not in columns]:
        raise ValueError(f"the table has no column {', '.join(map(repr, missing))}")


def require_features(df: DataFrame, names: Sequence[str]) -> None:
    require_columns(df, names)
    if unsupported := [
        name for name in names if not is_feature_type(df.schema[name].dataType)
    ]:
        raise ValueError(
            f"features must be numeric or boolean; exclude {', '.join(map(repr, unsupported))}"
        )


def feature_columns(
    df: DataFrame, target: str, exclude: Sequence[str] = (), id_column: str = "id"
) -> tuple[str, ...]:
    """Return all column names except the id, target, fold and ``exclude`` columns, in schema order."""
    require_columns(df, [target, *exclude])
    features = tuple(
        name for name in df.columns if name not in {id_column, target, FOLD, *exclude}
    )
    if not features:
        raise ValueError("no feature columns are left")
    require_features(df, features)
    return features


def find_classes(df: DataFrame, target: str) -> tuple:
    """Return the two classes of a binary target, in sorted order."""
    value = column(target)
    if isinstance(df.schema[target].dataType, FractionalType):
        value = expr(feature_sql(target))
    classes = sorted(
        row[0] for row in df.select(value.alias("value")).dropna().distinct().take(3)
    )
    if len(classes) != 2:
        raise ValueError(
            f"a classifier needs exactly two classes, but {target!r} includes {classes}"
        )
    return tuple(classes)


def binary_label(target: str, classes: Sequence) -> Column:
    """Encode the larger of two classes as 1, the smaller as 0, and any other value as null."""
    negative, positive = sorted(classes)
    return when(column(target) == positive, 1).when(column(target) == negative, 0)


def feature_array(features: Sequence[str]) -> Column:
    """Assemble the features into an array of doubles, with null for missing or non-finite values."""
    values = expr(f"array({', '.join(f'double({quoted(name)})' for name in features)})")
    return transform(values, lambda value: when(is_finite(value), value))


def feature_matrix(
    df: DataFrame,
    target: str,
    classes: Sequence,
    exclude: Sequence[str] = (),
    id_column: str = "id",
) -> DataFrame:
    """Select the id, fold, 0/1 ``label`` and a ``features`` array with ``feature_names`` in its column metadata."""
    features = feature_columns(df, target, exclude, id_column)
    return df.select(
        column(id_column),
        FOLD,
        binary_label(target, classes).alias("label"),
        feature_array(features).alias(
            "features", metadata={"feature_names": list(features)}
        ),
    )
