"""Test data builders and DataFrame helpers."""

from __future__ import annotations

from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from foldwise import Problem
from foldwise.runtime import create_small_dataframe

FEATURES = ["a", "b", "c"]
CLASSIFICATION_PROBLEM = Problem("y", 3, exclude=["z"], classes=(0, 1))
REGRESSION_PROBLEM = Problem("z", 3, exclude=["y"])
LOG_SCHEMA = """id bigint, model_name string, model_version string, kfold int, scored_at timestamp_ntz,
    y_true double, y_pred double, y_proba double"""


def make_labelled_rows(
    n_rows: int = 300, missing: float = 0.0, seed: int = 0
) -> pd.DataFrame:
    """Generate three folds of low-cardinality features, with a class label ``y`` and a target ``z`` derived from them."""
    rng = np.random.default_rng(seed)
    pdf = pd.DataFrame(rng.integers(0, 12, (n_rows, 3)) / 4, columns=FEATURES)
    pdf["z"] = 3 * pdf.a + np.sin(2 * pdf.b) * pdf.c + rng.normal(0, 0.3, n_rows)
    pdf["y"] = (pdf.z + rng.normal(0, 1.5, n_rows) > 5).astype("int32")
    pdf[FEATURES] = pdf[FEATURES].mask(
        rng.random((n_rows, 3)) < missing * (0.5 + pdf.y.to_numpy()[:, None])
    )
    return pdf.assign(
        id=np.arange(n_rows) * 7, kfold=rng.integers(0, 3, n_rows, dtype="int32")
    )


def make_continuous_rows(n_rows: int, seed: int = 0) -> pd.DataFrame:
    """Generate rows like ``make_labelled_rows``, but with all-distinct feature values on very different scales."""
    pdf = make_labelled_rows(n_rows, seed=seed)
    rng = np.random.default_rng(seed + 1)
    pdf[FEATURES] = (pdf[FEATURES] + rng.random((n_rows, 3)) / 4 - [0, 1.5, 0]) * [
        1,
        1e-9,
        1e12,
    ]
    return pdf


def to_spark(spark: SparkSession, pdf: pd.DataFrame) -> DataFrame:
    return spark.createDataFrame(pa.Table.from_pandas(pdf, preserve_index=False))


def collect_scores(model, df: DataFrame) -> np.ndarray:
    return np.array(collect_values_by_id(model.with_score(df), "score"), float)


def collect_values_by_id(df: DataFrame, value_col: str, id_col: str = "id") -> list:
    return [
        row[value_col]
        for row in sorted(
            df.select(id_col, value_col).collect(), key=lambda row: row[0]
        )
    ]


def make_log_row(row_id, run, y_true, prediction, day=0, kfold=0) -> tuple:
    """Build a row matching ``LOG_SCHEMA``. ``run`` is a model name or 'name/version'."""
    name, _, version = run.partition("/")
    scored_at = datetime(2025, 1, 1) + timedelta(days=day)
    return (
        row_id,
        name,
        version or "v1",
        kfold,
        scored_at,
        y_true,
        prediction,
        prediction,
    )


def make_log_table(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return create_small_dataframe(spark, rows, LOG_SCHEMA)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
