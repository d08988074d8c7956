"""Pairwise comparison of regressor runs on the ids that both predicted.

A self-join would emit every pair of runs for every id. Instead, errors are collected into one row per id, each
Arrow batch is pivoted into a runs-by-ids matrix, and only partial aggregates per pair of runs are emitted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, expr, struct

from foldwise.operators.run_reports import RUN_KEY, latest_predictions, with_errors
from foldwise.runtime import ship_package

PAIR_KEY = ["model_a", "version_a", "model_b", "version_b"]
_COUNTS = ["n", "a_better", "b_better"]
_SUMS = ["aa", "bb", "blend"]
# Moments are centred on the batch means to avoid catastrophic cancellation when a run has a large bias.
_MOMENTS = ["mean_a", "mean_b", "centred_aa", "centred_bb", "centred_ab"]
_EXTREMES = ["low_a", "high_a", "low_b", "high_b"]


def _error_matrix(
    predictions: pa.ListArray,
) -> tuple[list[tuple[str, str]], np.ndarray]:
    """Return a batch's runs in code point order and its runs-by-ids error matrix, with NaN for missing predictions."""
    names, versions, errors = predictions.flatten().flatten()
    names, versions = names.dictionary_encode(), versions.dictionary_encode()
    run_codes = np.asarray(names.indices, np.int64) * len(
        versions.dictionary
    ) + np.asarray(versions.indices)
    _, first_indices, run_indices = np.unique(
        run_codes, return_index=True, return_inverse=True
    )
    runs = [(names[i].as_py(), versions[i].as_py()) for i in first_indices]
    matrix = np.full((len(runs), len(predictions)), np.nan)
    matrix[run_indices, predictions.value_parent_indices()] = errors
    order = sorted(range(len(runs)), key=runs.__getitem__)
    return sorted(runs), matrix[order]


def _pair_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        runs, errors = _error_matrix(batch["predictions"])
        for index, run in enumerate(runs[:-1]):
            submatrix = errors[index:].compress(~np.isnan(errors[index]), axis=1)
            is_shared = ~np.isnan(submatrix[1:])
            a, b = np.where(is_shared, submatrix[0], np.nan), submatrix[1:]
            terms = (
                is_shared,
                abs(a) < abs(b),
                abs(b) < abs(a),
                a * a,
                b * b,
                ((a + b) / 2) ** 2,
            )
            means = [
                side.sum(axis=1, where=is_shared) / np.maximum(is_shared.sum(axis=1), 1)
                for side in (a, b)
            ]
            dev_a, dev_b = a - means[0][:, None], b - means[1][:, None]
            columns = [
                *zip(*((*run, *other_run) for other_run in runs[index + 1 :])),
                *(term.sum(axis=1, where=is_shared) for term in terms),
                *means,
                *(
                    term.sum(axis=1, where=is_shared)
                    for term in (dev_a * dev_a, dev_b * dev_b, dev_a * dev_b)
                ),
                *(
                    ufunc.reduce(side, axis=1)
                    for side in (a, b)
                    for ufunc in (np.fmin, np.fmax)
                ),
            ]
            stats = pa.record_batch(
                list(map(pa.array, columns)),
                [*PAIR_KEY, *_COUNTS, *_SUMS, *_MOMENTS, *_EXTREMES],
            )
            yield stats.filter(is_shared.any(axis=1))


def _merged_moment(x: str, y: str) -> Column:
    between_batch_sql = f"n * (mean_{x} - overall_{x}) * (mean_{y} - overall_{y})"
    return expr(f"sum(centred_{x}{y} + {between_batch_sql}) AS centred_{x}{y}")


def compare_run_pairs(log_df: DataFrame) -> DataFrame:
    """Compute RMSEs, win counts, error correlation and equal-weight blend RMSE for each run pair with shared ids."""
    ship_package(log_df.sparkSession)
    columns_by_type = {
        "string": PAIR_KEY,
        "bigint": _COUNTS,
        "double": _SUMS + _MOMENTS + _EXTREMES,
    }
    window = Window.partitionBy(*PAIR_KEY)
    overall_means = {
        f"overall_{x}": F.sum(expr(f"n * mean_{x}")).over(window)
        / F.sum("n").over(window)
        for x in "ab"
    }
    correlation_sql = "try_divide(centred_ab, sqrt(centred_aa) * sqrt(centred_bb))"
    return (
        with_errors(latest_predictions(log_df))
        .groupBy("id")
        .agg(collect_list(struct(*RUN_KEY, "error")).alias("predictions"))
        .select("predictions")
        .mapInArrow(
            _pair_sums,
            ", ".join(
                f"{name} {dtype}"
                for dtype, names in columns_by_type.items()
                for name in names
            ),
        )
        .withColumns(overall_means)
        .groupBy(*PAIR_KEY)
        .agg(
            *(expr(f"sum({name}) AS {name}") for name in _COUNTS + _SUMS),
            *(_merged_moment(*sides) for sides in ("aa", "bb", "ab")),
            expr("min(low_a) < max(high_a) AND min(low_b) < max(high_b) AS both_vary"),
        )
        .selectExpr(
            *PAIR_KEY,
            "n AS n_shared",
            "sqrt(aa / n) AS rmse_a",
            "sqrt(bb / n) AS rmse_b",
            "a_better AS n_a_better",
            "b_better AS n_b_better",
            f"if(both_vary, {correlation_sql}, null) AS error_correlation",
            "sqrt(blend / n) AS blend_rmse",
        )
    )
