"""Bootstrap confidence intervals for AUC, with all resamples drawn in one pass.

In a Poisson bootstrap each row is sampled Poisson(1) times, so n rows with the same class and score are sampled
Poisson(n) times in total. A resample is therefore a reweighting of the score counts, which are sorted once per
score range and streamed without duplicating any rows.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import expr, lit, row_number, xxhash64

from foldwise.functions import draws
from foldwise.operators import curves
from foldwise.operators.ordering import RANGE_COLUMN, KeyRanges
from foldwise.runtime import ship_package

_ORIGINAL_SAMPLE = 0
_DRAWS_PER_CHUNK = 2**15
_TOTALS_SCHEMA = "resample bigint, pos double, neg double, wins double"


def _resample_counts(
    counts: np.ndarray, keys: np.ndarray, label: int, resample_ids: np.ndarray
) -> np.ndarray:
    """Draw the row counts of one class for each score and resample."""
    resampled = np.zeros((len(counts), len(resample_ids)))
    for count in set(counts.tolist()) - {0}:
        indices = np.flatnonzero(counts == count)
        resampled[indices] = draws.poisson(
            count, keys[indices, None] + label, resample_ids
        )
    resampled[:, _ORIGINAL_SAMPLE] = counts
    return resampled


def _range_totals(
    batches: Iterable[pa.RecordBatch], group_columns: list[str], n_resamples: int
) -> pa.RecordBatch:
    """Compute class totals and concordant pairs per resample for one score range. Input must be sorted by score."""
    resample_ids = np.arange(n_resamples + 1)
    n_pos, n_neg, n_concordant = np.zeros((3, len(resample_ids)))
    chunk_size = max(1, _DRAWS_PER_CHUNK // len(resample_ids))
    for batch in batches:
        columns = np.stack([batch[name].to_numpy() for name in ("key", "neg", "pos")])
        for start in range(0, len(batch), chunk_size):
            keys, *counts = columns[:, start : start + chunk_size]
            neg, pos = (
                _resample_counts(counts[label], keys, label, resample_ids)
                for label in (0, 1)
            )
            n_concordant += np.einsum(
                "ij,ij->j", pos, n_neg + neg.cumsum(axis=0) - neg / 2
            )
            n_pos += pos.sum(axis=0)
            n_neg += neg.sum(axis=0)
    group_values = {
        name: pa.repeat(batch[name][0], len(resample_ids)) for name in group_columns
    }
    return pa.record_batch(
        group_values
        | {"resample": resample_ids, "pos": n_pos, "neg": n_neg, "wins": n_concordant}
    )


def _split_batches_by_range(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Split batches at the range boundaries flagged by ``opens``, yielding each slice with its range id."""
    last_range_id = 0
    for batch in batches:
        range_ids = last_range_id + np.cumsum(batch["opens"])
        for range_id, start, size in zip(
            *np.unique(range_ids, return_index=True, return_counts=True)
        ):
            yield range_id, batch.slice(start, size)
        last_range_id = range_ids[-1]


def auc_interval(
    df: DataFrame,
    label: str,
    score: str,
    by: Sequence[str] = (),
    n_resamples: int = 300,
    confidence: float = 0.95,
    seed: int = 7,
    ranges: KeyRanges | None = None,
) -> DataFrame:
    """Return ``n_rows``, the exact ``auc`` and its bounds ``auc_low`` and ``auc_high`` per group with both classes."""
    ship_package(df.sparkSession)
    counts_df = curves.score_counts(
        curves.filter_valid_scores(df, label, score, by), by
    )
    keyed_df = counts_df.select(
        *by, "score", "pos", "neg", xxhash64(lit(seed), *by, "score").alias("key")
    )
    group_columns = [*by, RANGE_COLUMN]
    sorted_df = (
        (ranges or curves.score_ranges(df, score))
        .number(keyed_df, "score")
        .withColumn(
            "opens",
            row_number().over(Window.partitionBy(*group_columns).orderBy("score")) == 1,
        )
        .sortWithinPartitions(*group_columns, "score")
    )

    def resample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, range_batches in itertools.groupby(
            _split_batches_by_range(batches), key=lambda item: item[0]
        ):
            yield _range_totals(
                (batch for _, batch in range_batches), group_columns, n_resamples
            )

    tail_prob = (1 - confidence) / 2
    bounds_sql = f"percentile(if(resample != {_ORIGINAL_SAMPLE}, auc, null), array({tail_prob}D, {1 - tail_prob}D))"
    totals_df = sorted_df.mapInArrow(
        resample, f"{sorted_df.select(*group_columns).schema.toDDL()}, {_TOTALS_SCHEMA}"
    )
    return (
        curves.auc_across_ranges(
            totals_df.withColumn("rejected", lit(0)), [*by, "resample"]
        )
        .groupBy(*by)
        .agg(
            expr(
                f"max(if(resample = {_ORIGINAL_SAMPLE}, bigint(n_valid), null)) AS n_rows"
            ),
            expr(f"max(if(resample = {_ORIGINAL_SAMPLE}, auc, null)) AS auc"),
            expr(f"{bounds_sql}[0] AS auc_low"),
            expr(f"{bounds_sql}[1] AS auc_high"),
        )
        .filter("auc IS NOT NULL")
    )
