"""Exact running totals over a whole table or a large group, without a single-partition sort.

Keys are bucketed into ranges with roughly equal row counts. Windows are partitioned by group and range, and
only per-range totals are shared between ranges. Range boundaries are stored as constants so that they stay
stable when a task is recomputed. They affect only load balancing, never the results.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    asc,
    coalesce,
    col,
    desc,
    desc_nulls_last,
    expr,
    get,
    lit,
    monotonically_increasing_id,
    when,
    xxhash64,
)
from pyspark.sql.types import DateType, StringType, TimestampNTZType

from foldwise.functions.numeric import column, constant_array, quoted
from foldwise.runtime import materialize, get_shuffle_partitions

RANGE_COLUMN = "_range"
MIN_RANGES, MAX_RANGES = 32, 16_384
_MIN_SKETCH_TASKS = 1024
_TEXT_SAMPLES_PER_RANGE = 8


def _key_position(df: DataFrame, key: str, n_ranges: int) -> Callable[[Column], Column]:
    """Return a monotonically non-decreasing function that maps key values to doubles."""
    dtype = df.schema[key].dataType
    if isinstance(dtype, (DateType, TimestampNTZType)):
        epoch = expr("timestamp_ntz'1970-01-01'")
        return (
            lambda value: (value.cast("timestamp_ntz") - epoch)
            .cast("long")
            .cast("double")
        )
    if isinstance(dtype, StringType):
        keys_df = df.select(column(key)).dropna().coalesce(_n_sketch_tasks(df))
        sample = keys_df.orderBy(xxhash64(column(key))).take(
            _TEXT_SAMPLES_PER_RANGE * n_ranges
        )
        return partial(_text_position, sorted({row[0] for row in sample}))
    return lambda value: value.cast("double")


def _text_position(landmarks: list[str], text: Column) -> Column:
    """Count the sorted ``landmarks`` that are less than or equal to ``text``, using binary search."""
    sorted_keys = constant_array(landmarks, "array<string>")
    steps = constant_array(
        [2**bit for bit in reversed(range(len(landmarks).bit_length()))], "array<int>"
    )

    def search_step(offset: Column, step: Column) -> Column:
        return when(
            get(sorted_keys, offset + step - 1) <= text, offset + step
        ).otherwise(offset)

    return when(text.isNotNull(), aggregate(steps, lit(0), search_step).cast("double"))


def _n_sketch_tasks(df: DataFrame) -> int:
    """Return the task limit for sketching, which bounds the number of partial summaries to merge on large tables."""
    return max(_MIN_SKETCH_TASKS, df.sparkSession.sparkContext.defaultParallelism)


@dataclass(frozen=True)
class KeyRanges:
    """Contiguous ranges of a key column's values, numbered in ascending order from 0."""

    position: Callable[[Column], Column]
    cuts: tuple[float, ...]

    @classmethod
    def of(cls, df: DataFrame, key: str, at_least: int = 0) -> KeyRanges:
        """Compute balanced ranges from single-pass quantiles. ``at_least`` raises the count, up to ``MAX_RANGES``."""
        spark = df.sparkSession
        n_ranges = min(
            max(4 * get_shuffle_partitions(spark), at_least, MIN_RANGES), MAX_RANGES
        )
        position = _key_position(df, key, n_ranges)
        probabilities = [i / n_ranges for i in range(1, n_ranges)]
        positions_df = df.select(position(column(key)).alias("position")).coalesce(
            _n_sketch_tasks(df)
        )
        boundaries = positions_df.approxQuantile(
            "position", probabilities, 0.25 / n_ranges
        )
        return cls(
            position,
            tuple(
                sorted(
                    {
                        boundary + 0.0
                        for boundary in boundaries
                        if math.isfinite(boundary)
                    }
                )
            ),
        )

    def number(self, df: DataFrame, key: str) -> DataFrame:
        """Add each row's range id. Null and NaN keys go into a separate, final range."""
        # Import lazily: Python workers also load this module, and importing MLlib takes seconds.
        from pyspark.ml.feature import Bucketizer

        splits = [-math.inf, *(self.cuts or (0.0,)), math.inf]
        bucketizer = Bucketizer(
            splits=splits,
            inputCol="_position",
            outputCol="_bucket",
            handleInvalid="keep",
        )
        # Add zero to normalize -0.0 to 0.0, since Bucketizer's binary search treats them as distinct.
        positions_df = df.withColumn(
            "_position", coalesce(self.position(column(key)) + 0.0, lit(math.nan))
        )
        bucketed_df = bucketizer.transform(positions_df)
        return bucketed_df.withColumn(RANGE_COLUMN, col("_bucket").cast("int")).drop(
            "_position", "_bucket"
        )


def running_totals(
    df: DataFrame,
    key: str,
    value_columns: Sequence[str],
    group_by: Sequence[str] = (),
    descending: bool = False,
    ranges: KeyRanges | None = None,
) -> DataFrame:
    """Add ``<value>_so_far`` (inclusive cumulative sum in key order) and ``<value>_total`` within each group.

    Tied keys share a cumulative sum and are processed in one task, so pre-aggregate large ties. Keys must be non-null.
    """
    bucketed_df = (ranges or KeyRanges.of(df, key)).number(df, key)
    direction = desc if descending else asc
    partition_columns = [*map(column, group_by), col(RANGE_COLUMN)]

    # Prepend an offset row to each range with the totals of all preceding ranges, which avoids a join.
    group_window = Window.partitionBy(*map(column, group_by)).orderBy(
        direction(RANGE_COLUMN)
    )
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets_df = (
        bucketed_df.groupBy(*partition_columns)
        .agg(*(F.sum(name).alias(name) for name in value_columns))
        .select(
            *partition_columns,
            lit(True).alias("_carry"),
            *(F.sum(name).over(preceding_window).alias(name) for name in value_columns),
            *(
                F.sum(name).over(full_window).alias(f"{name}_total")
                for name in value_columns
            ),
        )
    )
    running_window = Window.partitionBy(*partition_columns).orderBy(
        desc_nulls_last("_carry"), direction(column(key))
    )
    running_sums = {
        f"{name}_so_far": F.sum(name).over(running_window) for name in value_columns
    }
    totals = {
        f"{name}_total": F.max(f"{name}_total").over(running_window)
        for name in value_columns
    }
    return (
        bucketed_df.unionByName(offsets_df, allowMissingColumns=True)
        .withColumns(running_sums | totals)
        .filter(col("_carry").isNull())
        .drop("_carry", RANGE_COLUMN)
    )


def latest_rows(df: DataFrame, key_columns: Sequence[str], version: str) -> DataFrame:
    """Deduplicate by key, keeping the highest version. Partial aggregation reduces hot keys before the shuffle."""
    value_columns = [name for name in df.columns if name not in key_columns]
    latest_values = [
        expr(f"max_by({quoted(name)}, {quoted(version)}) AS {quoted(name)}")
        for name in value_columns
    ]
    return (
        df.groupBy(*map(quoted, key_columns))
        .agg(*latest_values)
        .select(*map(quoted, df.columns))
    )


def with_row_ids(df: DataFrame, id_column: str = "id") -> DataFrame:
    """Add unique ids that increase in the current row order, unless ``id_column`` already exists.

    The result is materialized because recomputing it after executor loss could produce different ids.
    """
    if id_column in df.columns:
        return df
    if case_variants := [
        name for name in df.columns if name.lower() == id_column.lower()
    ]:
        raise ValueError(
            f"the table has no column {id_column!r}; did you mean {case_variants[0]!r}?"
        )
    return materialize(df.withColumn(id_column, monotonically_increasing_id()))
