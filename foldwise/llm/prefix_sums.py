"""Distributed prefix sums within groups that are too large for a single task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, zeroifnull


def add_prefix_sums(
    df: DataFrame,
    group_col: str,
    bucket_col: str,
    order_by: Sequence[Column | str],
    values: Mapping[str, Column],
) -> DataFrame:
    """Add a column for each entry in ``values`` with its exclusive prefix sum within the row's group.

    Each group is ordered by ``bucket_col`` and then ``order_by``. Rows are sorted only within their bucket, and the
    totals of preceding buckets are added as an offset. ``group_col`` and ``bucket_col`` must not contain nulls.
    """
    frame = Window.unboundedPreceding, -1
    preceding_rows = (
        Window.partitionBy(group_col, bucket_col).orderBy(*order_by).rowsBetween(*frame)
    )
    preceding_buckets = (
        Window.partitionBy(group_col).orderBy(bucket_col).rowsBetween(*frame)
    )
    offsets = struct(
        *(
            zeroifnull(F.sum(name).over(preceding_buckets)).alias(name)
            for name in values
        )
    )
    bucket_offsets_df = (
        df.groupBy(group_col, bucket_col)
        .agg(*(F.sum(value).alias(name) for name, value in values.items()))
        .select(group_col, bucket_col, offsets.alias("carried"))
    )
    return (
        df.withColumns(
            {name: F.sum(value).over(preceding_rows) for name, value in values.items()}
        )
        .join(bucket_offsets_df, [group_col, bucket_col])
        .withColumns({name: zeroifnull(name) + col("carried")[name] for name in values})
        .drop("carried")
    )
