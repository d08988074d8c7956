"""Cross-validation fold assignment and train/validation splits.

A fold is a block of consecutive rows in key order, so it is defined by its boundary keys. The boundaries are
computed from the key column alone and each row is compared against them, which avoids a global sort.
"""

from __future__ import annotations

import bisect
import itertools
import warnings
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    lit,
    row_number,
    stddev_pop,
    struct,
    try_divide,
    when,
    xxhash64,
)
from pyspark.sql.types import DoubleType, FloatType, IntegralType

from foldwise.functions.numeric import column, feature_sql, quoted, sum_sql
from foldwise.operators.joins import (
    join_lookup,
    fits_broadcast,
    broadcast_or_salted_join,
)
from foldwise.operators.ordering import RANGE_COLUMN, KeyRanges, running_totals
from foldwise.runtime import materialize

FOLD = "kfold"
UNASSIGNED = -1
STRATEGIES = ("auto", "contiguous", "stratified", "shuffled", "approximate")
# A key range containing a fold boundary is sorted in one task, so scale the range count to bound the range size.
KEYS_PER_RANGE = 2**17
_LARGEST_EXACT_DOUBLE = 2.0**53


def check_fold_count(n_folds: int, n_rows: int | None = None) -> None:
    if n_folds < 2:
        raise ValueError(f"cross-validation needs at least 2 folds, not {n_folds}")
    if n_rows is not None and n_folds > n_rows:
        raise ValueError(f"cannot cut {n_rows} rows into {n_folds} folds")


def check_fold(fold: int, n_folds: int) -> None:
    check_fold_count(n_folds)
    if not 0 <= fold < n_folds:
        raise ValueError(f"fold {fold} is out of range for {n_folds} folds")


def default_strategy(df: DataFrame, target: str) -> str:
    """Return "contiguous" for a floating-point (regression) target and "stratified" for any other type."""
    is_float = isinstance(df.schema[target].dataType, (FloatType, DoubleType))
    return "contiguous" if is_float else "stratified"


def assign_folds(
    df: DataFrame,
    target: str,
    n_folds: int,
    order_by: str = "id",
    strategy: str = "auto",
    seed: int = 42,
) -> DataFrame:
    """Add or replace the ``kfold`` column. ``order_by`` must be a unique, non-null sort key."""
    if strategy not in STRATEGIES:
        raise ValueError(
            f"unknown fold strategy {strategy!r}; choose from {', '.join(STRATEGIES)}"
        )
    if missing_columns := [
        name for name in (target, order_by) if name not in df.columns
    ]:
        raise ValueError(f"the table has no column {missing_columns[0]!r}")
    if strategy == "auto":
        strategy = default_strategy(df, target)
    if strategy == "stratified":
        return stratified_folds(df, target, n_folds, order_by)
    if strategy == "shuffled":
        return shuffled_folds(df, n_folds, order_by, seed)
    if strategy == "approximate":
        return approximate_folds(df, n_folds, order_by)
    return contiguous_folds(df, n_folds, order_by)


def contiguous_folds(
    df: DataFrame, n_folds: int, order_by: str | Sequence[str] = "id"
) -> DataFrame:
    """Assign contiguous folds in key order. Fold sizes differ by at most one, with larger folds first."""
    check_fold_count(n_folds)
    key_names = [order_by] if isinstance(order_by, str) else list(order_by)
    key_columns = [column(name) for name in key_names]
    ranges = KeyRanges.of(df, key_names[0], at_least=df.count() // KEYS_PER_RANGE)
    bucketed_df = ranges.number(df.select(*key_columns), key_names[0])

    range_sizes = sorted(bucketed_df.groupBy(RANGE_COLUMN).count().collect())
    offsets = [0, *itertools.accumulate(size for _, size in range_sizes)]
    check_fold_count(n_folds, offsets[-1])
    base_size, remainder = divmod(offsets[-1], n_folds)
    positions = []
    for fold in range(1, n_folds):
        rank = fold * base_size + min(fold, remainder)
        index = bisect.bisect_right(offsets, rank) - 1
        positions.append((range_sizes[index][RANGE_COLUMN], rank - offsets[index] + 1))

    # Sort only the ranges containing a fold boundary. Collect keys as strings to avoid time zone conversion.
    boundary_rows = (
        bucketed_df.filter(
            col(RANGE_COLUMN).isin([range_id for range_id, _ in positions])
        )
        .withColumn(
            "_place",
            row_number().over(Window.partitionBy(RANGE_COLUMN).orderBy(*key_columns)),
        )
        .filter(
            " OR ".join(
                f"({RANGE_COLUMN} = {range_id} AND _place = {row_num})"
                for range_id, row_num in positions
            )
        )
        .select(*(key.cast("string") for key in key_columns))
        .collect()
    )
    key_types = [df.schema[name].dataType for name in key_names]
    boundaries = [
        struct(
            *(
                lit(value).cast(dtype).alias(name)
                for value, dtype, name in zip(row, key_types, key_names)
            )
        )
        for row in boundary_rows
    ]
    key = struct(*key_columns)
    return df.withColumn(
        FOLD, _count_true([key >= boundary for boundary in boundaries])
    )


def shuffled_folds(
    df: DataFrame, n_folds: int, order_by: str = "id", seed: int = 42
) -> DataFrame:
    """Assign evenly sized folds in a pseudorandom order determined only by the seed and the keys."""
    hashed_df = df.withColumn("_draw", xxhash64(lit(seed), column(order_by)))
    return contiguous_folds(hashed_df, n_folds, ["_draw", order_by]).drop("_draw")


def approximate_folds(
    df: DataFrame, n_folds: int, order_by: str = "id", error: float = 0.001
) -> DataFrame:
    """Assign contiguous folds from single-pass quantiles, with rank error at most ``error`` times the row count."""
    check_fold_count(n_folds)
    if isinstance(df.schema[order_by].dataType, (IntegralType, FloatType, DoubleType)):
        key = column(order_by).cast("double")
        probabilities = [fold / n_folds for fold in range(1, n_folds)]
        boundaries = df.select(key.alias("key")).approxQuantile(
            "key", probabilities, error / 4
        )
        if boundaries and all(
            abs(boundary) < _LARGEST_EXACT_DOUBLE for boundary in boundaries
        ):
            return df.withColumn(
                FOLD, _count_true([key > boundary for boundary in boundaries])
            )
    # Fall back to exact folds: approxQuantile's error bound only holds for keys that doubles represent exactly.
    return contiguous_folds(df, n_folds, order_by)


def grouped_folds(
    df: DataFrame, group: str, n_folds: int, id_column: str = "id", seed: int = 42
) -> DataFrame:
    """Assign each group to a single fold, so that models are validated on unseen groups.

    Groups are ordered by a seeded hash and assigned to the fold containing their middle row. Fold sizes therefore
    deviate from an even split by at most the size of the largest group. Rows with a null group stay unassigned.
    """
    check_fold_count(n_folds)
    hash_sql = f"bigint(conv(left(md5(concat('{seed}:', string({quoted(group)}))), 15), 16, 10))"
    sizes_df = (
        df.filter(column(group).isNotNull())
        .groupBy(column(group))
        .agg(count("*").alias("_n"))
    )
    totals_df = running_totals(
        materialize(sizes_df.withColumn("_draw", F.expr(hash_sql))), "_draw", ["_n"]
    )
    lookup_df = totals_df.selectExpr(
        quoted(group),
        f"int((2 * _n_so_far - _n) * {n_folds} div (2 * _n_total)) AS _fold",
    )
    folded_df = join_lookup(df, lookup_df, [group], column(id_column)).withColumn(
        FOLD, coalesce("_fold", lit(UNASSIGNED))
    )
    return _select_with_fold(folded_df, df)


def _select_with_fold(folded_df: DataFrame, source_df: DataFrame) -> DataFrame:
    """Select the source columns in their original order, plus the fold column."""
    return folded_df.select(*map(quoted, dict.fromkeys([*source_df.columns, FOLD])))


def _count_true(conditions: Sequence[Column]) -> Column:
    first, *rest = (condition.cast("int") for condition in conditions)
    return sum(rest, first)


def stratified_folds(
    df: DataFrame, target: str, n_folds: int, order_by: str = "id"
) -> DataFrame:
    """Assign folds that preserve the class distribution. Rows with a null target stay unassigned.

    Classes are ordered by first appearance and row positions are allocated to folds round-robin, giving each
    class a quota per fold. Rows then fill those quotas in key order. Fold sizes differ by at most one, both
    overall and within each class. Supports any number of classes, of any size.
    """
    check_fold_count(n_folds)
    keyed_df = df.withColumns({"_class": column(target), "_key": column(order_by)})
    labelled_df = keyed_df.select("_class", "_key").filter("_class IS NOT NULL")
    ranges = KeyRanges.of(labelled_df, "_key")
    labelled_df = ranges.number(labelled_df, "_key")

    cells = materialize(_count_by_class_and_range(labelled_df))
    _check_classes(cells, target, n_folds)
    # Both lookups below hold at most one value per fold for each (class, key range) cell.
    can_broadcast = fits_broadcast(cells, copies=n_folds)

    row_num = row_number().over(
        Window.partitionBy("_class", RANGE_COLUMN).orderBy("_key")
    )
    boundary_cells_df = _find_fold_boundaries(cells, n_folds, ranges)
    key = col("_key")
    boundary_keys_df = (
        broadcast_or_salted_join(
            labelled_df,
            boundary_cells_df,
            can_broadcast,
            ["_class", RANGE_COLUMN],
            key,
            "inner",
        )
        .withColumn("rank", col("before") + row_num - 1)
        .filter("array_contains(starts, rank)")
        .groupBy("_class")
        .agg(
            *(
                F.expr(f"min(if(rank = starts[{i}], _key, null)) AS _start_{i}")
                for i in range(n_folds - 1)
            )
        )
    )
    fold_sql = sum_sql([f"if(_key >= _start_{i}, 1, 0)" for i in range(n_folds - 1)])
    folded_df = broadcast_or_salted_join(
        keyed_df, materialize(boundary_keys_df), can_broadcast, ["_class"], key
    )
    folded_df = folded_df.withColumn(
        FOLD, F.expr(f"if(_class IS NULL, {UNASSIGNED}, {fold_sql})")
    )
    return _select_with_fold(folded_df, df)


def _count_by_class_and_range(labelled_df: DataFrame) -> DataFrame:
    """Count the rows (``n``) in each (class, key range) cell.

    Also adds the class's ``first_key``, ``class_size`` and row count in preceding ranges (``before``).
    ``size`` holds ``class_size`` only in each class's first cell, to avoid double counting when summed.
    """
    class_window_sql = "OVER (PARTITION BY _class)"
    return (
        labelled_df.groupBy("_class", RANGE_COLUMN)
        .agg(count("*").alias("n"), F.min("_key").alias("_key"))
        .selectExpr(
            "*",
            f"sum(n) OVER (PARTITION BY _class ORDER BY {RANGE_COLUMN}) - n AS before",
        )
        .selectExpr(
            "*",
            f"min(_key) {class_window_sql} AS first_key",
            f"sum(n) {class_window_sql} AS class_size",
        )
        .selectExpr("*", "if(before = 0, class_size, null) AS size")
        .drop("_key")
    )


def _find_fold_boundaries(
    cells: DataFrame, n_folds: int, ranges: KeyRanges
) -> DataFrame:
    """Return the cells with a fold boundary. ``starts`` holds the within-class ranks where folds 1, 2, ... begin."""
    start_rank_sql = f"{_round_robin_count_sql('size_so_far', n_folds)} - {_round_robin_count_sql('size_so_far - class_size', n_folds)}"
    return (
        running_totals(
            cells.withColumnRenamed(RANGE_COLUMN, "own_range"),
            "first_key",
            ["size"],
            ranges=ranges,
        )
        .selectExpr(
            "*",
            f"transform(sequence(1, {n_folds - 1}), fold -> {start_rank_sql}) AS starts",
        )
        .filter("exists(starts, start -> start >= before AND start < before + n)")
        .selectExpr("_class", f"own_range AS {RANGE_COLUMN}", "before", "starts")
    )


def _round_robin_count_sql(count_sql: str, n_folds: int) -> str:
    """Build SQL for how many of the first ``count_sql`` rows are assigned round-robin to folds below ``fold``."""
    return f"((({count_sql}) div {n_folds}) * fold + least(pmod({count_sql}, {n_folds}), fold))"


def _check_classes(cells: DataFrame, target: str, n_folds: int) -> None:
    n_rows, n_classes, n_rare_classes = cells.selectExpr(
        "coalesce(sum(size), 0)", "count(size)", f"count_if(size < {n_folds})"
    ).first()
    check_fold_count(n_folds, n_rows)
    if n_rare_classes == n_classes:
        raise ValueError(f"every class of {target!r} has fewer than {n_folds} rows")
    if n_rare_classes:
        warnings.warn(
            f"{n_rare_classes} of the {n_classes} classes of {target!r} have fewer than {n_folds} rows "
            "and are missing from some folds",
            stacklevel=3,
        )


def training_folds(fold: int, n_folds: int) -> list[int]:
    """Return the folds used for training when ``fold`` is held out."""
    check_fold(fold, n_folds)
    return [other for other in range(n_folds) if other != fold]


def in_folds(n_folds: int) -> Column:
    """Return a predicate for rows with a valid fold. Null or out-of-range folds belong to neither split."""
    return col(FOLD).between(0, n_folds - 1)


def fold_role(fold: int, n_folds: int) -> Column:
    """Label each row as 'train', 'valid' or 'dropped' when ``fold`` is held out."""
    check_fold(fold, n_folds)
    return (
        when(col(FOLD) == fold, "valid")
        .when(in_folds(n_folds), "train")
        .otherwise("dropped")
    )


def split_fold(df: DataFrame, fold: int, n_folds: int) -> tuple[DataFrame, DataFrame]:
    """Return a fold's training and validation rows with all columns. Both filters support predicate pushdown."""
    return df.filter(col(FOLD).isin(training_folds(fold, n_folds))), df.filter(
        col(FOLD) == fold
    )


def fold_mapping(spark: SparkSession, n_folds: int) -> DataFrame:
    """Return one row per ``fold`` with its ``train_folds`` in ascending order."""
    check_fold_count(n_folds)
    return spark.range(n_folds, numPartitions=1).selectExpr(
        "int(id) AS fold",
        f"array_remove(sequence(0, {n_folds - 1}), int(id)) AS train_folds",
    )


def fold_sizes(df: DataFrame, n_folds: int) -> DataFrame:
    """Return the fold mapping with training, validation and dropped row counts for each fold."""
    counts_df = df.groupBy(
        when(in_folds(n_folds), col(FOLD)).cast("int").alias("fold")
    ).count()
    return (
        fold_mapping(df.sparkSession, n_folds)
        .join(counts_df, "fold", "full")
        .selectExpr("fold", "train_folds", "coalesce(count, 0) AS n")
        .selectExpr(
            "fold",
            "train_folds",
            "sum(if(fold IS NULL, 0, n)) OVER () - n AS n_train",
            "n AS n_valid",
            "sum(if(fold IS NULL, n, 0)) OVER () AS n_dropped",
        )
        .filter("fold IS NOT NULL")
    )


def fold_balance(
    df: DataFrame, n_folds: int, label: str, numeric_column: str
) -> DataFrame:
    """Report size, binary ``label`` balance and ``numeric_column`` mean and stddev per fold, including empty folds."""
    value = F.expr(feature_sql(numeric_column))
    aggregations = {
        f"mean_{numeric_column}": avg(value),
        f"std_{numeric_column}": stddev_pop(value),
    }
    stats_df = (
        df.filter(in_folds(n_folds))
        .groupBy(FOLD)
        .agg(
            count("*").alias("n_rows"),
            count_if(column(label).isin(0, 1)).alias("n_labelled"),
            count_if(column(label) == 1).alias("n_positive"),
            *(expr.alias(name) for name, expr in aggregations.items()),
        )
    )
    all_folds_df = fold_mapping(df.sparkSession, n_folds).select(
        col("fold").alias(FOLD)
    )
    positive_share = F.expr("try_divide(n_positive, n_labelled)")
    overall_share = F.expr(
        "try_divide(sum(n_positive) OVER (), sum(n_labelled) OVER ())"
    )
    return (
        all_folds_df.join(stats_df, FOLD, "left")
        .fillna(0, ["n_rows", "n_labelled", "n_positive"])
        .select(
            FOLD,
            "n_rows",
            F.expr("try_divide(n_rows, sum(n_rows) OVER ()) AS row_share"),
            "n_labelled",
            positive_share.alias("positive_share"),
            try_divide(positive_share, overall_share).alias("positive_ratio"),
            *map(column, aggregations),
        )
    )
