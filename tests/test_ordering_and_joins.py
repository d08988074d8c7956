import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, repeat, spark_partition_id

from foldwise.operators.joins import (
    join_lookup,
    fits_broadcast,
    join_null_safe,
    salted_join,
)
from foldwise.operators.ordering import (
    RANGE_COLUMN,
    KeyRanges,
    latest_rows,
    running_totals,
    with_row_ids,
)
from foldwise.runtime import create_small_dataframe
from tests.builders import get_physical_plan, collect_values_by_id
from tests.comparison import assert_same_rows


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows share a hot key and another third have a null key."""
    return spark.range(6000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS k"
    )


@pytest.mark.parametrize("descending", [False, True])
def test_running_totals_match_window_aggregation(spark, descending):
    df = spark.range(3000).selectExpr(
        "nullif(id % 3, 0) AS g", "sin(id) AS k", "id % 7 AS v"
    )
    group_window = Window.partitionBy("g")
    ordered_window = group_window.orderBy(desc("k") if descending else "k")
    expected_df = df.withColumns(
        {
            "v_total": F.sum("v").over(group_window),
            "v_so_far": F.sum("v").over(ordered_window),
        }
    )
    assert_same_rows(
        running_totals(df, "k", ["v"], ["g"], descending).toArrow(),
        expected_df.toArrow(),
    )


@pytest.mark.parametrize(
    "key",
    [
        "exp(-id / 10)",
        "0.5 + id * 1e-12",
        "concat('customer-', 100000 + id)",
        "concat(if(id % 2 = 0, 'train-', 'test-'), lpad(id, 12, '0'))",
    ],
)
def test_key_ranges_are_balanced_for_clustered_keys(spark, key):
    df = spark.range(6400).selectExpr(f"{key} AS k")
    range_sizes_df = KeyRanges.of(df, "k").number(df, "k").groupBy(RANGE_COLUMN).count()
    assert range_sizes_df.agg(F.max("count")).first()[0] <= 2 * 6400 / 32


@pytest.mark.parametrize("how", ["left", "inner", "left_semi"])
def test_salted_join_matches_unsalted_join(spark, skewed, how):
    lookup_df = spark.range(0, 6000, 2).selectExpr("id AS k", "id * 2 AS v")
    joined_df = salted_join(skewed, lookup_df, ["k"], col("id"), how)
    assert_same_rows(joined_df.toArrow(), skewed.join(lookup_df, "k", how).toArrow())


def test_salted_join_distributes_hot_keys_across_partitions(spark, skewed):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        joined_df = salted_join(skewed, spark.range(6000).toDF("k"), ["k"], col("id"))
        partitions_df = (
            joined_df.withColumn("task", spark_partition_id())
            .filter("k = 0")
            .select("task")
            .distinct()
        )
        assert partitions_df.count() >= 4
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")


def test_lookup_is_broadcast_only_within_size_limit(spark, skewed):
    small_df = spark.range(50).selectExpr("id AS k", "'x' AS v")
    wide_rows_df = small_df.withColumn("v", repeat(col("k").cast("string"), 300_000))
    assert not fits_broadcast(wide_rows_df)
    assert "BroadcastHashJoin" in get_physical_plan(
        join_lookup(skewed, small_df, ["k"], col("id"))
    )
    assert "Broadcast" not in get_physical_plan(
        join_lookup(skewed, wide_rows_df, ["k"], col("id"))
    )


def test_null_safe_join_matches_null_keys(spark):
    left_df = create_small_dataframe(spark, [(None, 1), ("a", 2)], "g string, id int")
    right_df = create_small_dataframe(spark, [(None, 10), ("a", 20)], "g string, v int")
    assert collect_values_by_id(join_null_safe(left_df, right_df, ["g"]), "v") == [
        10,
        20,
    ]


def test_latest_rows_deduplicates_and_preserves_nulls(spark):
    df = create_small_dataframe(
        spark,
        [(1, 1, 5.0), (1, 2, None), (1, 2, None), (2, 1, 7.0)],
        "id int, version int, v double",
    )
    assert collect_values_by_id(latest_rows(df, ["id"], "version"), "v") == [None, 7.0]


def test_row_ids_follow_input_order(spark):
    assert collect_values_by_id(
        with_row_ids(spark.range(20, 0, -1).toDF("v")), "v"
    ) == list(range(20, 0, -1))
    with pytest.raises(ValueError, match="did you mean 'Id'"):
        with_row_ids(spark.range(3).toDF("Id"))
