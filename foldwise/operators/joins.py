"""Join utilities that handle skewed keys."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from foldwise.functions.numeric import column
from foldwise.runtime import materialize, get_shuffle_partitions

# Salt keys that may exceed this fraction of the rows. There are at most 1 / HOT_KEY_SHARE such keys.
HOT_KEY_SHARE = 0.001
_BYTES_PER_FIELD = 16


def _broadcast_limit(spark: SparkSession) -> int:
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)\s*([kmgtp]?)b?", setting).groups()
    return int(number) * 1024 ** ("kmgtp".index(unit) + 1 if unit else 0)


def fits_broadcast(df: DataFrame, copies: int = 1) -> bool:
    """Check whether ``copies`` times the size of ``df`` fits within the session's broadcast threshold.

    The size is computed from the data rather than taken from the optimizer's estimate.
    """
    row_bytes_sql = (
        f"octet_length(string(struct(*))) + {_BYTES_PER_FIELD * len(df.columns)}"
    )
    size_bytes = df.selectExpr(f"{row_bytes_sql} AS size").agg(F.sum("size")).first()[0]
    return copies * (size_bytes or 0) <= _broadcast_limit(df.sparkSession)


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    salt_by: Column,
    how: str = "left",
) -> DataFrame:
    """Perform a sort-merge join, salting hot keys to distribute their rows across partitions.

    ``salt_by`` must vary among rows with the same join key. Lookup rows are replicated only for hot keys.
    """
    key_hash = xxhash64(*map(column, on))
    hot_hashes = (
        df.select(key_hash.alias("key")).freqItems(["key"], HOT_KEY_SHARE).first()[0]
    )
    hot_hashes_sql = ", ".join(f"bigint('{value}')" for value in hot_hashes) or "null"
    n_salts = expr(
        f"if(_salt IN ({hot_hashes_sql}), {get_shuffle_partitions(df.sparkSession)}L, 1L)"
    )
    salted_df = df.withColumn("_salt", key_hash).withColumn(
        "_salt", pmod(xxhash64(salt_by), n_salts)
    )
    replicated_df = lookup_df.withColumn("_salt", key_hash).withColumn(
        "_salt", explode(sequence(lit(0), n_salts - 1))
    )
    return salted_df.join(replicated_df.hint("merge"), [*on, "_salt"], how).drop(
        "_salt"
    )


def broadcast_or_salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    can_broadcast: bool,
    on: Sequence[str],
    salt_by: Column,
    how: str = "left",
) -> DataFrame:
    """Use a broadcast join if ``can_broadcast`` (from ``fits_broadcast``) is true, otherwise a salted join."""
    if can_broadcast:
        return df.join(broadcast(lookup_df), list(on), how)
    return salted_join(df, lookup_df, on, salt_by, how)


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    salt_by: Column,
    how: str = "left",
) -> DataFrame:
    """Join a lookup table of unbounded size, using a broadcast join if it fits and a salted join otherwise."""
    lookup_df = materialize(lookup_df)
    return broadcast_or_salted_join(
        df, lookup_df, fits_broadcast(lookup_df), on, salt_by, how
    )


def join_null_safe(
    left_df: DataFrame, right_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join two aggregates on their grouping columns using null-safe equality."""
    join_key = struct(lit(0), *map(column, on))
    return (
        left_df.withColumn("_group", join_key)
        .join(right_df.withColumn("_group", join_key).drop(*on), "_group", how)
        .drop("_group")
    )
