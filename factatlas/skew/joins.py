"""Skew-aware joins that spread the output of a hot key over multiple tasks.

Spark's built-in skew handling is based on a join's input size. It misses keys whose few rows fan
out, and joins that follow an aggregation. These joins count their keys first, so their inputs are
read twice and should be scans or materialized tables. Without hot keys they are plain joins.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factatlas.limits import BROADCAST_KEYS
from factatlas.skew.hot_keys import HotKeys, validate_join_key_types
from factatlas.sources.tables import estimate_size_bytes, coalesce_if_small


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    row_id: str,
    how: str = "inner",
    matches_each: int = 1,
    count: int = 0,
) -> DataFrame:
    """Inner- or left-join to a lookup table with at most ``matches_each`` rows per key.

    ``row_id`` is the column to salt by, and must vary among the rows of a key. Pass the join's
    row ``count`` to bound partition size.
    """
    return HotKeys.among(df, on, matches_each).join(
        df, lookup_df, row_id, how=how, count=count
    )


def many_to_many_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], left_id: str, right_id: str
) -> DataFrame:
    """Inner-join two DataFrames that may both have many rows per key."""
    is_left = F.col("is_left")
    keys = left.select(*on, F.lit(True).alias("is_left")).union(
        right.select(*on, F.lit(False))
    )
    key_counts = (
        coalesce_if_small(keys)
        .groupBy(*on)
        .agg(
            F.count_if(is_left).alias("left_rows"),
            F.count_if(~is_left).alias("right_rows"),
        )
    )
    return HotKeys.of_sizes(key_counts, on).join(left, right, left_id, right_id)


def prefilter_by_key_hash(
    df: DataFrame, keys_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Drop rows whose key is not in ``keys_df``, to reduce the shuffle of a downstream join.

    Only key hashes are broadcast, and only if they are within the broadcast limit. Otherwise, or
    on a hash collision, unmatched rows remain for the downstream join to drop.
    """
    validate_join_key_types(df, keys_df, on)
    spark = df.sparkSession
    bigint_cols = [
        column for column, dtype in keys_df.dtypes if column in on and dtype == "bigint"
    ]
    hashes = keys_df.select(F.xxhash64(*on).alias("_wanted"))
    max_keys = BROADCAST_KEYS.of(spark)
    hash_matches = F.xxhash64(*on) == F.col("_wanted")
    # Skip the count if even the table's size in bits is within the key limit.
    if not bigint_cols and 8 * estimate_size_bytes(keys_df) <= max_keys:
        return df.join(F.broadcast(hashes), hash_matches, "left_semi")
    bounds = (F.struct(F.min(column), F.max(column)) for column in bigint_cols)
    count, *key_ranges = coalesce_if_small(keys_df).agg(F.count("*"), *bounds).first()
    # Range predicates on numeric keys are pushed down, letting the scan skip whole row groups.
    for column, (min_value, max_value) in zip(bigint_cols, key_ranges):
        df = df.where(F.col(column).between(min_value, max_value))
    if count > max_keys:
        hashes = hashes.distinct()
        if hashes.count() > max_keys:
            return df
    return df.join(F.broadcast(hashes), hash_matches, "left_semi")


def semi_join(df: DataFrame, keys_df: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return exactly the rows of a large table whose key occurs in a smaller, materialized one."""
    return prefilter_by_key_hash(df, keys_df, on).join(
        keys_df.select(*on), list(on), "left_semi"
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the row count is within the broadcast limit.

    Expects a materialized table with only a few numeric columns.
    """
    is_small = df.count() <= BROADCAST_KEYS.of(df.sparkSession)
    return F.broadcast(df) if is_small else df
