"""Deduplication of wide tables without a full shuffle."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factatlas.skew.bloom import sieve


def split_duplicate_candidates(
    df: DataFrame, *key_columns: str
) -> tuple[DataFrame, DataFrame]:
    """Split a scan or materialized table into possible duplicates and rows with a unique key."""
    duplicate_keys = (
        df.groupBy(*key_columns)
        .agg(F.count("*").alias("_rows"))
        .where(F.col("_rows") > 1)
    )
    return sieve(df, duplicate_keys, *key_columns)


def deduplicate_wide_rows(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate a scan or materialized table by ``key``, assuming duplicates are rare.

    Duplicate keys are found from the key column alone and added to a blocked Bloom filter of at
    most ``BROADCAST_KEYS`` words. Only rows that pass the filter are shuffled. False positives only
    add shuffled rows, so the result is exact even if the filter is saturated.
    """
    duplicate_candidates, unique_rows = split_duplicate_candidates(df, key)
    return unique_rows.union(duplicate_candidates.dropDuplicates([key]))
