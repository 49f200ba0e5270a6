"""Shuffle partition sizing that keeps task size constant as the data grows."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from factatlas.limits import TASK_ROWS
from factatlas.session import overridden
from factatlas.sources.workspace import materialize

# Salt buckets are hash-partitioned, so the load balances only with many buckets per task.
SALT_BUCKETS_PER_TASK = 32
# A task that only sorts its rows for a join can handle this multiple of ``TASK_ROWS``.
JOIN_FACTOR = 4


def num_salt_buckets(spark: SparkSession, row_count: Column) -> Column:
    """Return how many salt buckets a key with ``row_count`` rows needs to not overload a task."""
    return F.ceil(row_count * SALT_BUCKETS_PER_TASK / TASK_ROWS.of(spark))


def num_join_partitions(spark: SparkSession, row_count: int) -> int:
    """Return the number of partitions needed to sort ``row_count`` rows in memory for a join."""
    return math.ceil(row_count / (JOIN_FACTOR * TASK_ROWS.of(spark)))


def repartition_by_row_count(
    df: DataFrame, row_count: int, *key_cols: str
) -> DataFrame:
    """Repartition ``row_count`` rows by key into partitions of about ``TASK_ROWS`` rows.

    AQE only coalesces partitions, and does so by compressed size. That is a poor estimate of
    the memory that repetitive rows need once they are grouped or sorted.
    """
    spark = df.sparkSession
    num_partitions = math.ceil(row_count / TASK_ROWS.of(spark))
    if num_partitions <= 1:
        return df.repartition(*key_cols)
    return df.repartition(
        max(num_partitions, spark.sparkContext.defaultParallelism), *key_cols
    )


def compute_with_sized_shuffles(df: DataFrame, row_count: int) -> DataFrame:
    """Like ``repartition_by_row_count``, but size the shuffles that Spark plans to compute ``df``.

    Unlike an explicit repartition, these reduce their rows on the map side first. The result is
    materialized if ``row_count`` exceeds ``TASK_ROWS``.
    """
    spark = df.sparkSession
    num_partitions = math.ceil(row_count / TASK_ROWS.of(spark))
    if num_partitions <= 1:
        return df
    settings = {
        "spark.sql.shuffle.partitions": max(
            num_partitions, spark.sparkContext.defaultParallelism
        ),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with overridden(spark, settings):
        return materialize(df)
