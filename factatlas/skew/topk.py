"""Top-k rows per group, pruned before the shuffle so that no task processes a whole group."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

NUM_SALTS = 256


def top_k_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_fn: Callable[[], Column] = F.row_number,
) -> DataFrame:
    """Return the top ``k`` rows of each group, with a 1-based ``rank`` column.

    For ``k`` up to the window group limit threshold, Spark prunes each group on the map side.
    Above it, a first pass over salted groups has the same effect.
    """

    def filter_top_k(input_df: DataFrame, *keys: Column | str) -> DataFrame:
        rank = rank_fn().over(Window.partitionBy(*keys).orderBy(*order_by))
        return input_df.withColumn("rank", rank).where(F.col("rank") <= k)

    if k > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        df = filter_top_k(df, *group_cols, F.pmod(F.xxhash64(*df.columns), NUM_SALTS))
    return filter_top_k(df, *group_cols)


def _one_per_group(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    agg_fn: Callable[[Column, Column], Column],
) -> DataFrame:
    payload = F.struct(*(column for column in df.columns if column != key))
    aggregated = df.groupBy(key).agg(agg_fn(payload, F.struct(*order_by)).alias("row"))
    return aggregated.select(key, "row.*").select(*df.columns)


def first_per_group(df: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Return the first row for each key, using map-side partial aggregation."""
    return _one_per_group(df, key, order_by, F.min_by)


def last_per_group(df: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Return the last row for each key, using map-side partial aggregation."""
    return _one_per_group(df, key, order_by, F.max_by)
