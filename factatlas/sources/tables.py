"""Helpers for plain Parquet tables, which are always read with an explicit schema."""

from pyspark.sql import DataFrame, SparkSession

from factatlas.limits import LITERAL_TERMS, SINGLE_TASK_BYTES
from factatlas.schemas import TABLE_SCHEMAS


def table_path(base_path: str, name: str) -> str:
    """Return the path of the named table under ``base_path``."""
    return f"{base_path}/{name}.parquet"


def read_table(spark: SparkSession, base_path: str, name: str) -> DataFrame:
    """Read an input table defined in ``TABLE_SCHEMAS``, without deduplicating it."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(base_path, name))


def read_back(written_df: DataFrame, path: str) -> DataFrame:
    """Read a DataFrame back from the path it was written to, using its original schema."""
    return written_df.sparkSession.read.schema(written_df.schema).parquet(path)


def save_table(df: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Write a DataFrame to a new directory and read it back. Fail if the directory exists."""
    df.write.mode("errorifexists").partitionBy(*partition_by).parquet(path)
    return read_back(df, path).select(*df.columns)


def single_row_df(spark: SparkSession) -> DataFrame:
    """Return a one-row DataFrame for selecting literals. Unlike ``range(1)``, it needs no task."""
    return spark.sql("VALUES (0)")


def collect_distinct_if_few(df: DataFrame, column: str) -> list | None:
    """Return a column's distinct values, or None if there are too many to inline in a query plan."""
    max_values = LITERAL_TERMS.of(df.sparkSession)
    rows = df.select(column).distinct().take(max_values + 1)
    return [value for (value,) in rows] if len(rows) <= max_values else None


def repartition_small_scan(df: DataFrame, *id_cols: str) -> DataFrame:
    """Repartition a file scan with too few splits so expensive text processing uses every core.

    A large scan already has more splits than the cluster has cores and is returned unchanged.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores, *id_cols)
        if 2 * df.rdd.getNumPartitions() <= num_cores
        else df
    )


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the size estimate the planner uses for broadcast decisions, without running a job."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def coalesce_if_small(saved_df: DataFrame) -> DataFrame:
    """Coalesce a small saved table to one partition, so grouping it avoids a shuffle and a job."""
    is_small = estimate_size_bytes(saved_df) <= SINGLE_TASK_BYTES.of(
        saved_df.sparkSession
    )
    return saved_df.coalesce(1) if is_small else saved_df
