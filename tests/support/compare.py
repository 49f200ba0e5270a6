"""Helpers for comparing results, ignoring row order and floating-point noise."""

import contextlib
import io
import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from factatlas.operators.index import Index
from factatlas.schemas import TABLE_SCHEMAS
from factatlas.session import overridden


def _row_sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [f"{value:.5e}" for value in row if isinstance(value, float)]


def collect_rows(table: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as row tuples. Timestamps are in UTC."""
    if columns:
        table = table.select(list(columns))
    if isinstance(table, DataFrame):
        table = table.toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def collect_column(df: DataFrame, column: str) -> list:
    """Collect one column as a list, preserving row order."""
    return [value for (value,) in collect_rows(df, column)]


def _values_match(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        both_nan = math.isnan(one) and math.isnan(other)
        return both_nan or math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-12)
    return one == other


def assert_rows_equal(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    """Assert that both inputs have the same rows, including duplicates, in any order."""
    actual_rows, expected_rows = (
        sorted(
            collect_rows(data) if isinstance(data, DataFrame) else data,
            key=_row_sort_key,
        )
        for data in (actual, expected)
    )
    mismatches = [
        (actual_row, expected_row)
        for actual_row, expected_row in zip(actual_rows, expected_rows)
        if len(actual_row) != len(expected_row)
        or not all(map(_values_match, actual_row, expected_row))
    ]
    assert mismatches[:3] == []
    assert (
        actual_rows[len(expected_rows) :][:3] == expected_rows[len(actual_rows) :][:3]
    )


def assert_index_equal(actual: Index, expected: Index) -> None:
    """Assert that both indexes have the same documents, postings and statistics."""
    assert actual.field_stats == expected.field_stats
    for name in ("docs", "postings", "term_stats"):
        expected_df = getattr(expected, name)
        assert_rows_equal(
            getattr(actual, name).select(expected_df.columns), expected_df
        )


def run_duckdb_sql(sql: str, tables_dir: Path) -> pa.Table:
    """Run a DuckDB query against a directory of input tables."""
    with duckdb.connect(config={"threads": 2}) as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in TABLE_SCHEMAS:
            connection.read_parquet(str(tables_dir / f"{name}.parquet")).create_view(
                name
            )
        return connection.sql(sql).to_arrow_table()


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan."""
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def count_scanned_rows(df: DataFrame, table_name: str) -> int:
    """Run a query and count the rows scanned from a stored table after data skipping."""
    # Disable AQE so that the scans remain the leaf nodes of the plan.
    with overridden(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        query = df.select("*")
        query.collect()
    leaves = query._jdf.queryExecution().executedPlan().collectLeaves()
    scans = [leaves.apply(n) for n in range(leaves.size())]
    counts = [
        scan.metrics().apply("numOutputRows").value()
        for scan in scans
        if scan.nodeName().startswith("Scan parquet")
        and f"/{table_name}-" in scan.relation().location().rootPaths().toString()
    ]
    assert counts
    return sum(counts)
