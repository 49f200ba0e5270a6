"""End-to-end tests of named queries against reference SQL on sample, edge-case and empty tables.

Query planning dominates the runtime on tables this small, so the selected queries run
concurrently, each in its own session, and each test waits for its query's result.
"""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

from factatlas.queries.catalog import discover_queries
from factatlas.schemas import TABLE_SCHEMAS
from factatlas.session import overridden
from factatlas.sources.workspace import scratch_scope
from tests.support.awkward import write_edge_case_tables
from tests.support.build import write_parquet
from tests.support.compare import assert_rows_equal, collect_rows, run_duckdb_sql
from tests.support.expected_sql import EXPECTED_SQL
from tests.support.settings import LARGE_DATA_CONF

pytestmark = pytest.mark.slow

QUERIES = discover_queries()
JOBS = [
    name for name, query in QUERIES.items() if not query.__module__.endswith(".steps")
]
CASES = [
    *(("sample", name) for name in QUERIES if name in EXPECTED_SQL),
    *(("awkward", name) for name in JOBS),
    *(("empty", name) for name in JOBS),
]
EDGE_CASE_CONF = {
    **LARGE_DATA_CONF,
    # Results must not depend on the session time zone, and plans must not require a cross join.
    "spark.sql.session.timeZone": "Asia/Kathmandu",
    "spark.sql.crossJoin.enabled": "false",
}
PARALLEL_QUERIES = 6


@pytest.fixture(scope="module")
def folders(spark, data_dir, tmp_path_factory) -> dict[str, Path]:
    empty_dir = tmp_path_factory.mktemp("empty")
    for name, schema in TABLE_SCHEMAS.items():
        write_parquet(empty_dir / f"{name}.parquet", [], schema)
    edge_case_dir = write_edge_case_tables(tmp_path_factory.mktemp("awkward"))
    return {"sample": data_dir / "sf0.01", "awkward": edge_case_dir, "empty": empty_dir}


def _run_named_query(
    spark: SparkSession, name: str, folder: Path, settings: dict
) -> pa.Table:
    with overridden(spark, settings), scratch_scope(spark):
        return QUERIES[name](spark, str(folder)).toArrow()


@pytest.fixture(scope="module")
def results(request, spark, folders) -> Iterator[dict[tuple[str, str], Future]]:
    tests = [item for item in request.session.items if item.module is request.module]
    selected = [
        (test.callspec.params["tables"], test.callspec.params["name"]) for test in tests
    ]
    with ThreadPoolExecutor(PARALLEL_QUERIES) as pool:
        futures = {}
        for dataset, name in selected:
            settings = EDGE_CASE_CONF if dataset == "awkward" else {}
            args = (spark.newSession(), name, folders[dataset], settings)
            futures[dataset, name] = pool.submit(_run_named_query, *args)
        yield futures
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("tables", "name"), CASES)
def test_query_runs_and_matches_reference_sql(results, folders, tables, name):
    actual = results.pop((tables, name)).result()
    if tables != "empty":
        assert actual.num_rows > 0
    if name in EXPECTED_SQL:
        expected = run_duckdb_sql(EXPECTED_SQL[name], folders[tables])
        assert actual.schema.names == expected.schema.names
        assert actual.schema.types == expected.schema.types
        assert_rows_equal(collect_rows(actual), collect_rows(expected))
