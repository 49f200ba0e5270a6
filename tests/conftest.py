"""One Spark session for all tests, and the folders of the sample tables."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from factatlas.session import build_session, overridden
from tests.support.settings import LARGE_DATA_CONF

pytest.register_assert_rewrite("tests.support.compare")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = build_session(
        # Retry a failed task once to mimic cluster behavior.
        "local[*,2]",
        {
            "spark.default.parallelism": "2",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Return the directory of sample tables at scale factors sf0.001, sf0.01 and sf0.1."""
    directory = os.environ.get("TEST_DATA_DIR")
    if not directory:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder of the sample tables.", pytrace=False
        )
    return Path(directory)


@pytest.fixture
def large_data_plans(spark: SparkSession) -> Iterator[None]:
    """Force small test inputs to use the query plans intended for large datasets."""
    with overridden(spark, LARGE_DATA_CONF):
        yield


@pytest.fixture(params=["small_data_plans", "large_data_plans"])
def either_plans(request: pytest.FixtureRequest) -> None:
    """Run a test with small- and large-data plans, as size thresholds must not affect results."""
    if request.param == "large_data_plans":
        request.getfixturevalue(request.param)
