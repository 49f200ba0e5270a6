"""Task and stage retries neither drop nor duplicate rows."""

import pytest
from pyspark.sql import functions as F

from factatlas.operators.indexing import build_index
from factatlas.operators.records import group_by_title
from factatlas.session import overridden
from factatlas.skew.joins import many_to_many_join
from factatlas.sources.index_files import read_index, write_index
from tests.support.compare import assert_rows_equal, assert_index_equal
from tests.support.failures import inject_task_failures

pytestmark = pytest.mark.usefixtures("large_data_plans")


@pytest.fixture
def rows(spark):
    page_id = F.col("id")
    title = F.when(page_id % 2 == 0, "Hub").otherwise(
        F.concat(F.lit("Land "), page_id % 25)
    )
    with overridden(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 10}):
        yield spark.range(0, 200, numPartitions=2).select(page_id, title).toDF(
            "page_id", "title"
        )


def test_skewed_title_is_numbered_correctly_after_task_failures(rows):
    assert_rows_equal(group_by_title(inject_task_failures(rows)), group_by_title(rows))


def test_saved_index_is_complete_after_task_failures(spark, rows, tmp_path):
    docs_df = rows.toDF("doc_id", "content")
    write_index(inject_task_failures(docs_df), str(tmp_path), ["content"])
    assert_index_equal(
        read_index(spark, str(tmp_path)), build_index(docs_df, ["content"])
    )


def test_skew_join_recovers_from_shuffle_output_loss(spark, rows):
    right_df = rows.toDF("other_id", "title").where("other_id < 20")
    row_iterator = many_to_many_join(
        rows, right_df, ["title"], "page_id", "other_id"
    ).toLocalIterator()
    first_row = next(row_iterator)
    # Unregister the shuffle outputs, as Spark does when it loses an executor.
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert_rows_equal([first_row, *row_iterator], rows.join(right_df, "title"))
