"""Tests for scratch table retention and cleanup."""

from pathlib import Path
from urllib.parse import urlparse

from factatlas.sources.workspace import IterationCheckpoint, materialize, scratch_scope
from tests.support.compare import collect_column


def get_table_dir(materialized_df):
    return Path(urlparse(materialized_df.inputFiles()[0]).path).parent


def test_iteration_checkpoint_keeps_only_latest_state(spark):
    checkpoint = IterationCheckpoint(spark)
    state_df = spark.range(1)
    table_dirs = []
    for _ in range(3):
        state_df = checkpoint.replace(state_df.selectExpr("id + 1 AS id"))
        table_dirs.append(get_table_dir(state_df))
    assert [table_dir.exists() for table_dir in table_dirs] == [False, False, True]
    assert collect_column(state_df, "id") == [3]


def test_scratch_scope_deletes_intermediate_tables_and_retains_result(spark):
    with scratch_scope(spark) as retain:
        intermediate_df = materialize(spark.range(1))
        intermediate_dir = get_table_dir(intermediate_df)
        result_df = retain(intermediate_df)
    assert not intermediate_dir.exists()
    assert collect_column(result_df, "id") == [0]
