"""Test Bloom filter deduplication and hot key detection by share of rows."""

import pytest

from factatlas.skew.copies import deduplicate_wide_rows
from factatlas.skew.hot_keys import HotKeys
from tests.support.build import make_df
from tests.support.compare import assert_rows_equal, collect_rows


@pytest.mark.usefixtures("either_plans")
def test_deduplication_is_exact_with_saturated_bloom_filter(spark):
    distinct = [(key, f"text {key}") for key in (None, *range(3000))]
    df = make_df(
        spark, distinct + distinct[::5] + distinct[:1] * 50, "key BIGINT, text STRING"
    )
    assert_rows_equal(deduplicate_wide_rows(df, "key"), distinct)


def test_hot_key_is_salted_in_proportion_to_row_share(spark):
    df = spark.range(9000).selectExpr("id", "if(id % 3 = 0, 0, id) AS key")
    hot_keys = HotKeys.by_share(df, ["key"])
    salt_counts = collect_rows(
        hot_keys.with_part(df, "part", "id").groupBy("key", "part").count()
    )
    assert {key for key, salt, _ in salt_counts if salt is not None} == {0}
    assert max(count for *_, count in salt_counts) < 350
    assert_rows_equal(
        hot_keys.join(df, df.select("key").distinct(), "id").select(df.columns), df
    )
