"""Skew handling: splitting hot keys distributes rows across tasks without changing results."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from factatlas.limits import BROADCAST_KEYS
from factatlas.session import overridden, get_shuffle_partitions
from factatlas.skew.hot_keys import TILES_PER_TASK, HotKeys
from factatlas.skew.joins import (
    lookup_join,
    many_to_many_join,
    semi_join,
    prefilter_by_key_hash,
)
from factatlas.skew.topk import first_per_group, last_per_group, top_k_per_group
from factatlas.skew.windows import SLICE_COL, OrderedGroups
from tests.support.build import make_df
from tests.support.compare import assert_rows_equal, get_physical_plan, collect_column

pytestmark = pytest.mark.usefixtures("large_data_plans")

# Spark would otherwise broadcast such small tables or coalesce their partitions.
NO_BROADCAST_NO_AQE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.enabled": "false",
}


@pytest.fixture
def rows(spark):
    rng = random.Random(1)
    keys = ["hot"] * 600 + ["warm"] * 90 + [f"cold {n // 2}" for n in range(110)]
    rng.shuffle(keys)
    data = [(key, n, rng.randrange(9)) for n, key in enumerate(keys)]
    return make_df(spark, data, "key STRING, id BIGINT, value BIGINT")


def max_partition_fraction(df, partition_expr):
    row_counts = collect_column(
        df.select(partition_expr.alias("part")).groupBy("part").count(), "count"
    )
    return max(row_counts) / sum(row_counts)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_join_distributes_hot_key_across_partitions(spark, rows, how):
    lookup_df = make_df(
        spark, [("hot", 1), ("cold 3", 2), ("unused", 3)], "key STRING, found INT"
    )
    with overridden(spark, NO_BROADCAST_NO_AQE_CONF):
        joined_df = lookup_join(rows, lookup_df, ["key"], "id", how)
        baseline_df = rows.join(lookup_df, "key", how)
        assert_rows_equal(joined_df, baseline_df)
        assert max_partition_fraction(baseline_df, F.spark_partition_id()) >= 0.75
        assert max_partition_fraction(joined_df, F.spark_partition_id()) < 0.35


def test_left_lookup_join_distributes_null_keys_across_partitions(spark, rows):
    null_keys_df = rows.replace("hot", None)
    lookup_df = make_df(spark, [("warm", 1), (None, 2)], "key STRING, found INT")
    with overridden(spark, NO_BROADCAST_NO_AQE_CONF):
        joined_df = lookup_join(null_keys_df, lookup_df, ["key"], "id", "left")
        assert_rows_equal(joined_df, null_keys_df.join(lookup_df, "key", "left"))
        assert max_partition_fraction(joined_df, F.spark_partition_id()) < 0.35


def test_many_to_many_join_distributes_output_even_for_small_inputs(rows):
    right_df = rows.where("id < 40").select("key", F.col("id").alias("other"))
    joined_df = many_to_many_join(rows, right_df, ["key"], "id", "other")
    assert_rows_equal(joined_df, rows.join(right_df, "key"))
    assert max_partition_fraction(joined_df, F.spark_partition_id()) < 0.35


def test_hot_key_count_is_bounded(spark):
    key_counts_df = spark.range(5000).withColumns(
        {"left_rows": F.col("id") * 1000, "right_rows": F.lit(7)}
    )
    splits = HotKeys.of_sizes(key_counts_df, ["id"]).splits
    assert 0 < len(splits) <= TILES_PER_TASK * get_shuffle_partitions(spark)


def test_keys_are_broadcast_only_within_limit(spark, rows):
    keys_df = make_df(spark, [("warm",), ("cold 1",), ("warm",)], "key STRING")
    for limit, is_broadcast in ((3, True), (2, True), (1, False)):
        with overridden(spark, {BROADCAST_KEYS.setting: limit}):
            assert (
                "Broadcast"
                in get_physical_plan(prefilter_by_key_hash(rows, keys_df, ["key"]))
            ) == is_broadcast
            assert semi_join(rows, keys_df, ["key"]).count() == 92


def test_rejects_mismatched_join_key_types(spark, rows):
    int_keys_df = make_df(spark, [(1,)], "id INT")
    with pytest.raises(TypeError, match="same type"):
        prefilter_by_key_hash(rows, int_keys_df, ["id"])
    with pytest.raises(TypeError, match="same type"):
        lookup_join(rows, int_keys_df, ["id"], "key")


def test_sliced_windows_match_native_windows(rows):
    value = F.col("value")
    window = Window.partitionBy("key").orderBy("id")
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    groups = OrderedGroups.of(rows, ["key"], ["id"])
    assert max_partition_fraction(groups.rows, F.struct("key", SLICE_COL)) < 0.1
    assert_rows_equal(
        groups.with_row_number("number", "size")
        .with_running_sum(value, "so_far", "total")
        .with_previous(value, "previous")
        .with_next(value, "next")
        .result(),
        rows.select(
            "*",
            F.row_number().over(window),
            F.count("*").over(unbounded_window),
            F.sum(value).over(window),
            F.sum(value).over(unbounded_window),
            F.lag(value).over(window),
            F.lead(value).over(window),
        ),
    )


def test_running_min_and_max_propagate_across_all_null_slices(rows):
    sparse_col = F.when(F.col("id") % 41 == 0, F.struct("value", "id"))
    window = Window.partitionBy("key").orderBy("id")
    assert_rows_equal(
        OrderedGroups.of(rows, ["key"], ["id"])
        .with_greatest_before(sparse_col, "before")
        .with_least_after(sparse_col, "after")
        .result()
        .select("id", "before.id", "after.id"),
        rows.select(
            "id",
            F.max(sparse_col).over(window.rowsBetween(Window.unboundedPreceding, -1))[
                "id"
            ],
            F.min(sparse_col).over(window.rowsBetween(1, Window.unboundedFollowing))[
                "id"
            ],
        ),
    )


def test_exact_duplicates_are_sliced_and_numbered(spark):
    duplicates_df = spark.range(0, 400, numPartitions=8).select(
        F.lit("same").alias("key"), F.lit(1)
    )
    groups = OrderedGroups.of(duplicates_df.toDF("key", "id"), ["key"], ["id"])
    assert max_partition_fraction(groups.rows, F.col(SLICE_COL)) < 0.3
    row_numbers = collect_column(
        groups.with_row_number("number", "size").result(), "number"
    )
    assert sorted(row_numbers) == list(range(1, 401))


@pytest.mark.parametrize("threshold", [1000, 2])
def test_top_k_is_exact_below_and_above_window_group_limit_threshold(
    spark, rows, threshold
):
    order = [F.desc("value"), "id"]
    ranked_df = rows.withColumn(
        "rank", F.row_number().over(Window.partitionBy("key").orderBy(*order))
    )
    with overridden(
        spark, {"spark.sql.optimizer.windowGroupLimitThreshold": threshold}
    ):
        assert_rows_equal(
            top_k_per_group(rows, ["key"], order, 5), ranked_df.where("rank <= 5")
        )


def test_first_and_last_per_group_use_all_order_columns(spark):
    data = [("a", 1, 2, None), ("a", 1, 1, "x"), ("a", 0, 9, None)]
    df = make_df(spark, data, "key STRING, major INT, minor INT, note STRING")
    assert_rows_equal(first_per_group(df, "key", ["major", "minor"]), [data[2]])
    assert_rows_equal(last_per_group(df, "key", ["major", "minor"]), [data[0]])
