"""Tests that shards are balanced, positions are contiguous and rebalancing moves minimal data."""

import random
from collections import defaultdict

import pytest

from factatlas.llm import sharding
from factatlas.session import overridden
from tests.llm.corpus import documents, with_conflicting_columns
from tests.support.compare import assert_rows_equal, collect_rows, collect_column


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(1)
    texts = (
        "copy" * 20 if n % 3 == 0 else "é" * rng.randint(0, 200) for n in range(6000)
    )
    return documents(spark, enumerate(texts))


def assert_shards_balanced(docs, slot_map, n_shards, within):
    shard_bytes = defaultdict(int)
    positions = defaultdict(list)
    sharded_df = sharding.assign_shards(docs, slot_map)
    for text, shard, position in collect_rows(sharded_df, "text", "shard", "position"):
        shard_bytes[shard] += len(text.encode()) + 1
        positions[shard].append(position)
    assert sorted(shard_bytes) == list(range(n_shards))
    assert max(shard_bytes.values()) <= (1 + within) * min(shard_bytes.values())
    assert all(
        sorted(indices) == list(range(len(indices))) for indices in positions.values()
    )
    assert_rows_equal(slot_map.groupBy("shard").sum("bytes"), shard_bytes.items())


def test_shards_are_balanced_by_bytes(docs):
    slot_map = sharding.plan_slot_map(docs, 16)
    assert sorted(collect_column(slot_map, "slot")) == list(
        range(sharding.DEFAULT_NUM_SLOTS)
    )
    assert_shards_balanced(docs, slot_map, 16, within=0.001)


def test_slot_map_matches_greedy_least_loaded_assignment(docs):
    shard_bytes = [0] * 5
    assignments = collect_rows(
        sharding.plan_slot_map(docs, 5), "bytes", "slot", "shard"
    )
    assert len({size for size, *_ in assignments}) < len(assignments) / 2
    for size, slot, shard in sorted(assignments, reverse=True):
        assert shard == (shard_bytes.index(min(shard_bytes)) if size else slot % 5)
        shard_bytes[shard] += size


def test_keep_order_preserves_sort_order_of_saved_table(spark, docs, tmp_path):
    sorted_df = docs.repartitionByRange(3, "text", "doc_id").sortWithinPartitions(
        "text", "doc_id"
    )
    sorted_df.write.option("parquet.block.size", 4000).parquet(f"{tmp_path}/ordered")
    with overridden(spark, {"spark.sql.files.maxPartitionBytes": 6000}):
        saved_df = spark.read.parquet(f"{tmp_path}/ordered")
        sharded_df = sharding.assign_shards(
            saved_df, sharding.plan_slot_map(docs, 3), keep_order=True
        )
        rows = sorted(collect_rows(sharded_df, "shard", "text", "doc_id", "position"))
    for shard in range(3):
        positions = [row[-1] for row in rows if row[0] == shard]
        assert positions == list(range(len(positions))) and positions


@pytest.mark.parametrize(("shards", "moved_share"), [(8, 0), (9, 1 / 9), (6, 2 / 8)])
def test_rebalance_minimizes_data_movement(docs, shards, moved_share):
    old_map = sharding.plan_slot_map(docs, 8)
    new_map = sharding.rebalance(old_map, docs, shards)
    assert_shards_balanced(docs, new_map, shards, within=0.02)
    old_shards = dict(collect_rows(old_map, "slot", "shard"))
    rows = collect_rows(new_map, "slot", "shard", "bytes")
    moved_bytes = sum(size for slot, shard, size in rows if shard != old_shards[slot])
    assert moved_bytes / sum(size for *_, size in rows) == pytest.approx(
        moved_share, abs=0.003
    )


def test_rebalance_accounts_for_new_documents(docs):
    initial_map = sharding.plan_slot_map(docs.where("doc_id < 40"), 4)
    assert_shards_balanced(
        docs, sharding.rebalance(initial_map, docs, 4), 4, within=0.01
    )


def test_slot_map_versions_and_shards_round_trip(spark, docs, tmp_path):
    map_dir = str(tmp_path / "maps")
    map_v1 = sharding.plan_slot_map(docs, 2, slots=12)
    with pytest.raises(FileNotFoundError):
        sharding.load_slot_map(spark, map_dir)
    map_v2 = sharding.rebalance(map_v1, docs, 3)
    assert [
        sharding.save_slot_map(slot_map, map_dir) for slot_map in (map_v1, map_v2)
    ] == [1, 2]
    assert_rows_equal(sharding.load_slot_map(spark, map_dir, 1), map_v1)
    assert_rows_equal(sharding.load_slot_map(spark, map_dir), map_v2)

    sharding.write_shards(docs, map_v2, str(tmp_path / "shards"))
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "shards")).select(docs.columns), docs
    )


def test_assigns_shards_to_all_edge_case_rows(spark):
    rows = [
        (1, None),
        (1, None),
        (2, ""),
        (None, None),
        (None, "x"),
        (3, "x" * 2_000_000),
    ]
    edge_case_df = with_conflicting_columns(documents(spark, rows))
    sharded_df = sharding.assign_shards(
        edge_case_df, sharding.plan_slot_map(edge_case_df, 1)
    )
    assert_rows_equal(
        sharded_df.select("doc_id", "text", "shard", "count"),
        [(*r, 0, "clash") for r in rows],
    )
    assert sorted(collect_column(sharded_df, "position")) == list(range(len(rows)))


def test_empty_input_assigns_slots_round_robin(spark):
    empty_df = documents(spark, [])
    slot_map = sharding.plan_slot_map(empty_df, 4, slots=8)
    assert_rows_equal(slot_map, [(slot, slot % 4, 0, 0) for slot in range(8)])
    assert sharding.assign_shards(empty_df, slot_map).isEmpty()
