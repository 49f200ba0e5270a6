"""Atomic multi-table publishing and scratch storage."""

import json
import random
from pathlib import Path
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest

from factatlas.sources import store as store_module
from factatlas.sources.store import Layout, Store
from factatlas.sources.workspace import materialize, scratch_scope, get_scratch_root
from tests.support.build import make_df
from tests.support.compare import assert_rows_equal, get_physical_plan, collect_rows

SCHEMA = "id BIGINT, value STRING"


@pytest.fixture
def path(tmp_path):
    return str(tmp_path / "store")


def test_writes_are_not_visible_until_published(spark, path):
    writer = Store(spark, path)
    writer.replace("items", make_df(spark, [(1, "a")], SCHEMA))
    with pytest.raises(FileNotFoundError):
        Store(spark, path).read("items")
    writer.publish(source="first")
    assert collect_rows(Store(spark, path).read("items")) == [(1, "a")]
    assert Store(spark, path).notes == {"source": "first"}


def test_readers_have_snapshot_isolation(spark, path):
    first_writer = Store(spark, path)
    first_writer.replace("items", make_df(spark, [(1, "old")], SCHEMA))
    first_writer.replace("others", make_df(spark, [], SCHEMA))
    first_writer.publish()
    snapshot_df = Store(spark, path).read("items")

    second_writer = Store(spark, path, fresh=True)
    second_writer.replace("items", make_df(spark, [(2, "new")], SCHEMA))
    second_writer.publish()
    assert collect_rows(snapshot_df) == [(1, "old")]
    assert collect_rows(Store(spark, path).read("items")) == [(2, "new")]
    assert "others" not in Store(spark, path)
    unused_prefixes = [
        Path(unused).name[:8] for unused in Store(spark, path).unused_paths()
    ]
    assert unused_prefixes == ["items-1-", "others-1", "00000000"]


def test_second_concurrent_writer_fails_to_publish(spark, path):
    first_writer = Store(spark, path)
    second_writer = Store(spark, path)
    first_writer.publish(winner="one")
    with pytest.raises(FileExistsError):
        second_writer.publish(winner="other")
    assert Store(spark, path).notes == {"winner": "one"}


@pytest.mark.parametrize(
    "size", [12, 20_000], ids=["updates outweigh table", "large table"]
)
def test_merging_and_compaction_preserve_updates_and_deletes(
    spark, path, monkeypatch, size
):
    monkeypatch.setattr(store_module, "MERGE_AFTER", 2)
    rng, expected = random.Random(3), {n: "start" for n in range(size)}
    store = Store(spark, path)
    store.replace(
        "items",
        make_df(spark, expected.items(), SCHEMA),
        Layout(partition_by=["value"]),
    )
    store.publish()
    for step in range(5):
        stale_ids = rng.sample(range(14), 3)
        updates = dict.fromkeys(stale_ids[:2], f"step {step}")
        expected = {
            n: value for n, value in expected.items() if n not in stale_ids
        } | updates
        store = Store(spark, path)
        updates_df = make_df(spark, updates.items(), SCHEMA)
        stale_keys_df = make_df(spark, zip(stale_ids), SCHEMA)
        store.upsert("items", updates_df, ["id"], stale=stale_keys_df)
        store.publish()
    assert_rows_equal(Store(spark, path).read("items"), expected.items())

    store.compact()
    store.publish()
    assert_rows_equal(Store(spark, path).read("items"), expected.items())
    assert (
        len(set(map(str, Path(path, "data").iterdir())) - set(store.unused_paths()))
        == 1
    )


def test_append_preserves_duplicates(spark, path, monkeypatch):
    monkeypatch.setattr(store_module, "MERGE_AFTER", 2)
    store = Store(spark, path)
    for _ in range(4):
        store.append("items", make_df(spark, [(1, "same")], SCHEMA))
    assert collect_rows(store.read("items")) == [(1, "same")] * 4


def test_compacts_when_updates_are_large_relative_to_table(spark, path, monkeypatch):
    def count_data_dirs():
        return len({Path(file).parent for file in store.read("items").inputFiles()})

    monkeypatch.setattr(store_module, "MERGE_AFTER", 2)
    store = Store(spark, path)
    initial_values = dict.fromkeys(range(5000), "start")
    store.replace("items", make_df(spark, initial_values.items(), SCHEMA))
    for key in range(3):
        written_df = store.upsert(
            "items", make_df(spark, [(key, "new")], SCHEMA), ["id"]
        )
    assert collect_rows(written_df) == [(2, "new")]
    assert count_data_dirs() == 4

    bulk_updates = dict.fromkeys(range(2, 4000), "bulk")
    store.upsert("items", make_df(spark, bulk_updates.items(), SCHEMA), ["id"])
    assert_rows_equal(
        store.read("items"),
        (initial_values | {0: "new", 1: "new"} | bulk_updates).items(),
    )
    assert count_data_dirs() == 1


@pytest.mark.parametrize(("key", "most_copies"), [((), 1), (["id"], 4)])
def test_write_amplification_and_scan_count_stay_bounded(spark, path, key, most_copies):
    store, batch_size = Store(spark, path), 1000
    for batch in range(100):
        ids_df = spark.range(
            batch * batch_size, (batch + 1) * batch_size, numPartitions=1
        )
        store.upsert("items", ids_df.selectExpr("id", "md5(string(id)) AS value"), key)
    store.publish()
    items_df = Store(spark, path).read("items")
    assert items_df.count() == 100 * batch_size
    assert get_physical_plan(items_df).count(") Scan parquet") <= 4
    rows_on_disk = sum(
        pq.read_metadata(file).num_rows for file in Path(path).rglob("*.parquet")
    )
    assert rows_on_disk <= most_copies * 100 * batch_size


def test_reads_manifest_with_missing_update_bytes(spark, path):
    store = Store(spark, path)
    for value in "abc":
        store.upsert("items", make_df(spark, [(1, value)], SCHEMA), ["id"])
    store.publish()
    manifest = json.loads(Path(path, "manifests/000000000001.json").read_text())
    del manifest["tables"]["items"]["parts"][1]["update_bytes"]
    Path(path, "manifests/000000000002.json").write_text(
        json.dumps(manifest | {"version": 2})
    )
    assert collect_rows(Store(spark, path).read("items")) == [(1, "c")]


def test_reads_manifest_with_merge_levels(spark, path):
    store = Store(spark, path)
    store.replace("items", make_df(spark, [(1, "a")], SCHEMA))
    store.publish()
    manifest = json.loads(Path(path, "manifests/000000000001.json").read_text())
    manifest["tables"]["items"]["parts"][0]["merges"] = 1
    Path(path, "manifests/000000000002.json").write_text(
        json.dumps(manifest | {"version": 2})
    )
    assert Store(spark, path).version == 2
    assert collect_rows(Store(spark, path).read("items")) == [(1, "a")]


def test_append_rejects_schema_mismatch(spark, path):
    store = Store(spark, path)
    store.append("items", make_df(spark, [(1, "a")], SCHEMA))
    with pytest.raises(ValueError, match="not those of the table"):
        store.append("items", make_df(spark, [(2,)], "id BIGINT"))


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    def get_table_dir(df):
        return Path(df.inputFiles()[0].removeprefix("file://")).parent

    df = make_df(spark, [(1, "a")], SCHEMA)
    outer_dir = get_table_dir(materialize(df))
    with pytest.raises(KeyError), scratch_scope(spark):
        scoped_dir = get_table_dir(materialize(df))
        assert scoped_dir.exists()
        raise KeyError
    assert scoped_dir.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
    assert outer_dir.exists()
    assert not scoped_dir.exists()


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    mock_spark = Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(mock_spark)
