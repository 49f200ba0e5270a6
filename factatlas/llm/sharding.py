"""Hash sharding with a fixed number of virtual slots.

Each document ID hashes permanently to one of a few thousand *slots*. A small *slot map* assigns
each slot to a shard. Rebalancing or changing the shard count updates the map, moving whole slots
while keeping data movement close to minimal. Slot maps are saved as numbered versions.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from factatlas.llm.tables import stored_size_bytes
from factatlas.sources.files import drafted, list_entry_names
from factatlas.sources.workspace import materialize

DEFAULT_NUM_SLOTS = 4096
# Limit the slot map size, because it is planned in a single task and then broadcast.
MAX_SLOTS = 1 << 16

SLOT_MAP_SCHEMA = "slot INT, shard INT, rows BIGINT, bytes BIGINT"
VERSION_PREFIX = "version-"


def _hash_to_slot(slots: int) -> Column:
    """Hash ``doc_id`` to a slot. Rows with a null ID are hashed by text to avoid skew."""
    row_hash = F.xxhash64(
        F.col("doc_id").cast("long"), F.when(F.isnull("doc_id"), F.col("text"))
    )
    return F.pmod(row_hash, F.lit(slots)).cast("int")


def _compute_slot_loads(docs: DataFrame, slots: int) -> DataFrame:
    """Return the ``rows`` and ``bytes`` totals for every ``slot``, including empty slots."""
    if not 1 <= slots <= MAX_SLOTS:
        raise ValueError(f"A map has from 1 to {MAX_SLOTS} slots.")
    slot_loads = docs.groupBy(_hash_to_slot(slots).alias("slot")).agg(
        F.count("*").alias("rows"), F.sum(stored_size_bytes()).alias("bytes")
    )
    all_slots = docs.sparkSession.range(slots).select(
        F.col("id").cast("int").alias("slot")
    )
    return all_slots.join(F.broadcast(slot_loads), "slot", "left").fillna(0)


def _assign_to_least_loaded_shard(state: Column, slot: Column) -> Column:
    loads = state["loads"]
    target_shard = (F.array_position(loads, F.array_min(loads)) - 1).cast("int")
    updated_loads = F.transform(
        loads,
        lambda load, shard: F.when(
            shard == target_shard, load + slot["bytes"]
        ).otherwise(load),
    )
    return F.struct(
        updated_loads.alias("loads"),
        F.array_append(state["picks"], target_shard).alias("picks"),
    )


def _assign_free_slots(slots: DataFrame, shards: int) -> DataFrame:
    """Greedily assign slots with a null ``shard``, largest first, to the least-loaded shard.

    Ties go to the higher slot number and the lower shard number. Empty slots are assigned
    round-robin instead, since they may receive documents later.
    """
    if shards < 1:
        raise ValueError("There must be at least one shard.")
    round_robin_shard = F.when(F.col("bytes") == 0, F.col("slot") % shards)
    slots = materialize(
        slots.withColumn("shard", F.coalesce("shard", round_robin_shard))
    )
    assigned = slots.where(F.isnotnull("shard"))
    unassigned = slots.where(F.isnull("shard"))
    bytes_by_shard = (
        assigned.groupBy("shard")
        .agg(F.sum("bytes").alias("bytes"))
        .agg(F.map_from_entries(F.collect_list(F.struct("shard", "bytes"))))
    )
    queue = F.sort_array(F.collect_list(F.struct("bytes", "slot", "rows")), asc=False)
    loads = F.transform(
        F.sequence(F.lit(0), F.lit(shards - 1)),
        lambda shard: F.coalesce(F.try_element_at("held", shard), F.lit(0)),
    )
    initial_state = F.struct(
        loads.alias("loads"), F.array().cast("ARRAY<INT>").alias("picks")
    )
    newly_assigned = (
        unassigned.agg(queue.alias("free"))
        .withColumn("held", bytes_by_shard.scalar())
        .select(
            "free",
            F.aggregate("free", initial_state, _assign_to_least_loaded_shard)[
                "picks"
            ].alias("shard"),
        )
        .select(F.inline(F.arrays_zip("free", "shard")))
        .select("free.slot", "shard", "free.rows", "free.bytes")
    )
    return newly_assigned.unionByName(assigned)


def plan_slot_map(
    docs: DataFrame, shards: int, slots: int = DEFAULT_NUM_SLOTS
) -> DataFrame:
    """Build a slot map (``slot``, ``shard``, ``rows``, ``bytes``) that balances bytes across shards.

    Shard sizes differ by at most the largest slot, so use a few hundred slots per shard. A
    document's size is its UTF-8 byte length plus one. Empty input assigns slots round-robin.
    """
    unassigned = _compute_slot_loads(docs, slots).withColumn(
        "shard", F.lit(None).cast("int")
    )
    return _assign_free_slots(unassigned, shards)


def rebalance(slot_map: DataFrame, docs: DataFrame, shards: int) -> DataFrame:
    """Rebalance a slot map for the current documents and a possibly different shard count.

    Each shard releases only as many slots, smallest first, as fit within its excess over the mean
    shard size. Removed shards release all their slots.
    """
    slots = _compute_slot_loads(docs, slot_map.count()).join(
        slot_map.select("slot", "shard"), "slot"
    )
    shard_window = Window.partitionBy("shard")
    excess_bytes = (
        F.sum("bytes").over(shard_window) - slots.agg(F.sum("bytes") / shards).scalar()
    )
    cumulative_bytes = F.sum("bytes").over(shard_window.orderBy("bytes", "slot"))
    is_retained = (
        (F.col("shard") < shards)
        & (cumulative_bytes > excess_bytes)
        & (F.col("bytes") > 0)
    )
    return _assign_free_slots(
        slots.withColumn("shard", F.when(is_retained, F.col("shard"))), shards
    )


def list_slot_map_versions(spark: SparkSession, folder: str) -> list[int]:
    """List the slot map versions saved in a folder, oldest first."""
    names = (
        name
        for name in list_entry_names(spark, folder)
        if name.startswith(VERSION_PREFIX)
    )
    return sorted(int(name.removeprefix(VERSION_PREFIX)) for name in names)


def save_slot_map(slot_map: DataFrame, folder: str) -> int:
    """Publish a slot map as the next version and return its number. Older versions stay readable."""
    spark = slot_map.sparkSession
    version = max(list_slot_map_versions(spark, folder), default=0) + 1
    with drafted(spark, folder, f"{VERSION_PREFIX}{version}") as (staging_path,):
        slot_map.coalesce(1).write.parquet(staging_path)
    return version


def load_slot_map(
    spark: SparkSession, folder: str, version: int | None = None
) -> DataFrame:
    """Load a saved slot map, defaulting to the latest version."""
    versions = [
        saved
        for saved in list_slot_map_versions(spark, folder)
        if version in (None, saved)
    ]
    if not versions:
        raise FileNotFoundError(f"{folder} holds no such slot map.")
    return spark.read.schema(SLOT_MAP_SCHEMA).parquet(
        f"{folder}/{VERSION_PREFIX}{versions[-1]}"
    )


def _input_split_key() -> Column:
    """Return a key that identifies a row's input split and sorts in the saved table's order."""
    file_name = F.input_file_name()
    # Sort by name length first, because part file numbers can exceed their zero padding.
    return F.struct(F.length(file_name), file_name, F.input_file_block_start())


def assign_shards(
    docs: DataFrame, slot_map: DataFrame, keep_order: bool = False
) -> DataFrame:
    """Add each row's ``slot``, ``shard`` and zero-based, contiguous ``position`` within the shard.

    Positions are ordered by slot and ID. With ``keep_order`` they follow the row order of the saved
    table, so every shard of a data mixture is interleaved the same way. In both modes, rows are
    numbered in small window partitions, so no task processes an entire shard. Existing columns
    with these three names are replaced.

    Every row is assigned, regardless of nulls. Duplicate rows get consecutive positions, and
    identical texts are distributed like any others. Empty input produces empty output.
    """
    slots = slot_map.count()
    if not 1 <= slots <= MAX_SLOTS:
        raise ValueError(f"A map has from 1 to {MAX_SLOTS} slots.")
    docs = docs.drop("slot", "shard", "position")
    run_key = _input_split_key()
    sort_key = F.monotonically_increasing_id()
    if not keep_order:
        run_key = _hash_to_slot(slots)
        sort_key = F.col("doc_id")
    sharded_docs = (
        docs.select(F.struct(docs["*"]), _hash_to_slot(slots), run_key, sort_key)
        .toDF("row", "slot", "run", "order")
        .join(F.broadcast(slot_map.select("slot", "shard")), "slot")
    )
    preceding_rows = F.sum("count").over(
        Window.partitionBy("shard").orderBy("run")
    ) - F.col("count")
    run_offsets = (
        sharded_docs.groupBy("shard", "run")
        .count()
        .select("shard", "run", preceding_rows.alias("first"))
    )
    index_in_run = (
        F.row_number().over(Window.partitionBy("shard", "run").orderBy("order")) - 1
    )
    return sharded_docs.join(materialize(run_offsets), ["shard", "run"]).select(
        "row.*", "slot", "shard", (F.col("first") + index_in_run).alias("position")
    )


def write_shards(docs: DataFrame, slot_map: DataFrame, path: str) -> None:
    """Write documents to a new folder, partitioned as ``shard=N/slot=M`` so slots can move as a unit."""
    assign_shards(docs, slot_map).write.partitionBy("shard", "slot").parquet(path)
