"""Earliest-deadline-first (EDF) scheduling of weighted streams, parallelized across periods.

Block ``j`` of a stream with share ``w`` is released at time ``floor(j / w)`` and due at
``ceil((j + 1) / w)``. Each time slot is assigned to the queued block with the earliest deadline.

No slot is idle, so the queue *length* at any time depends only on the release times. That length
determines which blocks are queued at the start of a period: only a stream's most recently released
block can be, and the number still queued from any prefix of the releases is bounded by the minimum
queue length since then. Each period replays those few blocks, then runs a sequential scheduler.
"""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from factatlas.functions.columns import slice_from, let
from factatlas.session import get_shuffle_partitions

# Minimum period length. A single row holds a period's blocks plus one extra block per stream.
PERIOD_SLOTS = 256
MAX_STREAMS = 20_000
MAX_TOTAL_WEIGHT = 10**18


def _multiply_by_fraction(
    value: Column, numerator: Column, denominator: Column, round_up: bool = False
) -> Column:
    """Multiply an integer by a fraction exactly, even if the intermediate product exceeds 64 bits."""
    product = value.cast("DECIMAL(19, 0)") * numerator
    return F.call_function(
        "div", product + denominator - 1 if round_up else product, denominator
    )


def _choose_task_count(spark: SparkSession, slots: int) -> int:
    return min(get_shuffle_partitions(spark), slots // PERIOD_SLOTS + 1)


def _blocks_by_period(
    spark: SparkSession, weights: Sequence[int], slots: int
) -> DataFrame:
    """Return the new blocks of each period ``[start, stop)``, plus each stream's preceding block.

    ``counts_for`` is 1 for a new block, and the stream's cumulative release count for an older one.
    """
    period_length = max(PERIOD_SLOTS, len(weights))
    total_weight = F.lit(sum(weights))
    weight = F.col("weight")
    weights_array = F.from_json(F.lit(json.dumps(list(weights))), "ARRAY<BIGINT>")
    start_block, stop_block = (
        _multiply_by_fraction(F.col(bound), weight, total_weight, True)
        for bound in ("start", "stop")
    )
    block = F.col("block")
    return (
        spark.range(0, slots, period_length, _choose_task_count(spark, slots))
        .select(
            F.col("id").alias("start"),
            F.posexplode(weights_array).alias("stream", "weight"),
        )
        .withColumn("stop", F.least(F.col("start") + period_length, F.lit(slots)))
        .withColumn(
            "block",
            F.explode(
                F.sequence(F.greatest(start_block - 1, F.lit(0)), stop_block - 1)
            ),
        )
        .withColumn("release", _multiply_by_fraction(block, total_weight, weight))
        .withColumn(
            "deadline",
            _multiply_by_fraction(block + 1, total_weight, weight, round_up=True),
        )
        .withColumn(
            "counts_for",
            F.when(F.col("release") < F.col("start"), block + 1).otherwise(1),
        )
    )


def _with_queue_capacity(blocks_df: DataFrame) -> DataFrame:
    """Add ``room``: how many blocks up to this one can still be queued at the next release."""
    period_window = Window.partitionBy("start")
    first_row = Window.unboundedPreceding
    asc_window = period_window.orderBy("release", "stream")
    desc_window = period_window.orderBy(F.desc("release"), F.desc("stream"))
    block_window = Window.partitionBy("stream", "block").orderBy("start")
    next_release = F.coalesce(F.lead("release").over(asc_window), "stop")
    capacity = F.when(
        next_release >= F.col("start"),
        F.sum("counts_for").over(asc_window) - next_release,
    )
    min_prior_capacity = F.min("least_room").over(
        block_window.rowsBetween(first_row, -1)
    )
    return (
        blocks_df.withColumn("room", capacity)
        .withColumn("least_room", F.min("room").over(desc_window))
        .withColumn("room", F.least("room", min_prior_capacity))
    )


def _make_queue_state(served: Column, waiting: Column) -> Column:
    return F.struct(served.alias("served"), waiting.alias("waiting"))


def _release_and_serve(state: Column, event: Column) -> Column:
    """Enqueue a block, then dequeue by earliest deadline until the queue is within capacity.

    The queue stores each block as its ``priority``: its rank by deadline within its period.
    """
    num_to_serve = F.greatest(
        F.size(state["waiting"]) + 1 - event["room"], F.lit(0)
    ).cast("int")

    def serve(queue: Column) -> Column:
        served = F.concat(state["served"], F.slice(queue, 1, num_to_serve))
        return _make_queue_state(served, slice_from(queue, num_to_serve + 1))

    return let(F.sort_array(F.array_append(state["waiting"], event["priority"])), serve)


def build_pfair_schedule(
    spark: SparkSession, weights: Sequence[int], slots: int
) -> DataFrame:
    """Return ``stream``, ``block``, ``release``, ``deadline`` and ``slot`` for each released block.

    Streams are indices into ``weights``, which must be positive. Deadline ties go to the lower index.
    Blocks released within ``slots`` but still queued at the end are appended in deadline order.
    """
    priority = (
        F.row_number().over(Window.partitionBy("start").orderBy("deadline", "stream"))
        - 1
    )
    events = F.sort_array(
        F.collect_list(F.struct("release", "stream", "room", "priority"))
    )
    blocks_by_priority = F.sort_array(
        F.collect_list(F.struct("deadline", "stream", "block", "release"))
    )
    empty_array = F.array().cast("ARRAY<INT>")
    period_length = (F.col("stop") - F.col("start")).cast("int")

    def finalize_period(state: Column) -> Column:
        backlog = F.when(F.col("stop") == slots, state["waiting"]).otherwise(
            empty_array
        )
        block_indices = F.concat(
            F.slice(state["served"], -period_length, period_length), backlog
        )
        return F.transform(block_indices, lambda index: F.col("blocks")[index])

    schedule = F.aggregate(
        "events",
        _make_queue_state(empty_array, empty_array),
        _release_and_serve,
        finalize_period,
    )
    return (
        _with_queue_capacity(_blocks_by_period(spark, weights, slots))
        # Periods are small in bytes but expensive to compute, so keep AQE from coalescing partitions.
        .repartition(_choose_task_count(spark, slots), "start")
        .withColumn("priority", priority)
        .groupBy("start", "stop")
        .agg(events.alias("events"), blocks_by_priority.alias("blocks"))
        .select("start", F.posexplode_outer(schedule).alias("turn", "served"))
        .select("served.*", (F.col("start") + F.col("turn")).alias("slot"))
    )
