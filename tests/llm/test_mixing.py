"""Tests that source mixing is earliest-deadline-first and stays within a block of its targets."""

import heapq
import math
import random
from collections import Counter
from fractions import Fraction

import pytest

from factatlas.llm import pfair
from factatlas.llm.mixing import (
    mix_sources,
    select_scheduled_rows,
    compute_tempered_weights,
)
from factatlas.session import overridden
from tests.llm.corpus import documents, with_conflicting_columns
from tests.support.compare import assert_rows_equal, collect_rows, collect_column


def make_source_docs(spark, counts, text_factory=lambda: "123456789"):
    """Create the given number of documents per source. By default, each counts as 10 bytes."""
    rows = (
        (n, text_factory(), source)
        for n, source in enumerate(Counter(counts).elements())
    )
    return documents(spark, rows, ", source STRING")


def assert_proportional(order, weights):
    counts = Counter()
    for prefix_length, source in enumerate(order, 1):
        counts[source] += 1
        targets = {
            key: Fraction(prefix_length * weights[key], sum(weights.values()))
            for key in weights
        }
        assert all(abs(counts[key] - targets[key]) < 1 for key in weights)


def reference_schedule(weights, num_slots):
    """Yield (stream, block) for each slot using a sequential earliest-deadline-first scheduler."""
    total_weight, ready_queue = sum(weights), []
    release_queue = [(0, stream, 0) for stream in range(len(weights))]
    for slot in range(num_slots):
        while release_queue[0][0] <= slot:
            _, stream, block = release_queue[0]
            deadline = Fraction((block + 1) * total_weight, weights[stream])
            heapq.heapreplace(release_queue, (math.floor(deadline), stream, block + 1))
            heapq.heappush(ready_queue, (math.ceil(deadline), stream, block))
        yield heapq.heappop(ready_queue)[1:]
    yield from (entry[1:] for entry in sorted(ready_queue))


def test_high_weight_stream_respects_release_times(spark):
    # Using deadlines alone, stream 0 would get the first four slots and be two blocks ahead.
    order = collect_column(
        pfair.build_pfair_schedule(spark, [4, 1, 1, 1, 1], 8).orderBy("slot"), "stream"
    )
    assert order == [0, 1, 0, 2, 0, 3, 0, 4]


@pytest.mark.parametrize("seed", range(6))
def test_independently_computed_periods_match_reference_schedule(
    spark, monkeypatch, seed
):
    monkeypatch.setattr(pfair, "PERIOD_SLOTS", 5)
    rng = random.Random(seed)
    sizes = (rng.choice([1, 2, 3, 7, 50, 131]) for _ in range(rng.randint(1, 25)))
    weights = [size * 10**14 + rng.randrange(10**14) * (seed % 2) for size in sizes]
    schedule = pfair.build_pfair_schedule(spark, weights, 1501).orderBy("slot")
    expected = list(reference_schedule(weights, 1501))
    assert collect_rows(schedule, "slot", "stream", "block") == [
        (n, *x) for n, x in enumerate(expected)
    ]
    assert_proportional(
        [stream for stream, _ in expected[:1501]], dict(enumerate(weights))
    )


@pytest.mark.parametrize(
    "weights",
    [
        None,
        (0.61237, 0.17311, 0.10903, 0.06042, 0.04507),
        (61237, 17311, 10903, 6042, 4507),
    ],
    ids=["tempered", "fractional", "large"],
)
def test_every_mixture_prefix_is_within_one_block_of_target(spark, weights):
    counts = {f"source {rank}": 900 // rank for rank in range(1, 21)}
    docs = make_source_docs(spark, counts)
    weights = dict(zip(counts, weights)) if weights else compute_tempered_weights(docs)
    order = collect_column(
        select_scheduled_rows(docs, mix_sources(docs, weights, block_bytes=10)),
        "source",
    )
    assert len(order) > 1400
    assert_proportional(
        order, {source: Fraction(str(weight)) for source, weight in weights.items()}
    )


def test_tracks_separate_deadlines_for_thousands_of_sources(spark):
    counts = {f"{number:04}": 1 + number % 2 for number in range(5000)}
    docs = make_source_docs(spark, counts)
    schedule = mix_sources(
        docs, compute_tempered_weights(docs, exponent=1), block_bytes=10
    )
    expected = reference_schedule(list(counts.values()), sum(counts.values()))
    assert collect_column(schedule.orderBy("slot"), "source") == [
        f"{n:04}" for n, _ in expected
    ]


def test_mixture_follows_weights_until_a_source_is_exhausted(spark):
    docs = make_source_docs(
        spark, {"web": 900, "books": 61, "code": 200, "spam": 5, None: 30, "rare": 30}
    )
    weights = {"web": 50, "books": 30, "code": 10, None: 10}
    schedule = mix_sources(docs, weights | {"spam": 0, "absent": 70}, block_bytes=10)
    order = collect_column(select_scheduled_rows(docs, schedule), "source")
    assert_proportional(
        [source if source in weights else None for source in order], weights
    )
    assert order.count("books") == 61 and "spam" not in order
    assert sorted(collect_column(schedule.where("selected"), "slot")) == list(
        range(len(order))
    )
    assert schedule.count() == docs.count()
    assert schedule.where("slot < release OR slot >= deadline").isEmpty()


def test_blocks_follow_byte_offsets_regardless_of_partitioning(spark):
    rng = random.Random(1)
    docs = make_source_docs(
        spark, {"hot": 1500, "cold": 300}, lambda: "é" * rng.choice([0, 5, 40, 900])
    )
    schedule = mix_sources(docs, {"hot": 2, "cold": 1}, block_bytes=256)
    hot_schedule = schedule.where("source = 'hot'")
    ordered_rows = collect_rows(
        hot_schedule.where("slot IS NOT NULL").orderBy("slot", "offset")
    )
    ordered_rows += collect_rows(
        hot_schedule.where("slot IS NULL").orderBy("block", "offset")
    )
    cumulative_bytes = 0
    for _, _, size, _, block, offset, *_ in ordered_rows:
        assert (block, offset) == divmod(cumulative_bytes, 256)
        cumulative_bytes += size
    with overridden(spark, {"spark.sql.shuffle.partitions": 3}):
        assert_rows_equal(
            mix_sources(docs.repartition(5), {"hot": 0.2, "cold": 0.1}, 256), schedule
        )


def test_tempering_only_downweights_sources_above_mean_size(spark):
    docs = make_source_docs(
        spark, {"big": 2000, "a": 250, "b": 240, "tiny": 4, None: 6}
    )
    # The mean is 500 documents, so the big source is downweighted to 1,000 out of 1,500.
    assert compute_tempered_weights(docs, named=3) == {
        "big": 10_000,
        "a": 2500,
        "b": 2400,
        None: 100,
    }


def build_tempered_schedule(spark, counts, block_bytes):
    docs = make_source_docs(spark, counts)
    return mix_sources(docs, compute_tempered_weights(docs), block_bytes).where(
        "selected"
    )


@pytest.mark.parametrize("block_bytes", [10, 1000])
def test_small_sources_are_fully_selected_without_truncating_others(spark, block_bytes):
    # The mean is 20,000 documents, so the big source is downweighted to 40,000 out of 60,000.
    counts = {"big": 80_000, "a": 10_000, "b": 9_971, "small": 28, "tiny": 1}
    selected_counts = Counter(
        collect_column(build_tempered_schedule(spark, counts, block_bytes), "source")
    )
    assert dict(selected_counts) == counts | {
        "big": pytest.approx(40_000, abs=4 * block_bytes / 10)
    }


def test_small_sources_are_evenly_distributed_across_mixture(spark):
    counts = {"big": 4000, "a": 500, "b": 390, "small": 95, "tiny": 15}
    schedule = build_tempered_schedule(spark, counts, 10)
    order = collect_column(schedule.orderBy("slot"), "source")
    for source in "small", "tiny":
        for prefix_length in range(len(order)):
            assert (
                abs(
                    order[:prefix_length].count(source)
                    - prefix_length * counts[source] / 3000
                )
                < 1
            )
    assert schedule.select("slot").distinct().count() == len(order)
    assert schedule.where("slot < release OR slot >= deadline").isEmpty()


def test_tiny_source_is_not_downsampled_with_oversized_null_source(spark):
    counts = {None: 4000, "a": 500, "b": 400, "c": 70, "tiny": 30}
    selected_counts = Counter(
        collect_column(build_tempered_schedule(spark, counts, 10), "source")
    )
    assert dict(selected_counts) == counts | {None: pytest.approx(2000, abs=4)}


def test_handles_edge_case_rows(spark):
    rows = [
        *[(1, None, "a")] * 2,
        (2, "", None),
        (3, "x" * 2_000_000, "a"),
        (None, "", "a"),
    ]
    docs = with_conflicting_columns(documents(spark, rows, ", source STRING"))
    schedule = mix_sources(docs, {"a": 1})
    assert_rows_equal(
        schedule.select("doc_id", "size", "share", "selected"),
        [(1, 1, 1.0, True), (2, 1, None, False), (3, 2_000_001, 1.0, True)],
    )
    assert_rows_equal(
        select_scheduled_rows(docs, schedule), docs.where("doc_id IN (1, 3)")
    )


def test_empty_input_returns_no_rows(spark):
    docs = make_source_docs(spark, {})
    assert mix_sources(docs, compute_tempered_weights(docs)).isEmpty()


@pytest.mark.parametrize(
    "weights", [{"a": -1}, dict.fromkeys(map(str, range(30_000)), 1)]
)
def test_rejects_invalid_weights(spark, weights):
    with pytest.raises(ValueError, match="weight"):
        mix_sources(make_source_docs(spark, {}), weights)
