"""Mix sources to target weights using proportionate-fair scheduling (Baruah et al., 1996).

Each source is shuffled, concatenated and split into blocks of equal byte size, which ``pfair``
assigns to time slots. After any number of slots, each source is less than one block away from its
exact share, however small or irregular that share is.
"""

import json
import math
from collections.abc import Mapping
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from factatlas.functions.columns import running_sums
from factatlas.llm.pfair import MAX_STREAMS, MAX_TOTAL_WEIGHT, build_pfair_schedule
from factatlas.llm.tables import stored_size_bytes
from factatlas.session import get_shuffle_partitions
from factatlas.skew.hot_keys import TILES_PER_TASK
from factatlas.skew.joins import broadcast_if_small
from factatlas.sources.tables import single_row_df
from factatlas.sources.workspace import materialize, scratch_scope

# About one training sequence of two thousand tokens.
BLOCK_BYTES = 8192

# The key None covers all unlisted sources. A null source uses the key "".
Weights = Mapping[str | None, float | Fraction]

STREAM_SCHEMA = "stream INT, name STRING, bytes LONG, share DOUBLE, is_scarcest BOOLEAN"


class _Stream(NamedTuple):
    """A pool of sources. ``is_scarcest`` marks the streams with the lowest bytes per weight."""

    stream: int
    name: str | None
    weight: int
    bytes: int
    share: float
    is_scarcest: bool


def _create_stream_table(
    spark: SparkSession, rows: list[dict], schema: str
) -> DataFrame:
    """Create a broadcast lookup table from at most one row per stream."""
    rows_literal = F.from_json(F.lit(json.dumps(rows)), f"ARRAY<STRUCT<{schema}>>")
    return F.broadcast(single_row_df(spark).select(F.inline(rows_literal)))


def _source_name() -> Column:
    return F.coalesce("source", F.lit(""))


def _get_document_sizes(docs: DataFrame) -> DataFrame:
    docs_with_id = docs.where(F.isnotnull("doc_id"))
    return docs_with_id.select(
        "doc_id", "source", stored_size_bytes().alias("size")
    ).distinct()


def compute_tempered_weights(
    docs: DataFrame, exponent: float = 0.5, named: int = MAX_STREAMS - 1
) -> Weights:
    """Compute weights that keep sources up to the mean size in full and downsample larger ones.

    A source ``x`` times the mean size gets a weight of ``x ** exponent`` times the mean, in bytes.
    If there are more than ``named`` sources, the smallest are pooled under None and kept in full.
    """
    by_source = _get_document_sizes(docs).groupBy(_source_name().alias("source"))
    sizes = materialize(by_source.agg(F.sum("size").alias("size")))
    mean, total = sizes.agg(F.avg("size"), F.zeroifnull(F.sum("size"))).first()
    largest = dict(sizes.orderBy(F.desc("size"), "source").take(named))
    weights = {
        name: min(n, round(mean * (n / mean) ** exponent))
        for name, n in largest.items()
    }
    remaining_bytes = total - sum(largest.values())
    return weights | {None: remaining_bytes} if remaining_bytes else weights


def _with_offset(docs: DataFrame, seed: int) -> DataFrame:
    """Add each document's byte ``offset`` within the shuffled order of its ``stream``.

    Documents are ordered by a seeded hash. Each stream is partitioned into ``sections`` hash
    ranges. A running sum is computed per range and shifted by the total of the preceding ranges,
    so the result does not depend on the partitioning.
    """
    sort_key = F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 32)
    docs = docs.withColumn("draw", sort_key).withColumn(
        "section", F.shiftright(F.col("draw") * F.col("sections"), 32)
    )
    section_window = Window.partitionBy("stream", "section").orderBy(
        "draw", "doc_id", "size"
    )
    sections = F.sort_array(F.collect_list(F.struct("section", "bytes"))).alias(
        "sections"
    )
    section_offsets = (
        docs.groupBy("stream", "section")
        .agg(F.sum("size").alias("bytes"))
        .groupBy("stream")
        .agg(sections)
        .withColumn("reached", running_sums("sections.bytes"))
        .select("stream", F.inline(F.arrays_zip("sections", "reached")))
        .select(
            "stream", "sections.section", F.col("reached") - F.col("sections.bytes")
        )
        .toDF("stream", "section", "shift")
    )
    offset = F.col("shift") + F.sum("size").over(section_window) - F.col("size")
    return docs.join(F.broadcast(section_offsets), ["stream", "section"]).withColumn(
        "offset", offset
    )


def _to_integer_weights(shares: list[Fraction]) -> list[int]:
    """Scale shares to exact integer weights, or round to 18 decimals if 64 bits would overflow."""
    total = min(
        math.lcm(*(share.denominator for share in shares)),
        MAX_TOTAL_WEIGHT - len(shares),
    )
    return [math.ceil(share * total) for share in shares]


def _to_fraction(weight: float | Fraction) -> Fraction:
    """Convert a weight to a fraction, rounding floats like ``1 / 3`` to a close simple fraction."""
    approx = Fraction(weight).limit_denominator()
    return (
        approx
        if isinstance(weight, float) and math.isclose(approx, weight)
        else Fraction(weight)
    )


def _to_fraction_weights(weights: Weights) -> Weights:
    fractions = {name: _to_fraction(weight) for name, weight in weights.items()}
    if any(weight < 0 for weight in fractions.values()):
        raise ValueError("No weight may be negative.")
    if len(fractions) > MAX_STREAMS:
        raise ValueError(f"There may be {MAX_STREAMS} weights at most.")
    return fractions


def _build_streams(pooled_docs: DataFrame, weights: Weights) -> list[_Stream]:
    """Build a stream for each pool that has documents and a nonzero weight."""
    sizes = dict(pooled_docs.groupBy("pool").agg(F.sum("size")).collect())
    names = sorted(filter(weights.get, sizes), key=lambda name: (name is None, name))
    total_weight = sum(weights[name] for name in names)
    shares = [weights[name] / total_weight for name in names]
    mixture_bytes = min(
        (sizes[name] / share for name, share in zip(names, shares)), default=0
    )
    return [
        _Stream(
            stream_id,
            name,
            weight,
            sizes[name],
            float(share),
            sizes[name] == share * mixture_bytes,
        )
        for stream_id, (name, share, weight) in enumerate(
            zip(names, shares, _to_integer_weights(shares))
        )
    ]


def _compute_schedule_length(streams: list[_Stream], block_bytes: int) -> int:
    """Return the number of slots after which the scarcest streams are due to be exhausted."""
    total_weight = sum(stream.weight for stream in streams)
    end_slots = (
        Fraction(s.bytes * total_weight, s.weight * block_bytes)
        for s in streams
        if s.is_scarcest
    )
    return math.ceil(max(end_slots, default=0))


def mix_sources(
    docs: DataFrame, weights: Weights, block_bytes: int = BLOCK_BYTES, seed: int = 0
) -> DataFrame:
    """Interleave documents from several sources so that their byte shares match target weights.

    Returns one row per document: ``doc_id``, ``source``, ``size`` (UTF-8 bytes plus one), the
    source's ``share``, the ``block`` the document starts in and its ``offset`` within that block,
    the block's ``release``, ``deadline`` and ``slot``, and ``selected``. The mixture consists of
    the selected documents ordered by slot and offset. It ends when the sources with the lowest
    bytes per weight are exhausted, so those are included in full and no document is repeated. A
    long document spans consecutive blocks of its source. Blocks not yet released at the end have
    null schedule times. Deadline ties are broken by source name.

    Weights are numbers or fractions; weights for absent sources are ignored. Documents from a
    source with no weight have a null block and are not selected. A null text is treated as empty.
    Rows with a null id are dropped, duplicate rows count once and other columns are ignored. Empty
    input gives an empty result.
    """
    if block_bytes < 1:
        raise ValueError("block_bytes must be at least 1.")
    spark, weights = docs.sparkSession, _to_fraction_weights(weights)
    pools = _create_stream_table(
        spark, [{"pool": name} for name in weights], "pool STRING"
    )
    with scratch_scope(spark) as keep:
        pooled_docs = materialize(
            _get_document_sizes(docs).join(
                pools, _source_name() == F.col("pool"), "left"
            )
        )
        streams = _build_streams(pooled_docs, weights)
        num_slots = _compute_schedule_length(streams, block_bytes)
        total_bytes = sum(stream.bytes for stream in streams)
        schedule = materialize(
            build_pfair_schedule(
                spark, [stream.weight for stream in streams], num_slots
            )
        )

        tile_bytes = max(
            total_bytes / (TILES_PER_TASK * get_shuffle_partitions(spark)), 1
        )
        streams_df = _create_stream_table(
            spark, [stream._asdict() for stream in streams], STREAM_SCHEMA
        )
        join_condition = F.col("pool").eqNullSafe(F.col("name"))
        num_sections = F.col("bytes") / tile_bytes
        stream_docs = pooled_docs.join(streams_df, join_condition).withColumn(
            "sections", F.ceil(num_sections)
        )
        blocks = _with_offset(stream_docs, seed).withColumn(
            "block", F.call_function("div", F.col("offset"), F.lit(block_bytes))
        )
        scheduled = blocks.join(schedule, ["stream", "block"], "left").select(
            *("doc_id", "source", "size", "share", "block"),
            (F.col("offset") % block_bytes).alias("offset"),
            *("release", "deadline", "slot"),
            ((F.col("slot") < num_slots) | F.col("is_scarcest")).alias("selected"),
        )
        unweighted = pooled_docs.join(streams_df, join_condition, "left_anti").drop(
            "pool"
        )
        return keep(
            scheduled.unionByName(unweighted, allowMissingColumns=True).fillna(
                {"selected": False}
            )
        )


def select_scheduled_rows(docs: DataFrame, schedule: DataFrame) -> DataFrame:
    """Return the rows selected by a ``mix_sources`` result, unchanged and in schedule order."""
    positions = broadcast_if_small(
        schedule.where("selected").select("doc_id", "slot", "offset")
    )
    joined = docs.join(positions, docs["doc_id"] == positions["doc_id"])
    return joined.orderBy(positions["slot"], positions["offset"]).select(docs["*"])
