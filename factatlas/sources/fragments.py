"""Reassembly of dump files delivered as a table of ``file_name``, ``seq`` and ``raw_xml``.

A file is the concatenation of its fragments in ``seq`` order, and may be split at any offset.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factatlas.skew.windows import OrderedGroups
from factatlas.sources.workspace import materialize

# Matches the position before a page that starts a line or directly follows another page.
PAGE_BOUNDARY_PATTERN = r"(?<=\n|</page>)(?=[ \t]*+<page>)"


def _find_continuation_fragments(fragments: DataFrame) -> DataFrame:
    """Find the fragments that start mid-segment, each with that segment's key as ``continued``."""
    xml = F.col("raw_xml")
    boundary_flags = materialize(
        fragments.select(
            "file_name",
            "seq",
            xml.rlike(r"\A[ \t]*+<page>").alias("starts_page"),
            (xml.endswith("\n") | xml.endswith("</page>")).alias("ends_line"),
            xml.rlike(r"(?:\n|</page>)[ \t]*+<page>").alias("has_border"),
        ).distinct()
    )
    starts_at_boundary = F.col("starts_page") & F.col("after_line").eqNullSafe(True)
    flagged = (
        OrderedGroups.of(boundary_flags, ["file_name"], ["seq"])
        .with_previous(F.col("ends_line"), "after_line")
        .result()
        .withColumn("opens", (starts_at_boundary | F.col("has_border")).cast("int"))
    )
    numbered = (
        OrderedGroups.of(flagged, ["file_name"], ["seq"])
        .with_running_sum(F.col("opens"), "opener_no", total="openers")
        .result()
    )
    join_keys = ["file_name", "opener_no"]
    segment_starts = numbered.where(F.col("opens") == 1).select(
        *join_keys, F.col("seq").alias("earlier")
    )
    num_prior_starts = F.col("opener_no") - F.col("opens")
    continuations = numbered.where(~starts_at_boundary).withColumn(
        "opener_no", num_prior_starts
    )
    # Text before a file's first page boundary has no starting fragment, so its ``seq`` is null.
    segment_key = F.struct(F.col("earlier").alias("seq"), F.lit(0).alias("from_end"))
    return materialize(
        continuations.join(segment_starts, join_keys, "left").select(
            "file_name", "seq", segment_key.alias("continued")
        )
    )


def split_at_page_boundaries(fragments: DataFrame) -> DataFrame:
    """Regroup fragments into ``raw_xml`` segments between page boundaries, with sort key ``start``.

    Duplicate and null fragments are ignored. Fragments are assigned to segments without carrying
    their text, so the text is shuffled only once.
    """
    fragments = fragments.where(F.col("raw_xml") != "")
    # A segment is keyed by the fragment it starts in and its index from the end of that fragment.
    local_key = F.struct("seq", (F.col("count") - 1 - F.col("nth")).alias("from_end"))
    segment_key = F.coalesce(F.when(F.col("nth") == 0, F.col("continued")), local_key)
    start = F.struct("seq", "nth").alias("start")
    sorted_parts = F.sort_array(F.collect_set(F.struct(start, "part")))
    return (
        fragments.join(
            _find_continuation_fragments(fragments), ["file_name", "seq"], "left"
        )
        .withColumn("parts", F.split("raw_xml", PAGE_BOUNDARY_PATTERN))
        .withColumn("count", F.size("parts"))
        .select("*", F.posexplode_outer("parts").alias("nth", "part"))
        .groupBy("file_name", segment_key)
        .agg(
            F.min(start).alias("start"),
            F.array_join(sorted_parts["part"], "").alias("raw_xml"),
        )
        .select("file_name", "start", "raw_xml")
    )
