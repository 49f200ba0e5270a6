"""Near-duplicate detection with LSH on HyperMinHash sketches, verified on the full shingle sets.

1. Every document is sketched, and documents with identical shingle sets are deduplicated.
2. Documents that match on a band of registers share a bucket, whose smallest id is its *pivot*.
   All buckets with the same pivot form a *candidate group*, which holds each candidate only once.
3. Each group is split into blocks of bounded size. One or two blocks form a *tile*, the unit of
   work. Within a tile, sketches prune pairs; texts are fetched and compared only for the rest.
4. Each tile returns a spanning forest of its edges rather than all pairs. The forests are merged.

Documents are first compared only within their block and with the pivot, which connects a large
cluster of near duplicates at linear cost. Cross-block tiles are then built only for documents still
outside their group's largest component, so no candidate that could add an edge is skipped.
A group with many such documents, such as pages from one template, is first split by a prefix filter.
"""

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factatlas.llm.batches import Columns, map_batches, iter_text_chunks
from factatlas.llm.components import connected_components
from factatlas.llm.hyperminhash import ShingleSets, compute_band_keys, choose_band_width
from factatlas.llm.prefix_filter import build_prefix_candidate_groups
from factatlas.llm.tables import select_texts_with_id, exclude_documents
from factatlas.llm.tile_comparison import Similarity, links_within
from factatlas.skew.copies import deduplicate_wide_rows
from factatlas.skew.hot_keys import HotKeys
from factatlas.skew.joins import semi_join
from factatlas.sources.workspace import materialize, scratch_scope

# Approximate capacity of a block, in documents and in shingles.
BLOCK_DOCS = 256
BLOCK_SHINGLES = 500_000
# Up to this many blocks outside a group's main component are cheaper to compare than to filter.
OVERSIZED_GROUP_BLOCKS = 8
# Bit flags that make up a member's kind. Two members that share a flag need not be compared.
IN_MAIN, ONLY_PROBES = 1, 2
MEMBER_KINDS = range(4)

SKETCHES_SCHEMA = "doc_id BIGINT, n_shingles BIGINT, digest BINARY, registers BINARY, bands ARRAY<BIGINT>"


def _compute_sketches(texts: DataFrame, similarity: Similarity) -> DataFrame:
    band_width = choose_band_width(similarity.threshold, similarity.miss_chance)

    def sketch_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for chunk in iter_text_chunks(batches):
            shingle_sets = ShingleSets.of(chunk["text"], similarity.shingle_words)
            registers = shingle_sets.registers()
            yield {
                "doc_id": chunk["doc_id"],
                "n_shingles": shingle_sets.sizes,
                "digest": shingle_sets.digests(),
                "registers": [row.tobytes() for row in registers],
                "bands": list(compute_band_keys(registers, band_width)),
            }

    # Give each empty set a unique digest so that it matches nothing, not even other empty sets.
    digest = F.when(F.col("n_shingles") > 0, F.col("digest")).otherwise(
        F.unhex(F.hex("doc_id"))
    )
    return map_batches(texts, sketch_texts, SKETCHES_SCHEMA).withColumn(
        "digest", digest
    )


def _build_candidate_groups(distinct_sets: DataFrame) -> DataFrame:
    """Pair each ``pivot`` with every ``doc_id`` in its buckets, including the pivot itself."""
    entries = distinct_sets.where(F.col("n_shingles") > 0).select(
        "doc_id", "n_shingles", F.explode("bands").alias("bucket")
    )
    buckets = materialize(
        entries.groupBy("bucket")
        .agg(F.min("doc_id").alias("pivot"), F.count("*").alias("members"))
        .where(F.col("members") > 1)
    )
    hot_keys = HotKeys.by_share(buckets, ["bucket"], counts="members")
    return (
        hot_keys.join(entries, buckets, "doc_id")
        .select("pivot", "doc_id", "n_shingles")
        .distinct()
    )


def _assign_block(num_blocks: Column | str) -> Column:
    return F.pmod(F.xxhash64("doc_id", "pivot"), num_blocks)


def _build_intra_block_tiles(
    groups: DataFrame, block_counts: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Build one tile per block, replicating the pivot into every block of its group."""
    all_blocks = F.sequence(F.lit(0), F.col("blocks") - 1)
    pivot_blocks = F.when(F.col("doc_id") == F.col("pivot"), all_blocks)
    return (
        hot_keys.join(groups, block_counts, "doc_id")
        .withColumn(
            "block", F.explode(pivot_blocks.otherwise(F.array(_assign_block("blocks"))))
        )
        .select(
            F.xxhash64("pivot", "block").alias("tile"),
            "doc_id",
            F.col("doc_id").alias("side"),
        )
    )


def _compute_loads_by_kind(members: DataFrame) -> DataFrame:
    """Return the ``main`` component and ``loads`` per kind for groups with several components."""
    probe_load = F.sum(F.when(F.col("only_probes"), F.col("load")).otherwise(0))
    main = F.max(
        F.struct(F.col("leading") + F.col("probing"), "component", "leading", "probing")
    )
    loads = (
        load for x in ("leading", "probing") for load in (F.sum(x) - main[x], main[x])
    )
    return (
        members.groupBy("pivot", "component")
        .agg((F.sum("load") - probe_load).alias("leading"), probe_load.alias("probing"))
        .groupBy("pivot")
        .agg(main["component"], F.array(*loads), F.count("*"))
        .toDF("pivot", "main", "loads", "components")
        .where(F.col("components") > 1)
    )


def _build_cross_block_tiles(
    members: DataFrame, loads: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Build tiles that cover every pair of group members that could still add an edge.

    The members of each kind are hashed into new blocks. Every pair of blocks forms a tile, unless
    both belong to the main component or both are probe-only.
    """

    def count_blocks(kind: Column | int) -> Column:
        return F.ceil(F.col("loads")[kind] / BLOCK_SHINGLES)

    def get_paired_blocks(other_kind: int) -> Column:
        count = (
            F.when(kind.bitwiseAND(other_kind) == 0, count_blocks(other_kind))
            .otherwise(0)
            .cast("int")
        )
        return F.transform(
            F.array_repeat(F.lit(other_kind), count),
            lambda x, i: i * len(MEMBER_KINDS) + x,
        )

    is_in_main = F.col("component") == F.col("main")
    kind = IN_MAIN * is_in_main.cast("int") + ONLY_PROBES * F.col("only_probes").cast(
        "int"
    )
    tile = F.xxhash64("pivot", F.least("own", "other"), F.greatest("own", "other"))
    side = F.when(F.col("own") == F.col("other"), F.col("component")).otherwise(
        F.col("own")
    )
    return (
        hot_keys.join(members, loads, "doc_id")
        .withColumn("own", _assign_block(count_blocks(kind)) * len(MEMBER_KINDS) + kind)
        .withColumn("other", F.explode(F.concat(*map(get_paired_blocks, MEMBER_KINDS))))
        .select(tile.alias("tile"), "doc_id", side.alias("side"))
    )


def _split_oversized_groups(
    members: DataFrame,
    oversized: DataFrame,
    texts: DataFrame,
    similarity: Similarity,
    hot_keys: HotKeys,
) -> DataFrame:
    """Regroup members of ``oversized`` groups by their rare shingles, keeping the rest as is."""
    flagged = hot_keys.join(
        members, oversized.withColumn("is_crowded", F.lit(True)), "doc_id", how="left"
    )
    oversized_docs = materialize(
        flagged.where("is_crowded").select("doc_id", "load", "component").distinct()
    )
    oversized_texts = semi_join(texts, oversized_docs, ["doc_id"]).dropDuplicates(
        ["doc_id"]
    )
    regrouped = build_prefix_candidate_groups(oversized_texts, similarity).join(
        oversized_docs, "doc_id"
    )
    # Hash the pivot so that a document can be the pivot of both an LSH group and a prefix group.
    regrouped = regrouped.withColumn("pivot", F.xxhash64("pivot"))
    unchanged = flagged.where(F.isnull("is_crowded")).drop("is_crowded")
    return materialize(unchanged.unionByName(regrouped))


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    return df.join(components.toDF("doc_id", "component"), "doc_id", "left").withColumn(
        "component", F.coalesce("component", "doc_id")
    )


def _find_components(
    distinct_sets: DataFrame,
    texts: DataFrame,
    sketches: DataFrame,
    similarity: Similarity,
    block_docs: int,
) -> DataFrame:
    """Find connected components of the distinct sets, first within blocks and then across them."""
    find_edges = partial(
        links_within, texts=texts, sketches=sketches, similarity=similarity
    )
    load = F.greatest("n_shingles", F.lit(BLOCK_SHINGLES // block_docs)).alias("load")
    groups = materialize(
        _build_candidate_groups(distinct_sets).select("pivot", "doc_id", load)
    )
    hot_keys = HotKeys.by_share(groups, ["pivot"])
    block_counts = groups.groupBy("pivot").agg(
        F.ceil(F.sum("load") / BLOCK_SHINGLES).alias("blocks")
    )
    components = connected_components(
        find_edges(_build_intra_block_tiles(groups, block_counts, hot_keys))
    )

    multi_block_pivots = block_counts.where(F.col("blocks") > 1).select("pivot")
    if multi_block_pivots.isEmpty():
        return components
    members = materialize(
        _with_component(hot_keys.join(groups, multi_block_pivots, "doc_id"), components)
    )
    members = members.withColumn("only_probes", F.lit(False))
    loads = materialize(_compute_loads_by_kind(members))
    oversized = loads.where(
        F.col("loads")[0] > OVERSIZED_GROUP_BLOCKS * BLOCK_SHINGLES
    ).select("pivot")
    if not oversized.isEmpty():
        members = _split_oversized_groups(
            members, oversized, texts, similarity, hot_keys
        )
        loads = materialize(_compute_loads_by_kind(members))
        hot_keys = HotKeys.by_share(members, ["pivot"])
    if loads.isEmpty():
        return components
    return connected_components(
        components.union(find_edges(_build_cross_block_tiles(members, loads, hot_keys)))
    )


def find_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity(), block_docs: int = BLOCK_DOCS
) -> DataFrame:
    """Cluster documents into connected components of near duplicates.

    Returns one row per document: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in
    its component) and ``kept``, which is true for the document with that id. Words are split on
    ASCII whitespace, with A-Z lowercased. ``block_docs`` affects only performance.

    Texts are not truncated. A text with fewer words than a shingle is a single shingle. A null or
    blank text has no shingles and matches nothing. Rows with a null id are dropped. Rows that share
    an id must be exact duplicates, and count once. Other columns are ignored. Empty input gives an
    empty result.
    """
    texts = select_texts_with_id(docs)
    with scratch_scope(docs.sparkSession) as keep:
        sketches = materialize(_compute_sketches(texts, similarity))
        shared_columns = (
            F.any_value(column).alias(column) for column in ("n_shingles", "bands")
        )
        distinct_sets = materialize(
            sketches.groupBy("digest").agg(
                F.min("doc_id").alias("doc_id"),
                F.count("*").alias("copies"),
                *shared_columns,
            )
        )
        components = _find_components(
            distinct_sets, texts, sketches, similarity, block_docs
        )
        component_by_digest = _with_component(distinct_sets, components).select(
            "digest", "component"
        )
        return keep(
            HotKeys.by_share(distinct_sets, ["digest"], counts="copies")
            .join(
                sketches.select("doc_id", "n_shingles", "digest"),
                component_by_digest,
                "doc_id",
            )
            .select("doc_id", "n_shingles", F.col("component").alias("component_id"))
            .distinct()
            .withColumn("kept", F.col("doc_id") == F.col("component_id"))
        )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return one unchanged row for each document that ``find_near_duplicates`` keeps."""
    duplicates = find_near_duplicates(docs, similarity).where(~F.col("kept"))
    return exclude_documents(deduplicate_wide_rows(docs, "doc_id"), duplicates)
