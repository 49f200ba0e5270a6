"""Exact deduplication by deterministic block naming (Karp, Miller and Rosenberg, 1972).

Texts are split into fixed-size blocks. Sorting groups identical blocks, and each group is assigned
an integer content id (the ``name`` column). Adjacent ids are then paired and the pairs assigned ids
in the same way, until each document has a single root id. Content is compared directly, so hash
collisions cannot cause false matches, and no shuffled row is wider than a block.
"""

from collections.abc import Iterator, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from factatlas.functions.columns import with_optimizer_barrier, let
from factatlas.llm.tables import select_texts_with_id
from factatlas.skew.hot_keys import HotKeys
from factatlas.sources.workspace import materialize, scratch_scope

BLOCK_BYTES = 1024


def _split_into_blocks(col_name: str, block_bytes: int) -> Column:
    """Split a binary column into consecutive blocks. An empty value yields one empty block."""

    def split(data: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.length(data), F.lit(1)), F.lit(block_bytes)
        )
        return F.transform(starts, lambda start: F.substring(data, start, block_bytes))

    # Bind the column once, since each reference to a binary column copies the whole value.
    return let(F.col(col_name), split)


def _assign_content_ids(blocks: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Replace each block's ``content`` with an id (``name``) shared only by identical blocks.

    Blocks are partitioned by ``route``, a hash of their content. Hot keys are salted across
    several tasks, which assign different ids to the same content. Each of those tasks emits one
    copy of the content, so the mapping that reconciles the ids has about one row per tile.
    """
    group_cols = ["tile", "content"]
    is_first_in_salt_bucket = F.isnotnull("part") & (F.col("rank") == F.col("name"))
    content_ids = materialize(
        hot_keys.with_part(blocks, "part", "doc_id", "index")
        .withColumn("tile", F.xxhash64("route", "part"))
        .repartition("tile")
        .sortWithinPartitions(*group_cols)
        .withColumn("rank", F.monotonically_increasing_id())
        .withColumn("name", F.min("rank").over(Window.partitionBy(*group_cols)))
        .select(
            "doc_id",
            "index",
            "pieces",
            "name",
            F.when(is_first_in_salt_bucket, F.col("content")),
        )
        .toDF("doc_id", "index", "pieces", "name", "hot_content")
    )
    if not hot_keys.splits:
        return content_ids.drop("hot_content")
    canonical_ids = content_ids.where(F.isnotnull("hot_content")).select(
        "name", F.min("name").over(Window.partitionBy("hot_content")).alias("agreed")
    )
    return content_ids.join(F.broadcast(canonical_ids), "name", "left").select(
        "doc_id", "index", "pieces", F.coalesce("agreed", "name").alias("name")
    )


def _pair_adjacent_ids(content_ids: DataFrame) -> DataFrame:
    """Pair adjacent ids into the next level's blocks, padding an odd last id with the sentinel -1."""
    left, right = (
        F.max(F.when(F.col("index") % 2 == parity, F.col("name"))) for parity in (0, 1)
    )
    return (
        content_ids.groupBy("doc_id", F.shiftright("index", 1).alias("index"))
        .agg(
            F.shiftright(F.max("pieces") + 1, 1).alias("pieces"),
            F.array(left, F.coalesce(right, F.lit(-1))).alias("content"),
        )
        .withColumn("route", F.xxhash64("content"))
    )


def _iter_root_ids(content_ids: DataFrame, hot_keys: HotKeys) -> Iterator[DataFrame]:
    """Yield the documents reduced to one id at each level. Identical texts end at the same level."""
    max_blocks = content_ids.agg(F.max("pieces")).first()[0] or 1
    for level in range((max_blocks - 1).bit_length() + 1):
        if level:
            pairs = _pair_adjacent_ids(content_ids.where(F.col("pieces") > 1))
            # A pair is no more frequent than its elements, so only recheck for skew if they had any.
            hot_keys = (
                HotKeys.by_share(pairs, ["route"]) if hot_keys.splits else hot_keys
            )
            content_ids = _assign_content_ids(pairs, hot_keys)
        yield content_ids.where(F.col("pieces") == 1).select(
            "doc_id", "name", F.lit(level)
        )


def find_exact_duplicates(
    docs: DataFrame, block_bytes: int = BLOCK_BYTES, carry: Sequence[str] = ()
) -> DataFrame:
    """Group documents with identical ``text``. Apply any normalisation before calling this.

    Returns one row per document: ``doc_id``, ``keep_id`` (the largest id in its group),
    ``group_size``, ``kept`` and the input columns listed in ``carry``. Other columns are ignored.

    Null texts are treated as empty, and texts may have any length. Rows with a null id are dropped.
    Rows that share an id must be identical, and count once. Empty input gives an empty result.
    """
    if block_bytes < 1:
        raise ValueError("block_bytes must be at least 1.")
    split_docs = (
        select_texts_with_id(docs, *carry)
        .withColumn("text", with_optimizer_barrier(F.col("text").cast("binary")))
        .select(
            "doc_id",
            F.struct("doc_id", *carry),
            _split_into_blocks("text", block_bytes),
        )
        .toDF("doc_id", "carried", "blocks")
    )
    blocks = split_docs.withColumn("pieces", F.size("blocks")).select(
        "doc_id", "pieces", F.posexplode_outer("blocks").alias("index", "content")
    )
    with scratch_scope(docs.sparkSession) as persist_result:
        block_hashes = F.transform("blocks", lambda block: F.xxhash64(block)).alias(
            "routes"
        )
        doc_metadata = materialize(split_docs.select("carried", block_hashes))
        hot_keys = HotKeys.by_share(
            doc_metadata.select(F.explode("routes").alias("route")), ["route"]
        )
        content_ids = _assign_content_ids(
            blocks.withColumn("route", F.xxhash64("content")), hot_keys
        )

        dedup_keys = ["name", "level"]
        root_ids = reduce(DataFrame.union, _iter_root_ids(content_ids, hot_keys)).toDF(
            "doc_id", *dedup_keys
        )
        root_ids = materialize(root_ids.distinct())
        groups = root_ids.groupBy(*dedup_keys).agg(
            F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")
        )
        is_kept = (F.col("doc_id") == F.col("keep_id")).alias("kept")
        return persist_result(
            HotKeys.by_share(root_ids, dedup_keys)
            .join(root_ids, groups, "doc_id")
            .select("doc_id", "keep_id", "group_size", is_kept)
            .join(doc_metadata.select("carried.*").dropDuplicates(["doc_id"]), "doc_id")
        )
