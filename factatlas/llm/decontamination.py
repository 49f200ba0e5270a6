"""Detect exact and approximate matches of benchmark passages in training documents.

Benchmark items are broadcast to avoid shuffling the documents. Each task indexes one *block* of
items at a time, and buffers a *group* of document chunks until every block has been searched
against it. Documents are therefore read once per broadcast, regardless of the number of blocks.
"""

import math
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import chain

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factatlas.llm.arrays import slice_by_budget
from factatlas.llm.batches import Columns, map_batches, iter_text_chunks
from factatlas.llm.qgram_filter import MatchRule, PassageIndex
from factatlas.llm.short_items import ShortItemIndex
from factatlas.llm.tables import select_texts_with_id, exclude_documents
from factatlas.sources.workspace import materialize

# Bytes of item text per block. The block's index is about 20 times as large.
BLOCK_BYTES = 2 << 20
# Bytes of item text per broadcast. Larger benchmarks are processed in several passes.
PASS_BYTES = 64 << 20
# Bytes of documents per chunk group, large enough to amortise rebuilding each block's index.
CHUNK_GROUP_BYTES = 32 << 20

OCCURRENCES_SCHEMA = "doc_id BIGINT, item_id BIGINT, start BIGINT, end BIGINT, edits INT, is_proof BOOLEAN"


def _group_chunks(chunks: Iterable[pa.RecordBatch]) -> Iterator[list[pa.RecordBatch]]:
    group, group_bytes = [], 0
    for chunk in chunks:
        group.append(chunk)
        group_bytes += chunk.nbytes
        if group_bytes >= CHUNK_GROUP_BYTES:
            yield group
            group, group_bytes = [], 0
    if group:
        yield group


def _search_block(
    chunks: Iterable[pa.RecordBatch], block: pa.Table, rule: MatchRule
) -> Iterator[Columns]:
    item_ids, item_texts = (pa.concat_arrays(column.chunks) for column in block.columns)
    indexes = PassageIndex(item_texts, rule), ShortItemIndex(item_texts, rule)
    is_conclusive = pc.greater_equal(pc.binary_length(item_texts), rule.proof_bytes)
    for chunk in chunks:
        for matches in chain.from_iterable(
            index.search(chunk["text"]) for index in indexes
        ):
            yield {
                "doc_id": chunk["doc_id"].take(matches.texts),
                "item_id": item_ids.take(matches.items),
                "start": matches.starts,
                "end": matches.ends,
                "edits": matches.edits,
                "is_proof": is_conclusive.take(matches.items),
            }


def _search_pass(
    texts: DataFrame, items: pa.Table, rule: MatchRule, block_bytes: int
) -> DataFrame:
    items = items.sort_by("text")
    blocks = list(
        slice_by_budget(pc.binary_length(items["text"]).to_numpy(), block_bytes)
    )
    broadcast_items = texts.sparkSession.sparkContext.broadcast(items)

    def search_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        chunks = iter_text_chunks(batches)
        # With a single block, each chunk is searched only once and needs no buffering.
        for group in _group_chunks(chunks) if len(blocks) != 1 else [chunks]:
            for block in blocks:
                yield from _search_block(group, broadcast_items.value[block], rule)

    leaks = materialize(
        map_batches(texts, search_passages, OCCURRENCES_SCHEMA)
        .groupBy("doc_id", "item_id")
        .agg(F.min("start"), F.max("end"), F.min("edits"), F.bool_or("is_proof"))
        .toDF("doc_id", "item_id", "start", "end", "edits", "is_proof")
    )
    broadcast_items.destroy()
    return leaks


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: MatchRule = MatchRule(),
    block_bytes: int = BLOCK_BYTES,
    pass_bytes: int = PASS_BYTES,
) -> DataFrame:
    """Return one row per document and ``benchmark`` item with a matching passage.

    Rows contain ``doc_id``, ``item_id``, the code point offsets ``start`` and ``end`` spanning all
    matches, and ``edits``, the minimum edit distance. Case, punctuation and whitespace are ignored.
    Items shorter than ``rule.min_chars`` require an exact, whole-word match. Matches of items
    shorter than ``rule.proof_bytes`` are included, but with ``is_proof`` set to false.

    Texts are not truncated. Null and empty texts never match, in either input. Items with a null
    id are searched, but documents with a null id are skipped. Duplicate rows count once and other
    columns are ignored. The result is empty if either input is empty.
    """
    text = F.make_valid_utf8("text").alias("text")
    items = (
        benchmark.select(F.col("item_id").cast("long"), text)
        .dropna(subset="text")
        .distinct()
    )
    total_bytes = items.agg(F.sum(F.octet_length("text"))).first()[0] or 1
    num_passes = math.ceil(total_bytes / pass_bytes)
    pass_index = F.pmod(F.xxhash64("item_id", "text"), F.lit(num_passes))
    texts = select_texts_with_id(docs).select("doc_id", text)
    item_shards = (items.where(pass_index == i).toArrow() for i in range(num_passes))
    return reduce(
        DataFrame.union,
        (_search_pass(texts, shard, rule, block_bytes) for shard in item_shards),
    )


def flag_leaks(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Return every ``doc_id`` with its matched ``item_ids`` and their minimum ``edits``.

    A document is flagged as ``contaminated`` if any of its matches has ``is_proof`` set.
    """
    leaks_by_doc = leaks.groupBy("doc_id").agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        F.min("edits").alias("edits"),
        F.bool_or("is_proof").alias("is_proof"),
    )
    return (
        select_texts_with_id(docs)
        .select("doc_id")
        .distinct()
        .join(leaks_by_doc, "doc_id", "left")
        .select(
            "doc_id",
            F.coalesce("is_proof", F.lit(False)).alias("contaminated"),
            F.coalesce("item_ids", F.array()).alias("item_ids"),
            "edits",
        )
    )


def drop_leaks(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Drop documents with an ``is_proof`` match or a null id, leaving other rows unchanged."""
    return exclude_documents(docs, leaks.where("is_proof"))
