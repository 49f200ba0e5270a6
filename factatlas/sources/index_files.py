"""Persisted indexes. Changes are published atomically, so readers see a consistent snapshot.

Postings and term statistics are partitioned by term bucket and sorted by field, term and document
within each file, so a search for a few terms scans only their partitions. Each document file holds
one sorted range of IDs. Update files have overlapping ranges and rely on Bloom filters for pruning.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factatlas.functions.text import Analyser
from factatlas.limits import BLOCK_DOCUMENTS, BUCKET_BYTES, INVERTED_BYTES
from factatlas.operators import indexing, shortcuts
from factatlas.operators.documents import COUNTRY_FIELDS
from factatlas.operators.index import (
    TERM_KEY,
    TRIGRAM_KEY,
    FieldStats,
    Index,
    has_numeric_ids,
    is_worth_pruning,
    with_bucket,
)
from factatlas.skew.joins import semi_join
from factatlas.sources.store import Layout, Store
from factatlas.sources.tables import repartition_small_scan
from factatlas.sources.workspace import materialize, scratch_scope

MAX_BUCKETS = 4096
# Readers decode whole Parquet pages, so page size sets the cost of reading one block or document.
POSTINGS_PER_PAGE = 1024
DOCUMENTS_LAYOUT = Layout(sort_by=["doc_id"], page_rows=256, bloom_filters=["doc_id"])


def _bucketed_layout(
    num_buckets: int, *sort_cols: str, page_rows: int | None = None
) -> Layout:
    return Layout(
        partition_by=["bucket"],
        sort_by=sort_cols,
        gather=num_buckets > 1,
        page_rows=page_rows,
    )


def _repartition_by_size(docs: DataFrame, size_bytes: int) -> DataFrame:
    """Repartition documents by their stored size so each task can sort its postings in memory.

    Postings are about 20 times the size of the compressed text, so a file split would be too large.
    """
    spark = docs.sparkSession
    num_partitions = math.ceil(size_bytes / INVERTED_BYTES.of(spark))
    if num_partitions <= spark.sparkContext.defaultParallelism:
        return repartition_small_scan(docs, "doc_id")
    return docs.repartitionByRange(num_partitions, "doc_id")


def stage_index(
    store: Store,
    docs: DataFrame,
    fields: Sequence[str] = COUNTRY_FIELDS,
    analyser: Analyser = Analyser.WORDS,
) -> None:
    """Stage a full index of the documents for the store's next ``publish``.

    Data-skipping tables are also built if the index has more than one bucket.
    """
    if is_worth_pruning(docs):
        # Materialize first, or sampling the range boundaries would compute every document twice.
        docs = materialize(docs).repartitionByRange("doc_id")
    stored_docs = store.replace("docs", docs, DOCUMENTS_LAYOUT)
    size_bytes = store.size_in_bytes("docs")
    target_buckets = math.ceil(size_bytes / BUCKET_BYTES.of(store.spark))
    num_buckets = min(max(target_buckets, 1), MAX_BUCKETS)

    bucketed_postings = with_bucket(
        indexing.build_document_postings(
            _repartition_by_size(stored_docs, size_bytes), fields, analyser
        ),
        num_buckets,
    )
    postings_layout = _bucketed_layout(
        num_buckets, *TERM_KEY, "doc_id", page_rows=POSTINGS_PER_PAGE
    )
    postings = store.replace("postings", bucketed_postings, postings_layout)
    term_stats = with_bucket(indexing.term_stats(postings), num_buckets)
    store.replace("term_stats", term_stats, _bucketed_layout(num_buckets, *TERM_KEY))
    field_stats = indexing.collect_field_stats(postings, fields)
    store.notes.update(
        buckets=num_buckets, field_stats=field_stats, analyser=analyser.name
    )
    if num_buckets > 1 or "trigrams" in store:
        stage_skipping_tables(store)


def stage_skipping_tables(store: Store) -> None:
    """Rebuild the data-skipping tables (see ``shortcuts``) for the store's next ``publish``."""
    index = _load_index(store)
    trigrams = with_bucket(
        shortcuts.term_trigrams(index.term_stats), index.buckets, "trigram"
    )
    store.replace(
        "trigrams", trigrams, _bucketed_layout(index.buckets, *TRIGRAM_KEY, "term")
    )
    if not has_numeric_ids(index.docs):
        return
    block_bits, num_blocks = shortcuts.plan_blocks(
        index.docs, BLOCK_DOCUMENTS.of(store.spark)
    )
    store.notes["block_bits"] = block_bits
    is_frequent = F.col("df") > shortcuts.MIN_POSTINGS_PER_BLOCK_MAX * num_blocks
    frequent_terms = materialize(index.term_stats.where(is_frequent).select(*TERM_KEY))
    upper_bounds = shortcuts.compute_block_max_impacts(
        _load_index(store), index.postings, frequent_terms
    )
    layout = _bucketed_layout(index.buckets, *TERM_KEY, "block")
    store.replace("ceilings", with_bucket(upper_bounds, index.buckets), layout)


def write_index(
    docs: DataFrame,
    path: str,
    fields: Sequence[str] = COUNTRY_FIELDS,
    analyser: Analyser = Analyser.WORDS,
) -> None:
    """Build and publish an index, replacing any existing index at ``path``."""
    store = Store(docs.sparkSession, path, fresh=True)
    with scratch_scope(store.spark):
        stage_index(store, docs, fields, analyser)
    store.publish()


def build_skipping_tables(spark: SparkSession, path: str) -> None:
    """Build an index's data-skipping tables, or rebuild them to tighten bounds after updates."""
    store = Store(spark, path)
    with scratch_scope(spark):
        stage_skipping_tables(store)
    store.publish()


def has_index(store: Store) -> bool:
    """Return whether the store contains an index."""
    return "postings" in store


def _get_field_stats(store: Store) -> dict[str, FieldStats]:
    return {
        field: FieldStats(*stats) for field, stats in store.notes["field_stats"].items()
    }


def _get_analyser(store: Store) -> Analyser:
    return Analyser[store.notes.get("analyser", Analyser.WORDS.name)]


def _load_index(store: Store) -> Index:
    return Index(
        docs=store.read("docs"),
        postings=store.read("postings"),
        term_stats=store.read("term_stats").where(F.col("df") > 0),
        field_stats=_get_field_stats(store),
        buckets=store.notes["buckets"],
        analyser=_get_analyser(store),
        block_bits=store.notes.get("block_bits", 0),
        **{
            name: store.read(name) for name in ("trigrams", "ceilings") if name in store
        },
    )


def read_index(spark: SparkSession, path: str) -> Index:
    """Read the latest published index at ``path``."""
    return _load_index(Store(spark, path))


def _stage_term_stats(
    store: Store, added_postings: DataFrame, removed_postings: DataFrame
) -> None:
    def to_deltas(postings: DataFrame, sign: int) -> DataFrame:
        tf_delta = F.col("tf") * sign
        return postings.select(
            *TERM_KEY, F.lit(sign).alias("df"), tf_delta.alias("total_tf")
        )

    def sum_by_term(counts: DataFrame) -> DataFrame:
        sums = (F.sum(column).alias(column) for column in ("df", "total_tf"))
        return counts.groupBy(*TERM_KEY).agg(*sums)

    deltas = materialize(
        sum_by_term(to_deltas(added_postings, 1).union(to_deltas(removed_postings, -1)))
    )
    old_stats = semi_join(store.read("term_stats"), deltas, TERM_KEY).drop("bucket")
    new_stats = with_bucket(
        sum_by_term(deltas.unionByName(old_stats)), store.notes["buckets"]
    )
    upserted_stats = store.upsert("term_stats", new_stats, TERM_KEY)
    if "trigrams" in store:
        trigrams = shortcuts.term_trigrams(upserted_stats.where(F.col("df") > 0))
        bucketed_trigrams = with_bucket(trigrams, store.notes["buckets"], "trigram")
        store.upsert("trigrams", bucketed_trigrams, TERM_KEY, stale=upserted_stats)


def _stage_upper_bounds(store: Store, added_postings: DataFrame) -> None:
    """Append block-max bounds for new postings. Bounds of removed ones remain, loose but valid."""
    index = _load_index(store)
    bounded_terms = materialize(index.ceilings.select(*TERM_KEY).distinct())
    new_bounds = shortcuts.compute_block_max_impacts(
        index, added_postings, bounded_terms
    )
    store.append("ceilings", with_bucket(new_bounds, index.buckets))


def stage_document_changes(store: Store, removed: DataFrame, added: DataFrame) -> None:
    """Stage document deletes and inserts in the index for the store's next ``publish``.

    Statistics are updated incrementally from these documents, without scanning the existing
    postings. An updated document must appear in both ``removed`` (as stored) and ``added``.
    """
    old_stats = _get_field_stats(store)
    fields = list(old_stats)
    analyser = _get_analyser(store)
    removed = materialize(removed)
    added = store.upsert("docs", added, ["doc_id"], stale=removed)

    removed_postings = materialize(
        indexing.build_document_postings(removed, fields, analyser)
    )
    postings = with_bucket(
        indexing.build_document_postings(added, fields, analyser),
        store.notes["buckets"],
    )
    added_postings = store.upsert("postings", postings, ["doc_id"], stale=removed)
    _stage_term_stats(store, added_postings, removed_postings)

    added_stats = indexing.collect_field_stats(added_postings, fields)
    removed_stats = indexing.collect_field_stats(removed_postings, fields)
    store.notes["field_stats"] = {
        field: FieldStats(
            docs=old_stats[field].docs
            + added_stats[field].docs
            - removed_stats[field].docs,
            tokens=old_stats[field].tokens
            + added_stats[field].tokens
            - removed_stats[field].tokens,
        )
        for field in fields
    }
    if "ceilings" in store:
        _stage_upper_bounds(store, added_postings)
