"""Exact top-k document retrieval for many queries at once, using integer BM25 scores.

The posting lists of the query terms are partitioned by segment. Each task runs ``hybrid_ranking``
for a block of queries over its segments and emits only its top ``k`` documents per query.
Query-posting pairs are never materialized as rows.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factatlas.llm.arrays import find_runs
from factatlas.llm.batches import Columns, map_batches, rebatch_by_key
from factatlas.llm.hybrid_ranking import TopKCollector, Postings, search_segment
from factatlas.llm.lexical_index import (
    DOC_ENTRY_DTYPE,
    POSTING_DTYPE,
    DOC_TABLE_TERM,
    LexicalIndex,
    build_lexical_index,
    extract_terms,
)
from factatlas.llm.tables import deduplicate_texts_by_id
from factatlas.llm.texts import to_bytes_and_offsets
from factatlas.session import get_shuffle_partitions
from factatlas.skew.joins import lookup_join, prefilter_by_key_hash
from factatlas.skew.topk import top_k_per_group
from factatlas.sources.workspace import materialize, scratch_scope

TOP_K = 10
# A posting list is short if it contains at most this fraction of its segment's documents.
SHORT_LIST_FRACTION = 0.25
# Approximate number of clauses (query-term pairs) broadcast at a time.
BLOCK_CLAUSES = 250_000

HITS_SCHEMA = "query_id LONG, doc_id LONG, score LONG"


@dataclass(frozen=True)
class Bm25:
    """BM25 with ``k1`` in tenths and ``b`` in percent.

    Weights are fixed-point integers in thousandths and impacts in millionths, both rounded down.
    Scores and ties therefore do not depend on summation order.
    """

    k1_tenths: int = 8
    b_percent: int = 75

    def __post_init__(self) -> None:
        if self.k1_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise ValueError(
                "k1 must not be negative, and b must be from 0 to 100 percent."
            )

    @staticmethod
    def weight(doc_freq: Column, num_docs: int) -> Column:
        """Return the IDF weight of a term that occurs in ``doc_freq`` of ``num_docs`` documents."""
        return F.floor(1000 * F.ln((2 * num_docs + 2) / (2 * doc_freq + 1)))

    def length_percents(
        self, lengths: np.ndarray, num_docs: int, total_terms: int
    ) -> np.ndarray:
        """Return length norms in percent (100 at the mean length). Products may exceed 64 bits."""
        relative = (
            lengths.astype(object) * (self.b_percent * num_docs) // max(total_terms, 1)
        )
        return 100 - self.b_percent + relative.astype(np.int64)

    def impacts(
        self, term_freqs: np.ndarray, length_percents: np.ndarray
    ) -> np.ndarray:
        """Return the saturated, length-normalized term frequency component of the score."""
        return (
            10**9 * term_freqs // (1000 * term_freqs + self.k1_tenths * length_percents)
        )


DEFAULT_SCORING = Bm25()


def _count_query_terms(queries: DataFrame) -> DataFrame:
    """Return the ``count`` of each distinct ``term`` per ``query_id``."""
    texts = deduplicate_texts_by_id(
        queries.select(F.col("query_id").alias("doc_id"), "text")
    )
    terms = texts.select("doc_id", F.explode(extract_terms("text"))).toDF(
        "query_id", "term"
    )
    return materialize(terms.groupBy("query_id", "term").count())


def _build_clauses(index: LexicalIndex, terms: DataFrame, scoring: Bm25) -> DataFrame:
    """Return ``query_id``, ``term`` and ``weight`` for the terms that can contribute to a score."""
    posting_lists = prefilter_by_key_hash(
        index.lists.select("term", "documents"), terms, ["term"]
    )
    doc_freqs = posting_lists.groupBy("term").agg(F.sum("documents").alias("df"))
    weight = F.col("count") * scoring.weight(F.col("df"), index.documents)
    weighted = lookup_join(terms, doc_freqs, ["term"], "query_id").withColumn(
        "weight", weight
    )
    return materialize(
        weighted.where(F.col("weight") > 0).select("query_id", "term", "weight")
    )


def _split_by_segment(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_key(batches, "segment"):
        yield from map(batch.slice, *find_runs(batch["segment"].to_numpy()))


def _unpack_postings(
    batch: pa.RecordBatch, length_percents: np.ndarray, scoring: Bm25
) -> dict[str, Postings]:
    """Decode a segment's posting lists and compute their impacts once for all queries."""
    data, offsets = to_bytes_and_offsets(batch["entries"])
    postings, offsets = data.view(POSTING_DTYPE), offsets // POSTING_DTYPE.itemsize
    doc_indices = postings["place"].astype(np.intp)
    impacts = scoring.impacts(
        postings["tf"].astype(np.int64), length_percents[doc_indices]
    )
    max_impacts = np.maximum.reduceat(impacts, offsets[:-1]).tolist()
    return {
        term: Postings(doc_indices[start:stop], impacts[start:stop], max_impact)
        for term, start, stop, max_impact in zip(
            batch["term"].to_pylist(), offsets, offsets[1:], max_impacts
        )
    }


def _search_block(
    index: LexicalIndex,
    clauses: DataFrame,
    k: int,
    scoring: Bm25,
    short_list_fraction: float,
) -> DataFrame:
    """Materialize the top ``k`` hits, with their ``rank``, for each query in a block of clauses."""
    spark = clauses.sparkSession
    corpus_stats = (index.documents, index.terms)
    clauses_by_query = defaultdict(list)
    for query_id, term, weight in clauses.collect():
        clauses_by_query[query_id].append((weight, term))
    broadcast_queries = spark.sparkContext.broadcast(clauses_by_query)

    def rank_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        collectors = {
            query_id: TopKCollector(k) for query_id in broadcast_queries.value
        }
        for segment in _split_by_segment(batches):
            doc_table = np.frombuffer(segment["entries"][0].as_py(), DOC_ENTRY_DTYPE)
            length_percents = scoring.length_percents(
                doc_table["length"], *corpus_stats
            )
            postings, doc_ids = (
                _unpack_postings(segment[1:], length_percents, scoring),
                doc_table["doc_id"].tolist(),
            )
            for query_id, query_clauses in broadcast_queries.value.items():
                if matched := [
                    (weight, postings[term])
                    for weight, term in query_clauses
                    if term in postings
                ]:
                    search_segment(
                        matched,
                        doc_ids,
                        int(short_list_fraction * len(doc_table)),
                        collectors[query_id],
                    )
        if hits := [
            (query_id, *hit)
            for query_id, collector in collectors.items()
            for hit in collector.hits()
        ]:
            yield dict(zip(("query_id", "doc_id", "score"), np.array(hits, np.int64).T))

    required_terms = clauses.select(
        F.explode(F.array("term", F.lit(DOC_TABLE_TERM))).alias("term")
    ).distinct()
    # DOC_TABLE_TERM sorts first, so each segment starts with its document table.
    segments = (
        index.lists.join(F.broadcast(required_terms), "term", "left_semi")
        .select("segment", "term", "entries")
        .repartition(get_shuffle_partitions(spark), "segment")
        .sortWithinPartitions("segment", "term")
    )
    candidates = map_batches(segments, rank_segments, HITS_SCHEMA)
    top_hits = materialize(
        top_k_per_group(candidates, ["query_id"], [F.desc("score"), "doc_id"], k)
    )
    broadcast_queries.unpersist()
    return top_hits


def _search(
    index: LexicalIndex,
    terms: DataFrame,
    k: int,
    scoring: Bm25,
    short_list_fraction: float,
    block_clauses: int,
) -> DataFrame:
    if k < 1:
        raise ValueError("k must be at least 1.")
    clauses = _build_clauses(index, terms, scoring)
    num_blocks = max(math.ceil(clauses.count() / block_clauses), 1)
    query_block = F.pmod(F.xxhash64("query_id"), F.lit(num_blocks))
    block_results = (
        _search_block(
            index,
            clauses.where(query_block == block_id),
            k,
            scoring,
            short_list_fraction,
        )
        for block_id in range(num_blocks)
    )
    return reduce(DataFrame.union, block_results).select(
        "query_id", "rank", "doc_id", "score"
    )


def search_index(
    index: LexicalIndex,
    queries: DataFrame,
    k: int = TOP_K,
    scoring: Bm25 = DEFAULT_SCORING,
    short_list_fraction: float = SHORT_LIST_FRACTION,
    block_clauses: int = BLOCK_CLAUSES,
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``doc_id`` and ``score`` of each query's top ``k`` documents.

    Each query has an integer ``query_id`` and a ``text`` of any length; repeated terms count once
    per occurrence. Only positive scores are hits, and ties go to the lower ``doc_id``. A null or
    empty text matches nothing. Queries with a null id are dropped, and queries with the same id are
    deduplicated by keeping the greatest text. ``short_list_fraction`` and ``block_clauses`` affect
    only performance.
    """
    with scratch_scope(queries.sparkSession) as keep:
        return keep(
            _search(
                index,
                _count_query_terms(queries),
                k,
                scoring,
                short_list_fraction,
                block_clauses,
            )
        )


def rank_documents(
    docs: DataFrame, queries: DataFrame, k: int = TOP_K, scoring: Bm25 = DEFAULT_SCORING
) -> DataFrame:
    """Run ``build_lexical_index`` and ``search_index``, with the same null and duplicate handling.

    If the queries fit in one block, only their terms are indexed. The result is empty if there are
    no documents or no queries.
    """
    with scratch_scope(docs.sparkSession) as keep:
        terms, only_terms = _count_query_terms(queries), None
        if terms.count() <= BLOCK_CLAUSES:
            only_terms = terms.select("term").toArrow()["term"].unique()
        index = build_lexical_index(docs, only_terms)
        return keep(
            _search(index, terms, k, scoring, SHORT_LIST_FRACTION, BLOCK_CLAUSES)
        )
