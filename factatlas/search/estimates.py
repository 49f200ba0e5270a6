"""Approximate searches that accept a bounded error to avoid scanning long posting lists."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from factatlas.functions.columns import hash_key
from factatlas.functions.text import distinct_tokens
from factatlas.operators.documents import DEFAULT_FIELD
from factatlas.operators.index import TERM_KEY, Index
from factatlas.search.batch import keyword_terms
from factatlas.search.bm25 import SCORE_SCALE, get_posting_lists, add_term_weights
from factatlas.search.ranking import (
    QUERY_DOC_KEY,
    add_up,
    rank_hits,
    join_posting_lists,
    with_clause_score,
)
from factatlas.search.requests import fan_out_results
from factatlas.skew.joins import lookup_join, prefilter_by_key_hash
from factatlas.skew.topk import top_k_per_group
from factatlas.sources.workspace import materialize

# 2^13 registers give a standard error of about 1.2%.
SKETCH_LG_K = 13


def _build_champion_lists(postings: DataFrame, k: int) -> DataFrame:
    """Return each term's top ``k`` documents by impact, with their maximum and minimum impact."""
    return (
        top_k_per_group(postings, TERM_KEY, [F.desc("impact"), "doc_id"], k)
        .groupBy(*TERM_KEY)
        .agg(
            F.collect_list("doc_id").alias("champions"),
            F.max("impact").alias("strongest"),
            F.min("impact").alias("weakest"),
        )
    )


def _with_score_threshold(clauses: DataFrame, k: int, quality: float) -> DataFrame:
    """Add ``bar``, the clause score that a document must exceed to become a candidate.

    A full champion list for any term gives a lower bound on the query's k-th score. Other documents
    are pruned unless they could exceed that bound by more than the allowed error, assuming the
    maximum contribution from the query's more frequent terms.
    """
    weight = F.col("weight")
    query_window = Window.partitionBy("query_id")
    more_frequent_window = query_window.orderBy("size", "term").rowsBetween(
        1, Window.unboundedFollowing
    )
    lower_bound = F.max(
        F.when(F.col("size") >= k, weight * F.col("weakest")).otherwise(0)
    ).over(query_window)
    max_remaining_score = F.zeroifnull(
        F.sum(weight * F.col("strongest")).over(more_frequent_window)
    )
    threshold = F.greatest(lower_bound, (lower_bound - 1 / SCORE_SCALE) / quality)
    return clauses.withColumn("bar", threshold - max_remaining_score)


def nearly_best_hits(
    index: Index,
    queries: DataFrame,
    k: int = 10,
    field: str = DEFAULT_FIELD,
    quality: float = 0.9,
) -> DataFrame:
    """Return the approximate top ``k`` hits per query, with their exact scores.

    Each hit scores within a factor of ``quality`` of the exact result at the same rank. Uses
    max-score pruning (Turtle and Flood, 1995) with a raised threshold.
    """
    terms = keyword_terms(queries, field, index.analyser)
    index = index.in_field(field).pruned_for(terms)
    clauses = materialize(add_term_weights(index, terms))
    postings = prefilter_by_key_hash(get_posting_lists(index), clauses, TERM_KEY)
    with_champions = lookup_join(
        clauses, _build_champion_lists(postings, k), TERM_KEY, "query_id"
    )
    with_thresholds = materialize(_with_score_threshold(with_champions, k, quality))

    weight, threshold = F.col("weight"), F.col("bar")
    clauses_to_scan = with_thresholds.where(
        (F.col("size") > k) & (weight * F.col("weakest") > threshold)
    )
    extra_candidates = join_posting_lists(clauses_to_scan, postings).where(
        weight * F.col("impact") > threshold
    )
    champions = with_thresholds.select(
        "query_id", F.explode("champions").alias("doc_id")
    )
    candidates = champions.union(extra_candidates.select(QUERY_DOC_KEY)).distinct()
    candidate_postings = candidates.join(clauses, "query_id").join(
        postings, ["doc_id", *TERM_KEY]
    )
    return rank_hits(add_up(with_clause_score(candidate_postings)), k)


def estimate_total_hits(index: Index, requests: DataFrame) -> DataFrame:
    """Estimate the uncapped number of matching documents for each plain request.

    Builds one HyperLogLog sketch per term, then merges the sketches for each distinct set of terms.
    """
    plain_requests = materialize(
        requests.where(F.col("plain"))
        .select("request_id", F.sort_array(distinct_tokens("query")).alias("words"))
        .withColumn("query_id", hash_key("words"))
    )
    terms = plain_requests.select(
        "query_id", F.explode("words").alias("term")
    ).distinct()
    sketches = (
        prefilter_by_key_hash(index.in_field(DEFAULT_FIELD).postings, terms, ["term"])
        .groupBy("term")
        .agg(
            F.hll_sketch_agg("doc_id", SKETCH_LG_K).alias("sketch"),
            F.count("*").alias("df"),
        )
    )
    # Clamp the estimate: the true total lies between the max and the sum of document frequencies.
    estimate = F.hll_sketch_estimate(F.hll_union_agg("sketch"))
    clamped_estimate = F.least(F.greatest(estimate, F.max("df")), F.sum("df"))
    totals = (
        lookup_join(terms, sketches, ["term"], "query_id")
        .groupBy("query_id")
        .agg(F.count("*").alias("known_terms"), clamped_estimate.alias("approx_total"))
    )
    request_totals = fan_out_results(plain_requests, totals, ["query_id"], how="left")
    return request_totals.select("request_id", "known_terms", "approx_total").fillna(0)
