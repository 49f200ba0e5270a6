"""Ranking evaluation against relevance judgments, graded from 0 (irrelevant) to 3 (ideal).

Judgments have the columns ``query_text``, ``page_id``, ``grade`` and ``fold``.
"""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factatlas.functions.columns import hash_key
from factatlas.operators.documents import DEFAULT_FIELD
from factatlas.operators.index import TERM_KEY, Index
from factatlas.search.batch import keyword_hits, keyword_terms
from factatlas.search.bm25 import impact, round_score, add_term_weights
from factatlas.search.overlaps import other_key_columns, intersect_posting_lists
from factatlas.search.ranking import QUERY_DOC_KEY, top_matches
from factatlas.search.requests import distinct_queries
from factatlas.skew.joins import prefilter_by_key_hash
from factatlas.skew.topk import top_k_per_group
from factatlas.sources.tables import single_row_df
from factatlas.sources.workspace import materialize

EVAL_DEPTH = 10
MIN_RELEVANT_GAIN = 2
K1_GRID = (0.6, 1.2, 2.0)
B_GRID = (0.0, 0.4, 0.75, 1.0)
PARAM_COLUMNS = ["k1", "b"]


def _dcg() -> Column:
    return F.sum(F.col("gain") / F.log2(F.col("rank") + 1))


def _ndcg() -> Column:
    return F.try_divide(F.zeroifnull("dcg"), "ideal_dcg")


def aggregate_judgments(judgments: DataFrame) -> DataFrame:
    """Return the mean grade as ``gain`` per ``query`` and ``doc_id``, or null if none is valid.

    ``in_test`` is true if any of the pair's judgments, graded or not, is in the test fold.
    """
    grade = F.col("grade")
    return materialize(
        judgments.groupBy(
            F.col("query_text").alias("query"), F.col("page_id").alias("doc_id")
        )
        .agg(
            F.avg(F.when(grade.between(0, 3), grade)).alias("gain"),
            F.bool_or(F.col("fold") == "test").alias("in_test"),
        )
        .withColumn("query_id", hash_key("query"))
    )


def assign_query_splits(pairs: DataFrame) -> DataFrame:
    """Count graded pairs per query in ``aggregate_judgments`` output and flag test queries."""
    return pairs.groupBy("query_id", "query").agg(
        F.count("gain").alias("judged_pairs"), F.bool_or("in_test").alias("is_test")
    )


def compute_dcg_by(
    pairs: DataFrame, score_column: str, output_column: str
) -> DataFrame:
    """Compute each query's DCG with its pairs ranked by ``score_column`` descending."""
    ranked = top_k_per_group(
        pairs, ["query_id"], [F.desc(score_column), "doc_id"], EVAL_DEPTH
    )
    return ranked.groupBy("query_id").agg(_dcg().alias(output_column))


def _get_graded_queries(pairs: DataFrame) -> DataFrame:
    ideal_dcg = compute_dcg_by(pairs.where(F.isnotnull("gain")), "gain", "ideal_dcg")
    return assign_query_splits(pairs).join(ideal_dcg, "query_id")


def ranking_quality(index: Index, judgments: DataFrame) -> DataFrame:
    """Compute NDCG and reciprocal rank over the top ``EVAL_DEPTH`` hits of each graded query."""
    pairs = aggregate_judgments(judgments)
    first_relevant_rank = F.min(
        F.when(F.col("gain") >= MIN_RELEVANT_GAIN, F.col("rank"))
    )
    query_metrics = (
        keyword_hits(index, distinct_queries(pairs), EVAL_DEPTH)
        .join(pairs, QUERY_DOC_KEY)
        .groupBy("query_id")
        .agg(_dcg().alias("dcg"), first_relevant_rank.alias("first_relevant"))
    )
    return (
        _get_graded_queries(pairs)
        .join(query_metrics, "query_id", "left")
        .select(
            F.col("query").alias("query_text"),
            "judged_pairs",
            _ndcg().alias("ndcg"),
            F.zeroifnull(1 / F.col("first_relevant")).alias("reciprocal_rank"),
        )
    )


def _get_candidate_postings(index: Index, terms: DataFrame) -> DataFrame:
    """Return the postings that can affect any query's top hits under any BM25 parameters.

    Documents with the same ``tf`` and ``dl`` get the same score from a term. Beyond the first
    ``EVAL_DEPTH`` ties, a document can only be a top hit if it contains another term of the query.
    """
    postings = prefilter_by_key_hash(index.postings, terms, TERM_KEY).select(
        *TERM_KEY, "doc_id", "tf", "dl"
    )
    top_postings = top_k_per_group(
        postings, [*TERM_KEY, "tf", "dl"], ["doc_id"], EVAL_DEPTH
    ).drop("rank")
    query_terms = terms.select("query_id", *TERM_KEY)
    term_pairs = query_terms.join(
        query_terms.toDF("query_id", *other_key_columns(TERM_KEY)), "query_id"
    )
    with_impact = postings.withColumn("impact", F.struct("tf", "dl"))
    overlaps = intersect_posting_lists(
        with_impact, term_pairs.where(F.col("term") != F.col("other_term")), TERM_KEY
    )
    return materialize(
        top_postings.union(overlaps.select(*TERM_KEY, "doc_id", "impact.*")).distinct()
    )


def _search_param_grid(
    index: Index, queries: DataFrame, exploded_params: Column
) -> DataFrame:
    """Search with all parameter combinations in one batch, treating each as a separate index."""
    terms = materialize(
        add_term_weights(index, keyword_terms(queries, analyser=index.analyser))
    )
    clauses = terms.select("*", exploded_params).withColumn(
        "query_id", F.struct("query_id", *PARAM_COLUMNS)
    )
    key = [*TERM_KEY, *PARAM_COLUMNS]
    postings = (
        _get_candidate_postings(index, terms)
        .select("*", exploded_params)
        .select(*key, "doc_id", impact(index, F.col("k1"), F.col("b")).alias("impact"))
    )
    hits = top_matches(clauses, postings, EVAL_DEPTH, key=key, scope=PARAM_COLUMNS)
    return hits.select("query_id.*", "doc_id", "rank")


def _flag_best_params(metrics: DataFrame) -> DataFrame:
    """Flag the single combination with the best train NDCG. The grid easily fits in one row."""
    loss = F.coalesce(-F.col("train_ndcg"), F.lit(1))
    return (
        metrics.agg(
            F.sort_array(F.collect_list(F.struct(loss, *metrics.columns))).alias(
                "settings"
            )
        )
        .select(F.posexplode("settings").alias("place", "setting"))
        .select(
            *(f"setting.{c}" for c in metrics.columns),
            (F.col("place") == 0).alias("chosen"),
        )
    )


def tune_parameters(
    index: Index,
    judgments: DataFrame,
    k1_grid: Sequence[float] = K1_GRID,
    b_grid: Sequence[float] = B_GRID,
) -> DataFrame:
    """Compute mean train and test NDCG for each ``k1`` and ``b``; flag the best by train NDCG."""
    grid = (F.struct(F.lit(k1), F.lit(b)) for k1, b in product(k1_grid, b_grid))
    exploded_params = F.inline(F.array(*grid)).alias(*PARAM_COLUMNS)
    pairs = aggregate_judgments(judgments)
    query_metrics = (
        _search_param_grid(
            index.in_field(DEFAULT_FIELD), distinct_queries(pairs), exploded_params
        )
        .join(pairs, QUERY_DOC_KEY)
        .groupBy("query_id", *PARAM_COLUMNS)
        .agg(_dcg().alias("dcg"))
    )
    is_test = F.col("is_test")
    return _flag_best_params(
        _get_graded_queries(pairs)
        .select("*", exploded_params)
        .join(query_metrics, ["query_id", *PARAM_COLUMNS], "left")
        .unionByName(
            single_row_df(index.spark).select(exploded_params), allowMissingColumns=True
        )
        .groupBy(PARAM_COLUMNS)
        .agg(
            round_score(F.avg(F.when(~is_test, _ndcg()))).alias("train_ndcg"),
            round_score(F.avg(F.when(is_test, _ndcg()))).alias("test_ndcg"),
        )
    )
