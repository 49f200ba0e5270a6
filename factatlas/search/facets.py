"""Facet counts: the most frequent values of a stored field among all matches of a query.

Counting each query separately would scan a frequent term's posting list once per query. Instead,
matches are split into disjoint sets (``part_id``) shared across queries. Each distinct set is
counted once, as the documents containing its terms minus those assigned to another set.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factatlas.functions.columns import hash_key, slice_from
from factatlas.limits import SHORT_LIST
from factatlas.operators.documents import DEFAULT_FIELD
from factatlas.operators.index import Index
from factatlas.search.batch import keyword_terms
from factatlas.search.bm25 import add_term_weights
from factatlas.search.overlaps import intersect_posting_lists
from factatlas.search.ranking import MAX_SHARED_LISTS, join_posting_lists, top_matches
from factatlas.skew.joins import lookup_join, many_to_many_join, prefilter_by_key_hash
from factatlas.sources.workspace import materialize


def _split_into_disjoint_sets(index: Index, queries: DataFrame) -> DataFrame:
    """Split each query into sets of documents with an ``any_of`` term and no ``none_of`` term.

    The rare terms together form the first set. Each frequent term gets the documents that contain
    no higher-frequency term, so its set is independent of the query's rarer terms.
    """
    num_frequent = F.least(
        F.count_if(F.col("size") > SHORT_LIST.of(index.spark)), F.lit(MAX_SHARED_LISTS)
    )
    num_rare, last_pos = F.col("rare"), F.col("last")
    any_of = F.when(last_pos == num_rare, F.slice("terms", 1, num_rare)).otherwise(
        F.slice("terms", last_pos, 1)
    )
    none_of = slice_from("terms.term", last_pos + 1)
    return materialize(
        add_term_weights(index, keyword_terms(queries, analyser=index.analyser))
        .groupBy("query_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("size", "term"))).alias("terms"),
            F.greatest(F.count("*") - num_frequent, F.lit(1)).cast("int").alias("rare"),
        )
        .withColumn("last", F.explode(F.sequence(num_rare, F.size("terms"))))
        .select("query_id", any_of.alias("any_of"), none_of.alias("none_of"))
        .withColumn("part_id", hash_key("any_of", "none_of"))
    )


def _count_facets_per_set(index: Index, match_sets: DataFrame, facet: str) -> DataFrame:
    """Return the document ``count`` for each distinct ``part_id`` and facet value."""

    def to_count_deltas(matches: DataFrame, delta: int) -> DataFrame:
        deduplicated = matches.select("part_id", "doc_id", "impact").distinct()
        return deduplicated.select("part_id", "impact", F.lit(delta))

    is_single_term = (F.size("any_of") == 1).alias("is_alone")
    distinct_sets = match_sets.drop("query_id").distinct()
    set_terms = materialize(
        distinct_sets.select("part_id", "none_of", is_single_term, F.inline("any_of"))
    )
    postings = prefilter_by_key_hash(
        index.postings.select("term", "doc_id"), set_terms, ["term"]
    )
    facet_values = index.docs.select("doc_id", F.col(facet).alias("impact"))
    facet_postings = materialize(postings.join(facet_values, "doc_id"))

    # Aggregate each frequent term once, regardless of how many sets include it.
    term_counts = materialize(facet_postings.groupBy("term", "impact").count())
    single_term_counts = many_to_many_join(
        term_counts, set_terms.where("is_alone"), ["term"], "impact", "part_id"
    )
    multi_term_matches = join_posting_lists(
        set_terms.where("NOT is_alone"), facet_postings, ["term"], reader="part_id"
    )
    exclusion_pairs = set_terms.select(
        "part_id", "term", F.explode("none_of").alias("other_term")
    )
    overlaps = intersect_posting_lists(facet_postings, exclusion_pairs, ["term"])
    excluded_matches = many_to_many_join(
        overlaps, exclusion_pairs, ["term", "other_term"], "doc_id", "part_id"
    )
    return materialize(
        single_term_counts.select("part_id", "impact", "count")
        .union(to_count_deltas(multi_term_matches, 1))
        .union(to_count_deltas(excluded_matches, -1))
        .groupBy("part_id", F.col("impact").alias(facet))
        .agg(F.sum("count").alias("count"))
        .where(F.col("count") > 0)
    )


def facet_counts(
    index: Index, queries: DataFrame, facet: str = "currency", k: int = 10
) -> DataFrame:
    """Return the ``k`` most frequent values of a stored field among each plain query's matches.

    The output has ``query_id``, ``rank``, the facet value, its ``matches`` and the query's
    ``total_matches``. Matches with a null or empty value count only towards the total.
    """
    index = index.in_field(DEFAULT_FIELD)
    match_sets = _split_into_disjoint_sets(index, queries)
    counts = _count_facets_per_set(index, match_sets, facet)
    set_sizes = counts.groupBy("part_id").agg(
        F.count("*").alias("size"), F.sum("count").alias("matches")
    )
    query_sets = lookup_join(
        match_sets.select("query_id", "part_id"), set_sizes, ["part_id"], "query_id"
    )
    totals = query_sets.groupBy("query_id").agg(F.sum("matches").alias("total_matches"))

    # Reuse top-k search to sum and rank the counts, with sets as terms and values as documents.
    postings = counts.where(F.col(facet) != "").toDF("part_id", "doc_id", "impact")
    clauses = query_sets.drop("matches").withColumn("weight", F.lit(1))
    return (
        top_matches(clauses, postings, k, key=["part_id"])
        .withColumns({facet: F.col("doc_id"), "matches": F.round("score").cast("long")})
        .join(totals, "query_id")
        .select("query_id", "rank", facet, "matches", "total_matches")
    )
