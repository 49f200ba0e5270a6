"""Batch search over a DataFrame of queries, with one function per query type.

Each function takes distinct ``query_id`` and ``query`` rows, runs the queries that match its
syntax, and returns ``query_id``, ``doc_id``, ``score`` and ``rank`` for the top ``k`` hits of each.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factatlas.functions.text import Analyser
from factatlas.operators.documents import DEFAULT_FIELD
from factatlas.operators.index import Index
from factatlas.search import dictionary, forms, spelling
from factatlas.search.compound import compound_hits
from factatlas.search.phrases import phrase_matches
from factatlas.search.ranking import (
    QUERY_DOC_KEY,
    TOP_K,
    rank_hits,
    top_matches_for_terms,
)
from factatlas.search.syntax import query_clauses
from factatlas.skew.joins import lookup_join
from factatlas.sources.workspace import materialize

# "All except" queries first check CANDIDATE_FACTOR * k documents, which is nearly always enough.
CANDIDATE_FACTOR = 20
# Hard limit on the candidate count, because candidates are collected into arrays and broadcast.
MAX_CANDIDATES = 100_000


def _filter_content_queries(queries: DataFrame, syntax: str) -> DataFrame:
    return forms.filter_by_syntax(queries, syntax).withColumn(
        "field", F.lit(DEFAULT_FIELD)
    )


def keyword_terms(
    queries: DataFrame, field: str = DEFAULT_FIELD, analyser: Analyser = Analyser.WORDS
) -> DataFrame:
    """Tokenize queries into one row per distinct term, with its query frequency as ``boost``."""
    term_count = F.size("words") - F.size(F.array_remove("words", F.col("term")))
    return (
        queries.select("query_id", analyser.tokens("query").alias("words"))
        .withColumn("term", F.explode(F.array_distinct("words")))
        .select(
            "query_id", F.lit(field).alias("field"), "term", term_count.alias("boost")
        )
    )


def keyword_hits(
    index: Index, queries: DataFrame, k: int = TOP_K, field: str = DEFAULT_FIELD
) -> DataFrame:
    """Rank documents matching any keyword (``port crown``) by BM25. Operators are not parsed."""
    return top_matches_for_terms(
        index.in_field(field), keyword_terms(queries, field, index.analyser), k
    )


def field_hits(index: Index, queries: DataFrame, k: int = TOP_K) -> DataFrame:
    """``capital:mira`` or ``capital:(port mira)``: one field, with its own statistics."""
    terms = forms.filter_by_syntax(queries, forms.FIELD).select(
        "query_id",
        forms.extract_field_name().alias("field"),
        F.explode(index.analyser.tokens(F.substring_index("query", ":", -1))).alias(
            "term"
        ),
        F.lit(1).alias("boost"),
    )
    return top_matches_for_terms(index, terms, k)


def _explode_query_parts(queries: DataFrame, syntax: str) -> DataFrame:
    return _filter_content_queries(queries, syntax).withColumn(
        "piece", F.explode(F.split("query", " +"))
    )


def boosted_hits(index: Index, queries: DataFrame, k: int = TOP_K) -> DataFrame:
    """Run queries with per-term boosts (``port^2 crown``)."""
    word, boost = (F.get(F.split("piece", r"\^"), i) for i in (0, 1))
    terms = _explode_query_parts(queries, forms.BOOSTED).select(
        "query_id",
        "field",
        F.lower(word).alias("term"),
        F.coalesce(boost.try_cast("double"), F.lit(1)).alias("boost"),
    )
    return top_matches_for_terms(index.in_field(DEFAULT_FIELD), terms, k)


def _sum_boolean_scores(scores: DataFrame) -> DataFrame:
    is_allowed = (F.count_if("is_required") == F.max("required")) & ~F.bool_or(
        "negated"
    )
    return (
        scores.groupBy(QUERY_DOC_KEY)
        .agg(F.sum("score").alias("score"), is_allowed.alias("is_allowed"))
        .where(F.col("is_allowed"))
        .drop("is_allowed")
    )


def boolean_hits(index: Index, queries: DataFrame, k: int = TOP_K) -> DataFrame:
    """Run boolean queries with required, optional and prohibited terms (``+port mira -crown``)."""
    terms = _explode_query_parts(queries, forms.BOOLEAN).select(
        "query_id",
        "field",
        F.lower(F.ltrim("piece", F.lit("+-"))).alias("term"),
        F.lit(1).alias("boost"),
        F.col("piece").startswith("-").alias("negated"),
        F.col("piece").startswith("+").alias("is_required"),
        F.regexp_count("query", F.lit(r"\+")).alias("required"),
    )
    return top_matches_for_terms(
        index.in_field(DEFAULT_FIELD), terms, k, _sum_boolean_scores
    )


def syntax_hits(index: Index, queries: DataFrame, k: int = TOP_K) -> DataFrame:
    """Run queries that combine any query types in this module. Malformed queries return no hits."""
    return compound_hits(index, materialize(query_clauses(queries)), k)


def grouped_hits(index: Index, queries: DataFrame, k: int = TOP_K) -> DataFrame:
    """``(port OR mira) AND NOT crown``: nested groups, each of only AND or only OR."""
    clauses = query_clauses(forms.filter_by_syntax(queries, forms.GROUPED)).where(
        F.col("uniform")
    )
    return compound_hits(index.in_field(DEFAULT_FIELD), materialize(clauses), k)


def parse_phrases(queries: DataFrame, syntax: str, analyser: Analyser) -> DataFrame:
    """Parse quoted queries matching ``syntax`` into ``words`` and ``slop`` on the content field."""
    return _filter_content_queries(queries, syntax).select(
        "query_id",
        "field",
        analyser.tokens(F.substring_index("query", '"', 2)).alias("words"),
        F.regexp_extract("query", r"~([0-9]+)\z", 1).try_cast("double").alias("slop"),
    )


def _quoted_hits(index: Index, queries: DataFrame, syntax: str, k: int) -> DataFrame:
    phrases = parse_phrases(queries, syntax, index.analyser)
    matches = phrase_matches(index.in_field(DEFAULT_FIELD), phrases)
    return rank_hits(matches.select(*QUERY_DOC_KEY, "score"), k)


def phrase_hits(index: Index, queries: DataFrame, k: int = TOP_K) -> DataFrame:
    """Run exact phrase queries (``"port mira"``), which match adjacent terms in order."""
    return _quoted_hits(index, queries, forms.PHRASE, k)


def near_hits(index: Index, queries: DataFrame, k: int = TOP_K) -> DataFrame:
    """Run proximity queries (``"port mira"~2``). Transposing two terms requires a slop of 2."""
    return _quoted_hits(index, queries, forms.NEAR, k)


def _pattern_hits(index: Index, patterns: DataFrame, k: int) -> DataFrame:
    matching_docs = dictionary.regex_holders(index.in_field(DEFAULT_FIELD), patterns, k)
    return matching_docs.withColumn("score", F.lit(1.0))


def wildcard_hits(index: Index, queries: DataFrame, k: int = TOP_K) -> DataFrame:
    """Run wildcard queries (``por*``, ``m?ra``). All hits score 1; leading wildcards are not allowed."""
    regex = dictionary.wildcard_as_regex("query")
    return _pattern_hits(
        index,
        _filter_content_queries(queries, forms.WILDCARD).withColumn("regex", regex),
        k,
    )


def regex_hits(index: Index, queries: DataFrame, k: int = TOP_K) -> DataFrame:
    """Match terms against a regular expression (``/p.*t/``). All hits score 1."""
    regex = F.btrim("query", F.lit("/"))
    return _pattern_hits(
        index,
        _filter_content_queries(queries, forms.REGEX).withColumn("regex", regex),
        k,
    )


def word_part_hits(index: Index, queries: DataFrame, k: int = TOP_K) -> DataFrame:
    """Match longer terms containing a substring of 3+ characters (``land``). All hits score 1."""
    regex = F.format_string(".+%1$s.*|%1$s.+", F.lower("query"))
    return _pattern_hits(
        index,
        _filter_content_queries(queries, forms.SUBSTRING).withColumn("regex", regex),
        k,
    )


def range_hits(index: Index, queries: DataFrame, k: int = TOP_K) -> DataFrame:
    """Run lexicographic term range queries (``name:[a TO c}``). All hits score 1."""
    ranges = forms.filter_by_syntax(queries, forms.RANGE).withColumns(
        {"field": forms.extract_field_name(), **forms.parse_range_bounds("query")}
    )
    return dictionary.range_holders(index, ranges, k).withColumn("score", F.lit(1.0))


def parse_fuzzy_queries(queries: DataFrame) -> DataFrame:
    """Parse fuzzy queries into a ``word`` on the content field and its maximum ``edits``."""
    word, max_edits = (F.get(F.split("query", "~"), i) for i in (0, 1))
    return _filter_content_queries(queries, forms.FUZZY).select(
        "query_id",
        "field",
        F.lower(word).alias("word"),
        F.coalesce(max_edits.try_cast("int"), F.lit(spelling.MAX_EDITS)).alias("edits"),
    )


def fuzzy_hits(
    index: Index, queries: DataFrame, k: int = TOP_K, swaps: bool = False
) -> DataFrame:
    """Expand fuzzy queries (``mirra~1``) to the closest terms and score those as regular keywords.

    With ``swaps``, transposing two adjacent characters counts as one edit instead of two.
    """
    index = index.in_field(DEFAULT_FIELD)
    words = parse_fuzzy_queries(queries).withColumn("boost", F.lit(1))
    return top_matches_for_terms(index, spelling.fuzzy_terms(index, words, swaps), k)


def _get_lowest_doc_ids(index: Index, count: int) -> DataFrame:
    """Return the ``count`` lowest ``doc_id`` values with their zero-based position as ``place``."""
    sorted_ids = F.sort_array(F.collect_list("doc_id")).alias("ids")
    lowest_ids = (
        index.docs.select("doc_id").orderBy("doc_id").limit(count).agg(sorted_ids)
    )
    return materialize(lowest_ids.select(F.posexplode("ids").alias("place", "doc_id")))


def all_except_hits(index: Index, queries: DataFrame, k: int = TOP_K) -> DataFrame:
    """Return the first ``k`` documents with no excluded term (``*:* -crown``). All hits score 1.

    The hits are nearly always among the lowest document IDs, so those candidates are checked
    first. Queries with fewer than ``k`` hits among them fall back to a search of the full index.
    """
    index = index.in_field(DEFAULT_FIELD)
    num_candidates = min(CANDIDATE_FACTOR * k, MAX_CANDIDATES)
    candidates = F.broadcast(_get_lowest_doc_ids(index, num_candidates))
    positions_by_term = (
        index.postings.join(candidates, "doc_id")
        .groupBy("term")
        .agg(F.collect_list("place").alias("places"))
    )
    all_positions = F.sequence(F.lit(0), F.lit(num_candidates - 1))
    remaining_positions = F.array_except(
        all_positions, F.flatten(F.collect_list("places"))
    )
    excluded_terms = forms.filter_by_syntax(queries, forms.ALL_EXCEPT).withColumn(
        "term", F.explode_outer(F.array_distinct(index.analyser.tokens("query")))
    )
    first_pass = materialize(
        lookup_join(excluded_terms, positions_by_term, ["term"], "query_id", "left")
        .groupBy("query_id", "query")
        .agg(F.slice(remaining_positions, 1, k).alias("free"))
    )
    has_enough_hits = F.size("free") == k
    hits = (
        first_pass.where(has_enough_hits)
        .select("query_id", F.posexplode("free").alias("before", "place"))
        .join(candidates, "place")
        .select(
            *QUERY_DOC_KEY,
            F.lit(1.0).alias("score"),
            (F.col("before") + 1).alias("rank"),
        )
    )
    fallback_queries = first_pass.where(~has_enough_hits).drop("free")
    return (
        hits
        if fallback_queries.isEmpty()
        else hits.unionByName(syntax_hits(index, fallback_queries, k))
    )
