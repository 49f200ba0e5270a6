"""Single-query search functions that take plain Python arguments.

Each search returns all its *hits* as rows of ``doc_id`` and ``score``, so they can be boosted and
combined to any depth before ``top_hits`` applies a limit. Query terms are pushed down to the
Parquet scan as literals, so most of a persisted index is never read.
"""

from collections import Counter
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from factatlas.functions.columns import lookup_value
from factatlas.functions.text import Analyser
from factatlas.operators.documents import DEFAULT_FIELD
from factatlas.operators.index import Index, prune_documents_to_hits, is_worth_pruning
from factatlas.search import dictionary, spelling
from factatlas.search.bm25 import idf, round_score, get_posting_lists
from factatlas.search.phrases import phrase_matches
from factatlas.search.ranking import TOP_K
from factatlas.search.skipping import best_by_blocks
from factatlas.search.unspaced import word_hits
from factatlas.sources.tables import single_row_df
from factatlas.sources.workspace import materialize


def _build_query_df(index: Index, field: str, **columns: Column) -> DataFrame:
    """Build a single-row query DataFrame from the search arguments."""
    base_df = single_row_df(index.spark).toDF("query_id")
    return base_df.withColumns({"field": F.lit(field), **columns})


def tokenize_query(
    spark: SparkSession, text: str, analyser: Analyser = Analyser.WORDS
) -> list[str]:
    """Tokenize a query in Spark, for consistency with document tokenization."""
    return single_row_df(spark).select(analyser.tokens(F.lit(text))).first()[0]


def _with_constant_score(hits: DataFrame) -> DataFrame:
    return hits.select("doc_id", F.lit(1.0).alias("score"))


def _get_term_weights(index: Index, terms: Sequence[str]) -> DataFrame:
    """Broadcast each term's ``weight``. The index must be filtered to ``terms`` to keep it small."""
    weight = lookup_value(Counter(terms), "term", "INT") * idf(index)
    return F.broadcast(index.term_stats.select("term", weight.alias("weight")))


def _weighted_hits(index: Index, weights: DataFrame) -> DataFrame:
    postings_by_doc = get_posting_lists(index).join(weights, "term").groupBy("doc_id")
    return postings_by_doc.agg(F.sum(F.col("weight") * F.col("impact")).alias("score"))


def _term_hits(index: Index, field: str, terms: Sequence[str]) -> DataFrame:
    index = index.in_field(field).with_terms(terms)
    return _weighted_hits(index, _get_term_weights(index, terms))


def _phrase_hits(index: Index, field: str, text: str, slop: int | None) -> DataFrame:
    index = index.in_field(field).with_terms(
        tokenize_query(index.spark, text, index.analyser)
    )
    tokens = index.analyser.tokens(F.lit(text))
    query = _build_query_df(index, field, words=tokens, slop=F.lit(slop).cast("double"))
    return phrase_matches(index, query).select("doc_id", "score")


def search_field(index: Index, field: str, text: str) -> DataFrame:
    """Find documents with any query term in ``field``, scored by BM25 with its statistics."""
    return _term_hits(index, field, tokenize_query(index.spark, text, index.analyser))


def search_terms(index: Index, text: str) -> DataFrame:
    """Find documents with any query term in their content. Repeating a term adds to its weight."""
    return search_field(index, DEFAULT_FIELD, text)


def search_phrase(index: Index, field: str, text: str) -> DataFrame:
    """Find documents containing the exact phrase."""
    return _phrase_hits(index, field, text, None)


def search_near(index: Index, field: str, text: str, slop: int) -> DataFrame:
    """Run a proximity search, matching the phrase within ``slop`` position moves."""
    return _phrase_hits(index, field, text, slop)


def search_wildcard(index: Index, field: str, pattern: str) -> DataFrame:
    """Find documents with a term matching the pattern: ``*`` is any text, ``?`` one character."""
    prefix = pattern.lower().replace("?", "*").partition("*")[0]
    if not prefix:
        raise ValueError("A wildcard pattern must start with a plain character.")
    query = _build_query_df(
        index, field, regex=dictionary.wildcard_as_regex(F.lit(pattern))
    )
    return _with_constant_score(
        dictionary.regex_holders(index.in_field(field).with_prefix(prefix), query)
    )


def search_regex(index: Index, field: str, pattern: str) -> DataFrame:
    """Find documents with a term that fully matches a Java regular expression."""
    query = _build_query_df(index, field, regex=F.lit(pattern))
    return _with_constant_score(dictionary.regex_holders(index.in_field(field), query))


def search_fuzzy(
    index: Index,
    field: str,
    term: str,
    edits: int = spelling.MAX_EDITS,
    swaps: bool = False,
) -> DataFrame:
    """Expand ``term`` to at most 50 nearest terms by edit distance and score matches by BM25.

    With ``swaps``, transposing two adjacent characters counts as one edit instead of two.
    """
    if not 0 <= edits <= spelling.MAX_EDITS:
        raise ValueError(f"edits must be from 0 to {spelling.MAX_EDITS}.")
    nearest_terms = (
        index.in_field(field)
        .term_stats.withColumn(
            "distance", spelling.distance_from(F.lower(F.lit(term)), swaps)
        )
        .where(F.col("distance") <= edits)
        .orderBy("distance", "term")
        .take(spelling.MAX_FUZZY_TERMS)
    )
    return _term_hits(index, field, [row.term for row in nearest_terms])


def search_range(
    index: Index, field: str, low: str, high: str, inclusive: bool = True
) -> DataFrame:
    """Find documents with a term in the range. Comparison is lexicographic, even for numbers."""
    term = F.col("term")
    low = low.lower()
    high = high.lower()
    is_in_range = term.between(low, high) if inclusive else (term > low) & (term < high)
    return _with_constant_score(
        index.in_field(field).where(is_in_range).postings
    ).distinct()


def search_all(index: Index) -> DataFrame:
    """Match all documents, including those with no tokens."""
    return _with_constant_score(index.docs)


def boost_hits(hits: DataFrame, weight: float) -> DataFrame:
    """Multiply each hit's score by ``weight``."""
    return hits.withColumn("score", F.col("score") * weight)


def search_boolean(
    must: Sequence[DataFrame] = (),
    should: Sequence[DataFrame] = (),
    must_not: Sequence[DataFrame] = (),
) -> DataFrame:
    """Combine the hits of boolean clauses in one shuffle, summing their scores.

    ``should`` is optional when there is a ``must``. ``must_not`` clauses alone match nothing.
    """
    clauses_by_role = {"must": must, "should": should, "must_not": must_not}
    tagged_hits = [
        hits.select("doc_id", "score", F.lit(name).alias("role"))
        for name, clauses in clauses_by_role.items()
        for hits in clauses
    ]
    if not tagged_hits:
        raise ValueError("A boolean search needs at least one clause.")
    role = F.col("role")
    is_satisfied = (F.count_if(role == "must") == len(must)) & ~F.bool_or(
        role == "must_not"
    )
    return (
        reduce(DataFrame.union, tagged_hits)
        .groupBy("doc_id")
        .agg(F.sum("score").alias("score"), is_satisfied.alias("is_satisfied"))
        .where(F.col("is_satisfied"))
        .drop("is_satisfied")
    )


def top_hits(hits: DataFrame, k: int = TOP_K) -> DataFrame:
    """Return the top ``k`` hits with ``rank`` and ``hit_count``; break ties by lowest ``doc_id``."""
    sorted_hits = F.sort_array(
        F.collect_list(F.struct(-F.col("score"), "doc_id", "score"))
    )
    return (
        hits.select("doc_id", round_score(F.col("score")).alias("score"))
        .orderBy(F.desc("score"), "doc_id")
        .limit(k)
        .agg(sorted_hits.alias("best"), F.count("*").alias("hit_count"))
        .select("hit_count", F.posexplode("best").alias("before", "hit"))
        .select(
            (F.col("before") + 1).alias("rank"), "hit.doc_id", "hit.score", "hit_count"
        )
    )


def best_hits(
    index: Index, text: str, k: int = TOP_K, field: str = DEFAULT_FIELD
) -> DataFrame:
    """Return the ``top_hits`` of ``search_field``, skipping blocks if ``index.ceilings`` is set."""
    terms = tokenize_query(index.spark, text, index.analyser)
    index = index.in_field(field).with_terms(terms)
    weights = _get_term_weights(index, terms)

    def get_top_k(subindex: Index) -> DataFrame:
        return top_hits(_weighted_hits(subindex, weights), k)

    return (
        get_top_k(index)
        if index.ceilings is None
        else best_by_blocks(index, weights, get_top_k, k)
    )


def best_word_hits(
    index: Index, text: str, k: int = TOP_K, field: str = DEFAULT_FIELD
) -> DataFrame:
    """Like ``best_hits``, but multi-token words, as in Chinese, must match in full."""
    return top_hits(
        word_hits(index, _build_query_df(index, field, query=F.lit(text)), k, field), k
    )


def fetch_documents(hits: DataFrame, docs: DataFrame) -> DataFrame:
    """Join hits to their stored fields, avoiding a full document scan when there are few hits."""
    if is_worth_pruning(docs):
        hits = materialize(hits)
        docs = prune_documents_to_hits(docs, hits)
    return hits.join(docs, "doc_id")


def count_hits(hits: DataFrame) -> DataFrame:
    """Return one row with the hit count, which is at most ``k`` after ``top_hits``."""
    return hits.agg(F.count("*").alias("hit_count"))
