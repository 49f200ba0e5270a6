"""Fuzzy and proximity search ranked by closeness. Each hit includes its minimum ``distance``.

``batch`` ignores distance when scoring fuzzy and proximity matches. Here a transposition counts
as one edit, and closer spellings and tighter phrase matches score higher.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from factatlas.operators.documents import DEFAULT_FIELD
from factatlas.operators.index import TERM_KEY, Index
from factatlas.search import batch, forms
from factatlas.search.bm25 import idf, get_posting_lists
from factatlas.search.phrases import phrase_matches
from factatlas.search.ranking import QUERY_DOC_KEY, TOP_K, rank_hits, top_matches
from factatlas.search.spelling import MAX_FUZZY_TERMS, WORD, close_terms
from factatlas.skew.joins import lookup_join, prefilter_by_key_hash
from factatlas.skew.topk import top_k_per_group
from factatlas.sources.workspace import materialize

FUZZY_TERM_KEY = [*WORD, "edits"]


def _find_similar_terms(index: Index, words: DataFrame) -> DataFrame:
    """Expand each query to similar terms with ``distance``, ``weight`` and posting list ``size``.

    Similarity is one minus the edit distance divided by the length of the shorter string. All
    expansions of a word share their maximum document frequency, so rare misspellings get no IDF
    advantage.
    """
    similarity = 1 - F.col("distance") / F.least(F.length("word"), F.length("term"))
    candidate_terms = (
        close_terms(index, words, swaps=True)
        .join(words.select(FUZZY_TERM_KEY).distinct(), WORD)
        .where(F.col("distance") <= F.col("edits"))
        .withColumn("likeness", F.greatest(similarity, F.lit(0.0)))
    )
    top_terms = (
        top_k_per_group(
            candidate_terms,
            FUZZY_TERM_KEY,
            [F.desc("likeness"), "term"],
            MAX_FUZZY_TERMS,
        )
        .withColumns(
            {
                "size": F.col("df"),
                "df": F.max("df").over(Window.partitionBy(FUZZY_TERM_KEY)),
            }
        )
        .withColumn("weight", F.col("likeness") * idf(index))
    )
    query_terms = lookup_join(
        words, top_terms, FUZZY_TERM_KEY, "query_id", matches_each=MAX_FUZZY_TERMS
    )
    return materialize(
        query_terms.select("query_id", *TERM_KEY, "distance", "weight", "size")
    )


def search_fuzzy_by_similarity(
    index: Index, words: DataFrame, k: int = TOP_K
) -> DataFrame:
    """Return the top ``k`` hits for rows of ``query_id``, ``field``, ``word`` and maximum ``edits``."""
    terms = _find_similar_terms(index, words.where(F.col("word") != ""))
    posting_lists = get_posting_lists(index.pruned_for(terms))
    hits = materialize(top_matches(terms.drop("distance"), posting_lists, k))
    return (
        hits.join(terms, "query_id")
        .join(
            prefilter_by_key_hash(posting_lists, terms, TERM_KEY),
            ["doc_id", *TERM_KEY],
            "left_semi",
        )
        .groupBy(*QUERY_DOC_KEY, "rank", "score")
        .agg(F.min("distance").alias("distance"))
    )


def search_phrases_by_proximity(
    index: Index, phrases: DataFrame, k: int = TOP_K
) -> DataFrame:
    """Return the top ``k`` proximity hits, where ``distance`` is the minimum slop needed to match."""
    return rank_hits(
        phrase_matches(index, phrases, by_closeness=True).drop("starts"), k
    )


def closest_hits(index: Index, queries: DataFrame, k: int = TOP_K) -> DataFrame:
    """Run fuzzy (``uero~1``) and proximity (``"port mira"~2``) queries, with input as in ``batch``."""
    index = index.in_field(DEFAULT_FIELD)
    fuzzy_hits = search_fuzzy_by_similarity(
        index, batch.parse_fuzzy_queries(queries), k
    )
    phrases = batch.parse_phrases(queries, forms.NEAR, index.analyser)
    return fuzzy_hits.unionByName(search_phrases_by_proximity(index, phrases, k))
