"""Search queries over country facts, article text and generic plain-text corpora."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factatlas.operators.documents import COUNTRY_FIELDS
from factatlas.operators.indexing import build_partial_index
from factatlas.plans import answering
from factatlas.queries import inputs
from factatlas.search import (
    answers,
    batch,
    closeness,
    completions,
    evaluation,
    forms,
    single,
)
from factatlas.search.facets import facet_counts
from factatlas.search.numeric import numeric_range_hits
from factatlas.search.phrases import phrases_in_context
from factatlas.search.query_log import build_query_report
from factatlas.search.ranking import TOP_K
from factatlas.search.requests import (
    distinct_queries,
    fan_out_results,
    filter_valid_requests,
)
from factatlas.search.similarity import find_similar_documents
from factatlas.search.spelling import spelling_suggestions
from factatlas.sources.index_files import read_index
from factatlas.sources.tables import read_table, repartition_small_scan
from factatlas.sources.workspace import new_scratch_path

SAMPLE_LINE = "-cap zorvel"
SAMPLE_QUERY = "Zorvel crown, port CROWN"
COMMON_WORD = "language"


def dump_to_answers(
    spark: SparkSession, tables: str, line: str = SAMPLE_LINE
) -> DataFrame:
    """Extract, index and search end to end; by default, return the Zorvel countries' capitals."""
    path = new_scratch_path(spark, "dump-to-answers")
    return answering.answer_from_pages(inputs.pages(spark, tables), path, line)


def parse_search_requests(spark: SparkSession, tables: str) -> DataFrame:
    """Parse each input line into its flag, query, answer field and status."""
    return inputs.requests(spark, tables).drop("input_line", "query_id")


def answer_search_requests(spark: SparkSession, tables: str) -> DataFrame:
    """Return the requested field of the top 150 countries for each plain keyword request."""
    return answering.answer_requests(
        read_table(spark, tables, "search_requests"),
        inputs.save_country_index(spark, tables),
        new_scratch_path(spark, "answers"),
    )


def answer_full_syntax_requests(spark: SparkSession, tables: str) -> DataFrame:
    """Answer requests using the full query syntax, with a reason for each unanswered request."""
    return answering.answer_requests(
        read_table(spark, tables, "search_requests"),
        inputs.save_country_index(spark, tables, COUNTRY_FIELDS),
        new_scratch_path(spark, "answers"),
        any_syntax=True,
    )


def count_request_hits(spark: SparkSession, tables: str) -> DataFrame:
    """Count the hits per plain keyword request, and how many have a non-empty answer."""
    plain_requests = inputs.requests(spark, tables).where(F.col("plain"))
    summaries = answers.summarize_replies(
        inputs.build_country_index(spark, tables), plain_requests
    )
    return summaries.select("request_id", "hit_count", "shown_count")


def search_terms(
    spark: SparkSession, tables: str, query: str = SAMPLE_QUERY, k: int = TOP_K
) -> DataFrame:
    """Return the top k countries for a keyword query, ranked by BM25 on a saved index."""
    index = read_index(spark, inputs.save_country_index(spark, tables))
    top_docs = single.fetch_documents(single.best_hits(index, query, k), index.docs)
    return top_docs.select("rank", "doc_id", "country_name", "score")


def search_common_word(
    spark: SparkSession, tables: str, query: str = COMMON_WORD, k: int = TOP_K
) -> DataFrame:
    """Return the top k countries for a common term, pruning blocks that cannot reach the top k."""
    index = inputs.build_index_with_auxiliary_tables(spark, tables)
    top_docs = single.fetch_documents(single.best_hits(index, query, k), index.docs)
    return top_docs.select("rank", "doc_id", "country_name", "score")


def _hits(
    spark: SparkSession,
    tables: str,
    syntax_pattern: str,
    search_fn: answers.BatchSearch,
    fields: Sequence[str] = inputs.CONTENT_ONLY,
) -> DataFrame:
    requests = forms.filter_by_syntax(inputs.requests(spark, tables), syntax_pattern)
    return answers.hits_per_request(
        inputs.build_country_index(spark, tables, fields), requests, search_fn
    )


def search_field(spark: SparkSession, tables: str) -> DataFrame:
    """The hits of all requests like ``capital:mira``."""
    return _hits(spark, tables, forms.FIELD, batch.field_hits, COUNTRY_FIELDS)


def search_boolean(spark: SparkSession, tables: str) -> DataFrame:
    """Return hits for boolean queries, e.g. ``+port mira -crown``."""
    return _hits(spark, tables, forms.BOOLEAN, batch.boolean_hits)


def search_grouped_boolean(spark: SparkSession, tables: str) -> DataFrame:
    """The hits of all requests like ``(port OR mira) AND NOT crown``."""
    return _hits(spark, tables, forms.GROUPED, batch.grouped_hits)


def search_phrase(spark: SparkSession, tables: str) -> DataFrame:
    """Return hits for phrase queries, e.g. ``"port mira"``."""
    return _hits(spark, tables, forms.PHRASE, batch.phrase_hits)


def search_near(spark: SparkSession, tables: str) -> DataFrame:
    """Return hits for proximity queries, e.g. ``"port mira"~2``."""
    return _hits(spark, tables, forms.NEAR, batch.near_hits)


def search_wildcard(spark: SparkSession, tables: str) -> DataFrame:
    """Return hits for wildcard queries, e.g. ``por*`` or ``m?ra``."""
    return _hits(spark, tables, forms.WILDCARD, batch.wildcard_hits)


def search_regex(spark: SparkSession, tables: str) -> DataFrame:
    """Return hits for regex queries, e.g. ``/p.*t/``."""
    return _hits(spark, tables, forms.REGEX, batch.regex_hits)


def search_word_parts(spark: SparkSession, tables: str) -> DataFrame:
    """Return hits for single-word queries, matching the word as a substring of a longer term."""
    requests = forms.filter_by_syntax(inputs.requests(spark, tables), forms.SUBSTRING)
    index = inputs.build_index_with_auxiliary_tables(spark, tables)
    return answers.hits_per_request(index, requests, batch.word_part_hits)


def search_fuzzy(spark: SparkSession, tables: str) -> DataFrame:
    """Return hits for fuzzy queries, e.g. ``mirra~1``."""
    return _hits(spark, tables, forms.FUZZY, batch.fuzzy_hits)


def search_by_closeness(spark: SparkSession, tables: str) -> DataFrame:
    """Return hits for fuzzy (``uero~1``) or proximity (``"port mira"~2``) queries, closest first."""
    return _hits(spark, tables, f"{forms.FUZZY}|{forms.NEAR}", closeness.closest_hits)


def search_range(spark: SparkSession, tables: str) -> DataFrame:
    """Return hits for lexicographic range queries, e.g. ``name:[a TO c}``."""
    return _hits(spark, tables, forms.RANGE, batch.range_hits, COUNTRY_FIELDS)


def search_boosted(spark: SparkSession, tables: str) -> DataFrame:
    """Return hits for queries with boosted terms, e.g. ``port^2 crown``."""
    return _hits(spark, tables, forms.BOOSTED, batch.boosted_hits)


def search_all_except(spark: SparkSession, tables: str) -> DataFrame:
    """Return hits for match-all queries with exclusions, e.g. ``*:* -crown``."""
    return _hits(spark, tables, forms.ALL_EXCEPT, batch.all_except_hits)


def search_numeric_range(spark: SparkSession, tables: str) -> DataFrame:
    """Return the top hits by value for numeric range queries, e.g. ``gdp:[10 TO 20]``."""
    requests = forms.filter_by_syntax(
        filter_valid_requests(inputs.requests(spark, tables)), forms.NUMERIC_RANGE
    )
    hits = numeric_range_hits(inputs.records(spark, tables), distinct_queries(requests))
    return fan_out_results(requests, hits, ["query_id"], TOP_K).select(
        "request_id", "rank", "doc_id", "amount", "total_matches"
    )


def search_article_text(spark: SparkSession, tables: str) -> DataFrame:
    """Return the top 150 articles for each saved search, ranked by BM25 on the full text."""
    searches = inputs.saved_searches(spark, tables)
    index = inputs.build_article_index(spark, tables, searches)
    return single.fetch_documents(
        batch.keyword_hits(index, searches), index.docs
    ).select(F.col("query_id").alias("search_id"), "rank", "doc_id", "title", "score")


def search_article_phrases(spark: SparkSession, tables: str) -> DataFrame:
    """Run each saved search as an exact phrase query on the full text, with a snippet per hit."""
    searches = inputs.saved_searches(spark, tables)
    hits = phrases_in_context(
        inputs.build_article_index(spark, tables, searches), searches
    )
    return hits.withColumnRenamed("query_id", "search_id")


def search_text_corpus(
    spark: SparkSession, tables: str, query: str = "ther thon des", k: int = TOP_K
) -> DataFrame:
    """Return the top k hits for a query over a table of document IDs and plain text."""
    docs = repartition_small_scan(read_table(spark, tables, "documents"), "doc_id")
    index = build_partial_index(docs, ["text"], single.tokenize_query(spark, query))
    return single.top_hits(single.search_field(index, "text", query), k).drop(
        "hit_count"
    )


def search_facets(spark: SparkSession, tables: str) -> DataFrame:
    """Return the ten most frequent currencies across all matches of each plain keyword query."""
    queries = distinct_queries(inputs.requests(spark, tables).where(F.col("plain")))
    facets = facet_counts(inputs.build_country_index(spark, tables), queries)
    return queries.join(facets, "query_id").drop("query_id")


def similar_countries(spark: SparkSession, tables: str) -> DataFrame:
    """Return the five most similar countries for each country."""
    return find_similar_documents(inputs.build_country_index(spark, tables))


def suggest_spellings(spark: SparkSession, tables: str) -> DataFrame:
    """Suggest an indexed term for each out-of-vocabulary query word."""
    return spelling_suggestions(
        inputs.build_country_index(spark, tables), inputs.requests(spark, tables)
    )


def build_query_completions(
    spark: SparkSession, tables: str, k: int = completions.MAX_COMPLETIONS
) -> DataFrame:
    """Write and return the autocomplete table of the top k indexed terms per prefix."""
    path = new_scratch_path(spark, "completions")
    requests = inputs.requests(spark, tables, "session_id")
    completions.write_completions(
        inputs.build_country_index(spark, tables), requests, path, k
    )
    return completions.read_completions(spark, path)


def query_log_report(spark: SparkSession, tables: str) -> DataFrame:
    """Report how often each query is requested and which queries return no hits."""
    requests = inputs.requests(spark, tables, "session_id", "requested_at")
    return build_query_report(inputs.build_country_index(spark, tables), requests)


def evaluate_ranking(spark: SparkSession, tables: str) -> DataFrame:
    """Evaluate ranking quality per query against the relevance judgments."""
    judgments = read_table(spark, tables, "relevance_judgments")
    return evaluation.ranking_quality(
        inputs.build_country_index(spark, tables), judgments
    )


def tune_bm25(spark: SparkSession, tables: str) -> DataFrame:
    """Tune the BM25 parameters on the training queries and evaluate them on the test queries."""
    judgments = read_table(spark, tables, "relevance_judgments")
    return evaluation.tune_parameters(
        inputs.build_country_index(spark, tables), judgments
    )
