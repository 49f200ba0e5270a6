"""Answer search requests by returning the requested field of each hit.

Request DataFrames are the output of ``deduplicate_requests``. Each distinct query is executed
once, and its results are fanned out to all requests with that query.
"""

from collections.abc import Callable
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from factatlas.functions.columns import lookup_value
from factatlas.operators.index import Index, prune_documents_to_hits
from factatlas.search import batch, forms, single
from factatlas.search.compound import compound_hits
from factatlas.search.ranking import TOP_K
from factatlas.search.requests import (
    ANSWER_FIELDS,
    distinct_queries,
    drop_empty_answers,
    fan_out_results,
    parse_requests,
    project_answer,
    filter_valid_requests,
)
from factatlas.search.syntax import query_clauses
from factatlas.skew.joins import lookup_join
from factatlas.sources.tables import single_row_df, coalesce_if_small
from factatlas.sources.workspace import materialize

# Requests with the same values in these columns get the same answers.
ANSWER_KEY = ["query_id", "answer_field"]
ANSWER_COLUMNS = ["rank", "doc_id", "country_name", "answer", "score", "hit_count"]
# Bit flag for each answer field.
FIELD_BITS = {
    field: 1 << n for n, field in enumerate(sorted(set(ANSWER_FIELDS.values())))
}

BatchSearch = Callable[[Index, DataFrame, int], DataFrame]


def _distinct_answer_keys(requests: DataFrame) -> DataFrame:
    return coalesce_if_small(requests).select(ANSWER_KEY).distinct()


def _with_hit_count(hits: DataFrame) -> DataFrame:
    return hits.withColumn(
        "hit_count", F.count("*").over(Window.partitionBy("query_id"))
    )


def _count_rows(materialized_df: DataFrame) -> int:
    return coalesce_if_small(materialized_df).count()


def _with_answer(
    index: Index, hits: DataFrame, id_column: str, how: str = "inner"
) -> DataFrame:
    """Look up the value of ``answer_field`` in each hit's document."""
    # Materialize first so Spark knows the size of the hits and, if they are small, avoids shuffling the documents.
    hits = materialize(hits)
    docs = prune_documents_to_hits(index.docs, hits)
    # The join key is skewed: the same few documents rank highest in all queries for a common word.
    return project_answer(
        lookup_join(hits, docs, ["doc_id"], id_column, how, count=_count_rows(hits))
    )


def _join_non_empty_answers(
    index: Index, requests: DataFrame, hits: DataFrame, k: int
) -> DataFrame:
    """Join materialized requests to hits from ``_with_hit_count``, keeping non-empty answers."""
    # Fetch the document text last to avoid shuffling a copy of it for every hit.
    request_hits = fan_out_results(
        requests, hits, ["query_id"], k, count=_count_rows(requests)
    ).drop("query_id")
    return drop_empty_answers(_with_answer(index, request_hits, "request_id"))


def _with_field_bitmask(index: Index) -> Index:
    """Wrap each posting's ``doc_id`` in a struct with ``filled``, a bitmask of non-empty fields.

    Ties are still broken by document ID. Testing the mask against ``FIELD_BITS`` shows which
    fields a hit can answer without a document lookup.
    """
    bitmask = sum(
        F.when(F.col(field) != "", bit).otherwise(0)
        for field, bit in FIELD_BITS.items()
    )
    postings = index.postings.join(
        index.docs.select("doc_id", bitmask.alias("filled")), "doc_id"
    )
    tagged_postings = postings.withColumn("doc_id", F.struct("doc_id", "filled")).drop(
        "filled"
    )
    return replace(index, postings=tagged_postings)


def _summarize_answers(index: Index, plain_requests: DataFrame, k: int) -> DataFrame:
    """Return the ``hits`` and ``shown`` counts and the top answer per query and answer field."""
    hits = batch.keyword_hits(
        _with_field_bitmask(index), distinct_queries(plain_requests), k
    )
    # Pre-aggregate hits by field bitmask in the same task that ranked them.
    hits_by_bitmask = hits.groupBy("query_id", "doc_id.filled").agg(
        F.count("*").alias("hits"),
        F.min("rank").alias("rank"),
        F.min_by("doc_id.doc_id", "rank").alias("doc_id"),
        F.max("score").alias("score"),
    )
    has_answer = (
        F.col("filled").bitwiseAND(lookup_value(FIELD_BITS, "answer_field", "INT")) != 0
    )
    summaries = (
        hits_by_bitmask.join(_distinct_answer_keys(plain_requests), "query_id")
        .groupBy(ANSWER_KEY)
        .agg(
            F.sum("hits").alias("hits"),
            F.sum(F.when(has_answer, F.col("hits"))).alias("shown"),
            F.min(F.when(has_answer, F.struct("rank", "doc_id", "score"))).alias(
                "best"
            ),
        )
        .select(*ANSWER_KEY, "hits", "shown", "best.doc_id", "best.score")
    )
    return _with_answer(index, summaries, "query_id", "left").select(
        *summaries.columns, "answer"
    )


def hits_per_request(
    index: Index, requests: DataFrame, search_fn: BatchSearch, k: int = TOP_K
) -> DataFrame:
    """Run a ``factatlas.search.batch`` search function and return the hits per valid request."""
    valid_requests = materialize(
        filter_valid_requests(requests).select("request_id", "query_id", "query")
    )
    request_hits = fan_out_results(
        valid_requests,
        search_fn(index, distinct_queries(valid_requests), k),
        ["query_id"],
        k,
    )
    output_columns = ["request_id", "rank", "doc_id", "distance", "score"]
    return request_hits.select(
        [column for column in output_columns if column in request_hits.columns]
    )


def search_batch(index: Index, requests: DataFrame, k: int = TOP_K) -> DataFrame:
    """Return one row per plain request and hit with a non-empty answer."""
    plain_requests = materialize(
        requests.where(F.col("plain")).select("request_id", "query", *ANSWER_KEY)
    )
    hits = _with_hit_count(
        batch.keyword_hits(index, distinct_queries(plain_requests), k)
    )
    return _join_non_empty_answers(index, plain_requests.drop("query"), hits, k).select(
        "request_id", *ANSWER_COLUMNS
    )


def _materialize_requests(requests: DataFrame) -> DataFrame:
    """Materialize the requests with a surrogate key, ``row_no``, since request IDs may repeat."""
    row_no = F.monotonically_increasing_id().alias("row_no")
    return materialize(
        requests.select(row_no, "request_id", "status", "plain", "query", *ANSWER_KEY)
    )


def summarize_replies(index: Index, requests: DataFrame, k: int = TOP_K) -> DataFrame:
    """Return one row per request with its status, hit and answer counts, and top answer.

    The status ``ok`` becomes ``answered``, ``no_answer`` or ``not_plain``. Only plain requests
    are searched; the counts are null for all others.
    """
    requests = _materialize_requests(requests)
    is_plain = F.col("plain")
    summaries = _summarize_answers(index, requests.where(is_plain), k)
    status = (
        F.when(F.col("status") != "ok", F.col("status"))
        .when(~is_plain, "not_plain")
        .when(F.col("shown") > 0, "answered")
        .otherwise("no_answer")
    )
    return fan_out_results(requests, summaries, ANSWER_KEY, how="left").select(
        "request_id",
        status.alias("status"),
        F.when(is_plain, F.zeroifnull("hits")).alias("hit_count"),
        F.when(is_plain, F.zeroifnull("shown")).alias("shown_count"),
        "doc_id",
        "answer",
        "score",
    )


def answer_any_syntax(index: Index, requests: DataFrame, k: int = TOP_K) -> DataFrame:
    """Answer requests using the full query syntax, returning at least one row per request.

    An ``answered`` request has one row per non-empty answer. Any other request has a single row
    with status ``no_answer``, ``broken_syntax`` (with the reason in ``error``), or the parse
    status of its invalid input line.
    """
    requests = _materialize_requests(requests)
    valid_requests = filter_valid_requests(requests)
    # Plain and "all except" queries read the longest posting lists, so they have dedicated fast paths.
    is_plain = F.col("plain")
    is_all_except = forms.matches_syntax(forms.ALL_EXCEPT)
    clauses = materialize(
        query_clauses(
            distinct_queries(valid_requests.where(~is_plain & ~is_all_except))
        )
    )
    hit_dfs = (
        compound_hits(index, clauses, k),
        batch.keyword_hits(index, distinct_queries(valid_requests.where(is_plain)), k),
        batch.all_except_hits(index, distinct_queries(valid_requests), k),
    )
    hits = reduce(DataFrame.unionByName, map(_with_hit_count, hit_dfs))
    id_columns = ["row_no", "request_id"]
    answers = _join_non_empty_answers(
        index, valid_requests.select(*id_columns, *ANSWER_KEY), hits, k
    )
    answers = materialize(answers.select(*id_columns, *ANSWER_COLUMNS))

    syntax_errors = clauses.where(F.isnotnull("error")).select("query_id", "error")
    is_valid = F.col("status") == "ok"
    status = (
        F.when(~is_valid, F.col("status"))
        .when(F.isnotnull("error"), "broken_syntax")
        .otherwise("no_answer")
    )
    error = F.when(is_valid, F.col("error"))
    unanswered = (
        fan_out_results(requests, syntax_errors, ["query_id"], how="left")
        .join(answers.select("row_no").distinct(), "row_no", "left_anti")
        .select("request_id", status.alias("status"), error.alias("error"))
    )
    answered = answers.drop("row_no").withColumn("status", F.lit("answered"))
    return unanswered.unionByName(answered, allowMissingColumns=True)


def answer_line(index: Index, line: str, k: int = TOP_K) -> DataFrame:
    """Answer one input line, such as ``-cap euro``. Raise ``ValueError`` if it is invalid."""
    request_df = parse_requests(
        single_row_df(index.spark).select(F.lit(line).alias("input_line"))
    )
    request = request_df.first()
    if request.status != "ok":
        raise ValueError(f"Cannot answer {line!r}: {request.status.replace('_', ' ')}.")
    if request.plain:
        hits = single.best_hits(index, request.query, k)
    else:
        clauses = materialize(query_clauses(request_df.select("query_id", "query")))
        if error := clauses.agg(F.max("error")).first()[0]:
            raise ValueError(f"Cannot answer {line!r}: {error}.")
        hits = single.top_hits(compound_hits(index, clauses, k), k)
    top_docs = single.fetch_documents(hits, index.docs)
    return drop_empty_answers(project_answer(top_docs, request.flag)).select(
        ANSWER_COLUMNS
    )
