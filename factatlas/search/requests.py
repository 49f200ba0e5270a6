"""Parse and answer requests such as ``-cap euro``: a flag selecting the output field, and a query."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factatlas.functions.columns import hash_key, lookup_value
from factatlas.skew.joins import lookup_join
from factatlas.sources.tables import coalesce_if_small

# Output field for each flag. Flags never change which field is searched.
ANSWER_FIELDS = {
    "": "country_name",
    "-country": "country_name",
    "-cap": "capital",
    "-curr": "currency",
    "-lang": "languages",
    "-gdp": "gdp",
    "-area": "area",
    "-pop": "population",
    "-all": "content",
}
EXIT_LINE = "-exit"
ERROR_STATUSES = ("empty", "unknown_flag", "no_query")

# Matches a special character, a boolean operator, or a word that starts with a hyphen.
QUERY_SYNTAX_PATTERN = (
    r"""[+!(){}\[\]^"~*?:\\/&|]|(?<![^ ])(?:(?:AND|OR|NOT)(?![^ ])|-)"""
)


def parse_requests(requests: DataFrame) -> DataFrame:
    """Parse ``input_line`` into ``flag``, ``query``, ``answer_field``, ``status`` and ``plain``.

    ``status`` is ``ok``, ``exit`` or one of ``ERROR_STATUSES``. ``plain`` is true for valid requests
    without query syntax. ``query_id`` is a hash key shared by requests with the same query.
    """
    line = F.col("input_line")
    flag = F.when(line != "", F.substring_index(line, " ", 1))
    query_text = F.trim(F.get(F.split(line, " ", 2), 1))
    status = (
        F.when(F.isnull("flag"), "empty")
        .when(line == EXIT_LINE, "exit")
        .when(F.isnull("answer_field"), "unknown_flag")
        .when(F.isnull("query"), "no_query")
        .otherwise("ok")
    )
    return (
        requests.withColumns(
            {"flag": flag, "query": F.when(query_text != "", query_text)}
        )
        .withColumn("answer_field", lookup_value(ANSWER_FIELDS, "flag"))
        .withColumn("status", status)
        .withColumn(
            "plain",
            (F.col("status") == "ok") & ~F.col("query").rlike(QUERY_SYNTAX_PATTERN),
        )
        .withColumn("query_id", hash_key("query"))
    )


def deduplicate_requests(requests: DataFrame, *extra_columns: str) -> DataFrame:
    """Deduplicate on ``request_id``, ``input_line`` and ``extra_columns``, then parse."""
    return parse_requests(
        requests.select("request_id", "input_line", *extra_columns).distinct()
    )


def filter_valid_requests(requests: DataFrame) -> DataFrame:
    """Return the parsed requests that have a known flag and a query."""
    return requests.where(F.col("status") == "ok")


def distinct_queries(requests: DataFrame) -> DataFrame:
    """Return distinct ``query_id`` and ``query`` rows, so repeated queries run only once."""
    queries = coalesce_if_small(requests).select("query").distinct()
    return queries.select(hash_key("query").alias("query_id"), "query")


def fan_out_results(
    requests: DataFrame,
    results: DataFrame,
    join_keys: Sequence[str],
    rows_per_request: int = 1,
    how: str = "inner",
    count: int = 0,
) -> DataFrame:
    """Join each request to its query's results, of which there are at most ``rows_per_request``.

    Requests for a hot query are spread across tasks. If ``count``, the number of requests, is
    given, task size is bounded.
    """
    return lookup_join(
        requests,
        results,
        join_keys,
        "request_id",
        how,
        rows_per_request,
        count * rows_per_request,
    )


def project_answer(df: DataFrame, flag: str | None = None) -> DataFrame:
    """Add ``answer`` from the stored field selected by ``flag`` or each row's ``answer_field``."""
    if flag is None:
        fields = sorted(set(ANSWER_FIELDS.values()))
        cases = (
            F.when(F.col("answer_field") == field, F.col(field)) for field in fields
        )
        return df.withColumn("answer", F.coalesce(*cases))
    if flag not in ANSWER_FIELDS:
        valid_flags = ", ".join(filter(None, ANSWER_FIELDS))
        raise ValueError(f"Unknown flag {flag!r}; use one of {valid_flags}.")
    return df.withColumn("answer", F.col(ANSWER_FIELDS[flag]))


def drop_empty_answers(df: DataFrame) -> DataFrame:
    """Drop hits with a null or empty answer. They are not replaced, so ranks can have gaps."""
    return df.where(F.col("answer") != "")
