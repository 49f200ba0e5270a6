"""Search query log analytics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factatlas.functions.text import tokens
from factatlas.operators.documents import DEFAULT_FIELD
from factatlas.operators.index import Index
from factatlas.skew.joins import lookup_join
from factatlas.sources.workspace import materialize


def build_query_report(index: Index, requests: DataFrame) -> DataFrame:
    """Report each plain query's frequency, first and last request time, and whether it has hits.

    Queries with the same token sequence are grouped together. The parsed requests must include
    ``session_id`` and ``requested_at``.
    """
    query_stats = materialize(
        requests.where(F.col("plain"))
        .groupBy(F.array_join(tokens("query"), " ").alias("normal_query"))
        .agg(
            F.count("*").alias("requests"),
            F.count_distinct("session_id").alias("sessions"),
            F.min("requested_at").alias("first_at"),
            F.max("requested_at").alias("last_at"),
        )
    )
    query_terms = query_stats.withColumn(
        "term", F.explode(F.array_distinct(F.split("normal_query", " ")))
    )
    indexed_terms = index.in_field(DEFAULT_FIELD).term_stats.select("term", "df")
    return (
        lookup_join(query_terms, indexed_terms, ["term"], "normal_query", "left")
        .groupBy(*query_stats.columns)
        .agg(
            F.count_if((F.col("term") != "") & F.isnull("df")).alias("unknown_terms"),
            (F.count("df") > 0).alias("has_hits"),
        )
    )
