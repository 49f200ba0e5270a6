"""Approximate queries with known error bounds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factatlas.operators import sketches
from factatlas.operators.articles import drop_incomplete, drop_duplicate_pages_with_text
from factatlas.queries import inputs
from factatlas.search import estimates


def approx_vocabulary_size(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate term and posting counts per namespace, to size a full-text index in advance."""
    return sketches.estimate_vocabulary_sizes(
        drop_duplicate_pages_with_text(drop_incomplete(inputs.pages(spark, tables)))
    )


def approx_frequent_terms(spark: SparkSession, tables: str) -> DataFrame:
    """Find terms with at least 0.1% of all tokens: sources of skew and stop word candidates."""
    return sketches.estimate_frequent_terms(
        drop_duplicate_pages_with_text(inputs.load_articles(spark, tables))
    )


def approx_fact_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate population, area and GDP percentiles, to set range filters and detect outliers."""
    return sketches.estimate_fact_quantiles(inputs.records(spark, tables))


def approx_top_hits(spark: SparkSession, tables: str) -> DataFrame:
    """Return the approximate top 10 articles per saved search.

    Each hit scores at least 90% of the exact result at the same rank.
    """
    searches = inputs.saved_searches(spark, tables)
    hits = estimates.nearly_best_hits(
        inputs.build_article_index(spark, tables, searches), searches
    )
    return hits.select(F.col("query_id").alias("search_id"), "rank", "doc_id", "score")


def approx_total_hits(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate how many countries match each plain search request, without the 150-hit limit."""
    index = inputs.build_country_index(spark, tables)
    return estimates.estimate_total_hits(index, inputs.requests(spark, tables))
