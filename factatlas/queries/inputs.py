"""Input loaders for the named queries, and helpers that flatten their results."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factatlas.operators import articles as article_steps
from factatlas.operators.documents import (
    DEFAULT_FIELD,
    article_documents,
    country_documents,
)
from factatlas.operators.extraction import extract_page_records
from factatlas.operators.index import Index
from factatlas.operators.indexing import build_index
from factatlas.plans.indexing import index_for_queries
from factatlas.profiles import COUNTRY, Profile
from factatlas.schemas import FACTS
from factatlas.search.requests import deduplicate_requests
from factatlas.sources.index_files import build_skipping_tables, read_index, write_index
from factatlas.sources.tables import read_table, repartition_small_scan
from factatlas.sources.workspace import new_scratch_path

CONTENT_ONLY = (DEFAULT_FIELD,)


def _read_raw_pages(spark: SparkSession, tables: str) -> DataFrame:
    return repartition_small_scan(read_table(spark, tables, "wiki_pages"), "id")


def pages(spark: SparkSession, tables: str) -> DataFrame:
    """Load the dump's pages with a flattened schema, including duplicates."""
    return article_steps.flatten_pages(_read_raw_pages(spark, tables))


def load_articles(spark: SparkSession, tables: str) -> DataFrame:
    """Load the pages that have both a title and text, including duplicates."""
    return article_steps.select_articles(_read_raw_pages(spark, tables))


def load_country_articles(spark: SparkSession, tables: str) -> DataFrame:
    """Load the country articles, including duplicates."""
    return article_steps.filter_by_profile(load_articles(spark, tables))


def load_dump_records(
    spark: SparkSession, tables: str, profile: Profile = COUNTRY
) -> DataFrame:
    """Extract one record per dump article that matches the profile."""
    return article_steps.drop_duplicate_pages(
        extract_page_records(pages(spark, tables), profile)
    )


def revisions(spark: SparkSession, tables: str) -> DataFrame:
    """Load the page revisions made since the dump, including duplicates."""
    return repartition_small_scan(
        read_table(spark, tables, "page_revisions"), "revision_id"
    )


def records(spark: SparkSession, tables: str) -> DataFrame:
    """Load the typed country records to be indexed, including duplicates."""
    return read_table(spark, tables, "country_records")


def documents(spark: SparkSession, tables: str) -> DataFrame:
    """Build search documents from the country records."""
    return country_documents(repartition_small_scan(records(spark, tables), "title"))


def requests(spark: SparkSession, tables: str, *extra_columns: str) -> DataFrame:
    """Load, deduplicate and parse the search requests."""
    return deduplicate_requests(
        read_table(spark, tables, "search_requests"), *extra_columns
    )


def saved_searches(spark: SparkSession, tables: str) -> DataFrame:
    """Load the saved full-text searches as ``query_id`` and ``query`` columns."""
    return read_table(spark, tables, "saved_searches").toDF("query_id", "query")


def build_country_index(
    spark: SparkSession, tables: str, fields: Sequence[str] = CONTENT_ONLY
) -> Index:
    """Build a temporary, single-job index over the given fields of the country documents."""
    return build_index(documents(spark, tables), fields)


def save_country_index(
    spark: SparkSession, tables: str, fields: Sequence[str] = CONTENT_ONLY
) -> str:
    """Save an index with all fields stored and the given ones searchable, and return its path."""
    path = new_scratch_path(spark, "country-index")
    write_index(documents(spark, tables), path, fields)
    return path


def build_index_with_auxiliary_tables(spark: SparkSession, tables: str) -> Index:
    """Save and return a content index with trigrams and score upper bounds, regardless of size."""
    path = save_country_index(spark, tables)
    if read_index(spark, path).trigrams is None:
        build_skipping_tables(spark, path)
    return read_index(spark, path)


def build_article_index(spark: SparkSession, tables: str, queries: DataFrame) -> Index:
    """Build a temporary, single-job full-text index of all articles for the given queries."""
    return index_for_queries(article_documents(load_articles(spark, tables)), queries)


def stringify_array_column(
    df: DataFrame, column: str = "languages", separator: str = "; "
) -> DataFrame:
    """Convert an array column to a delimited string."""
    return df.withColumn(
        column, F.array_join(F.col(column).cast("ARRAY<STRING>"), separator)
    )


def flatten_title_groups(numbered_records: DataFrame) -> DataFrame:
    """Flatten the output of ``group_by_title``."""
    record_no = F.col("record_no").cast("int")
    return stringify_array_column(
        numbered_records.select("title", record_no, "record_count", "page_id", *FACTS)
    )
