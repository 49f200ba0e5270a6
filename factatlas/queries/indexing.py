"""Queries for search documents, tokens, postings, statistics and saved indexes."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from factatlas.operators import index_reports, indexing
from factatlas.operators.documents import COUNTRY_FIELDS, to_fields
from factatlas.plans.indexing import index_articles, index_records
from factatlas.queries import inputs
from factatlas.search.bm25 import idf, impact
from factatlas.sources.index_files import read_index
from factatlas.sources.index_tables import IndexTables
from factatlas.sources.workspace import new_scratch_path


def build_search_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Build a search document with nine text fields from the first record of each title."""
    return inputs.documents(spark, tables)


def tokenize_fields(spark: SparkSession, tables: str) -> DataFrame:
    """Tokenize every document field, returning one row per token with its position."""
    return indexing.tokenize(to_fields(inputs.documents(spark, tables)))


def build_postings(spark: SparkSession, tables: str) -> DataFrame:
    """Build postings per field, term and document, with frequency, field length and positions."""
    return inputs.stringify_array_column(
        indexing.build_document_postings(inputs.documents(spark, tables)),
        "positions",
        ",",
    )


def term_statistics(spark: SparkSession, tables: str) -> DataFrame:
    """Return the term dictionary with the frequencies and IDF weights used for ranking."""
    index = inputs.build_country_index(spark, tables, COUNTRY_FIELDS)
    return index.term_stats.withColumn("idf", idf(index))


def term_trigrams(spark: SparkSession, tables: str) -> DataFrame:
    """Return the saved trigram index, which maps trigrams to the content terms containing them."""
    return inputs.build_index_with_auxiliary_tables(spark, tables).trigrams.select(
        "trigram", "term", "df"
    )


def posting_weights(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document as a sparse vector of BM25 weights, read from bucketed tables."""
    bucketed_tables = IndexTables(spark, f"countries_{uuid.uuid4().hex}")
    index = inputs.build_country_index(spark, tables)
    bucketed_tables.write(index, new_scratch_path(spark, "index-tables"))
    weight = (idf(index) * impact(index)).alias("weight")
    weights = bucketed_tables.postings_with_stats().select("doc_id", "term", weight)
    bucketed_tables.forget()
    return weights


def field_statistics(spark: SparkSession, tables: str) -> DataFrame:
    """Report document counts, vocabulary size and length statistics per field."""
    return index_reports.build_field_report(inputs.documents(spark, tables))


def rebuild_saved_index(spark: SparkSession, tables: str) -> DataFrame:
    """Index the dump's records, overwrite the index with newer ones and report its documents."""
    path = new_scratch_path(spark, "country-index")
    index_records(inputs.load_dump_records(spark, tables), path)
    index_records(inputs.records(spark, tables), path)
    return index_reports.build_document_report(read_index(spark, path)).select(
        "doc_id", "country_name", "content", "indexed_fields", "postings", "tokens"
    )


def index_article_text(spark: SparkSession, tables: str) -> DataFrame:
    """Save a full-text index and list its terms, each with the article where it occurs most."""
    path = new_scratch_path(spark, "article-index")
    index_articles(inputs.load_articles(spark, tables), path)
    return index_reports.build_term_report(read_index(spark, path)).drop("field")
