"""Schemas and helpers for training corpus tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from factatlas.skew.joins import broadcast_if_small
from factatlas.sources.tables import table_path
from factatlas.sources.workspace import materialize

CORPUS_TABLES = {
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    "labels": "doc_id BIGINT, quality INT, toxic INT",
    "benchmark": "item_id BIGINT, text STRING",
    "pages": "page_id BIGINT, url STRING, html STRING",
    "embeddings": "vec_id BIGINT, embedding ARRAY<FLOAT>, label INT",
}


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one of the ``CORPUS_TABLES`` with its declared schema."""
    return spark.read.schema(CORPUS_TABLES[name]).parquet(table_path(folder, name))


def text_or_empty(column: Column | str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return F.coalesce(column, F.lit(""))


def stored_size_bytes(column: Column | str = "text") -> Column:
    """Return the text's UTF-8 byte length plus one separator byte, so no document has size zero."""
    return F.octet_length(text_or_empty(column)).cast("long") + 1


def select_texts_with_id(docs: DataFrame, *extra_columns: str) -> DataFrame:
    """Select ``doc_id``, a non-null ``text`` and any extra columns for cross-document operators.

    Rows with a null ID are dropped, since results could not reference them.
    """
    return docs.where(F.isnotnull("doc_id")).select(
        F.col("doc_id").cast("long"), text_or_empty().alias("text"), *extra_columns
    )


def exclude_documents(docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    """Return, unchanged, the rows whose ``doc_id`` is non-null and not in a saved exclusion table."""
    excluded_ids = broadcast_if_small(excluded_docs.select("doc_id"))
    return docs.where(F.isnotnull("doc_id")).join(
        excluded_ids, docs["doc_id"] == excluded_ids["doc_id"], "left_anti"
    )


def deduplicate_texts_by_id(docs: DataFrame) -> DataFrame:
    """Apply ``select_texts_with_id`` and keep the max text per ID. Only duplicate IDs are shuffled."""
    texts = select_texts_with_id(docs)
    duplicate_ids = materialize(
        texts.groupBy("doc_id").count().where(F.col("count") > 1).drop("count")
    )
    if duplicate_ids.isEmpty():
        return texts
    duplicate_ids = broadcast_if_small(duplicate_ids)
    deduplicated = (
        texts.join(duplicate_ids, "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(F.max("text"))
    )
    return texts.join(duplicate_ids, "doc_id", "left_anti").union(deduplicated)
