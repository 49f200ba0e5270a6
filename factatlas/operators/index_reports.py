"""Index statistics reports by document, term and field."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factatlas.functions.text import tokens
from factatlas.operators.documents import COUNTRY_FIELDS, to_fields
from factatlas.operators.index import TERM_KEY, Index
from factatlas.operators.indexing import is_first_posting_in_field
from factatlas.sources.tables import single_row_df


def build_document_report(index: Index) -> DataFrame:
    """Return every stored document with its counts of indexed fields, postings and tokens."""
    counts = index.postings.groupBy("doc_id").agg(
        F.count_if(is_first_posting_in_field()).alias("indexed_fields"),
        F.count("*").alias("postings"),
        F.sum("tf").alias("tokens"),
    )
    return index.docs.join(counts, "doc_id", "left").fillna(0, counts.columns)


def build_term_report(index: Index) -> DataFrame:
    """Return frequencies per field and term, and the lowest ``doc_id`` with the maximum ``tf``."""
    # Aggregating in two stages keeps all aggregates numeric, which avoids a sort-based aggregation.
    counts_by_tf = index.postings.groupBy(*TERM_KEY, "tf").agg(
        F.count("*").alias("docs"), F.min("doc_id").alias("doc_id")
    )
    return counts_by_tf.groupBy(*TERM_KEY).agg(
        F.sum("docs").alias("df"),
        F.sum(F.col("docs") * F.col("tf")).alias("total_tf"),
        F.max("tf").alias("max_tf"),
        F.max_by("doc_id", "tf").alias("top_doc_id"),
    )


def build_field_report(
    docs: DataFrame, fields: Sequence[str] = COUNTRY_FIELDS
) -> DataFrame:
    """Return document, term, posting and length statistics per field, including all-null fields."""
    all_fields = single_row_df(docs.sparkSession).select(
        F.explode(F.lit(list(fields))).alias("field")
    )
    exploded_terms = F.posexplode_outer(F.array_distinct("words")).alias(
        "place", "term"
    )
    # Count each stored value once: on its first term, or on the null term if it has no tokens.
    dl = F.when(F.zeroifnull("place") == 0, F.col("length"))
    stats_by_term = (
        to_fields(docs, fields)
        .withColumn("words", tokens("value"))
        .withColumn("length", F.size("words").cast("long"))
        .select("field", "length", exploded_terms)
        .unionByName(all_fields, allowMissingColumns=True)
        .groupBy(*TERM_KEY)
        .agg(
            F.count(dl).alias("stored_docs"),
            F.count_if(dl > 0).alias("n"),
            F.count("term").alias("postings"),
            F.zeroifnull(F.sum(dl)).alias("tokens"),
            F.max(dl).alias("max_dl"),
        )
    )
    return stats_by_term.groupBy("field").agg(
        F.sum("stored_docs").alias("stored_docs"),
        F.sum("n").alias("n"),
        F.count("term").alias("terms"),
        F.sum("postings").alias("postings"),
        F.sum("tokens").alias("tokens"),
        F.try_divide(F.sum("tokens"), F.sum("n")).alias("avgdl"),
        F.nullifzero(F.max("max_dl")).alias("max_dl"),
    )
