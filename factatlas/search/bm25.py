"""BM25 scoring (Robertson and Zaragoza, 2009), factored into term weight times posting impact."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factatlas.functions.columns import lookup_value
from factatlas.operators.index import TERM_KEY, Index
from factatlas.skew.joins import lookup_join

K1 = 1.2
B = 0.75
# Scores are rounded to six decimal places before ranking.
SCORE_SCALE = 1e6


def idf(index: Index) -> Column:
    """Compute the inverse document frequency from ``df`` and ``field``. Always positive."""
    doc_counts = {field: stats.docs for field, stats in index.field_stats.items()}
    num_docs = lookup_value(doc_counts, "field", "DOUBLE")
    doc_freq = F.col("df")
    return F.ln(1 + (num_docs - doc_freq + 0.5) / (doc_freq + 0.5))


def avg_field_length(index: Index) -> Column:
    """Return the average token count of the row's ``field``, over documents with tokens in it."""
    avg_lengths = {
        field: stats.tokens / stats.docs
        for field, stats in index.field_stats.items()
        if stats.docs
    }
    return lookup_value(avg_lengths, "field", "DOUBLE")


def impact(index: Index, k1: Column | float = K1, b: Column | float = B) -> Column:
    """Compute the saturated ``tf``, normalized by field length ``dl``. Ranges from 0 to 1."""
    tf = F.col("tf")
    return tf / (tf + k1 * (1 - b + b * F.col("dl") / avg_field_length(index)))


def round_score(score: Column) -> Column:
    """Round a score to six decimal places, avoiding the per-row string conversion of ``round``."""
    return F.rint(score * SCORE_SCALE) / SCORE_SCALE


def get_posting_lists(index: Index) -> DataFrame:
    """Return the postings with columns ``field``, ``term``, ``doc_id`` and ``impact``."""
    return index.postings.select(*TERM_KEY, "doc_id", impact(index).alias("impact"))


def add_term_weights(index: Index, terms: DataFrame) -> DataFrame:
    """Add ``weight`` and posting list ``size`` to (``query_id``, ``field``, ``term``, ``boost``) rows.

    Terms missing from the index are dropped, as is ``boost``. Other columns are preserved.
    """
    return (
        lookup_join(
            terms, index.term_stats.select(*TERM_KEY, "df"), TERM_KEY, "query_id"
        )
        .withColumn("weight", F.col("boost") * idf(index))
        .withColumnRenamed("df", "size")
        .drop("boost")
    )
