"""Two auxiliary tables that let searches skip most of a large index.

The *trigram* table maps each three-character sequence to the terms that contain it, for patterns
without a literal prefix. The *block-max* table stores a frequent term's maximum impact in each
*block*, a range of document ids shared by all terms. Neither affects search results.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factatlas.functions.outlines import trigrams
from factatlas.operators.index import TERM_KEY, Index
from factatlas.search.bm25 import impact, avg_field_length
from factatlas.skew.joins import prefilter_by_key_hash

# Only terms with more postings per block than this get block-max entries. Shorter posting lists
# are just as fast to scan in full.
MIN_POSTINGS_PER_BLOCK_MAX = 8


def term_trigrams(term_stats: DataFrame) -> DataFrame:
    """Return ``field``, ``trigram``, ``term`` and ``df`` for each distinct trigram of each term."""
    return term_stats.select(
        "field", F.explode(trigrams("term")).alias("trigram"), "term", "df"
    )


def plan_blocks(docs: DataFrame, docs_per_block: int) -> tuple[int, int]:
    """Return the number of low ``doc_id`` bits a block spans and the approximate block count.

    Unevenly distributed ids produce uneven blocks, so fewer blocks can be skipped.
    """
    count, min_id, max_id = docs.agg(
        F.count("*"), F.min("doc_id"), F.max("doc_id")
    ).first()
    block_width = (max_id - min_id + 1) * docs_per_block // count if count else 1
    return min(block_width.bit_length() - 1, 62), count // docs_per_block


def block_id(index: Index) -> Column:
    """Return the ``block`` that contains the row's ``doc_id``."""
    return F.shiftright(F.col("doc_id").cast("long"), index.block_bits).alias("block")


def compute_block_max_impacts(
    index: Index, postings: DataFrame, terms: DataFrame
) -> DataFrame:
    """Compute the maximum impact (``best_impact``) per ``block`` for the materialized ``terms``.

    Impacts depend on the average field length, which changes with updates, so ``avgdl`` is
    stored too.
    """
    return (
        prefilter_by_key_hash(postings, terms, TERM_KEY)
        .groupBy(*TERM_KEY, block_id(index))
        .agg(F.max(impact(index)).alias("best_impact"))
        .join(terms, list(TERM_KEY), "left_semi")
        .withColumn("avgdl", avg_field_length(index))
    )


def current_impact_upper_bound(index: Index) -> Column:
    """Return an upper bound on a block-max row's impact at the current average field length.

    The bound holds because no impact grows faster than the average field length.
    """
    return F.col("best_impact") * F.greatest(
        avg_field_length(index) / F.col("avgdl"), F.lit(1.0)
    )
