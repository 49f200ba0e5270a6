"""Prefix filtering on each document's rarest shingles (Xiao, Wang, Lin and Yu, 2008).

Sort all shingles by ascending document frequency. If two sets share ``n`` shingles, the rarest
shared one is followed by at least ``n - 1`` others in each set. At threshold ``t``, similar sets
share at least a fraction ``t`` of the larger set and ``2t / (1 + t)`` of the smaller. So some
shingle is in both the smaller set's *indexing prefix* (``leads``) and the larger set's *probing
prefix*. Boilerplate shingles are too frequent to appear in an indexing prefix.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from factatlas.llm.batches import Columns, map_batches, iter_text_chunks
from factatlas.llm.hyperminhash import ShingleSets
from factatlas.llm.tile_comparison import Similarity
from factatlas.skew.hot_keys import HotKeys
from factatlas.sources.workspace import materialize


def _explode_shingles(texts: DataFrame, shingle_words: int) -> DataFrame:
    def extract_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for chunk in iter_text_chunks(batches):
            shingle_sets = ShingleSets.of(chunk["text"], shingle_words)
            yield {
                "doc_id": np.repeat(chunk["doc_id"].to_numpy(), shingle_sets.sizes),
                "size": np.repeat(shingle_sets.sizes, shingle_sets.sizes),
                "shingle": np.concatenate(list(shingle_sets.each())).view(np.int64),
            }

    return map_batches(
        texts, extract_shingles, "doc_id BIGINT, size BIGINT, shingle BIGINT"
    )


def _join_shared_shingles(df: DataFrame, shingle_stats_df: DataFrame) -> DataFrame:
    """Join rows to the stats of shingles whose document frequency (``holders``) is above 1."""
    shared_df = materialize(shingle_stats_df.where(F.col("holders") > 1))
    return HotKeys.by_share(shared_df, ["shingle"], counts="holders").join(
        df, shared_df, "doc_id"
    )


def build_prefix_candidate_groups(
    texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return candidate groups of distinct documents as ``pivot``, ``doc_id`` and ``only_probes``.

    Any pair that meets the similarity threshold shares a pivot where at most one is probe-only.
    """
    shingles_df = materialize(_explode_shingles(texts, similarity.shingle_words))
    (numerator, denominator), doc_freq, size = (
        similarity.ratio,
        F.count("*").alias("holders"),
        F.col("size"),
    )
    freq_desc_window = Window.partitionBy("doc_id").orderBy(
        F.desc("holders"), "shingle"
    )
    prefix_df = materialize(
        _join_shared_shingles(shingles_df, shingles_df.groupBy("shingle").agg(doc_freq))
        .withColumn("nth", F.row_number().over(freq_desc_window).cast("long"))
        .where(denominator * F.col("nth") >= numerator * size)
        .withColumn(
            "leads", (denominator + numerator) * F.col("nth") >= 2 * numerator * size
        )
        .select("shingle", "doc_id", "leads")
    )
    pivot = F.min(F.when(F.col("leads"), F.col("doc_id"))).alias("pivot")
    return (
        _join_shared_shingles(
            prefix_df, prefix_df.groupBy("shingle").agg(pivot, doc_freq).dropna()
        )
        .groupBy("pivot", "doc_id")
        .agg((~F.bool_or("leads")).alias("only_probes"))
    )
