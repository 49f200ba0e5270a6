"""Distributional term similarity and query expansion.

Each term is represented as a vector of its adjacent words, weighted by positive pointwise mutual
information (Levy, Goldberg and Dagan, 2015), and terms are compared by cosine similarity. The model
is a count-based table, so the vocabulary does not have to fit in a single machine's memory.
"""

import math

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factatlas.functions.columns import with_optimizer_barrier, slice_from
from factatlas.functions.text import tokens
from factatlas.learning import cosines
from factatlas.limits import TILE_ENTRIES
from factatlas.operators.index import TERM_KEY
from factatlas.search.bm25 import SCORE_SCALE
from factatlas.skew.hot_keys import HotKeys
from factatlas.skew.joins import lookup_join, prefilter_by_key_hash
from factatlas.skew.topk import top_k_per_group
from factatlas.sources.workspace import materialize

# The confidence weight is 0.5 at this many observations and approaches 1 as the count grows.
CONFIDENCE_PRIOR_COUNT = 1
# Smooths the context distribution, so that rare contexts do not get inflated weights.
CONTEXT_SMOOTHING = 0.75
# An expansion term's boost is this factor times its similarity.
EXPANSION_TERM_WEIGHT = 0.5
# Approximate number of query terms per tile.
WANTED_PER_TILE = 2_000
SIMILARITY_SCHEMA = (
    "term STRING, related_term STRING, similarity DOUBLE, shared_contexts BIGINT"
)


def _confidence_weight(observations: Column) -> Column:
    return observations / (observations + CONFIDENCE_PRIOR_COUNT)


def _count_contexts(texts: DataFrame, column: str) -> DataFrame:
    """Count co-occurrences of each ``term`` and ``context`` (an adjacent word and its side)."""

    def make_context_pair(term: str, side: str, neighbor: str) -> Column:
        return F.struct(
            F.col(term).alias("term"), F.concat(F.lit(side), neighbor).alias("context")
        )

    bigrams = F.inline_outer(F.arrays_zip("words", slice_from("words", 2)))
    context_pairs = F.array(
        make_context_pair("first", ">", "second"),
        make_context_pair("second", "<", "first"),
    )
    bigram_counts = materialize(
        texts.select(with_optimizer_barrier(tokens(column)).alias("words"))
        .select(bigrams.alias("first", "second"))
        .where(F.isnotnull("second"))
        .groupBy("first", "second")
        .count()
    )
    return bigram_counts.select(F.inline(context_pairs), "count")


def build_term_vectors(texts: DataFrame, column: str) -> DataFrame:
    """Build L2-normalized PPMI vectors as rows of ``term``, ``context`` and ``weight``."""
    counts = _count_contexts(texts, column)
    term_counts = counts.groupBy("term").agg(F.sum("count").alias("term_count"))
    context_masses = materialize(
        counts.groupBy("context").agg(
            (F.sum("count") ** CONTEXT_SMOOTHING).alias("mass")
        )
    )
    total_mass = context_masses.agg(F.sum("mass")).first()[0]
    pmi = F.ln(F.col("count") / F.col("term_count") * total_mass / F.col("mass"))

    with_term_count = lookup_join(counts, term_counts, ["term"], "context")
    weights = materialize(
        HotKeys.among(counts, ["context"])
        .join(with_term_count, context_masses, left_id="term")
        .select(
            "term",
            "context",
            (pmi * _confidence_weight(F.col("count"))).alias("weight"),
        )
        .where(F.col("weight") > 0)
    )
    norms = weights.groupBy("term").agg(
        F.sqrt(F.sum(F.col("weight") ** 2)).alias("length")
    )
    normalized_weight = (F.col("weight") / F.col("length")).alias("weight")
    return materialize(
        lookup_join(weights, norms, ["term"], "context").select(
            "term", "context", normalized_weight
        )
    )


def _partition_into_tiles(
    vectors: DataFrame, queries: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Partition both sides into tiles keyed by candidate ``shard`` and query ``block``.

    A shard receives only the query entries whose context it contains.
    """
    spark = vectors.sparkSession
    candidates = prefilter_by_key_hash(vectors, queries, ["context"])
    num_shards = max(math.ceil(candidates.count() / TILE_ENTRIES.of(spark)), 1)
    num_blocks = max(
        math.ceil(queries.select("term").distinct().count() / WANTED_PER_TILE), 1
    )
    candidates = candidates.withColumn(
        "shard", F.pmod(F.hash("term"), F.lit(num_shards))
    )
    queries = queries.withColumn("block", F.pmod(F.hash("term"), F.lit(num_blocks)))
    sides = (
        candidates.withColumn(
            "block", F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))
        ),
        queries.join(
            materialize(candidates.select("context", "shard").distinct()), "context"
        ),
    )
    return tuple(
        side.repartition(num_shards * num_blocks, "shard", "block") for side in sides
    )


def find_related_terms(
    vectors: DataFrame, query_terms: DataFrame, k: int = 3
) -> DataFrame:
    """Return the top ``k`` other terms by cosine ``similarity`` per ``term`` in ``query_terms``.

    Query terms are compared only with terms that share a context with them. Similarities based on
    few shared contexts are discounted. Nearly all terms share some frequent context, so dot
    products are computed within tiles and each tile emits only its top ``k`` per query term.
    """
    # Pickle the module by value, so executors do not need this package installed.
    cloudpickle.register_pickle_by_value(cosines)
    find_closest = cosines.closest_in_tile
    queries = materialize(vectors.join(query_terms, "term", "left_semi"))
    candidates, queries = (
        side.groupBy("shard", "block")
        for side in _partition_into_tiles(vectors, queries)
    )
    similarities = candidates.cogroup(queries).applyInArrow(
        lambda left, right: find_closest(
            left, right, k, CONFIDENCE_PRIOR_COUNT, SCORE_SCALE
        ),
        SIMILARITY_SCHEMA,
    )
    return top_k_per_group(
        similarities, ["term"], [F.desc("similarity"), "related_term"], k
    )


def expand_query_terms(terms: DataFrame, related_terms: DataFrame) -> DataFrame:
    """Add related terms to rows of ``query_id``, ``field``, ``term`` and ``boost``.

    An expansion term has a lower boost than any original query term. It records its source term in
    ``origin``, along with its ``similarity`` to that term.
    """
    expansions = terms.join(related_terms, "term").select(
        "query_id",
        "field",
        F.col("related_term").alias("term"),
        (EXPANSION_TERM_WEIGHT * F.col("similarity")).alias("boost"),
        F.col("term").alias("origin"),
        "similarity",
    )
    return (
        terms.unionByName(expansions, allowMissingColumns=True)
        .groupBy("query_id", *TERM_KEY)
        .agg(F.max(F.struct("boost", "origin", "similarity")).alias("strongest"))
        .select("query_id", *TERM_KEY, "strongest.*")
    )
