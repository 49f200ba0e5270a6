"""Block-max pruning for a single top-k keyword search.

A block's ``ceiling`` is an upper bound on its document scores: the sum of each query term's maximum
score in that block. Blocks are scanned in descending order of this bound, in a few growing batches.
After each batch, blocks that cannot outrank the current ``k``-th hit are pruned. The result is
exact, including ties.
"""

import logging
from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from factatlas.functions.columns import in_id_blocks
from factatlas.limits import LITERAL_TERMS
from factatlas.operators.index import Index
from factatlas.operators.shortcuts import block_id, current_impact_upper_bound
from factatlas.search.bm25 import impact, round_score
from factatlas.sources.workspace import materialize

log = logging.getLogger(__name__)

# Number of blocks in the first batch, and the growth factor for each subsequent batch.
INITIAL_BLOCKS = 2
BLOCK_GROWTH_FACTOR = 8
# Exceeds the floating-point error from summing a query's scores in a different order.
ROUNDING_MARGIN = 1e-9


def _get_block_max_scores(index: Index, weights: DataFrame) -> DataFrame:
    """Compute each block's score upper bound, scanning postings for terms with no stored bound."""
    terms = {row.term for row in weights.collect()}
    bounded_terms = {
        row.term for row in index.ceilings.select("term").distinct().collect()
    }
    stored_bounds = index.ceilings.select(
        "term", "block", current_impact_upper_bound(index).alias("impact")
    )
    scanned_impacts = index.with_terms(terms - bounded_terms).postings.select(
        "term", block_id(index), impact(index)
    )
    upper_bound = round_score(
        F.sum(F.col("weight") * F.col("impact")) + ROUNDING_MARGIN
    )
    return materialize(
        stored_bounds.union(scanned_impacts)
        .groupBy("term", "block")
        .agg(F.max("impact").alias("impact"))
        .join(weights, "term")
        .groupBy("block")
        .agg(upper_bound.alias("ceiling"))
    )


def _is_competitive_block(hit: Row, index: Index) -> Column:
    """Check if a block may contain a higher score than ``hit``, or a tie with a lower ``doc_id``."""
    may_win_tie = F.col("block") < (hit.doc_id >> index.block_bits)
    return (F.col("ceiling") > hit.score) | (
        (F.col("ceiling") == hit.score) & may_win_tie
    )


def best_by_blocks(
    index: Index, weights: DataFrame, get_top_k: Callable[[Index], DataFrame], k: int
) -> DataFrame:
    """Return the result of ``get_top_k(index)``, scanning only competitive blocks.

    ``index`` must have ``ceilings`` and be filtered to the query terms. ``weights`` holds each
    ``term`` and its ``weight``, and ``get_top_k`` ranks the top ``k`` documents of any subset of the
    index. Falls back to scanning all postings for the terms if the blocks to read exceed the query
    plan's literal limit, as happens with several common terms that rarely co-occur.
    """
    candidate_blocks = _get_block_max_scores(index, weights)
    scanned_blocks = []
    hits = None
    batch_size = INITIAL_BLOCKS
    max_blocks = LITERAL_TERMS.of(index.spark)
    while batch := candidate_blocks.orderBy(F.desc("ceiling"), "block").take(
        batch_size
    ):
        scanned_blocks += [row.block for row in batch]
        if len(scanned_blocks) > max_blocks:
            return get_top_k(index)
        block_postings = index.postings.where(
            in_id_blocks("doc_id", scanned_blocks, index.block_bits)
        )
        hits = materialize(get_top_k(replace(index, postings=block_postings)))
        candidate_blocks = candidate_blocks.where(
            ~in_id_blocks("block", scanned_blocks)
        )
        batch_size = batch_size * BLOCK_GROWTH_FACTOR
        if kth_hit := hits.where(F.col("rank") == k).first():
            candidate_blocks = candidate_blocks.where(
                _is_competitive_block(kth_hit, index)
            )
    log.info("The best hits lie in %d blocks.", len(scanned_blocks))
    return get_top_k(index) if hits is None else hits
