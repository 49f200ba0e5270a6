"""Exact top-k document retrieval for batches of queries.

*Posting lists* are rows with a key, ``doc_id`` and ``impact``; usually the key is a field and a
term. A query is a set of *clauses*: rows with ``query_id``, a posting list key, that list's
``size`` and a ``weight``. A clause scores each document in its list as ``weight * impact``.

Joining clauses to posting lists costs query count times list size. That grows quadratically with
the data once common terms are searched, so large batches share the work on long lists:

1. Documents in a query's short lists are fully scored by probing its long lists.
2. The long lists, sorted by ascending size, form *suffixes*: (a, b, c), (b, c) and (c). Many
   queries share the same suffixes. Each distinct suffix (``tail_id``) is ranked once, as if it were
   a query, over the documents in its first list, keeping the top ``k``.
3. A query's hits are the top ``k`` among its fully scored documents and its suffixes' hits.

The result is exact. A document in none of the short lists has the same score in the query as in
the suffix that starts with the first list containing it. Additional clauses can only raise a score,
so if ``k`` documents outrank it in that suffix they also outrank it in the query, and no suffix
overestimates its score.

As a batch grows, more distinct suffixes start with the same long list. If reading it once per
suffix would cost more than a few passes over the postings, (a, b, c) is *split* into (a, b, c),
(a, c) and (a), and each is ranked only over the intersection of its first two lists. The same
argument then applies to the suffix that starts with the first two lists containing a document.

Small batches share almost no suffixes, regardless of list size. Their clauses are broadcast
instead, and each task scores and ranks its own partition of the documents.

Clauses are also broadcast for *wide* queries, which have more long lists than fit in a suffix.
Their documents are processed in growing *slices*, and a score is shuffled only if it beats the
query's ``k``-th hit from earlier slices. Each slice therefore shuffles a small multiple of ``k``
scores per query, regardless of list size.
"""

import logging
import math
from collections.abc import Callable, Sequence
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from factatlas.functions.columns import hash_key, slice_from
from factatlas.limits import BROADCAST_KEYS, DIRECT_PAIRS, SHORT_LIST, TASK_ROWS
from factatlas.operators.index import TERM_KEY, Index
from factatlas.search.bm25 import round_score, get_posting_lists, add_term_weights
from factatlas.search.overlaps import other_key_columns, intersect_posting_lists
from factatlas.session import overridden
from factatlas.skew.hot_keys import HotKeys
from factatlas.skew.joins import lookup_join, prefilter_by_key_hash
from factatlas.skew.tasks import (
    compute_with_sized_shuffles,
    repartition_by_row_count,
    num_salt_buckets,
)
from factatlas.skew.topk import top_k_per_group
from factatlas.sources.tables import coalesce_if_small
from factatlas.sources.workspace import materialize

log = logging.getLogger(__name__)

TOP_K = 150
QUERY_DOC_KEY = ["query_id", "doc_id"]

# Maximum number of a query's longest lists included in its suffixes. The rest are read in full.
MAX_SHARED_LISTS = 4
# Suffixes are split if they would otherwise need more than this many passes over the postings.
MAX_PASSES = 2
# Each broadcast clause counts as this many pairs against the ``DIRECT_PAIRS`` limit.
PAIRS_PER_CLAUSE = 500
# Each clause of a wide query counts as this many keys against the ``BROADCAST_KEYS`` limit.
KEYS_PER_CLAUSE = 8
# Scoring this many pairs within a partition costs about as much as shuffling one score.
PAIRS_PER_SCORE = 16
# The total number of scored documents grows by this factor with each slice.
SLICE_GROWTH_FACTOR = 8
# Lets a join on list key and document reuse the existing partitioning by list key.
COPARTITION_CONF = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}

ScoreCombiner = Callable[[DataFrame], DataFrame]


def with_clause_score(df: DataFrame) -> DataFrame:
    """Add the ``score`` of each clause-document pair."""
    return df.withColumn("score", F.col("weight") * F.col("impact"))


def add_up(scores: DataFrame) -> DataFrame:
    """Sum clause scores per query and document. A document matches if any clause does."""
    return scores.groupBy(QUERY_DOC_KEY).agg(F.sum("score").alias("score"))


def rank_hits(hits: DataFrame, k: int = TOP_K) -> DataFrame:
    """Return the top ``k`` hits per query by rounded score, breaking ties by lowest ``doc_id``."""
    hits = hits.withColumn("score", round_score(F.col("score")))
    return top_k_per_group(hits, ["query_id"], [F.desc("score"), "doc_id"], k)


def join_posting_lists(
    clauses: DataFrame,
    postings: DataFrame,
    key: Sequence[str] = TERM_KEY,
    reader: str = "query_id",
    count: int = 0,
) -> DataFrame:
    """Join each clause to its full posting list, spreading hot keys across tasks.

    If ``count``, the number of joined pairs, is given, task size is bounded.
    """
    clauses_by_key = coalesce_if_small(clauses).groupBy(*key)
    sizes = clauses_by_key.agg(
        F.max("size").alias("left_rows"), F.count("*").alias("right_rows")
    )
    return HotKeys.of_sizes(sizes, key).join(
        postings, clauses, "doc_id", reader, count=count
    )


def _split_own_and_shared_clauses(
    clauses: DataFrame, short_list_limit: int
) -> DataFrame:
    """Group each query's clauses into ``own`` (read per query) and ``shared`` arrays.

    Shared clauses are sorted by ascending list size, with negated clauses last. A query's own
    negated lists contain at most ``short_list_limit`` documents in total.
    """
    size_window = Window.partitionBy("query_id", "negated").orderBy(F.desc("size"))
    is_among_longest = (F.col("size") > short_list_limit) & (
        F.row_number().over(size_window) <= MAX_SHARED_LISTS
    )
    cumulative_size = F.sum("size").over(
        size_window.rowsBetween(0, Window.unboundedFollowing)
    )
    is_shared = F.when(F.col("negated"), cumulative_size > short_list_limit).otherwise(
        is_among_longest
    )
    other_columns = [
        c for c in clauses.columns if c not in ("query_id", "negated", "size")
    ]
    clause = F.struct("negated", "size", *other_columns)
    return materialize(
        clauses.withColumn("is_shared", is_shared)
        .groupBy("query_id")
        .agg(
            F.collect_list(F.when(~F.col("is_shared"), clause)).alias("own"),
            F.sort_array(F.collect_list(F.when(F.col("is_shared"), clause))).alias(
                "shared"
            ),
        )
    )


def _sum_column(materialized_df: DataFrame, column: Column | str) -> int:
    return coalesce_if_small(materialized_df).agg(F.sum(column)).first()[0] or 0


def _max_score_count(clauses: DataFrame) -> int:
    """Return the maximum score count, assuming every document read is in all ``shared`` lists."""
    return _sum_column(clauses, F.col("size") * (F.size("shared") + 1))


def _join_lists_salted(
    clauses: DataFrame,
    postings: DataFrame,
    key: Sequence[str],
    count: int,
    size_column: str = "size",
) -> DataFrame:
    """Run ``join_posting_lists`` and salt ``query_id`` as a struct of ``whole`` and ``part``.

    ``whole`` is the original ID. ``part`` is the salt for queries that read many documents,
    according to ``size_column``, and null for all others.
    """
    num_buckets = num_salt_buckets(
        postings.sparkSession, F.col(size_column) * (F.size("shared") + 1)
    )
    salt = F.when(num_buckets > 1, F.pmod(F.xxhash64("doc_id"), num_buckets)).alias(
        "part"
    )
    salted_id = F.struct(F.col("query_id").alias("whole"), salt)
    return join_posting_lists(clauses, postings, key, count=count).withColumn(
        "query_id", salted_id
    )


def _probe_shared_lists(
    candidates: DataFrame, clauses: DataFrame, postings: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Look up candidate documents in their query's ``shared`` lists and return the matches.

    Probes are partitioned by list key, so the repeated clause compresses well and a row costs little
    more than its ``doc_id``. Lists with many postings or probes are salted on a ``piece`` column.
    """
    shared_clauses = clauses.select(F.col("size").alias("reads"), F.inline("shared"))
    load = (F.sum("reads") + F.max("size")).alias("load")
    key_loads = materialize(coalesce_if_small(shared_clauses).groupBy(*key).agg(load))
    count = _sum_column(key_loads, "load")
    bucket_counts = key_loads.select(
        *key, num_salt_buckets(postings.sparkSession, F.col("load")).alias("pieces")
    )
    # Safe to broadcast: there are at most a few dozen hot keys per task.
    hot_keys = F.broadcast(bucket_counts.where(F.col("pieces") > 1))
    salt = F.pmod(F.xxhash64("doc_id"), F.coalesce("pieces", F.lit(1))).alias("piece")

    def repartition_by_salted_key(df: DataFrame) -> DataFrame:
        salted = df.join(hot_keys, list(key), "left").select(*df.columns, salt)
        return repartition_by_row_count(salted, count, *key, "piece")

    probes = candidates.select(
        *QUERY_DOC_KEY, F.posexplode("shared").alias("place", "clause")
    )
    shared_postings = repartition_by_salted_key(
        prefilter_by_key_hash(postings, key_loads, key)
    ).hint("merge")
    return repartition_by_salted_key(
        probes.select(*QUERY_DOC_KEY, "place", "clause.*")
    ).join(shared_postings, ["doc_id", *key, "piece"])


def _combine_top_k(
    matches: DataFrame, count: int, k: int, combine: ScoreCombiner
) -> DataFrame:
    """Score up to ``count`` clause-document pairs and return the top ``k`` hits per query."""
    return rank_hits(
        combine(
            repartition_by_row_count(with_clause_score(matches), count, *QUERY_DOC_KEY)
        ),
        k,
    )


def _pack_hits(hits: DataFrame) -> DataFrame:
    packed = hits.groupBy("query_id").agg(
        F.collect_list(F.struct("doc_id", "score")).alias("hits")
    )
    return packed.select("query_id", "hits.doc_id", "hits.score")


def _unpack_hits(packed: DataFrame, *extra_columns: str) -> DataFrame:
    return packed.select(
        "query_id", *extra_columns, F.inline(F.arrays_zip("doc_id", "score"))
    )


def _packed_top_k(
    candidates: DataFrame,
    shared_matches: DataFrame,
    count: int,
    k: int,
    combine: ScoreCombiner,
) -> DataFrame:
    """Reduce salted matches to one row per query, with top-k ``doc_id`` and ``score`` arrays.

    Each salt bucket is combined, ranked and packed in one task, so its scores shuffle only once.
    """
    matches = candidates.drop("shared").unionByName(
        shared_matches.drop("place", "piece")
    )
    with overridden(candidates.sparkSession, COPARTITION_CONF):
        hits = rank_hits(
            combine(
                repartition_by_row_count(with_clause_score(matches), count, "query_id")
            ),
            k,
        )
        packed = materialize(_pack_hits(hits))
    packed = packed.select("query_id.*", "doc_id", "score").withColumnRenamed(
        "whole", "query_id"
    )
    unsalted = packed.where(F.isnull("part")).drop("part")
    salted = packed.where(F.isnotnull("part"))
    if not (num_salted_hits := _sum_column(salted, F.size("doc_id"))):
        return unsalted
    merged = _pack_hits(rank_hits(_unpack_hits(salted), k))
    return unsalted.unionByName(compute_with_sized_shuffles(merged, num_salted_hits))


def _count_postings(clauses_column: str) -> Column:
    """Sum the posting list sizes in an array column of clauses."""
    return F.aggregate(
        f"{clauses_column}.size", F.lit(0.0), lambda acc, size: acc + size
    )


def _merge_competitive_hits(
    top_hits: DataFrame, new_hits: DataFrame, k: int
) -> DataFrame:
    """Union each query's ranked ``top_hits`` with the ``new_hits`` that can enter its top ``k``."""
    kth_hits = top_hits.where(F.col("rank") == k).select(
        F.struct(*QUERY_DOC_KEY, "score").alias("last")
    )
    score = round_score(F.col("score"))
    threshold = F.col("last.score")
    ranks_lower = (score < threshold) | (
        (score == threshold) & (F.col("doc_id") > F.col("last.doc_id"))
    )
    is_outranked = (F.col("query_id") == F.col("last.query_id")) & ranks_lower
    return new_hits.join(F.broadcast(kth_hits), is_outranked, "left_anti").unionByName(
        top_hits.drop("rank")
    )


def _top_k_in_slices(
    clauses: DataFrame,
    postings: DataFrame,
    k: int,
    combine: ScoreCombiner,
    key: Sequence[str],
) -> DataFrame:
    """Score broadcast clauses slice by slice and materialize the top ``k`` hits per query."""
    num_pairs = _sum_column(clauses, "size")
    num_queries = clauses.select("query_id").distinct().count()
    num_slices = max(
        math.ceil(math.log(num_pairs / (num_queries * k), SLICE_GROWTH_FACTOR)), 1
    )
    slice_ends = [SLICE_GROWTH_FACTOR**n for n in range(num_slices)]
    postings = prefilter_by_key_hash(postings, clauses, key)
    bucket = F.pmod(F.xxhash64("doc_id"), F.lit(slice_ends[-1]))
    top_hits = None
    for start, end in pairwise([0, *slice_ends]):
        slice_postings = postings.where(bucket.between(start, end - 1))
        postings_by_doc = repartition_by_row_count(
            slice_postings, num_pairs * (end - start) // slice_ends[-1], "doc_id"
        )
        hits = combine(
            with_clause_score(postings_by_doc.join(F.broadcast(clauses), list(key)))
        )
        hits = hits.select(*QUERY_DOC_KEY, "score")
        if top_hits is not None:
            hits = _merge_competitive_hits(top_hits, hits, k)
        hits = repartition_by_row_count(
            hits, num_queries * k * SLICE_GROWTH_FACTOR, "query_id"
        )
        top_hits = materialize(rank_hits(hits, k))
    return top_hits


def _split_narrow_and_wide_queries(
    queries: DataFrame, postings: DataFrame, k: int, short_list_limit: int
) -> tuple[DataFrame, list[DataFrame]]:
    """Return the queries that use suffixes, and wide queries' clauses in broadcast-sized batches.

    Each batch shuffles the postings once, so a query is wide only if its scores would cost more.
    """
    max_clauses = max(BROADCAST_KEYS.of(postings.sparkSession) // KEYS_PER_CLAUSE, 1)
    num_postings = postings.count()
    clauses = F.concat("own", "shared")
    num_scores = _count_postings("own") * (F.size("shared") + 1)
    is_wide = (
        F.exists("own", lambda clause: clause["size"] > short_list_limit)
        & (F.size(clauses) <= max_clauses)
        & (
            num_scores
            > k * SLICE_GROWTH_FACTOR + F.size(clauses) * (num_postings / max_clauses)
        )
        & (
            num_scores * PAIRS_PER_SCORE
            >= _count_postings("own") + _count_postings("shared")
        )
    )
    if _sum_column(queries.where(is_wide), num_scores) <= num_postings:
        return queries, []
    wide_clauses = materialize(
        queries.where(is_wide).select("query_id", F.inline(clauses))
    )
    batch = F.pmod(
        F.xxhash64("query_id"), F.lit(math.ceil(wide_clauses.count() / max_clauses))
    )
    batch_ids = coalesce_if_small(wide_clauses).select(batch).distinct().collect()
    return queries.where(~is_wide), [
        wide_clauses.where(batch == batch_id) for (batch_id,) in batch_ids
    ]


def _count_positive_clauses() -> Column:
    """Count the non-negated clauses in the ``shared`` array."""
    return F.size(F.filter("shared", lambda clause: ~clause["negated"]))


def _build_clause_suffixes(
    queries: DataFrame, postings: DataFrame
) -> tuple[DataFrame, bool]:
    """Return each query's suffixes (``first`` and ``shared`` clauses) and whether they are split."""
    suffixes = (
        queries.select(
            "query_id", "shared", F.posexplode("shared").alias("place", "first")
        )
        .where(~F.col("first.negated"))
        .select(
            "query_id",
            "first",
            slice_from("shared", F.col("place") + 2).alias("shared"),
        )
    )
    multi_clause = suffixes.where(_count_positive_clauses() > 0).select(
        F.xxhash64("first", "shared"), "first.size"
    )
    is_split = (
        _sum_column(multi_clause.distinct(), "size") > MAX_PASSES * postings.count()
    )
    if is_split:
        suffixes = (
            suffixes.withColumn(
                "skipped", F.explode(F.sequence(F.lit(0), _count_positive_clauses()))
            )
            .withColumn("shared", slice_from("shared", F.col("skipped") + 1))
            .drop("skipped")
        )
    return (
        materialize(suffixes.withColumn("tail_id", hash_key("first", "shared"))),
        is_split,
    )


def _join_split_suffixes(
    suffixes: DataFrame, postings: DataFrame, key: Sequence[str], scope: Sequence[str]
) -> tuple[DataFrame, DataFrame, int]:
    """Join each suffix to the intersection of its first two posting lists.

    Also return the suffixes with ``size`` set to the intersection size, and their
    ``_max_score_count``.
    """
    other_key = other_key_columns(key)
    pair_key = [*key, *other_key]
    single_clause = suffixes.where(_count_positive_clauses() == 0)
    second_key_columns = {
        name: F.get("shared", 0)[column] for name, column in zip(other_key, key)
    }
    multi_clause = suffixes.where(_count_positive_clauses() > 0).withColumns(
        second_key_columns
    )
    intersections = intersect_posting_lists(postings, multi_clause, key, scope)
    sizes = intersections.groupBy(*pair_key).agg(F.count("*").alias("size"))
    multi_clause = materialize(multi_clause.drop("size").join(sizes, pair_key))
    sized_suffixes = single_clause.unionByName(multi_clause.drop(*other_key))
    count = _max_score_count(sized_suffixes)
    candidates = _join_lists_salted(
        single_clause, prefilter_by_key_hash(postings, single_clause, key), key, count
    )
    candidates = candidates.unionByName(
        _join_lists_salted(multi_clause, intersections, pair_key, count).drop(
            *other_key
        )
    )
    return candidates, sized_suffixes, count


def _prune_dominated_suffixes(
    suffixes: DataFrame, suffix_hits: DataFrame, k: int
) -> DataFrame:
    """Drop suffixes whose top score is below the ``k``-th score of another in the same query."""
    kth_score = F.when(F.size("score") == k, F.array_min("score"))
    bounds = suffix_hits.select(
        "tail_id", F.array_max("score").alias("best"), kth_score.alias("worst")
    )
    return materialize(
        lookup_join(suffixes, bounds, ["tail_id"], "query_id")
        .withColumn("floor", F.max("worst").over(Window.partitionBy("query_id")))
        .where(F.isnull("floor") | (F.col("best") >= F.col("floor")))
        .select("query_id", "tail_id")
    )


def _top_docs_per_suffix(
    queries: DataFrame,
    postings: DataFrame,
    k: int,
    combine: ScoreCombiner,
    key: Sequence[str],
    scope: Sequence[str],
) -> DataFrame:
    """Return one row per query and unpruned suffix, with the suffix's top documents and scores."""
    suffixes, is_split = _build_clause_suffixes(queries, postings)
    suffix_queries = suffixes.select(
        F.col("tail_id").alias("query_id"), "first.*", "shared"
    )
    suffix_queries = materialize(suffix_queries.distinct())
    if is_split:
        candidates, suffix_queries, count = _join_split_suffixes(
            suffix_queries, postings, key, scope
        )
    else:
        count = _max_score_count(suffix_queries)
        candidates = _join_lists_salted(
            suffix_queries,
            prefilter_by_key_hash(postings, suffix_queries, key),
            key,
            count,
        )
    suffix_hits = _packed_top_k(
        candidates,
        _probe_shared_lists(candidates, suffix_queries, postings, key),
        count,
        k,
        combine,
    )
    suffix_hits = suffix_hits.withColumnRenamed("query_id", "tail_id")
    suffixes = _prune_dominated_suffixes(suffixes, suffix_hits, k)
    return lookup_join(suffixes, suffix_hits, ["tail_id"], "query_id").select(
        *QUERY_DOC_KEY, "score"
    )


def _generate_candidates(
    clauses: DataFrame,
    postings: DataFrame,
    k: int,
    combine: ScoreCombiner,
    key: Sequence[str],
    scope: Sequence[str],
) -> DataFrame:
    """Return candidate hits guaranteed to include each query's top ``k`` with exact scores."""
    # The smaller k is, the shorter a list can be for its top hits to be cheaper than a full read.
    short_list_limit = min(SHORT_LIST.of(clauses.sparkSession), 2 * k)
    has_negation = "negated" in clauses.columns
    if not has_negation:
        clauses = clauses.withColumn("negated", F.lit(False))
    postings = materialize(prefilter_by_key_hash(postings, clauses, key))
    queries, wide_batches = _split_narrow_and_wide_queries(
        _split_own_and_shared_clauses(clauses, short_list_limit),
        postings,
        k,
        short_list_limit,
    )
    own_clauses = queries.select(
        "query_id", F.inline("own"), "shared", _count_postings("own").alias("reads")
    )
    num_scores = _max_score_count(own_clauses)
    own_matches = _join_lists_salted(
        own_clauses,
        prefilter_by_key_hash(postings, own_clauses, key),
        key,
        num_scores,
        "reads",
    ).drop("reads")
    # Deduplicate, because a document in two of a query's own lists is probed twice.
    shared_matches = _probe_shared_lists(
        own_matches, own_clauses, postings, key
    ).distinct()
    fully_scored = _packed_top_k(own_matches, shared_matches, num_scores, k, combine)
    wide_hits = (
        _pack_hits(_top_k_in_slices(batch, postings, k, combine, key))
        for batch in wide_batches
    )
    fully_scored = reduce(DataFrame.unionByName, wide_hits, fully_scored)

    # Over-fetch, because a query's own negated lists can exclude some suffix hits.
    depth = k + short_list_limit if has_negation else k
    suffix_hits = _top_docs_per_suffix(queries, postings, depth, combine, key, scope)
    candidates = suffix_hits.withColumn("role", F.lit("leader"))
    candidates = candidates.unionByName(
        fully_scored.withColumn("role", F.lit("scored"))
    )
    if has_negation:
        negated = own_clauses.where(F.col("negated")).select("query_id", *key, "size")
        excluded = join_posting_lists(
            negated, prefilter_by_key_hash(postings, negated, key), key
        )
        null_score = F.array(F.lit(None).cast("double"))
        candidates = candidates.union(
            excluded.select("query_id", F.array("doc_id"), null_score, F.lit("struck"))
        )
    # Each query has only a small multiple of k hits left, so one shuffle can merge and rank them.
    count = _sum_column(clauses, F.least("size", F.lit(depth)))
    is_scored = F.col("role") == "scored"
    is_excluded = F.bool_or(F.col("role") == "struck")
    score = F.when(is_excluded, F.max(F.when(is_scored, F.col("score")))).otherwise(
        F.max("score")
    )
    return (
        _unpack_hits(repartition_by_row_count(candidates, count, "query_id"), "role")
        .groupBy(QUERY_DOC_KEY)
        .agg(
            score.alias("score"), (F.bool_or(is_scored) | ~is_excluded).alias("matches")
        )
        .where(F.col("matches"))
        .drop("matches")
    )


def _should_broadcast_clauses(clauses: DataFrame, k: int) -> bool:
    """Check that the materialized clauses can be broadcast and all their hits fit in one task."""
    spark = clauses.sparkSession
    if clauses.count() * PAIRS_PER_CLAUSE > DIRECT_PAIRS.of(spark):
        return False
    return clauses.select("query_id").distinct().count() * k <= TASK_ROWS.of(spark)


def top_matches(
    clauses: DataFrame,
    postings: DataFrame,
    k: int = TOP_K,
    combine: ScoreCombiner = add_up,
    key: Sequence[str] = TERM_KEY,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Return ``query_id``, ``doc_id``, ``score`` and ``rank`` for each query's top ``k`` documents.

    ``combine`` aggregates clause scores, already partitioned by query and document, into one score
    per matching query and document. It must be monotonic: matching another clause must never
    penalize a document, unless that clause is flagged in a ``negated`` column. ``scope`` lists any
    key columns that are constant across a query's clauses.
    """
    clauses = materialize(clauses)
    num_pairs = _sum_column(clauses, "size")
    if num_pairs <= DIRECT_PAIRS.of(clauses.sparkSession):
        return _combine_top_k(clauses.join(postings, list(key)), num_pairs, k, combine)
    if _should_broadcast_clauses(clauses, k):
        postings_by_doc = repartition_by_row_count(
            prefilter_by_key_hash(postings, clauses, key), num_pairs, "doc_id"
        )
        return rank_hits(
            combine(
                with_clause_score(postings_by_doc.join(F.broadcast(clauses), list(key)))
            ),
            k,
        )
    log.info("The queries meet %d postings; sharing the work on long lists.", num_pairs)
    return rank_hits(_generate_candidates(clauses, postings, k, combine, key, scope), k)


def top_matches_for_terms(
    index: Index, terms: DataFrame, k: int = TOP_K, combine: ScoreCombiner = add_up
) -> DataFrame:
    """Run ``top_matches`` with BM25 on rows of ``query_id``, ``field``, ``term`` and ``boost``."""
    index = index.pruned_for(terms)
    return top_matches(
        add_term_weights(index, terms), get_posting_lists(index), k, combine
    )
