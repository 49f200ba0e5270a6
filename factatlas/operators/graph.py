"""Iterative graph algorithms implemented as repeated joins.

Each checkpoints its state to scratch space every few iterations, replacing the previous checkpoint.
This keeps query plans short and limits recomputation after an executor loss to those iterations.
"""

import logging
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factatlas.limits import HOT_KEY_ROWS
from factatlas.session import overridden, get_shuffle_partitions
from factatlas.skew.hot_keys import HotKeys
from factatlas.skew.joins import lookup_join
from factatlas.sources.tables import single_row_df
from factatlas.sources.workspace import IterationCheckpoint, materialize, scratch_scope

log = logging.getLogger(__name__)

DAMPING = 0.85
PAGERANK_CHECKPOINT_INTERVAL = 9
BFS_CHECKPOINT_INTERVAL = 5
# A very deep BFS periodically compacts its visited set so the query plan does not keep growing.
SEARCH_SAVES_PER_MERGE = 8


def resolve_chains(pointers: DataFrame) -> DataFrame:
    """Resolve chains of ``node``, ``target``, ``label`` and ``goes_on`` rows by pointer jumping.

    ``goes_on`` indicates that the target is also a node. Each node gets the ``target`` and ``label``
    of its chain's last pointer, and the number of ``hops``. Each iteration doubles the hops covered,
    so a million-hop chain takes twenty. If an iteration resolves no chain, all remaining chains
    lead into cycles and are returned with ``goes_on`` still true.
    """
    goes_on = F.col("goes_on")
    checkpoint = IterationCheckpoint(pointers.sparkSession)
    initial = materialize(pointers.withColumn("hops", F.lit(1).cast("long")))
    direct = initial.where(~goes_on)
    state = initial.where(goes_on)
    unresolved, previous_count = state, None
    while (unresolved_count := unresolved.count()) not in (0, previous_count):
        sources = unresolved.select(
            "node", F.col("target").alias("via"), F.col("hops").alias("so_far")
        )
        successors = direct.unionByName(state).withColumnRenamed("node", "via")
        state = checkpoint.replace(
            lookup_join(sources, successors, ["via"], "node")
            .withColumn("hops", F.col("so_far") + F.col("hops"))
            .drop("via", "so_far")
            .unionByName(state.where(~goes_on))
        )
        unresolved = state.where(goes_on)
        previous_count = unresolved_count
    return direct.unionByName(state)


def _expand_frontier(
    frontier: DataFrame, weighted_edges: DataFrame, hot_parents: HotKeys
) -> DataFrame:
    for _ in range(BFS_CHECKPOINT_INTERVAL):
        frontier = (
            hot_parents.join(weighted_edges, frontier, left_id="child")
            .groupBy(F.col("child").alias("node"))
            .agg(F.min(F.col("depth") + F.col("cost")).alias("depth"))
        )
    return frontier


def compute_bfs_depths(edges: DataFrame, root: str) -> DataFrame:
    """Return each ``node`` reachable from ``root`` with its minimum ``depth``.

    Edges run from ``parent`` to ``child``. The root has depth 0, depth is unlimited, and cycles
    are allowed.
    """
    # A zero-cost self-loop on each child lets a single join also retain the nodes already reached.
    edge_sources = F.posexplode(F.array("child", "parent")).alias("cost", "node")
    weighted_edges = materialize(edges.select("child", edge_sources).distinct())
    hot_parents = HotKeys.among(weighted_edges, ["node"])
    start = single_row_df(edges.sparkSession).select(
        F.lit(root).alias("node"), F.lit(0).alias("depth")
    )
    visited, frontier, level = start, start, 0
    checkpoint = IterationCheckpoint(edges.sparkSession)
    is_done = False
    while not is_done:
        with scratch_scope(edges.sparkSession):
            for _ in range(SEARCH_SAVES_PER_MERGE):
                reached = _expand_frontier(frontier, weighted_edges, hot_parents)
                new_nodes = materialize(reached.join(visited, "node", "left_anti"))
                level += BFS_CHECKPOINT_INTERVAL
                visited, frontier = visited.union(new_nodes), new_nodes.where(
                    F.col("depth") == level
                )
                if is_done := frontier.isEmpty():
                    break
            visited = checkpoint.replace(visited)
        frontier = visited.where(F.col("depth") == level)
    return visited


def _propagate_rank(flows: DataFrame, nodes: DataFrame, damping: float) -> DataFrame:
    """Propagate ``flow`` along links for several iterations, accumulating each node's ``gain``.

    Contributions are aggregated map-side, so a page with a billion inbound links causes no skew.
    Each node also sends a message to itself to carry its gain into the next iteration.
    """
    is_self_loop = F.col("target") == F.col("node")
    recipient = F.explode(F.array_append("targets", F.col("node"))).alias("target")
    inflow = damping * F.sum(
        F.when(is_self_loop, 0).otherwise(F.col("flow") / F.col("out_links"))
    )
    total_gain = inflow + F.sum(F.when(is_self_loop, F.col("gain")).otherwise(0))
    flows = flows.where(F.col("flow") > 0).select(
        "node", "flow", F.lit(0.0).alias("gain")
    )
    for _ in range(PAGERANK_CHECKPOINT_INTERVAL):
        flows = (
            nodes.join(flows, "node")
            .select("node", "flow", "gain", "out_links", recipient)
            .groupBy(F.col("target").alias("node"))
            .agg(inflow.alias("flow"), total_gain.alias("gain"))
        )
    return flows


def _relative_error_bound(state: DataFrame) -> float:
    """Return an upper bound on the remaining relative increase of any score.

    Each checkpoint interval's gains are the same linear, non-negative function of the previous
    interval's. Once every gain has shrunk by some ratio, all later gains do too, so their sum is
    bounded by a geometric series. A second bound follows from starting every node at the maximum
    gain; the tighter of the two is returned.
    """
    decay_ratio, max_relative_gain, max_gain = state.agg(
        F.zeroifnull(F.max(F.try_divide("gain", "earlier_gain"))),
        F.zeroifnull(F.max(F.col("gain") / F.col("score"))),
        F.zeroifnull(F.max("gain")),
    ).first()
    ratio_bound = (
        max_relative_gain * decay_ratio / (1 - decay_ratio)
        if 0 < decay_ratio < 1
        else math.inf
    )
    return min(ratio_bound, max_gain / (1 - max_gain) if max_gain < 1 else math.inf)


def _iteration_spark_conf(nodes: DataFrame) -> dict[str, str | int]:
    """Return Spark settings that disable AQE, since every iteration has the same known size.

    With a static plan, links are shuffled once per checkpoint interval and each iteration needs
    only one shuffle of the flows.
    """
    spark = nodes.sparkSession
    message_count = nodes.agg(F.sum(F.col("out_links") + 1)).first()[0] or 1
    num_partitions = min(
        math.ceil(message_count / HOT_KEY_ROWS.of(spark)), get_shuffle_partitions(spark)
    )
    return {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.shuffle.partitions": num_partitions,
    }


def page_rank(
    nodes: DataFrame, damping: float = DAMPING, tolerance: float = 1e-3
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node``, normalized to a mean of 1.

    ``nodes`` is a materialized adjacency list with ``node``, its distinct ``targets`` (excluding
    itself) and its out-degree ``out_links``.

    A score is the total flow into a node over paths of every length. Rank lost at dangling nodes
    would be redistributed uniformly, which only scales the solution, so no iteration needs a global
    sum. The relative error of every score is guaranteed to be within ``tolerance``.
    """
    one = F.lit(1.0)
    state = nodes.select("node").withColumns(
        {"score": one, "flow": one, "gain": F.lit(0.0)}
    )
    with overridden(nodes.sparkSession, _iteration_spark_conf(nodes)):
        checkpoint, error_bound = IterationCheckpoint(nodes.sparkSession), math.inf
        while error_bound > tolerance:
            state = checkpoint.replace(
                state.select("node", "score", F.col("gain").alias("earlier_gain"))
                .join(_propagate_rank(state, nodes, damping), "node", "left")
                .withColumn("score", F.col("score") + F.zeroifnull("gain"))
            )
            error_bound = _relative_error_bound(state)
            log.info("PageRank scores can still grow by a share of %.2g.", error_bound)
    mean_score = state.agg(F.avg("score")).first()[0]
    return state.select("node", (F.col("score") / mean_score).alias("score"))
