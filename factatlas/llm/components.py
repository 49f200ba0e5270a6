"""Connected components using the large-star/small-star algorithm (Kiveris et al., 2014).

Both steps link a node's neighbours to the smallest of them. They never increase the edge count,
and turn every component into a star around its smallest node in a logarithmic number of
iterations. The centre of a large star is a hot key, so its edges are salted across many tasks.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from factatlas.session import get_shuffle_partitions
from factatlas.skew.hot_keys import MIN_TILE_ROWS, TILES_PER_TASK
from factatlas.sources.tables import single_row_df
from factatlas.sources.workspace import IterationCheckpoint

HUBS_TYPE = "ARRAY<STRUCT<node: BIGINT, smallest: BIGINT, parts: BIGINT>>"


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("neighbour", "node"))


def _check_convergence_and_find_hubs(
    edges: DataFrame, edges_per_tile: float
) -> tuple[bool, DataFrame]:
    """Return whether every component is a star, and the hubs (degree above ``edges_per_tile``)."""
    degrees = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.min("neighbour").alias("smallest"), F.count("*").alias("degree"))
        .withColumn("parts", F.ceil(F.col("degree") / edges_per_tile))
    )
    is_centre_or_leaf = (F.col("smallest") > F.col("node")) | (F.col("degree") == 1)
    hub = F.when(F.col("parts") > 1, F.struct("node", "smallest", "parts"))
    num_unconverged, hubs_json = degrees.agg(
        F.count_if(~is_centre_or_leaf), F.to_json(F.collect_list(hub))
    ).first()
    hubs = single_row_df(edges.sparkSession).select(
        F.inline(F.from_json(F.lit(hubs_json), HUBS_TYPE))
    )
    return not num_unconverged, hubs


def _with_min_neighbour(edges: DataFrame, hubs: DataFrame) -> DataFrame:
    """Add a ``smallest`` column with the minimum neighbour of each edge's node."""
    salt = F.pmod(F.xxhash64("neighbour"), F.coalesce("parts", F.lit(1)))
    min_neighbour = F.least(
        "smallest", F.min("neighbour").over(Window.partitionBy("node", "part"))
    )
    return (
        edges.join(F.broadcast(hubs), "node", "left")
        .withColumn("part", salt)
        .select("node", "neighbour", min_neighbour.alias("smallest"))
    )


def _large_star(edges: DataFrame, hubs: DataFrame) -> DataFrame:
    return (
        _with_min_neighbour(_symmetrize_edges(edges), hubs)
        .where(F.col("neighbour") > F.col("node"))
        .select("neighbour", F.least("node", "smallest"))
        .toDF("node", "neighbour")
    )


def _small_star(edges: DataFrame, hubs: DataFrame) -> DataFrame:
    """Run the small-star step.

    Each salt bucket of a hub uses its own minimum neighbour. A later iteration merges the buckets.
    """
    node_if_min_edge = F.when(F.col("neighbour") == F.col("smallest"), F.col("node"))
    return (
        _with_min_neighbour(edges, hubs.withColumn("smallest", F.col("node")))
        .select(node_if_min_edge.otherwise(F.col("neighbour")), "smallest")
        .toDF("node", "neighbour")
        .distinct()
    )


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return each ``node`` and its ``component``, given an edge list with two id columns.

    A component is identified by its smallest node id. That node itself is omitted from the result.
    """
    src_col, dst_col = edge_list.columns
    checkpoint = IterationCheckpoint(edge_list.sparkSession)
    edges = checkpoint.replace(
        edge_list.where(F.col(src_col) != F.col(dst_col))
        .select(
            F.greatest(src_col, dst_col).alias("node"),
            F.least(src_col, dst_col).alias("neighbour"),
        )
        .distinct()
    )
    num_tiles = TILES_PER_TASK * get_shuffle_partitions(edge_list.sparkSession)
    edges_per_tile = max(2 * edges.count() / num_tiles, MIN_TILE_ROWS)
    while True:
        has_converged, hubs = _check_convergence_and_find_hubs(edges, edges_per_tile)
        if has_converged:
            return edges.toDF("node", "component")
        edges = checkpoint.replace(_small_star(_large_star(edges, hubs), hubs))
