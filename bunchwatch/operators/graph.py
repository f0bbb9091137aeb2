"""Connected components and shortest paths, computed with iterative joins until convergence."""

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bunchwatch.operators.joins import TILE_ROWS, broadcast_if_small, join_totals
from bunchwatch.session import materialize, materialize_as_table

# A checkpoint inherits its plan's size estimate, which self-joins raise to a power in every
# iteration until computing it stalls query planning. Writing to a table resets the estimate.
_PASSES_PER_TABLE = 4


def connected_components(edges: DataFrame, tile_rows: int = TILE_ROWS) -> DataFrame:
    """Label each ``node`` of the undirected ``edges (a, b)`` with its ``component``'s minimum node.

    Nodes may be of any orderable type. Self-loops are ignored, so a node with no other edge is not
    returned. This alternates the large-star and small-star steps of Kiveris et al., "Connected
    Components in MapReduce and Beyond" (2014): chains halve in length in each iteration, the edge
    count never grows, and no node's neighbours are collected in a single task.
    """
    edges = (
        edges.where("a != b")
        .select(F.greatest("a", "b").alias("child"), F.least("a", "b").alias("parent"))
        .distinct()
    )
    both_directions = F.expr(
        "inline(array(struct(child AS node, parent AS neighbour),"
        " struct(parent AS node, child AS neighbour)))"
    )
    for iteration in itertools.count(1):
        materialize_fn = (
            materialize if iteration % _PASSES_PER_TABLE else materialize_as_table
        )
        adjacency = materialize_fn(edges).select(both_directions)
        nodes = materialize(
            adjacency.groupBy("node").agg(
                F.least("node", F.min("neighbour")).alias("component"),
                F.count("*").alias("degree"),
            )
        )
        num_unconverged, num_hubs = nodes.selectExpr(
            "count_if(component != node AND degree > 1)",
            f"count_if(degree > {tile_rows**2})",
        ).first()
        if not num_unconverged:
            return nodes.drop("degree")
        edges = _contract_stars(adjacency, nodes, tile_rows if num_hubs else None)


def _contract_stars(
    adjacency: DataFrame, nodes: DataFrame, tile_rows: int | None
) -> DataFrame:
    """Return the edges after one iteration, salting high-degree nodes if ``tile_rows`` is set."""

    def join_node_stats(df: DataFrame, node_stats: DataFrame, key: str) -> DataFrame:
        if tile_rows is None:
            return df.join(node_stats, key)
        return join_totals(df, materialize(node_stats), key, "degree", tile_rows)

    # Large-star: connect each node's larger neighbours to the minimum of itself and its neighbours.
    large_star_edges = join_node_stats(
        adjacency.where("neighbour > node"), nodes, "node"
    ).selectExpr("neighbour AS child", "component AS parent")
    # Small-star: connect each node and its other parents to its minimum parent.
    min_parents = large_star_edges.groupBy("child").agg(
        F.min("parent").alias("least"), F.count("*").alias("degree")
    )
    return (
        join_node_stats(large_star_edges, min_parents, "child")
        .selectExpr("if(parent = least, child, parent) AS child", "least AS parent")
        .distinct()
    )


def nearest_source(
    edges: DataFrame, sources: DataFrame, hops_per_checkpoint: int = 6
) -> DataFrame:
    """Find the nearest ``source`` and ``distance`` per ``node`` reachable from ``sources (node)``.

    ``edges (node, target, length)`` are directed and have positive lengths. Ties are broken by the
    smallest source. This is Bellman-Ford relaxation in which only newly improved nodes propagate
    their distance, with a checkpoint every ``hops_per_checkpoint`` hops.
    """
    edges = edges.select("node", "target", "length")
    nodes = edges.selectExpr("target AS node").union(sources.select("node")).distinct()
    # Zero-length self-loops carry each distance into the next hop, keeping plan growth linear.
    self_loops = nodes.selectExpr("node", "node AS target", "0L AS length")
    edges_with_loops = broadcast_if_small(materialize(edges.union(self_loops)))

    distances = sources.selectExpr(
        "node", "node AS source", "0L AS distance", "true AS improved"
    )
    while True:
        for _ in range(hops_per_checkpoint):
            distances = (
                distances.join(edges_with_loops, "node")
                .where("improved OR length = 0")
                .selectExpr(
                    "target AS node",
                    "struct(distance + length AS distance, source, length > 0 AS improved) offer",
                )
                .groupBy("node")
                .agg(F.min("offer").alias("best"))
                .select("node", "best.*")
            )
        distances = materialize(distances)
        if distances.where("improved").isEmpty():
            return distances.select("node", "source", "distance")
