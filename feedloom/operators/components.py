"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.operators.joins import join_on
from feedloom.workspace import written


def connected_components(pairs: DataFrame, max_files: int | None = None) -> DataFrame:
    """Label each node in an undirected, two-column edge list with the smallest node in its component.

    Returns ``node`` and ``root``, omitting nodes that are their own root. Each iteration shortens paths by a
    constant factor and never adds edges. Neighbours are aggregated with ``min`` rather than collected, so
    high-degree nodes are not a bottleneck.

    Edges are materialised after each step. ``max_files`` avoids many small files when the graph is much smaller
    than the data the session's shuffle partitions are sized for. It does not affect the result.
    """

    def limit_partitions(df: DataFrame) -> DataFrame:
        return df.coalesce(max_files) if max_files else df

    src, dst = pairs.columns
    edges = pairs.selectExpr(
        f"greatest({src}, {dst}) AS node", f"least({src}, {dst}) AS root"
    )
    edges = written(limit_partitions(edges.filter("node <> root").distinct()))
    while not limit_partitions(_find_unconverged_nodes(edges)).isEmpty():
        for step in (_large_star, _small_star):
            edges = written(limit_partitions(step(edges)))
    return edges


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if it has a smaller one."""
    root_neighbours = _min_neighbours(edges).withColumnRenamed("node", "root")
    return join_on(edges, root_neighbours, ["root"], "left").selectExpr(
        "node", "coalesce(smallest, root) AS root"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the node's minimum neighbour."""
    joined = join_on(edges, _min_neighbours(edges), ["node"])
    return joined.selectExpr(
        "if(root = smallest, node, root) AS node", "smallest AS root"
    ).distinct()


def _find_unconverged_nodes(edges: DataFrame) -> DataFrame:
    """Return nodes with multiple roots, and roots that point to another root."""
    endpoints = edges.selectExpr("stack(2, node, 1, root, 0) AS (node, is_member)")
    node_stats = endpoints.groupBy("node").agg(
        F.max("is_member").alias("is_member"), F.count("*").alias("n_edges")
    )
    return node_stats.filter("is_member = 1 AND n_edges > 1")
