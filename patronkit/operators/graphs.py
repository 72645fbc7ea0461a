"""Graph algorithms on edge-list DataFrames."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronkit.operators.joins import salted_join
from patronkit.runtime import RollingCheckpoint


def symmetrise_edges(edges: DataFrame) -> DataFrame:
    """Return distinct ``node, other`` rows for both directions of a two-column edge list."""
    non_loop_edges = edges.toDF("a", "b").filter(F.col("a") != F.col("b"))
    return non_loop_edges.selectExpr("stack(2, a, b, b, a) AS (node, other)").distinct()


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for each non-root node; the root is its component's smallest node.

    ``edge_list`` has two bigint columns. Large-star and small-star steps (Kiveris et al., 2014)
    alternate until every component is a star. Both use aggregations and salted joins, so no task
    has to hold an entire component or adjacency list.
    """
    id_cols = edge_list.columns
    checkpoint = RollingCheckpoint()
    checkpoint_min = RollingCheckpoint()

    def get_min_neighbours(edges: DataFrame) -> DataFrame:
        return checkpoint_min(edges.groupBy("node").agg(F.min("root").alias("least")))

    edges = edge_list.select(
        F.greatest(*id_cols).alias("node"), F.least(*id_cols).alias("root")
    )
    edges = checkpoint(edges.filter(F.col("node") != F.col("root")).distinct())
    while not _is_star_forest(edges):
        for step in (_large_star, _small_star):
            edges = checkpoint(step(edges, get_min_neighbours(edges)))
    return edges


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node points to at most one root and no root has outgoing edges."""
    nodes = edges.selectExpr("stack(2, node, 1, root, 0) AS (end, outgoing)")
    degrees = nodes.groupBy("end").agg(
        F.sum("outgoing").alias("outgoing"), F.count("*").alias("n")
    )
    return degrees.filter((F.col("outgoing") > 0) & (F.col("n") > 1)).count() == 0


def _large_star(edges: DataFrame, least: DataFrame) -> DataFrame:
    """Redirect each edge to the minimum neighbour of its smaller endpoint."""
    joined = salted_join(edges, least.toDF("root", "onward"), ["root"], "left")
    return joined.select("node", F.coalesce("onward", "root").alias("root"))


def _small_star(edges: DataFrame, least: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = salted_join(edges, least, ["node"]).filter(F.col("root") != F.col("least"))
    return joined.select("root", "least").union(least).toDF("node", "root").distinct()
