"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, nvl, when

from spanloom.operators.sizing import materialize
from spanloom.operators.skew import join_with_aggregate


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    min_neighbours = edges.groupBy(col("node").alias("root")).agg(
        F.min("root").alias("least")
    )
    return join_with_aggregate(edges, min_neighbours, "root", "left").select(
        "node", nvl("least", "root").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("least"))
    source_node = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    return join_with_aggregate(edges, min_neighbours, "node").select(
        source_node.alias("node"), col("least").alias("root")
    )


def _is_forest_of_stars(edges: DataFrame) -> bool:
    endpoints = edges.selectExpr(
        "stack(2, node, 1, 0, root, 0, 1) AS (id, as_node, as_root)"
    )
    return (
        endpoints.groupBy("id")
        .agg((F.sum("as_node") + F.max("as_root")).alias("roles"))
        .where("roles > 1")
        .count()
        == 0
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Given edges between `node` and `root`, return one row per node with its component's minimum node as `root`.

    The minimum node itself is omitted. The iteration count grows logarithmically with the longest path. Each
    iteration is materialized to shared storage, and no node's full adjacency list is ever collected in one place.
    """
    oriented_edges = edges.select(
        greatest("node", "root").alias("node"), least("node", "root").alias("root")
    )
    edges = materialize(oriented_edges.where("node != root").distinct())
    while not _is_forest_of_stars(edges):
        edges = materialize(_small_star(_large_star(edges)).distinct())
    return edges
