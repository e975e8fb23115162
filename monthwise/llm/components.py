"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Edges point from a `node` to a smaller `root`. Each iteration is checkpointed to shared storage, and the number of
iterations grows with the logarithm of a component's size, not with its diameter.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, greatest, least, lit, when

from monthwise.llm.shuffles import salted_join, checkpoint_rows, with_group_aggregate


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its smallest neighbour."""
    min_neighbours = edges.groupBy("node").agg(F.min("root")).toDF("root", "lowest")
    return salted_join(edges, min_neighbours, "root", "node").select(
        "node", coalesce("lowest", "root").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    edges_with_min = with_group_aggregate(
        edges, "node", "lowest", F.min, col("root"), "root"
    )
    new_node = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
    return edges_with_min.select(
        new_node.alias("node"), col("lowest").alias("root")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.select("node", lit(True).alias("has_root")).union(
        edges.select("root", lit(False))
    )
    return (
        endpoints.groupBy("node")
        .agg(expr("any(has_root) AND count(*) > 1").alias("inner"))
        .filter("`inner`")
        .isEmpty()
    )


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return `(node, root)` for each non-root node of a two-column edge list. A component's root is its smallest node."""
    endpoint_cols = edge_list.columns
    directed_edges = edge_list.select(
        greatest(*endpoint_cols).alias("node"), least(*endpoint_cols).alias("root")
    )
    edges = checkpoint_rows(directed_edges.filter("node != root").distinct())
    while not _is_star_forest(edges):
        edges = checkpoint_rows(_small_star(checkpoint_rows(_large_star(edges))))
    return edges
