"""Distributed connected components for clustering rows from edges between their distinct contents.

Uses alternating large-star and small-star steps (Kiveris et al., 2014), which converge in a logarithmic
number of iterations and never increase the edge count. No rows or edges are collected to one machine.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsegate.llm.frames import (
    salted_join,
    aggregate_with_salts,
    with_group_aggregates,
)
from pulsegate.operators.shaping import with_expressions
from pulsegate.sources.storage import stored


def deduplicate_by_digest(df: DataFrame, **aggregates: str) -> DataFrame:
    """Deduplicate rows of `id` and `digest` by digest, so that exact duplicates are compared only once.

    The materialized result has a unique `node`, the row count `copies`, the minimum id `first_id`, and `aggregates`.
    """
    distinct_df = aggregate_with_salts(
        df, "digest", "id", first_id="min(id)", copies="count(1)", **aggregates
    )
    return stored(distinct_df.withColumn("node", F.monotonically_increasing_id()))


def assign_cluster_ids(
    df: DataFrame, distinct_df: DataFrame, edges: DataFrame
) -> DataFrame:
    """Join each row to its deduplicated record and add `class_id`, the minimum id in its connected component.

    `edges` has columns `node` and `other`. A row with no match in `distinct_df` forms a singleton cluster.
    """
    components = connected_components(edges)
    node_roots = components.unionByName(
        components.select("root", F.col("root").alias("node")).distinct()
    )
    members = node_roots.join(distinct_df.select("node", "first_id"), "node")
    clusters = with_group_aggregates(
        members, "root", "node", class_id="min(first_id)"
    ).select("node", "class_id")
    joined_df = salted_join(
        df, distinct_df.join(clusters, "node", "left"), "digest", "id", "left"
    )
    return with_expressions(joined_df, class_id="coalesce(class_id, first_id, id)")


def connected_components(pairs: DataFrame) -> DataFrame:
    """Return `node` and `root` for each non-root node, where `root` is the minimum node in its component."""
    edges = pairs.filter("node != other").selectExpr(
        "greatest(node, other) AS node", "least(node, other) AS root"
    )
    edges = stored(edges.distinct())
    while not _is_star_forest(edges):
        edges = stored(_small_star(_large_star(edges)))
    return edges


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, node, root, root, node) AS (node, other)")


def _is_star_forest(edges: DataFrame) -> bool:
    """Check for convergence: every node with a smaller neighbour has exactly one neighbour."""
    neighbours = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.min("other").alias("least"), F.max("other").alias("greatest"))
    )
    return neighbours.filter("least < node AND least < greatest").count() == 0


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    edges_with_min = with_group_aggregates(
        _symmetrize_edges(edges), "node", "other", smallest="min(other)"
    )
    return edges_with_min.filter("other > node").selectExpr(
        "other AS node", "least(smallest, node) AS root"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    edges_with_min = with_group_aggregates(edges, "node", "root", smallest="min(root)")
    return edges_with_min.selectExpr(
        "IF(root = smallest, node, root) AS node", "smallest AS root"
    ).distinct()
