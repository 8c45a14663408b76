"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr

from daybook.llm.frames import saved
from daybook.operators.keyed import lookup_join


def find_component_roots(input_edges: DataFrame) -> DataFrame:
    """Given edges (``key``, ``root``), map each ``key`` to its component's minimum as ``root``.

    Roots get no row of their own. Each step is a partially aggregated minimum and a join that
    adaptive query execution can split, so no task has to hold an entire component, and the edge
    count never grows. Edges that already form a star forest need no iterations.
    """
    edges = _normalize_edges(input_edges)
    while not _is_star_forest(edges):
        edges = _normalize_edges(_small_star(_large_star(edges)))
    return edges


def _normalize_edges(edges: DataFrame) -> DataFrame:
    oriented_edges = edges.selectExpr(
        "greatest(key, root) AS key", "least(key, root) AS root"
    )
    return saved(oriented_edges.filter("key <> root").distinct(), "component-links")


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("key").agg(F.min("root").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = lookup_join(edges, _min_neighbours(edges).toDF("root", "lowest"), ["root"])
    return joined.select("key", coalesce("lowest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    return lookup_join(edges, _min_neighbours(edges), ["key"], "inner").selectExpr(
        "IF(root = lowest, key, root) AS key", "lowest AS root"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.selectExpr("stack(2, key, true, root, false) AS (node, is_leaf)")
    node_flags = endpoints.groupBy("node").agg(
        expr("max(is_leaf) AND count(*) > 1 AS is_inner")
    )
    return node_flags.filter("is_inner").count() == 0
