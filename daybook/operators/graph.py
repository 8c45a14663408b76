"""Iterative graph algorithms built on joins and aggregations, with state materialized to tables."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    lit,
    sort_array,
)

from daybook.operators.keyed import lookup_join
from daybook.sources.workspace import materialize

_STEPS_PER_PASS = 6


def connected_components(groups: DataFrame) -> DataFrame:
    """Label each ``node`` with a ``component``, given small arrays of connected ``members``.

    Uses randomised contraction: each pass maps every node to whichever of itself and its neighbours
    has the lowest hash under a new seed, then drops single-node groups. The graph shrinks by a
    constant factor per pass, so even a chain of n nodes needs only about log n passes, and no node
    ever collects its whole component. Each component is labelled with one of its nodes.
    """
    mappings = []
    groups = materialize(groups.select("members"), "linked-groups")
    for seed in count():
        mapping, groups = _contract(groups, seed)
        mappings.append(mapping)
        if groups.isEmpty():
            break

    labels = mappings.pop()
    for mapping in reversed(mappings):
        final_labels = labels.toDF("component", "final")
        labels = lookup_join(mapping, final_labels, ["component"]).select(
            "node", coalesce("final", "component").alias("component")
        )
    return labels


def _contract(groups: DataFrame, seed: int) -> tuple[DataFrame, DataFrame]:
    """Run one pass and return the node-to-component mapping and remaining multi-node groups."""
    min_member = expr(
        f"array_min(transform(members, id -> struct(xxhash64(id, {seed}), id)))"
    )
    nodes = groups.withColumn("first", min_member).withColumn(
        "node", explode("members")
    )
    representatives = nodes.groupBy("node").agg(F.min("first")["id"].alias("component"))
    mapping = materialize(representatives, "merged-nodes")
    relabelled = lookup_join(nodes, mapping, ["node"], "inner").groupBy("members")
    merged = relabelled.agg(collect_set("component").alias("merged")).filter(
        "size(merged) > 1"
    )
    remaining = merged.select(sort_array("merged").alias("members"))
    return mapping, materialize(remaining, "linked-groups")


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Compute each ``node``'s weighted PageRank ``score`` from (source, target, weight) ``edges``.

    Sinks (nodes without outgoing edges) distribute their score uniformly over all nodes. This only
    adds to the teleport term, so that term is held fixed for a pass of several iterations and
    updated between passes, avoiding a global aggregation per iteration. Stops when no score's
    relative change in one iteration exceeds ``tolerance``.
    """
    if not 0 <= damping < 1:
        raise ValueError("damping must be at least 0 and below 1")
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("given"))
    transitions = lookup_join(edges, out_weights, ["source"], "inner").selectExpr(
        "source AS node", "target", "weight / given AS share"
    )
    # Zero-weight self-loops retain nodes with no incoming edges and carry the previous score
    # forward. They are the only edges with a non-null is_sink.
    self_loops = nodes.join(
        out_weights, nodes["node"] == out_weights["source"], "left"
    ).selectExpr("node", "node AS target", "0D AS share", "given IS NULL AS is_sink")
    links = materialize(
        transitions.unionByName(self_loops, allowMissingColumns=True), "rank-links"
    )

    scores = links.filter("is_sink IS NOT NULL").selectExpr(
        "node", "1D AS score", "0D AS before", "is_sink"
    )
    while True:
        n_nodes, total_score, sink_score, max_change = scores.selectExpr(
            "count(*)",
            "sum(score)",
            "sum(IF(is_sink, score, 0))",
            "max(abs(1 - before / score))",
        ).first()
        scores = scores.select("node", (col("score") / lit(total_score)).alias("score"))
        if n_nodes == 0 or max_change <= tolerance:
            return scores
        teleport = (1 - damping + damping * sink_score / total_score) / n_nodes
        update_exprs = [
            (teleport + damping * expr("sum(share * score)")).alias("score"),
            expr("max(IF(is_sink IS NULL, NULL, score)) AS before"),
            expr("max(is_sink) AS is_sink"),
        ]
        for _ in range(_STEPS_PER_PASS):
            contributions = lookup_join(
                links, scores.select("node", "score"), ["node"], "inner"
            )
            scores = contributions.groupBy(col("target").alias("node")).agg(
                *update_exprs
            )
        scores = materialize(scores, "rank-scores")
