"""Exact near-duplicate detection for embeddings, using a dual cover tree traversal per label.

The top levels of each tree are stored in DataFrames. At each level, oversized nodes are split
around well-separated centres, and each candidate node pair is replaced by the child pairs that the
covering radii cannot resolve. Pairs that are too far apart are pruned. Fully linked pairs, as in a
dense cluster of near duplicates, are counted in bulk. Each remaining pair of small nodes is a tile,
within which a task continues the traversal down to individual points (``kernels.cover_tree``).

Identical vectors are deduplicated first. Pruning needs clustered data: for uniformly distributed
high-dimensional vectors no exact method can prune much, and the number of tiles grows
quadratically with the size of a label.
"""

from collections.abc import Callable, Iterator
from functools import partial, reduce
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    col,
    expr,
    inline,
    lit,
    pmod,
    row_number,
    size,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from daybook.llm.batches import Batches, map_batches, rebatch_by_group
from daybook.llm.components import find_component_roots
from daybook.llm.frames import KeyedFrame, saved
from daybook.llm.kernels import ragged
from daybook.llm.kernels.cover_tree import (
    TOLERANCE,
    CoverTree,
    cosine_to_distance,
    find_similar_pairs,
    farthest_first,
)
from daybook.operators.keyed import lookup_join

_FAN_OUT = 16
_CENTRE_SAMPLE_SIZE = 256
_CENTRES_SCHEMA = (
    "node long, centres array<struct<key: long, n_parts: long, vector: array<double>>>"
)


def vector_classes(
    vectors: DataFrame, min_cosine: float = 0.98, node_points: int = 2048
) -> DataFrame:
    """Return the link count and cluster of each (``vec_id``, ``embedding``, ``label``) row.

    Two rows are linked if they have the same label and dimension and their double-precision cosine
    similarity is at least ``min_cosine``. Returns ``vec_id``, ``n_links``, ``component_id`` (the
    smallest id in the connected component) and ``kept``. A row has no links if its label is null or
    its vector is null, empty, zero or contains a null or non-finite value. Duplicate rows are
    linked copies, of which one is kept; null ids sort last. Each task compares two nodes of at most
    ``node_points`` points.
    """
    keyed = KeyedFrame.by(vectors, "vec_id", "embedding", "label")
    members, points = _distinct_points(keyed)
    tiles, bulk_links = _traverse_tree(
        points, min_cosine, node_points, count_whole=True
    )
    summarize_tiles = partial(_compare_tiles, min_cosine=min_cosine, report=_summary)
    tile_links = map_batches(tiles, summarize_tiles, "key long, n long, root long")
    links = saved(reduce(DataFrame.unionByName, bulk_links, tile_links), "vector-links")
    link_counts = links.groupBy(col("key").alias("point")).agg(F.sum("n").alias("n"))
    roots = find_component_roots(links).toDF("point", "root")
    clusters = lookup_join(
        members, link_counts.join(roots, "point", "left"), ["point"]
    ).selectExpr(
        "key", "copies - 1 + coalesce(n, 0) AS n_links", "coalesce(root, point) AS root"
    )
    clusters = keyed.as_ids(clusters, vec_id="key", component_id="root")
    return clusters.selectExpr(
        "vec_id", "n_links", "component_id", "key = root AS kept"
    )


def similar_pairs(
    vectors: DataFrame, min_cosine: float = 0.98, node_points: int = 2048
) -> DataFrame:
    """Return the ``vector_classes`` links between distinct vectors, with ``vec_id`` < ``other_id``.

    Identical vectors within a label are represented by the one with the smallest id.
    """
    keyed = KeyedFrame.by(vectors, "vec_id", "embedding", "label")
    _, points = _distinct_points(keyed)
    tiles, _ = _traverse_tree(points, min_cosine, node_points, count_whole=False)
    list_pairs = partial(_compare_tiles, min_cosine=min_cosine, report=_pairs)
    pairs = map_batches(tiles, list_pairs, "key long, other long")
    return keyed.as_ids(pairs, vec_id="key", other_id="other").select(
        "vec_id", "other_id"
    )


def _distinct_points(vectors: KeyedFrame) -> tuple[DataFrame, DataFrame]:
    """Return each row's ``point`` and ``copies`` count, and the distinct points as unit vectors."""
    rows = vectors.select(
        "label", col("embedding").cast("array<double>").alias("vector")
    )
    is_valid = expr(
        "label IS NOT NULL AND forall(vector, x -> abs(x) < double('inf')) "
        "AND exists(vector, x -> x <> 0)"
    ).eqNullSafe(True)
    valid_rows = rows.filter(is_valid)
    deduplicated = valid_rows.groupBy("label", "vector").agg(
        F.min("key").alias("point"), F.count("*").alias("copies")
    )
    deduplicated = saved(deduplicated, "distinct-vectors")
    members = lookup_join(
        valid_rows, deduplicated, ["label", "vector"], "inner"
    ).select("key", "point", "copies")
    invalid_rows = rows.filter(~is_valid).selectExpr(
        "key", "key AS point", "1L AS copies"
    )
    root = xxhash64("label", size("vector")).alias("node")
    points = deduplicated.select(root, col("point").alias("key"), "copies", "vector")
    points = map_batches(
        points, _normalise, "node long, key long, copies long, vector array<double>"
    )
    return members.union(invalid_rows), saved(points, "tree-points")


def _traverse_tree(
    points: DataFrame, min_cosine: float, node_points: int, count_whole: bool
) -> tuple[DataFrame, list[DataFrame]]:
    """Return the points of the remaining tiles, and the links counted in bulk at each level."""
    if node_points < 1:
        raise ValueError("node_points must be at least 1")
    roots = points.groupBy("node").agg(*_node_aggregates())
    nodes = saved(
        roots.selectExpr("*", "CAST(NULL AS array<double>) AS centre", "2D AS radius"),
        "nodes",
    )
    pairs = nodes.selectExpr("node AS a", "node AS b")
    bulk_links = []
    max_distance = float(cosine_to_distance(min_cosine))
    for level in count():
        large_nodes = nodes.filter(col("size") > node_points).select("node", "size")
        if large_nodes.isEmpty():
            break
        points, children = _split_large_nodes(points, large_nodes, node_points, level)
        small_nodes = nodes.filter(col("size") <= node_points).withColumn(
            "parent", col("node")
        )
        nodes = saved(children.unionByName(small_nodes), "nodes")
        candidates = _child_pairs(pairs, nodes).filter(
            col("nearest") <= max_distance + TOLERANCE
        )
        candidates = saved(candidates, "node-pairs")
        is_fully_linked = lit(count_whole) & (
            col("farthest") <= max_distance - TOLERANCE
        )
        if not candidates.filter(is_fully_linked).isEmpty():
            bulk_links.append(
                _summarize_fully_linked_pairs(
                    candidates.filter(is_fully_linked), nodes, points
                )
            )
        pairs = candidates.filter(~is_fully_linked).select("a", "b")

    tile_sides = pairs.selectExpr(
        "xxhash64(a, b) AS tile",
        "posexplode(array_distinct(array(a, b))) AS (side, node)",
    )
    tiles = lookup_join(points, tile_sides, ["node"], "inner").repartition("tile")
    return tiles.sortWithinPartitions("tile", "side", "key"), bulk_links


def _node_aggregates() -> list[Column]:
    return [
        F.count("*").alias("size"),
        F.sum("copies").alias("n_rows"),
        F.min("key").alias("first"),
    ]


def _summarize_fully_linked_pairs(
    pairs: DataFrame, nodes: DataFrame, points: DataFrame
) -> DataFrame:
    """Compute the equivalent of ``_summary`` for node pairs whose points are all linked."""
    directed_pairs = (
        pairs["a", "b"].union(pairs.filter("a <> b")["b", "a"]).toDF("own", "node")
    )
    neighbours = lookup_join(
        directed_pairs, nodes["node", "n_rows", "first"], ["node"], "inner"
    )
    node_totals = neighbours.groupBy("own").agg(
        F.sum("n_rows").alias("n"), F.min("first").alias("root")
    )
    connecting_links = lookup_join(
        neighbours, node_totals, ["own"], "inner"
    ).selectExpr("first AS key", "0L AS n", "root")
    self_pairs = pairs.filter("a = b").selectExpr("a AS own", "true AS counts_itself")
    node_totals = node_totals.join(self_pairs, "own", "left").withColumnRenamed(
        "own", "node"
    )
    n_links = expr("n - IF(counts_itself, copies, 0) AS n")
    return (
        lookup_join(points, node_totals, ["node"], "inner")
        .select("key", n_links, "root")
        .union(connecting_links)
    )


def _split_large_nodes(
    points: DataFrame, large_nodes: DataFrame, node_points: int, level: int
) -> tuple[DataFrame, DataFrame]:
    """Reassign the points of large nodes to child nodes; return all points and the new children.

    Each point is assigned to its nearest centre. A skewed centre, such as one in a dense cluster of
    near duplicates, is salted across several children so that nodes shrink at every level.
    """
    sample_hash = xxhash64("key", lit(level))
    sample_rank = row_number().over(Window.partitionBy("node").orderBy(sample_hash))
    candidates = lookup_join(points, large_nodes, ["node"], "inner").filter(
        pmod(sample_hash, "size") < 2 * _CENTRE_SAMPLE_SIZE
    )
    sample = candidates.withColumn("drawn", sample_rank).filter(
        col("drawn") <= _CENTRE_SAMPLE_SIZE
    )
    choose_centres = partial(_choose_centres, node_points=node_points)
    centres = saved(
        map_batches(
            sample.sortWithinPartitions("node", "drawn"),
            choose_centres,
            _CENTRES_SCHEMA,
        ),
        "centres",
    )

    def build_assignment(centre: Column) -> Column:
        distance = _distance(col("vector"), centre["vector"]).alias("distance")
        salt = pmod(xxhash64(sample_hash), centre["n_parts"]).alias("part")
        return struct(distance, centre["key"].alias("centre_key"), salt)

    nearest = array_min(transform("centres", build_assignment)).alias("nearest")
    assigned = lookup_join(points, centres, ["node"]).select(*points.columns, nearest)
    assigned = saved(assigned, "tree-points").select(
        "*", "nearest.*", col("node").alias("parent")
    )
    assigned = assigned.withColumn(
        "node", expr("IF(nearest IS NULL, node, xxhash64(node, centre_key, part))")
    )
    children = assigned.filter("nearest IS NOT NULL").groupBy(
        "parent", "node", "centre_key"
    )
    children = children.agg(*_node_aggregates(), F.max("distance").alias("radius"))
    centre_vectors = centres.select(inline("centres")).selectExpr(
        "key AS centre_key", "vector AS centre"
    )
    return assigned.select(*points.columns), children.join(
        centre_vectors, "centre_key"
    ).drop("centre_key")


def _child_pairs(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return child node pairs with lower (``nearest``) and upper (``farthest``) distance bounds."""
    for side in "ab":
        children = nodes.select(
            col("parent").alias(side), struct("*").alias(f"child_{side}")
        )
        pairs = lookup_join(pairs, children, [side], "inner")
    a, b = col("child_a"), col("child_b")
    # A root that was never split has no centre, and is only ever paired with itself.
    distance = when(a["node"] == b["node"], 0.0).otherwise(
        _distance(a["centre"], b["centre"])
    )
    radius_sum = a["radius"] + b["radius"]
    return pairs.filter("a <> b OR child_a.node <= child_b.node").select(
        a["node"].alias("a"),
        b["node"].alias("b"),
        (distance - radius_sum).alias("nearest"),
        (distance + radius_sum).alias("farthest"),
    )


def _distance(vector: Column, other: Column) -> Column:
    squared_diffs = zip_with(vector, other, lambda x, y: (x - y) * (x - y))
    return sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))


def _normalise(batches: Batches) -> Batches:
    for batch in filter(len, batches):
        sizes = batch["vector"].value_lengths().to_numpy()
        values = batch["vector"].flatten().to_numpy()
        bounds = ragged.sizes_to_bounds(sizes)
        # Scaling by the largest component first keeps the squares from overflowing.
        values = values / np.repeat(
            np.maximum.reduceat(np.abs(values), bounds[:-1]), sizes
        )
        values /= np.repeat(np.sqrt(np.add.reduceat(values**2, bounds[:-1])), sizes)
        yield batch.drop_columns("vector").append_column(
            "vector", ragged.to_lists(values, bounds)
        )


def _iter_vector_groups(
    batches: Batches, group_col: str
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in rebatch_by_group(batches, group_col):
        for start, end in pairwise(
            ragged.run_bounds(batch[group_col].to_numpy()).tolist()
        ):
            group = batch[start:end]
            yield group, group["vector"].flatten().to_numpy().reshape(end - start, -1)


def _choose_centres(batches: Batches, node_points: int) -> Batches:
    for sample, vectors in _iter_vector_groups(batches, "node"):
        n_children = min(_FAN_OUT, sample["size"][0].as_py() // node_points + 1)
        centre_idx, n_nearest = farthest_first(vectors, n_children)
        n_parts = np.maximum(np.rint(n_children * n_nearest / len(sample)), 1).astype(
            np.int64
        )
        centres = (
            sample.select(["key", "vector"])
            .take(centre_idx)
            .add_column(1, "n_parts", pa.array(n_parts))
        )
        centre_list = ragged.to_lists(centres.to_struct_array(), [0, len(centre_idx)])
        yield pa.record_batch({"node": sample["node"][:1], "centres": centre_list})


def _compare_tiles(
    batches: Batches,
    min_cosine: float,
    report: Callable[[pa.RecordBatch, np.ndarray], dict],
) -> Batches:
    for tile, vectors in _iter_vector_groups(batches, "tile"):
        n_left = int(np.searchsorted(tile["side"].to_numpy(), 1))
        left = CoverTree(vectors[:n_left])
        right, offset = (
            (left, 0) if n_left == len(tile) else (CoverTree(vectors[n_left:]), n_left)
        )
        linked = np.zeros((len(tile), len(tile)), bool)
        for left_idx, right_idx in find_similar_pairs(left, right, min_cosine):
            linked[left_idx, right_idx + offset] = linked[
                right_idx + offset, left_idx
            ] = True
        np.fill_diagonal(linked, False)
        yield pa.record_batch(report(tile, linked))


def _summary(tile: pa.RecordBatch, linked: np.ndarray) -> dict:
    """Return each linked point's count of linked rows and its component root within the tile."""
    keys = tile["key"].to_numpy()
    copies = tile["copies"].to_numpy()
    points = np.flatnonzero(linked.any(axis=1))
    roots = np.full(len(keys), -1)
    counts = np.zeros(len(keys), np.int64)
    for root in points:
        stack = [root] if roots[root] < 0 else []
        roots[stack] = root
        while stack:
            point = stack.pop()
            neighbours = np.flatnonzero(linked[point])
            counts[point] = copies[neighbours].sum()
            stack += neighbours[roots[neighbours] < 0].tolist()
            roots[neighbours] = root
    return {"key": keys[points], "n": counts[points], "root": keys[roots[points]]}


def _pairs(tile: pa.RecordBatch, linked: np.ndarray) -> dict:
    left_keys, right_keys = (
        tile["key"].to_numpy()[indices] for indices in np.nonzero(linked)
    )
    return {
        "key": left_keys[left_keys < right_keys],
        "other": right_keys[left_keys < right_keys],
    }
