import numpy as np
import pyarrow as pa
import pytest

from daybook.llm import similar_vectors
from daybook.llm.kernels.cover_tree import CoverTree, find_similar_pairs
from daybook.llm.similar_vectors import similar_pairs, vector_classes
from tests.llm import brute_force
from tests.llm.corpus import sorted_tuples, with_conflicting_columns


def table(spark, rows):
    schema = pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(pa.float64()), "label": pa.int32()}
    )
    rows = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return with_conflicting_columns(spark.createDataFrame(rows).coalesce(3))


def make_clustered_vectors(n_points: int, n_dimensions: int) -> np.ndarray:
    """Generate unit vectors around a few cluster centres, with noise ranging from zero to large."""
    rng = np.random.default_rng(n_dimensions)
    centres = rng.normal(size=(6, n_dimensions))[rng.integers(6, size=n_points)]
    noise_scale = rng.choice([0, 1e-9, 0.02, 0.1, 0.15, 2], size=(n_points, 1))
    points = centres + noise_scale * rng.normal(size=centres.shape)
    return points / np.linalg.norm(points, axis=1, keepdims=True)


@pytest.mark.parametrize("n_dimensions", [2, 8, 64])
@pytest.mark.parametrize("min_cosine", [-0.5, 0.7, 0.98])
def test_dual_tree_traversal_finds_each_similar_pair_once(n_dimensions, min_cosine):
    left, right = np.split(make_clustered_vectors(900, n_dimensions), [600])
    pair_counts = np.zeros((600, 300), int)
    for pairs in find_similar_pairs(CoverTree(left), CoverTree(right), min_cosine):
        np.add.at(pair_counts, pairs, 1)
    assert (pair_counts == (left @ right.T >= min_cosine)).all()


def test_cover_tree_satisfies_covering_and_level_invariants():
    points = make_clustered_vectors(500, 4)
    tree = CoverTree(points)
    for node in np.flatnonzero(tree.radius > 1e-5):
        point_indices = tree.points(np.array([node]))
        children = tree.children(np.array([node]))
        distances = np.linalg.norm(points[point_indices] - tree.centre[node], axis=1)
        assert distances.max() <= tree.radius[node] + 1e-7
        assert tree.points(children).tolist() == point_indices.tolist()
        assert (
            tree.radius[children].max() <= 2 ** np.ceil(np.log2(tree.radius[node])) / 2
        )


def test_clusters_match_brute_force_with_mixed_tree_depths(spark):
    rows = [
        (i, list(point), int(i % 10 == 0))
        for i, point in enumerate(make_clustered_vectors(500, 3))
    ]
    rows += [(500, [1.0, 0.0], 2), (501, [1.0, 0.1], 2)]
    vectors_df = table(spark, rows)
    assert sorted_tuples(
        vector_classes(vectors_df, node_points=12)
    ) == brute_force.vector_clusters(rows, 0.98)


def test_dense_cluster_is_counted_without_computing_tiles(spark, monkeypatch):
    dense_cluster = 1 + 1e-3 * np.random.default_rng(0).normal(size=(600, 8))
    rows = [(i, list(dense_cluster[i % 600]), 1) for i in range(700)]
    monkeypatch.setattr(similar_vectors, "_summary", None)
    clusters_df = vector_classes(table(spark, rows), node_points=100)
    assert sorted_tuples(clusters_df) == [(i, 699, 0, i == 0) for i in range(700)]


def test_invalid_vectors_match_nothing_and_duplicates_match_each_other(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
    ]
    rows = [(vector, 1) for vector in invalid_vectors * 2] + [([1.0, 1.0], None)] * 2
    rows += [
        (vector, 1)
        for vector in ([1.0, 1.0], [1.0, 1.0], [1e300, 1.1e300], [1e-300, 1e-300])
    ]
    rows += [([1.0, 1.0, 0.0], 1), ([1.0, 1.0], 2), ([-1.0, -1.0], 1)]
    rows = [(i, *row) for i, row in enumerate(rows)]
    assert sorted_tuples(
        vector_classes(table(spark, rows))
    ) == brute_force.vector_clusters(rows, 0.98)
    assert sorted_tuples(similar_pairs(table(spark, rows))) == [
        (14, 16),
        (14, 17),
        (16, 17),
    ]


def test_duplicate_rows_and_null_ids_count_as_separate_vectors(spark):
    clusters_df = vector_classes(
        table(spark, [(3, [1.0], 1), (3, [1.0], 1), (None, [2.0], 1)])
    )
    assert sorted_tuples(clusters_df) == [
        (3, 2, 3, False),
        (3, 2, 3, True),
        (None, 2, 3, False),
    ]
