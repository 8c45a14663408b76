import random
from unittest.mock import Mock

import numpy as np
import pyarrow as pa

from daybook.llm import tiles
from daybook.llm.components import find_component_roots
from daybook.llm.kernels.minhash import MinHashConfig
from daybook.llm.near_duplicates import drop_near_duplicates, near_duplicate_classes
from tests.llm import brute_force
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    LONG_TEXT,
    EDGE_CASE_ID_ROWS,
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    prose,
    sorted_tuples,
)


def test_clusters_match_brute_force_for_edge_cases_chains_and_threshold_pairs(spark):
    words = [f"w{n}" for n in range(200)]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS[:-1],
        apply_random_edits(LONG_TEXT, 1, 500),
        "ONE",
        "É",
        "é",
        "a b",
        "a  B\n",
    ]
    texts += [" ".join(words[:n]) for n in (34, 44, 58)]
    texts += [" ".join(words[n : n + 50]) for n in range(140, 80, -5)]
    clusters = sorted_tuples(near_duplicate_classes(documents(spark, texts)))
    assert clusters == brute_force.near_duplicate_clusters(dict(enumerate(texts)))
    assert [row[1:3] for row in clusters[19:22]] == [(30, 19), (40, 19), (54, 21)]


def test_large_cluster_stays_connected_across_tiles(spark):
    variants = [apply_random_edits(prose(1), n, 1 + n % 6) for n in range(150)]
    texts = [
        *variants,
        *(apply_random_edits(text, 999, 2) for text in variants[5::6]),
        *map(prose, range(2, 12)),
    ]
    clusters_df = near_duplicate_classes(documents(spark, texts), block_docs=20)
    assert sorted_tuples(clusters_df) == brute_force.near_duplicate_clusters(
        dict(enumerate(texts))
    )


def test_verifies_long_chain_per_lsh_band(spark, monkeypatch):
    words = [f"w{n}" for n in range(2000)]
    spanning_links_spy = Mock(wraps=tiles.spanning_links)
    monkeypatch.setattr(tiles, "spanning_links", spanning_links_spy)
    texts = [" ".join(words[n * 6 + n // 8 :][:50]) for n in range(240)]
    clusters = sorted_tuples(
        near_duplicate_classes(documents(spark, texts), block_docs=5)
    )
    assert clusters == brute_force.near_duplicate_clusters(dict(enumerate(texts)))
    assert spanning_links_spy.called and sum(is_kept for *_, is_kept in clusters) == 30


def test_bands_and_sketches_accept_threshold_pairs_and_reject_dissimilar_pairs():
    config = MinHashConfig()

    def get_candidate_mask(n_shared: int) -> np.ndarray:
        texts = [
            " ".join(f"{pair}.{n}" for n in range(k + 4))
            for pair in range(3000)
            for k in (40, n_shared)
        ]
        signatures = config.samples(config.shingle_sets(pa.array(texts)))
        bands = config.bands(signatures)
        sketches = config.odd_sketches(signatures)
        hamming_distances = np.bitwise_count(sketches[::2] ^ sketches[1::2]).sum(axis=1)
        return (bands[::2] == bands[1::2]).any(axis=1) & (
            hamming_distances <= config.max_odd_bits
        )

    assert get_candidate_mask(30).all() and not get_candidate_mask(16).any()


def test_deduplicates_rows_and_preserves_all_columns(spark):
    deduplicated_df = drop_near_duplicates(documents(spark, EDGE_CASE_ID_ROWS))
    assert sorted_tuples(deduplicated_df) == sorted(
        (*row, None, *CONFLICTING_COLUMNS) for row in EDGE_CASE_ID_ROWS[1:4]
    )


def test_finds_connected_components_of_shuffled_chain_and_star_graphs(spark):
    chain = random.Random(0).sample(range(60), 60)
    edges = [*zip(chain, chain[1:]), *((n, 200) for n in range(100, 150)), (300, 300)]
    expected_roots = brute_force.components(
        {node for edge in edges for node in edge}, edges
    )
    roots_df = find_component_roots(spark.createDataFrame(edges, "key long, root long"))
    assert sorted_tuples(roots_df) == sorted(
        (key, root) for key, root in expected_roots.items() if key != root
    )
