import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest

from daybook.layouts import SESSION_SCHEMA
from daybook.reports.agents import handoff_rank
from daybook.reports.contacts import identity_clusters
from tests.builders import row_counts, make_df, session


def test_identity_clusters_link_transitively_except_through_gateways(spark):
    chain_edges = [
        (f"c{n + step:03}", f"link{n}") for n in range(300) for step in (0, 1)
    ]
    shared_origin_edges = [(f"f{n:02}", "family") for n in range(20)] * 2
    gateway_edges = [(f"g{n:02}", "gateway") for n in range(21)]
    invalid_edges = [
        ("a", ""),
        ("b", ""),
        ("a", None),
        ("anonimo", "family"),
        ("", "family"),
    ]
    rows = [
        session("1", id_contato=c, origem=o)
        for c, o in chain_edges + shared_origin_edges + gateway_edges + invalid_edges
    ]
    clusters = identity_clusters(make_df(spark, SESSION_SCHEMA, rows))
    assert row_counts(clusters, "cluster_id", "n_contacts", "n_sessions") == {
        ("c000", 301, 600): 301,
        ("f00", 20, 40): 20,
        ("a", 1, 2): 1,
        ("b", 1, 1): 1,
        **{(contact, 1, 1): 1 for contact, _ in gateway_edges},
    }


def solve_pagerank(agent_lists: list[str | None]) -> dict[str, tuple]:
    paths = [
        [a.strip().lower() for a in (text or "").split(",") if a.strip()]
        for text in agent_lists
    ]
    agents = sorted({agent for path in paths for agent in path})
    handoffs = Counter((a, b) for path in paths for a, b in pairwise(path) if a != b)
    weights = np.array([[handoffs[a, b] for b in agents] for a in agents])
    n = len(agents)
    transition_matrix = np.array(
        [row / row.sum() if row.sum() else np.full(n, 1 / n) for row in weights]
    )
    scores = np.linalg.solve(
        np.eye(n) - 0.85 * transition_matrix.T, np.full(n, 0.15 / n)
    )
    return dict(zip(agents, zip(weights.sum(axis=1), weights.sum(axis=0), scores)))


RANDOM = random.Random(3)


@pytest.mark.parametrize(
    "lists",
    [
        [",".join(RANDOM.choices("abcdefgh", k=3)) for _ in range(40)]
        + ["a,sink", " , ", None],
        ["x, Y", "y,x", "z,z,x", "alone", "p,q,r,p", "s,p"],
        ["only"],
    ],
    ids=["dense with a sink", "separate cycles", "no handoffs"],
)
def test_handoff_rank_matches_exact_pagerank(spark, lists):
    sessions = make_df(
        spark, SESSION_SCHEMA, [session("1", agentes=text) for text in lists]
    )
    actual = {
        agent: tuple(metrics) for agent, *metrics in handoff_rank(sessions).collect()
    }
    assert actual == {
        agent: pytest.approx(metrics, rel=1e-8)
        for agent, metrics in solve_pagerank(lists).items()
    }
