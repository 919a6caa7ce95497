"""Test connected components against a reference union-find implementation."""

import random

from lotwise.llm.components import connected_components, min_per_component
from lotwise.sources.tables import create_small_df
from tests.llm.made_up import least_reachable


def test_matches_union_find_on_chain_star_loops_and_random_edges(spark, as_if_large):
    rng = random.Random(1)
    edges = [(node, node + 1) for node in range(150)] + [
        (700, 700),
        (701, 702),
        (702, 701),
    ]
    edges += [(500, node) for node in range(200, 500)]
    edges += [(rng.randrange(-200, 0), rng.randrange(-200, 0)) for _ in range(120)]
    labels_df = connected_components(
        create_small_df(spark, edges, "a bigint, b bigint")
    )
    actual = min_per_component(
        labels_df.selectExpr("node", "node own"), labels_df, "own"
    ).collect()
    non_loop_edges = [(a, b) for a, b in edges if a != b]
    nodes = {node for edge in non_loop_edges for node in edge}
    assert sorted(actual) == sorted(least_reachable(nodes, non_loop_edges).items())


def test_no_edges_returns_empty_result(spark):
    assert connected_components(
        create_small_df(spark, [], "a bigint, b bigint")
    ).isEmpty()
