"""Test that cover trees preserve their invariants and find the same pairs as brute-force search."""

import math

import numpy as np
import pytest

from lotwise.llm import cover_tree
from lotwise.llm.cover_tree import RADII, CoverTree, threshold_pairs, normalize_vectors
from lotwise.llm.embedding_dedup import find_near_duplicate_vectors, find_similar_pairs
from lotwise.sources.tables import create_small_df
from tests.llm.made_up import least_reachable, with_clashing_columns

EMBEDDING_SCHEMA = "vec_id bigint, embedding array<double>"


def make_clustered_vectors(seed: int, count: int, dimensions: int) -> np.ndarray:
    """Generate clusters of varying spread, from near-duplicates to vectors with no close match."""
    rng = np.random.default_rng(seed)
    centroids = np.random.default_rng(0).normal(size=(12, dimensions))
    cluster_ids = rng.integers(12, size=count)
    noise = rng.normal(size=(count, dimensions)) * (0.001 + 0.03 * cluster_ids[:, None])
    return (centroids[cluster_ids] + noise) * rng.uniform(0.1, 10, (count, 1))


def build_cover_tree(vectors: np.ndarray) -> CoverTree:
    return CoverTree.build(vectors, np.arange(len(vectors)))


def pairs_of(left: CoverTree, right: CoverTree, threshold: float) -> list[tuple]:
    batches = threshold_pairs(left, right, threshold)
    return [
        pair for a, b, _ in batches for pair in zip(left.labels[a], right.labels[b])
    ]


def test_levels_satisfy_nesting_and_covering_invariants():
    tree = build_cover_tree(make_clustered_vectors(1, 700, 5))
    assert (
        sorted(tree.labels) == list(range(700)) and len(tree.levels[-1].starts) == 700
    )
    for parent_level, level, radius in zip(tree.levels, tree.levels[1:], [*RADII, 0]):
        assert set(parent_level.starts) <= set(level.starts)
        assert level.radii.max() <= radius + 1e-9


@pytest.mark.parametrize("dimensions", [1, 3, 64])
@pytest.mark.parametrize("threshold", [-0.5, 0.8, 0.95, 0.9999])
def test_traversal_finds_each_pair_once(dimensions, threshold):
    left_vectors = make_clustered_vectors(1, 600, dimensions)
    right_vectors = make_clustered_vectors(2, 300, dimensions)
    left = build_cover_tree(left_vectors)
    right = build_cover_tree(right_vectors)
    cross_pairs = np.argwhere(
        normalize_vectors(left_vectors) @ normalize_vectors(right_vectors).T
        >= threshold
    )
    self_join_pairs = np.argwhere(
        np.triu(
            normalize_vectors(right_vectors) @ normalize_vectors(right_vectors).T
            >= threshold,
            1,
        )
    )
    assert sorted(pairs_of(left, right, threshold)) == list(map(tuple, cross_pairs))
    assert (
        sorted(map(sorted, pairs_of(right, right, threshold)))
        == self_join_pairs.tolist()
    )


def test_traversal_prunes_comparisons_on_low_dimensional_data(monkeypatch):
    comparisons = []
    original_touching = cover_tree._touching
    monkeypatch.setattr(
        cover_tree,
        "_touching",
        lambda *args: comparisons.append(result := original_touching(*args)) or result,
    )
    tree = build_cover_tree(np.random.default_rng(1).normal(size=(20_000, 4)))
    pairs_of(tree, tree, 0.999)
    assert sum(matrix.size for matrix in comparisons) < 0.05 * 20_000**2


def test_pairs_and_components_match_brute_force_across_blocks(spark, as_if_large):
    vectors = make_clustered_vectors(1, 500, 16)
    vectors = np.concatenate([vectors, vectors[:20], np.tile(vectors[7], (200, 1))])
    near_duplicates = np.random.default_rng(1).normal(vectors[3], 1e-3, (300, 16))
    vectors = np.concatenate([vectors, near_duplicates])
    adjacency = normalize_vectors(vectors) @ normalize_vectors(vectors).T >= 0.95
    components = least_reachable(
        range(len(vectors)), np.argwhere(np.triu(adjacency)).tolist()
    )
    embeddings_df = create_small_df(
        spark, enumerate(vectors.tolist()), EMBEDDING_SCHEMA
    )

    actual = find_near_duplicate_vectors(embeddings_df, block_rows=32).collect()
    expected = [
        (vec_id, adjacency[vec_id].sum() - 1, root, vec_id == root)
        for vec_id, root in components.items()
    ]
    assert sorted(actual) == expected
    pairs = find_similar_pairs(
        embeddings_df.filter("vec_id < 520"), block_rows=64
    ).collect()
    distinct_vector_pairs = np.argwhere(np.triu(adjacency[:500, :500], 1)).tolist()
    assert sorted(list(row[:2]) for row in pairs) == distinct_vector_pairs


def test_handles_edge_case_vectors_and_duplicate_rows(spark):
    invalid_vectors = [None, [], [0.0, -0.0], [1.0, None], [1.0, math.nan]]
    invalid_vectors += [[math.inf, 0.0], [-math.inf, 1.0]]
    rows = list(enumerate(invalid_vectors * 2))
    rows += [(20, [1e300, 0.0]), (21, [1e-300]), (22, [1.0, 0.1]), (22, [1.0, 0.1])]
    rows += [(None, [2.0, 0.0]), (23, [-1.0, 0.0])]
    actual_df = find_near_duplicate_vectors(
        with_clashing_columns(create_small_df(spark, rows, EMBEDDING_SCHEMA))
    )
    expected = [(vec_id, 0, vec_id, True) for vec_id in [*range(14), 23]]
    expected += [(vec_id, 4, 20, vec_id == 20) for vec_id in (20, 21, 22, 22, None)]
    assert sorted(map(tuple, actual_df.collect()), key=str) == sorted(expected, key=str)


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [3.0])]])
def test_handles_empty_and_single_row_input(spark, rows):
    actual = find_near_duplicate_vectors(
        create_small_df(spark, rows, EMBEDDING_SCHEMA)
    ).collect()
    assert actual == [(1, 0, 1, True)] * len(rows)
