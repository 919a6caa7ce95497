"""Splitting oversized cells reduces block comparisons without missing any matches."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import size

from lotwise.llm import embedding_dedup
from lotwise.llm.embedding_dedup import find_near_duplicate_vectors
from lotwise.sources.tables import create_small_df
from tests.llm.made_up import least_reachable

THRESHOLD = 0.9995


@pytest.fixture(scope="module")
def directions() -> np.ndarray:
    """Return vectors in uniformly random directions, a tight cluster, and multiples of one vector."""
    rng = np.random.default_rng(1)
    cluster = [1, 2, 3] + rng.normal(0, 0.15, (150, 3))
    multiples = np.outer(np.arange(1, 101), [-1, 0.5, 0])
    return np.vstack([rng.normal(size=(1500, 3)), cluster, multiples])


@pytest.fixture
def vectors(spark, directions):
    rows = enumerate(directions.tolist())
    return create_small_df(
        spark, rows, "vec_id bigint, embedding array<double>"
    ).repartition(3)


def test_multilevel_index_matches_brute_force(vectors, directions, as_if_large):
    unit_vectors = directions / np.linalg.norm(directions, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= THRESHOLD
    components = least_reachable(
        range(len(unit_vectors)), np.argwhere(adjacency).tolist()
    )
    expected = [
        (vec_id, adjacency[vec_id].sum() - 1, root, vec_id == root)
        for vec_id, root in components.items()
    ]
    actual = find_near_duplicate_vectors(
        vectors, THRESHOLD, block_rows=16, max_centres=3
    )
    assert sorted(map(tuple, actual.collect())) == expected


def test_multilevel_index_prunes_most_block_comparisons(vectors, monkeypatch):
    points = embedding_dedup._distinct_points(embedding_dedup._with_digests(vectors))

    def count_block_pairs() -> int:
        _, block_partners = embedding_dedup._index(
            points, THRESHOLD, block_rows=16, max_centres=4
        )
        return block_partners.agg(F.sum(size("partners"))).first()[0]

    multilevel_count = count_block_pairs()
    monkeypatch.setattr(embedding_dedup, "_MOST_LEVELS", 1)
    assert multilevel_count < count_block_pairs() / 2
