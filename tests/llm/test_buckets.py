"""Test that every pair in a bucket is compared and rejected pivot pairs are not compared again."""

from itertools import combinations

from lotwise.llm.buckets import connect_within_buckets
from lotwise.sources.tables import create_small_df
from tests.llm.made_up import least_reachable


def test_compares_each_pair_exactly_once_when_none_match(spark):
    buckets = [range(0, 1), range(10, 12), range(20, 23), range(30, 37)]
    compared_pairs = []
    rows = [
        (bucket, node, 1, 0.5) for bucket, nodes in enumerate(buckets) for node in nodes
    ]
    entries_df = create_small_df(
        spark, rows, "bucket bigint, node bigint, centrality int, load double"
    )

    def reject_pairs(pairs_df):
        compared_pairs.extend(tuple(sorted(pair)) for pair in pairs_df.collect())
        return create_small_df(spark, [], "a bigint, b bigint")

    def reject_tile_pairs(tiles_df):
        right_df = tiles_df.filter("on_right").selectExpr("tile", "node other")
        pairs_df = (
            tiles_df.filter("on_left")
            .join(right_df, "tile")
            .filter("node < other OR NOT on_right")
        )
        return reject_pairs(pairs_df.select("node", "other"))

    assert connect_within_buckets(entries_df, reject_pairs, reject_tile_pairs).isEmpty()
    assert sorted(compared_pairs) == [
        pair for nodes in buckets for pair in combinations(nodes, 2)
    ]


def test_without_tiling_compares_only_candidate_pairs_and_preserves_components(spark):
    buckets = [range(0, 9), range(10, 13), range(20, 32)]
    compared_pairs = []
    edges = [(0, 3), (5, 8), (2, 5), (20, 23), (23, 29)]
    rows = [
        (bucket, node, 1, 0.01, node % 3)
        for bucket, nodes in enumerate(buckets)
        for node in nodes
    ]
    schema = "bucket bigint, node bigint, centrality int, load double, kind int"

    def match_pairs(candidates_df):
        pairs = [tuple(sorted(pair)) for pair in candidates_df.collect()]
        compared_pairs.extend(pairs)
        return create_small_df(
            spark, [pair for pair in pairs if pair in edges], "a bigint, b bigint"
        )

    labels_df = connect_within_buckets(
        create_small_df(spark, rows, schema),
        match_pairs,
        details=["kind"],
        worth_trying="kind = other_kind",
        try_crowds=match_pairs,
    )
    pairs = [pair for nodes in buckets for pair in combinations(nodes, 2)]
    assert sorted(compared_pairs) == [(a, b) for a, b in pairs if a % 3 == b % 3]
    assert least_reachable(range(32), labels_df.collect()) == least_reachable(
        range(32), edges
    )
