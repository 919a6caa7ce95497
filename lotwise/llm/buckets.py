"""Find connected components among nodes that share buckets, without an all-pairs comparison.

In a group of near-duplicates almost every pair is an edge, and almost every edge is redundant.
Each member is therefore first compared with one central member of its bucket, the pivot, which
connects such a group in linear time. The remaining candidates are pairs with at least one node
outside the pivot's component. In hot buckets, additional random pivots reduce these candidates
until the gains diminish. All remaining pairs are then compared in tiles of bounded size, so no
connection is missed and even the largest bucket is distributed across tasks.

Nodes that are similar but do not match, such as texts with a common passage, co-occur in dozens of
buckets. Those buckets are merged into one cluster (the ``crowd`` column), which is tiled only once.

Unrelated groups also collide in small buckets by chance, more often as the corpus grows. Pairs
that the ``details`` columns rule out are filtered as they are generated and are never tiled.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    collect_list,
    count,
    explode,
    expr,
    lit,
    max_by,
    min_by,
    sort_array,
    struct,
    xxhash64,
)

from lotwise.llm.components import connected_components, merge_components, relabel
from lotwise.scratch import materialize

Step = Callable[[DataFrame], DataFrame]

_IS_HOT_BUCKET_SQL = "outer_blocks > 8"
# Minimum number of a bucket's members that must share a ``home`` bucket to merge it into that one.
_MIN_OVERLAP_SQL = "greatest(size / 4, 4)"


def connect_within_buckets(
    entries: DataFrame,
    try_pivots: Step,
    try_tiles: Step | None = None,
    details: Sequence[str] = (),
    worth_trying: Column | str = "true",
    try_crowds: Step | None = None,
) -> DataFrame:
    """Return ``node`` and ``component`` for each node with an edge inside one of its buckets.

    ``entries`` is a materialized DataFrame of ``bucket``, ``node``, ``centrality`` (used to select
    pivots) and ``load`` (the fraction of a tile block that the node occupies).

    ``try_pivots`` takes distinct candidate pairs (``node``, ``pivot``) and returns the matches as
    edges (``a``, ``b``). ``try_tiles`` takes rows of ``tile``, ``bucket``, ``node``, ``component``,
    ``on_left`` and ``on_right``. It compares each tile's left nodes with its right nodes and
    returns edges between their components. A block paired with itself has its nodes on both sides.

    ``details`` names extra columns of ``entries``, which are also passed to tiles. ``worth_trying``
    prefilters node-pivot pairs using these columns, with the pivot's prefixed by ``other_``.

    ``try_crowds``, if given, handles buckets larger than one block and those merged with them.
    It takes one row per cluster (in ``bucket``) and ``node``, ready to pass to ``in_tiles``.
    ``keys`` lists the node's buckets across all clusters, with their details, and ``own`` lists
    those in this cluster. Each pair should be compared in the cluster that contains its first
    shared bucket.

    ``try_tiles`` is optional when ``try_crowds`` is given. If it is omitted, pairs from small
    buckets that pass ``worth_trying`` go to ``try_pivots``.
    """

    def find_component_edges(pairs_df: DataFrame, labels: DataFrame) -> DataFrame:
        edges_df = try_pivots(
            pairs_df.filter(worth_trying).select("node", "pivot").distinct()
        )
        return relabel(relabel(edges_df, labels, "a"), labels, "b")

    pivot_agg = F.max(struct("centrality", "node", *details)).alias("chosen")
    size_aggs = count("*").alias("size"), F.sum("load").alias("total_load")
    pivots_df = entries.groupBy("bucket").agg(pivot_agg, *size_aggs).filter("size > 1")
    pivots_df = materialize(
        pivots_df.selectExpr(
            "bucket", "size", "total_load", *_pivot_select_exprs(details)
        )
    )
    members = entries.select("bucket", "node", "load", *details).join(
        pivots_df, "bucket"
    )
    pairs_df = (
        members.filter("node != pivot")
        .filter(worth_trying)
        .select("node", "pivot")
        .distinct()
    )
    labels = connected_components(try_pivots(pairs_df))
    # Every member has been checked against its pivot, so the many two-node buckets are complete.
    members = members.filter("node != pivot AND size > 2")
    members = members.select(
        "bucket", "size", "total_load", "node", "load", "pivot", *details
    )

    prev_hot_blocks = math.inf
    while True:
        labeled_df, stats_df = _assign_components(members, labels)
        hot_blocks_sql = f"sum(outer_blocks) FILTER (WHERE {_IS_HOT_BUCKET_SQL})"
        totals_df = stats_df.selectExpr("count(*)", "bool_or(large)", hot_blocks_sql)
        bucket_count, has_large_bucket, hot_blocks = totals_df.first()
        if not bucket_count:
            return labels
        if not hot_blocks or hot_blocks > 0.75 * prev_hot_blocks:
            break
        prev_hot_blocks = hot_blocks
        pairs_df = _random_pivot_pairs(
            labeled_df.join(stats_df.filter(_IS_HOT_BUCKET_SQL), "bucket"),
            hot_blocks,
            details,
        )
        labels = merge_components(labels, find_component_edges(pairs_df, labels))

    def find_bucket_edges(members: DataFrame) -> DataFrame:
        if try_tiles:
            return try_tiles(in_tiles(members.join(stats_df, "bucket"), details))
        return find_component_edges(_cross_component_pairs(members, details), labels)

    if not (has_large_bucket and try_crowds):
        return merge_components(labels, find_bucket_edges(labeled_df))
    clusters_df = _cluster_hot_buckets(labeled_df, stats_df)
    edges_df = find_bucket_edges(labeled_df.join(clusters_df, "bucket", "left_anti"))
    cluster_edges_df = try_crowds(
        _get_cluster_members(labeled_df.join(clusters_df, "bucket"), details)
    )
    return merge_components(labels, edges_df.unionByName(cluster_edges_df))


def in_tiles(members: DataFrame, details: Sequence[str]) -> DataFrame:
    """Hash members into blocks and replicate them to tiles, one tile per pair of blocks.

    Blocks of ``outside`` members are paired with every block. The remaining blocks all belong to
    one component, so they are paired only with the outside blocks.
    """
    block_sql = """if(outside, pmod(xxhash64(node), outer_blocks),
                  outer_blocks + pmod(xxhash64(node), inner_blocks))"""
    opposite_sql = (
        "explode(sequence(0, outer_blocks + if(outside, inner_blocks, 0) - 1))"
    )
    return members.selectExpr(
        "*", f"{block_sql} block", f"{opposite_sql} opposite"
    ).selectExpr(
        "xxhash64(bucket, least(block, opposite), greatest(block, opposite)) tile",
        "bucket",
        "node",
        "component",
        "block <= opposite on_left",
        "block >= opposite on_right",
        *details,
    )


def _assign_components(
    members: DataFrame, labels: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return members labeled by component, and block counts for multi-component buckets."""
    labeled_df = relabel(relabel(members, labels, "node", "component"), labels, "pivot")
    labeled_df = materialize(
        labeled_df.withColumn("outside", expr("component != pivot")).drop("pivot")
    )
    return labeled_df, _compute_bucket_stats(labeled_df)


def _compute_bucket_stats(labeled_df: DataFrame) -> DataFrame:
    stats_df = labeled_df.groupBy("bucket").agg(
        expr("ceil(sum(if(outside, load, 0)))").alias("outer_blocks"),
        expr("ceil(sum(if(outside, 0, load)))").alias("inner_blocks"),
        expr("sum(load) > 1").alias("large"),
    )
    return materialize(stats_df.filter("outer_blocks > 0"))


def _cluster_hot_buckets(labeled_df: DataFrame, stats_df: DataFrame) -> DataFrame:
    """Assign a cluster to each bucket in ``stats_df`` that is large or heavily overlaps a large one.

    A node's ``home`` is the largest of its large buckets, and a bucket's cluster (``crowd``) is the
    most common ``home`` of its members. This only affects where pairs are compared, not which
    pairs match.
    """
    members = labeled_df.withColumn("large", expr("total_load > 1"))
    largest = expr("max(if(large, struct(size, bucket), NULL))").over(
        Window.partitionBy("node")
    )
    home_buckets_df = members.select(
        "bucket", "size", "large", largest["bucket"].alias("home")
    )
    overlaps_df = (
        home_buckets_df.filter("home IS NOT NULL")
        .groupBy(*home_buckets_df.columns)
        .count()
    )
    max_overlap_df = overlaps_df.groupBy("bucket", "size", "large").agg(
        expr("max(struct(count, home)) top")
    )
    cluster_sql = f"CASE WHEN top.count >= {_MIN_OVERLAP_SQL} THEN top.home WHEN large THEN bucket END crowd"
    clusters_df = max_overlap_df.selectExpr("bucket", cluster_sql).filter(
        "crowd IS NOT NULL"
    )
    return materialize(clusters_df.join(stats_df, "bucket", "left_semi"))


def _get_cluster_members(members: DataFrame, details: Sequence[str]) -> DataFrame:
    """Return one row per node and cluster, flagging nodes outside its largest component."""
    keys_agg = sort_array(collect_list(struct("bucket", "crowd", *details))).alias(
        "keys"
    )
    nodes_df = members.groupBy("node", "component", "load").agg(keys_agg)
    exploded_df = materialize(nodes_df).withColumn(
        "bucket", explode(array_distinct("keys.crowd"))
    )
    sizes_df = exploded_df.groupBy("bucket", "component").count()
    largest_df = materialize(
        sizes_df.groupBy("bucket").agg(max_by("component", "count").alias("main"))
    )
    labeled_df = exploded_df.join(largest_df, "bucket").withColumn(
        "outside", expr("component != main")
    )
    cluster_buckets = expr("filter(keys, key -> key.crowd = bucket).bucket")
    return labeled_df.join(_compute_bucket_stats(labeled_df), "bucket").withColumn(
        "own", cluster_buckets
    )


def _pivot_select_exprs(details: Sequence[str]) -> list[str]:
    return ["chosen.node pivot", *[f"chosen.{name} other_{name}" for name in details]]


def _random_pivot_pairs(
    members: DataFrame, seed: int, details: Sequence[str]
) -> DataFrame:
    member_struct = struct("node", "component", *details)
    random_pivot = min_by(member_struct, xxhash64(lit(seed), "bucket", "node"))
    pivots_df = materialize(members.groupBy("bucket").agg(random_pivot.alias("chosen")))
    pairs_df = members.join(pivots_df, "bucket").filter("component != chosen.component")
    return pairs_df.selectExpr("node", *details, *_pivot_select_exprs(details))


def _cross_component_pairs(members: DataFrame, details: Sequence[str]) -> DataFrame:
    """Return each cross-component pair once per small bucket, with an outside node as ``pivot``."""
    other_exprs = [f"{name} other_{name}" for name in ("component", *details)]
    pivots_df = (
        members.filter("outside")
        .selectExpr("bucket", "node pivot", *other_exprs)
        .hint("merge")
    )
    pair_filter = "component != other_component AND (node < pivot OR NOT outside)"
    return members.join(pivots_df, "bucket").filter(pair_filter)
