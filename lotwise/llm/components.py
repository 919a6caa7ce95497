"""Compute connected components by iterative graph contraction, using only DataFrame operations.

Node IDs are longs. Every join has a materialized table on at least one side, which keeps the
lineage short and lets adaptive query execution split the skewed partitions of high-degree nodes.
"""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, min_by, when, xxhash64

from lotwise.scratch import materialize


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for every node with an edge (``a``, ``b``) to another.

    Each component is labeled with one of its node IDs. In each iteration, every node is merged into
    the node with the smallest hash within two hops. This collapses a star or clique in one pass and
    shortens a chain by a constant factor, so the number of iterations is logarithmic.
    """
    mappings = []
    edges_df = materialize(edges_df.filter("a != b").select("a", "b"))
    for iteration in count():
        if edges_df.isEmpty():
            break
        mappings.append(_merge_neighbourhoods(edges_df, iteration))
        merged_df = relabel(
            relabel(edges_df, mappings[-1], "a"), mappings[-1], "b"
        ).filter("a != b")
        edges_df = materialize(
            merged_df.selectExpr("least(a, b) a", "greatest(a, b) b").distinct()
        )
    if not mappings:
        return edges_df.toDF("node", "component")
    labels_df = mappings.pop()
    while mappings:
        labels_df = materialize(relabel(mappings.pop(), labels_df, "component"))
    return labels_df


def relabel(
    df: DataFrame, labels_df: DataFrame, node_col: str, output_col: str | None = None
) -> DataFrame:
    """Write the component of each node in ``node_col`` to ``output_col`` (default: ``node_col``).

    An unlabeled node is treated as its own component.
    """
    joined_df = df.join(
        labels_df.selectExpr(f"node {node_col}", "component _label"), node_col, "left"
    )
    return joined_df.withColumn(
        output_col or node_col, coalesce("_label", node_col)
    ).drop("_label")


def merge_components(labels_df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Merge the components connected by ``edges_df`` and return the updated labels."""
    mapping_df = connected_components(edges_df)
    if mapping_df.isEmpty():
        return labels_df
    new_labels_df = mapping_df.join(labels_df, "node", "left_anti")
    return materialize(
        relabel(labels_df, mapping_df, "component").unionByName(new_labels_df)
    )


def min_per_component(
    nodes_df: DataFrame, labels_df: DataFrame, value_col: str
) -> DataFrame:
    """Return each labeled ``node`` with its component's minimum ``value_col`` as ``least``."""
    values_df = nodes_df.select("node", value_col).join(labels_df, "node")
    min_df = materialize(
        values_df.groupBy("component").agg(F.min(value_col).alias("least"))
    )
    return labels_df.join(min_df, "component").select("node", "least")


def _merge_neighbourhoods(edges_df: DataFrame, iteration: int) -> DataFrame:
    def hash_node(node_col: str) -> Column:
        return xxhash64(lit(iteration), node_col)

    def label_by_min_hash(df: DataFrame, node_col: str) -> DataFrame:
        component_agg = min_by(node_col, hash_node(node_col)).alias("component")
        return materialize(df.groupBy("node").agg(component_agg))

    adjacency_df = edges_df.selectExpr("stack(2, a, b, b, a) AS (node, other)")
    min_hash_node = when(hash_node("node") < hash_node("other"), col("node")).otherwise(
        col("other")
    )
    one_hop_df = label_by_min_hash(
        adjacency_df.withColumn("lower", min_hash_node), "lower"
    )
    return label_by_min_hash(
        adjacency_df.join(one_hop_df.withColumnRenamed("node", "other"), "other"),
        "component",
    )
