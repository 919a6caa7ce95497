"""A single regression tree with rounded thresholds, for human-readable pricing rules."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    expr,
    isnotnull,
    least,
    lit,
    posexplode,
    row_number,
)

from lotwise.functions.numbers import round_up_to
from lotwise.models.features import FEATURES, LABEL
from lotwise.scratch import materialize
from lotwise.sources.tables import create_small_df

THRESHOLD_STEPS = {"mileage": 5000, "msrp": 2500, "days_on_market": 10}

_TIE_TOLERANCE = 1e-9
_NODE_SCHEMA = (
    "node_no int, row_count bigint, node_price double, feature string, threshold double"
)


def grow_rule_tree(
    train_df: DataFrame, max_depth: int = 5, min_rows: int = 10, min_gain: float = 1.0
) -> DataFrame:
    """Fit a regression tree and return one row per node.

    Node n routes values at or below its threshold to node 2n and the rest to node 2n + 1. Each
    node uses the split with the largest reduction in squared error, provided that it exceeds
    ``min_gain`` and both children have at least ``min_rows`` rows. The data is pre-aggregated to a
    count and a sum per combination of rounded features, so each level is one job over a small table.
    """
    rounded = [round_up_to(feature, THRESHOLD_STEPS[feature]) for feature in FEATURES]
    histogram_df = materialize(
        train_df.groupBy(*[value.alias(name) for name, value in zip(FEATURES, rounded)])
        .agg(count("*").alias("rows"), F.sum(LABEL).alias("total"))
        .select(
            array(*FEATURES).alias("place"), "rows", "total", lit(1).alias("node_no")
        )
    )
    row_count, label_sum = histogram_df.agg(F.sum("rows"), F.sum("total")).first()
    node_stats = {1: (row_count, label_sum)} if row_count else {}
    rules = {}
    for depth in range(max_depth):
        splits = _find_best_splits(histogram_df, min_rows, min_gain).collect()
        if not splits:
            break
        for split in splits:
            rules[split.node_no] = (FEATURES[split.feature], split.threshold)
            node_stats[2 * split.node_no] = (split.left_rows, split.left_total)
            node_stats[2 * split.node_no + 1] = (split.right_rows, split.right_total)
        histogram_df = histogram_df.withColumn(
            "node_no", expr(_node_at_depth_sql(depth + 1, rules))
        )
    nodes = [
        (node_no, row_count, label_sum / row_count, *rules.get(node_no, (None, None)))
        for node_no, (row_count, label_sum) in sorted(node_stats.items())
    ]
    return create_small_df(train_df.sparkSession, nodes, _NODE_SCHEMA)


def _find_best_splits(
    histogram_df: DataFrame, min_rows: int, min_gain: float
) -> DataFrame:
    """Return each node's best split, if any. Ties go to the earlier feature, then lower threshold."""
    feature_window = Window.partitionBy("node_no", "feature")
    left_window = feature_window.orderBy("threshold")
    right_window = feature_window.orderBy(desc("threshold")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    gain = expr(
        "left_rows / (left_rows + right_rows) * right_rows"
        " * pow(left_total / left_rows - right_total / right_rows, 2)"
    )
    node_window = Window.partitionBy("node_no")
    return (
        histogram_df.filter(isnotnull("node_no"))
        .select("*", posexplode("place").alias("feature", "threshold"))
        .groupBy("node_no", "feature", "threshold")
        .agg(F.sum("rows").alias("rows"), F.sum("total").alias("total"))
        .repartition("node_no")
        .withColumns(
            {
                "left_rows": F.sum("rows").over(left_window),
                "left_total": F.sum("total").over(left_window),
                "right_rows": F.sum("rows").over(right_window),
                "right_total": F.sum("total").over(right_window),
            }
        )
        .withColumn("gain", gain)
        .filter(
            (least("left_rows", "right_rows") >= min_rows) & (col("gain") > min_gain)
        )
        .withColumn("best_gain", F.max("gain").over(node_window))
        .filter(col("gain") >= col("best_gain") * (1 - _TIE_TOLERANCE))
        .withColumn(
            "choice", row_number().over(node_window.orderBy("feature", "threshold"))
        )
        .filter("choice = 1")
    )


def _node_at_depth_sql(
    depth: int, rules: dict[int, tuple[str, float]], node_no: int = 1
) -> str:
    """Build SQL for the node a row reaches ``depth`` levels down; null if it hits a leaf earlier."""
    if depth == 0:
        return str(node_no)
    if node_no not in rules:
        return "NULL"
    feature, threshold = rules[node_no]
    left, right = (
        _node_at_depth_sql(depth - 1, rules, 2 * node_no + side) for side in (0, 1)
    )
    return f"if(place[{FEATURES.index(feature)}] <= {threshold!r}D, {left}, {right})"
