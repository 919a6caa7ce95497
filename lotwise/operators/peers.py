"""Rank a value among all points near a position, without a range join of probes and points.

Positions are bucketed into blocks as wide as the neighbourhood, so each probe's range splits into
a suffix of one block and a prefix of the next. Points and probe subranges are sorted together by
block and value, then range-partitioned into slices of roughly equal size. Each task scans its slice
once, keeping a count per position, and receives one summary row per position for the block's other
slices. Each point is shuffled as one row and each probe as two, regardless of its number of peers.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    inline,
    lag,
    lead,
    lit,
    pmod,
    sequence,
    struct,
    try_add,
    try_divide,
    try_subtract,
    when,
)

from lotwise.functions.numbers import BIGINT_LIMIT
from lotwise.operators.ordered import SLICE, count_slices, assign_range_slices
from lotwise.operators.peer_sweep import BELOW_EDGE, FROM_EDGE, POINT, SUMMARY, sweep

_NO_BLOCK = 2**63 - 1
_ORDER = ["value", "kind", "id", "offset"]
_RESULT_SCHEMA = "id bigint, peers bigint, lower_peers bigint, value_sum double"


def compute_peer_stats(
    points_df: DataFrame, probes_df: DataFrame, reach: int
) -> DataFrame:
    """Compare each probe with the points within ``reach`` of its position, inclusive.

    ``points_df`` has a bigint ``position`` and a finite ``value``. ``probes_df`` has a unique
    bigint ``id`` and a finite ``position`` and ``value``. The result has one row per ``id`` with
    the number of ``peers``, the number of ``lower_peers`` with a strictly lower value, and the
    ``mean_value`` of all peers.
    """
    width = 2 * reach
    point_counts_df = points_df.groupBy("position", "value").agg(
        count("*").alias("points")
    )
    events_df = point_counts_df.select(
        _block("position", width).alias("block"),
        _offset("position", width).alias("offset"),
        lit(POINT).alias("kind"),
        "value",
        "points",
    ).unionByName(_split_probe_ranges(probes_df, reach), allowMissingColumns=True)
    materialized_df = assign_range_slices(events_df, ["block", *_ORDER])
    sliced_df = materialized_df.withColumnRenamed(SLICE, "slice")
    partial_stats_df = (
        sliced_df.unionByName(_summarize_slices(sliced_df), allowMissingColumns=True)
        .fillna(0, ["id", "points", "passed", "value_sum"])
        .repartitionById(count_slices(materialized_df), "slice")
        .sortWithinPartitions("block", "slice", *_ORDER)
        .drop("value")
        .mapInArrow(partial(sweep, width=width), _RESULT_SCHEMA)
    )
    return partial_stats_df.groupBy("id").agg(
        F.sum("peers").alias("peers"),
        F.sum("lower_peers").alias("lower_peers"),
        try_divide(F.sum("value_sum"), F.sum("peers")).alias("mean_value"),
    )


def _split_probe_ranges(probes_df: DataFrame, reach: int) -> DataFrame:
    width, radius = 2 * reach, lit(reach)
    position = when(F.abs("position") <= BIGINT_LIMIT, col("position"))
    bounds_df = probes_df.select(
        "id",
        "value",
        position.isNotNull().alias("reachable"),
        coalesce(try_subtract(ceil(position), radius), lit(-(2**63))).alias("first"),
        coalesce(try_add(floor(position), radius), lit(2**63 - 1)).alias("last"),
    )
    first_block = _block("first", width)
    last_block = _block("last", width)

    def build_subrange(
        exists: Column, block: Column, edge: Column, kind: int
    ) -> Column:
        block = when(exists, block).otherwise(_NO_BLOCK)
        return struct(
            block.alias("block"), edge.alias("offset"), lit(kind).alias("kind")
        )

    is_reachable = col("reachable")
    spans_two_blocks = is_reachable & (last_block > first_block)
    subranges = array(
        build_subrange(is_reachable, first_block, _offset("first", width), FROM_EDGE),
        build_subrange(
            spans_two_blocks, last_block, _offset("last", width) + 1, BELOW_EDGE
        ),
    )
    return bounds_df.select("id", "value", inline(subranges))


def _summarize_slices(sliced_df: DataFrame) -> DataFrame:
    """Compute point totals and earlier-slice counts for each block, slice and occupied offset."""
    # At most one block spans each slice boundary, which bounds the broadcast size.
    spanning_blocks_df = broadcast(
        sliced_df.groupBy("block")
        .agg(F.min("slice").alias("first_slice"), F.max("slice").alias("last_slice"))
        .filter("first_slice < last_slice")
    )
    offset_window = Window.partitionBy("block", "offset")
    ordered_window = offset_window.orderBy("slice")
    current_slice = col("slice")
    # Each row supplies the summary for later slices, up to and including the next one with this
    # offset. The first row also covers its own slice and all earlier ones.
    is_first = lag("slice").over(ordered_window).isNull()
    return (
        sliced_df.filter(col("kind") == POINT)
        .groupBy("block", "offset", "slice")
        .agg(
            F.sum("points").alias("here"),
            F.sum(expr("points * value")).alias("sum_here"),
        )
        .join(spanning_blocks_df, "block", "left")
        .withColumns(
            {
                "points": F.sum("here").over(offset_window),
                "value_sum": F.sum("sum_here").over(offset_window),
                "so_far": F.sum("here").over(ordered_window),
                "start": when(
                    is_first, coalesce("first_slice", current_slice)
                ).otherwise(current_slice + 1),
                "stop": coalesce(
                    lead("slice").over(ordered_window), "last_slice", current_slice
                ),
            }
        )
        .filter("start <= stop")
        .withColumn("target", explode(sequence("start", "stop")))
        .select(
            "block",
            "offset",
            col("target").alias("slice"),
            lit(SUMMARY).alias("kind"),
            lit(float("-inf")).alias("value"),
            "points",
            "value_sum",
            when(col("target") > current_slice, col("so_far"))
            .otherwise(0)
            .alias("passed"),
        )
    )


def _block(position_col: str, width: int) -> Column:
    return expr(f"{position_col} div {width} - int({position_col} % {width} < 0)")


def _offset(position_col: str, width: int) -> Column:
    return pmod(position_col, lit(width)).cast("int")
