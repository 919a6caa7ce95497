"""Window functions for groups too large for one task.

A standard window sends a whole group to one task. Here the rows are range-partitioned into slices
of roughly equal size, regardless of group boundaries. The window runs within each slice, and the
groups that span a boundary, at most two per slice, are corrected using a small table of per-slice
summaries.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    from_json,
    get,
    isnotnull,
    least,
    lit,
    max_by,
    min_by,
    sort_array,
    struct,
    to_json,
    when,
)

from lotwise.functions.columns import ColumnOrName, as_column
from lotwise.functions.numbers import midpoint
from lotwise.scratch import materialize
from lotwise.session import get_shuffle_partitions

SLICE = "_slice"

_GROUP = "_group"
_FEWEST_ROWS_PER_SLICE = 25_000
_MOST_ROWS_PER_SLICE = 2_000_000
_SAMPLED_PER_SLICE, _MOST_SAMPLED = 200, 4_000_000


@dataclass(frozen=True)
class Scan:
    """A window function decomposed into per-slice and cross-slice steps."""

    value: Column
    within_slice: Callable[[str, WindowSpec], Column]
    slice_summary: Callable[[str, Column], Column]
    from_other_slices: Callable[[str, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def running_sum(value: ColumnOrName) -> Scan:
    """Build a scan for the cumulative sum through the current row. ``value`` must not be null."""
    return Scan(
        as_column(value),
        within_slice=lambda name, rows: _window_sum(name, rows, Window.currentRow),
        slice_summary=lambda name, sort_key: F.sum(name),
        from_other_slices=lambda name, slices: _window_sum(name, slices, -1),
        combine=lambda local, carry: local + coalesce(carry, lit(0)),
    )


def running_min(value: ColumnOrName) -> Scan:
    """Build a scan for the cumulative minimum through the current row, ignoring nulls."""
    return Scan(
        as_column(value),
        within_slice=lambda name, rows: F.min(name).over(
            _frame_up_to(rows, Window.currentRow)
        ),
        slice_summary=lambda name, sort_key: F.min(name),
        from_other_slices=lambda name, slices: F.min(name).over(
            _frame_up_to(slices, -1)
        ),
        combine=least,
    )


def group_sum(value: ColumnOrName) -> Scan:
    """Build a scan for the sum over all rows in the group."""
    return Scan(
        as_column(value),
        within_slice=lambda name, rows: _window_sum(
            name, rows, Window.unboundedFollowing
        ),
        slice_summary=lambda name, sort_key: F.sum(name),
        from_other_slices=lambda name, slices: _window_sum(
            name, slices, Window.unboundedFollowing
        ),
        combine=lambda local, carry: coalesce(carry, local),
    )


def previous_non_null(value: ColumnOrName) -> Scan:
    """Build a scan for the group's last non-null value before the current row."""
    return _neighbour_scan(value, "lag", max_by)


def next_non_null(value: ColumnOrName) -> Scan:
    """Build a scan for the group's first non-null value after the current row."""
    return _neighbour_scan(value, "lead", min_by)


def position() -> Scan:
    """Build a scan for the 1-based row number within the group."""
    return running_sum(lit(1))


def ordered_scan(
    rows: DataFrame, keys: Sequence[str], order_cols: Sequence[str], **scans: Scan
) -> DataFrame:
    """Add a column per scan, grouped by ``keys`` and sorted by ``order_cols`` (no ties allowed)."""
    return scan_slices(
        assign_range_slices(rows, [*keys, *order_cols]), keys, order_cols, **scans
    ).drop(SLICE)


def assign_range_slices(
    rows: DataFrame, order_cols: Sequence[str], slices: int | None = None
) -> DataFrame:
    """Materialize the rows and add ``SLICE``, a range partition ID based on ``order_cols``.

    Range boundaries come from a sample. A row's slice then depends only on its own values, so the
    rows are not shuffled here and task retries produce the same IDs. By default, the number of
    slices is derived from the row count.
    """
    rows = materialize(rows)
    row_count = rows.count()
    slices = (
        min(slices or _choose_slice_count(rows.sparkSession, row_count), row_count) or 1
    )
    slice_id = lit(0)
    if slices > 1:
        sort_key = struct(*order_cols)
        boundaries = _slice_boundaries(
            rows.select(sort_key.alias("place")), row_count, slices
        )
        slice_id = _search_boundaries(sort_key, boundaries, slices - 1)
    return rows.select("*", slice_id.alias(SLICE, metadata={"slices": slices}))


def count_slices(sliced_df: DataFrame) -> int:
    """Return the slice count, which is the partition count needed for one slice per partition."""
    return sliced_df.schema[SLICE].metadata["slices"]


def scan_slices(
    sliced_df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    onto: DataFrame | None = None,
    **scans: Scan,
) -> DataFrame:
    """Like ``ordered_scan``, for materialized rows already sliced by ``assign_range_slices``.

    To scan the same slices again with additional keys, pass the first result as ``onto``.
    """
    num_slices = count_slices(sliced_df)
    if onto is None:
        onto = sliced_df.repartitionById(num_slices, SLICE)
    inputs = {f"_input_{name}": scan.value for name, scan in scans.items()}
    inputs[_GROUP] = struct(lit(0), *keys)
    df = onto.withColumns(inputs)
    slice_window = Window.partitionBy(SLICE, *keys).orderBy(*order_cols)
    results = {
        name: scan.within_slice(f"_input_{name}", slice_window)
        for name, scan in scans.items()
    }
    if num_slices > 1:
        # Safe to broadcast: at most two rows per slice.
        carry_df = broadcast(
            _cross_slice_carry(sliced_df.withColumns(inputs), order_cols, scans)
        )
        df = df.join(carry_df, [SLICE, _GROUP], "left")
        for name, scan in scans.items():
            results[name] = scan.combine(results[name], col(f"_carried_{name}"))
    return df.select(
        *onto.columns, *[result.alias(name) for name, result in results.items()]
    )


def value_positions(rows: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Return each group's distinct values with their positions in sorted order.

    A value occupies the 1-based positions ``first_place`` to ``last_place`` out of ``group_size``.
    """
    counts_df = rows.groupBy(*keys, value).agg(count("*").alias("_copies"))
    positions_df = ordered_scan(
        counts_df,
        keys,
        [value],
        last_place=running_sum("_copies"),
        group_size=group_sum("_copies"),
    )
    return positions_df.withColumn(
        "first_place", expr("last_place - _copies + 1")
    ).drop("_copies")


def contains_position(place: Column) -> Column:
    """Check whether a ``value_positions`` row covers the given position."""
    return place.between(col("first_place"), col("last_place"))


def exact_median(
    rows: DataFrame, keys: Sequence[str], value: str, name: str
) -> DataFrame:
    """Compute each group's median without collecting it in one task, as Spark's ``median`` does."""
    is_lower_median = contains_position(expr("(group_size + 1) div 2"))
    is_upper_median = contains_position(expr("group_size div 2 + 1"))
    middle_values_df = value_positions(rows, keys, value).filter(
        is_lower_median | is_upper_median
    )
    return middle_values_df.groupBy(*keys).agg(
        midpoint(F.min(value), F.max(value)).alias(name)
    )


def _choose_slice_count(spark: SparkSession, rows: int) -> int:
    """Choose a slice count, allowing very small slices only if AQE coalescing is disabled."""
    coalescing_enabled = (
        spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled") == "true"
    )
    max_useful_slices = rows // _FEWEST_ROWS_PER_SLICE if coalescing_enabled else rows
    return max(
        min(max_useful_slices, get_shuffle_partitions(spark)),
        math.ceil(rows / _MOST_ROWS_PER_SLICE),
    )


def _slice_boundaries(sort_keys_df: DataFrame, row_count: int, slices: int) -> Column:
    """Return a constant, sorted array with the lower bound of every slice after the first."""
    fraction = min(_SAMPLED_PER_SLICE * slices, _MOST_SAMPLED, row_count) / row_count
    sample_df = sort_keys_df.sample(fraction, seed=1).agg(
        sort_array(collect_list("place")).alias("all")
    )
    boundary_sql = f"n -> get(all, int(n * size(all) div {slices}))"
    boundaries_df = sample_df.select(
        to_json(expr(f"transform(sequence(1L, {slices - 1}L), {boundary_sql})"))
    )
    return sort_array(
        from_json(lit(boundaries_df.first()[0]), sample_df.schema["all"].dataType)
    )


def _search_boundaries(
    place: Column, boundaries: Column, num_boundaries: int
) -> Column:
    """Count the boundaries at or below the sort key ``place`` using binary search."""

    def advance(index: Column, step: Column) -> Column:
        return when(get(boundaries, index + step - 1) <= place, index + step).otherwise(
            index
        )

    steps = [1 << power for power in reversed(range(num_boundaries.bit_length()))]
    return aggregate(lit(steps), lit(0), advance)


def _cross_slice_carry(
    rows: DataFrame, order_cols: Sequence[str], scans: dict[str, Scan]
) -> DataFrame:
    """Compute the cross-slice carry values for the first and last group of each slice."""
    boundary_groups_df = rows.groupBy(SLICE).agg(
        array(F.min(_GROUP), F.max(_GROUP)).alias(_GROUP)
    )
    boundary_groups_df = boundary_groups_df.select(SLICE, explode(_GROUP).alias(_GROUP))
    summary_cols = [
        scan.slice_summary(f"_input_{name}", struct(*order_cols)).alias(name)
        for name, scan in scans.items()
    ]
    cross_slice_window = Window.partitionBy(_GROUP).orderBy(SLICE)
    carry_cols = [
        scan.from_other_slices(name, cross_slice_window).alias(f"_carried_{name}")
        for name, scan in scans.items()
    ]
    return (
        rows.join(broadcast(boundary_groups_df), [SLICE, _GROUP], "left_semi")
        .groupBy(SLICE, _GROUP)
        .agg(*summary_cols)
        .select(SLICE, _GROUP, *carry_cols)
    )


def _window_sum(name: str, window: WindowSpec, frame_end: int) -> Column:
    return F.sum(name).over(_frame_up_to(window, frame_end))


def _frame_up_to(window: WindowSpec, frame_end: int) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, frame_end)


def _neighbour_scan(
    value: ColumnOrName, offset: str, agg_func: Callable[..., Column]
) -> Scan:
    def nearest_non_null(name: str, window: WindowSpec) -> Column:
        return expr(f"{offset}({name}) IGNORE NULLS").over(window)

    return Scan(
        as_column(value),
        within_slice=nearest_non_null,
        slice_summary=lambda name, sort_key: agg_func(
            name, when(isnotnull(name), sort_key)
        ),
        from_other_slices=nearest_non_null,
        combine=coalesce,
    )
