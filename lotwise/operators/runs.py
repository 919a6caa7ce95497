"""Runs of consecutive equal values in ordered groups (gaps and islands)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct

from lotwise.operators.ordered import (
    next_non_null,
    group_sum,
    position,
    previous_non_null,
    scan_slices,
    assign_range_slices,
)
from lotwise.scratch import materialize


def value_runs(
    df: DataFrame, key: str, order_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Return the first row of each run of equal, non-null values, in groups of any size.

    Adds ``run_no`` (1-based per key), ``run_length``, ``previous_value`` and ``next_start``, a
    struct of the ``order_cols`` of the next run's first row.
    """
    sliced_df = assign_range_slices(df, [key, *order_cols])
    numbered_df = scan_slices(
        sliced_df,
        [key],
        order_cols,
        previous_value=previous_non_null(value_col),
        place=position(),
        group_size=group_sum(lit(1)),
    )
    run_starts_df = materialize(
        numbered_df.filter(~col(value_col).eqNullSafe(col("previous_value")))
    )
    runs_df = scan_slices(
        run_starts_df,
        [key],
        order_cols,
        run_no=position(),
        next_start=next_non_null(struct(*order_cols)),
        next_place=next_non_null("place"),
    )
    run_length = coalesce("next_place", col("group_size") + 1) - col("place")
    return runs_df.select(
        *df.columns,
        "run_no",
        run_length.alias("run_length"),
        "previous_value",
        "next_start"
    )
