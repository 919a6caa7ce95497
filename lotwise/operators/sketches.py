"""Fixed-size sketches, built per partition.

Sketches are merged with a two-stage salted aggregation: first within buckets derived from the
partition ID, then across buckets. The scan keeps its full parallelism, and no single task has to
merge a sketch from every partition.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    isnotnull,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_n_double,
    kll_sketch_get_quantile_double,
    lit,
    percentile_approx,
    spark_partition_id,
    when,
)

from lotwise.functions.columns import ColumnOrName, double_array_literal, as_column

_LANES = 256


def group_by_salted_keys(df: DataFrame, *keys: ColumnOrName) -> GroupedData:
    """Group by ``keys`` and a salt, for partial aggregates that are then merged by ``keys``."""
    return df.withColumn("_lane", spark_partition_id() % _LANES).groupBy(*keys, "_lane")


def approx_cuts(value: ColumnOrName, bins: int, accuracy: int) -> Column:
    """Aggregate the values into ``bins - 1`` sorted, approximately equal-frequency cut points.

    The rank error is at most ``1 / accuracy`` of the rows. Returns null if there are no values.
    This merges in a single stage; use ``column_cuts`` for inputs with very many partitions.
    """
    return percentile_approx(
        as_column(value).cast("double"), _quantile_fractions(bins), accuracy
    )


def column_cuts(
    df: DataFrame, columns: Sequence[str], bins: int, sketch_size: int
) -> DataFrame:
    """Return one row with ``row_count`` and ``bins - 1`` approximate quantiles per column.

    The equal-frequency cut points come from KLL sketches, which are randomised. A cut point's rank
    error exceeds ``3 / sketch_size`` of the rows with about 1% probability. A column with no values
    yields null.
    """
    sketches = [
        kll_sketch_agg_double(col(name).cast("double"), sketch_size).alias(name)
        for name in columns
    ]
    partial_df = group_by_salted_keys(df).agg(count("*").alias("row_count"), *sketches)
    merged_df = partial_df.agg(
        coalesce(F.sum("row_count"), lit(0)).alias("row_count"),
        *[kll_merge_agg_double(name, sketch_size).alias(name) for name in columns],
    )

    def get_quantiles(name: str) -> Column:
        quantiles = kll_sketch_get_quantile_double(name, _quantile_fractions(bins))
        return when(kll_sketch_get_n_double(name) > 0, quantiles).alias(name)

    return merged_df.select("row_count", *map(get_quantiles, columns))


def frequent_values(
    df: DataFrame, columns: Sequence[str], min_support: float
) -> DataFrame:
    """Find each string column's non-null values that occur in at least ``min_support`` of the rows.

    The first pass builds a fixed-size sketch guaranteed to contain them. The second counts only
    those candidates, avoiding a shuffle of all distinct values. The result has ``column_name``,
    ``value``, ``row_count`` and ``total_rows``.
    """
    total_rows = df.count()
    values_df = df.unpivot([], list(columns), "column_name", "value").filter(
        isnotnull("value")
    )
    # The sketch's frequency error is under a quarter of min_support, so few values can outrank one
    # that meets the threshold.
    top_k = math.ceil(2 / min_support)
    max_items_tracked = 8 * top_k
    sketches_df = (
        group_by_salted_keys(values_df, "column_name")
        .agg(
            expr(f"approx_top_k_accumulate(value, {max_items_tracked})").alias(
                "summary"
            )
        )
        .groupBy("column_name")
        .agg(
            expr(f"approx_top_k_combine(summary, {max_items_tracked})").alias("summary")
        )
    )
    candidates_df = sketches_df.selectExpr(
        f"inline(approx_top_k_estimate(summary, {top_k}))"
    )
    return (
        values_df.filter(
            col("value").isin([row.item for row in candidates_df.collect()])
        )
        .groupBy("column_name", "value")
        .agg(count("*").alias("row_count"))
        .filter(col("row_count") >= total_rows * min_support * (1 - 1e-12))
        .withColumn("total_rows", lit(total_rows).cast("bigint"))
    )


def _quantile_fractions(bins: int) -> Column:
    return double_array_literal(i / bins for i in range(1, bins))
