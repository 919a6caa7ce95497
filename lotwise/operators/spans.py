"""Daily aggregates over date ranges."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_from_unix_date,
    explode,
    floor,
    greatest,
    least,
    sequence,
    unix_date,
    when,
)

_BLOCK_DAYS = (1024, 32, 1)


def daily_totals(
    df: DataFrame, start_col: str, end_col: str, amount_col: str
) -> DataFrame:
    """Return one row per ``day`` covered by any range from ``start_col`` to ``end_col``, inclusive.

    ``covering`` counts the ranges active on that day and ``total`` sums their amounts; ``starting``
    and ``ending`` count those that start and end on it. Ranges are split at progressively finer
    block boundaries and identical segments are aggregated after each split, which avoids exploding
    every input row by day. Nothing is subtracted, so one huge amount cannot cause precision loss
    on later days.
    """
    segments_df = df.groupBy(
        unix_date(start_col).alias("first"), unix_date(end_col).alias("last")
    ).agg(
        *[count("*").alias(name) for name in ("covering", "starting", "ending")],
        F.sum(amount_col).alias("total"),
    )
    start, end = col("first"), col("last")
    for block_days in _BLOCK_DAYS:
        blocks = explode(sequence(floor(start / block_days), floor(end / block_days)))
        segment_start = greatest(start, col("block") * block_days)
        segment_end = least(end, col("block") * block_days + (block_days - 1))
        segments_df = (
            segments_df.withColumn("block", blocks)
            .select(
                segment_start.alias("first"),
                segment_end.alias("last"),
                "covering",
                when(segment_start == start, col("starting"))
                .otherwise(0)
                .alias("starting"),
                when(segment_end == end, col("ending")).otherwise(0).alias("ending"),
                "total",
            )
            .groupBy("first", "last")
            .agg(
                *[
                    F.sum(name).alias(name)
                    for name in ("covering", "starting", "ending", "total")
                ]
            )
        )
    day = date_from_unix_date(start.cast("int")).alias("day")
    return segments_df.select(day, "covering", "starting", "ending", "total")
