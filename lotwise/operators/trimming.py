"""Per-group outlier detection using iterative sigma clipping."""

import math
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, expr, get, lit, stddev_pop

from lotwise.scratch import materialize
from lotwise.sources.tables import create_small_df

# Prevents rounding error from removing a value that lies exactly on the threshold.
_TOLERANCE_FACTOR = 1 + 1e-12
_UNBOUNDED_INTERVAL = (-math.inf, math.inf)
_ROUND_SCHEMA = "_band int, removed_in_round int, _was_low double, _was_high double, _low double, _high double"


def find_sigma_clip_outliers(
    df: DataFrame, band_col: str, num_bands: int, value_col: str, num_stddevs: float
) -> DataFrame:
    """Return the rows removed by sigma clipping, each with its 1-based ``removed_in_round``.

    ``band_col`` holds group IDs from 0 to ``num_bands - 1``. Each round removes values more than
    ``num_stddevs`` standard deviations from the mean of the band's remaining values, until
    convergence. The remaining values always form an interval, so a round is one aggregation of two
    materialized columns that returns a row per band; the rows are never rewritten or shuffled.
    """
    df = materialize(df)
    active_bounds = dict.fromkeys(range(num_bands), _UNBOUNDED_INTERVAL)
    bounds_history = []
    for round_no in count(1):
        band_stats = (
            df.filter(_is_within_bounds(active_bounds, band_col, num_bands, value_col))
            .groupBy(band_col)
            .agg(
                avg(value_col),
                stddev_pop(value_col),
                F.min(value_col),
                F.max(value_col),
            )
            .collect()
        )
        next_bounds = {}
        for band_id, mean, stddev, min_value, max_value in band_stats:
            threshold = num_stddevs * stddev * _TOLERANCE_FACTOR
            if min_value < max_value and (
                min_value < mean - threshold or max_value > mean + threshold
            ):
                next_bounds[band_id] = (
                    max(min_value, mean - threshold),
                    min(max_value, mean + threshold),
                )
                bounds_history.append(
                    (band_id, round_no, *active_bounds[band_id], *next_bounds[band_id])
                )
        active_bounds = next_bounds
        if not active_bounds:
            break

    is_clipped = expr(
        f"{band_col} = _band AND {value_col} BETWEEN _was_low AND _was_high"
        f" AND {value_col} NOT BETWEEN _low AND _high"
    )
    bounds_df = broadcast(
        create_small_df(df.sparkSession, bounds_history, _ROUND_SCHEMA)
    )
    return df.join(bounds_df, is_clipped).select(*df.columns, "removed_in_round")


def _is_within_bounds(
    bounds: dict[int, tuple[float, float]],
    band_col: str,
    num_bands: int,
    value_col: str,
) -> Column:
    lows, highs = zip(
        *[bounds.get(band_id, (math.inf, -math.inf)) for band_id in range(num_bands)]
    )
    return col(value_col).between(
        get(lit(list(lows)), band_col), get(lit(list(highs)), band_col)
    )
