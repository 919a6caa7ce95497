"""Streaming metrics for quote request traffic and model error."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, count_if, isnotnull, when

from lotwise.functions.dates import truncate_to_hour
from lotwise.functions.numbers import root_mean_square
from lotwise.listings.cleaning import with_market_dates
from lotwise.models.features import is_usable
from lotwise.models.metrics import residual
from lotwise.models.node_forest import NodeForest
from lotwise.operators.dedup import deduplicate
from lotwise.quoting.requests import checked_requests
from lotwise.sources.keyed_table import KeyedTable


def summarize_hourly_traffic(requests_df: DataFrame) -> DataFrame:
    """Compute hourly total and invalid request counts and the mean asking price of valid ones."""
    is_valid = col("is_valid")
    return (
        checked_requests(requests_df)
        .groupBy(truncate_to_hour("requested_at").alias("hour_start"))
        .agg(
            count("*").alias("request_count"),
            count_if(~is_valid).alias("invalid_count"),
            avg(when(is_valid, col("ask_price"))).alias("avg_ask_price"),
        )
    )


def compute_daily_model_error(updates_df: DataFrame, forest: NodeForest) -> DataFrame:
    """Compute the forest's bias and RMSE per ``observed_date``, deduplicating by ``update_id``."""
    predictions_df = forest.predict(with_market_dates(updates_df).filter(is_usable()))
    observed_date = col("observed_at").cast("date").alias("observed_date")
    residuals_df = predictions_df.select(
        "update_id", observed_date, residual().alias("residual")
    )
    return (
        deduplicate(residuals_df.filter(isnotnull("residual")), "update_id")
        .groupBy("observed_date")
        .agg(
            count("*").alias("update_count"),
            avg("residual").alias("avg_residual"),
            root_mean_square("residual").alias("rmse"),
        )
    )


def get_metrics_table(metrics_df: DataFrame, path: str) -> KeyedTable:
    """Return the sink table for one of the aggregates above, keyed by its time period column."""
    return KeyedTable(
        metrics_df.sparkSession, path, metrics_df.schema, metrics_df.columns[0]
    )
