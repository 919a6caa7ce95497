"""Streaming jobs for listings and listing updates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType

from lotwise.jobs.merge import ListingStore
from lotwise.listings.cleaning import (
    drop_incomplete,
    is_complete,
    deduplicate_by_vin,
    with_market_dates,
)
from lotwise.listings.serving import to_serving_schema
from lotwise.listings.updates import get_rejected_updates, get_latest_updates
from lotwise.models.node_forest import NodeForest
from lotwise.schemas import CLEANED_LISTING_SCHEMA, SERVED_CAR_SCHEMA, extend_schema
from lotwise.scratch import temporary_scratch
from lotwise.sources.csv_files import stream_listing_csv
from lotwise.sources.keyed_table import KeyedTable
from lotwise.streaming.runner import StreamRunner

INGESTED_RECORD_SCHEMA = StructType(
    [StructField("file_name", StringType()), *CLEANED_LISTING_SCHEMA]
)
LIVE_CAR_SCHEMA = extend_schema(SERVED_CAR_SCHEMA, update_id=LongType())


def start_csv_ingest(
    spark: SparkSession, landing_dir: str, table_path: str, runner: StreamRunner
) -> StreamingQuery:
    """Append the complete records of each new CSV file to a Parquet table."""
    complete_df = drop_incomplete(stream_listing_csv(spark, landing_dir))
    return runner.append("ingest", with_market_dates(complete_df), table_path)


def start_cleaning(
    raw_df: DataFrame, cleaned_table: KeyedTable, runner: StreamRunner
) -> StreamingQuery:
    """Incrementally update ``cleaned_table`` to match batch cleaning of all rows received so far.

    The deduplication state also retains incomplete records, so a later duplicate can't reinsert a
    vehicle that was dropped as incomplete.
    """
    changes_df = with_market_dates(deduplicate_by_vin(raw_df))
    return runner.upsert(
        "cleaning", changes_df, cleaned_table, delete_when=~is_complete()
    )


def start_stock_summary(
    updates_df: DataFrame, store: ListingStore, runner: StreamRunner
) -> StreamingQuery:
    """Upsert each vehicle's latest update into ``store`` and maintain the stock summary.

    The stored listings serve as the state: they provide each vehicle's previous stock number.
    """
    if not store.summary.exists():
        store.build_summary()

    def merge_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with temporary_scratch(batch_df.sparkSession):
            store.apply(get_latest_updates(batch_df))

    return runner.each_batch("stock", updates_df, merge_batch)


def start_scoring(
    updates_df: DataFrame,
    forest: NodeForest,
    serving_table: KeyedTable,
    rejected_path: str,
    runner: StreamRunner,
) -> list[StreamingQuery]:
    """Score each vehicle's latest update into the serving table; quarantine incomplete updates."""
    serving_df = to_serving_schema(
        forest.predict(get_latest_updates(updates_df)), serving_table.schema
    )
    return [
        runner.upsert("scoring", serving_df, serving_table),
        runner.append("rejected", get_rejected_updates(updates_df), rejected_path),
    ]
