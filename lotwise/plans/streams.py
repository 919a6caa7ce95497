"""Queries that read a table as a stream, run the job to completion and return its stored output."""

from pyspark.sql import DataFrame, SparkSession

from lotwise.jobs.merge import ListingStore
from lotwise.plans.inputs import load_forest
from lotwise.schemas import CLEANED_LISTING_SCHEMA, TABLE_SCHEMAS
from lotwise.scratch import new_scratch_folder
from lotwise.sources.keyed_table import KeyedTable
from lotwise.sources.tables import read_parquet_stream, read_table, table_path
from lotwise.streaming import listings, monitors
from lotwise.streaming.quotes import QUOTE_SCHEMA, BatchLog, start_quoting
from lotwise.streaming.runner import StreamRunner, await_queries


def stream_clean_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the cleaned table from the raw listings stream."""
    cleaned = KeyedTable(
        spark, new_scratch_folder(spark, "cleaned"), CLEANED_LISTING_SCHEMA, "vin"
    )
    raw = _read_stream(spark, data_dir, "raw_listings")
    await_queries(listings.start_cleaning(raw, cleaned, _create_runner(spark)))
    return cleaned.read()


def stream_stock_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the stock summary from the update stream, using each vehicle's latest update."""
    store = ListingStore(spark, new_scratch_folder(spark, "listings"))
    updates = _read_stream(spark, data_dir, "listing_updates")
    await_queries(listings.start_stock_summary(updates, store, _create_runner(spark)))
    return store.summary.read()


def stream_score_and_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score streaming updates with the saved forest and upsert them into the serving table."""
    cars = KeyedTable(
        spark, new_scratch_folder(spark, "cars"), listings.LIVE_CAR_SCHEMA, "vin"
    )
    cars.replace(read_table(spark, data_dir, "cars").to(cars.schema))
    updates = _read_stream(spark, data_dir, "listing_updates")
    forest = load_forest(spark, data_dir)
    rejected_dir = new_scratch_folder(spark, "rejected")
    await_queries(
        *listings.start_scoring(
            updates, forest, cars, rejected_dir, _create_runner(spark)
        )
    )
    return cars.read()


def stream_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate one quote per request from the request stream."""
    quotes = BatchLog(spark, new_scratch_folder(spark, "quotes"), QUOTE_SCHEMA)
    requests = _read_stream(spark, data_dir, "price_requests")
    cars = read_table(spark, data_dir, "cars")
    await_queries(start_quoting(requests, cars, quotes, _create_runner(spark)))
    return quotes.read()


def stream_request_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the request stream into hourly traffic metrics."""
    return _materialize_aggregates(
        monitors.summarize_hourly_traffic(
            _read_stream(spark, data_dir, "price_requests")
        )
    )


def stream_model_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the saved forest's daily prediction error from the update stream."""
    updates = _read_stream(spark, data_dir, "listing_updates")
    forest = load_forest(spark, data_dir)
    return _materialize_aggregates(monitors.compute_daily_model_error(updates, forest))


def _materialize_aggregates(metrics: DataFrame) -> DataFrame:
    spark = metrics.sparkSession
    table = monitors.get_metrics_table(metrics, new_scratch_folder(spark, "figures"))
    await_queries(_create_runner(spark).upsert("figures", metrics, table))
    return table.read()


def _read_stream(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return read_parquet_stream(
        spark, table_path(data_dir, table_name), TABLE_SCHEMAS[table_name]
    )


def _create_runner(spark: SparkSession) -> StreamRunner:
    return StreamRunner(new_scratch_folder(spark, "progress"))
