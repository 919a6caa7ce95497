"""Individual steps of the pipeline stages, exposed as standalone queries for inspection."""

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from lotwise.functions import money
from lotwise.listings import cleaning
from lotwise.listings.serving import SERVING_RENAMES, to_serving_schema
from lotwise.models.features import build_examples
from lotwise.models.forest import feature_assembler
from lotwise.models.metrics import residual
from lotwise.operators.conform import rename_to
from lotwise.plans.inputs import load_cleaned_listings
from lotwise.quoting.lookup import QuoteService
from lotwise.quoting.requests import get_valid_requests
from lotwise.schemas import DATE_COLUMNS, SERVED_CAR_SCHEMA
from lotwise.scratch import new_scratch_folder
from lotwise.sources.tables import read_table, table_path, write_table


def scan_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the scored listings, inferring the schema from the Parquet files."""
    return spark.read.parquet(table_path(data_dir, "scored_listings"))


def sink_parquet_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the scored listings through the writer that overwrites stage output."""
    return write_table(scan_parquet(spark, data_dir), new_scratch_folder(spark, "copy"))


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the scored listings to be loaded."""
    return read_table(spark, data_dir, "scored_listings").agg(
        count("*").alias("row_count")
    )


def dedup_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the raw listings by VIN."""
    return cleaning.deduplicate_by_vin(read_table(spark, data_dir, "raw_listings"))


def drop_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop raw listings with a missing MSRP, asking price or mileage."""
    return cleaning.drop_incomplete(read_table(spark, data_dir, "raw_listings"))


def parse_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the date strings of each raw listing."""
    return cleaning.with_parsed_dates(read_table(spark, data_dir, "raw_listings"))


def days_on_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the days between ``firstseen`` and ``lastseen`` for each raw listing."""
    listings = cleaning.with_market_dates(read_table(spark, data_dir, "raw_listings"))
    return listings.select("vin", *DATE_COLUMNS, "days_on_market")


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble each usable listing's feature vector: mileage, MSRP and days on market."""
    assembled = feature_assembler().transform(
        build_examples(load_cleaned_listings(spark, data_dir))
    )
    return assembled.select("vin", vector_to_array("features").alias("features"))


def rename_drop_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select and rename the scored listings' columns to match the serving table."""
    return rename_to(
        read_table(spark, data_dir, "scored_listings"),
        SERVED_CAR_SCHEMA,
        SERVING_RENAMES,
    )


def conform_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform the scored listings to the serving schema without validating the primary key."""
    return to_serving_schema(read_table(spark, data_dir, "scored_listings"))


def nearest_match_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each valid request to the served car nearest in mileage."""
    service = QuoteService(read_table(spark, data_dir, "cars"))
    matched = service.match(
        get_valid_requests(read_table(spark, data_dir, "price_requests"))
    )
    return matched.selectExpr(
        "request_id",
        "mileage",
        "car.vin AS matched_vin",
        "car.mileage AS matched_mileage",
    )


def price_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the asking price minus the predicted price for each scored listing."""
    scored = read_table(spark, data_dir, "scored_listings")
    return scored.select(
        "vin", "askprice", "predicted_price", residual().alias("price_diff")
    )


def format_money(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each scored listing's prediction and price difference as currency, as in a quote."""
    return price_diff(spark, data_dir).select(
        "vin",
        money.format_money("predicted_price").alias("price_text"),
        money.format_money("price_diff").alias("diff_text"),
    )
