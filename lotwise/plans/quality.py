"""Data quality queries for a listings export."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from lotwise.listings.serving import SERVING_KEY
from lotwise.operators.keys import key_violations
from lotwise.plans.inputs import load_cleaned_listings
from lotwise.reports import quality
from lotwise.sources.tables import read_table


def check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null and duplicate VINs in the raw and scored listings."""
    raw_violations_df, scored_violations_df = (
        key_violations(read_table(spark, data_dir, name), SERVING_KEY).select(
            lit(name).alias("table_name"), "*"
        )
        for name in ("raw_listings", "scored_listings")
    )
    return raw_violations_df.unionByName(scored_violations_df)


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw rows removed by each cleaning rule and the rows usable by the model."""
    return quality.compute_cleaning_funnel(read_table(spark, data_dir, "raw_listings"))


def listing_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw column: null, distinct and zero counts, and min/max values."""
    return quality.profile_columns(read_table(spark, data_dir, "raw_listings"))


def strict_date_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find listings whose dates are reversed or would fail in strict mode."""
    return quality.find_invalid_dates(read_table(spark, data_dir, "raw_listings"))


def vehicles_lost_to_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find vehicles that are dropped during cleaning despite having a complete row."""
    return quality.find_rows_lost_to_dedup(read_table(spark, data_dir, "raw_listings"))


def vin_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find vehicles counted more than once because their VIN varies in case or padding."""
    return quality.find_vin_variants(read_table(spark, data_dir, "raw_listings"))


def approx_placeholder_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find VINs and stock numbers frequent enough to be likely placeholders."""
    return quality.find_placeholder_keys(read_table(spark, data_dir, "raw_listings"))


def approx_monthly_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the monthly and cumulative distinct vehicle counts in the export."""
    return quality.estimate_monthly_vehicles(
        read_table(spark, data_dir, "raw_listings")
    )


def trim_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find placeholder and mistyped prices that remain after cleaning."""
    return quality.find_price_outliers(load_cleaned_listings(spark, data_dir))
