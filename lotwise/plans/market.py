"""Pricing and inventory queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lotwise.jobs.reconcile import run_reconciliation
from lotwise.plans.inputs import load_cleaned_listings, load_forest
from lotwise.reports import lifecycle, market, sales
from lotwise.scratch import new_scratch_folder
from lotwise.sources.tables import read_table

EXPORT_END = date(2024, 3, 31)


def best_deals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten serving-table cars per mileage band priced furthest below their prediction."""
    return market.find_top_deals(read_table(spark, data_dir, "cars"))


def listing_vs_stock_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each asking price with the average for its stock number."""
    return market.compare_to_stock_average(load_cleaned_listings(spark, data_dir))


def daily_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily inventory, arrivals, departures and mean asking price."""
    return market.summarize_daily_inventory(load_cleaned_listings(spark, data_dir))


def monthly_market_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize asking prices and days on market by the month first listed."""
    return market.summarize_monthly_market(load_cleaned_listings(spark, data_dir))


def depreciation_by_mileage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ratio of asking price to MSRP by mileage band."""
    return market.compute_depreciation(load_cleaned_listings(spark, data_dir))


def approx_price_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a price guide by mileage band and MSRP band."""
    return market.build_price_guide(load_cleaned_listings(spark, data_dir))


def listing_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each vehicle's price history, with a validity interval per price (SCD Type 2)."""
    return market.build_price_history(read_table(spark, data_dir, "listing_updates"))


def price_cuts_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the frequency and size of asking price cuts by week on the market."""
    return lifecycle.summarize_price_cuts(read_table(spark, data_dir, "raw_listings"))


def time_to_sale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute survival curves for offers starting below, near or above the saved model's price."""
    raw_df = read_table(spark, data_dir, "raw_listings")
    return lifecycle.compute_survival_curves(raw_df, load_forest(spark, data_dir))


def relisted_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find relisted vehicles from the scored export, with miles driven and price change."""
    previous_df = read_table(spark, data_dir, "scored_listings")
    return lifecycle.find_relistings(
        previous_df, load_cleaned_listings(spark, data_dir)
    )


def offer_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each offer in the export as sold, withdrawn or open."""
    raw_df, sales_df = (
        read_table(spark, data_dir, name) for name in ("raw_listings", "dealer_sales")
    )
    return run_reconciliation(
        raw_df, sales_df, EXPORT_END, new_scratch_folder(spark, "reconciled")
    )


def predictions_vs_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare asking prices, saved model predictions and quotes with sale prices, by month."""
    table_names = ("raw_listings", "dealer_sales", "cars")
    raw_df, sales_df, cars_df = (
        read_table(spark, data_dir, name) for name in table_names
    )
    return sales.compute_sale_price_errors(
        raw_df, sales_df, load_forest(spark, data_dir), cars_df
    )
