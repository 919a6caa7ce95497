"""Model scoring and diagnostic queries that do not train a model."""

from pyspark.sql import DataFrame, SparkSession

from lotwise.functions.numbers import is_finite
from lotwise.models.features import FEATURES, build_examples, select_train_rows
from lotwise.models.metrics import error_by_split
from lotwise.plans.inputs import load_cleaned_listings, load_forest
from lotwise.reports import model_health
from lotwise.sources.tables import read_table


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the features, label and VIN-based train/test split of each usable listing."""
    return build_examples(load_cleaned_listings(spark, data_dir))


def approx_feature_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate candidate thresholds that divide each feature's training values into 32 bins."""
    return model_health.estimate_feature_bins(
        select_train_rows(train_test_split(spark, data_dir))
    )


def forest_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the price of every cleaned listing with the saved forest."""
    listings = load_cleaned_listings(spark, data_dir).select("vin", *FEATURES)
    return load_forest(spark, data_dir).predict(listings)


def explain_predicted_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose the saved forest's predictions into a base price and per-feature contributions."""
    listings = load_cleaned_listings(spark, data_dir).filter(is_finite(*FEATURES))
    return (
        load_forest(spark, data_dir)
        .explain(listings.select("vin", *FEATURES))
        .drop(*FEATURES)
    )


def inventory_what_if(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore the inventory with the saved forest after adding mileage or days on market."""
    return model_health.simulate_price_scenarios(
        load_cleaned_listings(spark, data_dir), load_forest(spark, data_dir)
    )


def evaluate_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the RMSE of the stored predictions on the train and test splits."""
    return error_by_split(read_table(spark, data_dir, "scored_listings"))


def residuals_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the residuals of the stored predictions by feature and band."""
    return model_health.compute_segment_residuals(
        read_table(spark, data_dir, "scored_listings")
    )


def lookup_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the test error of the mileage lookup, the model and a mean-price baseline."""
    return model_health.compute_lookup_errors(
        read_table(spark, data_dir, "scored_listings")
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift between the last scored export and the current export."""
    baseline = read_table(spark, data_dir, "scored_listings")
    return model_health.compute_drift(baseline, load_cleaned_listings(spark, data_dir))
