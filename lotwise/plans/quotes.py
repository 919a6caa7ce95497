"""Price quote queries and reports on the resulting quotes."""

from pyspark.sql import DataFrame, SparkSession

from lotwise.listings.serving import split_publishable
from lotwise.plans.inputs import load_forest
from lotwise.quoting import alternatives
from lotwise.quoting.lookup import QuoteService, format_quotes, find_nearest_car
from lotwise.quoting.requests import checked_requests, get_valid_requests
from lotwise.reports import quote_service
from lotwise.session import run_actions_concurrently
from lotwise.sources.tables import read_table


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each logged request using the form's rules and list the fields that fail validation."""
    return _load_checked_requests(spark, data_dir).drop("requested_at")


def nearest_listing(
    spark: SparkSession, data_dir: str, mileage: float = 42500.5
) -> DataFrame:
    """Return the car in the serving table nearest to the given mileage."""
    return find_nearest_car(_load_cars(spark, data_dir), mileage)


def quote_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quote each request by nearest mileage and compute the difference from its asking price."""
    return format_quotes(
        QuoteService(_load_cars(spark, data_dir)).quote(
            _load_checked_requests(spark, data_dir)
        )
    )


def quote_comparables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five served cars nearest in mileage to each valid request."""
    return alternatives.find_comparables(
        _load_valid_requests(spark, data_dir), _load_cars(spark, data_dir)
    )


def quote_by_all_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quote each valid request from its nearest neighbour across all three features."""
    return alternatives.nearest_in_all_features(
        _load_valid_requests(spark, data_dir), _load_cars(spark, data_dir)
    )


def quote_market_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each valid request's asking price with the prices of cars of similar mileage."""
    return alternatives.market_position(
        _load_valid_requests(spark, data_dir), _load_cars(spark, data_dir)
    )


def quote_better_buy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the car with the highest predicted price in each request's mileage band and budget."""
    return alternatives.find_better_buys(
        _load_valid_requests(spark, data_dir), _load_cars(spark, data_dir)
    )


def quote_from_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each request with the saved forest, using its own mileage, MSRP and days on market."""
    return alternatives.model_quotes(
        _load_checked_requests(spark, data_dir), load_forest(spark, data_dir)
    )


def quote_lookup_vs_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare mileage lookup prices with the saved forest's predictions, by MSRP band."""
    service = QuoteService(_load_cars(spark, data_dir))
    forest = load_forest(spark, data_dir)
    return quote_service.compare_lookup_to_model(
        _load_valid_requests(spark, data_dir), service, forest
    )


def quote_tie_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requests with tied nearest matches and the price spread across those matches."""
    return quote_service.compute_tie_spread(
        _load_valid_requests(spark, data_dir), _load_cars(spark, data_dir)
    )


def quote_daily_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize traffic, invalid requests, overpriced offers and match distance per day."""
    quotes = QuoteService(_load_cars(spark, data_dir)).quote(
        _load_checked_requests(spark, data_dir)
    )
    return quote_service.summarize_daily_traffic(quotes)


def most_quoted_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 served cars by quote count."""
    return quote_service.find_most_quoted_cars(
        _load_valid_requests(spark, data_dir), QuoteService(_load_cars(spark, data_dir))
    )


def demand_vs_supply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the share of requests with the share of served cars, by mileage and MSRP band."""
    return quote_service.compare_demand_to_supply(
        _load_valid_requests(spark, data_dir), _load_cars(spark, data_dir)
    )


def quote_changes_after_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each valid request's quote would change if the scored listings were loaded."""
    old_service, new_service = run_actions_concurrently(
        spark,
        lambda: QuoteService(_load_cars(spark, data_dir)),
        lambda: QuoteService(_load_publishable_cars(spark, data_dir)),
    )
    return quote_service.compare_quotes(
        _load_valid_requests(spark, data_dir), old_service, new_service
    )


def serving_table_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vehicles that loading the scored listings would add, remove, change or reprice."""
    return quote_service.diff_serving_tables(
        _load_cars(spark, data_dir), _load_publishable_cars(spark, data_dir)
    )


def _load_checked_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return checked_requests(read_table(spark, data_dir, "price_requests"))


def _load_valid_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_valid_requests(read_table(spark, data_dir, "price_requests"))


def _load_cars(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "cars")


def _load_publishable_cars(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_publishable(read_table(spark, data_dir, "scored_listings")).accepted
