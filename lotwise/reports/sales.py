"""Reconciliation of offers with dealer-reported sales.

An offer is one listing period of a vehicle: its observations share a ``vin`` and ``firstseen``.
VINs are matched exactly here, including placeholders.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    date_diff,
    isnotnull,
    lead,
    least,
    struct,
    trunc,
    when,
)

from lotwise.functions.columns import first_matching_label
from lotwise.functions.numbers import is_finite, root_mean_square
from lotwise.listings.cleaning import with_parsed_dates
from lotwise.listings.placeholders import is_valid_price
from lotwise.models.node_forest import NodeForest
from lotwise.operators.dedup import deduplicate, min_row_per_key
from lotwise.operators.ordered import exact_median
from lotwise.quoting.lookup import QuoteService
from lotwise.schemas import AMOUNT_COLUMNS
from lotwise.scratch import materialize

MAX_REPORTING_LAG_DAYS = 14

_SALE_COLUMNS = ("sale_id", "sold_on", "price_paid")


def compute_offer_outcomes(
    raw: DataFrame, sales: DataFrame, export_end: date
) -> DataFrame:
    """Return each offer with its ``outcome``, ``days_listed`` and first sale, if any.

    An unsold offer is 'open' if last seen on or after ``export_end``, otherwise 'withdrawn'.
    """
    outcome = first_matching_label(
        {"sold": isnotnull("sale_id"), "open": col("lastseen") >= export_end},
        "withdrawn",
    )
    days_listed = date_diff(least("lastseen", "sold_on"), "firstseen")
    return _join_offers_to_sales(raw, sales).select(
        "vin",
        "firstseen",
        "lastseen",
        outcome.alias("outcome"),
        days_listed.alias("days_listed"),
        *_SALE_COLUMNS,
    )


def find_unmatched_sales(sales: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Return the deduplicated sales missing from the output of ``compute_offer_outcomes``."""
    matched_sale_ids = outcomes.select("sale_id").dropna()
    return deduplicate(sales, "sale_id").join(matched_sale_ids, "sale_id", "left_anti")


def compute_sale_price_errors(
    raw: DataFrame, sales: DataFrame, forest: NodeForest, cars: DataFrame
) -> DataFrame:
    """Compute the errors of three price estimates against actual sale prices, by month of sale.

    The estimates use each sold offer's last observation with finite amounts: its 'asking' price,
    the 'model' prediction and the mileage 'lookup' quote.
    """
    sold_offers = _join_offers_to_sales(raw, sales).filter(
        is_valid_price("price_paid") & isnotnull("last")
    )
    observations = sold_offers.select(
        trunc("sold_on", "month").alias("month_start"),
        "price_paid",
        *[f"last.{name}" for name in AMOUNT_COLUMNS],
        date_diff("last.lastseen", "firstseen").alias("days_on_market"),
    )
    estimates = QuoteService(cars).match(forest.predict(observations, "model"))
    estimates = estimates.selectExpr(
        "*", "askprice AS asking", "car.predicted_price AS lookup"
    )
    methods = ["asking", "model", "lookup"]
    group_keys = ["month_start", "method"]
    error = col("estimate") - col("price_paid")
    errors = materialize(
        estimates.unpivot(["month_start", "price_paid"], methods, "method", "estimate")
        .filter(isnotnull("estimate"))
        .select(
            *group_keys,
            error.alias("error"),
            (F.abs(error) / col("price_paid")).alias("share"),
        )
    )
    metrics = errors.groupBy(*group_keys).agg(
        count("*").alias("sale_count"),
        avg("error").alias("avg_error"),
        root_mean_square("error").alias("rmse"),
    )
    return metrics.join(
        exact_median(errors, group_keys, "share", "median_error_share"), group_keys
    )


def _join_offers_to_sales(raw: DataFrame, sales: DataFrame) -> DataFrame:
    """Return each offer with its ``last`` observation with finite amounts and its first sale.

    A sale matches the VIN's latest offer that started on or before the sale date, provided that
    offer ended at most ``MAX_REPORTING_LAG_DAYS`` earlier. An offer's first sale is therefore the
    next event in the VIN's history. Both tables are first reduced to one row per VIN and day,
    which bounds the window partition size even for a placeholder VIN.
    """
    observations = with_parsed_dates(raw).filter(
        "vin IS NOT NULL AND firstseen <= lastseen"
    )
    finite_observation = when(
        is_finite(*AMOUNT_COLUMNS), struct("lastseen", "askprice", "msrp", "mileage")
    )
    offers = observations.groupBy("vin", "firstseen").agg(
        F.max("lastseen").alias("lastseen"), F.max(finite_observation).alias("last")
    )
    valid_sales = sales.select("vin", *_SALE_COLUMNS).dropna(subset=["vin", "sold_on"])
    daily_sales = min_row_per_key(valid_sales, ["vin", "sold_on"], ["sale_id"])
    events = offers.unionByName(
        daily_sales.select("vin", struct(*_SALE_COLUMNS).alias("sale")),
        allowMissingColumns=True,
    )
    event_date = coalesce("firstseen", "sale.sold_on")
    next_sale = lead("sale").over(
        Window.partitionBy("vin").orderBy(event_date, isnotnull("sale"))
    )
    is_within_max_lag = date_diff("sale.sold_on", "lastseen") <= MAX_REPORTING_LAG_DAYS
    return (
        events.withColumn("sale", next_sale)
        .filter(isnotnull("firstseen"))
        .withColumn("sale", when(is_within_max_lag, col("sale")))
        .select(*offers.columns, "sale.*")
    )
