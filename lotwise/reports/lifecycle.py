"""Vehicle lifecycle reports, which need more history than the cleaned table's one row per VIN.

An offer is one listing period of a vehicle: its observations share a ``vin`` and ``firstseen``.
Placeholder VINs are excluded because they do not identify a vehicle.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    desc,
    expr,
    isnotnull,
    lag,
    lit,
    product,
    struct,
    unix_date,
    when,
)

from lotwise.functions.columns import first_matching_label
from lotwise.functions.numbers import is_finite
from lotwise.listings.cleaning import with_market_dates
from lotwise.listings.placeholders import is_valid_price, is_valid_vin
from lotwise.models.node_forest import NodeForest
from lotwise.operators.dedup import max_row_per_key, min_row_per_key
from lotwise.scratch import materialize

_OFFER_KEY = ("vin", "firstseen")
# Use a high percentile so that a few mistyped future dates cannot shift the export end date.
_EXPORT_END_EXPR = "percentile_disc(0.999) WITHIN GROUP (ORDER BY last_day)"


def summarize_price_cuts(raw: DataFrame) -> DataFrame:
    """Summarize the rate and size of price cuts between observations, by week on the market."""
    daily_prices = (
        _get_valid_observations(raw)
        .groupBy(*_OFFER_KEY, "days_on_market")
        .agg(F.min("askprice").alias("price"))
    )
    # Each offer now has at most one row per day, which bounds the window partition size.
    previous_price = lag("price").over(
        Window.partitionBy(*_OFFER_KEY).orderBy("days_on_market")
    )
    price_cut = when(col("price") < col("before"), col("before") - col("price"))
    return (
        daily_prices.withColumn("before", previous_price)
        .filter(isnotnull("before"))
        .groupBy(expr("int(days_on_market div 7)").alias("week_on_market"))
        .agg(
            count("*").alias("sightings"),
            (count(price_cut) / count("*")).alias("cut_share"),
            avg(price_cut).alias("avg_cut"),
            avg(price_cut / col("before")).alias("avg_relative_cut"),
        )
    )


def compute_survival_curves(
    raw: DataFrame, forest: NodeForest, margin: float = 0.1, censoring_days: int = 14
) -> DataFrame:
    """Compute Kaplan-Meier curves of the share of offers still open each day, by initial pricing.

    ``pricing`` is 'near' if the first asking price is within the relative ``margin`` of the
    forest's prediction for a new offer, otherwise 'below' or 'above'. An offer seen within
    ``censoring_days`` of the export end may still be open, so it is right-censored: it counts as
    open until its last observation and never as closed.
    """
    observations = _get_valid_observations(raw).filter(is_finite("mileage", "msrp"))
    first_observations = min_row_per_key(
        observations.select(
            *_OFFER_KEY, "days_on_market", "askprice", "mileage", "msrp"
        ),
        _OFFER_KEY,
        ["days_on_market"],
        days=F.max("days_on_market"),
    )
    ask_price = col("askprice")
    prediction = col("predicted_price")
    pricing = first_matching_label(
        {
            "below": ask_price < prediction * (1 - margin),
            "above": ask_price > prediction * (1 + margin),
        },
        "near",
    )
    last_day = unix_date("firstseen") + col("days")
    offers = materialize(
        forest.predict(first_observations.withColumn("days_on_market", lit(0)))
        .filter(prediction.isNotNull())
        .select(pricing.alias("pricing"), "days", last_day.alias("last_day"))
    )
    export_end = offers.selectExpr(_EXPORT_END_EXPR).first()[0]

    # These window partitions stay small, with at most one row per day on the market.
    pricing_window = Window.partitionBy("pricing")
    survival_rate = 1 - col("closed_offers") / col("open_offers")
    return (
        offers.groupBy("pricing", col("days").alias("days_on_market"))
        .agg(
            count("*").alias("ending"),
            count_if(col("last_day") + censoring_days < lit(export_end)).alias(
                "closed_offers"
            ),
        )
        .select(
            "pricing",
            "days_on_market",
            F.sum("ending")
            .over(pricing_window.orderBy(desc("days_on_market")))
            .alias("open_offers"),
            "closed_offers",
        )
        .withColumn(
            "open_share",
            product(survival_rate).over(pricing_window.orderBy("days_on_market")),
        )
    )


def find_relistings(previous_listings: DataFrame, cleaned: DataFrame) -> DataFrame:
    """Find cleaned listings that began after the same VIN was last seen in a previous export.

    ``odometer_rolled_back`` flags vehicles that were relisted with a lower mileage.
    """
    is_comparable = is_valid_vin() & is_valid_price("askprice") & is_finite("mileage")
    compared_cols = ["lastseen", "mileage", "askprice"]
    last_observations = max_row_per_key(
        previous_listings.filter(is_comparable).select("vin", *compared_cols),
        ["vin"],
        compared_cols,
    )
    return (
        cleaned.filter(is_comparable)
        .join(
            last_observations.select("vin", struct(*compared_cols).alias("before")),
            "vin",
        )
        .filter("firstseen > before.lastseen")
        .selectExpr(
            "vin",
            "date_diff(firstseen, before.lastseen) AS days_away",
            "mileage - before.mileage AS miles_driven",
            "askprice - before.askprice AS price_change",
            "mileage < before.mileage AS odometer_rolled_back",
        )
    )


def _get_valid_observations(raw: DataFrame) -> DataFrame:
    """Return the raw rows with a valid VIN, a valid price and ``firstseen <= lastseen``."""
    observations = with_market_dates(
        raw.filter(is_valid_vin() & is_valid_price("askprice"))
    )
    return observations.filter(col("days_on_market") >= 0)
