"""Market reports on listing prices, inventory and depreciation."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    add_months,
    avg,
    col,
    count,
    desc,
    expr,
    isnotnull,
    lag,
    least,
    lit,
    percentile_approx,
    row_number,
    trunc,
    try_divide,
    when,
)

from lotwise.functions.numbers import is_finite
from lotwise.listings.bands import mileage_band, msrp_band
from lotwise.listings.placeholders import is_valid_price
from lotwise.listings.updates import RECENCY_ORDER
from lotwise.operators.joins import left_join_by_key
from lotwise.operators.ordered import (
    exact_median,
    group_sum,
    position,
    scan_slices,
    assign_range_slices,
)
from lotwise.operators.runs import value_runs
from lotwise.operators.spans import daily_totals
from lotwise.schemas import AMOUNT_COLUMNS
from lotwise.scratch import materialize

_PRICE_GUIDE_QUANTILES = {"low_price": 0.1, "typical_price": 0.5, "high_price": 0.9}


def find_top_deals(cars: DataFrame, deals_per_band: int = 10) -> DataFrame:
    """Find the cars priced furthest below their predicted price in each mileage band.

    Spark applies the rank limit in every task before the shuffle, so skewed bands stay cheap.
    """
    saving = (col("predicted_price") - col("price")).alias("saving")
    rank = row_number().over(
        Window.partitionBy("mileage_band").orderBy(desc("saving"), "vin")
    )
    detail_cols = ["vin", "mileage", "price", "predicted_price"]
    return (
        cars.filter(isnotnull("mileage") & is_finite("predicted_price"))
        .filter(is_valid_price("price") & (saving > 0))
        .select(mileage_band(), *detail_cols, saving)
        .select("mileage_band", rank.alias("deal_rank"), *detail_cols, "saving")
        .filter(col("deal_rank") <= deals_per_band)
    )


def compare_to_stock_average(cleaned: DataFrame) -> DataFrame:
    """Compare each asking price to the mean for its stock number, adding group size and rank."""
    listings = cleaned.filter(is_finite("askprice")).select(
        "vin", "stocknum", "askprice"
    )
    sliced = assign_range_slices(listings, ["stocknum", "askprice", "vin"])
    with_group_stats = scan_slices(
        sliced,
        ["stocknum"],
        ["askprice", "vin"],
        place=position(),
        group_size=group_sum(lit(1)),
        total=group_sum("askprice"),
    )
    with_tie_positions = scan_slices(
        sliced,
        ["stocknum", "askprice"],
        ["vin"],
        onto=with_group_stats,
        place_among_equals=position(),
    )
    avg_price = col("total") / col("group_size")
    return with_tie_positions.select(
        *listings.columns,
        "group_size",
        avg_price.alias("avg_price"),
        try_divide("askprice", avg_price).alias("price_ratio"),
        expr("place - place_among_equals + 1").alias("price_rank"),
    )


def summarize_daily_inventory(cleaned: DataFrame) -> DataFrame:
    """Summarize active listings, arrivals, departures and mean asking price per day."""
    listings = cleaned.filter(is_finite("askprice") & (col("days_on_market") >= 0))
    return daily_totals(listings, "firstseen", "lastseen", "askprice").selectExpr(
        "day AS market_date",
        "covering AS on_offer",
        "starting AS arrivals",
        "ending AS departures",
        "total / covering AS avg_price",
    )


def summarize_monthly_market(cleaned: DataFrame) -> DataFrame:
    """Summarize prices, days on the market and change in median price by ``firstseen`` month."""
    month = trunc("firstseen", "month").alias("month_start")
    listings = materialize(
        cleaned.filter(is_finite("askprice")).select(
            month, "askprice", "days_on_market"
        )
    )
    means = listings.groupBy("month_start").agg(
        count("*").alias("listing_count"),
        avg("askprice").alias("avg_price"),
        avg("days_on_market").alias("avg_days"),
    )
    # An unpartitioned window is safe here because there is only one row per month.
    month_window = Window.orderBy("month_start")
    is_consecutive = add_months(lag("month_start").over(month_window), 1) == col(
        "month_start"
    )
    median_change = when(
        is_consecutive, col("median_price") - lag("median_price").over(month_window)
    )
    medians = exact_median(listings, ["month_start"], "askprice", "median_price")
    return left_join_by_key(
        means, medians.withColumn("median_change", median_change), "month_start"
    ).select(
        "month_start",
        "listing_count",
        "avg_price",
        "median_price",
        "avg_days",
        "median_change",
    )


def compute_depreciation(cleaned: DataFrame) -> DataFrame:
    """Compute the mean and median ratio of asking price to MSRP per mileage band."""
    listings = cleaned.filter(
        is_finite(*AMOUNT_COLUMNS) & (least("msrp", "askprice") > 0)
    )
    ratios = materialize(
        listings.select(
            mileage_band(), "mileage", try_divide("askprice", "msrp").alias("retained")
        )
    )
    means = ratios.groupBy("mileage_band").agg(
        count("*").alias("listing_count"),
        avg("mileage").alias("avg_mileage"),
        avg("retained").alias("avg_retained"),
    )
    medians = exact_median(ratios, ["mileage_band"], "retained", "median_retained")
    return left_join_by_key(means, medians, "mileage_band")


def build_price_guide(cleaned: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Compute approximate low, typical and high asking price quantiles per mileage and MSRP band."""
    quantiles = percentile_approx(
        "askprice", list(_PRICE_GUIDE_QUANTILES.values()), accuracy
    )
    return (
        cleaned.filter(is_finite(*AMOUNT_COLUMNS))
        .groupBy(mileage_band(), msrp_band())
        .agg(
            count("*").alias("listing_count"),
            *[
                quantiles[index].alias(name)
                for index, name in enumerate(_PRICE_GUIDE_QUANTILES)
            ],
        )
    )


def build_price_history(updates: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history per VIN, with one version per run of equal asking prices."""
    observations = (
        updates.filter(isnotnull("vin") & is_finite("askprice"))
        .select("vin", *RECENCY_ORDER, "askprice")
        .distinct()
    )
    return value_runs(observations, "vin", RECENCY_ORDER, "askprice").selectExpr(
        "vin",
        "int(run_no) AS version_no",
        "askprice",
        "run_length AS sightings",
        "observed_at AS valid_from",
        "next_start.observed_at AS valid_to",
        "askprice - previous_value AS price_change",
    )
