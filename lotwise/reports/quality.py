"""Data quality reports on raw exports and the effects of cleaning."""

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    expr,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    sort_array,
    struct,
    translate,
    trim,
    trunc,
    try_divide,
    when,
    xxhash64,
)

from lotwise.functions.columns import first_matching_label
from lotwise.functions.dates import parse_date
from lotwise.functions.numbers import is_finite, is_present
from lotwise.listings.bands import HIGHEST_MILEAGE_BAND, mileage_band
from lotwise.listings.cleaning import (
    DEDUP_ORDER,
    drop_incomplete,
    is_complete,
    deduplicate_by_vin,
    with_market_dates,
)
from lotwise.operators.joins import lookup_join
from lotwise.operators.sketches import group_by_salted_keys, frequent_values
from lotwise.operators.trimming import find_sigma_clip_outliers
from lotwise.schemas import AMOUNT_COLUMNS, DATE_COLUMNS, RAW_LISTING_SCHEMA
from lotwise.sources.tables import create_small_df


def compute_cleaning_funnel(raw: DataFrame) -> DataFrame:
    """Compute the count and share of raw rows for each of the seven cleaning outcomes."""
    failure_conditions = {
        "missing_askprice": ~is_present("askprice"),
        "missing_mileage": ~is_present("mileage"),
        "missing_msrp": ~is_present("msrp"),
        "no_date": isnull("days_on_market"),
        "infinite_value": ~is_finite(*AMOUNT_COLUMNS),
    }
    outcomes = [*failure_conditions, "usable"]
    counts = (
        with_market_dates(deduplicate_by_vin(raw, copies=count("*")))
        .groupBy(first_matching_label(failure_conditions, "usable").alias("outcome"))
        .agg(count("*").alias("vehicles"), F.sum("copies").alias("copies"))
        .agg(
            F.sum("copies").alias("all_rows"),
            F.sum(expr("copies - vehicles")).alias("duplicate"),
            *[
                F.sum(when(col("outcome") == o, col("vehicles"))).alias(o)
                for o in outcomes
            ],
        )
    )
    unpivoted = counts.unpivot(
        "all_rows", ["duplicate", *outcomes], "outcome", "row_count"
    ).fillna(0)
    return unpivoted.selectExpr(
        "outcome", "row_count", "try_divide(row_count, all_rows) AS share"
    )


def profile_columns(raw: DataFrame) -> DataFrame:
    """Compute null counts, exact distinct counts and summary statistics per column in one scan."""
    column_structs = [
        struct(
            lit(index).alias("column_no"),
            (lit(None) if name in AMOUNT_COLUMNS else col(name))
            .cast("string")
            .alias("text"),
            (col(name) if name in AMOUNT_COLUMNS else lit(None))
            .cast("double")
            .alias("number"),
        )
        for index, name in enumerate(RAW_LISTING_SCHEMA.names)
    ]
    value_counts = (
        raw.select(inline(array(*column_structs)))
        .groupBy("column_no", "text", "number")
        .count()
    )
    zero_counts = [(index, 0) for index in range(len(column_structs))]
    default_counts = create_small_df(
        raw.sparkSession, zero_counts, "column_no int, count bigint"
    )
    number = col("number")
    frequency = col("count")
    is_finite_number = is_finite(number)
    has_value = isnotnull("text") | number.isNotNull()
    column_name = get(lit(RAW_LISTING_SCHEMA.names), "column_no")

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, frequency).otherwise(0))

    def count_amounts_where(condition: Column) -> Column:
        return when(column_name.isin(*AMOUNT_COLUMNS), count_rows_where(condition))

    finite_total = F.sum(when(is_finite_number, number * frequency))
    return (
        value_counts.unionByName(default_counts, allowMissingColumns=True)
        .groupBy("column_no")
        .agg(
            column_name.alias("column_name"),
            count_rows_where(~has_value).alias("null_count"),
            count_if(has_value).alias("distinct_count"),
            F.max(length("text")).alias("max_length"),
            count_amounts_where(~is_finite_number).alias("non_finite_count"),
            count_amounts_where(number == 0).alias("zero_count"),
            count_amounts_where(is_finite_number & (number < 0)).alias(
                "negative_count"
            ),
            F.min(when(is_finite_number, number)).alias("min_value"),
            F.max(when(is_finite_number, number)).alias("max_value"),
            try_divide(finite_total, count_rows_where(is_finite_number)).alias(
                "mean_value"
            ),
        )
        .drop("column_no")
    )


def find_invalid_dates(raw: DataFrame) -> DataFrame:
    """Find cleaned listings with 'unreadable', 'missing' or 'reversed' dates, with the raw text."""
    raw_date_cols = {f"{name}_text": col(name) for name in DATE_COLUMNS}
    listings = with_market_dates(
        drop_incomplete(deduplicate_by_vin(raw)).withColumns(raw_date_cols)
    )
    first_unparseable, last_unparseable = (
        isnull(name) & isnotnull(f"{name}_text") for name in DATE_COLUMNS
    )
    failure_conditions = {
        "unreadable": first_unparseable | last_unparseable,
        "missing": isnull("days_on_market"),
    }
    failure_reason = first_matching_label(failure_conditions, otherwise="reversed")
    invalid_listings = listings.filter(coalesce("days_on_market", lit(-1)) < 0)
    return invalid_listings.select("vin", failure_reason.alias("fault"), *raw_date_cols)


def find_rows_lost_to_dedup(raw: DataFrame) -> DataFrame:
    """Find the first complete row of each VIN for which deduplication keeps an incomplete row."""
    is_complete_row = is_complete()
    vehicles = deduplicate_by_vin(
        raw,
        rescue=F.min(when(is_complete_row, struct(*DEDUP_ORDER))),
        row_count=count("*"),
        complete_count=count_if(is_complete_row),
    )
    recovered_cols = [
        f"rescue.{name}" for name in RAW_LISTING_SCHEMA.names if name != "vin"
    ]
    recoverable = vehicles.filter(~is_complete_row & (col("complete_count") > 0))
    return recoverable.select("vin", *recovered_cols, "row_count", "complete_count")


def find_vin_variants(raw: DataFrame) -> DataFrame:
    """Find VINs that differ only in leading or trailing spaces and ASCII letter case.

    Any set of variants includes at least one unnormalized spelling, so only VINs that have such a
    spelling are aggregated.
    """
    needs_normalization = col("vin").rlike(r"[a-z]|\A | \z")
    normalized = translate(trim("vin"), string.ascii_lowercase, string.ascii_uppercase)
    vins = raw.select(
        "vin",
        when(needs_normalization, normalized).otherwise(col("vin")).alias("normal_vin"),
    )
    candidate_vins = vins.filter(needs_normalization).select("normal_vin").distinct()
    return (
        lookup_join(vins, candidate_vins, ["normal_vin"], "left_semi")
        .groupBy("normal_vin", "vin")
        .count()
        .groupBy("normal_vin")
        .agg(
            count("*").alias("spelling_count"),
            sort_array(collect_list("vin")).alias("spellings"),
            F.sum("count").alias("row_count"),
        )
        .filter("spelling_count > 1")
    )


def find_placeholder_keys(raw: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Find the VINs and stock numbers that appear in at least ``min_share`` of all rows."""
    frequent_keys = frequent_values(raw, ["vin", "stocknum"], min_share)
    return frequent_keys.withColumnsRenamed(
        {"value": "key_value", "row_count": "estimated_rows"}
    )


def estimate_monthly_vehicles(raw: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimate monthly and cumulative distinct VIN counts by ``lastseen``, to within about 1%.

    Only one HyperLogLog sketch per task and month is shuffled, and the cumulative union processes
    just one row per month.
    """
    month = trunc(parse_date("lastseen"), "month").alias("month_start")
    monthly_sketches = (
        group_by_salted_keys(
            raw.filter(isnotnull("vin")).select("vin", month), "month_start"
        )
        .agg(
            count("*").alias("row_count"),
            hll_sketch_agg(xxhash64("vin"), lg_config_k).alias("sketch"),
        )
        .filter(isnotnull("month_start"))
        .groupBy("month_start")
        .agg(
            F.sum("row_count").alias("row_count"),
            hll_union_agg("sketch").alias("sketch"),
        )
    )
    cumulative_sketch = hll_union_agg("sketch").over(Window.orderBy("month_start"))
    return monthly_sketches.select(
        "month_start",
        "row_count",
        hll_sketch_estimate("sketch").alias("vehicles"),
        hll_sketch_estimate(cumulative_sketch).alias("vehicles_to_date"),
    )


def find_price_outliers(cleaned: DataFrame, num_stddevs: float = 3.0) -> DataFrame:
    """Find outliers in the ratio of asking price to MSRP by sigma clipping each mileage band."""
    ratios = cleaned.filter(is_finite(*AMOUNT_COLUMNS) & (col("msrp") > 0)).select(
        "vin", mileage_band(), try_divide("askprice", "msrp").alias("price_ratio")
    )
    num_bands = HIGHEST_MILEAGE_BAND + 1
    return find_sigma_clip_outliers(
        ratios, "mileage_band", num_bands, "price_ratio", num_stddevs
    )
