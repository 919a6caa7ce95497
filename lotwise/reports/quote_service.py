"""Reports on quote service behaviour and the impact of reloading the serving table."""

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
    isnull,
    lit,
    row_number,
    struct,
    try_divide,
    when,
)

from lotwise.functions.columns import all_matching_labels, first_matching_label
from lotwise.listings.bands import mileage_band, msrp_band
from lotwise.models.node_forest import NodeForest
from lotwise.operators.nearest import NearestLookup
from lotwise.quoting.lookup import QuoteService, get_candidate_cars
from lotwise.schemas import SERVED_CAR_SCHEMA
from lotwise.scratch import materialize


def summarize_daily_traffic(quotes: DataFrame) -> DataFrame:
    """Summarize requests, invalid requests, overpriced offers and max match distance per day."""
    is_quoted = col("status") == "ok"
    return quotes.groupBy(col("requested_at").cast("date").alias("request_date")).agg(
        count("*").alias("request_count"),
        count_if(~col("is_valid")).alias("invalid_count"),
        count_if(is_quoted).alias("quoted_count"),
        count_if(col("price_diff") > 0).alias("overpriced_count"),
        avg(when(is_quoted, col("price_diff"))).alias("avg_price_diff"),
        F.max(F.abs(col("mileage") - col("matched_mileage"))).alias("max_distance"),
    )


def find_most_quoted_cars(
    requests: DataFrame, service: QuoteService, top_n: int = 100
) -> DataFrame:
    """Find the cars matched to the most valid requests, with their share of all matches."""
    matched = service.match(requests).filter(isnotnull("car"))
    counts = materialize(
        matched.groupBy("car.vin", "car.mileage", "car.predicted_price").agg(
            count("*").alias("quote_count")
        )
    )
    total_quotes = counts.agg(F.sum("quote_count")).first()[0]
    sort_keys = [desc("quote_count"), "vin"]
    return (
        counts.orderBy(*sort_keys)
        .limit(top_n)
        .select(
            row_number().over(Window.orderBy(*sort_keys)).alias("quote_rank"),
            "*",
            (col("quote_count") / lit(total_quotes)).alias("quote_share"),
        )
    )


def compute_tie_spread(requests: DataFrame, cars: DataFrame) -> DataFrame:
    """Compute the predicted price range for each valid request with several equally near cars."""
    mileage_stats = (
        get_candidate_cars(cars)
        .groupBy("mileage")
        .agg(
            count("*").alias("cars"),
            F.min("predicted_price").alias("least"),
            F.max("predicted_price").alias("greatest"),
            F.sum("predicted_price").alias("total"),
        )
    )
    return (
        NearestLookup(mileage_stats, "mileage")
        .join(requests, "mileage", "near", both_on_tie=True)
        .groupBy("request_id")
        .agg(
            F.min(F.abs(col("near.mileage") - col("mileage"))).alias("distance"),
            F.sum("near.cars").alias("tied_cars"),
            F.min("near.least").alias("min_price"),
            F.max("near.greatest").alias("max_price"),
            (F.sum("near.total") / F.sum("near.cars")).alias("avg_price"),
        )
        .filter("tied_cars > 1")
    )


def compare_lookup_to_model(
    requests: DataFrame, service: QuoteService, forest: NodeForest
) -> DataFrame:
    """Summarize the absolute difference between lookup and model prices by MSRP band."""
    scored = forest.predict(service.match(requests), "model_price")
    abs_diff = F.abs(col("car.predicted_price") - col("model_price"))
    return (
        scored.filter(abs_diff.isNotNull())
        .groupBy(msrp_band())
        .agg(
            count("*").alias("request_count"),
            avg("car.predicted_price").alias("avg_lookup_price"),
            avg("model_price").alias("avg_model_price"),
            avg(abs_diff).alias("avg_gap"),
            F.max(abs_diff).alias("max_gap"),
        )
    )


def compare_demand_to_supply(requests: DataFrame, cars: DataFrame) -> DataFrame:
    """Count valid requests and candidate cars per mileage and MSRP band.

    ``demand_index`` is a band pair's share of requests divided by its share of cars. A high value,
    or null when there are no cars, means that many quotes depend on few cars.
    """
    bands = [mileage_band(), msrp_band()]
    demand = requests.select(*bands, lit(True).alias("asked"))
    supply = get_candidate_cars(cars).select(*bands, lit(False).alias("asked"))
    counts = (
        demand.union(supply)
        .groupBy("mileage_band", "msrp_band")
        .agg(
            count_if("asked").alias("request_count"),
            count_if(~col("asked")).alias("car_count"),
        )
    )
    # An unpartitioned window is safe here because there is only one row per band pair.
    request_share, car_share = (
        try_divide(name, F.sum(name).over(Window.partitionBy()))
        for name in ("request_count", "car_count")
    )
    return counts.withColumn("demand_index", try_divide(request_share, car_share))


def compare_quotes(
    requests: DataFrame, old_service: QuoteService, new_service: QuoteService
) -> DataFrame:
    """Compare each valid request's quotes from two serving tables.

    ``verdict_changed`` flags requests that are overpriced according to only one of the tables.
    """
    matched = new_service.match(old_service.match(requests, "old"), "new").dropna(
        subset=["old", "new"]
    )
    return matched.selectExpr(
        "request_id",
        "old.vin AS old_vin",
        "old.predicted_price AS old_price",
        "new.vin AS new_vin",
        "new.predicted_price AS new_price",
        "new.predicted_price - old.predicted_price AS price_change",
        "(ask_price > old.predicted_price) != (ask_price > new.predicted_price) AS verdict_changed",
    )


def diff_serving_tables(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the VINs 'added', 'removed', 'changed' or only 'repriced' between serving tables."""
    compared_cols = [name for name in SERVED_CAR_SCHEMA.names if name != "vin"]
    joined = old.select("vin", struct(*compared_cols).alias("old")).join(
        new.select("vin", struct(*compared_cols).alias("new")), "vin", "full"
    )
    changed_cols = all_matching_labels(
        {n: expr(f"old.{n} IS DISTINCT FROM new.{n}") for n in compared_cols}
    )
    change_type = first_matching_label(
        {
            "added": isnull("old"),
            "removed": isnull("new"),
            "repriced": col("changed_columns") == "predicted_price",
        },
        "changed",
    )
    return (
        joined.filter("old IS DISTINCT FROM new")
        .withColumn(
            "changed_columns", when(isnotnull("old") & isnotnull("new"), changed_cols)
        )
        .select(
            "vin",
            change_type.alias("change"),
            "changed_columns",
            col("old.predicted_price").alias("old_predicted_price"),
            col("new.predicted_price").alias("new_predicted_price"),
        )
    )
