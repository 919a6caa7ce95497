"""Alternatives to quoting a valid request from its single nearest match by mileage."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    row_number,
    sequence,
    struct,
    try_divide,
    when,
)

from lotwise.functions.numbers import is_finite
from lotwise.listings.bands import mileage_band
from lotwise.listings.placeholders import is_valid_price
from lotwise.models.node_forest import NodeForest
from lotwise.operators.dedup import min_row_per_key
from lotwise.operators.joins import lookup_join
from lotwise.operators.nearest_point import nearest_point_join
from lotwise.operators.ordered import ordered_scan, running_min, running_sum
from lotwise.operators.peers import compute_peer_stats
from lotwise.quoting.lookup import get_candidate_cars, nearest_mileage_order
from lotwise.scratch import materialize

# Distance weights, in equivalent miles per unit of each feature.
FEATURE_WEIGHTS = {"mileage": 1.0, "msrp": 5.0, "days_on_market": 100.0}


def find_comparables(requests: DataFrame, cars: DataFrame, k: int = 5) -> DataFrame:
    """Return the ``k`` candidates nearest in mileage to each request, ranked from 1.

    Requests are skewed towards round mileages, so cars are ranked once per distinct mileage.
    """
    requests = materialize(
        requests.select("request_id", col("mileage").alias("wanted"))
    )
    ranked = _rank_closest_cars(requests.select("wanted").distinct(), cars, k)
    distance = F.abs(col("mileage") - col("wanted")).alias("distance")
    return lookup_join(requests, ranked, ["wanted"], "inner").select(
        "request_id",
        "match_rank",
        "vin",
        "mileage",
        distance,
        "price",
        "predicted_price",
    )


def nearest_in_all_features(requests: DataFrame, cars: DataFrame) -> DataFrame:
    """Quote from the nearest car by weighted distance over mileage, MSRP and days on market."""
    candidates = cars.filter(is_finite(*FEATURE_WEIGHTS, "predicted_price"))
    matches = nearest_point_join(
        requests, candidates, FEATURE_WEIGHTS, ["vin", "predicted_price"]
    )
    return matches.select(
        "request_id",
        col("point.vin").alias("matched_vin"),
        "distance",
        "point.predicted_price",
        expr("ask_price - point.predicted_price").alias("price_diff"),
    )


def market_position(
    requests: DataFrame, cars: DataFrame, radius: int = 5000
) -> DataFrame:
    """Compare each request's asking price with cars whose mileage is within ``radius`` miles."""
    priced_cars = cars.filter(isnotnull("mileage") & is_finite("price"))
    peer_stats = compute_peer_stats(
        priced_cars.selectExpr("mileage AS position", "price AS value"),
        requests.selectExpr(
            "request_id AS id", "mileage AS position", "ask_price AS value"
        ),
        radius,
    )
    return peer_stats.select(
        col("id").alias("request_id"),
        col("peers").alias("peer_count"),
        col("lower_peers").alias("cheaper_count"),
        try_divide("lower_peers", "peers").alias("cheaper_share"),
        col("mean_value").alias("avg_peer_price"),
    )


def find_better_buys(requests: DataFrame, cars: DataFrame) -> DataFrame:
    """Find the car with the highest predicted price in each request's mileage band and budget.

    The budget is the request's asking price. Ties are broken by lowest price, then lowest VIN;
    the car columns are null if nothing matches. Cars and requests are unioned and sorted by price,
    so a running aggregate gives the best car within each budget.
    """
    sort_key = (-col("predicted_price")).alias("order")
    car = struct(sort_key, "price", "vin", "mileage", "predicted_price").alias("car")
    candidates = (
        get_candidate_cars(cars)
        .filter(is_valid_price("price"))
        .select(mileage_band(), "price", car)
    )
    budgets = requests.select(
        mileage_band(), col("ask_price").alias("price"), "request_id"
    )
    combined = min_row_per_key(
        candidates, ["mileage_band", "price"], ["car"]
    ).unionByName(budgets, allowMissingColumns=True)
    scanned = ordered_scan(
        combined, ["mileage_band"], ["price", "request_id"], best=running_min("car")
    )
    return scanned.filter(isnull("car")).select(
        "request_id", "best.vin", "best.mileage", "best.price", "best.predicted_price"
    )


def model_quotes(checked_requests: DataFrame, forest: NodeForest) -> DataFrame:
    """Quote checked requests by scoring each request's own features with the model."""
    price = when(col("is_valid"), col("predicted_price"))
    return forest.predict(checked_requests).select(
        "request_id",
        when(col("is_valid"), "ok").otherwise("invalid").alias("status"),
        price.alias("predicted_price"),
        (col("ask_price") - price).alias("price_diff"),
    )


def _rank_closest_cars(mileages: DataFrame, cars: DataFrame, k: int) -> DataFrame:
    """Rank the ``k`` nearest cars for each ``wanted`` mileage.

    Only the first ``k`` cars by VIN at each mileage can qualify. These are indexed in mileage
    order, and each requested mileage is joined to the ``k`` preceding and ``k`` following cars,
    which bounds the search regardless of data density.
    """
    mileage_window = Window.partitionBy("mileage")
    car_columns = ["vin", "mileage", "price", "predicted_price"]
    candidates = (
        get_candidate_cars(cars)
        .select(
            *car_columns, row_number().over(mileage_window.orderBy("vin")).alias("seat")
        )
        .filter(col("seat") <= k)
        .withColumn("seats", count("*").over(mileage_window))
    )
    combined = candidates.unionByName(mileages, allowMissingColumns=True)
    combined = combined.withColumn("miles", coalesce("wanted", "mileage"))
    is_car = isnotnull("seat")
    combined = materialize(
        ordered_scan(
            combined,
            [],
            ["miles", "mileage", "seat"],
            place=running_sum(is_car.cast("int")),
        )
    )
    # For the backward search, reverse the order within each mileage so the lowest VIN comes first.
    positions = expr(
        "stack(2, false, place, true, place + seats + 1 - 2 * seat) AS (below, place)"
    )
    indexed_cars = combined.filter(is_car).select(*car_columns, positions)
    lookup_keys = (
        combined.filter(~is_car)
        .withColumn("step", explode(sequence(lit(1 - k), lit(k))))
        .selectExpr("wanted", "step <= 0 AS below", "place + step AS place")
    )
    rank = row_number().over(
        Window.partitionBy("wanted").orderBy(*nearest_mileage_order("wanted"))
    )
    return (
        lookup_join(lookup_keys, indexed_cars, ["below", "place"], "inner")
        .select("wanted", rank.alias("match_rank"), *car_columns)
        .filter(col("match_rank") <= k)
    )
