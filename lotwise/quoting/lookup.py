"""Price quotes based on the stored prediction of the served car with the nearest mileage.

Ties are broken by lowest mileage, then by lowest VIN.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    isnotnull,
    isnull,
    lit,
    when,
)

from lotwise.functions.columns import ColumnOrName, as_column, first_matching_label
from lotwise.functions.money import format_money
from lotwise.functions.numbers import is_finite, midpoint
from lotwise.operators.dedup import min_row_per_key
from lotwise.operators.nearest import NearestLookup
from lotwise.operators.ordered import next_non_null, ordered_scan, previous_non_null


def get_candidate_cars(cars: DataFrame) -> DataFrame:
    """Return the served cars with a non-null mileage and a finite predicted price."""
    return cars.filter(isnotnull("mileage") & is_finite("predicted_price"))


def select_car_per_mileage(cars: DataFrame) -> DataFrame:
    """Select the candidate with the lowest VIN per mileage, with that mileage's ``car_count``."""
    candidates = get_candidate_cars(cars).select("mileage", "vin", "predicted_price")
    return min_row_per_key(candidates, ["mileage"], ["vin"], car_count=count("*"))


def build_mileage_ranges(cars: DataFrame) -> DataFrame:
    """Return each selected car with the mileage range it matches. A null bound means unbounded."""
    selected_cars = select_car_per_mileage(cars)
    neighbours = ordered_scan(
        selected_cars,
        [],
        ["mileage"],
        lower=previous_non_null("mileage"),
        higher=next_non_null("mileage"),
    )
    return neighbours.select(
        *selected_cars.columns,
        midpoint("lower", "mileage").alias("above_mileage"),
        midpoint("mileage", "higher").alias("up_to_mileage"),
    )


def nearest_mileage_order(target_mileage: ColumnOrName) -> list[Column]:
    """Return the sort keys that rank candidates by distance from ``target_mileage``."""
    mileage = col("mileage")
    target_mileage = as_column(target_mileage)
    # For a target far from all cars, the distances round to the same double. Break that tie with
    # the highest mileage at or below the target, which is the nearer one.
    highest_below_first = when(mileage <= target_mileage, mileage).desc_nulls_last()
    return [F.abs(mileage - target_mileage), highest_below_first, mileage, col("vin")]


def find_nearest_car(cars: DataFrame, mileage: float) -> DataFrame:
    """Find the nearest car for a single request, in one scan and without a shuffle."""
    target_mileage = lit(float(mileage))
    distance = F.abs(col("mileage") - target_mileage).alias("distance")
    candidates = get_candidate_cars(cars).select(
        "vin", "mileage", "predicted_price", distance
    )
    return candidates.orderBy(*nearest_mileage_order(target_mileage)).limit(1)


class QuoteService:
    """Nearest-mileage lookup, built once from a serving table and reused across request batches."""

    def __init__(self, cars: DataFrame):
        self._lookup = NearestLookup(
            select_car_per_mileage(cars).drop("car_count"), "mileage"
        )

    def match(self, requests: DataFrame, output_col: str = "car") -> DataFrame:
        """Add each valid request's nearest car as a struct of mileage, vin and predicted_price."""
        return self._lookup.join(requests, "mileage", output_col)

    def quote(self, validated_requests: DataFrame) -> DataFrame:
        """Add a quote to each validated request. See ``with_quote_columns`` for the output."""
        target_mileage = when(col("is_valid"), col("mileage"))
        return with_quote_columns(
            self._lookup.join(validated_requests, target_mileage, "car")
        )


def with_quote_columns(matched: DataFrame) -> DataFrame:
    """Replace each validated request's ``car`` struct with the quote columns.

    ``status`` is 'ok', 'invalid' (the other quote columns are null) or 'no_match' (there is no
    candidate, and both amounts are 0). A positive ``price_diff`` means the offer is overpriced.
    """
    is_valid = col("is_valid")
    default_amount = when(is_valid, 0.0)
    status = first_matching_label(
        {"invalid": ~is_valid, "no_match": isnull("car")}, "ok"
    )
    return matched.select(
        *matched.drop("car").columns,
        status.alias("status"),
        col("car.vin").alias("matched_vin"),
        col("car.mileage").alias("matched_mileage"),
        coalesce("car.predicted_price", default_amount).alias("predicted_price"),
        coalesce(expr("ask_price - car.predicted_price"), default_amount).alias(
            "price_diff"
        ),
    )


def format_quotes(quotes: DataFrame) -> DataFrame:
    """Select the response columns and add both amounts as formatted strings."""
    return quotes.select(
        "request_id",
        "status",
        "matched_vin",
        "matched_mileage",
        "predicted_price",
        "price_diff",
        format_money("predicted_price").alias("price_text"),
        format_money("price_diff").alias("diff_text"),
    )
