"""Quote stage: generate a table of quotes from a log of price requests."""

from pyspark.sql import DataFrame, Row

from lotwise.quoting.lookup import (
    QuoteService,
    format_quotes,
    find_nearest_car,
    with_quote_columns,
)
from lotwise.quoting.requests import (
    FORM_FIELDS,
    validate_unique_requests,
    checked_requests,
)
from lotwise.schemas import PRICE_REQUEST_SCHEMA
from lotwise.sources.tables import create_small_df, write_table

_CAR_SCHEMA = "car struct<vin: string, mileage: bigint, predicted_price: double>"


def run_quotes(requests_df: DataFrame, cars: DataFrame, output_path: str) -> DataFrame:
    """Quote every request using the serving table and write the results."""
    quotes_df = QuoteService(cars).quote(checked_requests(requests_df))
    return write_table(format_quotes(quotes_df), output_path)


def quote_form(cars: DataFrame, **fields: str) -> Row:
    """Return a quote for one form submission, given its four raw input values in ``fields``.

    A valid request scans ``cars`` once, without shuffling or persisting it.
    """
    spark = cars.sparkSession
    form_row = (1, None, "POST", *[fields.get(name) for name in FORM_FIELDS])
    validated_df = validate_unique_requests(
        create_small_df(spark, [form_row], PRICE_REQUEST_SCHEMA.toDDL())
    )
    request = validated_df.first()
    car = find_nearest_car(cars, request.mileage).first() if request.is_valid else None
    matched_df = create_small_df(
        spark,
        [(*request, car and car[:3])],
        f"{validated_df.schema.toDDL()}, {_CAR_SCHEMA}",
    )
    return format_quotes(with_quote_columns(matched_df)).first()
