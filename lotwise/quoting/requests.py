"""Parsing and validation of price form requests."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, when

from lotwise.functions.columns import all_of, all_matching_labels
from lotwise.functions.numbers import parse_form_decimal, parse_form_integer
from lotwise.operators.dedup import deduplicate

FORM_FIELDS = ("mileage", "msrp", "days_on_market", "ask_price")


def checked_requests(raw_requests: DataFrame) -> DataFrame:
    """Parse and deduplicate a request log or stream, adding ``is_valid`` and ``failed_fields``.

    A valid request is a POST with three finite decimal amounts and a non-negative integer
    ``days_on_market``. Invalid fields are set to null. Parsing runs before deduplication so that
    arbitrary text pasted into the form is never shuffled.
    """
    return _with_validation_columns(
        deduplicate(_parse_requests(raw_requests), "request_id")
    )


def validate_unique_requests(raw_requests: DataFrame) -> DataFrame:
    """Validate already deduplicated requests like ``checked_requests``, but without a shuffle."""
    return _with_validation_columns(_parse_requests(raw_requests))


def get_valid_requests(raw_requests: DataFrame) -> DataFrame:
    """Return ``request_id`` and the four parsed fields of each valid request."""
    return (
        checked_requests(raw_requests)
        .filter("is_valid")
        .select("request_id", *FORM_FIELDS)
    )


def _parse_requests(raw_requests: DataFrame) -> DataFrame:
    days = parse_form_integer("days_on_market")
    return raw_requests.select(
        "request_id",
        "requested_at",
        when(col("http_method") == "POST", True).alias("http_method"),
        parse_form_decimal("mileage").alias("mileage"),
        parse_form_decimal("msrp").alias("msrp"),
        when(days >= 0, days).alias("days_on_market"),
        parse_form_decimal("ask_price").alias("ask_price"),
    )


def _with_validation_columns(parsed_requests: DataFrame) -> DataFrame:
    required_fields = ("http_method", *FORM_FIELDS)
    return parsed_requests.select(
        "request_id",
        "requested_at",
        all_of(isnotnull(name) for name in required_fields).alias("is_valid"),
        all_matching_labels({name: isnull(name) for name in required_fields}).alias(
            "failed_fields"
        ),
        *FORM_FIELDS,
    )
