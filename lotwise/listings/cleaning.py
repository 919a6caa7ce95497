"""Clean and deduplicate raw listings into one complete row per vehicle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, date_diff, format_string, raise_error

from lotwise.functions.dates import parse_date
from lotwise.functions.numbers import is_present
from lotwise.operators.dedup import min_row_per_key
from lotwise.schemas import AMOUNT_COLUMNS, DATE_COLUMNS, RAW_LISTING_SCHEMA

DEDUP_ORDER = ("firstseen", "lastseen", "stocknum", "msrp", "askprice", "mileage")


def clean_listings(raw_df: DataFrame, strict: bool = False) -> DataFrame:
    """Deduplicate by VIN, drop rows with missing amounts and parse the dates.

    The order matters: a vehicle is dropped if its retained row is incomplete, even if it has a
    complete duplicate. Zero, negative and infinite amounts are kept. An invalid or missing date
    becomes null, or fails the job if ``strict`` is set.
    """
    return with_market_dates(drop_incomplete(deduplicate_by_vin(raw_df)), strict)


def deduplicate_by_vin(raw_df: DataFrame, **aggregates: Column) -> DataFrame:
    """Keep the first row per VIN by ``DEDUP_ORDER``, so reruns and streams retain the same row."""
    return min_row_per_key(
        raw_df.select(RAW_LISTING_SCHEMA.names), ["vin"], DEDUP_ORDER, **aggregates
    )


def is_complete() -> Column:
    """Check that none of the three amount columns is null or NaN."""
    return is_present(*AMOUNT_COLUMNS)


def drop_incomplete(listings_df: DataFrame) -> DataFrame:
    """Drop rows with a null or NaN in any amount column."""
    return listings_df.dropna(subset=list(AMOUNT_COLUMNS))


def with_parsed_dates(listings_df: DataFrame, strict: bool = False) -> DataFrame:
    """Parse the ``firstseen`` and ``lastseen`` strings as dates."""
    parse = _parse_date_or_fail if strict else parse_date
    return listings_df.withColumns({name: parse(name) for name in DATE_COLUMNS})


def with_market_dates(listings_df: DataFrame, strict: bool = False) -> DataFrame:
    """Parse the dates and add ``days_on_market``, which is negative if the dates are reversed."""
    parsed_df = with_parsed_dates(listings_df, strict)
    return parsed_df.withColumn("days_on_market", date_diff("lastseen", "firstseen"))


def _parse_date_or_fail(name: str) -> Column:
    message = format_string(f"listing %s has no readable {name}: %s", "vin", name)
    return coalesce(parse_date(name), raise_error(message))
