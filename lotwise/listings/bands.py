"""Mileage and MSRP bands used as grouping keys in reports."""

from pyspark.sql import Column

from lotwise.functions.numbers import bucketize

BAND_WIDTH = 10_000
HIGHEST_MILEAGE_BAND = 20
HIGHEST_MSRP_BAND = 10


def mileage_band() -> Column:
    """Bucket mileage into 10,000-mile bands numbered 0 to 20."""
    return bucketize("mileage", BAND_WIDTH, HIGHEST_MILEAGE_BAND).alias("mileage_band")


def msrp_band() -> Column:
    """Bucket MSRP into $10,000 bands numbered 0 to 10."""
    return bucketize("msrp", BAND_WIDTH, HIGHEST_MSRP_BAND).alias("msrp_band")
