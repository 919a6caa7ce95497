"""Detect dealer-entered placeholder values that cleaning does not remove."""

from pyspark.sql import Column
from pyspark.sql.functions import col, length

from lotwise.functions.numbers import is_finite

_PLACEHOLDER_PRICE = 1
# Modern VINs have 17 characters; older ones can have as few as 11.
_MIN_VIN_LENGTH = 11


def is_valid_price(col_name: str) -> Column:
    """Check that a price is finite and above the $1 placeholder for 'ask the dealer'."""
    return is_finite(col_name) & (col(col_name) > _PLACEHOLDER_PRICE)


def is_valid_vin() -> Column:
    """Check that the VIN is plausible, rejecting placeholders such as 'N/A' or all zeros."""
    return (length("vin") >= _MIN_VIN_LENGTH) & col("vin").rlike("[1-9]")
