"""Column expressions for parsing, validating, rounding and bucketing numbers."""

import sys

from pyspark.sql import Column
from pyspark.sql.functions import (
    avg,
    floor,
    greatest,
    isnan,
    isnotnull,
    least,
    lit,
    regexp_extract,
    rint,
    sqrt,
    when,
)

from lotwise.functions.columns import ColumnOrName, all_of, as_column

# Spark's cast alone is too permissive: it also accepts '1d', '0x1p3' and 'nan'.
_DECIMAL_PATTERN = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"
_WHITESPACE_PATTERN = r"[\p{IsWhite_Space}\x1c-\x1f]*+"
_CSV_NUMBER_PATTERN = rf"\A\s*+(?:{_DECIMAL_PATTERN}|NaN|-?Inf(?:inity)?+)\s*+\z"
_FORM_DECIMAL_PATTERN = (
    rf"\A{_WHITESPACE_PATTERN}({_DECIMAL_PATTERN}){_WHITESPACE_PATTERN}\z"
)
_FORM_INTEGER_PATTERN = (
    rf"\A{_WHITESPACE_PATTERN}([+-]?+[0-9]++)(?:\.0*+)?+{_WHITESPACE_PATTERN}\z"
)

BIGINT_LIMIT = 2.0**63


def is_finite(*cols: ColumnOrName) -> Column:
    """Check that no value is NaN or infinite. As in any comparison, a null never yields true."""
    max_double = sys.float_info.max
    return all_of(as_column(value).between(-max_double, max_double) for value in cols)


def is_present(*cols: ColumnOrName) -> Column:
    """Return true if no value is null or NaN, and false otherwise."""
    return all_of(isnotnull(value) & ~isnan(value) for value in cols)


def parse_csv_number(text: ColumnOrName) -> Column:
    """Parse a decimal number, NaN or infinity, returning null for other input such as '$900'."""
    text = as_column(text)
    return when(text.rlike(_CSV_NUMBER_PATTERN), text.try_cast("double"))


def parse_form_decimal(text: ColumnOrName) -> Column:
    """Parse form input as a finite decimal number, returning null if invalid."""
    value = regexp_extract(text, _FORM_DECIMAL_PATTERN, 1).try_cast("double")
    return when(is_finite(value), value)


def parse_form_integer(text: ColumnOrName) -> Column:
    """Parse form input as a bigint ('2' or '2.0', not '2.5' or '1e2'), returning null if invalid."""
    return regexp_extract(text, _FORM_INTEGER_PATTERN, 1).try_cast("bigint")


def round_to_bigint(value: ColumnOrName) -> Column:
    """Round half to even, as a SQL database does on insert, returning null on bigint overflow."""
    rounded = rint(value)
    in_range = (rounded >= -BIGINT_LIMIT) & (rounded < BIGINT_LIMIT)
    return when(in_range, rounded.try_cast("bigint"))


def round_up_to(value: ColumnOrName, step: float) -> Column:
    """Round up to the nearest multiple of ``step``, returning a double."""
    value = as_column(value)
    nearest = rint(value / step) * step
    return nearest + when(nearest < value, float(step)).otherwise(0.0)


def midpoint(low: ColumnOrName, high: ColumnOrName) -> Column:
    """Return the midpoint of two values, halving each first to avoid overflow."""
    return as_column(low) / 2 + as_column(high) / 2


def bucketize(value: ColumnOrName, width: float, max_bucket: int) -> Column:
    """Return ``floor(value / width)`` clamped to ``[0, max_bucket]``, or null for non-finite input."""
    value = as_column(value)
    clamped = least(greatest(value / width, lit(0.0)), lit(float(max_bucket)))
    return when(is_finite(value), floor(clamped).cast("int"))


def root_mean_square(value: ColumnOrName) -> Column:
    """Aggregate function: return the root mean square of the non-null values."""
    value = as_column(value)
    return sqrt(avg(value * value))
