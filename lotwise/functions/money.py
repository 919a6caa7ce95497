"""Currency formatting for the quote page."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    call_function,
    coalesce,
    concat,
    lit,
    reflect,
    when,
)

from lotwise.functions.columns import ColumnOrName, as_column
from lotwise.functions.numbers import is_finite

# format_number uses a double's shortest representation, accurate to the cent only below this limit.
_EXACT_CENTS_BELOW = 1e12


def format_money(amount: ColumnOrName) -> Column:
    """Format an amount as dollars with two decimals and no thousands separator, e.g. '$-1250.50'.

    The exact binary value is rounded half to even, so 2.675 becomes '$2.67'. Returns null for
    non-finite amounts.
    """
    amount = as_column(amount)
    exact_str = reflect(lit("scala.math.BigDecimal"), lit("exact"), amount)
    large_amount_str = coalesce(
        bround(exact_str.try_cast("decimal(38,16)"), 2).cast("string"),
        concat(exact_str, lit(".00")),
    )
    small_amount_str = call_function("format_number", amount, lit("0.00"))
    formatted = when(F.abs(amount) < _EXACT_CENTS_BELOW, small_amount_str).when(
        is_finite(amount), large_amount_str
    )
    return concat(lit("$"), formatted)
