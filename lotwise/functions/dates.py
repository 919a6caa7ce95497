"""Column expressions for listing dates and request timestamps."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import hour, lit, make_timestamp_ntz, month, when, year

from lotwise.functions.columns import ColumnOrName, as_column

_WHITESPACE_PATTERN = r"[\x00-\x20]*+"
_DATE_PATTERN = rf"(?s)\A{_WHITESPACE_PATTERN}(?!0000)\d\d\d\d(?:-\d\d?+(?:-\d\d?+(?:[ T].*+)?+)?+)?+{_WHITESPACE_PATTERN}\z"


def parse_date(text: ColumnOrName) -> Column:
    """Parse a ``yyyy``, ``yyyy-m`` or ``yyyy-m-d`` string as a date, returning null if invalid.

    Surrounding whitespace and a time after a full date are ignored. Spark's cast alone would also
    accept signed years and years with more than four digits, which are typos in listing data.
    """
    text = as_column(text)
    return when(text.rlike(_DATE_PATTERN), text.try_cast("date"))


def truncate_to_hour(timestamp: ColumnOrName) -> Column:
    """Truncate a ``timestamp_ntz`` to the hour, independently of the session time zone."""
    day = as_column(timestamp).cast("date")
    zero = lit(0)
    return make_timestamp_ntz(
        year(day), month(day), F.day(day), hour(timestamp), zero, zero
    )
