"""Process incremental listing updates that arrive after an export."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import isnull

from lotwise.functions.columns import all_matching_labels
from lotwise.functions.numbers import is_present
from lotwise.listings.cleaning import with_market_dates
from lotwise.operators.dedup import max_row_per_key
from lotwise.schemas import AMOUNT_COLUMNS

RECENCY_ORDER = ("observed_at", "update_id")


def get_latest_updates(updates_df: DataFrame) -> DataFrame:
    """Return the latest complete update per VIN with parsed dates, regardless of arrival order."""
    complete_df = updates_df.dropna(subset=["vin", *AMOUNT_COLUMNS])
    return with_market_dates(max_row_per_key(complete_df, ["vin"], RECENCY_ORDER))


def get_rejected_updates(updates_df: DataFrame) -> DataFrame:
    """Return updates missing a VIN or an amount, listing those columns in ``missing_fields``."""
    return updates_df.withColumn("missing_fields", _missing_fields()).filter(
        "missing_fields != ''"
    )


def _missing_fields() -> Column:
    return all_matching_labels(
        {"vin": isnull("vin"), **{name: ~is_present(name) for name in AMOUNT_COLUMNS}}
    )
