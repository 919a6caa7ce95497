"""Validate a delivery before it overwrites existing output."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from lotwise.listings.cleaning import (
    drop_incomplete,
    deduplicate_by_vin,
    with_market_dates,
)
from lotwise.models.features import with_split
from lotwise.scratch import materialize
from lotwise.session import run_actions_concurrently


class Delivery(NamedTuple):
    """A delivery's cleaned listings and row counts. ``record_count`` includes duplicates."""

    cleaned: DataFrame
    record_count: int
    cleaned_rows: int
    train_rows: int


class DeliveryRejectedError(Exception):
    """Raised when a delivery would produce empty output. Existing output is left unchanged."""

    def __init__(self, reason: str, record_count: int = 0):
        super().__init__(f"the delivery was refused: {reason} ({record_count} records)")
        self.reason = reason
        self.record_count = record_count


def validate_for_training(raw_df: DataFrame, strict: bool = False) -> Delivery:
    """Clean the records, or reject the delivery with 'no_records' or 'no_train_rows'."""
    delivery = _build_delivery(raw_df, strict)
    if not delivery.train_rows:
        raise DeliveryRejectedError("no_train_rows", delivery.record_count)
    return delivery


def validate_for_scoring(raw_df: DataFrame) -> Delivery:
    """Clean the records, or reject the delivery with 'no_records' or 'no_complete_records'."""
    delivery = _build_delivery(raw_df, strict=False)
    if not delivery.cleaned_rows:
        raise DeliveryRejectedError("no_complete_records", delivery.record_count)
    return delivery


def _build_delivery(raw_df: DataFrame, strict: bool) -> Delivery:
    """Clean and count the records, reading the input only once.

    Counting ``days_on_market`` forces date parsing, so strict mode fails here on an invalid date.
    """
    deduped_df = materialize(deduplicate_by_vin(raw_df, records=count("*")))
    cleaned_df = with_market_dates(drop_incomplete(deduped_df.drop("records")), strict)
    count_exprs = ["count(*)", "count_if(split = 'train')", "count(days_on_market)"]
    (record_count,), (cleaned_rows, train_rows, _) = run_actions_concurrently(
        raw_df.sparkSession,
        deduped_df.agg(F.sum("records")).first,
        with_split(cleaned_df).selectExpr(*count_exprs).first,
    )
    if not record_count:
        raise DeliveryRejectedError("no_records")
    return Delivery(cleaned_df, record_count, cleaned_rows, train_rows)
