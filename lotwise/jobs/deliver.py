"""Validate, transform and load deliveries, preserving existing output when one is rejected."""

import logging
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from lotwise.jobs.load import run_load
from lotwise.jobs.transform import CLEANED, MODEL, SCORED, SUMMARY, transform_delivery
from lotwise.listings.delivery import (
    Delivery,
    DeliveryRejectedError,
    validate_for_training,
)
from lotwise.listings.serving import ServingTable
from lotwise.models.forest import PriceModel
from lotwise.session import map_concurrently
from lotwise.sources.filesystem import Location
from lotwise.sources.tables import create_small_df

log = logging.getLogger(__name__)

# Reference features (mileage, MSRP, days on market) whose prediction identifies the saved model.
TYPICAL_CAR = (42_500.0, 30_000.0, 30)

_REPORT_SCHEMA = (
    "delivery_no int, status string, record_count bigint, train_rows bigint, cleaned_rows bigint,"
    " scored_rows bigint, summary_rows bigint, served_rows bigint, model_price double"
)


def publish_delivery(
    raw_df: DataFrame, output_dir: str, table: ServingTable
) -> Delivery:
    """Overwrite the model and the cleaned, scored, summary and serving tables from ``raw_df``.

    Raises ``DeliveryRejectedError`` before modifying any output if the delivery is empty or has
    no training data.
    """
    delivery = validate_for_training(raw_df)
    transform_delivery(delivery, output_dir)
    run_load(raw_df.sparkSession, output_dir, table)
    return delivery


def publish_backlog(
    spark: SparkSession,
    deliveries: Iterable[DataFrame],
    output_dir: str,
    table: ServingTable,
) -> DataFrame:
    """Process deliveries in order, returning a row for each with its status and output statistics.

    ``status`` is 'published' or the rejection reason. Statistics are collected after each delivery.
    """
    report_rows = []
    for delivery_no, raw_df in enumerate(deliveries, 1):
        try:
            delivery = publish_delivery(raw_df, output_dir, table)
            result = ("published", delivery.record_count, delivery.train_rows)
        except DeliveryRejectedError as exc:
            log.error("delivery %d: %s", delivery_no, exc)
            result = (exc.reason, exc.record_count, 0)
        report_rows.append(
            (delivery_no, *result, *_collect_output_stats(spark, output_dir, table))
        )
    return create_small_df(spark, report_rows, _REPORT_SCHEMA)


def _collect_output_stats(
    spark: SparkSession, output_dir: str, table: ServingTable
) -> list:
    """Return each table's row count (0 if missing) and the model's prediction for ``TYPICAL_CAR``."""

    def compute_stat(name: str | None) -> float | None:
        if name is None:
            return table.read().count()
        path = f"{output_dir}/{name}"
        if not Location(spark, path).exists():
            return None if name == MODEL else 0
        if name != MODEL:
            return spark.read.parquet(path).count()
        features_df = create_small_df(
            spark, [TYPICAL_CAR], "mileage double, msrp double, days_on_market int"
        )
        return PriceModel.load(path).predict(features_df).first().predicted_price

    return map_concurrently(
        spark, compute_stat, [CLEANED, SCORED, SUMMARY, None, MODEL]
    )
