"""Validate CSV files line by line so malformed values don't silently become nulls."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, when

from lotwise.functions.columns import all_matching_labels
from lotwise.functions.dates import parse_date
from lotwise.functions.numbers import parse_csv_number
from lotwise.operators.keys import Screened
from lotwise.schemas import AMOUNT_COLUMNS, DATE_COLUMNS, RAW_LISTING_SCHEMA
from lotwise.session import run_actions_concurrently
from lotwise.sources.csv_files import (
    has_all_fields,
    read_numbered_lines,
    with_fields,
    with_typed_amounts,
)
from lotwise.sources.tables import write_table

ACCEPTED_DIR = "accepted"
QUARANTINE_DIR = "quarantine"


def run_quarantine(spark: SparkSession, input_dir: str, output_dir: str) -> Screened:
    """Write valid records to the accepted table and quarantine the rest with rejection reasons."""
    lines = read_numbered_lines(spark, input_dir, _validate_lines)
    lineage_cols = ["file_name", "line_no"]
    valid_df = with_typed_amounts(
        lines.filter("reasons = ''").select(*lineage_cols, *RAW_LISTING_SCHEMA.names)
    )
    invalid_df = lines.filter("reasons != ''").select(
        *lineage_cols, "reasons", "line_text"
    )
    accepted_df, quarantined_df = run_actions_concurrently(
        spark,
        lambda: write_table(valid_df, f"{output_dir}/{ACCEPTED_DIR}"),
        lambda: write_table(invalid_df, f"{output_dir}/{QUARANTINE_DIR}"),
    )
    return Screened(accepted_df, quarantined_df)


def _validate_lines(lines: DataFrame) -> DataFrame:
    """Add the parsed fields and rejection ``reasons``, keeping ``line_text`` only if invalid."""
    parsers = {
        **dict.fromkeys(DATE_COLUMNS, parse_date),
        **dict.fromkeys(AMOUNT_COLUMNS, parse_csv_number),
    }
    rejection_rules = {
        "short_line": ~has_all_fields("line_text"),
        "missing_vin": isnull("vin"),
    }
    for name, parse in parsers.items():
        rejection_rules[f"bad_{name}"] = isnotnull(name) & parse(name).isNull()
    return (
        with_fields(lines, "line_text")
        .withColumn("reasons", all_matching_labels(rejection_rules))
        .withColumn("line_text", when(col("reasons") != "", col("line_text")))
    )
