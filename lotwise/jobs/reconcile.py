"""Reconcile a listings export with dealer-reported sales."""

from datetime import date

from pyspark.sql import DataFrame

from lotwise.reports.sales import compute_offer_outcomes, find_unmatched_sales
from lotwise.sources.tables import write_table

# Paths relative to the output directory.
OFFERS_DIR = "offers"
UNMATCHED_SALES_DIR = "unmatched_sales"


def run_reconciliation(
    raw_df: DataFrame, sales_df: DataFrame, export_end: date, output_dir: str
) -> DataFrame:
    """Overwrite the offers and unmatched sales tables. Each sale appears in one of the two."""
    offers_df = write_table(
        compute_offer_outcomes(raw_df, sales_df, export_end),
        f"{output_dir}/{OFFERS_DIR}",
    )
    write_table(
        find_unmatched_sales(sales_df, offers_df), f"{output_dir}/{UNMATCHED_SALES_DIR}"
    )
    return offers_df
