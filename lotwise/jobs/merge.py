"""Incrementally update the cleaned listings and stock summary between full exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnotnull, isnull, lit, struct
from pyspark.sql.types import LongType, StructType, TimestampNTZType

from lotwise.functions.columns import first_matching_label
from lotwise.listings.stock import (
    PARTIAL_SUMS_SCHEMA,
    compute_partial_sums,
    summarize_partial_sums,
)
from lotwise.listings.updates import (
    RECENCY_ORDER,
    get_rejected_updates,
    get_latest_updates,
)
from lotwise.operators.joins import lookup_join, left_join_large_table, anti_join_by_key
from lotwise.schemas import CLEANED_LISTING_SCHEMA, STOCK_SUMMARY_SCHEMA, extend_schema
from lotwise.scratch import materialize
from lotwise.session import run_actions_concurrently
from lotwise.sources.keyed_table import KeyedTable, bucket_id
from lotwise.sources.tables import write_table

MERGED_LISTING = extend_schema(
    CLEANED_LISTING_SCHEMA, observed_at=TimestampNTZType(), update_id=LongType()
)


class ListingStore:
    """File-backed store of cleaned listings, each tagged with its source update, if any.

    Once ``build_summary`` has been called, every merge also refreshes the stock summary using the
    partial aggregates in ``sums``, keyed by stock number and VIN bucket. A merge reads only the
    buckets containing its VINs, recomputes their sums and combines them with the stored sums of the
    other buckets. Old values are never subtracted, so replacing an infinite or very large amount
    leaves no residual floating-point error.
    """

    def __init__(self, spark: SparkSession, folder: str):
        def get_table(
            name: str, schema: StructType, key: str, bucket_by: str
        ) -> KeyedTable:
            return KeyedTable(spark, f"{folder}/{name}", schema, key, bucket_by)

        self.listings = get_table("listings", MERGED_LISTING, "vin", bucket_by="vin")
        self.sums = get_table(
            "stock_sums", PARTIAL_SUMS_SCHEMA, "part", bucket_by="part.stocknum"
        )
        self.summary = get_table(
            "stock_summary", STOCK_SUMMARY_SCHEMA, "stocknum", bucket_by="stocknum"
        )

    def start_from(self, cleaned_df: DataFrame) -> None:
        """Overwrite the listings with a full export."""
        self.listings.replace(cleaned_df.to(MERGED_LISTING))
        if self.summary.exists():
            self.build_summary()

    def build_summary(self) -> None:
        """Rebuild the full stock summary from the stored listings."""
        self.sums.replace(compute_partial_sums(_with_part(self.listings.read())))
        self.summary.replace(summarize_partial_sums(self.sums.read()))

    def merge(self, updates_df: DataFrame, rejected_path: str) -> DataFrame | None:
        """Quarantine incomplete updates and ``apply`` the latest valid update for each VIN."""
        write_table(get_rejected_updates(updates_df), rejected_path)
        return self.apply(get_latest_updates(updates_df))

    def apply(self, updates_df: DataFrame) -> DataFrame | None:
        """Upsert updates (one per VIN), skipping any that are not newer than the stored listing.

        Returns the affected summary rows with their ``action``, or None if there is no summary.
        Listings are written last, so a retry after an interruption still sees the old listings and
        identifies the same affected stock numbers.
        """
        updates_df = materialize(updates_df.select(MERGED_LISTING.names))
        existing_df = self.listings.read(near=updates_df)
        if not self.summary.exists():
            # Only previously updated listings can supersede an update, so skip the export rows.
            self.listings.upsert(
                _filter_newer_updates(
                    updates_df, existing_df.filter(isnotnull("update_id"))
                )
            )
            return None
        if not self.sums.exists():
            self.build_summary()
        changes_df = materialize(_filter_newer_updates(updates_df, existing_df))
        summary_changes_df = self._refresh_summary(
            _recompute_partial_sums(existing_df, changes_df)
        )
        self.listings.upsert(changes_df)
        return summary_changes_df

    def _refresh_summary(self, new_sums_df: DataFrame) -> DataFrame:
        affected_keys_df = new_sums_df.select("part.stocknum").distinct()
        unchanged_sums_df = anti_join_by_key(
            self.sums.read(near=new_sums_df), new_sums_df, "part"
        )
        unchanged_sums_df = unchanged_sums_df.join(
            affected_keys_df, expr("part.stocknum <=> stocknum"), "left_semi"
        )
        summary_df = materialize(
            summarize_partial_sums(unchanged_sums_df.unionByName(new_sums_df))
        )
        existing_keys_df = self.summary.read(near=summary_df).select(
            "stocknum", lit(True).alias("known")
        )
        is_empty = col("listings") == 0
        run_actions_concurrently(
            summary_df.sparkSession,
            lambda: self.sums.upsert(new_sums_df, delete_when=is_empty),
            lambda: self.summary.upsert(summary_df, delete_when=is_empty),
        )
        action = first_matching_label(
            {"delete": is_empty, "update": col("known")}, "insert"
        )
        return left_join_large_table(summary_df, existing_keys_df, "stocknum").select(
            "stocknum", action.alias("action"), *STOCK_SUMMARY_SCHEMA.names[1:]
        )


def _filter_newer_updates(updates_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Drop stale or already applied updates and add each listing's previous state as ``before``."""
    recency = struct(*RECENCY_ORDER).alias("recency")
    before_df = existing_df.select("vin", struct("stocknum", recency).alias("before"))
    joined_df = left_join_large_table(updates_df, before_df, "vin")
    return joined_df.filter(isnull("before") | (recency > col("before.recency")))


def _recompute_partial_sums(existing_df: DataFrame, changes_df: DataFrame) -> DataFrame:
    """Compute post-merge partial sums for the old and new ``part`` keys of each changed listing."""
    old_keys_df = changes_df.filter(isnotnull("before")).select(
        "vin", "before.stocknum"
    )
    affected_keys_df = _with_part(
        changes_df.select("vin", "stocknum").union(old_keys_df)
    ).select("part")
    affected_df = lookup_join(
        _with_part(existing_df), affected_keys_df.distinct(), ["part"], "left_semi"
    )
    merged_df = anti_join_by_key(affected_df, changes_df, "vin").unionByName(
        _with_part(changes_df.drop("before"))
    )
    return materialize(compute_partial_sums(merged_df, also=affected_keys_df))


def _with_part(listings_df: DataFrame) -> DataFrame:
    return listings_df.withColumn(
        "part", struct("stocknum", bucket_id("vin").alias("bucket"))
    )
