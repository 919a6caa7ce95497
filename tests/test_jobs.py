"""Tests for the batch jobs."""

import logging
import math
import uuid
from datetime import date, datetime

import pytest
from lotwise.jobs.merge import ListingStore
from lotwise.jobs.quote import quote_form
from lotwise.listings.cleaning import clean_listings
from lotwise.listings.stock import summarize_stock
from lotwise.plans.inputs import load_cleaned_listings
from lotwise.quoting.lookup import QuoteService, format_quotes
from lotwise.quoting.requests import FORM_FIELDS, checked_requests
from lotwise.schemas import (
    LISTING_UPDATE_SCHEMA,
    PRICE_REQUEST_SCHEMA,
    RAW_LISTING_SCHEMA,
)
from lotwise.scratch import CHECKPOINT_SETTING, materialize, temporary_scratch
from lotwise.session import run_actions_concurrently
from lotwise.sources.filesystem import Location
from lotwise.sources.keyed_table import KeyedTable
from lotwise.sources.tables import read_table, create_small_df
from tests.compare import assert_same_rows
from tests.made_up import write_rows, zipped

NOON = datetime(2024, 4, 1, 12)


def stop(*_args, **_keywords):
    raise InterruptedError("stopped")


def make_scored_listing(vin, mileage=2.5, prediction=900.0):
    return (
        vin,
        "S",
        date(2023, 1, 1),
        date(2023, 1, 3),
        2000.0,
        1000.0,
        mileage,
        2,
        prediction,
    )


def update(update_id, vin, stocknum, price):
    return update_id, NOON, vin, stocknum, "2024-03-01", "2024-04-01", 1.0, price, 5.0


@pytest.mark.parametrize("lastseen", ["n/a", None])
def test_strict_cleaning_fails_on_invalid_date(spark, lastseen):
    valid_row = ("A", "S", "2023-01-05", "2023-01-01", 1.0, 1.0, 1.0)
    incomplete_row = ("B", "S", "n/a", "n/a", None, 1.0, 1.0)
    bad_date_row = ("C", "S", "2023-01-01", lastseen, 1.0, 1.0, 1.0)
    raw_df = create_small_df(
        spark, [valid_row, incomplete_row], RAW_LISTING_SCHEMA.toDDL()
    )
    assert [
        row.days_on_market for row in clean_listings(raw_df, strict=True).collect()
    ] == [-4]
    with pytest.raises(Exception, match="listing C has no readable lastseen"):
        clean_listings(
            create_small_df(
                spark, [valid_row, bad_date_row], RAW_LISTING_SCHEMA.toDDL()
            ),
            strict=True,
        ).collect()


@pytest.mark.parametrize("tables", ["awkward_dir", "empty_dir"])
def test_single_form_quotes_match_batch_quotes(spark, request, monkeypatch, tables):
    cars_df = read_table(spark, request.getfixturevalue(tables), "cars")
    forms = [
        (mileage, "1", "2", "9000")
        for mileage in ("0", "1.5", "3750", "1e300", "x", None)
    ]
    request_rows = [
        (request_id, NOON, "POST", *form) for request_id, form in enumerate(forms)
    ]
    validated_df = checked_requests(
        create_small_df(spark, request_rows, PRICE_REQUEST_SCHEMA.toDDL())
    )
    batch_quotes = sorted(
        format_quotes(QuoteService(cars_df).quote(validated_df)).collect()
    )

    monkeypatch.setattr("lotwise.scratch.write_table", stop)
    get_job_ids = spark.sparkContext.statusTracker().getJobIdsForGroup
    last_job_id = max(get_job_ids())
    single_quotes = [
        quote_form(cars_df, **dict(zip(FORM_FIELDS, form, strict=True)))
        for form in forms
    ]
    assert [quote[1:] for quote in single_quotes] == [
        quote[1:] for quote in batch_quotes
    ]
    assert max(get_job_ids()) - last_job_id <= sum(
        quote.status != "invalid" for quote in single_quotes
    )


def test_single_row_merge_reads_only_affected_buckets(spark, tmp_path, monkeypatch):
    store = ListingStore(spark, f"{tmp_path}/store")
    store.start_from(
        spark.range(200_000).selectExpr(
            "concat('V', id) AS vin",
            "concat('S', id % 20000) AS stocknum",
            "if(id = 7, double('inf'), id) AS askprice",
            "5D AS mileage",
        )
    )
    store.build_summary()
    loaded_dfs, original_load = [], KeyedTable._load
    with monkeypatch.context() as patch:
        patch.setattr(
            KeyedTable,
            "_load",
            lambda *args: loaded_dfs.append(original_load(*args)) or loaded_dfs[-1],
        )
        update_df = create_small_df(
            spark, [update(1, "V7", "S8", 1.0)], LISTING_UPDATE_SCHEMA.toDDL()
        )
        assert store.merge(update_df, f"{tmp_path}/rejected").count() == 2
    assert len(loaded_dfs) == 3
    for df in loaded_dfs:
        assert len(df.collect()) < 300
        scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
        # Parquet skips whole pages (up to 20,000 rows each), and two buckets can span four pages.
        assert "_bucket" in scan.metadata().apply("PushedFilters")
        assert scan.metrics().apply("numOutputRows").value() <= 80_000
    assert_same_rows(store.summary.read(), summarize_stock(store.listings.read()))


@pytest.mark.parametrize("stopped_at", ["sums", "summary", "listings"])
def test_merge_retry_after_interruption_is_idempotent(
    spark, tmp_path, awkward_dir, monkeypatch, stopped_at
):
    updates_df = read_table(spark, awkward_dir, "listing_updates")
    rejected_path = f"{tmp_path}/rejected"
    store = ListingStore(spark, f"{tmp_path}/store")
    store.start_from(load_cleaned_listings(spark, awkward_dir))
    store.build_summary()
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(getattr(store, stopped_at), "upsert", stop)
        store.merge(updates_df, rejected_path)

    store.merge(updates_df, rejected_path)
    merged_rows = store.listings.read().collect()
    assert store.merge(updates_df, rejected_path).count() == 0
    assert_same_rows(store.listings.read(), merged_rows)
    assert_same_rows(store.summary.read(), summarize_stock(store.listings.read()))
    complete_df = updates_df.dropna(subset=["vin", "msrp", "askprice", "mileage"])
    assert (
        spark.read.parquet(rejected_path).count()
        == updates_df.count() - complete_df.count()
        > 0
    )


def test_scratch_uses_checkpoint_dir_and_cleans_up_only_its_own_scope(spark):
    def write_scratch_file():
        return materialize(spark.range(1).coalesce(1)).inputFiles()[0]

    outer_file = write_scratch_file()
    with temporary_scratch(spark):
        (inner_file,) = run_actions_concurrently(spark, write_scratch_file)
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert (
        Location(spark, outer_file)
        .qualified()
        .startswith(Location(spark, checkpoint_dir).qualified())
    )
    assert (
        Location(spark, outer_file).exists()
        and not Location(spark, inner_file).exists()
    )
