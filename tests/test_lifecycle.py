"""Tests for the vehicle lifecycle reports, using synthetic data and hand-computed results."""

import math
from datetime import date, timedelta
from lotwise.reports import lifecycle
from lotwise.schemas import CLEANED_LISTING_SCHEMA, RAW_LISTING_SCHEMA
from lotwise.sources.tables import create_small_df
from tests.compare import assert_same_rows

NEW_YEAR = date(2023, 1, 1)


def vin(vehicle_id):
    """Return a zero-padded VIN. ID 0 produces the placeholder VIN."""
    return f"{vehicle_id:017}"


def make_observation(vehicle_id, days_on_market, price, opened=0):
    first_seen = NEW_YEAR + timedelta(opened)
    return (
        vin(vehicle_id),
        "S",
        str(first_seen),
        str(first_seen + timedelta(days_on_market)),
        2000.0,
        price,
        10.0,
    )


def make_listing(vehicle_id, opened, price, mileage):
    first_seen = NEW_YEAR + timedelta(opened)
    return (
        vin(vehicle_id),
        "S",
        first_seen,
        first_seen + timedelta(10),
        2000.0,
        price,
        mileage,
        10,
    )


def test_price_cuts_are_counted_only_within_same_listing(spark):
    rows = [
        make_observation(1, 1, 1000.0),
        make_observation(1, 8, 900.0),
        make_observation(1, 8, 900.0),
    ]
    rows += [
        make_observation(1, 9, 1.0),
        make_observation(1, 10, math.nan),
        make_observation(1, 13, 950.0),
    ]
    rows += [make_observation(1, 400, 950.0), make_observation(1, 2, 500.0, opened=500)]
    rows += [make_observation(0, 1, 1000.0), make_observation(0, 2, 10.0)]
    price_cuts_df = lifecycle.summarize_price_cuts(
        create_small_df(spark, rows, RAW_LISTING_SCHEMA.toDDL())
    )
    assert_same_rows(price_cuts_df, [(1, 2, 0.5, 100.0, 0.1), (57, 1, 0.0, None, None)])


def test_relisting_is_compared_with_latest_previous_listing(spark):
    previous = [make_listing(1, -90, 1200.0, 10.0)]
    previous += [
        make_listing(vehicle_id, 0, 1000.0, 500.0) for vehicle_id in (0, 1, 1, 2, 3)
    ]
    current = [make_listing(vehicle_id, 40, 900.0, 700.0) for vehicle_id in (0, 1, 4)]
    current += [make_listing(2, 11, 1100.0, 100.0), make_listing(3, 10, 900.0, 700.0)]
    dfs = [
        create_small_df(spark, rows, CLEANED_LISTING_SCHEMA.toDDL())
        for rows in (previous, current)
    ]
    assert_same_rows(
        lifecycle.find_relistings(*dfs),
        [(vin(1), 30, 200.0, -100.0, False), (vin(2), 1, -400.0, 100.0, True)],
    )
