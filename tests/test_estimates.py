"""Check reports with no SQL equivalent against error bounds or a brute-force reference."""

import numpy as np
import pytest

from lotwise.plans import market, quality, scoring
from lotwise.plans.shared_sql import CLEANED, EXAMPLES, FINITE_AMOUNTS, band_of, date_of
from tests.compare import assert_same_rows, run_sql
from tests.test_operators import reference_sigma_clip


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def is_quantile(estimate, values, quantile, error):
    values = np.array(values)
    min_rank = (values < estimate).mean()
    max_rank = (values <= estimate).mean()
    return (
        estimate in values
        and min_rank <= quantile + error
        and max_rank >= quantile - error
    )


def test_approx_feature_bins_within_error_bounds(spark, data_dir):
    columns, rows = run_sql(data_dir, f"SELECT * FROM {EXAMPLES} WHERE split = 'train'")
    values_by_column = {name: column for (name, _), column in zip(columns, zip(*rows))}
    cut_points = scoring.approx_feature_bins(spark, data_dir).collect()
    assert len({row[:2] for row in cut_points}) == len(cut_points) == 93
    for feature, cut_no, value_count, cut_value in cut_points:
        assert value_count == len(rows)
        assert is_quantile(cut_value, values_by_column[feature], cut_no / 32, 0.002)


def test_approx_price_bands_within_error_bounds(spark, data_dir):
    _, groups = run_sql(
        data_dir,
        f"""SELECT {band_of("mileage", 10_000, 20)}, {band_of("msrp", 10_000, 10)}, list(askprice)
            FROM {CLEANED} WHERE {FINITE_AMOUNTS} GROUP BY ALL""",
    )
    band_stats = {
        row[:2]: row[2:] for row in market.approx_price_bands(spark, data_dir).collect()
    }
    assert len(band_stats) == len(groups)
    for *bands, prices in groups:
        listing_count, *estimates = band_stats[tuple(bands)]
        assert listing_count == len(prices)
        assert all(
            is_quantile(e, prices, q, 0.01) for e, q in zip(estimates, (0.1, 0.5, 0.9))
        )


def test_approx_monthly_vehicles_within_error_bounds(spark, data_dir):
    _, months = run_sql(
        data_dir,
        f"""SELECT date_trunc('month', {date_of("lastseen")})::DATE AS month_start, list(vin)
            FROM raw_listings WHERE vin IS NOT NULL AND month_start IS NOT NULL
            GROUP BY ALL ORDER BY month_start""",
    )
    estimates = sorted(quality.approx_monthly_vehicles(spark, data_dir).collect())
    seen_vins = set()
    for estimate, (month_start, vins) in zip(estimates, months, strict=True):
        seen_vins.update(vins)
        assert estimate[:2] == (month_start, len(vins))
        assert estimate[2:] == pytest.approx(
            (len(set(vins)), len(seen_vins)), rel=0.05, abs=2
        )


def test_price_outliers_match_reference_sigma_clip(spark, data_dir):
    _, bands = run_sql(
        data_dir,
        f"""SELECT {band_of("mileage", 10_000, 20)}, list(askprice / msrp)
            FROM {CLEANED} WHERE {FINITE_AMOUNTS} AND msrp > 0 GROUP BY ALL""",
    )
    expected = [
        (band, *outlier)
        for band, ratios in bands
        for outlier in reference_sigma_clip(ratios)
    ]
    assert expected
    assert_same_rows(quality.trim_price_outliers(spark, data_dir).drop("vin"), expected)
