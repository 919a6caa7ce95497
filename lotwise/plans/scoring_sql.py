"""SQL equivalents of the scoring queries."""

from lotwise.plans.shared_sql import (
    CLEANED,
    EXAMPLES,
    FINITE_FEATURES,
    SPLIT,
    band_of,
    forest_predict_sql,
)

_SCORABLE_LISTINGS = f"(SELECT * FROM {CLEANED} WHERE {FINITE_FEATURES})"
_RESIDUALS = f"""(
    SELECT *, {SPLIT} AS split, askprice - predicted_price AS residual FROM scored_listings
    WHERE isfinite(askprice) AND isfinite(predicted_price))"""

TRAIN_TEST_SPLIT = (
    f"SELECT vin, mileage, msrp, days_on_market, askprice, split FROM {EXAMPLES}"
)

FOREST_SCORE = f"""
SELECT vin, mileage, msrp, days_on_market, predicted_price FROM {forest_predict_sql(CLEANED)}
"""

EXPLAIN_PREDICTED_PRICES = f"""
WITH RECURSIVE steps AS (
    SELECT vin, mileage, msrp, days_on_market, n.*, 'base' AS cause, node_price AS credit
    FROM {_SCORABLE_LISTINGS} LEFT JOIN forest_nodes n ON n.node_no = 1
    UNION ALL
    SELECT vin, mileage, msrp, days_on_market, n.*, s.feature, n.node_price - s.node_price
    FROM steps s
    JOIN forest_nodes n ON n.tree_id = s.tree_id AND n.node_no = 2 * s.node_no + CAST(
        CASE s.feature WHEN 'mileage' THEN mileage WHEN 'msrp' THEN msrp
                       WHEN 'days_on_market' THEN days_on_market END > s.threshold AS INT)),
shares AS (
    SELECT vin, cause, credit / (SELECT count(*) FROM forest_nodes WHERE node_no = 1) AS part
    FROM steps)
SELECT vin, sum(part * (cause = 'base')::INT) AS base_price,
       sum(part * (cause = 'mileage')::INT) AS mileage_effect,
       sum(part * (cause = 'msrp')::INT) AS msrp_effect,
       sum(part * (cause = 'days_on_market')::INT) AS days_effect, sum(part) AS predicted_price
FROM shares GROUP BY vin
"""

_SCENARIOS = """(
    SELECT extra_miles, unnest([0, 30, 90]) AS extra_days
    FROM unnest([0, 5000, 10000, 25000, 50000]) miles(extra_miles))"""
_AGED = f"""(
    SELECT vin, extra_miles, extra_days, mileage + extra_miles AS mileage, msrp,
           days_on_market + extra_days AS days_on_market
    FROM {_SCENARIOS} LEFT JOIN {_SCORABLE_LISTINGS} ON true)"""

INVENTORY_WHAT_IF = f"""
SELECT extra_miles, extra_days, count(msrp) AS listing_count, avg(predicted_price) AS avg_price,
       max(price_today - predicted_price) AS max_loss
FROM (SELECT *, first(predicted_price) OVER (PARTITION BY vin ORDER BY extra_miles, extra_days)
                AS price_today
      FROM {forest_predict_sql(_AGED)})
GROUP BY extra_miles, extra_days
"""

EVALUATE_RMSE = f"""
SELECT split, count(*) AS row_count, sqrt(avg(residual * residual)) AS rmse,
       stddev_pop(askprice) AS price_stddev
FROM {_RESIDUALS} GROUP BY split
"""

RESIDUALS_BY_SEGMENT = f"""
SELECT feature, band, count(*) AS row_count, avg(residual) AS avg_residual,
       sqrt(avg(residual * residual)) AS rmse, avg((residual > 0)::INT) AS overpriced_share
FROM (SELECT residual, unnest(['mileage', 'msrp', 'days_on_market']) AS feature,
             unnest([{band_of("mileage", 10_000, 20)}, {band_of("msrp", 10_000, 20)},
                     {band_of("days_on_market", 30, 20)}]) AS band
      FROM {_RESIDUALS})
GROUP BY feature, band
"""

LOOKUP_BACKTEST = f"""
WITH used AS (SELECT * FROM {_RESIDUALS} WHERE isfinite(mileage)),
train AS (SELECT *, round_even(mileage, 0) AS served FROM used WHERE split = 'train'),
held_out AS (SELECT * FROM used WHERE split = 'test'),
nearest AS (
    SELECT h.mileage, min({{
        'distance': abs(served - h.mileage), 'served': served, 'has_vin': vin IS NOT NULL,
        'vin': coalesce(vin, ''), 'price': predicted_price}}) AS car
    FROM (SELECT DISTINCT mileage FROM held_out) h JOIN train ON true GROUP BY ALL)
SELECT method, count(*) AS test_rows, sqrt(avg(miss * miss)) AS rmse, avg(abs(miss)) AS mae
FROM (SELECT unnest(['model', 'mean', 'lookup']) AS method,
             askprice - unnest([predicted_price, (SELECT avg(askprice) FROM train), car.price])
                 AS miss
      FROM held_out JOIN nearest USING (mileage))
GROUP BY method
"""

_DRIFT_COLUMNS = "['mileage', 'msrp', 'days_on_market', 'askprice']"
_UNNESTED = f"""unnest({_DRIFT_COLUMNS}) AS column_name,
    unnest([mileage, msrp, days_on_market, askprice]) AS x"""

FEATURE_DRIFT = f"""
WITH seen AS (
    SELECT * FROM (SELECT true AS is_old, {_UNNESTED} FROM scored_listings
                   UNION ALL SELECT false, {_UNNESTED} FROM {CLEANED})
    WHERE isfinite(x)),
deciles AS (
    SELECT column_name, [sorted[(k * len(sorted) + 9) // 10] FOR k IN range(1, 10)] AS cuts
    FROM (SELECT column_name, list_sort(list(x)) AS sorted FROM seen WHERE is_old GROUP BY ALL)),
bins AS (
    SELECT column_name, len([cut FOR cut IN cuts IF cut < x]) AS bin,
           count(*) FILTER (is_old) AS old_rows, count(*) FILTER (NOT is_old) AS new_rows
    FROM seen LEFT JOIN deciles USING (column_name) GROUP BY column_name, bin),
totals AS (
    SELECT column_name,
           count(x) FILTER (is_old) AS old_count, count(x) FILTER (NOT is_old) AS new_count,
           avg(x) FILTER (is_old) AS old_mean, avg(x) FILTER (NOT is_old) AS new_mean
    FROM unnest({_DRIFT_COLUMNS}) watched(column_name) LEFT JOIN seen USING (column_name) GROUP BY ALL),
shifts AS (
    SELECT column_name, sum((new_share - old_share) * ln(new_share / old_share)) AS psi
    FROM (SELECT column_name, greatest(old_rows / old_count, 0.0001) AS old_share,
                 greatest(new_rows / new_count, 0.0001) AS new_share
          FROM bins JOIN totals USING (column_name) WHERE old_count > 0 AND new_count > 0)
    GROUP BY ALL)
SELECT * FROM totals LEFT JOIN shifts USING (column_name)
"""
