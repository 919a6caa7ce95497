"""Reference SQL for the market queries."""

from lotwise.plans.shared_sql import (
    CLEANED,
    FINITE_AMOUNTS,
    band_of,
    with_dates_sql,
    forest_predict_sql,
    nearest_match_sql,
)

_MILEAGE_BAND = band_of("mileage", 10_000, 20)

BEST_DEALS = f"""
SELECT mileage_band,
       CAST(row_number() OVER (PARTITION BY mileage_band ORDER BY saving DESC, vin) AS INT)
           AS deal_rank,
       vin, mileage, price, predicted_price, saving
FROM (SELECT *, {_MILEAGE_BAND} AS mileage_band, predicted_price - price AS saving FROM cars)
WHERE mileage IS NOT NULL AND isfinite(predicted_price) AND isfinite(price)
  AND price > 1 AND saving > 0
QUALIFY deal_rank <= 10
"""

LISTING_VS_STOCK_AVERAGE = f"""
SELECT vin, stocknum, askprice, count(*) OVER stock AS group_size,
       avg(askprice) OVER stock AS avg_price,
       askprice / nullif(avg(askprice) OVER stock, 0) AS price_ratio,
       rank() OVER (stock ORDER BY askprice) AS price_rank
FROM {CLEANED} WHERE isfinite(askprice) WINDOW stock AS (PARTITION BY stocknum)
"""

DAILY_INVENTORY = f"""
SELECT market_date, count(*) AS on_offer, count(*) FILTER (firstseen = market_date) AS arrivals,
       count(*) FILTER (lastseen = market_date) AS departures, avg(askprice) AS avg_price
FROM (SELECT firstseen, lastseen, askprice,
             firstseen + CAST(unnest(range(days_on_market + 1)) AS INT) AS market_date
      FROM {CLEANED} WHERE isfinite(askprice) AND days_on_market >= 0)
GROUP BY market_date
"""

MONTHLY_MARKET_SUMMARY = f"""
WITH by_month AS (
    SELECT CAST(date_trunc('month', firstseen) AS DATE) AS month_start, count(*) AS listing_count,
           avg(askprice) AS avg_price, median(askprice) AS median_price,
           avg(days_on_market) AS avg_days
    FROM {CLEANED} WHERE isfinite(askprice) GROUP BY month_start)
SELECT m.*, m.median_price - earlier.median_price AS median_change
FROM by_month m LEFT JOIN by_month earlier ON earlier.month_start + INTERVAL 1 MONTH = m.month_start
"""

DEPRECIATION_BY_MILEAGE = f"""
SELECT {_MILEAGE_BAND} AS mileage_band, count(*) AS listing_count, avg(mileage) AS avg_mileage,
       avg(askprice / msrp) AS avg_retained, median(askprice / msrp) AS median_retained
FROM {CLEANED} WHERE {FINITE_AMOUNTS} AND msrp > 0 AND askprice > 0 GROUP BY mileage_band
"""

LISTING_PRICE_HISTORY = """
WITH marked AS (
    SELECT *, askprice IS DISTINCT FROM lag(askprice) OVER history AS starts_version
    FROM (SELECT DISTINCT vin, observed_at, update_id, askprice FROM listing_updates
          WHERE vin IS NOT NULL AND isfinite(askprice))
    WINDOW history AS (PARTITION BY vin ORDER BY observed_at, update_id)),
numbered AS (
    SELECT *, CAST(count(*) FILTER (starts_version) OVER history AS INT) AS version_no FROM marked
    WINDOW history AS (PARTITION BY vin ORDER BY observed_at, update_id)),
versions AS (
    SELECT vin, version_no, askprice, count(*) AS sightings, min(observed_at) AS valid_from
    FROM numbered GROUP BY ALL)
SELECT *, lead(valid_from) OVER history AS valid_to,
       askprice - lag(askprice) OVER history AS price_change
FROM versions WINDOW history AS (PARTITION BY vin ORDER BY version_no)
"""

_IS_PLAUSIBLE = "length(vin) >= 11 AND regexp_matches(vin, '[1-9]') AND isfinite(askprice) AND askprice > 1"
_SIGHTINGS = f"(SELECT * FROM {with_dates_sql('raw_listings')} WHERE {_IS_PLAUSIBLE} AND days_on_market >= 0)"

PRICE_CUTS_BY_AGE = f"""
SELECT days_on_market // 7 AS week_on_market, count(*) AS sightings,
       avg((price < was)::INT) AS cut_share, avg(was - price) FILTER (price < was) AS avg_cut,
       avg((was - price) / was) FILTER (price < was) AS avg_relative_cut
FROM (SELECT days_on_market, min(askprice) AS price,
             lag(min(askprice)) OVER (PARTITION BY vin, firstseen ORDER BY days_on_market) AS was
      FROM {_SIGHTINGS} GROUP BY vin, firstseen, days_on_market)
WHERE was IS NOT NULL GROUP BY week_on_market
"""

_FIRST_SIGHTINGS = f"""(
    SELECT askprice, mileage, msrp, 0 AS days_on_market,
           max(s.days_on_market) OVER offer AS days, max(lastseen) OVER offer AS last_day
    FROM {_SIGHTINGS} s WHERE {FINITE_AMOUNTS} WINDOW offer AS (PARTITION BY vin, firstseen)
    QUALIFY row_number() OVER (offer ORDER BY lastseen, askprice, mileage, msrp) = 1)"""

TIME_TO_SALE = f"""
WITH offers AS (
    SELECT days, last_day + 14 < quantile_disc(last_day, 0.999) OVER () AS closed,
           CASE WHEN askprice < predicted_price * 0.9 THEN 'below'
                WHEN askprice > predicted_price * 1.1 THEN 'above' ELSE 'near' END AS pricing
    FROM {forest_predict_sql(_FIRST_SIGHTINGS)} WHERE predicted_price IS NOT NULL),
by_day AS (
    SELECT pricing, d.days AS days_on_market, count(*) AS open_offers,
           count(*) FILTER (o.days = d.days AND closed) AS closed_offers
    FROM (SELECT DISTINCT pricing, days FROM offers) d JOIN offers o USING (pricing)
    WHERE o.days >= d.days GROUP BY ALL)
SELECT *, product(1 - closed_offers / open_offers)
          OVER (PARTITION BY pricing ORDER BY days_on_market) AS open_share
FROM by_day
"""

RELISTED_VEHICLES = f"""
SELECT vin, CAST(n.firstseen - o.lastseen AS INT) AS days_away,
       n.mileage - o.mileage AS miles_driven, n.askprice - o.askprice AS price_change,
       n.mileage < o.mileage AS odometer_rolled_back
FROM (SELECT * FROM {CLEANED} WHERE {_IS_PLAUSIBLE} AND isfinite(mileage)) n
JOIN (SELECT * FROM scored_listings WHERE {_IS_PLAUSIBLE} AND isfinite(mileage)
      QUALIFY row_number() OVER (
          PARTITION BY vin ORDER BY lastseen DESC NULLS LAST, mileage DESC, askprice DESC) = 1
     ) o USING (vin)
WHERE n.firstseen > o.lastseen
"""

_DATED_SIGHTINGS = f"""(
    SELECT * FROM {with_dates_sql("raw_listings")} WHERE vin IS NOT NULL AND firstseen <= lastseen)"""

OFFER_OUTCOMES = f"""
WITH offers AS (
    SELECT vin, firstseen, max(lastseen) AS lastseen FROM {_DATED_SIGHTINGS} GROUP BY ALL),
assigned AS (
    SELECT s.*, o.firstseen, o.lastseen
    FROM dealer_sales s JOIN offers o ON o.vin = s.vin AND o.firstseen <= s.sold_on
    QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY o.firstseen DESC) = 1),
first_sales AS (
    SELECT * EXCLUDE (lastseen) FROM assigned WHERE sold_on - lastseen <= 14
    QUALIFY row_number() OVER (PARTITION BY vin, firstseen ORDER BY sold_on, sale_id) = 1)
SELECT vin, firstseen, lastseen,
       CASE WHEN sale_id IS NOT NULL THEN 'sold' WHEN lastseen >= DATE '2024-03-31' THEN 'open'
            ELSE 'withdrawn' END AS outcome,
       CAST(least(lastseen, sold_on) - firstseen AS INT) AS days_listed,
       sale_id, sold_on, price_paid
FROM offers LEFT JOIN first_sales USING (vin, firstseen)
"""

_SOLD_SIGHTINGS = f"""(
    SELECT sold_on, price_paid, askprice, msrp, mileage, days_on_market, true AS is_valid
    FROM ({OFFER_OUTCOMES}) o JOIN {_DATED_SIGHTINGS} s USING (vin, firstseen)
    WHERE isfinite(price_paid) AND price_paid > 1 AND {FINITE_AMOUNTS}
    QUALIFY row_number() OVER (
        PARTITION BY vin, firstseen
        ORDER BY s.lastseen DESC, askprice DESC, msrp DESC, mileage DESC) = 1)"""

PREDICTIONS_VS_SALES = f"""
SELECT CAST(date_trunc('month', sold_on) AS DATE) AS month_start, method, count(*) AS sale_count,
       avg(estimate - price_paid) AS avg_error, sqrt(avg(pow(estimate - price_paid, 2))) AS rmse,
       median(abs(estimate - price_paid) / price_paid) AS median_error_share
FROM (
    SELECT sold_on, price_paid, unnest(['asking', 'model', 'lookup']) AS method,
           unnest([askprice, predicted_price, car.price]) AS estimate
    FROM {nearest_match_sql(forest_predict_sql(_SOLD_SIGHTINGS), "cars")})
WHERE estimate IS NOT NULL GROUP BY ALL
"""
