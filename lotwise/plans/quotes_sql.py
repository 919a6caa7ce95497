"""SQL equivalents of the quote queries, using brute-force matching of requests to cars."""

from lotwise.plans.shared_sql import (
    CANDIDATES,
    CHECKED_REQUESTS,
    PUBLISHED,
    VALID_REQUESTS,
    band_of,
    forest_predict_sql,
    nearest_match_sql,
)
from lotwise.schemas import SERVED_CAR_SCHEMA

VALIDATE_REQUESTS = f"""
SELECT request_id, is_valid, failed_fields, mileage, msrp, days_on_market, ask_price
FROM {CHECKED_REQUESTS}
"""

NEAREST_LISTING = f"""
SELECT vin, mileage, predicted_price, abs(mileage - 42500.5::DOUBLE) AS distance
FROM {CANDIDATES} ORDER BY distance, mileage, vin LIMIT 1
"""

QUOTE_PRICES = f"""
SELECT *, printf('$%.2f', predicted_price) AS price_text, printf('$%.2f', price_diff) AS diff_text
FROM (
    SELECT request_id,
           CASE WHEN NOT is_valid THEN 'invalid' WHEN car IS NULL THEN 'no_match' ELSE 'ok' END
               AS status,
           car.vin AS matched_vin, car.mileage AS matched_mileage,
           CASE WHEN is_valid THEN coalesce(car.price, 0) END AS predicted_price,
           CASE WHEN is_valid THEN coalesce(ask_price - car.price, 0) END AS price_diff
    FROM {nearest_match_sql(CHECKED_REQUESTS, "cars")})
"""

QUOTE_COMPARABLES = f"""
WITH asked AS {VALID_REQUESTS},
closest AS (
    SELECT r.mileage AS wanted, min({{
        'distance': abs(c.mileage - r.mileage), 'mileage': c.mileage, 'vin': c.vin}}, 5) AS five
    FROM (SELECT DISTINCT mileage FROM asked) r JOIN {CANDIDATES} c ON true GROUP BY ALL),
ranked AS (SELECT wanted, unnest(five) AS car, generate_subscripts(five, 1) AS place FROM closest)
SELECT request_id, CAST(place AS INT) AS match_rank, c.vin, c.mileage, car.distance, c.price,
       c.predicted_price
FROM asked JOIN ranked ON wanted = asked.mileage JOIN cars c ON c.vin = car.vin
"""

QUOTE_BY_ALL_FEATURES = f"""
WITH asked AS {VALID_REQUESTS},
best AS (
    SELECT request_id, min({{
        'distance': abs(c.mileage - r.mileage) + 5 * abs(c.msrp - r.msrp)
                    + 100 * abs(c.days_on_market::DOUBLE - r.days_on_market),
        'vin': c.vin, 'price': c.predicted_price}}) AS car
    FROM asked r JOIN {CANDIDATES} c ON isfinite(c.msrp) AND c.days_on_market IS NOT NULL
    GROUP BY request_id)
SELECT request_id, car.vin AS matched_vin, car.distance, car.price AS predicted_price,
       ask_price - car.price AS price_diff
FROM asked LEFT JOIN best USING (request_id)
"""

QUOTE_MARKET_POSITION = f"""
SELECT request_id, count(c.price) AS peer_count,
       count(*) FILTER (c.price < ask_price) AS cheaper_count,
       cheaper_count / nullif(peer_count, 0) AS cheaper_share, avg(c.price) AS avg_peer_price
FROM {VALID_REQUESTS} r
LEFT JOIN (SELECT * FROM cars WHERE isfinite(price)) c
       ON c.mileage BETWEEN r.mileage - 5000 AND r.mileage + 5000
GROUP BY request_id
"""

QUOTE_BETTER_BUY = f"""
SELECT request_id, c.vin, c.mileage, c.price, c.predicted_price
FROM {VALID_REQUESTS} r
LEFT JOIN (SELECT * FROM {CANDIDATES} WHERE isfinite(price) AND price > 1) c
       ON {band_of("c.mileage", 10_000, 20)} = {band_of("r.mileage", 10_000, 20)}
      AND c.price <= r.ask_price
QUALIFY row_number() OVER (
    PARTITION BY request_id ORDER BY c.predicted_price DESC, c.price, c.vin) = 1
"""

QUOTE_FROM_SAVED_MODEL = f"""
SELECT request_id, CASE WHEN is_valid THEN 'ok' ELSE 'invalid' END AS status,
       CASE WHEN is_valid THEN predicted_price END AS predicted_price,
       CASE WHEN is_valid THEN ask_price - predicted_price END AS price_diff
FROM {forest_predict_sql(CHECKED_REQUESTS)}
"""

QUOTE_LOOKUP_VS_MODEL = f"""
SELECT {band_of("msrp", 10_000, 10)} AS msrp_band, count(*) AS request_count,
       avg(car.price) AS avg_lookup_price, avg(predicted_price) AS avg_model_price,
       avg(abs(car.price - predicted_price)) AS avg_gap,
       max(abs(car.price - predicted_price)) AS max_gap
FROM {forest_predict_sql(nearest_match_sql(VALID_REQUESTS, "cars"))}
WHERE car IS NOT NULL AND predicted_price IS NOT NULL GROUP BY msrp_band
"""

QUOTE_TIE_SPREAD = f"""
SELECT request_id, r.car.distance, count(*) AS tied_cars, min(c.predicted_price) AS min_price,
       max(c.predicted_price) AS max_price, avg(c.predicted_price) AS avg_price
FROM {nearest_match_sql(VALID_REQUESTS, "cars")} r
JOIN {CANDIDATES} c ON abs(c.mileage - r.mileage) = r.car.distance
GROUP BY ALL HAVING count(*) > 1
"""

QUOTE_DAILY_REPORT = f"""
SELECT CAST(requested_at AS DATE) AS request_date, count(*) AS request_count,
       count(*) FILTER (NOT is_valid) AS invalid_count, count(car) AS quoted_count,
       count(*) FILTER (ask_price > car.price) AS overpriced_count,
       avg(ask_price - car.price) AS avg_price_diff, max(car.distance) AS max_distance
FROM {nearest_match_sql(CHECKED_REQUESTS, "cars")} GROUP BY request_date
"""

MOST_QUOTED_LISTINGS = f"""
SELECT CAST(row_number() OVER (ORDER BY quote_count DESC, vin) AS INT) AS quote_rank, *,
       quote_count / sum(quote_count) OVER () AS quote_share
FROM (SELECT car.vin, car.mileage, car.price AS predicted_price, count(*) AS quote_count
      FROM {nearest_match_sql(VALID_REQUESTS, "cars")} WHERE car IS NOT NULL GROUP BY ALL)
QUALIFY quote_rank <= 100
"""

DEMAND_VS_SUPPLY = f"""
SELECT *, request_count / nullif(sum(request_count) OVER (), 0)
          / (nullif(car_count, 0) / sum(car_count) OVER ()) AS demand_index
FROM (
    SELECT {band_of("mileage", 10_000, 20)} AS mileage_band,
           {band_of("msrp", 10_000, 10)} AS msrp_band,
           count(request_id) AS request_count, count(vin) AS car_count
    FROM (SELECT request_id, mileage, msrp FROM {VALID_REQUESTS}
          UNION ALL BY NAME SELECT vin, mileage, msrp FROM {CANDIDATES})
    GROUP BY ALL)
"""

QUOTE_CHANGES_AFTER_RELOAD = f"""
SELECT request_id, o.car.vin AS old_vin, o.car.price AS old_price, n.car.vin AS new_vin,
       n.car.price AS new_price, new_price - old_price AS price_change,
       (o.ask_price > old_price) <> (o.ask_price > new_price) AS verdict_changed
FROM {nearest_match_sql(VALID_REQUESTS, "cars")} o
JOIN {nearest_match_sql(VALID_REQUESTS, PUBLISHED)} n USING (request_id)
WHERE o.car IS NOT NULL AND n.car IS NOT NULL
"""

_CHANGED_COLUMNS = ", ".join(
    f"CASE WHEN o.{name} IS DISTINCT FROM n.{name} THEN '{name}' END"
    for name in SERVED_CAR_SCHEMA.names[1:]
)

SERVING_TABLE_DIFF = f"""
SELECT vin,
       CASE WHEN o.vin IS NULL THEN 'added' WHEN n.vin IS NULL THEN 'removed'
            WHEN concat_ws(',', {_CHANGED_COLUMNS}) = 'predicted_price' THEN 'repriced'
            ELSE 'changed' END AS change,
       CASE WHEN o.vin = n.vin THEN concat_ws(',', {_CHANGED_COLUMNS}) END AS changed_columns,
       o.predicted_price AS old_predicted_price, n.predicted_price AS new_predicted_price
FROM cars o FULL JOIN {PUBLISHED} n USING (vin)
WHERE changed_columns IS DISTINCT FROM ''
"""
