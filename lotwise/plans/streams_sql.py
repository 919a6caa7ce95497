"""SQL equivalents of the streaming queries' output once all input has been processed."""

from lotwise.plans.quotes_sql import QUOTE_PRICES
from lotwise.plans.shared_sql import (
    CHECKED_REQUESTS,
    CLEANED,
    STOCK_AGGREGATES,
    LATEST_UPDATES,
    with_dates_sql,
    forest_predict_sql,
    serving_columns_sql,
)

STREAM_CLEAN_LISTINGS = f"SELECT * FROM {CLEANED}"

STREAM_STOCK_SUMMARY = (
    f"SELECT stocknum, {STOCK_AGGREGATES} FROM {LATEST_UPDATES} GROUP BY stocknum"
)

STREAM_SCORE_AND_UPSERT = f"""
WITH fresh AS {serving_columns_sql(forest_predict_sql(LATEST_UPDATES), "update_id")}
SELECT * FROM fresh UNION ALL SELECT *, NULL FROM cars ANTI JOIN fresh USING (vin)
"""

STREAM_QUOTES = f"""
SELECT request_id, status, matched_vin, predicted_price, price_diff FROM ({QUOTE_PRICES})
"""

STREAM_REQUEST_COUNTS = f"""
SELECT date_trunc('hour', requested_at) AS hour_start, count(*) AS request_count,
       count(*) FILTER (NOT is_valid) AS invalid_count,
       avg(ask_price) FILTER (is_valid) AS avg_ask_price
FROM {CHECKED_REQUESTS} GROUP BY hour_start
"""

STREAM_MODEL_ERROR = f"""
SELECT CAST(observed_at AS DATE) AS observed_date, count(*) AS update_count,
       avg(askprice - predicted_price) AS avg_residual,
       sqrt(avg(pow(askprice - predicted_price, 2))) AS rmse
FROM {forest_predict_sql(with_dates_sql("(SELECT DISTINCT * FROM listing_updates)"))}
WHERE isfinite(askprice) AND predicted_price IS NOT NULL GROUP BY observed_date
"""
