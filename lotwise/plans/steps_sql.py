"""SQL equivalents of the individual pipeline steps."""

from lotwise.plans.shared_sql import (
    IS_COMPLETE,
    EXAMPLES,
    VALID_REQUESTS,
    with_dates_sql,
    nearest_match_sql,
    serving_columns_sql,
    deduplicate_sql,
)

SCAN_PARQUET = "SELECT * FROM scored_listings"

SINK_PARQUET_OVERWRITE = SCAN_PARQUET

ROW_COUNT = "SELECT count(*) AS row_count FROM scored_listings"

DEDUP_BY_KEY = f"SELECT * FROM {deduplicate_sql('raw_listings')}"

DROP_MISSING = f"SELECT * FROM raw_listings WHERE {IS_COMPLETE}"

PARSE_DATES = f"SELECT * EXCLUDE (days_on_market) FROM {with_dates_sql('raw_listings')}"

DAYS_ON_MARKET = f"SELECT vin, firstseen, lastseen, days_on_market FROM {with_dates_sql('raw_listings')}"

ASSEMBLE_FEATURES = (
    f"SELECT vin, [mileage, msrp, days_on_market] AS features FROM {EXAMPLES}"
)

RENAME_DROP_COLUMNS = "SELECT * RENAME (askprice AS price) FROM scored_listings"

CONFORM_TYPES = f"SELECT * FROM {serving_columns_sql('scored_listings')}"

NEAREST_MATCH_JOIN = f"""
SELECT request_id, mileage, car.vin AS matched_vin, car.mileage AS matched_mileage
FROM {nearest_match_sql(VALID_REQUESTS, "cars")}
"""

PRICE_DIFF = """
SELECT vin, askprice, predicted_price, askprice - predicted_price AS price_diff FROM scored_listings
"""

FORMAT_MONEY = f"""
SELECT vin,
       CASE WHEN isfinite(predicted_price) THEN printf('$%.2f', predicted_price) END AS price_text,
       CASE WHEN isfinite(price_diff) THEN printf('$%.2f', price_diff) END AS diff_text
FROM ({PRICE_DIFF})
"""
