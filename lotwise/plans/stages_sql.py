"""SQL equivalents of the batch stages."""

from lotwise.plans.shared_sql import (
    CLEANED,
    PUBLISHED,
    STOCK_AGGREGATES,
    LATEST_UPDATES,
)

CLEAN_LISTINGS = f"SELECT * FROM {CLEANED}"

STOCK_SUMMARY = f"SELECT stocknum, {STOCK_AGGREGATES} FROM {CLEANED} GROUP BY stocknum"

PUBLISH_LISTINGS = f"SELECT * FROM {PUBLISHED}"

UPSERT_SERVING_TABLE = f"""
WITH offered AS {PUBLISHED}
SELECT *, CASE WHEN vin IN (SELECT vin FROM cars) THEN 'updated' ELSE 'inserted' END AS origin
FROM offered
UNION ALL
SELECT *, 'kept' FROM cars ANTI JOIN offered USING (vin)
"""

MERGE_LISTING_UPDATES = f"""
WITH exported AS {CLEANED}, winners AS {LATEST_UPDATES}
SELECT * EXCLUDE (update_id, observed_at),
       CASE WHEN vin IN (SELECT vin FROM exported) THEN 'updated' ELSE 'inserted' END AS origin,
       update_id
FROM winners
UNION ALL
SELECT *, 'kept', NULL FROM exported ANTI JOIN winners USING (vin)
"""

REFRESH_STOCK_SUMMARY = f"""
WITH earlier AS {CLEANED}, later AS {LATEST_UPDATES},
touched AS (SELECT stocknum FROM later
            UNION SELECT stocknum FROM earlier SEMI JOIN later USING (vin)),
known AS (SELECT DISTINCT stocknum, true AS was_there FROM earlier),
rebuilt AS (SELECT stocknum, {STOCK_AGGREGATES} FROM ({MERGE_LISTING_UPDATES}) GROUP BY stocknum)
SELECT t.stocknum,
       CASE WHEN num_listings IS NULL THEN 'delete' WHEN was_there THEN 'update' ELSE 'insert' END
           AS action,
       avg_price, avg_mileage, coalesce(num_listings, 0) AS num_listings
FROM touched t
LEFT JOIN known k ON k.stocknum IS NOT DISTINCT FROM t.stocknum
LEFT JOIN rebuilt r ON r.stocknum IS NOT DISTINCT FROM t.stocknum
"""
