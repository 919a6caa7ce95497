"""Reference SQL for the data quality queries."""

import string

from lotwise.plans.shared_sql import (
    IS_COMPLETE,
    FINITE_AMOUNTS,
    DEDUP_ORDER,
    date_of,
    with_dates_sql,
    deduplicate_sql,
)
from lotwise.schemas import AMOUNT_COLUMNS, DATE_COLUMNS

CHECK_PRIMARY_KEY = """
SELECT table_name, vin, CASE WHEN vin IS NULL THEN 'missing' ELSE 'repeated' END AS problem,
       count(*) AS row_count
FROM (SELECT 'raw_listings' AS table_name, vin FROM raw_listings
      UNION ALL SELECT 'scored_listings', vin FROM scored_listings)
GROUP BY table_name, vin HAVING vin IS NULL OR count(*) > 1
"""

_RANKED_LISTINGS = f"""(
    SELECT *, row_number() OVER (PARTITION BY vin ORDER BY {DEDUP_ORDER}) AS place
    FROM raw_listings)"""

CLEANING_FUNNEL = f"""
WITH judged AS (
    SELECT place, CASE
        WHEN place > 1 THEN 'duplicate'
        WHEN coalesce(isnan(askprice), true) THEN 'missing_askprice'
        WHEN coalesce(isnan(mileage), true) THEN 'missing_mileage'
        WHEN coalesce(isnan(msrp), true) THEN 'missing_msrp'
        WHEN days_on_market IS NULL THEN 'no_date'
        WHEN NOT ({FINITE_AMOUNTS}) THEN 'infinite_value'
        ELSE 'usable' END AS outcome
    FROM {with_dates_sql(_RANKED_LISTINGS)})
SELECT outcome, count(place) AS row_count,
       count(place) / nullif((SELECT count(*) FROM raw_listings), 0) AS share
FROM unnest(['duplicate', 'missing_askprice', 'missing_mileage', 'missing_msrp', 'no_date',
             'infinite_value', 'usable']) outcomes(outcome)
LEFT JOIN judged USING (outcome) GROUP BY outcome
"""

_TEXT_PROFILE = """
SELECT '{0}' AS column_name, count(*) - count({0}) AS null_count,
       count(DISTINCT {0}) AS distinct_count, CAST(max(length({0})) AS INT) AS max_length
FROM raw_listings"""

_AMOUNT_PROFILE = """
SELECT '{0}' AS column_name, count(*) - count({0}) AS null_count,
       count(DISTINCT {0}) AS distinct_count,
       count(*) FILTER (NOT isfinite({0})) AS non_finite_count,
       count(*) FILTER ({0} = 0) AS zero_count,
       count(*) FILTER (isfinite({0}) AND {0} < 0) AS negative_count,
       min({0}) FILTER (isfinite({0})) AS min_value, max({0}) FILTER (isfinite({0})) AS max_value,
       avg({0}) FILTER (isfinite({0})) AS mean_value
FROM raw_listings"""

LISTING_COLUMN_PROFILE = " UNION ALL BY NAME ".join(
    [_TEXT_PROFILE.format(name) for name in ("vin", "stocknum", *DATE_COLUMNS)]
    + [_AMOUNT_PROFILE.format(name) for name in AMOUNT_COLUMNS]
)

STRICT_DATE_CHECK = f"""
SELECT * FROM (
    SELECT vin, CASE
        WHEN firstseen IS NOT NULL AND first_day IS NULL THEN 'unreadable'
        WHEN lastseen IS NOT NULL AND last_day IS NULL THEN 'unreadable'
        WHEN firstseen IS NULL OR lastseen IS NULL THEN 'missing'
        WHEN last_day < first_day THEN 'reversed' END AS fault,
        firstseen AS firstseen_text, lastseen AS lastseen_text
    FROM (SELECT *, {date_of("firstseen")} AS first_day, {date_of("lastseen")} AS last_day
          FROM {deduplicate_sql("raw_listings")} WHERE {IS_COMPLETE}))
WHERE fault IS NOT NULL
"""

VEHICLES_LOST_TO_DEDUP = f"""
SELECT * EXCLUDE (place), count(*) OVER vehicle AS row_count,
       count(*) FILTER ({IS_COMPLETE}) OVER vehicle AS complete_count
FROM {_RANKED_LISTINGS} WINDOW vehicle AS (PARTITION BY vin)
QUALIFY place > 1 AND place = min(place) FILTER ({IS_COMPLETE}) OVER vehicle
"""

VIN_SPELLING_VARIANTS = f"""
SELECT translate(trim(vin, ' '), '{string.ascii_lowercase}', '{string.ascii_uppercase}')
           AS normal_vin,
       count(DISTINCT vin) AS spelling_count, list_sort(list(DISTINCT vin)) AS spellings,
       count(*) AS row_count
FROM raw_listings WHERE vin IS NOT NULL GROUP BY normal_vin HAVING spelling_count > 1
"""

APPROX_PLACEHOLDER_KEYS = """
SELECT column_name, key_value, count(*) AS estimated_rows,
       (SELECT count(*) FROM raw_listings) AS total_rows
FROM (SELECT 'vin' AS column_name, vin AS key_value FROM raw_listings
      UNION ALL SELECT 'stocknum', stocknum FROM raw_listings)
WHERE key_value IS NOT NULL GROUP BY column_name, key_value
HAVING 200 * count(*) >= (SELECT count(*) FROM raw_listings)
"""
