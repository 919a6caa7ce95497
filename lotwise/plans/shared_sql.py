"""Shared SQL fragments, written for clarity rather than performance."""

DECIMAL_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
IS_COMPLETE = "coalesce(NOT (isnan(msrp) OR isnan(askprice) OR isnan(mileage)), false)"
FINITE_AMOUNTS = "isfinite(msrp) AND isfinite(askprice) AND isfinite(mileage)"
FINITE_FEATURES = "isfinite(mileage) AND isfinite(msrp) AND days_on_market IS NOT NULL"
DEDUP_ORDER = """firstseen NULLS FIRST, lastseen NULLS FIRST, stocknum NULLS FIRST,
    msrp NULLS FIRST, askprice NULLS FIRST, mileage NULLS FIRST"""
SPLIT_BUCKET = (
    "CAST('0x' || substr(md5('42:' || coalesce(vin, '')), 1, 8) AS BIGINT) % 100"
)
SPLIT = f"CASE WHEN {SPLIT_BUCKET} < 80 THEN 'train' ELSE 'test' END"
STOCK_AGGREGATES = """avg(askprice) AS avg_price, avg(mileage) AS avg_mileage,
    count(vin) AS num_listings"""

_DATE_PATTERN = r"(?s)^[\x00-\x20]*([0-9]{4})(?:-([0-9]{1,2})(?:-([0-9]{1,2})(?:[ T].*)?)?)?[\x00-\x20]*$"
_WHITESPACE_PATTERN = r"[\pZ\x09-\x0d\x1c-\x1f\x85]+"


def date_of(column: str) -> str:
    """Build a SQL expression that parses a listing's date string, or yields NULL if invalid."""
    year, month, day = (
        f"TRY_CAST(regexp_extract({column}, '{_DATE_PATTERN}', {group}) AS INT)"
        for group in (1, 2, 3)
    )
    return (
        f"try(make_date(nullif({year}, 0), coalesce({month}, 1), coalesce({day}, 1)))"
    )


def band_of(column: str, width: int, max_band: int) -> str:
    """Build a SQL expression for a finite value's band index, clamped to ``[0, max_band]``."""
    clamped = f"least(greatest(floor({column} / {width}), 0), {max_band})"
    return f"CASE WHEN isfinite({column}) THEN CAST({clamped} AS INT) END"


def with_dates_sql(listings: str) -> str:
    """Build a subquery that parses the listing dates and adds ``days_on_market``."""
    return f"""(
    SELECT *, CAST(lastseen - firstseen AS INT) AS days_on_market
    FROM (
        SELECT * REPLACE ({date_of("firstseen")} AS firstseen, {date_of("lastseen")} AS lastseen)
        FROM {listings}))"""


def deduplicate_sql(raw: str) -> str:
    """Build a subquery that keeps the first raw row per VIN, ordered by ``DEDUP_ORDER``."""
    return f"""(
    SELECT vin, stocknum, firstseen, lastseen, msrp, askprice, mileage FROM {raw}
    QUALIFY row_number() OVER (PARTITION BY vin ORDER BY {DEDUP_ORDER}) = 1)"""


def cleaned(raw: str) -> str:
    """Build a subquery that deduplicates raw listings, parses dates and drops incomplete rows."""
    return f"(SELECT * FROM {with_dates_sql(deduplicate_sql(raw))} WHERE {IS_COMPLETE})"


def serving_columns_sql(scored: str, extra_columns: str = "") -> str:
    """Build a subquery that conforms scored listings to the serving schema."""
    return f"""(
    SELECT vin, stocknum, firstseen, lastseen, msrp, askprice AS price,
           TRY_CAST(round_even(mileage, 0) AS BIGINT) AS mileage,
           days_on_market, predicted_price, {extra_columns}
    FROM {scored})"""


def forest_predict_sql(relation: str) -> str:
    """Build a subquery that adds ``predicted_price`` by traversing ``forest_nodes``."""
    return f"""(
    WITH RECURSIVE given AS MATERIALIZED (SELECT * FROM {relation}),
    walk AS (
        SELECT p.*, n.*
        FROM (SELECT DISTINCT mileage, msrp, days_on_market FROM given WHERE {FINITE_FEATURES}) p
        JOIN forest_nodes n ON n.node_no = 1
        UNION ALL
        SELECT w.mileage, w.msrp, w.days_on_market, n.*
        FROM walk w
        JOIN forest_nodes n ON n.tree_id = w.tree_id AND n.node_no = 2 * w.node_no + CAST(
            CASE w.feature WHEN 'mileage' THEN w.mileage WHEN 'msrp' THEN w.msrp
                           WHEN 'days_on_market' THEN w.days_on_market END > w.threshold AS INT)),
    prices AS (
        SELECT mileage, msrp, days_on_market, avg(leaf_price ORDER BY tree_id) AS predicted_price
        FROM (
            SELECT mileage, msrp, days_on_market, tree_id,
                   arg_max(node_price, node_no) AS leaf_price
            FROM walk GROUP BY ALL)
        GROUP BY ALL)
    SELECT given.*, prices.predicted_price
    FROM given LEFT JOIN prices USING (mileage, msrp, days_on_market))"""


def nearest_match_sql(requests: str, cars: str) -> str:
    """Build a brute-force join that adds each request's nearest candidate by mileage as ``car``."""
    return f"""(
    WITH asked AS MATERIALIZED (SELECT * FROM {requests}),
    best AS (
        SELECT r.mileage AS wanted, min({{
            'distance': abs(c.mileage - r.mileage), 'mileage': c.mileage, 'vin': c.vin}}) AS nearest
        FROM (SELECT DISTINCT mileage FROM asked WHERE is_valid) r
        JOIN {cars} c ON c.mileage IS NOT NULL AND isfinite(c.predicted_price)
        GROUP BY ALL),
    answers AS (
        SELECT wanted, struct_insert(nearest, price := c.predicted_price) AS car
        FROM best JOIN {cars} c ON c.vin = nearest.vin)
    SELECT asked.*, car FROM asked LEFT JOIN answers ON is_valid AND wanted = asked.mileage)"""


def _trim_sql(field: str) -> str:
    return f"regexp_replace({field}, '^{_WHITESPACE_PATTERN}|{_WHITESPACE_PATTERN}$', '', 'g')"


def _decimal_field(field: str) -> str:
    value = f"TRY_CAST({_trim_sql(field)} AS DOUBLE)"
    is_valid = f"regexp_full_match({_trim_sql(field)}, '{DECIMAL_PATTERN}') AND isfinite({value})"
    return f"CASE WHEN {is_valid} THEN {value} END AS {field}"


CLEANED = cleaned("raw_listings")

EXAMPLES = f"""(
    SELECT *, {SPLIT} AS split FROM {CLEANED} WHERE {FINITE_FEATURES} AND isfinite(askprice))"""

PUBLISHED = serving_columns_sql("""(
    SELECT * FROM scored_listings WHERE vin IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY vin) = 1)""")

LATEST_UPDATES = with_dates_sql(
    f"""(
    SELECT * FROM listing_updates WHERE vin IS NOT NULL AND {IS_COMPLETE}
    QUALIFY row_number() OVER (PARTITION BY vin ORDER BY observed_at DESC, update_id DESC) = 1)"""
)

_DAYS = rf"""TRY_CAST(
    regexp_extract({_trim_sql("days_on_market")}, '^([+-]?[0-9]+)(\.0*)?$', 1) AS BIGINT)"""

CHECKED_REQUESTS = f"""(
    SELECT *, failed_fields = '' AS is_valid FROM (
        SELECT *, concat_ws(',',
            CASE WHEN http_method <> 'POST' THEN 'http_method' END,
            CASE WHEN mileage IS NULL THEN 'mileage' END,
            CASE WHEN msrp IS NULL THEN 'msrp' END,
            CASE WHEN days_on_market IS NULL THEN 'days_on_market' END,
            CASE WHEN ask_price IS NULL THEN 'ask_price' END) AS failed_fields
        FROM (
            SELECT DISTINCT request_id, requested_at, http_method,
                   {_decimal_field("mileage")}, {_decimal_field("msrp")},
                   CASE WHEN {_DAYS} >= 0 THEN {_DAYS} END AS days_on_market,
                   {_decimal_field("ask_price")}
            FROM price_requests)))"""

VALID_REQUESTS = f"(SELECT * FROM {CHECKED_REQUESTS} WHERE is_valid)"
CANDIDATES = (
    "(SELECT * FROM cars WHERE mileage IS NOT NULL AND isfinite(predicted_price))"
)
