"""Schemas of the tables that the jobs read and write."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_TEXT = StringType()
_DOUBLE = DoubleType()
_DATE = DateType()
_INT = IntegerType()
_BIGINT = LongType()
_TIME = TimestampNTZType()


def _struct_fields(**column_types: DataType) -> list[StructField]:
    return [StructField(name, data_type) for name, data_type in column_types.items()]


DATE_COLUMNS = ("firstseen", "lastseen")
AMOUNT_COLUMNS = ("msrp", "askprice", "mileage")

RAW_LISTING_SCHEMA = StructType(
    _struct_fields(vin=_TEXT, stocknum=_TEXT, firstseen=_TEXT, lastseen=_TEXT)
    + _struct_fields(msrp=_DOUBLE, askprice=_DOUBLE, mileage=_DOUBLE)
)
CLEANED_LISTING_SCHEMA = StructType(
    _struct_fields(vin=_TEXT, stocknum=_TEXT, firstseen=_DATE, lastseen=_DATE)
    + _struct_fields(
        msrp=_DOUBLE, askprice=_DOUBLE, mileage=_DOUBLE, days_on_market=_INT
    )
)
SCORED_LISTING_SCHEMA = StructType(
    CLEANED_LISTING_SCHEMA.fields + _struct_fields(predicted_price=_DOUBLE)
)
LISTING_UPDATE_SCHEMA = StructType(
    _struct_fields(update_id=_BIGINT, observed_at=_TIME) + RAW_LISTING_SCHEMA.fields
)
STOCK_SUMMARY_SCHEMA = StructType(
    _struct_fields(
        stocknum=_TEXT, avg_price=_DOUBLE, avg_mileage=_DOUBLE, num_listings=_BIGINT
    )
)
SERVED_CAR_SCHEMA = StructType(
    _struct_fields(vin=_TEXT, stocknum=_TEXT, firstseen=_DATE, lastseen=_DATE)
    + _struct_fields(msrp=_DOUBLE, price=_DOUBLE, mileage=_BIGINT, days_on_market=_INT)
    + _struct_fields(predicted_price=_DOUBLE)
)
PRICE_REQUEST_SCHEMA = StructType(
    _struct_fields(request_id=_BIGINT, requested_at=_TIME, http_method=_TEXT)
    + _struct_fields(mileage=_TEXT, msrp=_TEXT, days_on_market=_TEXT, ask_price=_TEXT)
)
FOREST_NODE_SCHEMA = StructType(
    _struct_fields(
        tree_id=_BIGINT,
        node_no=_BIGINT,
        feature=_TEXT,
        threshold=_DOUBLE,
        node_price=_DOUBLE,
    )
)
DEALER_SALE_SCHEMA = StructType(
    _struct_fields(sale_id=_BIGINT, vin=_TEXT, sold_on=_DATE, price_paid=_DOUBLE)
)

TABLE_SCHEMAS = {
    "raw_listings": RAW_LISTING_SCHEMA,
    "listing_updates": LISTING_UPDATE_SCHEMA,
    "scored_listings": SCORED_LISTING_SCHEMA,
    "cars": SERVED_CAR_SCHEMA,
    "price_requests": PRICE_REQUEST_SCHEMA,
    "forest_nodes": FOREST_NODE_SCHEMA,
    "dealer_sales": DEALER_SALE_SCHEMA,
}


def extend_schema(schema: StructType, **column_types: DataType) -> StructType:
    """Return a copy of ``schema`` with the given columns appended."""
    return StructType(schema.fields + _struct_fields(**column_types))
