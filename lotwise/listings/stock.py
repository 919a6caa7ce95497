"""Aggregate listings by stock number."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, mean, try_divide
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructType

from lotwise.schemas import extend_schema

PARTIAL_SUMS_SCHEMA = extend_schema(
    StructType(),
    part=extend_schema(StructType(), stocknum=StringType(), bucket=IntegerType()),
    price_sum=DoubleType(),
    mileage_sum=DoubleType(),
    listings=LongType(),
    vins=LongType(),
)


def summarize_stock(listings_df: DataFrame) -> DataFrame:
    """Compute the mean asking price, mean mileage and non-null VIN count per stock number."""
    return listings_df.groupBy("stocknum").agg(
        mean("askprice").alias("avg_price"),
        mean("mileage").alias("avg_mileage"),
        count("vin").alias("num_listings"),
    )


def compute_partial_sums(
    cleaned_df: DataFrame, also: DataFrame | None = None
) -> DataFrame:
    """Aggregate cleaned listings by ``part`` (stock number, bucket) into ``PARTIAL_SUMS_SCHEMA``.

    Every ``part`` key in ``also`` gets an output row, even if it has no listings.
    """
    if also is not None:
        cleaned_df = cleaned_df.unionByName(also, allowMissingColumns=True)
    return cleaned_df.groupBy("part").agg(
        F.sum("askprice").alias("price_sum"),
        F.sum("mileage").alias("mileage_sum"),
        count("askprice").alias("listings"),
        count("vin").alias("vins"),
    )


def summarize_partial_sums(partial_sums_df: DataFrame) -> DataFrame:
    """Roll up partial sums into the ``summarize_stock`` output, plus a ``listings`` count."""
    listing_count = F.sum("listings")
    return partial_sums_df.groupBy("part.stocknum").agg(
        try_divide(F.sum("price_sum"), listing_count).alias("avg_price"),
        try_divide(F.sum("mileage_sum"), listing_count).alias("avg_mileage"),
        F.sum("vins").alias("num_listings"),
        listing_count.alias("listings"),
    )
