"""Feature definitions, row filtering and the train/test split for the price models."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import when

from lotwise.functions.draws import hash_bucket
from lotwise.functions.numbers import is_finite

FEATURES = ("mileage", "msrp", "days_on_market")
LABEL = "askprice"
SEED = 42
NUM_SPLIT_BUCKETS = 100
TRAIN_BUCKETS = 80


def split_bucket() -> Column:
    """Hash a listing's VIN to a deterministic bucket from 0 to 99."""
    return hash_bucket("vin", SEED, NUM_SPLIT_BUCKETS)


def assign_split() -> Column:
    """Deterministically assign about 80% of VINs to 'train' and the rest to 'test'."""
    return when(split_bucket() < TRAIN_BUCKETS, "train").otherwise("test")


def is_usable() -> Column:
    """Check whether a listing has finite features and a finite asking price."""
    return is_finite(*FEATURES, LABEL)


def with_split(listings_df: DataFrame) -> DataFrame:
    """Add a ``split`` column: 'train' or 'test' for usable listings, null otherwise."""
    return listings_df.withColumn("split", when(is_usable(), assign_split()))


def build_examples(listings_df: DataFrame) -> DataFrame:
    """Return the VIN, features, label and ``split`` of each usable listing."""
    usable_df = listings_df.filter(is_usable())
    return usable_df.select("vin", *FEATURES, LABEL, assign_split().alias("split"))


def select_train_rows(df: DataFrame) -> DataFrame:
    """Return the rows in the training split."""
    return df.filter("split = 'train'")


def select_test_rows(df: DataFrame) -> DataFrame:
    """Return the rows in the test split."""
    return df.filter("split = 'test'")


def count_split_rows(df: DataFrame) -> tuple[int, int]:
    """Return the training and test row counts."""
    return tuple(
        df.selectExpr("count_if(split = 'train')", "count_if(split = 'test')").first()
    )
