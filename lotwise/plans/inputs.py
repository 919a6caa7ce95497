"""Input loaders shared across queries."""

from pyspark.sql import DataFrame, SparkSession

from lotwise.listings.cleaning import clean_listings
from lotwise.models.features import build_examples
from lotwise.models.node_forest import NodeForest
from lotwise.scratch import materialize
from lotwise.sources.tables import read_table


def load_cleaned_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and clean the listings in the current export."""
    return clean_listings(read_table(spark, data_dir, "raw_listings"))


def materialize_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the usable listings with their dataset split for reuse across training passes."""
    return materialize(build_examples(load_cleaned_listings(spark, data_dir)))


def load_forest(spark: SparkSession, data_dir: str) -> NodeForest:
    """Load the forest model from the ``forest_nodes`` table."""
    return NodeForest.from_nodes(read_table(spark, data_dir, "forest_nodes"))
