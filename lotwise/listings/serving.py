"""Prepare scored listings for the serving table that backs price requests."""

from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from lotwise.operators.conform import cast_to, rename_to
from lotwise.operators.keys import Screened, screen_keys
from lotwise.schemas import SERVED_CAR_SCHEMA

SERVING_KEY = "vin"
SERVING_RENAMES = {"askprice": "price"}


class ServingTable(Protocol):
    """Storage interface for the serving table, implemented by ``JdbcTable`` and ``KeyedTable``."""

    def identity(self) -> str: ...

    def replace(self, df: DataFrame) -> None: ...

    def upsert(self, df: DataFrame) -> None: ...

    def read(self) -> DataFrame: ...


def to_serving_schema(
    scored_df: DataFrame, schema: StructType = SERVED_CAR_SCHEMA
) -> DataFrame:
    """Rename and cast columns to match the serving schema. Mileage is cast to an integer."""
    return cast_to(rename_to(scored_df, schema, SERVING_RENAMES), schema)


def split_publishable(scored_df: DataFrame) -> Screened:
    """Split scored listings into publishable rows and rows that fail VIN key validation."""
    accepted_df, rejected_df = screen_keys(scored_df, SERVING_KEY)
    return Screened(to_serving_schema(accepted_df), rejected_df)
