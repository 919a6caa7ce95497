"""Versioned model storage with champion/challenger promotion."""

import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from lotwise.models.forest import PriceModel
from lotwise.models.metrics import rmse
from lotwise.models.node_forest import NodeForest, export_nodes
from lotwise.schemas import FOREST_NODE_SCHEMA
from lotwise.scratch import materialize
from lotwise.sources.filesystem import VersionLog
from lotwise.sources.tables import create_small_df


class ModelComparison(NamedTuple):
    """The RMSE of the current and challenger models on the same data, and the promotion result."""

    saved_rmse: float | None
    new_rmse: float | None
    promoted: bool


class ModelStore:
    """Stores forests as node tables. A new version becomes current only once fully written."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder
        self._log = VersionLog(spark, folder)

    def exists(self) -> bool:
        """Return whether any forest has been stored."""
        return self._log.latest() is not None

    def current_nodes(self) -> DataFrame:
        """Return the current forest's nodes, or an empty DataFrame if no forest is stored."""
        current = self._log.latest()
        if current is None:
            return create_small_df(self._spark, [], FOREST_NODE_SCHEMA.toDDL())
        return self._spark.read.schema(FOREST_NODE_SCHEMA).parquet(
            f"{self._folder}/{current['nodes']}"
        )

    def promote(self, nodes_df: DataFrame) -> None:
        """Save ``nodes_df`` as the current forest. Previous versions are retained."""
        current = self._log.latest()
        dir_name = f"nodes-{uuid.uuid4().hex}"
        nodes_df.write.parquet(f"{self._folder}/{dir_name}")
        self._log.append({"nodes": dir_name}, current)

    def challenge(
        self, challenger: PriceModel, holdout_df: DataFrame
    ) -> ModelComparison:
        """Promote ``challenger`` if it beats the current forest's RMSE, or only it can be evaluated."""
        # Score both from their node tables so that identical forests can't differ due to rounding.
        nodes_df = materialize(export_nodes(self._spark, challenger))
        scored_df = NodeForest.from_nodes(self.current_nodes()).predict(
            holdout_df, "saved_price"
        )
        scored_df = NodeForest.from_nodes(nodes_df).predict(scored_df, "new_price")
        saved_rmse, new_rmse = scored_df.agg(
            rmse("saved_price"), rmse("new_price")
        ).first()
        promoted = new_rmse is not None and (
            saved_rmse is None or new_rmse < saved_rmse
        )
        if promoted:
            self.promote(nodes_df)
        return ModelComparison(saved_rmse, new_rmse, promoted)
