"""Gradient-boosted trees as an alternative to the random forest."""

from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame

from lotwise.models.features import SEED
from lotwise.models.forest import PriceModel, fit_trees


def fit_boosted_trees(
    train_df: DataFrame, num_trees: int = 20, max_depth: int = 5
) -> PriceModel:
    """Fit boosted trees with squared loss. ``train_df`` is read twice, so materialize it first."""
    estimator = GBTRegressor(
        lossType="squared", maxIter=num_trees, maxDepth=max_depth, seed=SEED
    )
    return fit_trees(train_df, estimator)
