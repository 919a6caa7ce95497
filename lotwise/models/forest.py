"""Random forest regression for predicting listing prices."""

import math
from dataclasses import dataclass, field

from pyspark.ml import Pipeline, PipelineModel, Transformer
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, when, xxhash64

from lotwise.functions.numbers import is_finite
from lotwise.models.features import FEATURES, LABEL, SEED

_MAX_ROWS_PER_TASK = 2_000_000
_MAX_CONCURRENT_FITS = 3
_MAX_CACHED_ROWS = 16_000_000
# For deeper trees, cache each row's node IDs instead of traversing from the root at every level.
_MAX_TRAVERSAL_DEPTH = 5


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters. Each tree is trained on its own bootstrap sample."""

    num_trees: int = 20
    max_depth: int = 5
    max_bins: int = 32
    features_per_split: str = "onethird"
    seed: int = SEED


DEFAULT_FOREST = ForestSettings()


@dataclass(frozen=True)
class PriceModel:
    """A fitted MLlib pipeline: feature assembly, a tree ensemble and prediction clipping.

    A model fitted on empty data has no stages, predicts null and cannot be saved.
    """

    pipeline: PipelineModel = field(default_factory=lambda: PipelineModel([]))

    @property
    def is_trained(self) -> bool:
        return bool(self.pipeline.stages)

    @property
    def trees(self) -> Transformer:
        return self.pipeline.stages[1]

    @property
    def price_range(self) -> Transformer:
        """The transformer that clips ``prediction`` to the price range of the training data."""
        return PipelineModel(self.pipeline.stages[2:])

    @classmethod
    def load(cls, path: str) -> "PriceModel":
        """Load a saved model. The folder is self-contained and includes the feature order."""
        return cls(PipelineModel.load(path))

    def save(self, path: str) -> None:
        """Save the model, overwriting any existing model at the path."""
        if not self.is_trained:
            raise ValueError(
                "a model that has learned nothing must not replace a saved one"
            )
        self.pipeline.write().overwrite().save(path)

    def predict(self, df: DataFrame, output_col: str = "predicted_price") -> DataFrame:
        """Add predicted prices in one pass; null where a feature is missing or not finite."""
        if not self.is_trained:
            return df.withColumn(output_col, lit(None).cast("double"))
        has_valid_features = col("_priceable")
        input_df = df.select(
            struct("*").alias("_row"), is_finite(*FEATURES).alias("_priceable")
        )
        input_df = input_df.withColumns(
            {
                f: when(has_valid_features, col(f"_row.{f}")).otherwise(0.0)
                for f in FEATURES
            }
        )
        scored_df = self.pipeline.transform(input_df)
        return scored_df.select(
            "_row.*", when(has_valid_features, col("prediction")).alias(output_col)
        )

    def importances(self) -> dict[str, float]:
        """Return each feature's importance: its share of error reduction, averaged over trees."""
        if not self.is_trained:
            return dict.fromkeys(FEATURES, 0.0)
        feature_importances = self.trees.featureImportances.toArray().tolist()
        return dict(zip(FEATURES, feature_importances, strict=True))


def feature_assembler(columns: tuple[str, ...] = FEATURES) -> VectorAssembler:
    """Create an assembler that combines the columns, unscaled and in order, into ``features``."""
    return VectorAssembler(inputCols=list(columns), outputCol="features")


def fit_forest(
    train_df: DataFrame, settings: ForestSettings = DEFAULT_FOREST
) -> PriceModel:
    """Fit a random forest to asking prices. ``train_df`` is read twice, so materialize it first."""
    estimator = RandomForestRegressor(
        numTrees=settings.num_trees,
        maxDepth=settings.max_depth,
        maxBins=settings.max_bins,
        featureSubsetStrategy=settings.features_per_split,
        seed=settings.seed,
        cacheNodeIds=settings.max_depth > _MAX_TRAVERSAL_DEPTH,
        checkpointInterval=-1,
    )
    return fit_trees(train_df, estimator)


def fit_trees(
    train_df: DataFrame, estimator: RandomForestRegressor | GBTRegressor
) -> PriceModel:
    """Fit an MLlib tree ensemble on all input rows.

    MLlib's sampling depends on row position, so rows are partitioned and sorted by a content hash,
    with the partition count derived from the row count. The same rows then produce the same model
    regardless of input order or partitioning. On tiny inputs a tree can get an empty sample and
    predict 0, so the last stage clips predictions to the price range of the training data.
    """
    df = train_df.select(
        *[name for name in ("vin", *FEATURES, LABEL) if name in train_df.columns]
    )
    num_rows, min_price, max_price = df.agg(
        count("*"), F.min(LABEL), F.max(LABEL)
    ).first()
    if num_rows == 0:
        return PriceModel()
    partitioned_df = (
        df.select(xxhash64(*df.columns).alias("place"), *FEATURES, LABEL)
        .repartition(training_partitions(num_rows), "place")
        .sortWithinPartitions("place", *FEATURES, LABEL)
    )
    clip_expr = f"least(greatest(prediction, {float(min_price)!r}D), {float(max_price)!r}D) AS prediction"
    clip_stage = SQLTransformer(
        statement=f"SELECT * EXCEPT (prediction), {clip_expr} FROM __THIS__"
    )
    stages = [feature_assembler(), estimator.setLabelCol(LABEL), clip_stage]
    return PriceModel(Pipeline(stages=stages).fit(partitioned_df))


def training_partitions(num_rows: int) -> int:
    """Choose a partition count, low for small inputs as each task sends statistics per tree level."""
    return math.ceil(max(math.sqrt(num_rows) / 128, num_rows / _MAX_ROWS_PER_TASK))


def fit_parallelism(num_rows: int) -> int:
    """Return how many forests to fit concurrently, given ``num_rows`` training rows each.

    Small fits leave cores idle. MLlib caches hundreds of bytes per row, so concurrent large fits
    would evict each other's cached data and reread it from disk at every tree level.
    """
    return max(1, min(_MAX_CONCURRENT_FITS, _MAX_CACHED_ROWS // max(num_rows, 1)))
