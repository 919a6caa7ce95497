"""Price prediction intervals using split conformal prediction (Lei et al., JASA 2018)."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, percentile_approx

from lotwise.models.features import TRAIN_BUCKETS, split_bucket
from lotwise.models.forest import ForestSettings, PriceModel, fit_forest
from lotwise.models.metrics import residual

_FIT_BUCKETS = TRAIN_BUCKETS * 5 // 8
# Considering all features at each split gives a closer fit, and therefore narrower intervals.
_SETTINGS = ForestSettings(max_depth=6, features_per_split="all")


@dataclass(frozen=True)
class IntervalModel:
    """A price model with lower and upper interval margins, as fractions of the predicted price."""

    model: PriceModel
    below: float
    above: float

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``low_price``, ``predicted_price`` and ``high_price``."""
        price = col("predicted_price")
        return self.model.predict(df).select(
            *df.columns,
            (price - self.below * _residual_scale()).alias("low_price"),
            price,
            (price + self.above * _residual_scale()).alias("high_price"),
        )


def fit_intervals(train_df: DataFrame, coverage: float = 0.9) -> IntervalModel:
    """Fit a forest on part of the data and calibrate the margins on the residuals of the rest.

    The lowest split bucket is always used for fitting, so the fit set is never empty. If the
    calibration set is empty, the margins are 0.
    """
    min_bucket = train_df.agg(F.min(split_bucket())).first()[0] or 0
    in_fit_set = split_bucket() < max(_FIT_BUCKETS, min_bucket + 1)
    model = fit_forest(train_df.filter(in_fit_set), _SETTINGS)
    tail_prob = (1 - coverage) / 2
    quantiles = percentile_approx(
        residual() / _residual_scale(), [tail_prob, 1 - tail_prob]
    )
    low, high = model.predict(train_df.filter(~in_fit_set)).agg(quantiles).first()[
        0
    ] or (0.0, 0.0)
    return IntervalModel(model, max(-low, 0.0), max(high, 0.0))


def _residual_scale() -> Column:
    return greatest(F.abs("predicted_price"), lit(1.0))
