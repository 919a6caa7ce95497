"""Error metrics comparing predicted prices with asking prices."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, stddev_pop

from lotwise.functions.columns import ColumnOrName, as_column
from lotwise.functions.numbers import is_finite, root_mean_square
from lotwise.models.features import LABEL, assign_split


def residual(prediction: ColumnOrName = "predicted_price") -> Column:
    """Return the asking price minus the predicted price."""
    return col(LABEL) - as_column(prediction)


def rmse(prediction: ColumnOrName = "predicted_price") -> Column:
    """Return an aggregate expression for the root mean squared error, ignoring null prices."""
    return root_mean_square(residual(prediction))


def measure_rmse(
    scored_df: DataFrame, prediction: ColumnOrName = "predicted_price"
) -> float | None:
    """Compute the root mean squared error of a DataFrame, or None if it has no scored rows."""
    return scored_df.agg(rmse(prediction)).first()[0]


def error_by_split(scored_df: DataFrame) -> DataFrame:
    """Return the RMSE of stored predictions per split, alongside a predict-the-mean baseline."""
    return (
        scored_df.filter(is_finite(LABEL, "predicted_price"))
        .groupBy(assign_split().alias("split"))
        .agg(
            count("*").alias("row_count"),
            rmse().alias("rmse"),
            stddev_pop(LABEL).alias("price_stddev"),
        )
    )
