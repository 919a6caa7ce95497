"""A linear regression baseline for the random forest price model."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, avg, col, covar_pop, lit

from lotwise.models.features import FEATURES, LABEL

_COLLINEARITY_TOLERANCE = 1e-12


@dataclass(frozen=True)
class LinearFormula:
    """Regression coefficients: the intercept in dollars and slopes in dollars per feature unit."""

    intercept: float
    slopes: tuple[float, ...]

    def price(self) -> Column:
        terms = (col(feature) * slope for feature, slope in zip(FEATURES, self.slopes))
        return sum(terms, lit(self.intercept))


def fit_least_squares(train_df: DataFrame) -> LinearFormula | None:
    """Fit ordinary least squares from means and covariances computed in a single pass.

    Return None if the solution isn't unique, whereas MLlib's regression would silently pick one.
    """
    columns = (*FEATURES, LABEL)
    means, covariances = train_df.agg(
        array(*[avg(column) for column in columns]),
        array(
            *[covar_pop(feature, column) for feature in FEATURES for column in columns]
        ),
    ).first()
    cov_matrix = np.array(covariances, dtype=float).reshape(len(FEATURES), len(columns))
    stddevs = np.sqrt(cov_matrix.diagonal())
    if not np.isfinite(cov_matrix).all() or not stddevs.all():
        return None
    correlation = cov_matrix[:, :-1] / np.outer(stddevs, stddevs)
    if np.linalg.eigvalsh(correlation).min() < _COLLINEARITY_TOLERANCE:
        return None
    slopes = np.linalg.solve(correlation, cov_matrix[:, -1] / stddevs) / stddevs
    return LinearFormula(float(means[-1] - slopes @ means[:-1]), tuple(slopes.tolist()))
