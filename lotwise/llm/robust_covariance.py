"""Minimum covariance determinant (MCD) estimates for many groups at once, over all their rows.

The estimate is the mean and covariance of the most concentrated subset of a group's points. It is
found by the concentration steps (C-steps) of Rousseeuw and Van Driessen (1999), starting from the
points nearest to the group's median: keep the points closest under the current estimate, refit,
and repeat while the determinant decreases.

Each step is one aggregation. Tasks sum the points' moments in narrow distance buckets (``ring``),
and a group's next estimate is computed from a few hundred bucket sums, so no task ever holds a
whole group in memory.
"""

import math
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, floor, log2

from lotwise.operators.joins import lookup_join
from lotwise.scratch import materialize
from lotwise.session import register_pickle_by_value

register_pickle_by_value(__name__)

_ESTIMATE_SCHEMA = (
    "group bigint, center array<double>, whitening array<double>, log_det double"
)
_RINGS_PER_DOUBLING = 16
_CONVERGENCE_TOLERANCE = 1e-3


def fit_mcd(
    points: DataFrame, dimensions: int, support: float, least_spread: float
) -> DataFrame:
    """Estimate ``center``, ``whitening`` and ``log_det`` per ``group`` of finite vectors ``x``.

    ``support`` is the fraction of points used for the estimate. The covariance is scaled to be
    consistent for normal data, and ``least_spread`` squared is added to its diagonal, so that it
    stays invertible when most points share a value in one coordinate. ``whitening`` is the inverse
    of its Cholesky factor, in row-major order. ``points`` is read once per step, so it should be
    materialized.
    """
    moments = [
        "count(*) n",
        f"array({', '.join(f'sum(x[{i}])' for i in range(dimensions))}) sums",
        f"array({', '.join(f'sum(x[{i}] * x[{j}])' for i, j in _upper_triangle_indices(dimensions))}) products",
        "first(log_det) log_det",
    ]
    bucket = floor(
        _RINGS_PER_DOUBLING * log2(squared_distance(dimensions) + 1e-3)
    ).alias("ring")
    scale = support / chi2_cdf(chi2_quantile(support, dimensions), dimensions + 2)

    def run_c_step(buckets: pa.Table) -> pa.Table:
        center, covariance = _trimmed_moments(
            buckets.sort_by("ring"), support, dimensions
        )
        factor = np.linalg.cholesky(
            scale * covariance + least_spread**2 * np.eye(dimensions)
        )
        log_det = 2 * float(np.log(factor.diagonal()).sum())
        return pa.table(
            {
                "group": buckets["group"][:1],
                "center": [center],
                "whitening": [np.linalg.inv(factor).ravel()],
                "log_det": [log_det],
                "settled": [
                    buckets["log_det"][0].as_py() - log_det < _CONVERGENCE_TOLERANCE
                ],
            }
        )

    active = _initial_estimate(points, dimensions, least_spread)
    converged = None
    while True:
        buckets = lookup_join(points, active, ["group"], "inner").groupBy(
            "group", bucket
        )
        buckets = buckets.agg(*map(expr, moments)).groupBy("group")
        estimates = materialize(
            buckets.applyInArrow(run_c_step, f"{_ESTIMATE_SCHEMA}, settled boolean")
        )
        done = estimates.filter("settled")
        active = estimates.filter("NOT settled")
        converged = converged.union(done) if converged else done
        if active.isEmpty():
            return converged.drop("settled")


def squared_distance(dimensions: int) -> Column:
    """Return the squared Mahalanobis distance of ``x`` under the estimate in the same row."""
    offsets = [f"(x[{j}] - center[{j}])" for j in range(dimensions)]
    rows = [
        " + ".join(
            f"whitening[{i * dimensions + j}] * {offsets[j]}" for j in range(i + 1)
        )
        for i in range(dimensions)
    ]
    return expr(" + ".join(f"pow({row}, 2)" for row in rows))


def chi2_cdf(value: float, dof: int) -> float:
    """Compute the chi-squared CDF using the series expansion of the incomplete gamma function."""
    shape, half = dof / 2, value / 2
    powers = (shape + step for step in range(int(2 * half) + 60))
    return sum(math.exp(a * math.log(half) - half - math.lgamma(a + 1)) for a in powers)


def chi2_quantile(probability: float, dof: int) -> float:
    """Invert ``chi2_cdf`` by bisection."""
    low, high = 0.0, 200.0 + 4 * dof
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (
            (middle, high) if chi2_cdf(middle, dof) < probability else (low, middle)
        )
    return high


def _initial_estimate(
    points: DataFrame, dimensions: int, least_spread: float
) -> DataFrame:
    """Build a diagonal initial estimate. The IQR of normal data is 1.349 standard deviations."""
    probabilities = "array(0.25, 0.5, 0.75)"
    quartiles = [
        f"percentile_approx(x[{i}], {probabilities}) q{i}" for i in range(dimensions)
    ]
    whitening = [
        (
            f"1 / hypot((q{i}[2] - q{i}[0]) / 1.349D, {least_spread!r}D)"
            if i == j
            else "0D"
        )
        for i in range(dimensions)
        for j in range(dimensions)
    ]
    return (
        points.groupBy("group")
        .agg(*map(expr, quartiles))
        .selectExpr(
            "group",
            f"array({', '.join(f'q{i}[1]' for i in range(dimensions))}) center",
            f"array({', '.join(whitening)}) whitening",
            "double('inf') log_det",
        )
    )


def _trimmed_moments(
    buckets: pa.Table, support: float, dimensions: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the mean and covariance of the closest ``support`` fraction of points.

    The bucket at the cutoff gets a fractional weight, so ties are treated equally.
    """
    counts = buckets["n"].to_numpy()
    n_support = math.ceil(support * counts.sum())
    weights = (
        np.clip((n_support - (np.cumsum(counts) - counts)) / counts, 0, 1) / n_support
    )
    center = weights @ np.array(buckets["sums"].to_pylist())
    rows, columns = zip(*_upper_triangle_indices(dimensions), strict=True)
    second_moment = np.zeros((dimensions, dimensions))
    products = np.array(buckets["products"].to_pylist())
    second_moment[rows, columns] = second_moment[columns, rows] = weights @ products
    return center, second_moment - np.outer(center, center)


def _upper_triangle_indices(dimensions: int) -> list[tuple[int, int]]:
    return list(combinations_with_replacement(range(dimensions), 2))
