"""Price model monitoring: prediction errors, data drift and sensitivity analysis."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    expr,
    inline,
    isnotnull,
    lit,
    log,
    posexplode,
    rint,
    stack,
    struct,
    try_divide,
    when,
)

from lotwise.functions.numbers import bucketize, is_finite
from lotwise.models.features import (
    FEATURES,
    LABEL,
    select_test_rows,
    assign_split,
    select_train_rows,
)
from lotwise.models.metrics import residual, rmse
from lotwise.models.node_forest import NodeForest
from lotwise.operators.dedup import min_row_per_key
from lotwise.operators.nearest import NearestLookup
from lotwise.operators.ordered import value_positions
from lotwise.operators.sketches import column_cuts
from lotwise.sources.tables import create_small_df

SEGMENT_WIDTHS = {"mileage": 10_000, "msrp": 10_000, "days_on_market": 30}

_MAX_SEGMENT = 20
_MONITORED_COLUMNS = (*FEATURES, LABEL)
_MIN_SHARE = 0.0001


def compute_segment_residuals(scored: DataFrame) -> DataFrame:
    """Compute the bias and RMSE of stored predictions for each band of each feature."""
    segments = [
        struct(
            lit(name).alias("feature"),
            bucketize(name, width, _MAX_SEGMENT).alias("band"),
        )
        for name, width in SEGMENT_WIDTHS.items()
    ]
    return (
        scored.filter(is_finite(LABEL, "predicted_price"))
        .select(inline(array(*segments)), LABEL, "predicted_price")
        .groupBy("feature", "band")
        .agg(
            count("*").alias("row_count"),
            avg(residual()).alias("avg_residual"),
            rmse().alias("rmse"),
            avg((residual() > 0).cast("int")).alias("overpriced_share"),
        )
    )


def compute_drift(old: DataFrame, new: DataFrame, num_bins: int = 10) -> DataFrame:
    """Compute the population stability index (PSI) of each feature and the label.

    Bin boundaries are the quantiles of ``old``, deciles by default.
    """
    old_values = _unpivot_monitored_columns(old)
    bin_index = coalesce(
        *[
            when(col("column_name") == name, _bin_index(cut_points))
            for name, cut_points in _compute_exact_cut_points(
                old_values, num_bins
            ).items()
        ]
    )
    combined = (
        old_values.selectExpr("*", "value AS old")
        .unionByName(
            _unpivot_monitored_columns(new).selectExpr("*", "value AS new"),
            allowMissingColumns=True,
        )
        .unionByName(
            create_small_df(
                old.sparkSession, zip(_MONITORED_COLUMNS), "column_name string"
            ),
            allowMissingColumns=True,
        )
    )
    binned = combined.groupBy("column_name", bin_index).agg(
        *[count(name).alias(f"{name}_rows") for name in ("old", "new")],
        *[F.sum(name).alias(f"{name}_total") for name in ("old", "new")],
    )
    old_share = _floored_share("old_rows")
    new_share = _floored_share("new_rows")
    return (
        binned.withColumn("shift", (new_share - old_share) * log(new_share / old_share))
        .groupBy("column_name")
        .agg(
            F.sum("old_rows").alias("old_count"),
            F.sum("new_rows").alias("new_count"),
            try_divide(F.sum("old_total"), F.sum("old_rows")).alias("old_mean"),
            try_divide(F.sum("new_total"), F.sum("new_rows")).alias("new_mean"),
            F.sum("shift").alias("psi"),
        )
    )


def estimate_feature_bins(
    train: DataFrame, num_bins: int = 32, sketch_size: int = 16_384
) -> DataFrame:
    """Estimate the cut points that divide each feature into equal-frequency bins."""
    return (
        column_cuts(train, FEATURES, num_bins, sketch_size)
        .unpivot("row_count", list(FEATURES), "feature", "cuts")
        .select("feature", "row_count", posexplode("cuts").alias("place", "cut_value"))
        .selectExpr(
            "feature", "place + 1 AS cut_no", "row_count AS value_count", "cut_value"
        )
    )


def simulate_price_scenarios(
    cleaned: DataFrame,
    forest: NodeForest,
    extra_miles: Sequence[int] = (0, 5000, 10_000, 25_000, 50_000),
    extra_days: Sequence[int] = (0, 30, 90),
) -> DataFrame:
    """Predict the inventory's mean price and maximum loss with extra miles and days unsold."""
    scenarios = list(product(extra_miles, extra_days))
    scenario_cols = ["extra_miles", "extra_days"]
    stacked_scenarios = stack(
        lit(len(scenarios)), *[lit(n) for pair in scenarios for n in pair]
    )
    baseline = forest.predict(
        cleaned.filter(is_finite(*FEATURES)).select(*FEATURES), "price_today"
    )
    adjusted = baseline.select(
        "*", stacked_scenarios.alias(*scenario_cols)
    ).withColumns(
        {
            "mileage": col("mileage") + col("extra_miles"),
            "days_on_market": col("days_on_market") + col("extra_days"),
        }
    )
    scenario_rows = create_small_df(
        cleaned.sparkSession, scenarios, "extra_miles int, extra_days int"
    )
    return (
        forest.predict(adjusted)
        .unionByName(scenario_rows, allowMissingColumns=True)
        .groupBy(*scenario_cols)
        .agg(
            count("mileage").alias("listing_count"),
            avg("predicted_price").alias("avg_price"),
            F.max(col("price_today") - col("predicted_price")).alias("max_loss"),
        )
    )


def compute_lookup_errors(scored: DataFrame) -> DataFrame:
    """Compute test set errors for the 'model', a 'mean' baseline and the mileage 'lookup'."""
    listings = scored.filter(is_finite("mileage", LABEL, "predicted_price")).withColumn(
        "split", assign_split()
    )
    train = select_train_rows(listings)
    served_cars = train.select(
        rint("mileage").alias("mileage"), "vin", "predicted_price"
    )
    lookup = NearestLookup(
        min_row_per_key(served_cars, ["mileage"], ["vin"]).drop("vin"), "mileage"
    )
    estimates = lookup.join(select_test_rows(listings), "mileage", "car").select(
        LABEL,
        col("predicted_price").alias("model"),
        lit(train.agg(avg(LABEL)).first()[0]).cast("double").alias("mean"),
        col("car.predicted_price").alias("lookup"),
    )
    return (
        estimates.filter(isnotnull("mean"))
        .unpivot(LABEL, ["model", "mean", "lookup"], "method", "predicted_price")
        .groupBy("method")
        .agg(
            count("*").alias("test_rows"),
            rmse().alias("rmse"),
            avg(F.abs(residual())).alias("mae"),
        )
    )


def _unpivot_monitored_columns(df: DataFrame) -> DataFrame:
    """Unpivot the monitored columns to one row per finite value."""
    column_structs = [
        struct(lit(name).alias("column_name"), col(name).cast("double").alias("value"))
        for name in _MONITORED_COLUMNS
    ]
    return df.select(inline(array(*column_structs))).filter(is_finite("value"))


def _compute_exact_cut_points(
    values: DataFrame, num_bins: int
) -> dict[str, list[float]]:
    """Compute up to ``num_bins - 1`` equal-frequency cut points for each monitored column."""
    # A value is a cut point if the cumulative row share crosses a multiple of 1 / num_bins at it.
    end_bin_expr = f"least(last_place * {num_bins} div group_size, {num_bins - 1})"
    start_bin_expr = f"(first_place - 1) * {num_bins} div group_size"
    cut_rows = (
        value_positions(values, ["column_name"], "value")
        .filter(f"{end_bin_expr} > {start_bin_expr}")
        .collect()
    )
    return {
        name: [row.value for row in cut_rows if row.column_name == name]
        for name in _MONITORED_COLUMNS
    }


def _bin_index(cut_points: Sequence[float]) -> Column:
    return expr(" + ".join(["0", *[f"int(value > {cut!r}D)" for cut in cut_points]]))


def _floored_share(count_col: str) -> Column:
    share = try_divide(
        count_col, F.sum(count_col).over(Window.partitionBy("column_name"))
    )
    return when(share < _MIN_SHARE, _MIN_SHARE).otherwise(share)
