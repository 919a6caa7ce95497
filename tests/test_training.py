"""Test trained models using holdout accuracy, round trips and brute-force references."""

import math
from itertools import count, product

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql.functions import stddev_pop

from lotwise.models import intervals
from lotwise.models.boosting import fit_boosted_trees
from lotwise.models.features import (
    FEATURES,
    split_bucket,
    select_test_rows,
    select_train_rows,
)
from lotwise.models.forest import (
    PriceModel,
    feature_assembler,
    fit_forest,
    fit_parallelism,
)
from lotwise.models.linear import fit_least_squares
from lotwise.models.metrics import measure_rmse
from lotwise.models.rule_tree import THRESHOLD_STEPS
from lotwise.plans import shared_sql
from lotwise.plans.inputs import materialize_examples
from lotwise.sources.tables import create_small_df
from tests.compare import assert_same_rows, run_sql


def load_usable_rows(data_dir) -> pd.DataFrame:
    columns, rows = run_sql(data_dir, f"SELECT * FROM {shared_sql.EXAMPLES}")
    return pd.DataFrame(rows, columns=[name for name, _ in columns])


def error(prices, predicted) -> float:
    return math.sqrt(((prices - predicted) ** 2).mean())


@pytest.fixture(scope="module")
def listings(sample_dir):
    return load_usable_rows(sample_dir)


@pytest.fixture(scope="module")
def train(listings):
    return listings[listings.split == "train"]


@pytest.fixture(scope="module")
def held_out(listings):
    return listings[listings.split == "test"]


@pytest.fixture(scope="module")
def good_enough(train, held_out):
    """Return an RMSE threshold well below the baseline of always predicting the mean."""
    return 0.7 * error(held_out.askprice, train.askprice.mean())


@pytest.fixture(scope="module")
def stored(spark, sample_dir):
    return materialize_examples(spark, sample_dir)


@pytest.fixture(scope="module")
def forest(stored):
    return fit_forest(select_train_rows(stored))


def test_forest_is_independent_of_partitioning(stored, forest):
    refitted_forest = fit_forest(select_train_rows(stored.repartition(5)))
    assert_same_rows(refitted_forest.predict(stored), forest.predict(stored))


def fit_on_rows(train_df, estimator) -> PriceModel:
    pipeline = Pipeline(stages=[feature_assembler(), estimator.setLabelCol("askprice")])
    return PriceModel(pipeline.fit(train_df))


def make_synthetic_cars(spark, num_rows, mileage_expr, msrp_expr, price_expr):
    return spark.range(num_rows).selectExpr(
        "string(id) AS vin",
        f"double({mileage_expr}) AS mileage",
        f"double({msrp_expr}) AS msrp",
        "pmod(hash(id, 3), 90) AS days_on_market",
        f"{price_expr} + pmod(hash(id, 4), 500) AS askprice",
    )


@pytest.mark.parametrize(
    "mileage, msrp, price",
    [
        (
            "pmod(hash(id), 150000)",
            "1000 * if(id % 100 = 0, 250, 25 + id % 10)",
            "0.8 * msrp",
        ),
        (
            "100000 + id % 1000",
            "25000 + pmod(hash(id), 9000)",
            "30 * (101500 - mileage)",
        ),
    ],
    ids=["a_rare_list_price", "a_narrow_range_of_mileage"],
)
def test_tree_models_preserve_feature_resolution(spark, mileage, msrp, price):
    cars_df = make_synthetic_cars(spark, 20_000, mileage, msrp, price)
    baseline_rmse = cars_df.agg(stddev_pop("askprice")).first()[0]
    model = fit_forest(cars_df)
    reference_model = fit_on_rows(cars_df, RandomForestRegressor(seed=42))
    assert measure_rmse(model.predict(cars_df)) < 0.7 * baseline_rmse
    assert (
        measure_rmse(fit_boosted_trees(cars_df, num_trees=2).predict(cars_df))
        < 0.7 * baseline_rmse
    )
    assert model.importances() == pytest.approx(reference_model.importances(), abs=0.15)


def test_forest_accuracy_is_comparable_to_mllib_reference(stored, forest):
    reference_model = fit_on_rows(
        select_train_rows(stored), RandomForestRegressor(seed=42)
    )
    test_df = select_test_rows(stored)
    assert measure_rmse(forest.predict(test_df)) < 1.15 * measure_rmse(
        reference_model.predict(test_df)
    )
    assert forest.importances() == pytest.approx(reference_model.importances(), abs=0.1)


def make_random_listings(spark, num_rows: int):
    feature_exprs = [
        f"double(pmod(xxhash64(id, '{name}'), 1000)) {name}" for name in FEATURES
    ]
    price_expr = "2000 + msrp - mileage askprice"
    return spark.range(num_rows).selectExpr(
        "string(id) vin", *feature_exprs, price_expr
    )


def test_fit_parallelism_decreases_with_row_count():
    assert [
        fit_parallelism(num_rows) for num_rows in (0, 1000, 8_000_000, 10**9)
    ] == [3, 3, 2, 1]


@pytest.mark.parametrize("lowest_draw", [0, 60])
def test_prediction_intervals_are_calibrated_on_held_out_rows(
    stored, monkeypatch, lowest_draw
):
    train_dfs = []
    calibration_dfs = []
    predict = PriceModel.predict
    monkeypatch.setattr(
        intervals,
        "fit_forest",
        lambda *args: train_dfs.append(args[0]) or fit_forest(*args),
    )
    monkeypatch.setattr(
        PriceModel,
        "predict",
        lambda *args: calibration_dfs.append(args[1]) or predict(*args),
    )
    input_df = select_train_rows(stored).where(split_bucket() >= lowest_draw)
    assert intervals.fit_intervals(input_df).model.is_trained
    assert_same_rows(train_dfs[-1].union(calibration_dfs[-1]), input_df)


@pytest.mark.parametrize("days", [lambda n: 7, lambda n: 3 * n + n * n])
def test_least_squares_returns_none_for_rank_deficient_features(spark, days):
    rows = [(n * 0.1, float(n * n), days(n), float(n % 5)) for n in range(50)]
    schema = "mileage double, msrp double, days_on_market int, askprice double"
    assert fit_least_squares(create_small_df(spark, rows, schema)) is None


def brute_force_tree(df, node_id=1):
    def squared_error(prices):
        return ((prices - prices.mean()) ** 2).sum()

    splits, prices = [], df.askprice.to_numpy()
    for feature, step in THRESHOLD_STEPS.items() if node_id < 32 else ():
        values = df[feature].to_numpy()
        for threshold in count(math.floor(values.min() / step) * step, step):
            left_mask = values <= threshold
            if (~left_mask).sum() < 10:
                break
            if left_mask.sum() >= 10:
                gain = (
                    squared_error(prices)
                    - squared_error(prices[left_mask])
                    - squared_error(prices[~left_mask])
                )
                splits += [(gain, feature, float(threshold))] * bool(gain > 1)
    if not splits:
        return [(node_id, len(df), prices.mean(), None, None)]
    _, feature, threshold = next(
        s for s in splits if s[0] >= max(splits)[0] * (1 - 1e-9)
    )
    return [
        (node_id, len(df), prices.mean(), feature, threshold),
        *brute_force_tree(df[df[feature] <= threshold], 2 * node_id),
        *brute_force_tree(df[df[feature] > threshold], 2 * node_id + 1),
    ]
