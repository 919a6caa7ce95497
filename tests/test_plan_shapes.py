"""Test the physical plan properties that keep queries fast on large tables."""

import re

import pytest

from lotwise.operators import ordered
from lotwise.plans import market, quotes, scoring
from lotwise.plans.inputs import load_cleaned_listings

CROSS_JOIN_PATTERN = re.compile("CartesianProduct|NestedLoopJoin")
PYTHON_EXEC_PATTERN = re.compile("EvalPython|InArrow|InPandas")


@pytest.fixture
def plan_of(spark, sample_dir, capsys):
    def explain_query(query):
        query(spark, sample_dir).explain()
        return capsys.readouterr().out

    return explain_query


def count_shuffles(plan):
    return len(re.findall(r"\bExchange ", plan))


def test_cleaning_partially_aggregates_by_vin_before_single_shuffle(plan_of):
    plan = plan_of(load_cleaned_listings)
    assert count_shuffles(plan) == 1
    assert plan.index("Exchange") < plan.index("partial_min")


def test_single_request_avoids_shuffle(plan_of):
    plan = plan_of(quotes.nearest_listing)
    assert count_shuffles(plan) == 0 and "TakeOrderedAndProject" in plan
    assert "PushedFilters: [IsNotNull" in plan
    assert (
        "ReadSchema: struct<vin:string,mileage:bigint,predicted_price:double>" in plan
    )


def test_ordered_scan_shuffles_rows_once(spark, plan_of, as_if_large, monkeypatch):
    materialized_dfs = []
    materialize = ordered.materialize
    monkeypatch.setattr(
        ordered,
        "materialize",
        lambda df: materialized_dfs.append(df) or materialize(df),
    )
    input_df = spark.range(1000).selectExpr("id % 3 AS key", "id")
    plan = plan_of(
        lambda *_: ordered.ordered_scan(
            input_df, ["key"], ["id"], place=ordered.position()
        )
    )
    assert [count_shuffles(plan_of(lambda *_: df)) for df in materialized_dfs] == [0]
    assert (
        count_shuffles(plan[: plan.index("BroadcastExchange")]) == 1
        and "from_json" not in plan
    )


def test_best_deals_applies_top_ten_limit_before_shuffle(plan_of):
    plan = plan_of(market.best_deals)
    assert plan.index("Exchange") < plan.index("row_number(), 10, Partial")


@pytest.mark.parametrize(
    "query", [quotes.quote_prices, quotes.quote_from_saved_model, scoring.forest_score]
)
def test_pricing_avoids_python_udfs_and_sort_merge_joins(plan_of, query):
    plan = plan_of(query)
    assert not PYTHON_EXEC_PATTERN.search(plan) and "SortMergeJoin" not in plan


@pytest.mark.parametrize(
    "query",
    [
        quotes.quote_prices,
        quotes.quote_comparables,
        quotes.quote_by_all_features,
        quotes.quote_market_position,
        quotes.quote_better_buy,
    ],
)
def test_quote_queries_avoid_cross_joins(plan_of, either_size, query):
    assert not CROSS_JOIN_PATTERN.search(plan_of(query))
