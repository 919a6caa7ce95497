"""Test that merging sketches in groups (lanes) preserves error bounds and scan parallelism."""

from collections import Counter

import pytest

from lotwise.operators import sketches
from lotwise.operators.sketches import column_cuts, frequent_values
from lotwise.plans import quality, scoring


@pytest.fixture(autouse=True)
def several_tasks_per_lane(monkeypatch):
    monkeypatch.setattr(sketches, "_LANES", 3)


def test_column_cuts_handles_sorted_skewed_and_null_columns(spark, either_size):
    df = spark.range(0, 200_000, numPartitions=20)
    df = df.selectExpr("id", "if(id < 120000, 0, id) crowded", "double(NULL) missing")
    cuts = column_cuts(df, df.columns, bins=4, sketch_size=4096).first()
    assert cuts.row_count == 200_000 and cuts.missing is None
    assert cuts.id == pytest.approx([50_000, 100_000, 150_000], abs=600)
    assert cuts.crowded == [0, 0, pytest.approx(150_000, abs=600)]
    assert tuple(column_cuts(df.filter("id < 0"), ["id"], 4, 4096).first()) == (0, None)


def test_frequent_values_within_and_across_partitions(spark, either_size):
    key = """CASE WHEN id % 100 = 0 THEN 'spread' WHEN id % 101 = 1 THEN 'too rare'
                  WHEN id < 1100 THEN 'clustered' WHEN id % 3 > 0 THEN string(id) END key"""
    df = spark.range(0, 100_000, numPartitions=20).selectExpr(
        key, "string(NULL) missing"
    )
    counts = Counter(row.key for row in df.collect())
    actual = frequent_values(df, df.columns, 0.01).collect()
    assert sorted(actual) == [
        ("key", value, counts[value], 100_000) for value in ("clustered", "spread")
    ]


@pytest.mark.parametrize(
    "query", [scoring.approx_feature_bins, quality.approx_monthly_vehicles]
)
def test_sketches_preserve_scan_parallelism(spark, awkward_dir, query):
    plan = query(spark, awkward_dir)._jdf.queryExecution().executedPlan().toString()
    assert "Coalesce" not in plan and "_lane" in plan
