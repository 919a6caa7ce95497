"""Test the generic operators against brute-force references on skewed random data."""

import math
import random
import statistics
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import groupby

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, repeat, spark_partition_id

from lotwise.operators import ordered
from lotwise.operators.bins import with_bin
from lotwise.operators.box_tree import BoxTree
from lotwise.operators.dedup import max_row_per_key, min_row_per_key
from lotwise.operators.joins import BROADCAST_SETTING, lookup_join
from lotwise.operators.nearest import NearestLookup
from lotwise.operators.nearest_point import nearest_point_join
from lotwise.operators.peer_sweep import sum_preceding_lower_weights
from lotwise.operators.peers import compute_peer_stats
from lotwise.operators.runs import value_runs
from lotwise.operators.sketches import frequent_values
from lotwise.operators.spans import daily_totals
from lotwise.operators.trimming import find_sigma_clip_outliers
from lotwise.sources.tables import create_small_df
from tests.compare import assert_same_rows
from tests.conftest import session_settings


@pytest.fixture
def rng():
    return random.Random(7)


def skewed_key(rng):
    return rng.choice(["hot", "hot", None, f"k{rng.randrange(40)}"])


def test_min_and_max_row_per_key_order_nulls_first_and_nan_last(spark):
    rows = [
        ("a", None, 1),
        ("a", 1.0, 2),
        ("a", math.nan, 3),
        (None, 5.0, 5),
        (None, 5.0, 4),
    ]
    df = create_small_df(spark, rows, "key string, value double, other int")
    assert_same_rows(min_row_per_key(df, ["key"], ["value"]), [rows[0], rows[4]])
    assert_same_rows(max_row_per_key(df, ["key"], ["value"]), [rows[2], rows[3]])


@pytest.mark.parametrize(
    "settings, shuffled",
    [
        ({}, False),
        ({BROADCAST_SETTING: "100000"}, True),
        ({"spark.sql.autoBroadcastJoinThreshold": "-1"}, True),
    ],
)
def test_lookup_join_selects_strategy_by_uncompressed_size(
    spark, capsys, settings, shuffled
):
    lookup_df = spark.range(200).withColumn("text", repeat(lit("x"), 1000))
    with session_settings(spark, settings):
        lookup_join(spark.range(500), lookup_df, ["id"]).explain()
    assert ("SortMergeJoin" in capsys.readouterr().out) == shuffled


def test_lookup_join_distributes_hot_key_across_partitions(spark, as_if_large):
    df = create_small_df(
        spark, [("hot",)] * 4000 + [("rare",), (None,), ("absent",)], "key string"
    )
    lookup_df = create_small_df(
        spark, [("hot", 1), ("rare", 2), (None, 3)], "key string, value int"
    )
    joined_rows = (
        lookup_join(df, lookup_df, ["key"])
        .withColumn("task", spark_partition_id())
        .collect()
    )
    assert Counter(row.value for row in joined_rows) == {1: 4000, 2: 1, 3: 1, None: 1}
    assert max(Counter(row.task for row in joined_rows).values()) < 1200


@pytest.mark.parametrize("how", ["left", "inner", "left_semi"])
def test_lookup_join_matches_null_safe_join_on_skewed_keys(spark, as_if_large, how):
    df = spark.range(9000).selectExpr(
        "int(if(id % 3 = 0, NULL, id % 4000)) AS key", "id"
    )
    lookup_df = spark.range(6000).selectExpr(
        "nullif(id div 2, 7) AS key", "id AS value"
    )
    expected_df = df.join(
        lookup_df.toDF("other", "value"), expr("key <=> other"), how
    ).drop("other")
    assert_same_rows(lookup_join(df, lookup_df, ["key"], how), expected_df)


@pytest.mark.parametrize(
    "cut_in_bin_below, bins", [(True, [0, 0, 0, 1, 1, 2]), (False, [0, 1, 1, 1, 2, 2])]
)
def test_with_bin_assigns_boundary_values_to_configured_side(
    spark, cut_in_bin_below, bins
):
    df = create_small_df(
        spark, zip([-1.0, -0.0, 0.0, 1.0, 5.0, math.inf, None]), "x double"
    )
    binned_df = with_bin(df, "bin", "x", [5.0, 0.0, 5.0, math.inf], cut_in_bin_below)
    assert [row.bin for row in binned_df.collect()] == [*bins, None]


def test_ordered_scan_matches_window_functions(spark, rng, either_size):
    rows = [
        (skewed_key(rng), n, rng.randrange(9), n if rng.random() < 0.02 else None)
        for n in range(600)
    ]
    df = create_small_df(spark, rows, "key string, n int, amount int, mark int")
    actual_df = ordered.ordered_scan(
        df,
        ["key"],
        ["n"],
        place=ordered.position(),
        so_far=ordered.running_sum("amount"),
        total=ordered.group_sum("amount"),
        least=ordered.running_min(F.hash("mark")),
        before=ordered.previous_non_null("mark"),
        after=ordered.next_non_null("mark"),
    )
    window = "OVER (PARTITION BY key ORDER BY n)"
    expected_df = df.selectExpr(
        "*",
        f"row_number() {window}",
        f"sum(amount) {window}",
        "sum(amount) OVER (PARTITION BY key)",
        f"min(hash(mark)) {window}",
        f"lag(mark) IGNORE NULLS {window}",
        f"lead(mark) IGNORE NULLS {window}",
    )
    assert_same_rows(actual_df, expected_df)


def test_range_slices_split_hot_key(spark, as_if_large):
    df = create_small_df(spark, [("hot", n) for n in range(800)], "key string, n int")
    slice_sizes = Counter(
        row[-1] for row in ordered.assign_range_slices(df, ["key", "n"]).collect()
    )
    assert len(slice_sizes) >= 8 and max(slice_sizes.values()) < 200


def test_exact_median(spark, rng, either_size):
    rows = [
        (skewed_key(rng), float(rng.choice([5, rng.randrange(100)])))
        for _ in range(500)
    ]
    groups = defaultdict(list)
    for key, value in rows:
        groups[key].append(value)
    df = create_small_df(spark, rows, "key string, x double")
    medians_df = ordered.exact_median(df, ["key"], "x", "median")
    assert_same_rows(
        medians_df, [(key, statistics.median(values)) for key, values in groups.items()]
    )


def test_value_runs_span_slice_boundaries(spark, rng, as_if_large):
    values = [1] * 300 + [rng.randrange(2) for _ in range(100)] + [2] * 200
    df = create_small_df(spark, enumerate(values), "n int, v int").withColumn(
        "key", lit("k")
    )
    runs = value_runs(df, "key", ["n"], "v").orderBy("run_no").collect()
    expected = [(value, len(list(run))) for value, run in groupby(values)]
    assert [(run.v, run.run_length) for run in runs] == expected
    assert [run.next_start for run in runs] == [(run.n,) for run in runs[1:]] + [None]


@pytest.mark.parametrize("both_on_tie", [False, True])
@pytest.mark.parametrize("size", [1, 5000])
def test_nearest_lookup(spark, rng, either_size, size, both_on_tie):
    values = np.array(sorted(rng.sample(range(-3000, 30_000), size)))
    targets = (
        [0.0] * 100
        + [rng.randrange(-8000, 62_000) / 2 for _ in range(300)]
        + [-1e12, 1e12]
    )
    expected = [(None, None)]
    for target in targets:
        distances = np.abs(values - target)
        nearest = values[distances == distances.min()].tolist()
        expected += [
            (target, value) for value in (nearest if both_on_tie else nearest[:1])
        ]
    lookup = NearestLookup(
        create_small_df(spark, zip(values.tolist()), "x bigint"), "x"
    )
    probes_df = create_small_df(spark, zip([*targets, None]), "target double")
    matched_df = lookup.join(probes_df, "target", "hit", both_on_tie)
    assert_same_rows(matched_df.select("target", "hit.x"), expected)


def test_nearest_lookup_handles_extreme_doubles(spark, either_size):
    values = [-1.7e308, *map(float, range(600)), 1e308, 1.7e308]
    expected = {-1e308: -1.7e308, -1e307: 0.0, -0.0: 0.0, 1e307: 599.0, 9e307: 1e308}
    expected |= {1.3e308: 1e308, 1.4e308: 1.7e308, 1.79e308: 1.7e308}
    lookup = NearestLookup(create_small_df(spark, zip(values), "x double"), "x")
    matched_df = lookup.join(
        create_small_df(spark, zip(expected), "target double"), "target", "hit"
    )
    assert_same_rows(matched_df.select("target", "hit.x"), expected.items())


def make_edge_case_points(generator, count):
    points = generator.integers(0, 12, (count, 3)) * np.array([500.0, 100.0, 5.0])
    points[: count // 3, 0] = 0
    points[-1] = (999_999, -5, 3)
    return points


def brute_force_nearest(probes, points, weights):
    weighted_diffs = np.abs(probes[:, None] - points[None]) * weights
    distances = weighted_diffs[..., 0] + weighted_diffs[..., 1] + weighted_diffs[..., 2]
    return distances.min(axis=1), distances.argmin(axis=1)


DISTANT_POINTS = [(1e12, 0, 0), (0, 0, 1e11), (-7e4, 1e18, 0), (1e300, 5, 5)]


@pytest.mark.parametrize("count", [1, 2, 3, 100, 1025])
def test_box_tree_finds_nearest_point_and_breaks_ties_by_lowest_rank(count):
    generator = np.random.default_rng(count)
    weights = np.array([1.0, 5.0, 100.0])
    points = make_edge_case_points(generator, count)
    probes = np.vstack(
        [make_edge_case_points(generator, 300) + (250, 0, 0), DISTANT_POINTS]
    )
    actual = BoxTree.of_points(points.T, weights).nearest(probes.T)
    np.testing.assert_array_equal(actual, brute_force_nearest(probes, points, weights))


def test_nearest_point_join(spark, either_size):
    generator = np.random.default_rng(3)
    weights = {"x": 1.0, "y": 5.0, "z": 100.0}
    points = make_edge_case_points(generator, 1500)
    probes = np.vstack(
        [
            make_edge_case_points(generator, 400) + (250, 0, 0),
            [(0, 0, 0)] * 200,
            DISTANT_POINTS,
        ]
    )

    def to_df(coordinates):
        rows = [
            (point_id, *point) for point_id, point in enumerate(coordinates.tolist())
        ]
        return create_small_df(spark, rows, "id int, x double, y double, z double")

    matched_df = nearest_point_join(
        to_df(probes), to_df(points), weights, ["id"], rows_per_cell=60
    )
    distances, nearest_ids = brute_force_nearest(
        probes, points, np.array(list(weights.values()))
    )
    expected = zip(range(len(probes)), distances.tolist(), nearest_ids.tolist())
    assert_same_rows(matched_df.select("id", "distance", "point.id"), expected)
    assert (
        nearest_point_join(to_df(probes[:0]), to_df(points), weights, ["id"]).count()
        == 0
    )


def test_sum_preceding_lower_weights():
    generator = np.random.default_rng(1)
    offsets = generator.integers(0, 70, 400)
    weights = generator.integers(0, 4, 400)
    expected = [weights[:n][offsets[:n] < offsets[n]].sum() for n in range(400)]
    assert sum_preceding_lower_weights(offsets, weights).tolist() == expected


def test_compute_peer_stats(spark, rng, either_size):
    def random_position():
        return rng.choice([0, rng.randrange(-60, 60)])

    points = [(random_position(), float(rng.randrange(30))) for _ in range(900)]
    points += [(200, 1e300), (-(2**63), 1.0), (2**63 - 1, 2.0)]
    probe_positions = [random_position() + rng.choice([0, 0.5]) for _ in range(500)]
    probe_positions += [190, 189.5, 211, 1e300, -1e300, 2.0**63, -(2.0**63)]
    probes = [
        (probe_id, float(position), float(rng.choice([15, rng.randrange(32)])))
        for probe_id, position in enumerate(probe_positions)
    ]
    expected = []
    for probe_id, position, value in probes:
        peers = [
            v
            for p, v in points
            if math.ceil(position) - 10 <= p <= math.floor(position) + 10
        ]
        mean = statistics.fmean(peers) if peers else None
        expected.append((probe_id, len(peers), sum(v < value for v in peers), mean))
    stats_df = compute_peer_stats(
        create_small_df(spark, points, "position bigint, value double"),
        create_small_df(spark, probes, "id bigint, position double, value double"),
        reach=10,
    )
    assert_same_rows(stats_df, expected)


def test_daily_totals_preserve_precision_with_extreme_amount(spark, rng):
    def random_span():
        start = date(1969, 6, 1) + timedelta(rng.randrange(1500))
        duration = timedelta(rng.choice([0, 31, 32, rng.randrange(1100)]))
        return start, start + duration, rng.uniform(1, 9)

    rows = [random_span() for _ in range(60)] + [
        (date(1969, 1, 1), date(1969, 1, 2), 1e300)
    ]
    entries_by_day = defaultdict(list)
    for start, end, amount in rows:
        for day in (start + timedelta(n) for n in range((end - start).days + 1)):
            entries_by_day[day].append((1, day == start, day == end, amount))
    df = create_small_df(spark, rows, "a date, b date, amount double")
    expected = [
        (day, *map(sum, zip(*entries))) for day, entries in entries_by_day.items()
    ]
    assert_same_rows(daily_totals(df, "a", "b", "amount"), expected)


def reference_sigma_clip(values):
    remaining, pass_no = list(values), 0
    while True:
        pass_no += 1
        mean, threshold = statistics.mean(remaining), 3 * statistics.pstdev(remaining)
        outliers = {value for value in remaining if abs(value - mean) > threshold}
        if not outliers:
            return
        yield from ((value, pass_no) for value in remaining if value in outliers)
        remaining = [value for value in remaining if value not in outliers]


def test_sigma_clipping_iterates_until_every_band_converges(spark, rng):
    bands = [
        [rng.gauss(0, 1) for _ in range(300)] + [(-8.0) ** n for n in range(1, 7)],
        [0.1] * 50 + [7.0],
        [0.0] * 9 + [10.0],
        [4.0],
    ]
    rows = [(band, value) for band, values in enumerate(bands) for value in values]
    expected = [
        (band, *outlier)
        for band, values in enumerate(bands)
        for outlier in reference_sigma_clip(values)
    ]
    assert max(pass_no for *_, pass_no in expected) > 5
    df = create_small_df(spark, rows, "band int, x double")
    assert_same_rows(find_sigma_clip_outliers(df, "band", 5, "x", 3.0), expected)


def test_frequent_values_in_high_cardinality_column(spark, rng):
    values = [f"rare{n}" for n in range(8000)]
    values += ["a"] * 100 + ["b'\\"] * 901 + ["c"] * 99 + [None] * 900
    rng.shuffle(values)
    frequent_df = frequent_values(
        create_small_df(spark, zip(values), "x string"), ["x"], 0.01
    )
    assert_same_rows(frequent_df, [("x", "a", 100, 10_000), ("x", "b'\\", 901, 10_000)])
