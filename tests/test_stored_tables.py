"""Test the JDBC and Parquet storage backends for keyed tables."""

import math
import random
from datetime import date

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql.functions import col, spark_partition_id
from pyspark.sql.types import StructType

from lotwise.schemas import SERVED_CAR_SCHEMA
from lotwise.sources.filesystem import VersionLog
from lotwise.sources.jdbc import Database, JdbcTable, scratch_table
from lotwise.sources.keyed_table import KeyedTable
from lotwise.sources.tables import create_small_df
from tests.compare import assert_same_rows

KEY_VALUE_SCHEMA = "id string, value int"


def make_car(vin, stocknum="S", amount=1.5):
    return (
        vin,
        stocknum,
        date(1, 1, 1),
        date(2024, 2, 29),
        amount,
        amount,
        2**63 - 1,
        -3,
        amount,
    )


def make_cars_df(spark, *rows):
    return create_small_df(spark, rows, SERVED_CAR_SCHEMA.toDDL())


@pytest.fixture
def served(spark):
    with scratch_table(spark, SERVED_CAR_SCHEMA, "vin") as table:
        yield table


@pytest.fixture
def keyed(spark, tmp_path):
    return KeyedTable(spark, str(tmp_path), StructType.fromDDL(KEY_VALUE_SCHEMA), "id")


def test_jdbc_round_trip_preserves_edge_case_values(spark, served):
    vins = ["A", "a", "A ", "A  ", "A |", "A|", " A", "", " ", "O'Neil", "🚙", "A\n"]
    rows = [make_car(vin) for vin in vins] + [("bare", *[None] * 8)]
    rows += [
        make_car("long", "在" * 40_000),
        make_car("nan", "", math.nan),
        make_car("inf", None, -math.inf),
    ]
    rows += [
        make_car("max", amount=1.7976931348623157e308),
        make_car("min", amount=5e-324),
    ]
    served.replace(make_cars_df(spark, *rows))
    assert_same_rows(served.read(), rows)


def test_replace_overwrites_rows_and_preserves_key_constraint(spark, served):
    served.replace(make_cars_df(spark, make_car("old")))
    served.replace(make_cars_df(spark, make_car("new")))
    assert_same_rows(served.read(), [make_car("new")])
    with pytest.raises(Py4JJavaError, match="duplicate key"):
        served.execute(f"""INSERT INTO {served.name} ("vin") VALUES ('new')""")


def test_replace_evaluates_input_once(spark, served):
    row_counter = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            row_counter.add(len(batch))
            yield batch

    rows = [make_car(f"V{n}") for n in range(50)]
    served.replace(make_cars_df(spark, *rows).mapInArrow(count_rows, SERVED_CAR_SCHEMA))
    assert row_counter.value == served.read().count() == 50


def test_failed_replace_preserves_existing_rows(spark, served):
    served.replace(make_cars_df(spark, make_car("old")))
    with pytest.raises(Py4JJavaError, match="duplicate key"):
        served.replace(
            make_cars_df(spark, make_car("twice", "S1"), make_car("twice", "S2"))
        )
    assert_same_rows(served.read(), [make_car("old")])


def test_replace_deduplicates_rows_from_task_retries(spark, served, monkeypatch):
    append = JdbcTable._append
    monkeypatch.setattr(
        JdbcTable, "_append", lambda *args: (append(*args), append(*args))
    )
    rows = [make_car(f"V{n}") for n in range(5000)] + [make_car("odd", None, math.nan)]
    served.replace(make_cars_df(spark, *rows))
    assert_same_rows(served.read(), rows)
    with pytest.raises(Py4JJavaError, match="duplicate key"):
        served.replace(
            make_cars_df(spark, make_car("twice", "S1"), make_car("twice", "S2"))
        )


def test_upsert_is_idempotent_and_preserves_unmatched_rows(spark, served):
    served.replace(make_cars_df(spark, make_car("kept"), make_car("changed")))
    updates = [
        make_car("changed", None),
        make_car("kept "),
        *[make_car(f"new {n}") for n in range(5000)],
    ]
    for _ in range(2):
        served.upsert(make_cars_df(spark, *updates))
    assert_same_rows(served.read(), [make_car("kept"), *updates])


def test_parallel_read_returns_each_row_once(spark, served):
    rows = [make_car(f"V'{n}") for n in range(203)]
    served.replace(make_cars_df(spark, *rows))
    database = Database(served.database.url, connections=4, batch_size=10)
    actual_df = JdbcTable(spark, database, served.name, SERVED_CAR_SCHEMA, "vin").read()
    assert_same_rows(actual_df, rows)
    partition_sizes = [
        row[1] for row in actual_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sorted(partition_sizes) == [50, 51, 51, 51]


def test_upserts_and_deletes_match_dict_semantics(spark, keyed):
    rng = random.Random(2)
    expected = {f"k{n}": 0 for n in range(2000)}
    keyed.replace(create_small_df(spark, expected.items(), KEY_VALUE_SCHEMA))
    for step in range(18):
        keys = [
            None,
            *[f"k{n}" for n in rng.sample(range(4000), 3 if step < 9 else 900)],
        ]
        changes = {key: rng.choice([step, -1]) for key in keys}
        keyed.upsert(
            create_small_df(spark, changes.items(), KEY_VALUE_SCHEMA).coalesce(1),
            col("value") < 0,
        )
        expected = {
            key: value for key, value in {**expected, **changes}.items() if value >= 0
        }
        if step % 4 == 1:
            assert_same_rows(keyed.read(), expected.items())
    active_files = " ".join(keyed.read().inputFiles())
    superseded = keyed.superseded_folders()
    assert superseded and not any(folder in active_files for folder in superseded)


def test_failed_upsert_leaves_table_unchanged(spark, keyed):
    assert keyed.read().count() == 0
    keyed.upsert(create_small_df(spark, [("a", 1)], KEY_VALUE_SCHEMA))
    failing_df = spark.range(1).selectExpr(
        "'a' AS id", "int(raise_error('stopped')) AS value"
    )
    with pytest.raises(Exception, match="stopped"):
        keyed.upsert(failing_df)
    assert_same_rows(keyed.read(), [("a", 1)])


def test_version_log_reader_sees_commits_from_another_writer(spark, tmp_path):
    reader = VersionLog(spark, str(tmp_path))
    writer = VersionLog(spark, str(tmp_path))
    current_version = None
    for num_commits in (0, 2, 0, 3):
        for _ in range(num_commits):
            current_version = writer.append({}, current_version)
        assert reader.latest() == current_version


def test_version_log_rejects_conflicting_commit(spark, tmp_path):
    log = VersionLog(spark, str(tmp_path))
    base_version = log.append({"by": "one"}, None)
    log.append({"by": "two"}, base_version)
    with pytest.raises(FileExistsError):
        log.append({"by": "three"}, base_version)
    assert log.latest() == {"by": "two", "version": 2}
