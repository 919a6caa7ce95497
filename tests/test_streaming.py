"""Test streaming jobs with incremental input, restarts and micro-batch replay."""

from pathlib import Path

import pytest

from lotwise.cli import main
from lotwise.listings.cleaning import drop_incomplete, with_market_dates
from lotwise.operators.dedup import deduplicate
from lotwise.plans.inputs import load_cleaned_listings
from lotwise.schemas import TABLE_SCHEMAS
from lotwise.sources.tables import read_parquet_stream, read_table
from lotwise.streaming.listings import LIVE_CAR_SCHEMA
from lotwise.streaming.live_pricing import LivePricing
from lotwise.streaming.runner import StreamRunner, await_queries
from tests import made_up
from tests.compare import assert_same_rows
from tests.test_csv_files import FILES


def fail_after_write(patch):
    """Fail each micro-batch after its output is written, so that it is replayed on restart."""
    original_each_batch = StreamRunner.each_batch

    def failing_each_batch(self, name, stream_df, handler):
        def handle_and_fail(batch_df, batch_id):
            handler(batch_df, batch_id)
            raise InterruptedError("stopped")

        return original_each_batch(self, name, stream_df, handle_and_fail)

    patch.setattr(StreamRunner, "each_batch", failing_each_batch)


@pytest.fixture
def output(tmp_path) -> str:
    return f"{tmp_path}/output"


@pytest.fixture
def deliver(spark, tmp_path: Path, output, monkeypatch):
    """Return a helper that writes rows to a table's landing directory and runs a streaming job."""

    def write_and_run(job, table, rows, *cli_args, inject_failure=False):
        landing_dir = tmp_path / table
        made_up.write_rows(
            landing_dir / f"{len(list(landing_dir.glob('*')))}.parquet",
            rows,
            TABLE_SCHEMAS[table],
        )
        argv = [
            "stream",
            job,
            str(landing_dir),
            output,
            f"{tmp_path}/progress",
            *cli_args,
        ]
        if inject_failure:
            with monkeypatch.context() as patch, pytest.raises(
                Exception, match="stopped"
            ):
                fail_after_write(patch)
                main(argv)
        main(argv)

    return write_and_run


@pytest.fixture
def replay(deliver):
    """Return a helper that feeds an entire synthetic table to a job in three batches."""

    def replay_table(job, table, *cli_args):
        rows = made_up.make_edge_case_tables()[table]
        for batch_index in range(3):
            deliver(
                job,
                table,
                rows[batch_index::3],
                *cli_args,
                inject_failure=batch_index == 1,
            )

    return replay_table


def test_deduplicate_drops_most_duplicates_before_state_store(spark, tmp_path, output):
    duplicates_df = spark.range(30_000).selectExpr(
        "if(id < 10, nullif(id, 0), 7) AS key"
    )
    duplicates_df.write.parquet(f"{tmp_path}/landing")
    deduplicated_df = deduplicate(
        read_parquet_stream(spark, f"{tmp_path}/landing", duplicates_df.schema), "key"
    )
    query = StreamRunner(f"{tmp_path}/progress").append("once", deduplicated_df, output)
    await_queries(query)
    assert_same_rows(spark.read.parquet(output), duplicates_df.distinct())
    (state_operator,) = query.recentProgress[0].stateOperators
    assert state_operator.customMetrics["numDroppedDuplicateRows"] < 100


def test_live_pricing_enforces_version_retention_limit(
    spark, output, tmp_path, awkward_dir
):
    pricing = LivePricing(spark, output, kept_versions=2)
    landing_dir = tmp_path / "landing"
    pricing.start_from(load_cleaned_listings(spark, awkward_dir))
    updates = made_up.make_edge_case_tables()["listing_updates"]
    schema = TABLE_SCHEMAS["listing_updates"]
    for batch_index in range(2):
        made_up.write_rows(
            landing_dir / f"{batch_index}.parquet", updates[batch_index::2], schema
        )
        stream_df = read_parquet_stream(spark, str(landing_dir), schema)
        await_queries(
            pricing.start_retraining(stream_df, StreamRunner(f"{tmp_path}/progress"))
        )
    live_version = pricing.live_version()
    assert (
        live_version["version"] == 3
        and len(list(Path(output, "versions").iterdir())) == 2
    )
    served_df = spark.read.parquet(f"{output}/{live_version['folder']}/cars")
    assert_same_rows(
        served_df.select("vin"), pricing.store.listings.read().select("vin").dropna()
    )
