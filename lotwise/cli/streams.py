"""Commands for the streaming jobs."""

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lotwise.cli.arguments import (
    Command,
    add_command,
    add_serving_arguments,
    read_serving_table,
)
from lotwise.jobs.merge import ListingStore
from lotwise.models.node_forest import NodeForest
from lotwise.models.store import ModelStore
from lotwise.schemas import (
    CLEANED_LISTING_SCHEMA,
    LISTING_UPDATE_SCHEMA,
    PRICE_REQUEST_SCHEMA,
    RAW_LISTING_SCHEMA,
)
from lotwise.sources.keyed_table import KeyedTable
from lotwise.sources.tables import read_parquet_stream
from lotwise.streaming import listings, monitors
from lotwise.streaming.live_pricing import LivePricing
from lotwise.streaming.quotes import QUOTE_SCHEMA, BatchLog, start_quoting
from lotwise.streaming.runner import StreamRunner, await_queries

_FOREST_HELP = (
    "folder that the retrain command keeps its forests in, or a Parquet table of nodes"
)


def add_commands(commands) -> None:
    """Add ``stream``, with one subcommand per streaming job."""
    stream_parser = commands.add_parser(
        "stream", help="Keep a table current as files land in a folder."
    )
    subparsers = stream_parser.add_subparsers(dest="job", required=True, metavar="JOB")

    def add(name: str, run: Command, **extra_args: str):
        parser = add_command(
            subparsers,
            name,
            run,
            landing_dir="folder in which the input files land",
            output_dir="folder of the table to keep current",
            checkpoint_dir="folder for the job's progress and state",
            **extra_args,
        )
        parser.add_argument(
            "--every", help="keep running, with a batch e.g. every '1 minute'"
        )
        return parser

    add("ingest", _ingest)
    add("clean", _clean)
    add("stock", _stock)
    add(
        "score",
        _score,
        forest=_FOREST_HELP,
        rejected="folder for the incomplete sightings",
    )
    add_serving_arguments(add("quotes", _quotes))
    add("traffic", _traffic)
    add("model-error", _model_error, forest=_FOREST_HELP)
    add(
        "retrain",
        _retrain,
        cleaned="Parquet table of the cleaned listings to start from",
    )
    add("live-quotes", _live_quotes)


def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Append complete records from new CSV files to a table."""
    await_queries(
        listings.start_csv_ingest(
            spark, args.landing_dir, args.output_dir, _create_runner(args)
        )
    )


def _clean(spark: SparkSession, args: Namespace) -> None:
    """Update the cleaned table incrementally as raw listings arrive."""
    cleaned_table = KeyedTable(spark, args.output_dir, CLEANED_LISTING_SCHEMA, "vin")
    await_queries(
        listings.start_cleaning(
            _read_landing_stream(spark, args, RAW_LISTING_SCHEMA),
            cleaned_table,
            _create_runner(args),
        )
    )


def _stock(spark: SparkSession, args: Namespace) -> None:
    """Merge incoming updates into the stored listings and refresh the stock summary."""
    updates_df = _read_landing_stream(spark, args, LISTING_UPDATE_SCHEMA)
    store = ListingStore(spark, args.output_dir)
    await_queries(listings.start_stock_summary(updates_df, store, _create_runner(args)))


def _score(spark: SparkSession, args: Namespace) -> None:
    """Score incoming listing updates and write them to a Parquet serving table."""
    serving_table = KeyedTable(spark, args.output_dir, listings.LIVE_CAR_SCHEMA, "vin")
    updates_df = _read_landing_stream(spark, args, LISTING_UPDATE_SCHEMA)
    forest = _load_forest(spark, args)
    await_queries(
        *listings.start_scoring(
            updates_df, forest, serving_table, args.rejected, _create_runner(args)
        )
    )


def _quotes(spark: SparkSession, args: Namespace) -> None:
    """Generate quotes for incoming price requests using the serving table."""
    requests_df = _read_landing_stream(spark, args, PRICE_REQUEST_SCHEMA)
    cars_df = read_serving_table(spark, args)
    await_queries(
        start_quoting(
            requests_df,
            cars_df,
            BatchLog(spark, args.output_dir, QUOTE_SCHEMA),
            _create_runner(args),
        )
    )


def _traffic(spark: SparkSession, args: Namespace) -> None:
    """Track hourly traffic metrics for incoming price requests."""
    _upsert_metrics(
        monitors.summarize_hourly_traffic(
            _read_landing_stream(spark, args, PRICE_REQUEST_SCHEMA)
        ),
        args,
    )


def _model_error(spark: SparkSession, args: Namespace) -> None:
    """Track daily prediction error metrics for incoming listing updates."""
    updates_df = _read_landing_stream(spark, args, LISTING_UPDATE_SCHEMA)
    _upsert_metrics(
        monitors.compute_daily_model_error(updates_df, _load_forest(spark, args)), args
    )


def _retrain(spark: SparkSession, args: Namespace) -> None:
    """Retrain the model and publish a new serving table as listing updates arrive."""
    pricing = LivePricing(spark, args.output_dir)
    pricing.start_from(spark.read.parquet(args.cleaned))
    await_queries(
        pricing.start_retraining(
            _read_landing_stream(spark, args, LISTING_UPDATE_SCHEMA),
            _create_runner(args),
        )
    )


def _live_quotes(spark: SparkSession, args: Namespace) -> None:
    """Quote incoming price requests using the latest version 'retrain' published to output_dir."""
    pricing = LivePricing(spark, args.output_dir)
    await_queries(
        pricing.start_answering(
            _read_landing_stream(spark, args, PRICE_REQUEST_SCHEMA),
            _create_runner(args),
        )
    )


def _upsert_metrics(metrics_df: DataFrame, args: Namespace) -> None:
    table = monitors.get_metrics_table(metrics_df, args.output_dir)
    await_queries(_create_runner(args).upsert("figures", metrics_df, table))


def _read_landing_stream(
    spark: SparkSession, args: Namespace, schema: StructType
) -> DataFrame:
    return read_parquet_stream(spark, args.landing_dir, schema)


def _load_forest(spark: SparkSession, args: Namespace) -> NodeForest:
    store = ModelStore(spark, args.forest)
    nodes_df = (
        store.current_nodes() if store.exists() else spark.read.parquet(args.forest)
    )
    return NodeForest.from_nodes(nodes_df)


def _create_runner(args: Namespace) -> StreamRunner:
    return StreamRunner(args.checkpoint_dir, args.every)
