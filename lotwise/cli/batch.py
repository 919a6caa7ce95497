"""Commands for the batch jobs."""

from argparse import Namespace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from lotwise.cli.arguments import (
    add_command,
    add_serving_arguments,
    require_files,
    read_serving_table,
    get_serving_table,
)
from lotwise.jobs import load
from lotwise.jobs.deliver import publish_delivery
from lotwise.jobs.end_to_end import run_pipeline
from lotwise.jobs.extract import run_extract
from lotwise.jobs.merge import ListingStore
from lotwise.jobs.quarantine import run_quarantine
from lotwise.jobs.quote import quote_form, run_quotes
from lotwise.jobs.reconcile import run_reconciliation
from lotwise.jobs.retrain import run_retraining, run_tuning
from lotwise.jobs.transform import (
    CLEANED,
    MODEL,
    read_delivery,
    run_scoring,
    run_transform,
)
from lotwise.models.forest import DEFAULT_FOREST, ForestSettings
from lotwise.models.store import ModelStore
from lotwise.quoting.lookup import build_mileage_ranges
from lotwise.quoting.requests import FORM_FIELDS
from lotwise.schemas import (
    DEALER_SALE_SCHEMA,
    LISTING_UPDATE_SCHEMA,
    PRICE_REQUEST_SCHEMA,
    RAW_LISTING_SCHEMA,
)
from lotwise.sources.tables import write_table

_ARCHIVES_HELP = "folder of ZIP archives"
_CSV_FILES_HELP = "folder of listing CSV files"
_OUTPUT_HELP = "folder to write to"
_TRANSFORMED_HELP = "output folder of the transform command"
_ZIPPED_HELP = "read ZIP archives without unpacking them"
_REQUESTS_HELP = "Parquet table of price requests"


def add_commands(commands) -> None:
    """Add one subcommand per batch job."""
    add = partial(add_command, commands)
    add("extract", _extract, input_dir=_ARCHIVES_HELP, output_dir=_OUTPUT_HELP)
    add("quarantine", _quarantine, input_dir=_CSV_FILES_HELP, output_dir=_OUTPUT_HELP)

    add_option = add(
        "transform", _transform, input_dir=_CSV_FILES_HELP, output_dir=_OUTPUT_HELP
    ).add_argument
    add_option("--zipped", action="store_true", help=_ZIPPED_HELP)
    add_option(
        "--strict", action="store_true", help="fail on a missing or unreadable date"
    )
    add_option(
        "--trees", type=int, default=DEFAULT_FOREST.num_trees, help="number of trees"
    )
    add_option(
        "--depth", type=int, default=DEFAULT_FOREST.max_depth, help="greatest depth"
    )

    trained_dir_help = f"{_TRANSFORMED_HELP}, or of tune"
    add(
        "score",
        _score,
        input_dir=_CSV_FILES_HELP,
        trained_dir=trained_dir_help,
        output_dir=_OUTPUT_HELP,
    )
    add("tune", _tune, input_dir=_TRANSFORMED_HELP, output_dir=_OUTPUT_HELP)
    add(
        "retrain",
        _retrain,
        input_dir=_TRANSFORMED_HELP,
        models="folder of the stored forests",
    )

    parser = add("load", _load, input_dir=_TRANSFORMED_HELP)
    add_serving_arguments(parser)
    parser.add_argument(
        "--all-or-nothing",
        action="store_true",
        help="refuse the load if a vin is null or repeated",
    )
    add_serving_arguments(add("upsert", _upsert, input_dir=_TRANSFORMED_HELP))

    add_serving_arguments(
        add("quote", _quote, requests=_REQUESTS_HELP, output=_OUTPUT_HELP)
    )
    add_serving_arguments(add("price-list", _price_list, output=_OUTPUT_HELP))
    parser = add("price", _price)
    add_serving_arguments(parser)
    for name in FORM_FIELDS:
        parser.add_argument(f"--{name.replace('_', '-')}", required=True)

    parser = add(
        "deliver", _deliver, input_dir=_CSV_FILES_HELP, output_dir=_OUTPUT_HELP
    )
    add_serving_arguments(parser)
    parser.add_argument("--zipped", action="store_true", help=_ZIPPED_HELP)

    parser = add(
        "run",
        _run,
        input_dir=_ARCHIVES_HELP,
        requests=_REQUESTS_HELP,
        work_dir=_OUTPUT_HELP,
    )
    add_serving_arguments(parser)

    parser = add(
        "merge",
        _merge,
        updates="Parquet table of sightings",
        store_dir="folder of the stored listings",
        rejected="folder for the incomplete sightings",
    )
    parser.add_argument(
        "--start-from", help=f"{_TRANSFORMED_HELP}; replaces the stored listings first"
    )

    parser = add(
        "reconcile",
        _reconcile,
        export="Parquet table of raw listings",
        sales="Parquet table of reported sales",
        output_dir=_OUTPUT_HELP,
    )
    parser.add_argument(
        "export_end", type=date.fromisoformat, help="last day of the export"
    )


def _extract(spark: SparkSession, args: Namespace) -> None:
    """Extract valid ZIP archives and report corrupt ones."""
    run_extract(spark, args.input_dir, args.output_dir).groupBy("status").count().show()


def _quarantine(spark: SparkSession, args: Namespace) -> None:
    """Validate CSV files and quarantine invalid lines."""
    run_quarantine(spark, args.input_dir, args.output_dir)


def _transform(spark: SparkSession, args: Namespace) -> None:
    """Clean the listings, train the price model, then score and summarise all listings."""
    require_files(spark, args.input_dir)
    settings = ForestSettings(num_trees=args.trees, max_depth=args.depth)
    run_transform(
        spark, args.input_dir, args.output_dir, args.strict, settings, args.zipped
    )


def _score(spark: SparkSession, args: Namespace) -> None:
    """Clean new listings and score them with a previously trained model."""
    run_scoring(spark, args.input_dir, f"{args.trained_dir}/{MODEL}", args.output_dir)


def _tune(spark: SparkSession, args: Namespace) -> None:
    """Tune the number of trees and maximum depth by cross-validation and save the best model."""
    run_tuning(
        spark.read.parquet(f"{args.input_dir}/{CLEANED}"), args.output_dir
    ).show()


def _retrain(spark: SparkSession, args: Namespace) -> None:
    """Train a random forest and promote it only if it outperforms the current model."""
    cleaned_df = spark.read.parquet(f"{args.input_dir}/{CLEANED}")
    run_retraining(cleaned_df, ModelStore(spark, args.models)).show()


def _load(spark: SparkSession, args: Namespace) -> None:
    """Overwrite the serving table with the scored listings."""
    table = get_serving_table(spark, args)
    if not args.all_or_nothing:
        load.run_load(spark, args.input_dir, table)
        return
    result = load.reload(load.read_scored(spark, args.input_dir), table)
    print(result)
    if result.status == "refused":
        raise SystemExit("the load was refused")


def _upsert(spark: SparkSession, args: Namespace) -> None:
    """Upsert the scored listings into the serving table."""
    scored_df = load.read_scored(spark, args.input_dir)
    table = get_serving_table(spark, args)
    load.upsert(scored_df, table, f"{args.input_dir}/{load.REJECTED}")


def _quote(spark: SparkSession, args: Namespace) -> None:
    """Generate quotes for a table of price requests using the serving table."""
    run_quotes(
        _read_requests(spark, args), read_serving_table(spark, args), args.output
    )


def _price_list(spark: SparkSession, args: Namespace) -> None:
    """Write the serving table's mileage ranges and their quoted prices."""
    write_table(build_mileage_ranges(read_serving_table(spark, args)), args.output)


def _price(spark: SparkSession, args: Namespace) -> None:
    """Generate a quote for a single price request using the serving table."""
    form = {name: getattr(args, name) for name in FORM_FIELDS}
    quote = quote_form(read_serving_table(spark, args), **form)
    if quote.status == "invalid":
        raise SystemExit("the request is invalid")
    print(
        f"predicted price {quote.price_text}, asking price minus that {quote.diff_text}"
    )


def _deliver(spark: SparkSession, args: Namespace) -> None:
    """Transform and load a delivery, rejecting it if it is empty or has no training data."""
    raw_df = read_delivery(spark, args.input_dir, args.output_dir, args.zipped)
    publish_delivery(raw_df, args.output_dir, get_serving_table(spark, args))


def _run(spark: SparkSession, args: Namespace) -> None:
    """Extract, transform, load and quote, resuming from the first incomplete stage."""
    require_files(spark, args.input_dir)
    requests_df = _read_requests(spark, args)
    table = get_serving_table(spark, args)
    run_pipeline(spark, args.input_dir, requests_df, args.work_dir, table)


def _merge(spark: SparkSession, args: Namespace) -> None:
    """Merge updates into the stored listings and refresh the stock summary."""
    store = ListingStore(spark, args.store_dir)
    if args.start_from:
        store.start_from(spark.read.parquet(f"{args.start_from}/{CLEANED}"))
    if not store.summary.exists():
        store.build_summary()
    store.merge(
        spark.read.schema(LISTING_UPDATE_SCHEMA).parquet(args.updates), args.rejected
    )


def _reconcile(spark: SparkSession, args: Namespace) -> None:
    """Classify offers as sold, withdrawn or open, and report unmatched sales."""
    raw_df = spark.read.schema(RAW_LISTING_SCHEMA).parquet(args.export)
    sales_df = spark.read.schema(DEALER_SALE_SCHEMA).parquet(args.sales)
    offers_df = run_reconciliation(raw_df, sales_df, args.export_end, args.output_dir)
    offers_df.groupBy("outcome").count().show()


def _read_requests(spark: SparkSession, args: Namespace) -> DataFrame:
    return spark.read.schema(PRICE_REQUEST_SCHEMA).parquet(args.requests)
