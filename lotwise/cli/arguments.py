"""Shared CLI arguments and helpers."""

import os
from argparse import ArgumentParser, Namespace
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from lotwise.jobs.load import DEFAULT_TABLE, cars_in_database, cars_in_folder
from lotwise.listings.serving import ServingTable
from lotwise.sources.filesystem import Location
from lotwise.sources.jdbc import Database
from lotwise.sources.keyed_table import KeyedTable

PASSWORD_ENV_VAR = "LOTWISE_DB_PASSWORD"

Command = Callable[[SparkSession, Namespace], None]


def add_command(commands, name: str, run: Command, **positional: str) -> ArgumentParser:
    """Register a subcommand, using the docstring of ``run`` as its help text.

    ``positional`` maps each positional argument's name to its help text.
    """
    parser = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
    parser.set_defaults(run=run)
    for arg_name, help_text in positional.items():
        parser.add_argument(arg_name, help=help_text)
    return parser


def add_serving_arguments(parser: ArgumentParser) -> None:
    """Add the serving table's location and connection arguments."""
    parser.add_argument(
        "serving", help="JDBC URL of the database, or a folder for a Parquet table"
    )
    parser.add_argument(
        "--table", default=DEFAULT_TABLE, help="name of the table in the database"
    )
    parser.add_argument(
        "--user", help=f"database user, whose password is in ${PASSWORD_ENV_VAR}"
    )
    parser.add_argument(
        "--connections",
        type=int,
        default=Database.connections,
        help="most connections at a time",
    )


def get_serving_table(spark: SparkSession, args: Namespace) -> ServingTable:
    """Return the JDBC or Parquet table specified by the ``add_serving_arguments`` options."""
    if not args.serving.startswith("jdbc:"):
        return cars_in_folder(spark, args.serving)
    password = os.environ.get(PASSWORD_ENV_VAR)
    database = Database(args.serving, args.user, password, args.connections)
    return cars_in_database(spark, database, args.table)


def read_serving_table(spark: SparkSession, args: Namespace) -> DataFrame:
    """Read the serving table. Exit if it is missing, so a mistyped path isn't read as empty."""
    table = get_serving_table(spark, args)
    if isinstance(table, KeyedTable) and not table.exists():
        raise SystemExit(f"{args.serving} holds no serving table")
    return table.read()


def require_files(spark: SparkSession, folder: str) -> None:
    """Exit if ``folder`` is missing or empty, to avoid overwriting output with empty tables."""
    if not Location(spark, folder).has_entries():
        raise SystemExit(f"{folder} holds no files")
