"""CLI for the corpus queries: ``python -m lotwise.llm NAME DATA_DIR OUTPUT``."""

import argparse
import inspect
from collections.abc import Sequence

from lotwise.llm import queries
from lotwise.scratch import temporary_scratch
from lotwise.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run a query from ``lotwise.llm.queries`` and write the result to a new Parquet table."""
    parser = argparse.ArgumentParser(prog="lotwise.llm", description=queries.__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="NAME")
    for name, query in inspect.getmembers(queries, inspect.isfunction):
        if list(inspect.signature(query).parameters) == ["spark", "data_dir"]:
            subparser = subparsers.add_parser(
                name, help=query.__doc__.replace("%", "%%")
            )
            subparser.set_defaults(query=query)
            subparser.add_argument(
                "data_dir", help="folder that holds each table as NAME.parquet"
            )
            subparser.add_argument("output", help="Parquet table to create")
    args = parser.parse_args(argv)
    spark = build_session()
    with temporary_scratch(spark):
        args.query(spark, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
