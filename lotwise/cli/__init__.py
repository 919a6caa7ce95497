"""Command-line interface with one subcommand per job."""

import argparse
import logging
import time
from collections.abc import Sequence

from lotwise.cli import batch, queries, streams
from lotwise.listings.delivery import DeliveryRejectedError
from lotwise.scratch import temporary_scratch
from lotwise.session import build_session

log = logging.getLogger(__name__)

_CSV_HEADER_CHECKER_LOGGER = "org.apache.spark.sql.catalyst.csv.CSVHeaderChecker"


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command, exiting with a non-zero status on invalid arguments or job failure."""
    parser = argparse.ArgumentParser(
        prog="lotwise",
        description="Clean, price, publish and quote vehicle listings on Spark.",
    )
    parser.add_argument(
        "--conf",
        type=_parse_conf_entry,
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting; may be given several times",
    )
    commands = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for group in (batch, streams, queries):
        group.add_commands(commands)
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("lotwise").setLevel(logging.INFO)
    spark = build_session(f"lotwise {args.command}", settings=dict(args.conf))
    # CSV header names are intentionally ignored, so suppress the per-file mismatch warning.
    spark._jvm.org.apache.logging.log4j.core.config.Configurator.setLevel(
        _CSV_HEADER_CHECKER_LOGGER, "ERROR"
    )
    start_time = time.monotonic()
    try:
        with temporary_scratch(spark):
            args.run(spark, args)
    except DeliveryRejectedError as exc:
        raise SystemExit(str(exc)) from exc
    log.info("%s finished in %.1f s", args.command, time.monotonic() - start_time)


def _parse_conf_entry(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not KEY=VALUE")
    return key, value
