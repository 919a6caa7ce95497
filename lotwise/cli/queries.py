"""Command for running a named query."""

import inspect
from argparse import Namespace

from pyspark.sql import SparkSession

from lotwise.plans import market, quality, quotes, scoring, steps, streams


def _run(spark: SparkSession, args: Namespace) -> None:
    result_df = args.query(spark, args.data_dir)
    if args.output:
        result_df.write.parquet(args.output, mode="overwrite")
    else:
        result_df.show(truncate=False)
