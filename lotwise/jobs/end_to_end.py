"""End-to-end pipeline: extract, transform, load and quote."""

import logging
import time

from pyspark.sql import DataFrame, SparkSession

from lotwise.jobs.extract import FILES_DIR, list_archives, extract_archives
from lotwise.jobs.load import run_load
from lotwise.jobs.quote import run_quotes
from lotwise.jobs.transform import run_transform
from lotwise.listings.serving import ServingTable
from lotwise.sources.filesystem import Location, VersionLog

log = logging.getLogger(__name__)

EXTRACT_DIR = "extract"
QUOTES_DIR = "quotes"


def run_pipeline(
    spark: SparkSession,
    archive_dir: str,
    requests_df: DataFrame,
    work_dir: str,
    table: ServingTable,
) -> DataFrame:
    """Run all stages for one delivery of archives and return the stored quotes.

    ``work_dir`` is tied to a single ``archive_dir``. Each stage reads the previous stage's output
    from it and checkpoints its completion. A rerun resumes from the first stage that is incomplete
    or whose archives or serving table have changed. Quotes are always recomputed. A delivery with
    no training data raises ``DeliveryRejectedError`` and leaves the tables, model and quotes
    unchanged.
    """
    progress_log = VersionLog(spark, f"{work_dir}/_progress")
    checkpoint = progress_log.latest()
    delivery_path = Location(spark, archive_dir).qualified()
    if checkpoint and checkpoint["delivery"] != delivery_path:
        raise ValueError(f"{work_dir} holds the work on another delivery")

    extract_dir = f"{work_dir}/{EXTRACT_DIR}"
    archives = list_archives(spark, archive_dir, extract_dir)
    stages = [
        (
            "extract",
            archives.fingerprint,
            lambda: extract_archives(archives, extract_dir),
        ),
        (
            "transform",
            None,
            lambda: run_transform(spark, f"{extract_dir}/{FILES_DIR}", work_dir),
        ),
        ("load", table.identity(), lambda: run_load(spark, work_dir, table)),
    ]
    completed_stages = []
    for name, fingerprint, run_stage in stages:
        if checkpoint and [name, fingerprint] in checkpoint["finished"]:
            log.info("%s was finished before", name)
            completed_stages.append([name, fingerprint])
            continue
        # Invalidate downstream stages first: their output is stale even if this one is interrupted.
        checkpoint = progress_log.append(
            {"delivery": delivery_path, "finished": list(completed_stages)}, checkpoint
        )
        start_time = time.monotonic()
        run_stage()
        completed_stages.append([name, fingerprint])
        checkpoint = progress_log.append(
            {"delivery": delivery_path, "finished": list(completed_stages)}, checkpoint
        )
        log.info("%s finished in %.1f s", name, time.monotonic() - start_time)
    return run_quotes(requests_df, table.read(), f"{work_dir}/{QUOTES_DIR}")
