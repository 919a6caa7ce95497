"""Scratch storage for intermediate results, in the shared ``spark.checkpoint.dir`` folder.

Results that are read in several passes are materialized there as Parquet. Unlike cached data, they
survive executor loss, and later passes read only the columns they need.
"""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from lotwise.session import is_local_mode
from lotwise.sources.filesystem import Location
from lotwise.sources.tables import write_table

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_active_scratch_folders: ContextVar[list[str]] = ContextVar("scratch_folders")


def new_scratch_folder(spark: SparkSession, label: str) -> str:
    """Return a unique scratch folder path that is accessible to all executors."""
    folder = f"{_get_shared_root(spark)}/lotwise-{label}-{uuid.uuid4().hex}"
    _active_scratch_folders.get([]).append(folder)
    return folder


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly write ``rows`` to scratch storage and return them with their lineage truncated."""
    return write_table(rows, new_scratch_folder(rows.sparkSession, "rows"))


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """Track the scratch folders created inside the ``with`` block and delete them on exit.

    DataFrames are lazy and may read from those folders, so consume them before the block exits.
    """
    folders: list[str] = []
    token = _active_scratch_folders.set(folders)
    try:
        yield
    finally:
        _active_scratch_folders.reset(token)
        for folder in folders:
            Location(spark, folder).remove()


def _get_shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not root:
        if not is_local_mode(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        temp_folder = tempfile.mkdtemp(prefix="lotwise-")
        atexit.register(shutil.rmtree, temp_folder, ignore_errors=True)
        sc.setCheckpointDir(temp_folder)
        root = sc.getCheckpointDir()
    return Location(spark, root).qualified()
