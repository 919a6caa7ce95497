"""List, validate and read or extract a folder of ZIP archives on the executors."""

import logging
import uuid
from collections.abc import Callable
from functools import partial, reduce

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    explode,
    isnotnull,
    isnull,
    lit,
    split,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lotwise.scratch import materialize, new_scratch_folder
from lotwise.sources import zip_tasks
from lotwise.sources.csv_files import parse_records, is_blank
from lotwise.sources.filesystem import Location
from lotwise.sources.tables import create_small_df, write_table

log = logging.getLogger(__name__)

PART_BYTES = 16 << 20

_COMPRESSED_BYTES_PER_TASK = 32 << 20
_MAX_LOGGED_ERRORS = 1000
_ENTRY_SCHEMA = "name string, size bigint, modified bigint, is_file boolean"
_PART_SCHEMA = "archive_name string, part int, entries binary, fault string"
_READ_RESULT_SCHEMA = "archive_name string, member_name string, fault string"
_CHUNK_SCHEMA = f"{_READ_RESULT_SCHEMA}, offset bigint, text binary"
_STAGED_FILE_SCHEMA = f"{_READ_RESULT_SCHEMA}, size_bytes bigint, sha256 string, draft string, target string"


class ArchiveFolder:
    """Reads every file under a folder as a ZIP archive, regardless of name, leaving it in place.

    An archive is accepted only if all of it is valid, so members are validated during
    decompression and their output is used only afterwards. The unit of work is a part: consecutive
    members totaling up to ``part_bytes``. This lets many tasks process one large archive.

    Corrupt archives are logged and, if ``report_path`` is given, written there as a table.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        part_bytes: int = PART_BYTES,
        report_path: str | None = None,
    ):
        self._spark = spark
        self._folder = _open_subtree_filesystem(spark, folder)
        self._report_path = report_path
        self._files, compressed_bytes, self.fingerprint = self._list_files()
        self._tasks = max(
            spark.sparkContext.defaultParallelism,
            compressed_bytes // _COMPRESSED_BYTES_PER_TASK,
        )
        # Use smaller parts for small inputs, so the largest archive is still split across tasks.
        self._part_bytes = min(
            part_bytes, max(compressed_bytes // self._tasks, zip_tasks.CHUNK_BYTES)
        )

    def listings(self) -> DataFrame:
        """Return the CSV records of all valid archives, with their archive and member names."""
        chunks, _ = self._inflate(zip_tasks.read_part, _CHUNK_SCHEMA)
        source_columns = ["archive_name", "member_name"]
        is_overflow = col("offset") > self._part_bytes
        # A member must be decompressed by a single task, but its text can be parsed in parallel.
        overflow_chunks = chunks.where(is_overflow).repartition(
            self._tasks, *source_columns, "offset"
        )
        line = explode(split(col("text").cast("string"), "\n")).alias("line")
        lines = (
            chunks.where(~is_overflow)
            .union(overflow_chunks)
            .select(*source_columns, line)
        )
        return parse_records(lines.where(~is_blank("line")))

    def unpack(self, output_dir: str, name: str) -> DataFrame:
        """Extract the valid archives to ``<output_dir>/<name>``, one folder per archive.

        Output from a previous run is renamed to ``_earlier-...``, which Spark's readers ignore.
        Returns one row per file with status 'ok', and one per 'corrupt' or 'empty' archive.
        """
        output_fs = _open_subtree_filesystem(self._spark, output_dir)
        run_id = uuid.uuid4().hex
        staging_dir = f"_drafts-{run_id}"
        output_fs.create_dir(staging_dir)
        try:
            stage_part = partial(
                zip_tasks.stage_part,
                drafts=fs.SubTreeFileSystem(staging_dir, output_fs),
            )
            staged_files, corrupt_archives = self._inflate(
                stage_part, _STAGED_FILE_SCHEMA
            )
            if output_fs.get_file_info(name).type != fs.FileType.NotFound:
                Location(self._spark, f"{output_dir}/{name}").rename(
                    f"_earlier-{run_id}"
                )
            output_fs.create_dir(name)
            moves = staged_files.select(
                concat(lit(f"{staging_dir}/"), "draft").alias("draft"),
                concat(lit(f"{name}/"), "target").alias("target"),
            )
            commit_file = partial(zip_tasks.commit_staged_file, output_fs)
            _run_arrow_step(
                commit_file, moves.repartition(self._tasks, "draft"), "target string"
            ).count()
        finally:
            output_fs.delete_dir(staging_dir)
        status = when(isnotnull("member_name"), "ok").when(isnull("fault"), "empty")
        return (
            self._files.join(corrupt_archives, "archive_name", "left")
            .join(staged_files.drop("fault"), "archive_name", "left")
            .withColumn("status", status.otherwise("corrupt"))
            .select("archive_name", "member_name", "status", "size_bytes", "sha256")
        )

    def _list_files(self) -> tuple[DataFrame, int, int]:
        """Return the file names, their total size and a fingerprint of names, sizes and mtimes."""
        files_by_depth = []
        compressed_bytes = 0
        fingerprint = 0
        num_subfolders = 1
        folders = create_small_df(self._spark, [("",)], "name string")
        list_folder = partial(zip_tasks.list_folder, self._folder)
        while num_subfolders:
            entries = materialize(_run_arrow_step(list_folder, folders, _ENTRY_SCHEMA))
            num_subfolders, size, digest = entries.selectExpr(
                "count_if(NOT is_file)",
                "coalesce(sum(size) FILTER (WHERE is_file), 0)",
                "coalesce(bit_xor(xxhash64(name, size, modified)) FILTER (WHERE is_file), 0)",
            ).first()
            compressed_bytes = compressed_bytes + size
            fingerprint = fingerprint ^ digest
            files_by_depth.append(
                entries.where("is_file").selectExpr("name AS archive_name")
            )
            num_partitions = self._spark.sparkContext.defaultParallelism
            folders = entries.where("NOT is_file").repartition(num_partitions, "name")
        return reduce(DataFrame.union, files_by_depth), compressed_bytes, fingerprint

    def _inflate(self, func: Callable, schema_ddl: str) -> tuple[DataFrame, DataFrame]:
        """Run ``func`` on each part; return the valid archives' rows and the corrupt archives."""
        list_parts = partial(
            zip_tasks.list_parts, self._folder, part_bytes=self._part_bytes
        )
        parts = _run_arrow_step(
            list_parts,
            self._files.repartition(self._tasks, "archive_name"),
            _PART_SCHEMA,
        )
        parts = parts.repartition(self._tasks, "archive_name", "part")
        results = materialize(
            _run_arrow_step(partial(func, self._folder), parts, schema_ddl)
        )

        errors = results.where(isnotnull("fault")).groupBy("archive_name")
        errors = errors.agg(F.min("fault").alias("fault"))
        report_path = self._report_path or new_scratch_folder(self._spark, "corrupt")
        corrupt_archives = write_table(errors, report_path)
        error_sample = corrupt_archives.take(_MAX_LOGGED_ERRORS + 1)
        for archive, error in error_sample[:_MAX_LOGGED_ERRORS]:
            log.warning("corrupt archive %s: %s", archive, error)
        if len(error_sample) > _MAX_LOGGED_ERRORS:
            log.warning("further corrupt archives are listed in %s", report_path)
        members = results.where(isnotnull("member_name"))
        return (
            members.join(corrupt_archives, "archive_name", "left_anti"),
            corrupt_archives,
        )


def read_zipped_listings(
    spark: SparkSession, folder: str, report_path: str | None = None
) -> DataFrame:
    """Read the CSV records from a folder's valid archives and report the corrupt archives."""
    return ArchiveFolder(spark, folder, report_path=report_path).listings()


def _run_arrow_step(func: Callable, df: DataFrame, schema_ddl: str) -> DataFrame:
    schema = StructType.fromDDL(schema_ddl)
    return df.mapInArrow(zip_tasks.as_arrow_task(func, to_arrow_schema(schema)), schema)


def _open_subtree_filesystem(spark: SparkSession, folder: str) -> fs.FileSystem:
    filesystem, path = zip_tasks.open_folder(Location(spark, folder).qualified())
    return fs.SubTreeFileSystem(path, filesystem)
