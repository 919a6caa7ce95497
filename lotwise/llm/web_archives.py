"""Write pages to zipped web archive packages (WACZ) and read records without extracting them.

A package stores its WARC files without ZIP compression, alongside CDXJ indexes, so the ZIP directory
and an index line together give a record's byte range. Reading has two steps: one task per package
loads its indexes into a table, then the requested ranges are fetched in parallel. This lets many
tasks read one large package, and filtering the index avoids reading unneeded records.
"""

from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    length,
    lit,
    make_valid_utf8,
    md5,
    regexp_replace,
    sha2,
    struct,
    to_json,
    unhex,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from lotwise.llm import package_files
from lotwise.llm.storage import require_empty_folder
from lotwise.operators.joins import lookup_join
from lotwise.scratch import materialize
from lotwise.session import get_shuffle_partitions


def write_packages(
    pages_df: DataFrame,
    folder: str,
    captured: datetime,
    min_revisit_bytes: int = 0,
    level: int = 4,
    package_records: int = 100_000,
) -> DataFrame:
    """Write one record per row of ``page_id``, ``url`` and ``html`` to packages in a new folder.

    The payload is the UTF-8 encoded HTML, and ``captured`` is the capture time in UTC. Payloads of
    at least ``min_revisit_bytes`` are deduplicated: the page with the largest ID is written as a
    response and the others as revisits of it. Returns each ``package`` with its ``n_records``. A
    task rolls over to a new package after ``package_records`` records to bound its in-memory index.

    Null HTML becomes an empty payload, and payloads are never truncated. A missing URL falls back
    to the record ID, and whitespace in URLs is percent-encoded. When choosing the response, null IDs
    sort lowest and the largest URL breaks ties. Duplicate rows produce duplicate records. Empty
    input produces no packages, and extra columns are ignored.
    """
    if package_records < 1:
        raise ValueError("a package must hold at least one record")
    folder = require_empty_folder(pages_df.sparkSession, folder)
    payload = coalesce(col("html").cast("string"), lit("")).cast("binary")
    payloads_df = pages_df.select(
        col("page_id").cast("bigint"),
        make_valid_utf8(col("url").cast("string")).alias("url"),
        payload.alias("payload"),
        unhex(sha2(payload, 256)).alias("digest"),
    )
    page_key = struct("page_id", "url")
    originals_df = (
        payloads_df.where(length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.max(page_key).alias("original"), count("*").alias("copies"))
        .where("copies > 1")
    )
    original = col("original")
    records_df = lookup_join(
        payloads_df, originals_df.drop("copies"), ["digest"]
    ).select(
        "page_id",
        "url",
        "payload",
        _record_id(page_key).alias("record_id"),
        when(
            original != page_key, original.withField("record_id", _record_id(original))
        ).alias("original"),
    )
    write_partition = partial(
        package_files.write_pages,
        folder=folder,
        captured=captured,
        level=level,
        package_records=package_records,
    )
    return materialize(
        records_df.mapInArrow(write_partition, "package string, n_records bigint")
    )


def list_packages(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the folder's ``*.wacz`` files, returning their paths as ``package``."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    return reader.load(folder, pathGlobFilter="*.wacz").select(
        col("path").alias("package")
    )


def read_index(packages_df: DataFrame, strict: bool = True) -> DataFrame:
    """Read each indexed record's ``package``, ``position``, ``length``, ``url``, date and MIME type.

    A package that is corrupt, has no index or contains deflated archives fails the job if ``strict``
    and otherwise produces a row with an ``error``. Null and duplicate paths are dropped.
    """
    paths_df = packages_df.select("package").where("package IS NOT NULL")
    paths_df = paths_df.repartition(
        get_shuffle_partitions(packages_df.sparkSession), "package"
    ).distinct()
    list_index = partial(package_files.list_index, strict=strict)
    return materialize(
        paths_df.mapInArrow(list_index, from_arrow_schema(package_files.INDEX_SCHEMA))
    )


def read_records(index_df: DataFrame, strict: bool = True) -> DataFrame:
    """Fetch the records referenced by ``read_index`` rows, as ``package_files.RECORD_SCHEMA``.

    ``payload`` holds the raw bytes after any HTTP headers. A revisit has no payload, and its
    ``original_id`` identifies the record that does. A corrupt record fails the job if ``strict``
    and otherwise produces a row with an ``error``.
    """
    sort_keys = ["package", "position"]
    num_partitions = get_shuffle_partitions(index_df.sparkSession)
    ranges_df = index_df.select(*sort_keys, "length", "error").repartitionByRange(
        num_partitions, *sort_keys
    )
    fetch_records = partial(package_files.fetch_records, strict=strict)
    sorted_df = ranges_df.sortWithinPartitions(*sort_keys)
    return sorted_df.mapInArrow(
        fetch_records, from_arrow_schema(package_files.RECORD_SCHEMA)
    )


def with_originals(records_df: DataFrame, *columns: str) -> DataFrame:
    """Add an ``original`` struct with ``columns`` from the referenced record; null if there is none.

    The input is materialized first, so select only the required columns before calling.
    """
    records_df = materialize(records_df)
    original_ids_df = records_df.selectExpr("original_id record_id").distinct()
    originals_df = records_df.join(
        original_ids_df, "record_id", "left_semi"
    ).dropDuplicates(["record_id"])
    original = struct(*columns).alias("original")
    originals_df = originals_df.select(col("record_id").alias("original_id"), original)
    return lookup_join(records_df, originals_df, ["original_id"])


def _record_id(page_key: Column) -> Column:
    """Build a name-based UUID from the page ID, URL and payload, so revisits can derive it too."""
    md5_hex = md5(concat(to_json(page_key), F.hex("digest")))
    return regexp_replace(
        md5_hex, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "urn:uuid:$1-$2-3$3-8$4-$5"
    )
