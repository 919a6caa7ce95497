"""A merge-on-read Parquet table that supports upserts and deletes by key."""

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, expr, lit, pmod, xxhash64
from pyspark.sql.types import BooleanType, IntegerType, StructType

from lotwise.operators.dedup import max_row_per_key
from lotwise.operators.joins import left_join_large_table, anti_join_by_key
from lotwise.schemas import extend_schema
from lotwise.session import get_shuffle_partitions
from lotwise.sources.filesystem import Location, VersionLog
from lotwise.sources.tables import create_small_df

NUM_BUCKETS = 4096

_BUCKET_COLUMN = "_bucket"
_DELETED_COLUMN = "_deleted"
_CHANGE_NO_COLUMN = "_change_no"
_MAX_CHANGE_SETS = 8
_EMPTY_MANIFEST = {"version": 0, "base": None, "changes": []}


def bucket_id(column: str) -> Column:
    """Hash the column's value to a bucket ID in ``[0, NUM_BUCKETS)``."""
    return pmod(xxhash64(column), lit(NUM_BUCKETS)).cast("int")


class KeyedTable:
    """A table with one row per key (including null), stored as a base plus later change sets.

    An upsert writes only its own rows, so its cost scales with the change rather than the table.
    Change sets are compacted periodically, and merged into the base once they reach half its
    size. Every write goes to a new folder and commits atomically, and upserts are idempotent, so
    a failed job can safely be rerun.

    With ``bucket_by``, each file holds a sorted range of that column's hash buckets, so that
    Parquet can skip the files and pages that a reader doesn't need.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: str,
        bucket_by: str | None = None,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.key = key
        self._bucket_by = bucket_by
        self._log = VersionLog(spark, path)

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return self._log.latest() is not None

    def identity(self) -> str:
        """Return the fully qualified path, which uniquely identifies the table."""
        return Location(self.spark, self.path).qualified()

    def read(self, near: DataFrame | None = None) -> DataFrame:
        """Read the current snapshot. Later writes don't affect the returned DataFrame.

        If ``near`` is given, buckets that none of its rows hash to may be pruned.
        """
        bucket_filter = "true"
        if near is not None:
            (buckets,) = near.agg(collect_set(bucket_id(self._bucket_by))).first()
            if 2 * len(buckets) < NUM_BUCKETS:
                buckets_sql = ", ".join(map(str, buckets)) or "NULL"
                # Files that were written without buckets are always read.
                bucket_filter = (
                    f"{_BUCKET_COLUMN} IS NULL OR {_BUCKET_COLUMN} IN ({buckets_sql})"
                )
        return self._rows(self._log.latest() or _EMPTY_MANIFEST, bucket_filter)

    def read_with_origin(self) -> DataFrame:
        """Read all rows, with ``origin`` 'inserted', 'updated' or 'kept' by the last write."""
        manifest = self._log.latest() or _EMPTY_MANIFEST
        if not manifest["changes"]:
            return self._rows(manifest).withColumn("origin", lit("inserted"))
        *earlier_folders, last_folder = manifest["changes"]
        previous_df = self._rows({**manifest, "changes": earlier_folders})
        changes = self._latest_changes([last_folder])
        unchanged_df = anti_join_by_key(previous_df, changes, self.key).withColumn(
            "origin", lit("kept")
        )
        existing_keys = previous_df.select(self.key, lit("updated").alias("origin"))
        upserted_df = left_join_large_table(
            _drop_tombstones(changes), existing_keys, self.key
        )
        return unchanged_df.unionByName(upserted_df.fillna("inserted", "origin"))

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``, which must have unique keys."""
        current_manifest = self._log.latest()
        base_folder = self._store(df.select(self.schema.names))
        self._log.append({"base": base_folder, "changes": []}, current_manifest)

    def upsert(self, df: DataFrame, delete_when: Column | None = None) -> None:
        """Insert or replace the row for each key in ``df``, or delete it if ``delete_when``."""
        is_deleted = lit(False) if delete_when is None else delete_when
        current_manifest = self._log.latest()
        if current_manifest is None:
            self.replace(df.filter(~is_deleted))
            return
        change_folder = self._store(
            df.select(*self.schema.names, is_deleted.alias(_DELETED_COLUMN))
        )
        manifest = (
            self._folded(current_manifest)
            if len(current_manifest["changes"]) >= _MAX_CHANGE_SETS
            else current_manifest
        )
        self._log.append(
            {**manifest, "changes": [*manifest["changes"], change_folder]},
            current_manifest,
        )

    def superseded_folders(self) -> list[str]:
        """List folders used only by old versions, for a retention job to delete between writes."""
        manifest = self._log.latest() or _EMPTY_MANIFEST
        active_folders = {manifest["base"], *manifest["changes"]}
        names = Location(self.spark, self.path).names()
        return [
            f"{self.path}/{n}"
            for n in names
            if n.startswith("rows-") and n not in active_folders
        ]

    def _folded(self, manifest: dict) -> dict:
        compacted_folder = self._store(self._latest_changes(manifest["changes"]))
        manifest = {"base": manifest["base"], "changes": [compacted_folder]}
        if 2 * self._size(compacted_folder) < self._size(manifest["base"]):
            return manifest
        return {"base": self._store(self._rows(manifest)), "changes": []}

    def _rows(self, manifest: dict, bucket_filter: str = "true") -> DataFrame:
        if manifest["base"] is None:
            return create_small_df(self.spark, [], self.schema.toDDL())
        base_df = self._load(manifest["base"], self.schema, bucket_filter)
        if not manifest["changes"]:
            return base_df
        changes = self._latest_changes(manifest["changes"], bucket_filter)
        return anti_join_by_key(base_df, changes, self.key).unionByName(
            _drop_tombstones(changes)
        )

    def _latest_changes(
        self, folders: list[str], bucket_filter: str = "true"
    ) -> DataFrame:
        schema = extend_schema(self.schema, **{_DELETED_COLUMN: BooleanType()})
        change_sets = [self._load(folder, schema, bucket_filter) for folder in folders]
        if len(change_sets) == 1:
            return change_sets[0]
        numbered_dfs = [
            df.withColumn(_CHANGE_NO_COLUMN, lit(i)) for i, df in enumerate(change_sets)
        ]
        changes = reduce(DataFrame.unionByName, numbered_dfs)
        return max_row_per_key(changes, [self.key], [_CHANGE_NO_COLUMN]).drop(
            _CHANGE_NO_COLUMN
        )

    def _store(self, df: DataFrame) -> str:
        folder = f"rows-{uuid.uuid4().hex}"
        if self._bucket_by:
            df = df.withColumn(_BUCKET_COLUMN, bucket_id(self._bucket_by))
            num_files = min(get_shuffle_partitions(self.spark), NUM_BUCKETS)
            partitioned_df = df.repartitionById(
                num_files, expr(f"int({_BUCKET_COLUMN} * {num_files} / {NUM_BUCKETS})")
            )
            df = partitioned_df.sortWithinPartitions(_BUCKET_COLUMN)
        df.write.parquet(f"{self.path}/{folder}")
        return folder

    def _load(self, folder: str, schema: StructType, bucket_filter: str) -> DataFrame:
        reader = self.spark.read.schema(
            extend_schema(schema, **{_BUCKET_COLUMN: IntegerType()})
        )
        return (
            reader.parquet(f"{self.path}/{folder}")
            .filter(bucket_filter)
            .drop(_BUCKET_COLUMN)
        )

    def _size(self, folder: str) -> int:
        return Location(self.spark, f"{self.path}/{folder}").size()


def _drop_tombstones(changes: DataFrame) -> DataFrame:
    return changes.filter(~col(_DELETED_COLUMN)).drop(_DELETED_COLUMN)
