"""Manage small metadata files on any file system accessible to the Spark session."""

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession


class Location:
    """A file or folder, resolved through Hadoop just as in Spark's own readers and writers."""

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        self._path = self._new_path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def qualified(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        """Return whether a file or folder exists at the path."""
        return self._files.exists(self._path)

    def is_folder(self) -> bool:
        """Return whether the path is a folder. The path must exist."""
        return self._files.getFileStatus(self._path).isDirectory()

    def has_entries(self) -> bool:
        """Return whether the folder exists and is non-empty, without listing all of it."""
        return self.exists() and self._files.listStatusIterator(self._path).hasNext()

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the folder."""
        return self._files.getContentSummary(self._path).getLength()

    def names(self) -> list[str]:
        """Return the folder's sorted entry names, or an empty list if it doesn't exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        )

    def read_json(self) -> Any:
        """Read and parse a file written by ``create_json``."""
        stream = self._files.open(self._path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def create_json(self, content: Any) -> None:
        """Atomically write ``content`` as JSON. The file must not already exist."""
        temp_path = self._new_path(self._path.getParent(), f".draft-{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(json.dumps(content).encode())
        finally:
            stream.close()
        if self.exists() or not self._files.rename(temp_path, self._path):
            self._files.delete(temp_path, False)
            raise FileExistsError(self.qualified())

    def rename(self, new_name: str) -> None:
        """Rename the file or folder within its parent folder."""
        if not self._files.rename(
            self._path, self._new_path(self._path.getParent(), new_name)
        ):
            raise OSError(f"{self.qualified()} can't be renamed to {new_name}")

    def remove(self) -> None:
        """Delete the path recursively. Use only on paths that the caller created in this run."""
        self._files.delete(self._path, True)


class VersionLog:
    """A commit log of numbered records, the latest of which defines the current state.

    A writer first writes its data to a new path and then appends a record that points to it, so
    a failure at any point leaves the previous version current. Assumes a single writer at a time.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = f"{folder}/_versions"
        self._last_seen = 0

    def latest(self) -> dict | None:
        """Return the latest record, including its ``version``, or None if the log is empty."""
        # Streaming appends a record per micro-batch, so list the folder only once.
        if not self._last_seen:
            names = Location(self._spark, self._folder).names()
            versions = [
                name.removesuffix(".json") for name in names if name.endswith(".json")
            ]
            self._last_seen = max(map(int, versions), default=0)
        version = self._last_seen
        while self._record(version + 1).exists():
            version += 1
        self._last_seen = version
        return self._record(version).read_json() if version else None

    def append(self, record: dict, previous: dict | None) -> dict:
        """Commit ``record`` as the version after ``previous``, failing if that version exists."""
        record = {**record, "version": previous["version"] + 1 if previous else 1}
        self._record(record["version"]).create_json(record)
        return record

    def _record(self, version: int) -> Location:
        return Location(self._spark, f"{self._folder}/{version:012d}.json")
