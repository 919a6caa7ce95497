"""Direct file I/O from tasks, on storage shared by all executors."""

import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from lotwise.session import register_pickle_by_value
from lotwise.sources.filesystem import Location

register_pickle_by_value(__name__)

_MAX_READ_BYTES = 8 << 20


def require_empty_folder(spark: SparkSession, folder: str) -> str:
    """Return an output folder's qualified path. Raise if it is not empty; never delete from it."""
    location = Location(spark, folder)
    if location.has_entries():
        raise FileExistsError(f"{folder} is not empty")
    return location.qualified()


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    filesystem, path = _resolve_filesystem(uri)
    return filesystem.open_input_file(path)


@contextmanager
def create_file(uri: str) -> Iterator[pa.NativeFile]:
    """Open a temporary file for writing and rename it to ``uri`` on success.

    A failed task therefore leaves no partial file at the final path.
    """
    filesystem, path = _resolve_filesystem(uri)
    folder = path.rpartition("/")[0]
    filesystem.create_dir(folder)
    temp_path = f"{folder}/.draft-{uuid.uuid4().hex}"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    filesystem.move(temp_path, path)


def read_ranges(ranges: Iterable[tuple[str, int, int]]) -> Iterator[bytes]:
    """Yield the bytes of each (uri, position, length), coalescing reads of adjacent ranges."""
    for uri, file_ranges in groupby(ranges, itemgetter(0)):
        with open_file(uri) as file:
            for start, lengths in _coalesce_ranges(file_ranges):
                data, offset = file.read_at(sum(lengths), start), 0
                if len(data) < sum(lengths):
                    raise EOFError(f"{uri} ends before byte {start + sum(lengths)}")
                for length in lengths:
                    yield data[offset : offset + length]
                    offset += length


def _coalesce_ranges(
    ranges: Iterable[tuple[str, int, int]],
) -> Iterator[tuple[int, list[int]]]:
    start, end, lengths = 0, None, []
    for _, position, length in ranges:
        if position != end or end - start >= _MAX_READ_BYTES:
            if lengths:
                yield start, lengths
            start, lengths = position, []
        lengths.append(length)
        end = position + length
    yield start, lengths


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(quote(uri.replace("s3a://", "s3://", 1), safe=":/@"))
