"""Executor-side I/O for web archive (WACZ) packages: writing, listing indexes, reading records."""

import gzip
import hashlib
import io
import json
import re
import zipfile
import zlib
from collections.abc import Iterable, Iterator
from datetime import datetime
from itertools import chain, islice, tee

import pyarrow as pa
from pyspark import TaskContext

from lotwise.llm.batches import Batches
from lotwise.llm.storage import create_file, open_file, read_ranges
from lotwise.llm.warc_records import (
    format_record,
    index_line,
    page_headers,
    parse_record,
)
from lotwise.llm.zip_directory import (
    STORED,
    DamagedPackage,
    Member,
    data_offset,
    iter_member_chunks,
    read_directory,
)
from lotwise.session import register_pickle_by_value

register_pickle_by_value(__name__)

INDEX_SCHEMA = pa.schema(
    {
        "package": pa.string(),
        "position": pa.int64(),
        "length": pa.int64(),
        "url": pa.string(),
        "timestamp": pa.string(),
        "mime": pa.string(),
        "error": pa.string(),
    }
)
RECORD_SCHEMA = pa.schema(
    {
        "package": pa.string(),
        "position": pa.int64(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "date": pa.string(),
        "status": pa.int32(),
        "content_type": pa.string(),
        "payload_digest": pa.string(),
        "original_id": pa.string(),
        "payload": pa.binary(),
        "error": pa.string(),
    }
)

_ARCHIVE_FOLDER = "archive/"
_ARCHIVE_NAME = "data.warc.gz"
_INDEX_MEMBER_PATTERN = re.compile(r"indexes/.*\.cdxj?(\.gz)?")
_CORRUPTION_ERRORS = (
    ValueError,
    KeyError,
    TypeError,
    EOFError,
    zlib.error,
    gzip.BadGzipFile,
)
_BATCH_BYTES, _ROW_BYTES = 8 << 20, 1024


def write_pages(
    batches: Batches, folder: str, captured: datetime, level: int, package_records: int
) -> Iterator[pa.RecordBatch]:
    """Stream a partition's pages into packages. Task retries overwrite the same files."""
    pages = _rows(batches)
    for package_number, first_page in enumerate(pages):
        path = f"{folder}/pages-{TaskContext.get().partitionId():08d}-{package_number:04d}.wacz"
        package_pages = chain([first_page], islice(pages, package_records - 1))
        n_records = write_package(path, package_pages, captured, level)
        yield pa.record_batch({"package": [path], "n_records": [n_records]})


def write_package(
    path: str, pages: Iterable[dict], captured: datetime, level: int
) -> int:
    """Write one package and return its record count. The index is held in memory for sorting."""
    index_lines: list[str] = []
    page_entries = [{"format": "json-pages-1.0", "id": "pages", "title": "All Pages"}]

    def iter_records() -> Iterator[bytes]:
        offset = 0
        for page in pages:
            headers = page_headers(page, captured)
            record = format_record(headers, page["payload"], level)
            index_lines.append(index_line(headers, _ARCHIVE_NAME, offset, len(record)))
            page_entries.append(
                {"url": headers["WARC-Target-URI"], "ts": headers["WARC-Date"]}
            )
            offset += len(record)
            yield record

    with create_file(path) as file, zipfile.ZipFile(
        file, "w", zipfile.ZIP_STORED
    ) as package:
        resources = [
            _write_member(package, _ARCHIVE_FOLDER + _ARCHIVE_NAME, iter_records())
        ]
        resources.append(
            _write_member(
                package, "indexes/index.cdxj", map(str.encode, sorted(index_lines))
            )
        )
        page_lines = (f"{json.dumps(entry)}\n".encode() for entry in page_entries)
        resources.append(_write_member(package, "pages/pages.jsonl", page_lines))
        manifest = {
            "profile": "data-package",
            "wacz_version": "1.1.1",
            "resources": resources,
        }
        _write_member(package, "datapackage.json", [json.dumps(manifest).encode()])
    return len(index_lines)


def list_index(batches: Batches, strict: bool) -> Iterator[pa.RecordBatch]:
    """Read the index entries of each ``package`` as ``INDEX_SCHEMA`` rows."""

    def iter_entries() -> Iterator[dict]:
        for row in _rows(batches):
            with open_file(row["package"]) as file:
                try:
                    yield from ({**row, **entry} for entry in _iter_index_entries(file))
                except _CORRUPTION_ERRORS as error:
                    yield _handle_read_error(row, error, strict)

    return _to_record_batches(iter_entries(), INDEX_SCHEMA)


def fetch_records(batches: Batches, strict: bool) -> Iterator[pa.RecordBatch]:
    """Read one ``RECORD_SCHEMA`` row for each ``package``, ``position`` and ``length``."""

    def iter_records() -> Iterator[dict]:
        for batch in batches:
            has_error = batch.column("error").is_valid()
            yield from batch.filter(has_error).to_pylist()
            entries, lookahead = tee(
                row for row in _rows([batch]) if row["error"] is None
            )
            byte_ranges = (
                (row["package"], row["position"], row["length"]) for row in lookahead
            )
            for entry, data in zip(entries, read_ranges(byte_ranges), strict=True):
                try:
                    yield {**entry, **parse_record(data)}
                except _CORRUPTION_ERRORS as error:
                    yield _handle_read_error(entry, error, strict)

    return _to_record_batches(iter_records(), RECORD_SCHEMA)


def _iter_index_entries(file: pa.NativeFile) -> Iterator[dict]:
    members = read_directory(file)
    indexes = [
        member
        for name, member in members.items()
        if _INDEX_MEMBER_PATTERN.fullmatch(name)
    ]
    if not indexes:
        raise DamagedPackage("there is no index")
    archives = {
        name.removeprefix(_ARCHIVE_FOLDER): (data_offset(file, member), member.size)
        for name, member in members.items()
        if name.startswith(_ARCHIVE_FOLDER) and member.method == STORED
    }
    for line in chain.from_iterable(
        _read_member_lines(file, index) for index in indexes
    ):
        if line.isspace() or line.startswith(b"!"):
            continue
        _, timestamp, fields = line.decode().split(" ", 2)
        entry = json.loads(fields)
        if entry["filename"] not in archives:
            raise DamagedPackage(f"{entry['filename']} is not a stored member")
        archive_start, archive_size = archives[entry["filename"]]
        offset = int(entry["offset"])
        length = int(entry["length"])
        if not 0 <= offset < offset + length <= archive_size:
            raise DamagedPackage(f"the index points outside {entry['filename']}")
        yield {
            "position": archive_start + offset,
            "length": length,
            "url": entry.get("url"),
            "timestamp": timestamp,
            "mime": entry.get("mime"),
        }


class _ChunkStream(io.RawIOBase):
    """A read-only file-like wrapper around an iterator of byte chunks."""

    def __init__(self, chunks: Iterator[bytes]):
        self._chunks = filter(None, chunks)
        self._rest = memoryview(b"")

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        chunk = self._rest or memoryview(next(self._chunks, b""))
        size = min(len(buffer), len(chunk))
        buffer[:size], self._rest = chunk[:size], chunk[size:]
        return size


def _read_member_lines(file: pa.NativeFile, member: Member) -> Iterable[bytes]:
    stream = io.BufferedReader(_ChunkStream(iter_member_chunks(file, member)))
    return gzip.GzipFile(fileobj=stream) if member.name.endswith(".gz") else stream


def _write_member(package: zipfile.ZipFile, path: str, chunks: Iterable[bytes]) -> dict:
    digest, size = hashlib.sha256(), 0
    with package.open(zipfile.ZipInfo(path), "w", force_zip64=True) as member:
        for chunk in chunks:
            size += member.write(chunk)
            digest.update(chunk)
    name = path.rpartition("/")[2]
    return {
        "name": name,
        "path": path,
        "hash": f"sha256:{digest.hexdigest()}",
        "bytes": size,
    }


def _handle_read_error(row: dict, error: Exception, strict: bool) -> dict:
    if strict:
        raise DamagedPackage(f"{row['package']}: {error!r}") from error
    return {**row, "error": repr(error)}


def _rows(batches: Batches) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), 256):
            yield from batch.slice(start, 256).to_pylist()


def _to_record_batches(
    rows: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    buffered_rows, buffered_bytes = [], 0
    for row in rows:
        buffered_rows.append(row)
        buffered_bytes += _ROW_BYTES + len(row.get("payload") or b"")
        if buffered_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(buffered_rows, schema)
            buffered_rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffered_rows, schema)
