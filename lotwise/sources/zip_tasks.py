"""Executor-side tasks for processing ZIP archives. Spark has no built-in ZIP codec.

Archives are opened in place on shared storage and members are streamed in chunks, so neither
has to fit in memory. The central directory is parsed once, and each member is decompressed once.
"""

import hashlib
import io
import lzma
import pickle
import re
import struct
import uuid
import zipfile
import zlib
from collections.abc import Callable, Iterable, Iterator
from contextlib import nullcontext
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs

from lotwise.session import register_pickle_by_value

register_pickle_by_value(__name__)

CHUNK_BYTES = 1 << 20

_BATCH_ROWS = 4096
_TEXT_BYTES_PER_ROW = 1 << 15
_MIN_ENTRY_BYTES = 256
# Local file header fields: signature, file name length and extra field length.
_LOCAL_HEADER_FORMAT = "<4s22xHH"
_ENCRYPTED_OR_PATCHED, _UTF8_NAME = 0x61, 0x800
_MAX_FILE_NAME_LENGTH = 200
_MAX_PATH_LENGTH = 800
_BYTE_ORDER_MARK = b"\xef\xbb\xbf"
_BLANK_BYTES = bytes(range(0x21))
_CORRUPTION_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)


class StorageError(Exception):
    """A storage failure, as opposed to archive corruption. Fails the task so Spark retries it."""


class _Entry(NamedTuple):
    """An archive entry. ``path`` is None for directories and all but the last entry per name."""

    info: zipfile.ZipInfo
    path: str | None


class _StoredFile(io.RawIOBase):
    """A seekable file that raises ``StorageError`` to distinguish read failures from corruption."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        self._size = file.size()
        self._position = 0

    def close(self) -> None:
        self._file.close()
        super().close()

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        position = offset + (0, self._position, self._size)[whence]
        if position < 0:
            raise OSError("position before the start of the file")
        self._position = position
        return position

    def readinto(self, buffer) -> int:
        if self._position >= self._size:
            return 0
        size = min(len(buffer), self._size - self._position)
        data = _call_storage(self._file.read_at, size, self._position)
        buffer[: len(data)] = data
        self._position += len(data)
        return len(data)


def open_folder(qualified_path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified Spark path to an Arrow file system and path."""
    scheme, location = qualified_path.split(":", 1)
    scheme = {"s3a": "s3"}.get(scheme, scheme)
    return fs.FileSystem.from_uri(f"{scheme}:{quote(location, safe='/:@')}")


def list_folder(folder: fs.FileSystem, work: dict) -> Iterator[dict]:
    """List the files and directories directly under ``work["name"]``."""
    for entry in folder.get_file_info(fs.FileSelector(work["name"])):
        metadata = {
            "size": entry.size,
            "modified": entry.mtime_ns,
            "is_file": entry.is_file,
        }
        yield {"name": entry.path, **metadata}


def list_parts(folder: fs.FileSystem, work: dict, part_bytes: int) -> Iterator[dict]:
    """Split an archive's entries into parts of about ``part_bytes`` uncompressed bytes.

    Each part includes its entries, so its task doesn't have to parse the central directory again.
    """
    try:
        with _open(folder, work["archive_name"]) as file, zipfile.ZipFile(
            file
        ) as archive:
            entries = _list_entries(archive)
    except _CORRUPTION_ERRORS as error:
        yield {**work, "part": 0, "fault": repr(error)}
        return
    start = size = 0
    for stop, (info, _) in enumerate(entries[:-1], 1):
        size += max(info.file_size, _MIN_ENTRY_BYTES)
        if size >= part_bytes:
            yield {**work, "part": start, "entries": pickle.dumps(entries[start:stop])}
            start, size = stop, 0
    yield {**work, "part": start, "entries": pickle.dumps(entries[start:])}


def read_part(folder: fs.FileSystem, work: dict) -> Iterator[dict]:
    """Validate a part and yield each CSV member in line-aligned chunks, skipping its header."""

    def read_csv_chunks(entry: _Entry, member: io.BufferedIOBase) -> Iterator[dict]:
        if not entry.info.filename.lower().endswith(".csv"):
            return
        line = member.readline().removeprefix(_BYTE_ORDER_MARK)
        while line and not line.strip(_BLANK_BYTES):
            line = member.readline()
        offset = 0
        while text := member.read(_TEXT_BYTES_PER_ROW) + member.readline():
            yield {"offset": offset, "text": text}
            offset += len(text)

    return _inflate(folder, work, read_csv_chunks)


def stage_part(
    folder: fs.FileSystem, work: dict, drafts: fs.FileSystem
) -> Iterator[dict]:
    """Validate a part and stage each file under a unique name, recording its size and SHA-256."""

    def stage_member(entry: _Entry, member: io.BufferedIOBase) -> Iterator[dict]:
        staging_name = uuid.uuid4().hex
        digest = hashlib.sha256()
        size = 0
        file = _call_storage(drafts.open_output_stream, staging_name)
        try:
            while chunk := member.read(CHUNK_BYTES):
                _call_storage(file.write, chunk)
                digest.update(chunk)
                size += len(chunk)
        finally:
            _call_storage(file.close)
        target = f"{safe_path(work['archive_name'])}/{entry.path}"
        yield {
            "size_bytes": size,
            "sha256": digest.hexdigest(),
            "draft": staging_name,
            "target": target,
        }

    return _inflate(folder, work, stage_member)


def commit_staged_file(output: fs.FileSystem, work: dict) -> Iterator[dict]:
    """Move a staged file (``draft``) to its ``target``, unless another task attempt already did."""
    output.create_dir(work["target"].rpartition("/")[0])
    try:
        output.move(work["draft"], work["target"])
    except FileNotFoundError:
        if not output.get_file_info(work["target"]).is_file:
            raise
    yield work


def safe_path(member_name: str, directories: Iterable[str] = ()) -> str:
    """Return a safe, collision-free path for a member, relative to its archive's output directory.

    Safe names are returned unchanged. A name is flattened and prefixed with its hash if it could
    allow path traversal, be hidden by Spark, be rejected by a file system or match a directory.
    """
    segments = member_name.split("/")
    is_safe = (
        all(segment[:1] not in ("", ".", "_", "~") for segment in segments)
        and all(len(segment.encode()) <= _MAX_FILE_NAME_LENGTH for segment in segments)
        and len(member_name.encode()) <= _MAX_PATH_LENGTH
        and not re.search(r"[\\:\x00-\x1f]", member_name)
        and member_name not in directories
    )
    if is_safe:
        return member_name
    suffix = re.sub(r"[^A-Za-z0-9.-]", "_", member_name[-100:])
    return f"~{hashlib.sha256(member_name.encode()).hexdigest()[:32]}-{suffix}"


def as_arrow_task(
    task_fn: Callable[[dict], Iterator[dict]], schema: pa.Schema
) -> Callable:
    """Wrap one of the task functions above for ``mapInArrow``, limiting its output batch size."""

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for batch in batches:
            for row in (row for work in batch.to_pylist() for row in task_fn(work)):
                rows.append(row)
                size += len(row.get("text") or row.get("entries") or b"")
                if size >= CHUNK_BYTES or len(rows) >= _BATCH_ROWS:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)

    return map_batches


def _inflate(
    folder: fs.FileSystem,
    work: dict,
    handler: Callable[[_Entry, io.BufferedIOBase], Iterator[dict]],
) -> Iterator[dict]:
    """Decompress a part in full, yielding the rows that ``handler`` produces for each file.

    A final status row reports any corruption error in ``fault``.
    """
    base_row = {"archive_name": work["archive_name"]}
    fault = work.get("fault")
    try:
        with nullcontext() if fault else _open(folder, work["archive_name"]) as file:
            for entry in [] if fault else pickle.loads(work["entries"]):
                entry = _Entry(*entry)
                with _open_member(file, entry.info) as member:
                    for row in handler(entry, member) if entry.path else ():
                        yield {**base_row, "member_name": entry.info.filename, **row}
                    while member.read(CHUNK_BYTES):
                        pass
    except _CORRUPTION_ERRORS as error:
        fault = repr(error)
    yield {**base_row, "fault": fault}


def _list_entries(archive: zipfile.ZipFile) -> list[tuple]:
    """Return entries as plain tuples, so executors can unpickle them without this package."""
    parent_dirs = {
        name[: slash.start()]
        for name in archive.namelist()
        for slash in re.finditer("/", name)
    }

    def get_output_path(info: zipfile.ZipInfo) -> str | None:
        should_extract = not info.is_dir() and archive.getinfo(info.filename) is info
        return safe_path(info.filename, parent_dirs) if should_extract else None

    return [(info, get_output_path(info)) for info in archive.infolist()]


def _open(folder: fs.FileSystem, name: str) -> io.BufferedReader:
    raw_file = _call_storage(lambda: _StoredFile(folder.open_input_file(name)))
    return io.BufferedReader(raw_file, CHUNK_BYTES)


def _open_member(file: io.BufferedReader, info: zipfile.ZipInfo) -> zipfile.ZipExtFile:
    """Open a member as a stream that raises at EOF on a checksum mismatch."""
    file.seek(info.header_offset)
    header = file.read(struct.calcsize(_LOCAL_HEADER_FORMAT))
    signature, name_length, extra_length = struct.unpack(_LOCAL_HEADER_FORMAT, header)
    name = file.read(name_length).decode(
        "utf-8" if info.flag_bits & _UTF8_NAME else "cp437"
    )
    if signature != b"PK\x03\x04" or name != info.orig_filename:
        raise zipfile.BadZipFile(f"the header of {info.filename} is damaged")
    if info.flag_bits & _ENCRYPTED_OR_PATCHED:
        raise zipfile.BadZipFile(f"{info.filename} is encrypted or a patch")
    file.seek(extra_length, io.SEEK_CUR)
    return zipfile.ZipExtFile(file, "r", info)


def _call_storage(operation: Callable, *args):
    try:
        return operation(*args)
    except OSError as error:
        raise StorageError(str(error)) from error
