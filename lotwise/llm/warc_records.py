"""Serialize and parse WARC 1.1 records, one per gzip member, and format their CDXJ index lines."""

import base64
import gzip
import hashlib
import json
import re
import zlib
from contextlib import suppress
from datetime import datetime
from urllib.parse import quote

from lotwise.llm.zip_directory import DamagedPackage
from lotwise.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Standard WARC profile for a revisit whose payload is identical to another record's.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_BLANK_LINE = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b"
_INVALID_URI_CHARS = re.compile(r"[\x00-\x20\x7f<>]")
_URL_PATTERN = re.compile(
    r"\w+://(?:[^/?#@]*@)?(?:www\d*\.)?([^/?#:]*)(:\d+)?/?([^#]*)"
)


def payload_digest(payload: bytes) -> str:
    """Return the payload's SHA-1 digest in uppercase Base32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def page_headers(page: dict, captured: datetime) -> dict[str, object]:
    """Build a page's WARC headers: a revisit if it has an ``original``, otherwise a response."""
    headers = {
        "WARC-Type": "revisit" if page["original"] else "response",
        "WARC-Record-ID": f"<{page['record_id']}>",
        "WARC-Date": f"{captured:%Y-%m-%dT%H:%M:%SZ}",
        "WARC-Target-URI": _target_uri(page),
        "WARC-Payload-Digest": f"sha1:{payload_digest(page['payload'])}",
        "WARC-Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if original := page["original"]:
        headers["WARC-Profile"] = REVISIT_PROFILE
        headers["WARC-Refers-To"] = f"<{original['record_id']}>"
        headers["WARC-Refers-To-Target-URI"] = _target_uri(original)
        headers["WARC-Refers-To-Date"] = headers["WARC-Date"]
    return headers


def format_record(headers: dict[str, object], payload: bytes, level: int) -> bytes:
    """Serialize and gzip a record. A revisit includes the HTTP headers but omits the payload."""
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _format_headers("HTTP/1.1 200 OK", http_headers) + (
        b"" if headers["WARC-Type"] == "revisit" else payload
    )
    header_bytes = _format_headers(
        "WARC/1.1", {**headers, "Content-Length": len(block)}
    )
    return gzip.compress(header_bytes + block + _BLANK_LINE, level, mtime=0)


def index_line(
    headers: dict[str, object], filename: str, offset: int, length: int
) -> str:
    """Format the CDXJ index line for a record."""
    url = headers["WARC-Target-URI"]
    entry = {
        "url": url,
        "mime": "warc/revisit" if headers["WARC-Type"] == "revisit" else "text/html",
        "status": "200",
        "digest": headers["WARC-Payload-Digest"],
        "length": length,
        "offset": offset,
        "filename": filename,
    }
    timestamp = re.sub(r"\D", "", headers["WARC-Date"])
    return f"{_surt_key(url)} {timestamp} {json.dumps(entry)}\n"


def parse_record(data: bytes) -> dict:
    """Parse one plain or gzipped record, validating its payload against any declared SHA-1."""
    if data.startswith(_GZIP_MAGIC):
        data = zlib.decompress(data, zlib.MAX_WBITS | 16)
    version, headers, body = _parse_headers(data)
    length = int(headers.get("content-length", -1))
    if not version.startswith("WARC/") or not 0 <= length <= len(body):
        raise DamagedPackage("not a whole WARC record")
    payload = body[:length]
    status = None
    content_type = headers.get("content-type", "")
    if content_type.startswith("application/http"):
        first_line, http_headers, payload = _parse_headers(payload)
        content_type = http_headers.get("content-type")
        if match := re.match(r"HTTP/\S+ (\d{3})", first_line):
            status = int(match[1])

    algorithm, _, declared_digest = headers.get("warc-payload-digest", "").rpartition(
        ":"
    )
    if headers.get("warc-type") == "revisit":
        payload, digest = None, declared_digest or None
    else:
        digest = payload_digest(payload)
        if (
            algorithm.lower() == "sha1"
            and len(declared_digest) == len(digest)
            and declared_digest.upper() != digest
        ):
            raise DamagedPackage("the payload does not match its digest")
    page_id = None
    with suppress(KeyError, ValueError):
        page_id = int(headers["warc-page-id"])
    return {
        "record_id": headers.get("warc-record-id", "").strip("<>") or None,
        "record_type": headers.get("warc-type"),
        "page_id": page_id,
        "url": headers.get("warc-target-uri", "").strip("<>") or None,
        "date": headers.get("warc-date"),
        "status": status,
        "content_type": content_type,
        "payload_digest": digest,
        "original_id": headers.get("warc-refers-to", "").strip("<>") or None,
        "payload": payload,
    }


def _target_uri(page: dict) -> str:
    return _INVALID_URI_CHARS.sub(
        lambda match: quote(match[0]), page["url"] or page["record_id"]
    )


def _surt_key(url: str) -> str:
    """Convert a URL to SURT form, with its host reversed, as in ``org,example)/path``."""
    if not (match := _URL_PATTERN.match(url.lower())):
        return url.lower()
    host, port, path_and_query = match.groups("")
    return f"{','.join(reversed(host.split('.')))}{port})/{path_and_query}"


def _format_headers(first_line: str, headers: dict[str, object]) -> bytes:
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    return "\r\n".join([first_line, *lines]).encode() + _BLANK_LINE


def _parse_headers(data: bytes) -> tuple[str, dict[str, str], bytes]:
    header_bytes, _, body = data.partition(_BLANK_LINE)
    first_line, *lines = re.split(
        r"\r\n(?![ \t])", header_bytes.decode(errors="replace")
    )
    fields = (line.partition(":") for line in lines)
    return (
        first_line,
        {name.lower(): value.strip(" \t\r\n") for name, _, value in fields},
        body,
    )
