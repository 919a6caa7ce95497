"""Tests for WACZ package round trips, compatibility with zipfile and corruption detection."""

import base64
import gzip
import hashlib
import io
import json
import zipfile
from collections import Counter
from datetime import datetime

import pyarrow as pa
import pytest
from pyspark.errors import PythonException

from lotwise.llm import queries
from lotwise.llm.web_archives import (
    list_packages,
    read_index,
    read_records,
    write_packages,
)
from lotwise.llm.zip_directory import (
    DamagedPackage,
    data_offset,
    iter_member_chunks,
    read_directory,
)
from lotwise.sources.tables import create_small_df
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    random_text,
    read_table_rows,
    with_clashing_columns,
)

PAGE_SCHEMA = "page_id bigint, url string, html string"
CAPTURED_AT = datetime(2024, 5, 6, 7, 8, 9)


def zipped(members: dict[str, tuple[bytes, int]], comment: bytes = b"") -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        archive.comment = comment
        for name, (data, method) in members.items():
            archive.writestr(name, data, method)
    return buffer.getvalue()


def reference_records(pages: list[tuple]) -> Counter:
    payloads = [(page_id, (html or "").encode()) for page_id, _, html in pages]
    max_ids = {
        payload: page_id
        for page_id, payload in sorted(payloads, key=lambda page: page[0] or 0)
    }
    return Counter(
        (
            page_id,
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        )
        + (
            ("response", None)
            if page_id == max_ids[payload]
            else ("revisit", max_ids[payload])
        )
        for page_id, payload in payloads
    )


@pytest.mark.parametrize("zip64_from", [zipfile.ZIP64_LIMIT, 2000, 0])
def test_reads_central_directory_with_and_without_zip64(monkeypatch, zip64_from):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", zip64_from)
    members = {
        "größer.txt": (random_text(1, 150_000).encode(), zipfile.ZIP_DEFLATED),
        "empty": (b"", zipfile.ZIP_STORED),
        "a/stored": (b"PK\x05\x06 within a member", zipfile.ZIP_STORED),
    }
    data = zipped(
        members, comment=b"PK\x05\x06 within the comment, to mislead the search"
    )
    assert (b"PK\x06\x06" in data[-200:]) == (zip64_from <= 2000)
    file = pa.BufferReader(data)
    directory = read_directory(file)
    assert {
        name: b"".join(iter_member_chunks(file, entry))
        for name, entry in directory.items()
    } == {name: content for name, (content, _) in members.items()}
    assert data.startswith(
        members["a/stored"][0], data_offset(file, directory["a/stored"])
    )
    assert read_directory(pa.BufferReader(zipped({}))) == {}


def test_read_directory_rejects_truncated_file():
    data = zipped({"a": (b"content", zipfile.ZIP_STORED)})
    for length in range(len(data)):
        with pytest.raises(DamagedPackage):
            read_directory(pa.BufferReader(data[:length]))


def test_round_trips_edge_case_long_and_duplicate_pages(spark, tmp_path, as_if_large):
    # This text and the last URL are crafted to look like the start of another record or header.
    fake_record = "x\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
    texts = [random_text(1, 400_000), "\r\n\r\n", fake_record, *EDGE_CASE_TEXTS]
    urls = [
        "https://www.example.org/ü",
        None,
        "",
        "http://example.org/a b\r\nWARC-Type: revisit",
    ]
    pages = [(1 + i, urls[i % 4], text) for i, text in enumerate(texts * 2)]
    pages += [pages[0], pages[-1], (None, None, "one"), (None, None, "only here")]
    pages_df = with_clashing_columns(
        create_small_df(spark, pages, PAGE_SCHEMA)
    ).repartition(3)
    pages_df.write.parquet(str(tmp_path / "pages.parquet"))
    assert Counter(
        queries.packaged_pages(spark, str(tmp_path)).collect()
    ) == reference_records(pages)


def test_packaged_pages_handles_empty_input(spark, tmp_path):
    create_small_df(spark, [], PAGE_SCHEMA).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    assert queries.packaged_pages(spark, str(tmp_path)).isEmpty()


def test_packages_are_valid_zip_files_and_index_filter_selects_records(spark, tmp_path):
    pages = [(i, f"https://example.org/{i}", ["ab", "longer"][i % 2]) for i in range(4)]
    folder = tmp_path / "with space"
    pages_df = create_small_df(spark, pages, PAGE_SCHEMA).coalesce(1)
    write_packages(pages_df, str(folder), CAPTURED_AT, min_revisit_bytes=3)
    with zipfile.ZipFile(*folder.glob("*.wacz")) as package:
        for resource in json.loads(package.read("datapackage.json"))["resources"]:
            digest = hashlib.sha256(package.read(resource["path"])).hexdigest()
            assert resource["hash"] == f"sha256:{digest}"
        assert (
            gzip.decompress(package.read("archive/data.warc.gz")).count(b"WARC/1.1\r\n")
            == 4
        )
        assert package.read("indexes/index.cdxj").startswith(
            b"org,example)/0 20240506070809 {"
        )

    index_df = read_index(list_packages(spark, str(folder)))
    records_df = read_records(index_df.filter("url != 'https://example.org/2'"))
    assert sorted(
        records_df.select("page_id", "record_type", "status", "payload").collect()
    ) == [
        (0, "response", 200, b"ab"),
        (1, "revisit", 200, None),
        (3, "response", 200, b"longer"),
    ]


def test_reads_third_party_packages_and_reports_corruption(spark, tmp_path):
    def make_package(digest: str, method: int = zipfile.ZIP_STORED) -> bytes:
        record = (
            f"WARC/1.0\r\nwarc-type: resource\r\nWARC-Payload-Digest: sha1:{digest}\r\n"
        )
        record += "Content-Type: text/plain;\r\n charset=ascii\r\n"
        record += "Content-Length: 2\r\n\r\nhi\r\n\r\n"
        entry = json.dumps(
            {"filename": "b.warc", "offset": "4", "length": str(len(record))}
        )
        index = gzip.compress(b"!meta 0 {}\n") + gzip.compress(
            f"key 2020 {entry}\n".encode()
        )
        return zipped(
            {
                "indexes/index.cdx.gz": (index, zipfile.ZIP_DEFLATED),
                "archive/b.warc": (b"skip" + record.encode(), method),
            }
        )

    digest = base64.b32encode(hashlib.sha1(b"hi").digest()).decode()
    (tmp_path / "sound.wacz").write_bytes(make_package(digest))
    # Deliberately corrupted for the test.
    (tmp_path / "altered.wacz").write_bytes(make_package("A" * 32))
    (tmp_path / "deflated.wacz").write_bytes(make_package(digest, zipfile.ZIP_DEFLATED))
    (tmp_path / "cut.wacz").write_bytes(make_package(digest)[:-9])

    packages_df = list_packages(spark, str(tmp_path))
    rows = read_records(read_index(packages_df, strict=False), strict=False).collect()
    results = {row.package.rpartition("/")[2]: row.error or row.payload for row in rows}
    assert results["sound.wacz"] == b"hi" and "digest" in results["altered.wacz"]
    assert "stored" in results["deflated.wacz"] and "directory" in results["cut.wacz"]
    with pytest.raises(PythonException, match="DamagedPackage"):
        read_index(packages_df)


def test_packaged_pages_query(spark, sample_dir):
    pages = [
        (row["page_id"], row["url"], row["html"])
        for row in read_table_rows(sample_dir, "pages")
    ]
    assert Counter(
        queries.packaged_pages(spark, sample_dir).collect()
    ) == reference_records(pages)


def test_large_partition_is_split_into_multiple_packages(spark, tmp_path):
    pages = [(i, f"https://example.org/{i}", f"page {i % 7}") for i in range(25)]
    pages_df = create_small_df(spark, pages, PAGE_SCHEMA).coalesce(1)
    packages_df = write_packages(
        pages_df, str(tmp_path), CAPTURED_AT, package_records=10
    )
    assert [row.n_records for row in sorted(packages_df.collect())] == [10, 10, 5]
    records = read_records(read_index(list_packages(spark, str(tmp_path)))).collect()
    payloads = {row.record_id: row.payload for row in records}
    actual = [
        (row.page_id, payloads[row.original_id or row.record_id]) for row in records
    ]
    assert sorted(actual) == [(page_id, html.encode()) for page_id, _, html in pages]
