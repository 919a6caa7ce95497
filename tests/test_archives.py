import hashlib
import logging
import random
import zipfile
from pathlib import Path

import pytest
from pyarrow import fs

from lotwise.jobs.extract import CORRUPT_ARCHIVES_DIR as CORRUPT_TABLE
from lotwise.jobs.extract import FILES_DIR, run_extract
from lotwise.sources import zip_tasks
from lotwise.sources.archives import ArchiveFolder
from lotwise.sources.csv_files import read_listing_csv
from tests.compare import assert_same_rows
from tests.made_up import HEADER, make_training_csv, write_files, zipped

MEMBERS = {
    "a.csv": f"{HEADER}\nNEW",
    "lots/côte.CSV": f"{HEADER}\nDEEP",
    "note.txt": "x\ny",
    "none.csv": "",
}
VALID_ZIP = zipped([("a.csv", f"{HEADER}\nOLD"), ("lots/", ""), *MEMBERS.items()])
UNCOMPRESSED_ZIP = zipped(
    [("a.csv", f"{HEADER}\nLOST"), ("note.txt", "intact")], zipfile.ZIP_STORED
)
# Synthetic archives, deliberately corrupted.
CORRUPT_ARCHIVES = {
    "cut.zip": VALID_ZIP[:-30],
    "text.zip": b"no archive",
    "nothing.zip": b"",
    "checksum.zip": UNCOMPRESSED_ZIP.replace(b"intact", b"broken"),
}
EMPTY_ARCHIVES = {"bare.zip": zipped([]), "folders.zip": zipped([("lots/", "")])}
VALID_ARCHIVE_NAMES = ["one.zip", "copy #2 100%.zip"]
ALL_ARCHIVES = {
    **dict.fromkeys(VALID_ARCHIVE_NAMES, VALID_ZIP),
    **CORRUPT_ARCHIVES,
    **EMPTY_ARCHIVES,
}


def read_files_recursively(folder: Path) -> dict[str, str]:
    return {
        str(p.relative_to(folder)): p.read_text()
        for p in folder.rglob("*")
        if p.is_file()
    }


def test_extracts_valid_archives_and_reports_corrupt_and_empty_ones(
    spark, tmp_path, caplog
):
    input_dir = write_files(tmp_path / "in box", ALL_ARCHIVES)
    output_dir = tmp_path / "out 1%"
    with caplog.at_level(logging.WARNING):
        manifest_df = run_extract(spark, input_dir, str(output_dir))

    expected_manifest = [
        (
            archive,
            name,
            "ok",
            len(text.encode()),
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for archive in VALID_ARCHIVE_NAMES
        for name, text in MEMBERS.items()
    ]
    expected_manifest += [
        (name, None, "corrupt", None, None) for name in CORRUPT_ARCHIVES
    ]
    expected_manifest += [(name, None, "empty", None, None) for name in EMPTY_ARCHIVES]
    assert_same_rows(manifest_df, expected_manifest)
    expected_files = {
        f"{archive}/{name}": text
        for archive in VALID_ARCHIVE_NAMES
        for name, text in MEMBERS.items()
    }
    assert read_files_recursively(output_dir / FILES_DIR) == expected_files
    assert {path.name for path in (output_dir / FILES_DIR).iterdir()} == set(
        VALID_ARCHIVE_NAMES
    )
    assert all(name in caplog.text for name in CORRUPT_ARCHIVES)
    corrupt_rows = spark.read.parquet(str(output_dir / CORRUPT_TABLE)).collect()
    assert {row.archive_name for row in corrupt_rows} == set(CORRUPT_ARCHIVES)
    assert {path.name for path in Path(input_dir).iterdir()} == set(ALL_ARCHIVES)


def test_reads_hidden_archives_and_subdirectories(spark, tmp_path):
    names = ["x.zip", "_y.zip", ".w.zip", "2024/z.zip", "2024/_late/z.zip"]
    archives = {name: zipped([("a.csv", f"{HEADER}\n{name}")]) for name in names}
    manifest_df = run_extract(
        spark, write_files(tmp_path / "in", archives), f"{tmp_path}/out"
    )
    expected = [(name,) for name in names]
    assert_same_rows(
        manifest_df.filter("status = 'ok'").select("archive_name"), expected
    )
    assert_same_rows(read_listing_csv(spark, f"{tmp_path}/out").select("vin"), expected)


def test_rerun_removes_files_not_in_manifest(spark, tmp_path):
    output_dir = tmp_path / "out"
    for second_zip in (VALID_ZIP, CORRUPT_ARCHIVES["checksum.zip"]):
        archives = {
            "one.zip": zipped([("b.csv", f"{HEADER}\nKEPT")]),
            "two.zip": second_zip,
        }
        run_extract(spark, write_files(tmp_path / "in", archives), str(output_dir))
    assert set(read_files_recursively(output_dir / FILES_DIR)) == {"one.zip/b.csv"}
    assert_same_rows(
        read_listing_csv(spark, str(output_dir)).select("vin"), [("KEPT",)]
    )


def test_rerun_recovers_from_interrupted_extract(spark, tmp_path):
    input_dir = write_files(tmp_path / "in", {"one.zip": VALID_ZIP})
    output_dir = tmp_path / "out"
    write_files(output_dir / FILES_DIR, {"one.zip/a.csv": "half a fi"})
    run_extract(spark, input_dir, str(output_dir))
    expected_files = {f"one.zip/{name}": text for name, text in MEMBERS.items()}
    assert read_files_recursively(output_dir / FILES_DIR) == expected_files


def test_unpack_prevents_path_traversal_hidden_files_and_name_collisions(
    spark, tmp_path
):
    # Synthetic malicious member names.
    names = [
        "../up.csv",
        "../../up.csv",
        f"{tmp_path}/absolute.csv",
        "a/../b.csv",
        "b.csv",
        "./b.csv",
        "..\\back.csv",
        "C:drive.csv",
        "_hidden.csv",
        "x.csv",
        "x.csv/inner.csv",
        "n" * 300 + ".csv",
        "[1].csv",
        "a=b/c.csv",
    ]
    archive = zipped((name, f"{HEADER}\nV{i}") for i, name in enumerate(names))
    output_dir = tmp_path / "deep" / "out"
    input_dir = write_files(tmp_path / "in", {"evil.zip": archive})
    ArchiveFolder(spark, input_dir).unpack(str(output_dir), FILES_DIR)

    extracted = [
        path for path in tmp_path.rglob("*") if path.is_file() and path.suffix != ".zip"
    ]
    assert len(extracted) == len(names)
    assert all(
        path.is_relative_to(output_dir / FILES_DIR / "evil.zip") for path in extracted
    )
    vins_df = read_listing_csv(spark, str(output_dir)).select("vin")
    assert_same_rows(vins_df, [(f"V{i}",) for i in range(len(names))])


def test_reads_records_only_from_csv_members_of_valid_archives(spark, tmp_path):
    listings_df = ArchiveFolder(
        spark, write_files(tmp_path, ALL_ARCHIVES), part_bytes=1
    ).listings()
    members = [("a.csv", "NEW"), ("lots/côte.CSV", "DEEP")]
    expected = [
        (archive, *member) for archive in VALID_ARCHIVE_NAMES for member in members
    ]
    assert_same_rows(listings_df.select("archive_name", "member_name", "vin"), expected)


def test_large_member_is_parsed_by_multiple_tasks(spark, tmp_path):
    members = [
        ("large.csv", make_training_csv("L", 100_000)),
        ("small.csv", make_training_csv("S", 9)),
    ]
    input_dir = write_files(tmp_path, {"a.zip": zipped(members)})
    listings_df = (
        ArchiveFolder(spark, input_dir, part_bytes=100_000).listings().dropna()
    )
    tasks_df = listings_df.selectExpr(
        "vin", "if(vin LIKE 'L%', spark_partition_id(), NULL) AS task"
    )
    counts = tasks_df.selectExpr(
        "count(*)", "count(DISTINCT vin)", "count(DISTINCT task)"
    ).first()
    assert counts[:2] == (100_009, 100_009) and counts[2] > 1


def test_empty_directory_returns_empty_manifest(spark, tmp_path):
    assert (
        run_extract(spark, write_files(tmp_path / "in", {}), f"{tmp_path}/out").count()
        == 0
    )


@pytest.mark.parametrize(
    "method", [zipfile.ZIP_DEFLATED, zipfile.ZIP_BZIP2, zipfile.ZIP_LZMA]
)
def test_random_corruption_does_not_fail_task(tmp_path, method):
    rng = random.Random(method)
    filesystem = fs.SubTreeFileSystem(str(tmp_path), fs.LocalFileSystem())
    valid_zip = zipped(MEMBERS.items(), method)
    for _ in range(500):
        corrupt_zip = bytearray(valid_zip)
        corrupt_zip[rng.randrange(len(corrupt_zip))] = rng.choice(
            [0, 1, 255, rng.randrange(256)]
        )
        (tmp_path / "a.zip").write_bytes(corrupt_zip)
        for part in zip_tasks.list_parts(
            filesystem, {"archive_name": "a.zip"}, part_bytes=50
        ):
            assert list(zip_tasks.read_part(filesystem, part))


def test_storage_error_is_not_reported_as_corrupt_archive(tmp_path):
    filesystem = fs.SubTreeFileSystem(str(tmp_path), fs.LocalFileSystem())
    with pytest.raises(zip_tasks.StorageError):
        list(
            zip_tasks.list_parts(filesystem, {"archive_name": "gone.zip"}, part_bytes=1)
        )

    (tmp_path / "a.zip").write_bytes(UNCOMPRESSED_ZIP)
    (part,) = zip_tasks.list_parts(
        filesystem, {"archive_name": "a.zip"}, part_bytes=10_000
    )
    with pytest.raises(zip_tasks.StorageError):
        list(
            zip_tasks.stage_part(
                filesystem, part, fs.SubTreeFileSystem("missing", filesystem)
            )
        )


def test_parses_central_directory_once_and_decompresses_each_member_once(
    tmp_path, monkeypatch
):
    names = [f"{i}.csv" for i in range(20)]
    write_files(tmp_path, {"a.zip": zipped((name, HEADER) for name in names)})
    filesystem = fs.SubTreeFileSystem(str(tmp_path), fs.LocalFileSystem())
    parts = list(
        zip_tasks.list_parts(filesystem, {"archive_name": "a.zip"}, part_bytes=1)
    )
    opened, original_cls = [], zipfile.ZipExtFile
    monkeypatch.delattr(zipfile, "ZipFile")
    monkeypatch.setattr(
        zipfile,
        "ZipExtFile",
        lambda *args: opened.append(args[2]) or original_cls(*args),
    )
    rows = [
        row
        for part in parts
        for row in zip_tasks.stage_part(filesystem, part, filesystem)
    ]
    assert [entry.filename for entry in opened] == names
    assert len(parts) == 20 and not any(row.get("fault") for row in rows)
