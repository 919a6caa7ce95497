import math

from lotwise.jobs.quarantine import run_quarantine
from lotwise.sources.archives import read_zipped_listings
from lotwise.sources.csv_files import read_listing_csv, read_numbered_lines
from tests.compare import assert_same_rows
from tests.conftest import session_settings
from tests.made_up import HEADER, write_files, zipped

DAY = "2023-01-05"

# Synthetic lines, most deliberately malformed: (raw text, parsed record, quarantine reasons).
LINES = [
    (
        f'A,S,{DAY},{DAY},3,2,1,extra,"more, text"',
        ("A", "S", DAY, DAY, 3.0, 2.0, 1.0),
        "",
    ),
    (
        f'" B","S,""4""",{DAY},{DAY}," 3 ",2e1,"1"',
        (" B", 'S,"4"', DAY, DAY, 3.0, 20.0, 1.0),
        "",
    ),
    (
        '#C, 在庫 ,,"",NaN,-Inf,',
        ("#C", " 在庫 ", None, None, math.nan, -math.inf, None),
        "",
    ),
    ("D,S", ("D", "S", None, None, None, None, None), "short_line"),
    ('E,"1,2,3,4,5,6,7"', ("E", "1,2,3,4,5,6,7", *[None] * 5), "short_line"),
    (",,,,,,", (None,) * 7, "missing_vin"),
    (",", (None,) * 7, "short_line,missing_vin"),
    (
        'F,NULL,n/a, ,$900,"1,200",1d',
        ("F", "NULL", "n/a", " ", None, None, None),
        "bad_firstseen,bad_lastseen,bad_msrp,bad_askprice,bad_mileage",
    ),
    (
        HEADER,
        ("vin", "stock", "first", "last", None, None, None),
        "bad_firstseen,bad_lastseen,bad_msrp,bad_askprice,bad_mileage",
    ),
    (
        f"G,a\rb,{DAY},{DAY},3,call,1",
        ("G", "a\rb", DAY, DAY, 3.0, None, 1.0),
        "bad_askprice",
    ),
    ('H\r,"S\r",,,,,', ("H\r", "S\r", *[None] * 5), ""),
    ("I\0,back\\slash" + "," * 21_000, ("I\0", "back\\slash", *[None] * 5), ""),
    ('"J",""""' + "," * 21_000, ("J", '"', *[None] * 5), ""),
]
TEXTS = [text for text, _, _ in LINES]
FILES = {
    "plain.csv": "\n".join([HEADER, *TEXTS]) + "\n",
    "a b+c%20é.CSV": "\r\n".join(["﻿", " \t", "other,names", "", *TEXTS]),
    "header_only.csv": HEADER,
    "empty.csv": "",
    "notes.txt": "not\nlistings",
}
FIRST_LINE_NO = {"plain.csv": 2, "a b+c%20é.CSV": 5}
RECORDS = [(name, *record) for name in FIRST_LINE_NO for _, record, _ in LINES]


def test_maps_fields_by_position_and_parses_invalid_values_as_null(spark, tmp_path):
    assert_same_rows(read_listing_csv(spark, write_files(tmp_path, FILES)), RECORDS)


def test_zipped_files_return_same_records(spark, tmp_path):
    input_dir = write_files(tmp_path, {"all.zip": zipped(FILES.items())})
    assert_same_rows(
        read_zipped_listings(spark, input_dir).drop("archive_name"), RECORDS
    )


def test_empty_directory_returns_no_records(spark, tmp_path):
    assert read_listing_csv(spark, str(tmp_path)).count() == 0


def test_each_line_is_accepted_or_quarantined(spark, tmp_path):
    input_dir = write_files(tmp_path / "in", FILES)
    accepted_df, quarantined_df = run_quarantine(spark, input_dir, f"{tmp_path}/out")
    lines = [
        (name, line_no, *line)
        for name, first_line_no in FIRST_LINE_NO.items()
        for line_no, line in enumerate(LINES, first_line_no)
    ]
    assert_same_rows(
        accepted_df,
        [(f, n, *record) for f, n, _, record, reasons in lines if not reasons],
    )
    assert_same_rows(
        quarantined_df,
        [(f, n, reasons, text) for f, n, text, _, reasons in lines if reasons],
    )


def test_lines_are_numbered_across_file_splits(spark, tmp_path):
    lines = (
        [" " * 900] * 3
        + [HEADER]
        + [f"line {n}" if n % 7 else "" for n in range(5, 2000)]
    )
    input_dir = write_files(tmp_path, {"large.csv": "\n".join(lines)})
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1500"}):
        numbered_df = read_numbered_lines(spark, input_dir)
    assert_same_rows(
        numbered_df, [("large.csv", n, f"line {n}") for n in range(5, 2000) if n % 7]
    )
