"""Synthetic listings, requests, files and archives for tests, many deliberately malformed."""

import io
import math
import random
import warnings
import zipfile
from collections.abc import Iterable, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lotwise.schemas import TABLE_SCHEMAS

HEADER = "vin,stock,first,last,list,ask,miles"

_EDGE_CASE_VINS = [
    None,
    "",
    " V1",
    "v1",
    "V1 ",
    "V1 |",
    "V1|",
    "N/A",
    "O'Neil",
    "é",
    "é",
    "～",
    "🚙",
]
_EDGE_CASE_STOCKNUMS = [None, "", "tbd", " 7", "007", "a,b", "在庫", "x" * 2000]
_EDGE_CASE_DATES = [
    None,
    "",
    "n/a",
    "2023",
    "2023-5",
    "2023-5-7",
    " 2023-05-07 ",
    "\t2023-05-07",
    "2023-02-29",
    "2023-05-07T10:00:00-05:00",
    "2023-05-07 junk",
    "2023-05 junk",
    "20230507",
    "05/07/2023",
    "12023-05-07",
    "+2023-05-07",
    "0000-01-01",
    "1970-01-01",
    "1969-12-31",
    "2024-02-29",
]
_EDGE_CASE_AMOUNTS = [
    None,
    math.nan,
    math.inf,
    -math.inf,
    0.0,
    -0.0,
    -1.0,
    0.5,
    2.5,
    3.5,
    999999.0,
]
_EDGE_CASE_FIELDS = [
    None,
    "",
    " ",
    "abc",
    "NaN",
    "inf",
    "1e999",
    "1d",
    "0x10",
    "1,200",
    "١٢",
    "5.",
    ".5",
    "1e3",
    "007",
    "-50",
    "+8",
    " 12\t",
    " 12",
    "12\n",
    "2.0",
    "-0",
    "2.5",
    "1e12",
    "9" * 400,
]


def make_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate small tables with every edge-case value and a hot key in a third of the rows."""
    rng = random.Random(seed)
    updates = [
        (update_id, _time(rng, 3600), *_raw_listing(rng)) for update_id in range(400)
    ]
    requests = [_request(rng, request_id) for request_id in range(400)]
    cars_by_vin = {
        car[0]: car for car in (_car(rng) for _ in range(600)) if car[0] is not None
    }
    tables = {
        "raw_listings": _with_duplicates(rng, [_raw_listing(rng) for _ in range(900)]),
        "listing_updates": _with_duplicates(rng, updates),
        "scored_listings": _with_duplicates(
            rng, [_scored_listing(rng) for _ in range(400)]
        ),
        "cars": list(cars_by_vin.values()),
        "price_requests": _with_duplicates(rng, requests),
        "forest_nodes": _malformed_forest(rng),
    }
    for rows in tables.values():
        rng.shuffle(rows)
    sales = [
        _sale(rng, sale_id, rng.choice(tables["raw_listings"]))
        for sale_id in range(600)
    ]
    return {**tables, "dealer_sales": _with_duplicates(rng, sales)}


def write_tables(folder: Path, tables: dict[str, list[tuple]]) -> str:
    """Write all tables as Parquet and return the folder path. Omitted tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        write_rows(folder / f"{name}.parquet", tables.get(name, []), schema)
    return str(folder)


def write_rows(path: Path, rows: Iterable[Sequence], schema: StructType) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, to_arrow_schema(schema)), path)


def write_files(folder: Path, files: dict[str, str | bytes]) -> str:
    folder.mkdir(parents=True, exist_ok=True)
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(folder)


def zipped(
    members: Iterable[tuple[str, str | bytes]], method: int = zipfile.ZIP_DEFLATED
) -> bytes:
    buffer = io.BytesIO()
    with warnings.catch_warnings(), zipfile.ZipFile(buffer, "w", method) as archive:
        warnings.filterwarnings("ignore", "Duplicate name")
        for name, data in members:
            archive.writestr(name, data)
    return buffer.getvalue()


def make_training_csv(vin_prefix: str, num_rows: int) -> str:
    """Generate a CSV of valid listings whose asking price is a function of MSRP and mileage."""
    rng = random.Random(vin_prefix)
    lines = [HEADER]
    for i in range(num_rows):
        msrp = rng.randrange(15_000, 90_000)
        mileage = rng.randrange(150_000)
        first_seen = _day(rng)
        last_seen = first_seen + timedelta(rng.randrange(90))
        price = round(msrp * (1 - mileage / 250_000))
        lines.append(
            f"{vin_prefix}{i},S{i % 7},{first_seen},{last_seen},{msrp},{price},{mileage}"
        )
    return "\n".join(lines) + "\n"


def _maybe_edge_case(
    rng: random.Random, value, edge_cases: Sequence, probability: float = 0.12
):
    return rng.choice(edge_cases) if rng.random() < probability else value


def _vin(rng: random.Random) -> str | None:
    if rng.random() < 1 / 3:
        return "0" * 17
    return _maybe_edge_case(rng, f"V{rng.randrange(700):016}", _EDGE_CASE_VINS)


def _stocknum(rng: random.Random) -> str | None:
    return (
        "TBD"
        if rng.random() < 1 / 3
        else _maybe_edge_case(rng, f"S{rng.randrange(150)}", _EDGE_CASE_STOCKNUMS)
    )


def _day(rng: random.Random) -> date:
    return date(2023, 1, 1) + timedelta(rng.randrange(400))


def _time(rng: random.Random, step_seconds: int) -> datetime:
    steps = rng.randrange(3 * 86_400 // step_seconds)
    return datetime(2024, 3, 9) + timedelta(seconds=steps * step_seconds)


def _mileage(rng: random.Random) -> int:
    return rng.choice([0, 2500 * rng.randrange(60), rng.randrange(250_000)])


def _amounts(rng: random.Random, edge_cases: Sequence) -> list:
    msrp = 2500 * rng.randrange(6, 50)
    price = rng.choice([19_995, 500 * rng.randrange(90)])
    return [
        _maybe_edge_case(rng, float(amount), edge_cases)
        for amount in (msrp, price, _mileage(rng))
    ]


def _raw_listing(rng: random.Random) -> tuple:
    first_seen = _day(rng)
    seen_dates = [first_seen, first_seen + timedelta(rng.randrange(-5, 100))]
    raw_dates = [
        _maybe_edge_case(rng, str(day), _EDGE_CASE_DATES) for day in seen_dates
    ]
    return _vin(rng), _stocknum(rng), *raw_dates, *_amounts(rng, _EDGE_CASE_AMOUNTS)


def _scored_listing(rng: random.Random) -> tuple:
    dates = [_maybe_edge_case(rng, _day(rng), [None]) for _ in range(2)]
    days_on_market = _maybe_edge_case(rng, rng.randrange(120), [None, -3, 2000])
    prediction = _maybe_edge_case(rng, rng.uniform(9000, 60_000), _EDGE_CASE_AMOUNTS)
    return (
        _vin(rng),
        _stocknum(rng),
        *dates,
        *_amounts(rng, _EDGE_CASE_AMOUNTS[1:]),
        days_on_market,
        prediction,
    )


def _car(rng: random.Random) -> tuple:
    *leading_fields, msrp, price, _, days_on_market, prediction = _scored_listing(rng)
    mileage = _maybe_edge_case(rng, _mileage(rng), [None, -1, -20_000, 1, 2, 999_999])
    msrp = _maybe_edge_case(rng, msrp, [None])
    price = _maybe_edge_case(rng, price, [None, 1.0])
    return *leading_fields, msrp, price, mileage, days_on_market, prediction


def _request(rng: random.Random, request_id: int) -> tuple:
    mileage = _mileage(rng) + rng.choice([0, 0, 0.5, 1250, 5000, -5000.5])
    values = [
        mileage,
        2500 * rng.randrange(6, 50),
        rng.randrange(120),
        500 * rng.randrange(90),
    ]
    fields = [_maybe_edge_case(rng, str(value), _EDGE_CASE_FIELDS) for value in values]
    return (
        request_id,
        _time(rng, 1),
        _maybe_edge_case(rng, "POST", ["GET", "post", "POST "], 0.05),
        *fields,
    )


def _sale(rng: random.Random, sale_id: int, listing: tuple) -> tuple:
    vin, _, _, last_seen, *_ = listing
    base_date = (
        _day(rng) if last_seen in _EDGE_CASE_DATES else date.fromisoformat(last_seen)
    )
    sold_on = _maybe_edge_case(
        rng, base_date + timedelta(rng.choice([-40, -3, 0, 14, 15])), [None]
    )
    price = _maybe_edge_case(rng, 500.0 * rng.randrange(90), [*_EDGE_CASE_AMOUNTS, 1.0])
    return sale_id, _maybe_edge_case(rng, vin, _EDGE_CASE_VINS), sold_on, price


def _malformed_forest(rng: random.Random) -> list[tuple]:
    """Build trees with missing nodes, unknown features and null thresholds; the last has no root."""
    threshold_steps = {"mileage": 2500.0, "msrp": 2500.0, "days_on_market": 2.0}
    nodes = []
    for tree_id in range(6):
        for node_no in range(1 + (tree_id == 5), 32):
            feature = rng.choice(list(threshold_steps))
            split = (feature, threshold_steps[feature] * rng.randrange(40))
            if node_no > 1:
                split = _maybe_edge_case(
                    rng, split, [(None, None), ("colour", 1.0), (feature, None), None]
                )
            if split:
                nodes.append((tree_id, node_no, *split, rng.uniform(9000, 60_000)))
    return nodes


def _with_duplicates(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    return rows + rng.choices(rows, k=len(rows) // 10)
