import hashlib
import math
import random
from datetime import date

import pytest

from lotwise.functions import numbers
from lotwise.functions.dates import parse_date
from lotwise.functions.draws import hash_bucket
from lotwise.functions.money import format_money
from lotwise.sources.tables import create_small_df


@pytest.fixture
def check(spark):
    def assert_cases(column_fn, input_type, cases):
        cases = list(cases.items() if isinstance(cases, dict) else cases)
        df = create_small_df(spark, [(value,) for value, _ in cases], f"x {input_type}")
        results = [row[0] for row in df.select(column_fn("x")).collect()]
        assert [
            (value, repr(actual))
            for (value, _), actual in zip(cases, results, strict=True)
        ] == [(value, repr(expected)) for value, expected in cases]

    return assert_cases


def test_parse_date(check):
    may_7 = [
        "2023-05-07",
        "2023-5-7",
        " 2023-05-07 ",
        "2023-05-07 14:05",
        "2023-05-07T23:00-08:00",
    ]
    invalid = [
        None,
        "",
        "n/a",
        "2023-02-29",
        "20230507",
        "05/07/2023",
        "12023",
        "-2023",
        "0000",
    ]
    invalid += ["2023-05-", "2023-05 10:00", "2023-05-07\x7f", "٢٠٢٣"]
    check(
        parse_date,
        "string",
        {
            **dict.fromkeys(may_7, date(2023, 5, 7)),
            **dict.fromkeys(invalid),
            "2023": date(2023, 1, 1),
            "2023-5": date(2023, 5, 1),
            "2024-02-29": date(2024, 2, 29),
        },
    )


def test_parse_csv_number(check):
    valid = {" 12 ": 12.0, "+1.5e3": 1500.0, "5.": 5.0, ".5": 0.5, "NaN": math.nan}
    infinite = {
        "Inf": math.inf,
        "Infinity": math.inf,
        "-Inf": -math.inf,
        "1e999": math.inf,
    }
    invalid = dict.fromkeys(
        [None, " ", "$900", "1,200", "1d", "0x1p3", "nan", "call", "."]
    )
    check(numbers.parse_csv_number, "string", {**valid, **infinite, **invalid})


def test_parse_form_decimal(check):
    valid = {
        "5.": 5.0,
        ".5": 0.5,
        "1e3": 1000.0,
        "007": 7.0,
        "-50": -50.0,
        " 8\t\n": 8.0,
    }
    invalid = [None, "", "NaN", "inf", "1e999", "1d", "0x10", "1,200", "1 2", "١٢"]
    invalid += ["1" * 50_000 + "x"]
    check(numbers.parse_form_decimal, "string", {**valid, **dict.fromkeys(invalid)})


def test_parse_form_integer(check):
    valid = {"2.0": 2, "2.": 2, "-0": 0, "+3": 3, " 4 ": 4, "0" * 30 + "5": 5}
    valid[str(2**63 - 1)] = 2**63 - 1
    invalid = dict.fromkeys([None, "", "2.5", ".0", "1e2", str(2**63)])
    check(numbers.parse_form_integer, "string", {**valid, **invalid})


def test_round_to_bigint(check):
    valid = {2.5: 2, 3.5: 4, -2.5: -2, 0.49999999999999994: 0, -(2.0**63): -(2**63)}
    invalid = dict.fromkeys([None, math.nan, math.inf, 2.0**63, -1e19])
    check(numbers.round_to_bigint, "double", {**valid, **invalid})


def test_round_up_to_step(check):
    cases = {0.0: 0.0, 5e-324: 10.0, -0.1: 0.0, 30.0: 30.0, -15.0: -10.0}
    cases[math.nextafter(30, 31)] = 40.0
    check(lambda x: numbers.round_up_to(x, 10), "double", cases)


def test_bucketize(check):
    cases = {
        -5.0: 0,
        9999.9: 0,
        10_000.0: 1,
        1e300: 20,
        None: None,
        math.nan: None,
        math.inf: None,
    }
    check(lambda x: numbers.bucketize(x, 10_000, 20), "double", cases)


def test_format_money_matches_python_formatting(check):
    rng = random.Random(1)
    amounts = [2.675, 0.125, -0.001, 0.005, 0.015, -0.0, -1250.5]
    amounts += [1e15 + 0.125, 1e23, -1.7e308, 5e-324]
    amounts += [rng.randrange(-(10**7), 10**7) / 200 for _ in range(1000)]
    amounts += [rng.uniform(-1, 1) * 10 ** rng.randrange(-4, 30) for _ in range(1000)]
    check(format_money, "double", [(amount, f"${amount:.2f}") for amount in amounts])
    check(format_money, "double", dict.fromkeys([None, math.nan, -math.inf]))


def test_hash_bucket_uses_md5_prefix_of_seeded_key(check):
    def expected_bucket(key):
        return int(hashlib.md5(f"42:{key or ''}".encode()).hexdigest()[:8], 16) % 100

    keys = [None, "", "V1", " V1", "在庫"]
    check(
        lambda x: hash_bucket(x, 42, 100),
        "string",
        {key: expected_bucket(key) for key in keys},
    )
