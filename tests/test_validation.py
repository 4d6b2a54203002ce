"""Tests for field casting and validation. Card numbers and malformed values are synthetic."""

import math
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cardloom.operators.validation import (
    convert_profile,
    repair_integer_fields,
    validate_fields,
)
from cardloom.schemas import EVENT_TIME, FIELDS, PROFILE_A, PROFILE_B
from tests.support import NOON, collect_dicts, make_df, transactions

REJECTED = object()

PROFILE_A_CASES = [
    ("amt", None, None),
    ("amt", "1.005", Decimal("1.01")),
    ("amt", "-1.005", Decimal("-1.01")),
    ("amt", " +8 ", Decimal("8.00")),
    ("amt", ".5", Decimal("0.50")),
    ("amt", "5.", Decimal("5.00")),
    ("amt", "1.5E+2", Decimal("150.00")),
    ("amt", "99999999.994", Decimal("99999999.99")),
    ("amt", "0e99", Decimal("0.00")),
    ("amt", "1e-999999999", Decimal("0.00")),
    ("amt", "0" * 50 + "1." + "4" * 50, Decimal("1.44")),
    *[
        ("amt", text, REJECTED)
        for text in (
            "",
            " ",
            "NaN",
            "inf",
            "1,204.10",
            "1.5d",
            "1e",
            "1\n",
            "\t1",
            "١٢",
        )
    ],
    ("amt", "99999999.995", REJECTED),
    ("amt", "1e999999999", REJECTED),
    ("amt", "1e2147483647", REJECTED),
    ("amt", "1e99999999999", REJECTED),
    ("lat", "-999.9999994", Decimal("-999.999999")),
    ("lat", "999.9999995", REJECTED),
    ("is_fraud", " +2 ", 2),
    ("is_fraud", "-32768", -32768),
    *[("is_fraud", text, REJECTED) for text in ("", "1.0", "true", "32768", "1e0")],
    ("city_pop", "0002147483647", 2147483647),
    ("city_pop", "2147483648", REJECTED),
    ("cc_num", "3.56637E+15", 3566370000000000),
    ("cc_num", "4000000000000000123", 4000000000000000000),
    ("cc_num", "-9223372036854775808", -(2**63)),
    *[
        ("cc_num", text, None)
        for text in ("", "nan", "****6445", "0x1F", "1_000", "12d")
    ],
    *[
        ("cc_num", text, REJECTED)
        for text in ("inf", " -INFINITY", "1e400", "9223372036854775807")
    ],
    ("unix_time", "-12.7", -12),
    ("state", "CA   ", "CA"),
    ("state", "ca", "ca"),
    ("state", " CA", REJECTED),
    ("state", "CA\t", REJECTED),
    ("gender", "🙂 ", "🙂"),
    ("gender", "  ", ""),
    ("zip", " 00501 ", " 00501 "),
    ("dob", "5/9/1984", date(1984, 5, 9)),
    ("dob", " 2024-02-29 ", date(2024, 2, 29)),
    ("dob", "1582-10-10", date(1582, 10, 10)),
    *[
        ("dob", text, REJECTED)
        for text in (
            "2023-02-29",
            "1984-5-9",
            "0000-01-01",
            "13/1/1984",
            "1984-05-09 00:00",
        )
    ],
    (EVENT_TIME, "6/21/2020 9:14", datetime(2020, 6, 21, 9, 14)),
    (EVENT_TIME, "2024-03-10T02:30:00.25", datetime(2024, 3, 10, 2, 30, 0, 250000)),
    (
        EVENT_TIME,
        "2024-03-10 02:30:00.1234564",
        datetime(2024, 3, 10, 2, 30, 0, 123456),
    ),
    (EVENT_TIME, "2024-03-31 23:59:59.99999951", datetime(2024, 4, 1)),
    (EVENT_TIME, "2024-12-25", datetime(2024, 12, 25)),
    *[
        (EVENT_TIME, f"2024{suffix}", REJECTED)
        for suffix in (
            "",
            "-02-30",
            "-01-01 10",
            "-01-01 24:00",
            "-01-01 10:60",
            "-01-01 10:00Z",
        )
    ],
]

PROFILE_B_CASES = [
    (EVENT_TIME, None, REJECTED),
    ("state", "Ohio ", "Ohio "),
    ("amt", "9999999999.99", Decimal("9999999999.99")),
    ("amt", "1e10", REJECTED),
    ("lat", "1234.56789012", 1234.56789012),
    ("lat", "-Infinity", -math.inf),
    ("lat", "NaN", math.nan),
    ("lat", "1e999", REJECTED),
    ("lat", "", REJECTED),
    ("cc_num", "007.9", "7"),
    ("cc_num", "-0.5", "0"),
    ("cc_num", "1e23", "99999999999999991611392"),
    ("cc_num", "9223372036854775807", "9223372036854775808"),
    ("cc_num", "junk", None),
    ("cc_num", "inf", REJECTED),
]


def texts(spark, rows):
    indexed_rows = [
        {"n": n, EVENT_TIME: str(NOON), **row} for n, row in enumerate(rows)
    ]
    return make_df(
        spark, {"n": "int", **dict.fromkeys(FIELDS, "string")}, indexed_rows
    ).repartition(1)


def collect_validated_rows(spark, rows, profile=PROFILE_A):
    return collect_dicts(validate_fields(texts(spark, rows), profile), "n")


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    ("profile", "cases"),
    [(PROFILE_A, PROFILE_A_CASES), (PROFILE_B, PROFILE_B_CASES)],
    ids="ab",
)
def test_each_value_is_cast_or_rejected(spark, setting, ansi, profile, cases):
    setting("spark.sql.ansi.enabled", ansi)
    results = collect_validated_rows(
        spark, [{field: raw_value} for field, raw_value, _ in cases], profile
    )
    for (field, raw_value, expected), row in zip(cases, results, strict=True):
        if expected is REJECTED:
            assert (row["valid"], row["reasons"]) == (False, field), (field, raw_value)
        else:
            assert (row["valid"], repr(row[field])) == (True, repr(expected)), (
                field,
                raw_value,
            )


def test_reasons_list_all_invalid_fields_in_order(spark):
    [row] = collect_validated_rows(
        spark, [{"state": "CAL", "unix_time": "inf", "amt": "", "lat": "1"}]
    )
    assert row["reasons"] == "amt,state,unix_time"


@settings(max_examples=4, deadline=None, derandomize=True)
@given(
    st.lists(
        st.floats(allow_nan=False, allow_infinity=False), min_size=200, max_size=200
    )
)
def test_repaired_card_numbers_match_truncated_doubles(spark, numbers):
    numbers = [
        *numbers,
        1.7976931348623157e308,
        *[2.0**power for power in range(60, 1024, 37)],
    ]
    rows = [{"cc_num": repr(number)} for number in numbers]
    string_values = [
        row["cc_num"] for row in collect_validated_rows(spark, rows, PROFILE_B)
    ]
    assert string_values == [str(int(number)) for number in numbers]
    bigint_values = [row["cc_num"] for row in collect_validated_rows(spark, rows)]
    assert bigint_values == [int(n) if -(2**63) <= n < 2**63 else None for n in numbers]


@settings(max_examples=4, deadline=None, derandomize=True)
@given(
    st.lists(st.decimals(-2 * 10**8, 2 * 10**8, places=3), min_size=200, max_size=200)
)
def test_amounts_are_rounded_half_away_from_zero_before_range_check(spark, amounts):
    rounded_amounts = [
        amount.quantize(Decimal("0.01"), ROUND_HALF_UP) for amount in amounts
    ]
    actual = [
        row["amt"]
        for row in collect_validated_rows(spark, [{"amt": f"{a:e}"} for a in amounts])
    ]
    assert actual == [
        amount if abs(amount) < 10**8 else None for amount in rounded_amounts
    ]


def test_repair_integer_fields_reports_status(spark):
    expected = {
        " 12 ": (12, "exact"),
        "+12": (12, "changed"),
        "7.12345E+15": (7123450000000000, "changed"),
        "1700000000000000123": (1700000000000000000, "changed"),
        "nan": (None, "missing"),
        None: (None, "missing"),
        "+Inf": (None, "rejected"),
        "1e19": (None, "rejected"),
    }
    rows = collect_dicts(
        repair_integer_fields(texts(spark, [{"unix_time": text} for text in expected])),
        "n",
    )
    assert [(row["unix_time"], row["unix_time_status"]) for row in rows] == list(
        expected.values()
    )


def test_conversion_to_stricter_profile_avoids_floating_point_precision_loss(spark):
    valid_input = {
        "cc_num": "4000000000000000123",
        "lat": 1.2345675,
        "state": "NY  ",
        "amt": "5.25",
    }
    invalid_input = {
        "cc_num": "1e3",
        "lat": math.nan,
        "gender": "n/a",
        "amt": "100000000.00",
    }
    source_df = transactions(spark, [valid_input, invalid_input], PROFILE_B)
    valid_row, invalid_row = collect_dicts(
        convert_profile(source_df, PROFILE_B, PROFILE_A), "id"
    )
    assert (valid_row["cc_num"], valid_row["lat"]) == (
        4000000000000000123,
        Decimal("1.234568"),
    )
    assert (valid_row["state"], valid_row["valid"]) == ("NY", True)
    assert invalid_row["reasons"] == "amt,cc_num,gender,lat"
