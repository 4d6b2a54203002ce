"""Generate a small edge-case dataset with nulls, ties, duplicates, boundary values and hot keys.

All data is synthetic, including the card numbers and the deliberately malformed text.
"""

import csv
import io
import json
from datetime import date, datetime, timedelta
from random import Random

import pyarrow.parquet as pq

from cardloom.schemas import COORDINATES, EVENT_TIME, FIELDS
from cardloom.sources.dataset import TABLES, table_path
from tests.support import make_arrow_table

HOT_CARD = 42
HOT_TIMESTAMP = datetime(2024, 3, 10, 2, 30)
CATEGORIES = ["grocery", "grocery", "fuel", "Fuel", "fuel ", "café", "", None]
STATES = ["CA", "CA", "TX", "ca", "C ", "", None]
EDGE_CASE_TIMESTAMPS = [
    None,
    datetime(1969, 12, 31, 23, 59, 59, 500000),
    datetime(2023, 2, 28, 23),
    datetime(2023, 3, 1),
    datetime(2024, 7, 1),
    datetime(2024, 9, 30, 23, 59, 59),
    datetime(2024, 10, 1),
    datetime(2024, 11, 3, 1, 30),
    datetime(2024, 12, 31, 23, 59, 59),
    datetime(2024, 12, 31, 23, 59, 59, 500000),
    datetime(2025, 1, 1),
]
DIRTY_VALUES = {
    EVENT_TIME: [
        "",
        "2024",
        "2024-02-30",
        "6/21/2024 9:14",
        "2024-03-10T02:30:00.25",
        " 2024-12-01 ",
    ],
    "cc_num": [
        "",
        "nan",
        "inf",
        "1e22",
        "-1e30",
        "7.12345E+15",
        " 12 ",
        "1700000000000000123",
    ],
    "amt": ["", "bad", "NaN", "1.005", "-1.005", "1.5E+2", ".5", "+8", "99999999999"],
    "gender": ["", "M  ", "Female", "É"],
    "state": ["CA ", " CA", "CAL"],
    "lat": ["north", "999.9999995", "-inf", "1e-3"],
    "city_pop": ["", "12.0", "2147483648", "+7"],
    "dob": ["", "5/9/1984", "1984-5-9", "2023-02-29"],
    "unix_time": ["never", "-12.7", "9e99"],
    "is_fraud": ["true", "1.0", "40000", " 1"],
}


def write_edge_case_tables(output_dir):
    rng = Random(7)
    tables = {
        "raw_transactions": _generate_profile_a_rows(rng),
        "raw_transactions_b": _generate_profile_b_rows(rng),
        "topic_messages": _generate_messages(rng),
        "csv_records": _generate_csv_records(rng),
        "feature_history": _generate_snapshot_history(
            rng, "quarter_label", "batch_run_ts"
        ),
        "quarter_feature_history": _generate_snapshot_history(
            rng, "batch_quarter", "run_timestamp"
        ),
        "feature_requests": _generate_feature_requests(rng),
    }
    for name, rows in tables.items():
        rng.shuffle(rows)
        pq.write_table(
            make_arrow_table(TABLES[name], rows), table_path(output_dir, name)
        )


def _random_timestamp(rng):
    if rng.random() < 0.1:
        return rng.choice(EDGE_CASE_TIMESTAMPS)
    day = datetime(2023, 1, 1) + timedelta(
        days=7 * rng.randrange(104) + rng.randrange(2)
    )
    return day + timedelta(minutes=5 * rng.choice([0, 1, 2, 6, 12, 13, 100, 270]))


def _random_transaction(rng):
    card = (
        HOT_CARD if rng.random() < 0.4 else rng.choice([None, -5, 0, *range(100, 160)])
    )
    holder_id = (card or 0) // 2
    address_id = (card or 0) // 3
    transaction_id = rng.randrange(9000)
    coordinate_values = [
        None,
        "40.500000",
        "40.500000",
        "-33.000001",
        "90.000000",
        "180.000001",
    ]
    choices = {
        EVENT_TIME: [_random_timestamp(rng)],
        "cc_num": [card],
        "merchant": ["Hub", "Hub", "", None, 'The "A", Ltd', f"shop {card}", "a\\b\nc"],
        "category": CATEGORIES,
        "amt": [None, "10.00", "10.00", "-30.00", "0.00", "0.01", "25.00", "1000.00"],
        "first": [f"Ann{holder_id}", f" ANN{holder_id} ", "", None],
        "last": ["Élan", "Élan", "élan"],
        "gender": ["F", "", None],
        "street": [f"{address_id} Elm Row"] * 8 + [f"{card} Oak Way", " ", None],
        "city": ["Wick 🏠"],
        "state": STATES,
        "zip": ["00501"],
        "city_pop": [None, -1, 0, 9, 10, 2147483647],
        "job": ["null", "Buyer, fleet", None],
        "dob": [None, date(1984, 2, 29), date(2004, 2, 29), date(2024, 7, 1)],
        "trans_num": [None, "", f"k{transaction_id}", f"K{transaction_id}"],
        "unix_time": [None, 1719792059, 1719792060, -(2**63), -60],
        "is_fraud": [0] * 12 + [1, 2, -1, None],
        **dict.fromkeys(COORDINATES, coordinate_values),
    }
    return {name: rng.choice(values) for name, values in choices.items()}


def _random_overrides(choices, probability, rng):
    return {
        name: rng.choice(values)
        for name, values in choices.items()
        if rng.random() < probability
    }


def _with_audit_columns(rows, rng):
    return [
        row | {"id": 3 * i - 10, "ingested_at": _random_timestamp(rng)}
        for i, row in enumerate(rows)
    ]


def _generate_profile_a_rows(rng):
    """Generate skewed rows: over half belong to one card, and most of those duplicate one purchase."""
    purchase = _random_transaction(rng) | {
        EVENT_TIME: HOT_TIMESTAMP,
        "cc_num": HOT_CARD,
        "amt": "10.00",
    }
    purchase |= {"merchant": "Hub", "street": "1 Depot", "state": "TX"}
    purchase |= dict.fromkeys(COORDINATES, "1.000000")
    duplicates = [
        purchase | {"trans_num": None if i % 5 else f"c{i}"} for i in range(5000)
    ]
    return _with_audit_columns(
        [_random_transaction(rng) for _ in range(8000)] + duplicates, rng
    )


def _generate_profile_b_rows(rng):
    edge_case_values = {
        "cc_num": ["+12", "007", "9223372036854775808", "1.0", " 12", ""],
        "amt": ["100000000.00", "-99999999.99"],
        "gender": ["M ", "n/a"],
        "state": ["NY  ", " OH"],
        "lat": [float("nan"), float("inf"), 999.9999996, 999.9999994],
    }
    rows = []
    for _ in range(300):
        row = _random_transaction(rng) | {"cc_num": "100"}
        row |= {name: row[name] and float(row[name]) for name in COORDINATES}
        row |= _random_overrides(edge_case_values, 0.1, rng)
        rows.append(row | {EVENT_TIME: row[EVENT_TIME] or HOT_TIMESTAMP})
    return _with_audit_columns(rows, rng)


def _random_raw_fields(rng):
    transaction = _random_transaction(rng)
    row = {
        name: None if value is None else str(value)
        for name, value in transaction.items()
    }
    row["trans_num"] = rng.choice(["hot", None, "", f"k{rng.randrange(200)}", " k1"])
    return row | _random_overrides(DIRTY_VALUES, 0.06, rng)


def _generate_messages(rng):
    invalid_payloads = [
        None,
        "",
        "null",
        "[1]",
        '[{"amt": "1"}]',
        "{}",
        '{"amt": "1',
        "{'amt': '1'}",
    ]
    return [
        {
            "msg_partition": i % 3,
            "msg_offset": i // 3 + 5,
            "published_at": datetime(2024, 12, 26) + timedelta(hours=rng.randrange(96)),
            "payload": (
                json.dumps(_random_raw_fields(rng))
                if i % 15
                else rng.choice(invalid_payloads)
            ),
        }
        for i in range(900)
    ]


def _generate_csv_records(rng):
    headers = {
        "B.csv": ["", *FIELDS],
        "a 1+1.csv": ["amt", "channel", *reversed(FIELDS)],
        "é.csv": ["trans_num", "category", "state", "AMT"],
    }
    rows = [{"file_name": "only-header.csv", "record_no": 0, "record_text": "amt"}]
    for file_name, header in headers.items():
        lines = [header]
        for _ in range(200):
            raw_fields = _random_raw_fields(rng)
            cells = [
                raw_fields.get(field) or rng.choice(["", "1", "1", "1"])
                for field in header
            ]
            lines.append(
                rng.choice([cells] * 9 + [[], header, cells[:3], [*cells, "surplus"]])
            )
        for i, cells in enumerate(lines):
            buffer = io.StringIO()
            csv.writer(buffer).writerow(cells)
            record = buffer.getvalue().removesuffix("\r\n")
            rows.append(
                {"file_name": file_name, "record_no": 2 * i - 3, "record_text": record}
            )
    return rows


def _generate_snapshot_history(rng, label_column, run_time_column):
    versions = [
        ("2023-Q2", datetime(2023, 4, 1)),
        ("2023-Q4", datetime(2023, 10, 1, 0, 2, 17, 386000)),
        ("2024-Q1", datetime(2024, 1, 1)),
        ("2024-Q1", HOT_TIMESTAMP),
        ("2024-Q3", datetime(2024, 7, 1)),
        ("2024-q4", datetime(2024, 12, 20)),
        ("2024-Q4", datetime(2024, 12, 20)),
    ]
    rows = [
        {
            label_column: version[0],
            run_time_column: version[1],
            "category": rng.choice(CATEGORIES),
            "state": rng.choice(STATES),
            "avg_amt": rng.choice([None, "0.0000", "-4.5000", "12.3456"]),
            "total_transactions": rng.choice([None, -3, 7, 2**31 - 1]),
            "fraud_count": rng.choice([None, 0, 2]),
            "fraud_rate": rng.choice([None, "0.0000", "0.0125", "0.0500", "0.2000"]),
            "avg_velocity_per_card": "9.93",
        }
        for version in versions
        for _ in range(60)
    ]
    rng.shuffle(rows)
    return _with_audit_columns(rows, rng)


def _generate_feature_requests(rng):
    rows = [
        {
            "request_id": request_id,
            "requested_at": _random_timestamp(rng) or HOT_TIMESTAMP,
            "quarter_arg": rng.choice(
                [None, None, "", "2024-Q1", "2024-q4", " 2024-Q1"]
            ),
            "state_arg": rng.choice([None, "", "ca", "TX", "c ", "zz"]),
            "limit_arg": rng.choice([None, -1, 0, 1, 2, 70, 5000, 5001, 2**31 - 1]),
        }
        for request_id in range(400)
    ]
    return rows + rows[:20]
