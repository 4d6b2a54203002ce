"""Helpers for building small test DataFrames and comparing results."""

import io
import json
import math
import re
from contextlib import redirect_stdout
from datetime import datetime, timedelta
from decimal import Decimal

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from cardloom.schemas import CSV_RECORDS, MESSAGES, PROFILE_A
from cardloom.sources.dataset import TABLES, table_path

NOON = datetime(2024, 5, 1, 12)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "smallint": pa.int16(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def make_arrow_table(columns, rows):
    """Build an Arrow table from dicts. Missing values become null; decimals may be strings."""
    arrays = {}
    for name, dtype in columns.items():
        values = [row.get(name) for row in rows]
        if dtype in _ARROW_TYPES:
            arrays[name] = pa.array(values, _ARROW_TYPES[dtype])
        else:
            decimals = [
                None if value is None else Decimal(str(value)) for value in values
            ]
            arrays[name] = pa.array(
                decimals, pa.decimal128(*map(int, re.findall(r"\d+", dtype)))
            )
    return pa.table(arrays)


def make_df(spark, columns, rows):
    schema = ", ".join(f"`{name}` {dtype}" for name, dtype in columns.items())
    return spark.createDataFrame(make_arrow_table(columns, rows), schema)


def transactions(spark, rows, profile=PROFILE_A):
    """Build a DataFrame of stored transactions. IDs default to the 1-based row number."""
    return make_df(
        spark, profile.columns, [{"id": n, **row} for n, row in enumerate(rows, 1)]
    )


def messages(spark, payloads, first_offset=0):
    """Build messages for one partition, one second apart. Dict payloads are serialized to JSON."""
    rows = [
        {
            "msg_partition": 0,
            "msg_offset": offset,
            "published_at": NOON + timedelta(seconds=offset),
            "payload": json.dumps(payload) if isinstance(payload, dict) else payload,
        }
        for offset, payload in enumerate(payloads, first_offset)
    ]
    return make_df(spark, MESSAGES, rows)


def csv_records(spark, files):
    rows = [
        {"file_name": name, "record_no": record_no, "record_text": text}
        for name, texts in files.items()
        for record_no, text in enumerate(texts)
    ]
    return make_df(spark, CSV_RECORDS, rows)


def collect_dicts(df, *order_by):
    return (df.orderBy(*order_by) if order_by else df).toArrow().to_pylist()


def collect_tuples(df, *order_by):
    return [tuple(row.values()) for row in collect_dicts(df, *order_by)]


def collect_column(df, name, *order_by):
    return [row[name] for row in collect_dicts(df, *order_by)]


def get_physical_plan(df, mode="formatted"):
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain(mode)
    return stdout.getvalue()


def stored_rows(data_dir, table):
    return pq.read_table(table_path(data_dir, table)).to_pylist()


def run_sql(data_dir, statement):
    """Run a DuckDB statement on the tables in data_dir and return its column names and rows."""
    with duckdb.connect() as connection:
        for table in TABLES:
            connection.sql(
                f"CREATE VIEW {table} AS FROM '{table_path(data_dir, table)}'"
            )
        result = connection.sql(statement)
        return result.columns, result.fetchall()


def assert_matches_sql(df, data_dir, statement):
    expected_columns, expected_rows = run_sql(data_dir, statement)
    assert df.columns == expected_columns
    assert_same_rows(collect_tuples(df), expected_rows)


def assert_same_rows(actual, expected):
    """Assert that the rows match in any order, within floating-point tolerance."""
    assert len(actual) == len(expected)
    for left, right in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"{left} != {right}"


def _sort_key(row):
    exact_key = [
        (0,) if value is None or isinstance(value, float) else (1, value)
        for value in row
    ]
    return exact_key, [f"{value:.6e}" for value in row if isinstance(value, float)]


def _values_match(left, right):
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right
