import json
from datetime import datetime
from decimal import Decimal
from itertools import permutations

import pytest

from cardloom.operators import serving
from cardloom.plans.incremental import ServingTable
from cardloom.queries import serving_sql, steps, steps_sql
from cardloom.queries.serving import feature_documents
from cardloom.schemas import CUMULATIVE
from tests.support import (
    collect_column,
    collect_dicts,
    make_df,
    run_sql,
    collect_tuples,
)

RUNS = [
    ("2024-Q2", datetime(2024, 4, 1)),
    ("2024-Q2", datetime(2024, 4, 1, 6)),
    ("2024-Q1", datetime(2024, 5, 6, 11, 12, 45, 957895)),
]
GROUPS = [
    ("Travel", "NY"),
    ("grocery", "CA"),
    ("grocery", "ca"),
    ("grocery", None),
    (None, "TX"),
]


@pytest.fixture
def history(spark):
    rows = [
        {
            "quarter_label": quarter,
            "batch_run_ts": run_ts,
            "category": category,
            "state": state,
        }
        for quarter, run_ts in RUNS
        for category, state in reversed(GROUPS)
    ]
    return make_df(
        spark, CUMULATIVE.columns, [{"id": n, **row} for n, row in enumerate(rows)]
    )


def parse_document_rows(document):
    rows = json.loads(document, parse_float=Decimal)["data"]
    return [
        row | {"batch_run_ts": datetime.fromisoformat(row["batch_run_ts"])}
        for row in rows
    ]


def fetch_sql_rows(data_dir, query):
    columns, rows = run_sql(data_dir, query)
    return [dict(zip(columns[1:], row[1:])) for row in sorted(rows)]


@pytest.mark.parametrize(
    ("arguments", "rows"),
    [
        ({}, 15),
        ({"quarter": "", "state": ""}, 15),
        ({"quarter": "2024-Q2"}, 10),
        ({"quarter": "2024-q2"}, 0),
        ({"quarter": "2024-Q1", "state": "ca"}, 1),
        ({"state": " ca"}, 0),
        ({"state": "' OR '1'='1"}, 0),
        ({"state": "tx", "limit": 2}, 2),
        ({"limit": 0}, 0),
        ({"limit": 5000}, 15),
    ],
)
def test_lookup_applies_filters_before_limit(history, arguments, rows):
    assert collect_column(serving.lookup_features(history, **arguments), "row_no") == [
        *range(1, rows + 1)
    ]


@pytest.mark.parametrize("limit", [-1, 5001])
def test_lookup_rejects_out_of_range_limit(history, limit):
    with pytest.raises(ValueError):
        serving.lookup_features(history, limit=limit)


def test_latest_features_ignore_quarter_label_and_sort_by_code_point_nulls_last(
    history,
):
    expected = [(n, *RUNS[-1], *group) for n, group in enumerate(GROUPS, 1)]
    assert [
        row[:5] for row in collect_tuples(serving.get_latest_features(history))
    ] == expected


def test_empty_history_returns_json_responses_with_no_rows(history):
    latest_df = serving.build_json_response(
        serving.get_latest_features(history.limit(0)), with_quarter=True
    )
    assert collect_tuples(latest_df) == [
        (None, 0, '{"quarter":null,"count":0,"data":[]}')
    ]
    lookup_df = serving.build_json_response(serving.lookup_features(history.limit(0)))
    assert collect_tuples(lookup_df) == [(None, 0, '{"count":0,"data":[]}')]


def test_json_responses_match_sql_rows_in_order(spark, any_dir):
    lookup_response, latest_response = collect_dicts(
        feature_documents(spark, any_dir), "route"
    )
    [texas_response] = collect_dicts(steps.result_document(spark, any_dir))
    for response, query in (
        (lookup_response, steps_sql.RECENT_FEATURES),
        (latest_response, serving_sql.LATEST_FEATURES),
        (texas_response, steps_sql.QUERY_FEATURES),
    ):
        expected = fetch_sql_rows(any_dir, query)
        assert parse_document_rows(response["document"]) == expected
        assert (
            json.loads(response["document"])["count"]
            == response["row_count"]
            == len(expected)
        )
    assert "quarter" not in json.loads(lookup_response["document"])
    first_label = parse_document_rows(latest_response["document"])[0]["quarter_label"]
    assert (
        json.loads(latest_response["document"])["quarter"]
        == latest_response["latest_quarter"]
        == first_label
    )


def test_upserts_are_order_independent(spark, tmp_path):
    older_ts, newer_ts = RUNS[0][1], RUNS[1][1]
    batches = [
        [
            {"id": 9, "batch_run_ts": older_ts, "fraud_count": 1},
            {"id": 8, "batch_run_ts": older_ts, "state": ""},
        ],
        [{"id": 1, "batch_run_ts": newer_ts, "fraud_count": 2}],
        [{"id": 2, "batch_run_ts": newer_ts, "fraud_count": None}],
    ]
    for index, permutation in enumerate(permutations(batches)):
        table = ServingTable(spark, str(tmp_path / str(index)))
        for batch in permutation:
            table.upsert(make_df(spark, CUMULATIVE.columns, batch))
        actual = collect_tuples(
            table.read().select("state", "batch_run_ts", "fraud_count"), "state"
        )
        assert actual == [(None, newer_ts, None), ("", older_ts, None)]
