"""Tests that each query with DuckDB reference SQL returns exactly the same rows as that SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from cardloom.queries.catalog import get_all_queries, get_query_sql
from cardloom.runtime.scratch import scratch_scope
from tests.support import assert_matches_sql

QUERIES = {
    name: query for name, query in get_all_queries().items() if get_query_sql(query)
}

JOIN_QUERIES = [
    "batch_feature_lookups",
    "card_history_features",
    "common_points_of_compromise",
    "conflicting_redeliveries",
    "ingest_lag_report",
    "keyless_duplicate_cleanup",
    "monthly_file_load",
    "point_in_time_features",
    "stream_hourly_features",
]


def compare(spark, name, folder):
    with scratch_scope(spark):
        assert_matches_sql(
            QUERIES[name](spark, folder), folder, get_query_sql(QUERIES[name])
        )


@pytest.fixture(scope="class")
def comparisons(request, spark):
    """Run the selected comparisons concurrently, since each one leaves most cores idle."""
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.cls is request.cls
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["folder"]): pool.submit(
            compare, spark, case["name"], request.getfixturevalue(case["folder"])
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


class TestEveryQuery:
    @pytest.mark.parametrize("folder", ["data_dir", "awkward_dir"])
    @pytest.mark.parametrize("name", QUERIES)
    def test_matches_reference_sql(self, comparisons, name, folder):
        comparisons[name, folder].result()


@pytest.mark.usefixtures("no_broadcasts")
@pytest.mark.parametrize("name", JOIN_QUERIES)
def test_matches_reference_sql_without_broadcast_joins(spark, awkward_dir, name):
    compare(spark, name, awkward_dir)
