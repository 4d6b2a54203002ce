from dataclasses import replace
from datetime import datetime, timedelta, timezone
from decimal import Decimal

import pytest

from cardloom.functions.times import Quarter
from cardloom.operators import features
from cardloom.plans.incremental import FeatureTotals
from cardloom.plans.ingest import Store, load
from cardloom.schemas import CUMULATIVE, EVENT_TIME, GROUP, QUARTERLY
from cardloom.sources.database import Database
from cardloom.sources.dataset import read_table
from cardloom.sources.tables import snapshot_table
from tests.support import (
    NOON,
    assert_same_rows,
    collect_column,
    transactions,
    collect_tuples,
)

END_OF_Q1 = datetime(2024, 3, 31, 23, 59, 59)

COLUMNS = (EVENT_TIME, "cc_num", "category", "state", "amt", "city_pop", "is_fraud")
SAMPLE_ROWS = [
    (datetime(2024, 1, 1), 111, "grocery", "CA", "10.00", 1000, 0),
    (datetime(2024, 2, 29, 12), 111, "grocery", "CA", "20.01", 2000, 1),
    (END_OF_Q1, 222, "grocery", "CA", None, None, None),
    (END_OF_Q1.replace(microsecond=500000), 222, "travel", "NY", "100.00", 500, 1),
    (datetime(2024, 4, 1), 111, "travel", "NY", "50.00", 500, 0),
    (datetime(2024, 1, 15, 8), None, None, "TX", "5.00", 10, None),
    (None, None, "grocery", "NY", "7.50", 300, 0),
]


@pytest.fixture
def stored(spark):
    return transactions(spark, [dict(zip(COLUMNS, row)) for row in SAMPLE_ROWS])


@pytest.fixture
def history(spark, tmp_path):
    return snapshot_table(spark, str(tmp_path / "cumulative"), CUMULATIVE).create()


@pytest.fixture
def quarter_history(spark, tmp_path):
    return snapshot_table(spark, str(tmp_path / "quarterly"), QUARTERLY).create()


def collect_sorted_lines(df):
    return sorted(",".join(map(str, row)) for row in collect_tuples(df))


def test_features_round_half_up_and_avg_amount_rounds_to_six_decimals_first(spark):
    groups = {
        "57 of 800": [
            {"is_fraud": int(n < 57), "amt": "-0.04" if n else "0"} for n in range(800)
        ],
        "just under a half": [{"amt": "0.01" if n == 0 else "0"} for n in range(201)],
    }
    df = transactions(
        spark, [{"category": k, **row} for k, v in groups.items() for row in v]
    )
    features_df = features.compute_category_state_features(df).orderBy("category")
    assert collect_tuples(features_df.select("avg_amt", "fraud_rate")) == [
        (Decimal("-0.0400"), Decimal("0.0713")),
        (Decimal("0.0001"), None),
    ]


def test_incremental_merge_matches_full_recompute(stored, spark, tmp_path):
    for start_id in range(1, 8, 2):
        batch_df = stored.filter(f"id IN ({start_id}, {start_id + 1})")
        assert FeatureTotals(spark, str(tmp_path)).merge(batch_df, f"part-{start_id}")
    totals = FeatureTotals(spark, str(tmp_path))
    assert not totals.merge(stored, "part-3")
    columns = [*GROUP, *CUMULATIVE.measures]
    expected_df = features.build_cumulative_snapshot(stored, NOON).select(*columns)
    assert collect_sorted_lines(
        totals.features().select(*columns)
    ) == collect_sorted_lines(expected_df)


def test_quarter_boundaries_and_ranges():
    quarter = Quarter.containing(
        datetime(2024, 1, 1, 0, 30, tzinfo=timezone(timedelta(hours=1)))
    )
    assert (quarter.label, quarter.start) == ("2023-Q4", datetime(2023, 10, 1))
    assert quarter.following.end == END_OF_Q1
    assert quarter.through(Quarter.parse("2024-Q1")) == [quarter, quarter.following]


def test_database_round_trip_preserves_rows(spark, awkward_dir):
    df = read_table(spark, awkward_dir, "raw_transactions")
    table = Database.embedded(spark).transaction_table("stored").create()
    assert table.read().count() == 0
    table.append(df, "import")
    assert_same_rows(collect_tuples(table.create().read()), collect_tuples(df))


@pytest.mark.parametrize("scheme", ["", "file:", "file://"])
def test_embedded_database_accepts_path_or_file_uri(
    spark, tmp_path, monkeypatch, scheme
):
    db_dir = tmp_path / "scratch folder"
    monkeypatch.setattr(
        "cardloom.sources.database.scratch_path", lambda *_: f"{scheme}{db_dir}"
    )
    table = Database.embedded(spark).transaction_table("stored").create()
    table.append(
        transactions(spark, [{"trans_num": "a"}, {"trans_num": "b"}]), "import"
    )
    assert collect_column(table.read(), "trans_num", "trans_num") == ["a", "b"]
    assert (db_dir / "data").is_dir()


def test_generated_ids_require_existing_table_and_reads_include_null_ids(spark):
    database = Database.embedded(spark)
    auto_id_table = replace(database, generates_ids=True).transaction_table("stored")
    with pytest.raises(ValueError, match="must be created in the database"):
        auto_id_table.create()
    database.transaction_table("stored").create().append(
        transactions(spark, [{}] * 9), "with-ids"
    )
    auto_id_table.create().append(transactions(spark, [{"trans_num": "a"}]), "without")
    assert collect_column(auto_id_table.read(), "id", "id") == [None, *range(1, 10)]
