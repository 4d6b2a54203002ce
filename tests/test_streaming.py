import re
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from cardloom.queries import live_sql
from cardloom.schemas import CUMULATIVE, EVENT_TIME
from cardloom.sources.dataset import read_table
from cardloom.sources.tables import snapshot_table, transaction_table
from cardloom.sources.topics import FolderTopic
from cardloom.streaming import enrichment, monitors
from cardloom.streaming.replay import split_by_arrival_time, replay
from tests.support import (
    NOON,
    assert_matches_sql,
    collect_column,
    make_df,
    messages,
    get_physical_plan,
    transactions,
    collect_tuples,
)

STORE_MONITORS = {
    "features": (
        monitors.live_features_table,
        monitors.start_live_features,
        live_sql.STREAM_CUMULATIVE_FEATURES,
    ),
    "alerts": (
        monitors.velocity_alerts_table,
        monitors.start_velocity_alerts,
        live_sql.STREAM_VELOCITY_ALERTS,
    ),
    "sessions": (
        monitors.card_sessions_table,
        monitors.start_card_sessions,
        live_sql.STREAM_CARD_SESSIONS,
    ),
}


@pytest.fixture
def store(spark, tmp_path):
    return transaction_table(spark, str(tmp_path / "store")).create()


@pytest.fixture
def topic(spark, tmp_path):
    return FolderTopic(spark, str(tmp_path / "topic")).create()


def make_purchases_df(spark, *minute_offsets):
    rows = [
        {"cc_num": 1, EVENT_TIME: NOON + timedelta(minutes=m), "amt": 1}
        for m in minute_offsets
    ]
    return transactions(spark, rows)


def replay_with_crash(batches, source, start_query, sink, method_name, monkeypatch):
    """Replay batches, simulating a crash after the second is written but before it is checkpointed."""
    original_write = getattr(sink, method_name)

    def write_then_fail(*args, **kwargs):
        original_write(*args, **kwargs)
        raise OSError("the machine went away")

    replay(batches[:1], source, start_query)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="went away"
    ):
        patch.setattr(sink, method_name, write_then_fail)
        replay(batches[1:2], source, start_query)
    replay(batches[2:], source, start_query)


@pytest.mark.parametrize("name", STORE_MONITORS)
def test_monitor_matches_sql_after_out_of_order_batches_and_crash(
    spark, awkward_dir, store, tmp_path, monkeypatch, name
):
    open_table, start_monitor, reference_sql = STORE_MONITORS[name]
    table = open_table(spark, str(tmp_path / "result"))
    transactions_df = read_table(spark, awkward_dir, "raw_transactions")
    batches = [
        transactions_df.filter(F.pmod(F.hash("id"), 3) == bucket) for bucket in range(3)
    ]

    def start_query():
        return start_monitor(store.stream(), table, str(tmp_path / "at"))

    replay_with_crash(batches, store, start_query, table, "upsert", monkeypatch)
    assert len(table.commits()) == 3
    assert_matches_sql(table.read(), awkward_dir, reference_sql)


def test_hourly_features_count_transactions_exactly_once_after_crash(
    spark, awkward_dir, topic, tmp_path, monkeypatch
):
    table = monitors.hourly_features_table(spark, str(tmp_path / "result"))
    batches = split_by_arrival_time(
        read_table(spark, awkward_dir, "topic_messages"), "published_at", count=3
    )

    def start_query():
        return monitors.start_hourly_features(
            topic.stream(), table, str(tmp_path / "at")
        )

    replay_with_crash(batches, topic, start_query, table, "upsert", monkeypatch)
    assert_matches_sql(table.read(), awkward_dir, live_sql.STREAM_HOURLY_FEATURES)


def test_late_events_merge_sessions_and_update_session_start(spark, store, tmp_path):
    table = monitors.card_sessions_table(spark, str(tmp_path / "result"))

    def ingest_and_get_sessions(*minute_offsets):
        store.append(
            make_purchases_df(spark, *minute_offsets), f"part-{len(store.commits())}"
        )
        monitors.start_card_sessions(
            store.stream(), table, str(tmp_path / "at")
        ).awaitTermination()
        rows = collect_tuples(
            table.read().select("session_start", "txn_count"), "session_start"
        )
        return [
            ((start - NOON) // timedelta(minutes=1), count) for start, count in rows
        ]

    assert ingest_and_get_sessions(0, 60, 91) == [(0, 1), (60, 1), (91, 1)]
    assert ingest_and_get_sessions(30) == [(0, 3), (91, 1)]
    assert ingest_and_get_sessions(-30, 45, 91) == [(-30, 5), (91, 2)]


@pytest.mark.parametrize(("name", "counts"), [("alerts", [5, 6]), ("sessions", [1, 6])])
def test_micro_batch_prunes_partitions_to_nearby_months(
    spark, store, tmp_path, monkeypatch, name, counts
):
    open_table, start_monitor, _ = STORE_MONITORS[name]
    table = open_table(spark, str(tmp_path / "result"))
    plans = []
    original_upsert = table.upsert
    midnight_offset = -12 * 60

    def capture_plan_and_upsert(df, *args, **kwargs):
        plans.append(get_physical_plan(df))
        original_upsert(df, *args, **kwargs)

    monkeypatch.setattr(table, "upsert", capture_plan_and_upsert)
    batch_minutes = [(-20, -10, -5, 200_000), (5,), (10, 29)]
    batches = [
        make_purchases_df(spark, *(midnight_offset + m for m in minutes))
        for minutes in batch_minutes
    ]
    replay(
        batches,
        store,
        lambda: start_monitor(store.stream(), table, str(tmp_path / "at")),
    )
    [partition_filter] = re.findall(r"PartitionFilters: \[period.*", plans[-1])
    assert sorted(re.findall(r"\d{4}-\d\d", partition_filter)) == ["2024-04", "2024-05"]
    assert collect_column(table.read(), "txn_count", "txn_count")[-2:] == counts


@pytest.mark.parametrize(("max_lateness", "alerts"), [(None, [5] * 4), ("1 day", [])])
def test_late_event_triggers_alerts_unless_max_lateness_is_exceeded(
    spark, store, tmp_path, max_lateness, alerts
):
    table = monitors.velocity_alerts_table(spark, str(tmp_path / "result"))

    def start_query():
        checkpoint_dir = str(tmp_path / "at")
        return monitors.start_velocity_alerts(
            store.stream(), table, checkpoint_dir, max_lateness
        )

    replay(
        [make_purchases_df(spark, 0, 1, 2, 3, 500_000), make_purchases_df(spark, 14)],
        store,
        start_query,
    )
    assert collect_column(table.read(), "txn_count") == alerts
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_enrichment_writes_exactly_once_and_uses_latest_snapshot(
    spark, topic, tmp_path, monkeypatch
):
    history = snapshot_table(spark, str(tmp_path / "history"), CUMULATIVE).create()
    sink = enrichment.enriched_table(spark, str(tmp_path / "result"))

    def add_snapshot(run_id):
        row = {
            "id": run_id,
            "batch_run_ts": NOON + timedelta(days=run_id),
            "avg_amt": run_id,
        }
        history.append(make_df(spark, CUMULATIVE.columns, [row]), f"run-{run_id}")

    def start_query():
        return enrichment.start_enrichment(
            topic.stream(), history, sink, str(tmp_path / "at")
        )

    batches = [messages(spark, [{"amt": "8"}], offset) for offset in range(4)]
    add_snapshot(1)
    replay_with_crash(batches[:3], topic, start_query, sink, "append", monkeypatch)
    add_snapshot(2)
    replay(batches[3:], topic, start_query)
    assert collect_column(sink.read(), "amt_ratio", "msg_offset") == [8, 8, 8, 4]
