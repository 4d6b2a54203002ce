"""Tests for batch and streaming ingestion. The malformed messages are synthetic."""

import re
from collections import Counter
from dataclasses import replace
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from cardloom.operators import arrivals, dedup, projection
from cardloom.plans import corrections
from cardloom.plans.ingest import Store, import_transactions, load, migrate
from cardloom.queries import ingest, ingest_sql, steps, steps_sql
from cardloom.scaling import joins
from cardloom.schemas import CUMULATIVE, EVENT_TIME, FIELDS, PROFILE_B
from cardloom.sources.dataset import read_table, table_path
from cardloom.sources.tables import snapshot_table, transaction_table
from cardloom.sources.topics import FolderTopic
from cardloom.streaming import consumer
from cardloom.streaming.backlog import batches_table, iter_pending_batches
from cardloom.streaming.consumer import progress_table, start_consumer
from cardloom.streaming.replay import split_by_arrival_time, replay
from tests.support import (
    NOON,
    assert_matches_sql,
    collect_column,
    csv_records,
    collect_dicts,
    messages,
    get_physical_plan,
    stored_rows,
    transactions,
    collect_tuples,
)

INPUT_PAYLOADS = [
    {"trans_num": "a", "amt": "bad"},
    {"trans_num": "a", "amt": "1"},
    {"trans_num": "a", "amt": "2"},
    {"trans_num": "A", "amt": "3", EVENT_TIME: "1999-01-01"},
    {"trans_num": "a ", "amt": "4"},
    {"trans_num": "", "amt": "5"},
    {"trans_num": "", "amt": "6"},
    {"amt": "7"},
    {"amt": "7"},
    {"trans_num": "old", "amt": "8"},
    "{cut off",
]
STORED_AMOUNTS = [0, 1, 3, 4, 5, 7, 7]
NEW_TRANSACTIONS = [("a", 1, 1), ("A", 3, 0), ("a ", 4, 0), ("", 5, 1)]
COUNT_COLUMNS = ("received", "rejected", "duplicate", "inserted")


@pytest.fixture
def store(spark, tmp_path):
    store = Store.open(spark, str(tmp_path / "store"))
    existing_row = {"id": 70, "trans_num": "old", "amt": 0, "ingested_at": NOON}
    import_transactions(transactions(spark, [existing_row]), store.transactions)
    return store


@pytest.fixture
def topic(spark, tmp_path):
    return FolderTopic(spark, str(tmp_path / "topic")).create()


def fail(*_):
    raise OSError("the disk went away")


def assert_loaded_once(store):
    assert collect_column(store.transactions.read(), "amt", "amt") == STORED_AMOUNTS
    assert collect_tuples(store.ledger.read().select(*COUNT_COLUMNS)) == [(11, 2, 3, 6)]
    assert collect_tuples(store.register.entries().drop("id"), "amt") == [
        ("old", "import", 0, 1),
        *[(key, store.ledger.commits()[0], *rest) for key, *rest in NEW_TRANSACTIONS],
    ]
    assert collect_tuples(store.quarantine.read().drop("rejected_at"), "position") == [
        ("0", 0, '{"trans_num": "a", "amt": "bad"}', "amt"),
        ("0", 10, "{cut off", "payload"),
    ]


def test_load_keeps_first_valid_record_per_new_key(spark, store):
    load(arrivals.from_messages(messages(spark, INPUT_PAYLOADS)), store, "batch")
    assert_loaded_once(store)
    existing_row, *new_rows = collect_dicts(store.transactions.read(), "amt")
    assert (existing_row["id"], existing_row["ingested_at"]) == (70, NOON)
    assert (
        len(
            {
                row["id"]
                for row in new_rows
                if row["id"] > 70 and row["ingested_at"] > NOON
            }
        )
        == 6
    )


@pytest.mark.parametrize("broken", ["quarantine", "transactions", "register", "ledger"])
def test_load_retry_is_idempotent_after_any_write_failure(
    spark, store, monkeypatch, broken
):
    batch_df = arrivals.from_messages(messages(spark, INPUT_PAYLOADS))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(getattr(store, broken), "append", fail)
        load(batch_df, store, "batch")
    for _ in range(2):
        load(batch_df, store, "batch")
    assert_loaded_once(store)


def test_load_deduplicates_against_rows_from_interrupted_load(
    spark, store, monkeypatch
):
    first_batch_df = arrivals.from_messages(messages(spark, INPUT_PAYLOADS))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        record = store.register.record
        patch.setattr(
            store.register,
            "record",
            lambda *args: fail() if args[2:] else record(*args),
        )
        load(first_batch_df, store, "first")
    load(
        arrivals.from_messages(messages(spark, [{"trans_num": "a", "amt": "9"}])),
        store,
        "second",
    )
    load(first_batch_df, store, "first")
    assert collect_column(store.transactions.read(), "amt", "amt") == STORED_AMOUNTS
    assert collect_tuples(store.register.lookup("a").drop("id")) == [
        ("a", "first", 1, 2)
    ]


def test_load_does_not_read_existing_transaction_files(spark, store, tmp_path):
    load(arrivals.from_messages(messages(spark, INPUT_PAYLOADS)), store, "first")
    for path in Path(tmp_path / "store" / "transactions").rglob("*.parquet"):
        path.write_text("made-up damage that any read of this file would trip over")
    messages_df = messages(spark, [{"trans_num": key} for key in ("old", "a", "new")])
    load(arrivals.from_messages(messages_df), store, "second")
    assert collect_tuples(
        store.transactions.read(["second"]).select("id", "trans_num")
    ) == [(77, "new")]


def test_ledger_write_scans_batch_once(spark, store, written_plans):
    load(arrivals.from_messages(messages(spark, INPUT_PAYLOADS)), store, "batch")
    [ledger_plan] = [plan for plan in written_plans if "last_position#" in plan]
    assert len(re.findall(r"ReadSchema: .*valid:boolean", ledger_plan)) == 1


def test_insert_prunes_source_metadata_columns(spark, store, written_plans):
    load(arrivals.from_messages(messages(spark, INPUT_PAYLOADS)), store, "batch")
    [insert_plan] = [plan for plan in written_plans if "ingested_at#" in plan]
    assert not re.search(r"ReadSchema: .*(source|position|payload):", insert_plan)


@pytest.mark.parametrize("registered", [True, False])
def test_ledger_counts_null_key_and_duplicate_records_per_file(
    spark, store, registered
):
    files = {
        "keyless": ["amt", "7", "bad", None, ""],
        "known": ["trans_num,amt", "old,8"],
        "mixed": ["amt,trans_num", "1,a", "2,a", "3", "4,"],
        None: ["job", "no amount"],
    }
    records_df = csv_records(spark, files)
    target = store if registered else replace(store, register=None)
    load(arrivals.from_records(records_df.union(records_df)), target, "twice")
    load(
        arrivals.from_records(csv_records(spark, {"empty": ["amt"]})), target, "nothing"
    )
    assert collect_tuples(store.ledger.read().drop("load_name"), "source") == [
        (None, 2, 0, 0, 2, None, 1),
        ("keyless", 4, 2, 0, 2, 14, 2),
        ("known", 2, 0, 2, 0, None, 1),
        ("mixed", 8, 0, 4, 4, 11, 4),
    ]


def test_malformed_message_does_not_block_later_valid_message(spark, store):
    payloads = [
        '{"trans_num":"k","amt":"1"}],"end":1} junk',
        {"trans_num": "k", "amt": "2"},
    ]
    load(arrivals.from_messages(messages(spark, payloads)), store, "batch")
    assert collect_column(store.transactions.read(["batch"]), "amt") == [2]
    assert collect_tuples(store.quarantine.read().select("payload", "reasons")) == [
        (payloads[0], "payload")
    ]


def test_ids_stay_dense_with_multiple_write_tasks(spark, store, monkeypatch):
    monkeypatch.setattr(projection, "ROWS_PER_WRITER", 200)
    for name in "xyz":
        messages_df = messages(
            spark, [{"trans_num": f"{name}{i}"} for i in range(1000)]
        )
        load(arrivals.from_messages(messages_df), store, name)
    ids = collect_column(store.transactions.read(), "id")
    histogram = Counter(16 * row_id // (max(ids) + 1) for row_id in ids)
    assert (
        len(set(ids)) == 3001
        and max(ids) < 4000
        and max(histogram.values()) < 2 * len(ids) / 16
    )


def test_backlog_resumes_after_last_completed_batch(
    spark, store, topic, tmp_path, monkeypatch
):
    checkpoint = str(tmp_path / "at")
    batch_offsets = []

    def flaky_load(batch_df, *args):
        batch_offsets.append(collect_column(batch_df, "position", "position"))
        return fail() if len(batch_offsets) == 2 else load(batch_df, *args)

    topic.append(messages(spark, INPUT_PAYLOADS).repartition(3), "sent")
    monkeypatch.setattr(consumer, "load", flaky_load)
    with pytest.raises(StreamingQueryException):
        start_consumer(topic, store, checkpoint, batch_size=4).awaitTermination()
    start_consumer(topic, store, checkpoint, batch_size=99).awaitTermination()
    assert batch_offsets == [[0, 1, 2, 3], [4, 5, 6, 7], [4, 5, 6, 7], [8, 9, 10]]
    committed_df = (
        batches_table(spark, checkpoint).read().join(store.ledger.read(), "load_name")
    )
    assert collect_column(
        committed_df.select("last.*"), "msg_offset", "msg_offset"
    ) == [3, 7, 10]
    assert collect_column(store.transactions.read(), "amt", "amt") == STORED_AMOUNTS


def split_backlog(spark, messages_df, batch_size, checkpoint, completed=()):
    batches = iter_pending_batches(
        messages_df, "run", batch_size, batches_table(spark, str(checkpoint)), completed
    )
    return {
        name: collect_column(batch_df, "msg_offset", "msg_offset")
        for batch_df, name in batches
    }


def test_restart_at_last_batch_does_not_resplit_backlog(spark, tmp_path, written_plans):
    messages_df = messages(spark, INPUT_PAYLOADS).repartition(3)
    assert len(split_backlog(spark, messages_df, 4, tmp_path)) == 3
    written_plans.clear()
    assert split_backlog(spark, messages_df, 4, tmp_path, {"run.1", "run.2"}) == {
        "run.3": [8, 9, 10]
    }
    assert written_plans == []


def test_large_backlog_writes_payloads_once(spark, tmp_path, setting, written_plans):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    offsets = sorted([*range(6000), 0, 3998])
    messages_df = messages(spark, [None] * 6000)
    with_duplicates_df = messages_df.union(
        messages_df.filter("msg_offset IN (0, 3998)")
    )
    batches = split_backlog(spark, with_duplicates_df, 4000, tmp_path)
    assert batches == {"run.1": offsets[:4000], "run.2": offsets[4000:]}
    assert sum("payload#" in plan for plan in written_plans) == 1


def test_restart_skips_duplicates_at_checkpointed_offset(spark, tmp_path):
    messages_df = messages(spark, INPUT_PAYLOADS[:2]).union(
        messages(spark, INPUT_PAYLOADS[:1])
    )
    assert split_backlog(spark, messages_df, 1, tmp_path) == {
        "run.1": [0],
        "run.2": [0],
        "run.3": [1],
    }
    assert split_backlog(spark, messages_df, 1, tmp_path, {"run.1"}) == {
        "run.2": [1],
        "run.3": [],
    }


def run_backlog_catchup(spark, data_dir, existing_rows, payloads):
    transactions(spark, existing_rows).write.parquet(
        table_path(data_dir, "raw_transactions")
    )
    messages(spark, payloads).write.parquet(table_path(data_dir, "topic_messages"))
    return ingest.stream_backlog_catchup(spark, str(data_dir))


def test_backlog_report_counts_each_commit_once(spark, tmp_path):
    existing_rows = [{"id": 1, "trans_num": key} for key in ("old", "old", None)]
    report_df = run_backlog_catchup(
        spark, tmp_path, existing_rows, [{"amt": "7"}, {"trans_num": "old"}]
    )
    assert collect_tuples(report_df, "batch_no") == [
        (1, 0, 0, 1, 0, 1, 7, 4),
        (2, 0, 1, 1, 0, 0, None, 4),
    ]
    assert (
        len(re.findall(r"transactions/commit=0+-import", get_physical_plan(report_df)))
        == 1
    )


@pytest.mark.parametrize(
    ("sent", "rows"), [([], []), ([None], [(1, 0, 0, 1, 1, 0, None, 0)])]
)
def test_backlog_report_handles_empty_store(spark, tmp_path, sent, rows):
    assert collect_tuples(run_backlog_catchup(spark, tmp_path, [], sent)) == rows


def test_key_index_tracks_all_keys_across_three_loads(spark, awkward_dir):
    entries_df = ingest.key_register_ingest(spark, awkward_dir)
    assert len(set(collect_column(entries_df, "id")) - {None}) == entries_df.count()
    imported_id_expr = "if(load_no = 0, id, NULL) AS id"
    actual_df = entries_df.selectExpr(
        "trans_num", "load_no", imported_id_expr, "amt", "ignored"
    )
    assert_matches_sql(actual_df, awkward_dir, ingest_sql.REGISTERED_NUMBERS)


def test_fields_are_projected_by_exact_name(spark):
    df = spark.sql("SELECT 1 AS AMT, 2.50 AS amt, 'x' AS Job, 3 AS unknown, 4 AS id")
    [projected] = collect_dicts(projection.project_fields(df, keep=["id"]))
    assert projected == {"id": 4, **dict.fromkeys(FIELDS), "amt": "2.50"}


def test_batch_retried_after_crash_is_counted_once(
    spark, store, topic, tmp_path, monkeypatch
):
    progress = progress_table(spark, str(tmp_path / "progress"))
    checkpoint = str(tmp_path / "at")
    topic.append(messages(spark, INPUT_PAYLOADS), "sent")
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(progress, "upsert", fail)
        start_consumer(topic, store, checkpoint, progress).awaitTermination()
    start_consumer(topic, store, checkpoint, progress).awaitTermination()
    assert_loaded_once(store)
    assert collect_tuples(progress.read()) == [(0, 11, 2, 3, 6, 9, 11)]


def test_replay_adds_only_null_key_rows_and_keeps_ids_unique(
    spark, store, topic, tmp_path
):
    topic.append(messages(spark, INPUT_PAYLOADS), "sent")
    for checkpoint in ("first", "first", "second"):
        start_consumer(topic, store, str(tmp_path / checkpoint)).awaitTermination()
    assert collect_column(store.transactions.read(), "amt", "amt") == [
        *STORED_AMOUNTS,
        7,
        7,
    ]
    assert len(set(collect_column(store.transactions.read(), "id"))) == 9


def test_running_consumer_sees_new_messages_and_external_loads(
    spark, store, topic, tmp_path
):
    query = start_consumer(
        topic, store, str(tmp_path / "at"), interval="200 milliseconds"
    )
    try:
        topic.append(messages(spark, [{"trans_num": "a", "amt": "1"}]), "one")
        query.processAllAvailable()
        manual_df = messages(spark, [{"trans_num": "b", "amt": "2"}])
        load(arrivals.from_messages(manual_df), store, "by-hand")
        topic.append(
            messages(spark, [{"trans_num": key, "amt": "3"} for key in "abc"], 1), "two"
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_column(store.transactions.read(), "trans_num", "amt") == [
        "old",
        "a",
        "b",
        "c",
    ]


def test_stream_result_is_independent_of_batch_boundaries(
    spark, awkward_dir, topic, tmp_path
):
    store = Store.open(spark, str(tmp_path / "empty"))
    batches = split_by_arrival_time(
        read_table(spark, awkward_dir, "topic_messages"), "published_at", count=4
    )
    replay(batches, topic, lambda: start_consumer(topic, store, str(tmp_path / "at")))
    assert len(store.ledger.commits()) == 4
    stored_df = store.transactions.read().select(*FIELDS)
    assert_matches_sql(stored_df, awkward_dir, steps_sql.STREAM_DEDUP)


def test_migration_appends_converted_rows_and_quarantines_invalid_rows(spark, store):
    source_rows = [
        {"trans_num": "x", "state": "Ohio"},
        {"trans_num": "x", "state": "OH ", "cc_num": "+12", "lat": 0.1234565},
        {"trans_num": "x", "state": "TX"},
        {"trans_num": "old"},
    ]
    load_name = migrate(transactions(spark, source_rows, PROFILE_B), PROFILE_B, store)
    inserted_df = store.transactions.read([load_name]).selectExpr(
        "id > 70", "state", "cc_num", "lat"
    )
    assert collect_tuples(inserted_df) == [(True, "OH", 12, Decimal("0.123457"))]
    [rejected] = collect_dicts(store.quarantine.read())
    assert (rejected["position"], rejected["reasons"]) == (1, "state")
    assert '"state":"Ohio"' in rejected["payload"]


def test_new_transactions_get_unused_ids(spark, data_dir):
    ids = collect_column(steps.add_audit_columns(spark, data_dir), "id")
    assert len(set(ids)) == len(ids) == steps.new_transactions(spark, data_dir).count()
    assert min(ids) > max(
        row["id"] for row in stored_rows(data_dir, "raw_transactions")
    )


def test_large_batch_conflict_detection_prefilters_store_with_semi_join(spark, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", "4k")
    existing_rows = [
        {"trans_num": key, "amt": "1"} for key in ["", None, *map(str, range(2000))]
    ]
    stored_df = transactions(
        spark, [*existing_rows, *[{"trans_num": key, "amt": 9} for key in ("5", "900")]]
    )
    changes = [
        ("5", "9"),
        ("", None),
        (None, "2"),
        ("new", "3"),
        ("new", "4"),
        ("once", "5"),
    ]
    messages_df = messages(
        spark,
        [*existing_rows[:300], *[{"trans_num": k, "amt": amt} for k, amt in changes]],
    )
    conflicts_df = dedup.find_conflicting_duplicates(
        arrivals.from_messages(messages_df), stored_df
    )
    select_exprs = (
        "trans_num",
        "kept_in",
        "changed_fields",
        "kept.amt AS kept_amt",
        "sent.amt",
    )
    assert collect_tuples(conflicts_df.selectExpr(*select_exprs), "trans_num") == [
        ("", "store", "amt", 1, None),
        ("5", "store", "amt", 1, 9),
        ("new", "topic", "amt", 3, 4),
    ]
    assert "BroadcastHashJoin LeftSemi" in get_physical_plan(conflicts_df)


def test_bulk_corrections_shuffle_only_matching_rows(
    spark, setting, tmp_path, monkeypatch
):
    setting("spark.sql.autoBroadcastJoinThreshold", "4k")
    shuffled_counts = []
    join_skewed = joins.join_skewed

    def counting_join(df, *args):
        shuffled_counts.append(df.count())
        return join_skewed(df, *args)

    monkeypatch.setattr(joins, "join_skewed", counting_join)
    keys = [None, "", "0", *map(str, range(2000))]
    stored_df = transactions(
        spark, [{"trans_num": key, "amt": 1, "job": key} for key in keys]
    )
    amount_updates = [
        {"trans_num": key, "amt": "2"} for key in [*keys[:201], "unknown"]
    ]
    corrections_df = arrivals.from_messages(
        messages(spark, [*amount_updates, {"trans_num": "0", "is_fraud": "1"}])
    )
    corrected_table = transaction_table(spark, str(tmp_path / "corrected"))
    snapshots = snapshot_table(spark, str(tmp_path / "snapshots"), CUMULATIVE).create()
    restated_df = corrections.apply_corrections(
        stored_df, corrections_df, corrected_table, snapshots, NOON
    )

    expected = collect_dicts(stored_df, "id")
    for row in expected[1:201]:
        row.update(amt=2, is_fraud=1 if row["trans_num"] == "0" else None)
    assert collect_dicts(corrected_table.read().drop("event_quarter"), "id") == expected
    counts_df = restated_df.select(
        "changed_amounts", "changed_labels", "total_transactions"
    )
    assert collect_tuples(counts_df) == [(200, 2, 2003)]
    assert 200 <= sum(shuffled_counts) < 220
