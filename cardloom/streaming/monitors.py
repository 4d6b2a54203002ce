"""Streaming aggregates over transactions, with support for late and out-of-order data.

Each job upserts the groups changed by a micro-batch into the table opened by its `*_table` function.
Job state is partitioned by event month, and a micro-batch reads only the affected partitions.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cardloom.analytics import bursts
from cardloom.functions import measures
from cardloom.functions.measures import MONEY_TOTAL_TYPE
from cardloom.functions.times import period_start
from cardloom.operators import arrivals
from cardloom.operators.features import compute_category_state_features
from cardloom.operators.projection import enforce_schema
from cardloom.operators.totals import sum_aggregates, totals
from cardloom.runtime.folders import Folder
from cardloom.runtime.scratch import persisted
from cardloom.scaling.joins import prefilter_by_keys
from cardloom.schemas import EVENT_TIME, GROUP, TRANSACTION_KEY
from cardloom.sources.register import KeyTable
from cardloom.sources.tables import FolderTable
from cardloom.sources.upserts import UpsertTable
from cardloom.streaming.runner import start_stream, start_upserts

_HOURLY_KEY_COLUMNS = {"window_start": "timestamp_ntz", "category": "string"}
_HOURLY_TOTAL_COLUMNS = {
    "total_transactions": "bigint",
    "total_amt": MONEY_TOTAL_TYPE,
    "fraud_count": "bigint",
}
# Partition for the few sessions that span a month boundary. Every micro-batch reads it.
_CROSS_MONTH_PARTITION = "across-months"


def live_features_table(spark: SparkSession, path: str) -> UpsertTable:
    columns = {
        **dict.fromkeys(GROUP, "string"),
        "avg_amt": "decimal(12,4)",
        "total_transactions": "bigint",
        "fraud_count": "bigint",
        "fraud_rate": "decimal(10,4)",
    }
    return UpsertTable(spark, path, columns, GROUP).create()


def start_live_features(
    transactions: DataFrame,
    table: UpsertTable,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain cumulative features per category and state from a stream of stored transactions."""
    features = enforce_schema(
        compute_category_state_features(transactions), table.columns
    )
    return start_upserts(features, table, checkpoint, interval)


def velocity_alerts_table(spark: SparkSession, path: str) -> UpsertTable:
    return UpsertTable(
        spark, path, bursts.ALERT_SCHEMA, ["cc_num", "window_start"]
    ).create()


def start_velocity_alerts(
    transactions: DataFrame,
    table: UpsertTable,
    checkpoint: str,
    max_lateness: str | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain card velocity alerts over a one-hour sliding window; late rows add or update alerts.

    By default no late rows are dropped, so each card's 15-minute totals are stored in the checkpoint
    directory. If `max_lateness` is set, e.g. '90 days', Spark's watermarked state is used instead.
    """
    if max_lateness:
        alerts = bursts.detect_velocity_alerts(transactions, max_lateness=max_lateness)
        return start_upserts(alerts, table, checkpoint, interval)

    spark = transactions.sparkSession
    partition_by = {"period": _format_month(F.col("slot_start"))}
    path = Folder(spark, checkpoint).child("slots").path
    slots = FolderTable(spark, path, bursts.SLOT_SCHEMA, partition_by).create()

    def write_batch(batch_df: DataFrame, commit_name: str) -> None:
        if commit_name in table.commits():
            return
        with persisted(bursts.aggregate_slots(batch_df)) as new_slots:
            months = _get_months_in_range(
                new_slots, "slot_start", bursts.SLOTS_PER_WINDOW * bursts.SLOT_DURATION
            )
            existing_slots = slots.read_before(commit_name).filter(
                F.col("period").isin(months)
            )
            slots.append(new_slots, commit_name)
            table.upsert(
                bursts.compute_updated_alerts(
                    prefilter_by_keys(existing_slots, new_slots, ["cc_num"]), new_slots
                ),
                commit_name,
            )

    input_df = transactions.select("cc_num", EVENT_TIME, "amt")
    return start_stream(input_df, checkpoint, write_batch, interval)


def card_sessions_table(spark: SparkSession, path: str) -> UpsertTable:
    start_month = _format_month(F.col("session_start"))
    end_month = _format_month(F.col("session_end"))
    period = F.when(start_month == end_month, start_month).otherwise(
        _CROSS_MONTH_PARTITION
    )
    return UpsertTable(
        spark, path, bursts.SESSION_SCHEMA, ["cc_num", "session_start"], period
    ).create()


def start_card_sessions(
    transactions: DataFrame,
    table: UpsertTable,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Sessionize transactions per card, replacing stored sessions that late rows extend or merge.

    The table serves as the state, because Spark's session windows cannot retract an emitted session.
    """

    def write_batch(batch_df: DataFrame, commit_name: str) -> None:
        if commit_name in table.commits():
            return
        with persisted(bursts.build_partial_sessions(batch_df)) as partial_sessions:
            months = _get_months_in_range(
                partial_sessions, "session_start", 2 * bursts.SESSION_GAP
            )
            existing_sessions = table.read_near(
                partial_sessions, ["cc_num"], [*months, _CROSS_MONTH_PARTITION]
            )
            changes = bursts.merge_sessions(existing_sessions, partial_sessions)
            table.upsert(changes, commit_name, remove_if=changes["absorbed"])

    input_df = transactions.select("cc_num", EVENT_TIME, "amt", "is_fraud")
    return start_stream(input_df, checkpoint, write_batch, interval)


def hourly_features_table(spark: SparkSession, path: str) -> UpsertTable:
    period = _format_month(F.col("window_start"))
    return UpsertTable(
        spark,
        path,
        {**_HOURLY_KEY_COLUMNS, **_HOURLY_TOTAL_COLUMNS},
        list(_HOURLY_KEY_COLUMNS),
        period,
    ).create()


def start_hourly_features(
    messages: DataFrame,
    table: UpsertTable,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Aggregate volume, spend and fraud per category and event hour, directly from a topic.

    Messages are deduplicated by transaction key, keeping the first valid one. The keys seen so far
    are stored in the checkpoint directory.
    """
    seen_keys_path = Folder(messages.sparkSession, checkpoint).child("counted").path
    seen_keys = KeyTable(messages.sparkSession, seen_keys_path, details={}).create()

    def write_batch(batch_df: DataFrame, commit_name: str) -> None:
        if commit_name in table.commits():
            return
        with persisted(batch_df), persisted(
            seen_keys.new_among(batch_df, commit_name)
        ) as new_df:
            keyed_df = new_df.filter(F.isnotnull(TRANSACTION_KEY))
            seen_keys.append(
                keyed_df.withColumn("load_name", F.lit(commit_name)), commit_name
            )
            timestamped_df = new_df.filter("window_start IS NOT NULL")
            increments = totals(timestamped_df, list(_HOURLY_KEY_COLUMNS)).select(
                *_HOURLY_KEY_COLUMNS,
                measures.total_transactions(),
                measures.total_amt(),
                measures.fraud_count()
            )
            months = _get_months_in_range(timestamped_df, "window_start", timedelta())
            partial_totals = increments.unionByName(
                table.read_near(increments, list(_HOURLY_KEY_COLUMNS), months)
            )
            table.upsert(
                partial_totals.groupBy(*_HOURLY_KEY_COLUMNS).agg(
                    *sum_aggregates(list(_HOURLY_TOTAL_COLUMNS))
                ),
                commit_name,
            )

    window_start = period_start(EVENT_TIME, timedelta(hours=1)).alias("window_start")
    valid_df = arrivals.from_messages(messages).filter("valid")
    input_df = valid_df.select(
        "arrival", TRANSACTION_KEY, window_start, "category", "amt", "is_fraud"
    )
    return start_stream(input_df, checkpoint, write_batch, interval)


def _format_month(timestamp: Column) -> Column:
    return F.format_string("%04d-%02d", F.year(timestamp), F.month(timestamp))


def _get_months_in_range(
    df: DataFrame, time_column: str, margin: timedelta
) -> list[str]:
    """Collect the distinct months at +/- `margin` from each row. The calendar bounds the result size."""
    boundary_months = F.array(
        *(
            _format_month(F.col(time_column) + F.lit(offset))
            for offset in (-margin, margin)
        )
    )
    return (
        df.select(F.explode(boundary_months).alias("month"))
        .agg(F.collect_set("month"))
        .first()[0]
    )
