"""Per-card burst detection: sliding-window velocity alerts and sessionisation."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardloom.functions import measures
from cardloom.functions.measures import MONEY_TOTAL_TYPE
from cardloom.functions.times import (
    epoch_micros,
    from_epoch_micros,
    period_index,
    period_start,
)
from cardloom.operators.projection import cast_to_schema, union_all
from cardloom.operators.totals import sum_aggregates, total_aggregates, totals
from cardloom.schemas import EVENT_TIME, HAS_CARD_AND_TIME, ColumnTypes

MIN_ALERT_TRANSACTIONS = 5
SESSION_GAP = timedelta(minutes=30)

ALERT_SCHEMA: ColumnTypes = {
    "cc_num": "bigint",
    "window_start": "timestamp_ntz",
    "txn_count": "bigint",
    "total_amt": MONEY_TOTAL_TYPE,
}

# Per-card totals are pre-aggregated into 15-minute slots, then summed into 1-hour sliding windows.
SLOT_DURATION = timedelta(minutes=15)
SLOTS_PER_WINDOW = 4
SLOT_SCHEMA: ColumnTypes = {
    "cc_num": "bigint",
    "slot_start": "timestamp_ntz",
    "txn_count": "bigint",
    "total_amt": MONEY_TOTAL_TYPE,
}

SESSION_SCHEMA: ColumnTypes = {
    "cc_num": "bigint",
    "session_start": "timestamp_ntz",
    "session_end": "timestamp_ntz",
    "txn_count": "bigint",
    "total_amt": MONEY_TOTAL_TYPE,
    "fraud_count": "bigint",
}


def detect_velocity_alerts(
    transactions: DataFrame,
    min_transactions: int = MIN_ALERT_TRANSACTIONS,
    window: str = "1 hour",
    slide: str = "15 minutes",
    max_lateness: str | None = None,
) -> DataFrame:
    """Return the sliding windows in which a card has at least `min_transactions` transactions.

    Supports both batch and streaming DataFrames.
    """
    events = transactions.filter(HAS_CARD_AND_TIME).select(
        "cc_num", "amt", F.timestamp_micros(epoch_micros(EVENT_TIME)).alias("instant")
    )
    if max_lateness:
        events = events.withWatermark("instant", max_lateness)
    window_totals = totals(
        events, ["cc_num", F.window("instant", window, slide)], ["amt"]
    )
    return window_totals.filter(F.col("row_count") >= min_transactions).select(
        "cc_num",
        from_epoch_micros(F.unix_micros("window.start")).alias("window_start"),
        F.col("row_count").alias("txn_count"),
        measures.total_amt(),
    )


def aggregate_slots(transactions: DataFrame) -> DataFrame:
    slot_start = period_start(EVENT_TIME, SLOT_DURATION).alias("slot_start")
    grouped = transactions.filter(HAS_CARD_AND_TIME).groupBy("cc_num", slot_start)
    return grouped.agg(F.count("*").alias("txn_count"), F.sum("amt").alias("total_amt"))


def compute_updated_alerts(
    existing_slots: DataFrame, new_slots: DataFrame
) -> DataFrame:
    """Recompute alerts for the windows affected by new `aggregate_slots` output.

    The inputs may contain multiple rows per slot.
    """
    tagged_slots = [
        slots.select(*SLOT_SCHEMA, F.lit(slots is new_slots).alias("is_new"))
        for slots in (existing_slots, new_slots)
    ]
    window_starts = F.array(
        *(
            F.col("slot_start") - F.lit(n * SLOT_DURATION)
            for n in range(SLOTS_PER_WINDOW)
        )
    )
    return (
        union_all(tagged_slots)
        .withColumn("window_start", F.explode(window_starts))
        .groupBy("cc_num", "window_start")
        .agg(
            *sum_aggregates(["txn_count", "total_amt"]), F.max("is_new").alias("is_new")
        )
        .filter(F.col("is_new") & (F.col("txn_count") >= MIN_ALERT_TRANSACTIONS))
        .select(*ALERT_SCHEMA)
    )


def build_partial_sessions(transactions: DataFrame) -> DataFrame:
    """Pre-aggregate each card's transactions into 30-minute tumbling windows.

    Transactions in one window always belong to the same session. The output has at most 48 rows
    per card per day, however skewed the input is.
    """
    slots = (
        transactions.filter(HAS_CARD_AND_TIME)
        .groupBy("cc_num", period_index(EVENT_TIME, SESSION_GAP))
        .agg(
            F.min(EVENT_TIME).alias("session_start"),
            F.max(EVENT_TIME).alias("session_end"),
            *total_aggregates(),
        )
    )
    renames = {
        "row_count": "txn_count",
        "amt_sum": "total_amt",
        "is_fraud_sum": "fraud_count",
    }
    return cast_to_schema(slots.withColumnsRenamed(renames), SESSION_SCHEMA)


def merge_sessions(
    existing_sessions: DataFrame, partial_sessions: DataFrame
) -> DataFrame:
    """Merge new `build_partial_sessions` output into existing sessions.

    Intervals at most `SESSION_GAP` apart are merged. Returns new and updated sessions, plus
    existing sessions that were merged into an earlier one, flagged as `absorbed`.
    """
    intervals = partial_sessions.withColumn("is_new", F.lit(True)).unionByName(
        existing_sessions.withColumn("is_new", F.lit(False))
    )
    card_window = Window.partitionBy("cc_num").orderBy("session_start", "is_new")
    max_prior_end = F.max("session_end").over(
        card_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_within_gap = F.col("session_start") <= max_prior_end + F.lit(SESSION_GAP)
    with_boundaries = intervals.withColumn(
        "opening", F.when(is_within_gap, None).otherwise(F.col("session_start"))
    )
    sessionised = with_boundaries.withColumn(
        "merged_start", F.max("opening").over(card_window)
    )
    # Every interval contributes to its merged session. An existing session that was merged into an
    # earlier one is also emitted under its original start.
    starts_sql = """
        if(is_new OR merged_start = session_start,
           array(merged_start), array(merged_start, session_start))"""
    return (
        sessionised.withColumn("session_start", F.explode(F.expr(starts_sql)))
        .groupBy(
            "cc_num",
            "session_start",
            F.expr("session_start > merged_start AS absorbed"),
        )
        .agg(
            F.max("session_end").alias("session_end"),
            *sum_aggregates(["txn_count", "total_amt", "fraud_count"]),
            F.max("is_new").alias("is_new"),
        )
        .filter("is_new OR absorbed")
        .select(*SESSION_SCHEMA, "absorbed")
    )
