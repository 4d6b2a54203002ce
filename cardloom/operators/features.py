"""Cumulative and quarterly fraud features.

Cumulative features aggregate all history by category and state, with the fraud rate computed over
labelled rows. Quarterly features aggregate one quarter by category, with the rate over all rows.
String keys are compared exactly, and null keys form their own group.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardloom.functions import measures, times
from cardloom.functions.times import Quarter, timestamp_literal
from cardloom.operators.projection import enforce_schema
from cardloom.operators.totals import merge_totals, totals
from cardloom.schemas import CUMULATIVE, EVENT_TIME, GROUP, QUARTERLY, SnapshotKind

VELOCITY_COLUMN = "avg_velocity_per_card"
CUMULATIVE_INPUT_COLUMNS = (*GROUP, "cc_num", "amt", "is_fraud")


def filter_quarter(transactions: DataFrame, quarter: Quarter) -> DataFrame:
    """Keep events from the start of the quarter through its last whole second, inclusive."""
    if "event_quarter" in transactions.columns:
        transactions = transactions.filter(F.col("event_quarter") == quarter.label)
    bounds = timestamp_literal(quarter.start), timestamp_literal(quarter.end)
    return transactions.filter(F.col(EVENT_TIME).between(*bounds))


def card_transaction_counts(transactions: DataFrame) -> DataFrame:
    """Count transactions per card over all history. Null card numbers count as one card."""
    return transactions.groupBy("cc_num").agg(F.count("*").alias("card_txn_count"))


def velocity(transaction_count: Column, card_count: Column) -> Column:
    return (
        measures.rounded_ratio(transaction_count, card_count, 2)
        .cast("decimal(20,2)")
        .alias(VELOCITY_COLUMN)
    )


def avg_card_velocity(card_counts: DataFrame) -> DataFrame:
    """Return a single row with the mean of `card_transaction_counts`."""
    return card_counts.agg(velocity(F.sum("card_txn_count"), F.count("*")))


def attach_velocity(df: DataFrame, card_counts: DataFrame) -> DataFrame:
    """Add the global mean transaction count per card to every row."""
    return df.withColumn(VELOCITY_COLUMN, avg_card_velocity(card_counts).scalar())


def compute_group_features(
    group_totals: DataFrame, passthrough_cols: Sequence[str] = GROUP
) -> DataFrame:
    """Compute cumulative features from pre-aggregated group totals."""
    return group_totals.select(
        *passthrough_cols,
        measures.avg_amt(),
        measures.total_transactions(),
        measures.fraud_count(),
        measures.fraud_rate_labelled(),
    )


def compute_category_state_features(transactions: DataFrame) -> DataFrame:
    return compute_group_features(totals(transactions, GROUP))


def compute_category_features(
    transactions: DataFrame, keys: Sequence[str] = ("category",)
) -> DataFrame:
    """Compute quarterly features over all input rows, without filtering by quarter."""
    return totals(transactions, keys, ["amt", "is_fraud", "city_pop"]).select(
        *keys,
        measures.avg_amt(),
        measures.total_transactions(),
        measures.fraud_count(),
        measures.fraud_rate_overall(),
        measures.avg_city_pop(),
    )


def add_run_metadata(
    features: DataFrame,
    spec: SnapshotKind,
    run_time: datetime,
    quarter: Quarter | None = None,
) -> DataFrame:
    """Add the quarter label and run timestamp. `quarter` defaults to the quarter of `run_time`."""
    label = (quarter or Quarter.containing(run_time)).label
    return features.withColumns(
        {spec.label: F.lit(label), spec.run_time: timestamp_literal(run_time)}
    )


def build_cumulative_snapshot(transactions: DataFrame, run_time: datetime) -> DataFrame:
    """Compute a run's cumulative features in the snapshot table's schema."""
    features = attach_velocity(
        compute_category_state_features(transactions),
        card_transaction_counts(transactions),
    )
    return enforce_schema(
        add_run_metadata(features, CUMULATIVE, run_time), CUMULATIVE.served_columns
    )


def build_quarter_snapshot(
    transactions: DataFrame, quarter: Quarter, run_time: datetime
) -> DataFrame:
    """Compute one quarter's features in the snapshot table's schema."""
    features = compute_category_features(filter_quarter(transactions, quarter))
    return enforce_schema(
        add_run_metadata(features, QUARTERLY, run_time, quarter),
        QUARTERLY.served_columns,
    )


def backfill_quarter_snapshots(
    transactions: DataFrame, run_time: datetime
) -> DataFrame:
    """Compute the `build_quarter_snapshot` output for every quarter with events, in one pass."""
    within_quarter_bounds = F.col(EVENT_TIME) <= times.quarter_end(
        times.quarter_index(EVENT_TIME)
    )
    with_quarter_df = transactions.filter(within_quarter_bounds).withColumn(
        QUARTERLY.label, times.quarter_label(EVENT_TIME)
    )
    features = compute_category_features(with_quarter_df, [QUARTERLY.label, "category"])
    versioned_df = features.withColumn(QUARTERLY.run_time, timestamp_literal(run_time))
    return enforce_schema(versioned_df, QUARTERLY.served_columns)


def backfill_cumulative_snapshots(
    transactions: DataFrame, first_quarter: Quarter, last_quarter: Quarter
) -> DataFrame:
    """Build a point-in-time snapshot at each quarter's start from the rows ingested before it.

    Rows and cards are aggregated once, under the first run that includes them. Only those partial
    aggregates are replicated to later runs.
    """
    if last_quarter < first_quarter:
        raise ValueError(f"{last_quarter.label} comes before {first_quarter.label}")
    ingested_df = transactions.filter(
        F.col("ingested_at") < timestamp_literal(last_quarter.start)
    ).withColumn(
        "first_run",
        F.greatest(times.quarter_index("ingested_at") + 1, F.lit(first_quarter.index)),
    )
    run_index = F.explode(F.sequence("first_run", F.lit(last_quarter.index)))

    partial_totals = totals(ingested_df, ["first_run", *GROUP]).withColumn(
        "run", run_index
    )
    features = compute_group_features(
        merge_totals(partial_totals, ["run", *GROUP]), ["run", *GROUP]
    )
    run_row_counts = features.groupBy("run").agg(
        F.sum("total_transactions").alias("run_rows")
    )
    run_card_counts = (
        ingested_df.groupBy("cc_num")
        .agg(F.min("first_run").alias("first_run"))
        .groupBy("first_run")
        .count()
        .withColumn("run", run_index)
        .groupBy("run")
        .agg(F.sum("count").alias("run_cards"))
    )
    run_time = times.quarter_start(F.col("run"))
    snapshots = features.join(run_row_counts, "run").join(run_card_counts, "run")
    versioned_df = snapshots.withColumns(
        {
            CUMULATIVE.label: times.quarter_label(run_time),
            CUMULATIVE.run_time: run_time,
            VELOCITY_COLUMN: velocity(F.col("run_rows"), F.col("run_cards")),
        }
    )
    return enforce_schema(versioned_df, CUMULATIVE.served_columns)


def compute_restatements(transactions: DataFrame) -> DataFrame:
    """Compare quarter-close and current metrics for each quarter and category with late data."""
    is_late = times.quarter_index("ingested_at") > times.quarter_index(EVENT_TIME)
    restated_groups = (
        transactions.filter(F.isnotnull(EVENT_TIME))
        .withColumn("late", F.coalesce(is_late, F.lit(False)))
        .groupBy(times.quarter_label(EVENT_TIME).alias(QUARTERLY.label), "category")
        .agg(
            F.expr("count_if(late) AS late_rows"),
            F.expr("count_if(NOT late) AS closed_transactions"),
            F.expr("count(1) AS restated_transactions"),
            F.expr("sum(if(late, NULL, is_fraud)) AS closed_frauds"),
            F.expr("sum(is_fraud) AS restated_frauds"),
        )
        .filter("late_rows > 0")
    )
    rates = {
        f"{prefix}_fraud_rate": measures.rounded_ratio(
            F.col(f"{prefix}_frauds"), f"{prefix}_transactions", 6
        ).cast("decimal(12,6)")
        for prefix in ("closed", "restated")
    }
    return restated_groups.withColumns(rates).drop("closed_frauds", "restated_frauds")
