"""Snapshot version catalog, run-over-run comparisons and point-in-time feature joins.

If a run wrote duplicate rows for a group, the row with the highest id takes precedence.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardloom.functions.measures import ratio
from cardloom.functions.times import parse_quarter
from cardloom.operators.serving import get_latest_run_time, get_latest_snapshot
from cardloom.operators.totals import select_row_per_key
from cardloom.scaling.joins import join_dimension, join_null_safe
from cardloom.scaling.sequences import with_previous_row
from cardloom.schemas import EVENT_TIME, GROUP

POINT_IN_TIME_FEATURES = (
    "quarter_label",
    "avg_amt",
    "fraud_rate",
    "avg_velocity_per_card",
)


def snapshot_catalog(history: DataFrame) -> DataFrame:
    """List each cumulative version, showing whether it is superseded, duplicated or incomplete."""
    version = F.struct("batch_run_ts", "quarter_label").alias("version")
    group_counts = history.groupBy(version, *GROUP).count()
    last_seen = F.lag("version").over(Window.partitionBy(*GROUP).orderBy("version"))
    version_pairs = _with_previous_run(history.select(version), "version")
    versions = (
        group_counts.withColumn("last_seen", last_seen)
        .join(version_pairs, "version")
        .groupBy("version", "predecessor")
        .agg(
            F.sum("count").alias("row_count"),
            F.count("*").alias("group_count"),
            F.count_if(F.expr("last_seen = predecessor")).alias("continued"),
        )
    )
    expected_counts = versions.selectExpr(
        "version AS predecessor", "group_count AS expected"
    )
    quarter_window = Window.partitionBy("quarter_label")
    return (
        versions.join(expected_counts, "predecessor", "left")
        .select("version.*", "row_count", "group_count", "expected", "continued")
        .withColumn(
            "is_latest", F.col("batch_run_ts") == get_latest_run_time(history).scalar()
        )
        .select(
            "quarter_label",
            "batch_run_ts",
            F.row_number()
            .over(quarter_window.orderBy("batch_run_ts"))
            .alias("version_no"),
            (F.col("batch_run_ts") == F.max("batch_run_ts").over(quarter_window)).alias(
                "is_current"
            ),
            "is_latest",
            "row_count",
            "group_count",
            F.expr("coalesce(expected - continued, 0) AS missing_groups"),
        )
    )


def snapshot_drift(history: DataFrame) -> DataFrame:
    """Diff consecutive cumulative runs: added, dropped and kept groups, with metric deltas."""
    metrics = F.struct("total_transactions", "avg_amt", "fraud_rate")
    current = history.groupBy("batch_run_ts", *GROUP).agg(
        F.max_by(metrics, "id").alias("now")
    )
    run_pairs = (
        _with_previous_run(history, "batch_run_ts")
        .withColumnRenamed("predecessor", "previous_run_ts")
        .filter("previous_run_ts IS NOT NULL")
    )
    previous = current.withColumnsRenamed(
        {"batch_run_ts": "previous_run_ts", "now": "was"}
    )
    join_keys = ["batch_run_ts", *GROUP, "previous_run_ts"]
    return join_null_safe(
        current.join(run_pairs, "batch_run_ts"),
        previous.join(run_pairs, "previous_run_ts"),
        join_keys,
        "full",
    ).selectExpr(
        *join_keys,
        "CASE WHEN was IS NULL THEN 'added' WHEN now IS NULL THEN 'dropped' ELSE 'kept' END status",
        "now.total_transactions - was.total_transactions AS transactions_change",
        "now.avg_amt - was.avg_amt AS avg_amt_change",
        "now.fraud_rate - was.fraud_rate AS fraud_rate_change",
    )


def compute_quarter_trend(quarter_history: DataFrame) -> DataFrame:
    """Return each quarter's latest single-quarter snapshot with quarter-over-quarter changes."""
    latest_runs = quarter_history.groupBy("batch_quarter").agg(
        F.max("run_timestamp").alias("run_timestamp")
    )
    latest_rows = quarter_history.join(
        latest_runs, ["batch_quarter", "run_timestamp"], "left_semi"
    )
    deduplicated = select_row_per_key(
        latest_rows, ["batch_quarter", "category"], ["id"]
    )
    metrics = F.struct("quarter", "total_transactions", "fraud_rate")
    return (
        deduplicated.withColumn("quarter", parse_quarter("batch_quarter"))
        .withColumn(
            "was",
            F.lag(metrics).over(Window.partitionBy("category").orderBy("quarter")),
        )
        .withColumn("was", F.expr("if(was.quarter = quarter - 1, was, NULL)"))
        .selectExpr(
            "batch_quarter",
            "category",
            "run_timestamp",
            "total_transactions",
            "fraud_rate",
            "total_transactions - was.total_transactions AS transactions_change",
            "fraud_rate - was.fraud_rate AS fraud_rate_change",
        )
    )


def with_features_as_of(transactions: DataFrame, history: DataFrame) -> DataFrame:
    """Join each transaction to its group's latest features as of its event time.

    Adds `batch_run_ts` and `POINT_IN_TIME_FEATURES`, all null if no features existed yet. The
    point-in-time join prevents leakage from later snapshots, so the result is safe to train on.
    """
    snapshots = history.select("id", "batch_run_ts", *GROUP, *POINT_IN_TIME_FEATURES)
    versions = select_row_per_key(snapshots, [*GROUP, "batch_run_ts"], ["id"]).drop(
        "id"
    )
    periods = versions.withColumn(
        "superseded_at",
        F.lead("batch_run_ts").over(Window.partitionBy(*GROUP).orderBy("batch_run_ts")),
    )
    is_effective = F.expr(
        f"batch_run_ts <= {EVENT_TIME} AND (superseded_at IS NULL OR {EVENT_TIME} < superseded_at)"
    )
    return join_dimension(transactions, periods, GROUP, "left", is_effective).drop(
        "superseded_at"
    )


def with_latest_features(transactions: DataFrame, history: DataFrame) -> DataFrame:
    """Add the latest run's `batch_run_ts`, `avg_amt` and `fraud_rate`, and derive `amt_ratio`."""
    latest = get_latest_snapshot(history).select(
        "id", *GROUP, "batch_run_ts", "avg_amt", "fraud_rate"
    )
    features = select_row_per_key(latest, GROUP, ["id"]).drop("id")
    enriched = join_dimension(transactions, features, GROUP, "left")
    return enriched.withColumn("amt_ratio", ratio(F.col("amt"), F.col("avg_amt")))


def _with_previous_run(df: DataFrame, run_col: str) -> DataFrame:
    """Return each distinct run with the previous run as `predecessor`."""
    runs = df.select(run_col, F.lit(0).alias("series")).distinct()
    lagged = with_previous_row(runs, ["series"], [run_col])
    return lagged.select(run_col, F.col("previous")[run_col].alias("predecessor"))
