"""Queries that look up features in stored snapshots and compare snapshot versions."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardloom.functions.times import timestamp_literal
from cardloom.operators import serving, versions
from cardloom.operators.projection import union_all
from cardloom.plans.incremental import ServingTable
from cardloom.runtime.scratch import scratch_path
from cardloom.schemas import EVENT_TIME, GROUP
from cardloom.sources.dataset import read_table


def feature_history_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return California's features from every 2024-Q1 snapshot version, newest first."""
    history_df = read_table(spark, data_dir, "feature_history")
    return serving.lookup_features(history_df, quarter="2024-Q1", state="ca")


def latest_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest snapshot, sorted by category and state."""
    return serving.get_latest_features(read_table(spark, data_dir, "feature_history"))


def feature_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the JSON responses for the unfiltered lookup and the latest snapshot."""
    history_df = read_table(spark, data_dir, "feature_history")
    responses = {
        "features": serving.build_json_response(serving.lookup_features(history_df)),
        "latest": serving.build_json_response(
            serving.get_latest_features(history_df), with_quarter=True
        ),
    }
    return union_all(
        response_df.select(F.lit(route).alias("route"), "*")
        for route, response_df in responses.items()
    )


def batch_feature_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay each logged lookup against the snapshots available at request time."""
    requests_df = read_table(spark, data_dir, "feature_requests")
    return serving.replay_lookup_requests(
        requests_df, read_table(spark, data_dir, "feature_history")
    )


def snapshot_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List snapshot versions, showing which are incomplete, duplicated or superseded."""
    return versions.snapshot_catalog(read_table(spark, data_dir, "feature_history"))


def snapshot_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute feature drift per group between consecutive cumulative runs."""
    return versions.snapshot_drift(read_table(spark, data_dir, "feature_history"))


def category_quarter_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each quarterly snapshot with quarter-over-quarter changes."""
    return versions.compute_quarter_trend(
        read_table(spark, data_dir, "quarter_feature_history")
    )


def serving_table_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load older runs into a serving table, upsert newer runs, then replay the older runs."""
    history_df = read_table(spark, data_dir, "feature_history")
    is_older = F.col("batch_run_ts") < timestamp_literal(datetime(2024, 7, 1))
    table = ServingTable(spark, scratch_path(spark, "serving"))
    for run_filter in (is_older, ~is_older, is_older):
        table.upsert(history_df.filter(run_filter))
    return table.read()


def point_in_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each transaction to the features served as of its event time."""
    transactions_df = read_table(spark, data_dir, "raw_transactions").select(
        "id", EVENT_TIME, *GROUP
    )
    history_df = read_table(spark, data_dir, "feature_history")
    return versions.with_features_as_of(transactions_df, history_df).select(
        "id", "batch_run_ts", *versions.POINT_IN_TIME_FEATURES
    )
