"""Individual pipeline steps, each run in isolation on a full table.

They expose a job's intermediate results, which helps when debugging an unexpected value.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardloom.end_to_end import Warehouse
from cardloom.functions import measures, times
from cardloom.functions.times import Quarter
from cardloom.operators import (
    arrivals,
    checks,
    dedup,
    features,
    messages,
    projection,
    serving,
    validation,
)
from cardloom.operators.totals import totals
from cardloom.plans import feature_runs, ingest
from cardloom.queries import sandbox
from cardloom.queries.sandbox import CUMULATIVE_RUN_TIME, QUARTER_RUN_TIME
from cardloom.runtime.scratch import (
    materialize,
    materialize_with_aggregate,
    scratch_path,
)
from cardloom.schemas import CUMULATIVE, EVENT_TIME, FIELDS, GROUP, MESSAGES, QUARTERLY
from cardloom.sources.dataset import read_table
from cardloom.sources.tables import FolderTable
from cardloom.streaming.consumer import start_consumer
from cardloom.streaming.runner import start_stream

QUARTER = Quarter.containing(QUARTER_RUN_TIME)

_MESSAGE = ("arrival.msg_partition", "arrival.msg_offset", "trans_num")


# Message publishing and ingestion


def project_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored row's 22 fields as strings, as a producer would send them."""
    return projection.project_fields(scan_raw(spark, data_dir), keep=["id"])


def encode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each stored row as a JSON message."""
    return messages.encode_messages(scan_raw(spark, data_dir)).select("id", "payload")


def publish_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all stored rows to a topic in id order and read the messages back."""
    topic = sandbox.create_empty_topic(spark)
    topic.publish(encode_messages(spark, data_dir), ["id"], "store")
    return topic.read().select("payload")


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the topic from the earliest offset and archive the messages."""
    archive = FolderTable(spark, scratch_path(spark, "archive"), MESSAGES).create()
    stream = sandbox.copy_topic(spark, data_dir).stream()
    start_stream(
        stream, scratch_path(spark, "position"), archive.append
    ).awaitTermination()
    return archive.read()


def cast_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the CSV records that pass validation, with their 22 fields cast to schema types."""
    validated_df = arrivals.from_records(read_table(spark, data_dir, "csv_records"))
    return validation.split_rejects(validated_df)[0].select("arrival.*", *FIELDS)


def split_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the CSV records that fail validation, with the names of the invalid fields."""
    validated_df = arrivals.from_records(read_table(spark, data_dir, "csv_records"))
    return validation.split_rejects(validated_df)[1].select(
        "arrival.*", "payload", "reasons"
    )


def first_per_transaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the first valid message per transaction number, and all valid messages without one."""
    return dedup.deduplicate_transactions(_read_valid_keys(spark, data_dir)).select(
        *_MESSAGE
    )


def new_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated messages whose transaction number is not yet in the store."""
    new_df = dedup.filter_new_transactions(
        _read_valid_keys(spark, data_dir), scan_raw(spark, data_dir)
    )
    return new_df.select(*_MESSAGE)


def add_audit_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the new transactions with the ids and ingestion timestamp they would be assigned."""
    max_id = scan_raw(spark, data_dir).agg(F.max("id")).first()[0] or 0
    new_df, row_count = materialize_with_aggregate(
        new_transactions(spark, data_dir), F.count("*")
    )
    return projection.add_audit_columns(
        new_df, max_id, "ingested_at", CUMULATIVE_RUN_TIME, row_count
    )


def append_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the typed records to an empty store unchanged and read them back."""
    table = sandbox.create_empty_store(spark).transactions
    record_count = read_table(spark, data_dir, "csv_records").count()
    ingest.append_transactions(
        cast_fields(spark, data_dir), table, "records", record_count
    )
    return table.read().select(*FIELDS)


def stream_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into an empty store, deduplicating transactions."""
    store = sandbox.create_empty_store(spark)
    topic = sandbox.copy_topic(spark, data_dir)
    start_consumer(topic, store, scratch_path(spark, "position")).awaitTermination()
    return sandbox.read_loaded_transactions(store)


def ensure_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a warehouse, load its store, rerun the creation, and return row counts per table."""
    path = scratch_path(spark, "warehouse")
    ingest.import_transactions(
        scan_raw(spark, data_dir), Warehouse(spark, path).store.transactions
    )
    return Warehouse(spark, path).row_counts()


# Feature snapshot computation


def scan_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all raw transactions with the declared schema."""
    return read_table(spark, data_dir, "raw_transactions")


def check_not_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the store is not empty (the pre-run check)."""
    return checks.check_not_empty(scan_raw(spark, data_dir))


def quarter_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each stored row with its calendar quarter."""
    label = times.quarter_label(EVENT_TIME).alias("event_quarter")
    return scan_raw(spark, data_dir).select("id", label)


def quarter_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the first and last second of each stored row's quarter from its label."""
    quarter_index = times.parse_quarter("event_quarter")
    return quarter_label(spark, data_dir).withColumns(
        {
            "quarter_start": times.quarter_start(quarter_index),
            "quarter_end": times.quarter_end(quarter_index),
        }
    )


def filter_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the input rows of the quarterly run."""
    return features.filter_quarter(scan_raw(spark, data_dir), QUARTER)


def total_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transactions by category and state."""
    return _aggregate_by_group(spark, data_dir, measures.total_transactions())


def avg_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average amount by category and state."""
    return _aggregate_by_group(spark, data_dir, measures.avg_amt())


def fraud_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the fraud labels by category and state."""
    return _aggregate_by_group(spark, data_dir, measures.fraud_count())


def fraud_rate_labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraud rate over labelled rows by category and state."""
    return _aggregate_by_group(spark, data_dir, measures.fraud_rate_labelled())


def fraud_rate_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraud rate over all rows, including unlabelled ones, by category and state."""
    return _aggregate_by_group(spark, data_dir, measures.fraud_rate_overall())


def avg_city_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the transaction-weighted average city population by category and state."""
    return _aggregate_by_group(spark, data_dir, measures.avg_city_pop())


def round_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round each group's average amount to the three precisions used in snapshots."""
    mean_cols = [
        measures.rounded_ratio(F.col("amt_sum"), "amt_count", scale).alias(
            f"mean_{scale}"
        )
        for scale in (2, 4, 6)
    ]
    return _aggregate_by_group(spark, data_dir, *mean_cols)


def category_state_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative features, before card velocity and run metadata are added."""
    return features.compute_category_state_features(scan_raw(spark, data_dir))


def avg_card_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average number of transactions per card."""
    return features.avg_card_velocity(
        features.card_transaction_counts(scan_raw(spark, data_dir))
    )


def attach_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the global average card velocity to every cumulative feature row."""
    card_counts_df = features.card_transaction_counts(scan_raw(spark, data_dir))
    return features.attach_velocity(
        category_state_features(spark, data_dir), card_counts_df
    )


def category_quarter_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the quarterly features, before run metadata is added."""
    return features.compute_category_features(filter_quarter(spark, data_dir))


def stamp_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the quarter label and run timestamp to the quarterly features."""
    features_df = category_quarter_features(spark, data_dir)
    return features.add_run_metadata(features_df, QUARTERLY, QUARTER_RUN_TIME)


def conform_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform the quarterly snapshot to the target table's column order and types."""
    return projection.enforce_schema(
        stamp_run(spark, data_dir), QUARTERLY.served_columns
    )


def preview_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 20 rows of the quarterly snapshot, as the run displays them."""
    return serving.preview_features(conform_snapshot(spark, data_dir), QUARTERLY.groups)


def append_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the quarterly snapshot and return the full history, including earlier runs."""
    history_table = sandbox.copy_history(spark, data_dir, QUARTERLY)
    feature_runs.append_snapshot(
        conform_snapshot(spark, data_dir), history_table, QUARTERLY
    )
    return history_table.read().select(*QUARTERLY.served_columns)


def run_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the quarterly job and report the number of rows stored, read and written."""
    raw_df = scan_raw(spark, data_dir)
    history_table = sandbox.create_empty_history(spark, QUARTERLY)
    report = feature_runs.run_quarter(raw_df, history_table, QUARTER_RUN_TIME)
    return raw_df.agg(
        F.count("*").alias("stored_rows"),
        F.lit(report.rows_read).cast("bigint").alias("quarter_rows"),
        F.lit(report.rows_written).cast("bigint").alias("written_rows"),
    )


def check_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the latest snapshot is at most one day old (the post-run check)."""
    return checks.check_freshness(
        _read_history(spark, data_dir), [datetime(2024, 12, 21)]
    )


# Feature serving


def scan_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all cumulative snapshots, selecting only the served columns."""
    return _read_history(spark, data_dir).select(*CUMULATIVE.served_columns)


def match_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter by the state argument 'ca', which matches only rows stored as 'CA'."""
    return serving.filter_by_state(scan_snapshots(spark, data_dir), "ca")


def filter_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all snapshots labelled 2024-Q2; an empty state argument applies no filter."""
    return serving.filter_features(scan_snapshots(spark, data_dir), "2024-Q2", "")


def recent_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 500 most recent rows, the default for a lookup without arguments."""
    return serving.get_recent_features(_read_history(spark, data_dir))


def query_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up Texas features across all snapshots, using the maximum allowed limit."""
    return serving.lookup_features(
        _read_history(spark, data_dir), state="tx", limit=serving.MAX_LIMIT
    )


def result_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize the result of `query_features` as a JSON response."""
    return serving.build_json_response(query_features(spark, data_dir))


def latest_run_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest run timestamp."""
    return serving.get_latest_run_time(_read_history(spark, data_dir))


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows with the latest run timestamp, unsorted."""
    return serving.get_latest_snapshot(scan_snapshots(spark, data_dir))


def sort_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each snapshot's rows in the order they were served when it was the latest."""
    return serving.sort_snapshots(_read_history(spark, data_dir))


def _read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feature_history")


def _read_valid_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    messages_df = arrivals.from_messages(read_table(spark, data_dir, "topic_messages"))
    return materialize(messages_df.filter("valid").select("arrival", "trans_num"))


def _aggregate_by_group(
    spark: SparkSession, data_dir: str, *measure_cols: Column
) -> DataFrame:
    totals_df = totals(
        scan_raw(spark, data_dir), GROUP, ["amt", "is_fraud", "city_pop"]
    )
    return totals_df.select(*GROUP, *measure_cols)
