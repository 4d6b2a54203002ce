"""Queries that ingest CSV files and topic messages into the transaction store."""

from dataclasses import replace
from datetime import datetime
from math import ceil

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardloom.functions.measures import MONEY_TOTAL_TYPE
from cardloom.functions.times import timestamp_literal
from cardloom.operators import arrivals, dedup, messages, records, validation
from cardloom.operators.projection import union_all
from cardloom.operators.totals import sum_aggregates
from cardloom.plans import corrections, ingest
from cardloom.queries import sandbox
from cardloom.runtime.scratch import materialize, scratch_path
from cardloom.schemas import (
    CUMULATIVE,
    FIELDS,
    GROUP,
    MESSAGE_POSITION,
    PROFILE_A,
    PROFILE_B,
    QUARANTINE,
)
from cardloom.sources.csv_files import read_csv_records
from cardloom.sources.dataset import read_table, table_path
from cardloom.sources.tables import FolderTable, transaction_table
from cardloom.sources.upserts import UpsertTable
from cardloom.streaming.backlog import batches_table
from cardloom.streaming.consumer import progress_table, start_consumer
from cardloom.streaming.replay import split_by_arrival_time, replay

CONSUMER_STOP_TIME = datetime(2024, 12, 28)
BACKLOG_BATCHES = 4
SECOND_DELIVERY = "transactions_2024-10"


def scan_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each CSV record into 22 string fields, mapping columns by its file's header."""
    csv_df = read_csv_records(spark, table_path(data_dir, "csv_records"))
    return records.parse_records(csv_df).select("file_name", *FIELDS)


def publish_csv_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each CSV record as JSON and return the payloads with four decoded fields."""
    topic = sandbox.create_empty_topic(spark)
    ingest.publish_files(spark, table_path(data_dir, "csv_records"), topic)
    output_fields = ["trans_num", "merchant", "street", "amt"]
    return messages.decode_messages(topic.read(), output_fields).select(
        "payload", *output_fields
    )


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each message into 22 string fields and flag whether its payload is a JSON object."""
    decoded_df = messages.decode_messages(read_table(spark, data_dir, "topic_messages"))
    return decoded_df.select(*MESSAGE_POSITION, "is_object", *FIELDS)


def validate_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate messages and quarantine failures. Typed output fields are null for invalid rows."""
    output_fields = ("trans_date_trans_time", "amt", "lat", "dob", "state", "is_fraud")
    validated_df = arrivals.from_messages(read_table(spark, data_dir, "topic_messages"))
    validated_df = materialize(
        validated_df.drop(*set(FIELDS).difference(output_fields))
    )
    quarantine = FolderTable(
        spark, scratch_path(spark, "quarantine"), QUARANTINE
    ).create()
    ingest.quarantine(validated_df.filter("NOT valid"), quarantine, "validation")
    return validated_df.selectExpr(
        *[f"arrival.{name}" for name in MESSAGE_POSITION],
        "valid",
        "reasons",
        *[f"if(valid, {name}, NULL) AS {name}" for name in output_fields],
    )


def repair_integers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's repaired card number and Unix time, with their repair statuses."""
    fields = ["cc_num", "unix_time"]
    decoded_df = messages.decode_messages(
        read_table(spark, data_dir, "topic_messages"), fields
    )
    return validation.repair_integer_fields(decoded_df.filter("is_object")).select(
        *MESSAGE_POSITION, "cc_num", "cc_num_status", "unix_time", "unix_time_status"
    )


def monthly_file_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all CSV files into the store and return the newly inserted transactions."""
    store = sandbox.copy_store(spark, data_dir)
    ingest.load_files(spark, table_path(data_dir, "csv_records"), store)
    return sandbox.read_loaded_transactions(store)


def monthly_file_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all CSV files twice and return record counts by outcome for each load and file."""
    store = sandbox.copy_store(spark, data_dir)
    for load_name in ("1", "2"):
        ingest.load_files(spark, table_path(data_dir, "csv_records"), store, load_name)
    return store.ledger.read().selectExpr(
        "int(load_name) AS load_no",
        "source AS file_name",
        "received",
        "rejected",
        "duplicate",
        "inserted",
    )


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the topic into the store and return the newly inserted transactions."""
    store = sandbox.copy_store(spark, data_dir)
    _consume_topic(spark, data_dir, store)
    return sandbox.read_loaded_transactions(store)


def stream_ingest_profile_b(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the same ingestion as `stream_ingest` against the more permissive profile B store."""
    store = sandbox.copy_store(spark, data_dir, PROFILE_B)
    _consume_topic(spark, data_dir, store)
    return sandbox.read_loaded_transactions(store)


def stream_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the entire topic and return the consumer's totals per partition."""
    progress = progress_table(spark, scratch_path(spark, "progress"))
    _consume_topic(spark, data_dir, sandbox.copy_store(spark, data_dir), progress)
    return progress.read()


def stream_ingest_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop the consumer, resume it, then replay the topic, summarizing the store each time."""
    messages_df = read_table(spark, data_dir, "topic_messages")
    is_before_stop = F.col("published_at") < timestamp_literal(CONSUMER_STOP_TIME)
    topic = sandbox.create_empty_topic(spark)
    store = sandbox.create_empty_store(spark)

    def run_phase(phase: str, checkpoint: str) -> DataFrame:
        prior_commit_count = len(store.ledger.commits())
        start_consumer(topic, store, checkpoint).awaitTermination()
        loads_df = store.ledger.read(store.ledger.commits()[prior_commit_count:])
        summary_df = store.transactions.read().selectExpr(
            "count(1) AS stored_rows",
            "count_if(trans_num IS NULL) AS keyless_rows",
            f"CAST(sum(amt) AS {MONEY_TOTAL_TYPE}) AS stored_amt",
        )
        received_count = loads_df.selectExpr("coalesce(sum(received), 0)").scalar()
        return summary_df.select(
            F.lit(phase).alias("phase"), received_count.alias("received"), "*"
        )

    shared_checkpoint = scratch_path(spark, "position")
    topic.append(messages_df.filter(is_before_stop), "before-stop")
    stopped_df = run_phase("stopped", shared_checkpoint)
    topic.append(messages_df.filter(~is_before_stop), "after-stop")
    resumed_df = run_phase("resumed", shared_checkpoint)
    replayed_df = run_phase("replayed", scratch_path(spark, "position"))
    return union_all([stopped_df, resumed_df, replayed_df])


def stream_backlog_catchup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the backlog in four batches, failing the last once, and return per-batch metrics."""
    store = sandbox.copy_store(spark, data_dir)
    topic = sandbox.copy_topic(spark, data_dir)
    table = store.transactions
    checkpoint = scratch_path(spark, "position")
    backlog_size = topic.read().count()
    batch_size = max(ceil(backlog_size / BACKLOG_BATCHES), 1)

    failing_table = sandbox.FaultInjectingTable(
        spark, table.folder.path, table.columns, table.partitions
    )
    failing_table.intact_writes = (
        len(table.commits()) + ceil(backlog_size / batch_size) - 1
    )
    try:
        failing_store = replace(store, transactions=failing_table)
        start_consumer(
            topic, failing_store, checkpoint, batch_size=batch_size
        ).awaitTermination()
    except StreamingQueryException as exc:
        if InterruptedError.__name__ not in str(exc):
            raise
    start_consumer(topic, store, checkpoint, batch_size=batch_size).awaitTermination()

    stored_df = union_all(
        table.read([name]).select(F.lit(name).alias("load_name"))
        for name in table.commits()
    )
    row_counts_df = stored_df.groupBy("load_name").agg(F.count("*").alias("rows"))
    commit_stats_df = (
        union_all(
            [
                batches_table(spark, checkpoint).read(),
                store.ledger.read(),
                row_counts_df,
            ]
        )
        .groupBy("load_name")
        .agg(
            F.max("batch_no").alias("batch_no"),
            F.max("last.msg_partition").alias("last_partition"),
            F.max("last.msg_offset").alias("last_offset"),
            *sum_aggregates(["received", "rejected", "inserted", "rows"]),
            F.sum("inserted_amt").cast(MONEY_TOTAL_TYPE).alias("inserted_amt"),
        )
    )
    # One row per commit. The initial import has a null batch number, so it sorts first.
    running_total = F.sum("rows").over(Window.orderBy("batch_no"))
    report_df = commit_stats_df.withColumn("stored_rows", F.zeroifnull(running_total))
    return report_df.filter("batch_no IS NOT NULL").drop("load_name", "rows")


def key_register_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load two CSV batches, then the topic, and return the store's transaction key index."""
    store = sandbox.copy_store(spark, data_dir)
    csv_df = read_table(spark, data_dir, "csv_records")
    batches = [
        arrivals.from_records(csv_df.filter(F.col("file_name") < SECOND_DELIVERY)),
        arrivals.from_records(csv_df.filter(F.col("file_name") >= SECOND_DELIVERY)),
        arrivals.from_messages(read_table(spark, data_dir, "topic_messages")),
    ]
    for batch_no, batch_df in enumerate(batches, start=1):
        ingest.load(batch_df, store, str(batch_no))
    load_no_expr = "coalesce(try_cast(load_name AS int), 0) AS load_no"
    return store.register.entries().selectExpr(
        "trans_num", load_no_expr, "id", "amt", "ignored"
    )


def correction_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge corrected amounts and labels into a copy of the store and recompute its features."""
    features_df = corrections.apply_corrections(
        read_table(spark, data_dir, "raw_transactions"),
        arrivals.from_messages(read_table(spark, data_dir, "topic_messages")),
        transaction_table(spark, scratch_path(spark, "corrected")),
        sandbox.create_empty_history(spark, CUMULATIVE),
        sandbox.CUMULATIVE_RUN_TIME,
    )
    measures = ("avg_amt", "total_transactions", "fraud_count", "fraud_rate")
    return features_df.select(*GROUP, "changed_amounts", "changed_labels", *measures)


def message_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's dry-run ingest outcome and, for duplicates, the first occurrence."""
    incoming_df = arrivals.from_messages(read_table(spark, data_dir, "topic_messages"))
    return dedup.outcomes(
        incoming_df, read_table(spark, data_dir, "raw_transactions")
    ).selectExpr(
        "arrival.msg_partition",
        "arrival.msg_offset",
        "trans_num",
        "outcome",
        "first_arrival.msg_partition AS first_partition",
        "first_arrival.msg_offset AS first_offset",
    )


def conflicting_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return redelivered transactions whose values differ from the retained record."""
    incoming_df = arrivals.from_messages(read_table(spark, data_dir, "topic_messages"))
    return dedup.find_conflicting_duplicates(
        incoming_df, read_table(spark, data_dir, "raw_transactions")
    ).selectExpr(
        "arrival.msg_partition",
        "arrival.msg_offset",
        "trans_num",
        "kept_in",
        "changed_fields",
        "kept.amt AS kept_amt",
        "sent.amt AS sent_amt",
    )


def profile_b_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the profile B store into the main store and return each source row's outcome."""
    profile_b_df = read_table(spark, data_dir, "raw_transactions_b")
    store = sandbox.copy_store(spark, data_dir)
    load_name = ingest.migrate(profile_b_df, PROFILE_B, store)
    converted_df = arrivals.from_store(profile_b_df, PROFILE_B, PROFILE_A)
    return dedup.outcomes(
        converted_df, store.transactions.read_before(load_name)
    ).selectExpr(
        "arrival.id",
        "trans_num",
        """CASE WHEN outcome IN ('new', 'keyless') THEN 'inserted'
                WHEN outcome = 'stored' THEN 'duplicate' ELSE outcome END AS outcome""",
        "reasons",
    )


def _consume_topic(
    spark: SparkSession,
    data_dir: str,
    store: ingest.Store,
    progress: UpsertTable | None = None,
) -> None:
    """Replay the recorded messages through the consumer, restarting it between batches."""
    topic = sandbox.create_empty_topic(spark)
    checkpoint = scratch_path(spark, "position")
    batches = split_by_arrival_time(
        read_table(spark, data_dir, "topic_messages"), "published_at"
    )
    replay(batches, topic, lambda: start_consumer(topic, store, checkpoint, progress))
