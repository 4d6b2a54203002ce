"""Ingest transactions into a store. Files, messages and migrations all go through `load`."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardloom.functions.times import timestamp_literal, utc_now
from cardloom.operators import arrivals
from cardloom.operators.dedup import filter_new_transactions
from cardloom.operators.projection import add_audit_columns
from cardloom.operators.records import encode_records
from cardloom.operators.validation import split_rejects
from cardloom.runtime.folders import Folder
from cardloom.runtime.scratch import (
    materialize,
    materialize_with_aggregate,
    scratch_scope,
)
from cardloom.schemas import (
    LOAD_LEDGER,
    PROFILE_A,
    QUARANTINE,
    RECORD_ORDER,
    SchemaProfile,
)
from cardloom.schemas import TRANSACTION_KEY as KEY
from cardloom.sources.csv_files import read_csv_records
from cardloom.sources.register import KeyIndex
from cardloom.sources.tables import (
    FolderTable,
    Table,
    generate_commit_name,
    transaction_table,
)
from cardloom.sources.topics import Topic

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Store:
    """A transaction table with its key index, quarantined records and per-load counts.

    A database has other writers and checks its own key column, so it has no key index (`register`).
    """

    transactions: Table
    register: KeyIndex | None
    quarantine: FolderTable
    ledger: FolderTable
    profile: SchemaProfile

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        path: str,
        profile: SchemaProfile = PROFILE_A,
        transactions: Table | None = None,
    ) -> Store:
        """Create the tables under `path` if absent. `transactions` may be an external table."""
        folder, key_index = Folder(spark, path), None
        if transactions is None:
            transactions = transaction_table(
                spark, folder.child("transactions").path, profile
            )
            key_index = KeyIndex(
                spark, folder.child("register").path, profile.types["amt"]
            )
        return cls(
            transactions.create(),
            key_index and key_index.create(),
            FolderTable(spark, folder.child("quarantine").path, QUARANTINE).create(),
            FolderTable(spark, folder.child("ledger").path, LOAD_LEDGER).create(),
            profile,
        )


def load(batch: DataFrame, store: Store, name: str) -> None:
    """Load a batch, inserting the first valid record of each transaction not already stored.

    Retrying with the same name is idempotent and resumes an interrupted load. The ledger is
    written last, so a ledger commit marks the load as complete.
    """
    if name in store.ledger.commits():
        log.info("load %s was completed before", name)
        return
    with scratch_scope(batch.sparkSession):
        staged, valid_count = materialize_with_aggregate(batch, F.count_if("valid"))
        valid, rejects = split_rejects(staged)
        quarantine(rejects, store.quarantine, name)
        insert = _insert_with_key_index if store.register else _insert_without_key_index
        store.ledger.append(
            _compute_load_counts(staged, insert(valid, valid_count, store, name), name),
            name,
        )
    log.info("load %s is complete", name)


def load_files(
    spark: SparkSession, path: str, store: Store, name: str | None = None
) -> str:
    """Load CSV files in file name and record order, and return the load name."""
    name = name or generate_commit_name("files")
    with scratch_scope(spark):
        records = read_csv_records(spark, path, mark_headers=True)
        load(arrivals.from_records(records, store.profile), store, name)
    return name


def build_delivery_report(store: Store, name: str) -> DataFrame:
    """Return load counts for each file with data records. `damaged` flags an unclosed quote."""
    truncated = store.quarantine.read([name]).filter(
        F.col("reasons") == arrivals.UNCLOSED_QUOTE_REASON
    )
    damaged_files = truncated.select("source", F.lit(True).alias("damaged")).distinct()
    counts = store.ledger.read([name]).drop("last_position")
    report = counts.join(damaged_files, "source", "left").fillna({"damaged": False})
    return report.select(*counts.columns, "damaged").withColumnRenamed(
        "source", "file_name"
    )


def publish_files(
    spark: SparkSession, path: str, topic: Topic, name: str | None = None
) -> None:
    """Publish each CSV data record as a JSON message, in order and without validation."""
    with scratch_scope(spark):
        # Sorting scans its input twice, so materialize it to avoid parsing twice.
        messages = encode_records(read_csv_records(spark, path)).select(
            *RECORD_ORDER, "payload"
        )
        topic.publish(
            materialize(messages), RECORD_ORDER, name or generate_commit_name("files")
        )


def migrate(
    rows: DataFrame, profile: SchemaProfile, store: Store, name: str | None = None
) -> str:
    """Load rows from a store with a different schema `profile`, in id order."""
    name = name or generate_commit_name("migration")
    load(arrivals.from_store(rows, profile, store.profile), store, name)
    return name


def quarantine(rejects: DataFrame, table: FolderTable, name: str) -> None:
    table.append(rejects.withColumn("rejected_at", timestamp_literal(utc_now())), name)


def append_transactions(
    rows: DataFrame, table: Table, name: str, expected_rows: int
) -> None:
    """Append typed rows with new ids. `expected_rows` only controls the number of write tasks."""
    audited_rows = add_audit_columns(
        rows, table.last_id(), "ingested_at", utc_now(), expected_rows
    )
    table.append(audited_rows, name)


def import_transactions(
    transactions: DataFrame, table: Table, name: str = "import"
) -> None:
    """Copy previously ingested rows, preserving their ids and ingestion timestamps."""
    table.create().append(transactions, name)


def update_key_index(store: Store, besides: str | None = None) -> None:
    """Backfill the key index for imports and for loads interrupted before indexing."""
    skipped_commits = {besides, *store.register.loads()}
    for name in store.transactions.commits():
        if name not in skipped_commits:
            store.register.record(store.transactions.read([name]), name)


def _insert_with_key_index(
    valid: DataFrame, rows: int, store: Store, name: str
) -> DataFrame:
    """Insert new rows and return the `source` and `amt` of those with a transaction key."""
    table = store.transactions
    key_index = store.register
    update_key_index(store, besides=name)
    new_rows = key_index.new_among(
        valid.drop("source", "position", "payload"), name, rows
    )
    append_transactions(new_rows, table, name, rows)
    key_index.record(table.read([name]), name, valid)
    return key_index.read([name]).filter("id IS NOT NULL")


def _insert_without_key_index(
    valid: DataFrame, rows: int, store: Store, name: str
) -> DataFrame:
    new_rows = materialize(
        filter_new_transactions(valid, store.transactions.read_before(name), rows)
    )
    append_transactions(new_rows, store.transactions, name, rows)
    return new_rows.filter(F.isnotnull(KEY))


def _compute_load_counts(
    batch: DataFrame, keyed_inserts: DataFrame, name: str
) -> DataFrame:
    """Count outcomes per source. Valid keyless rows, always inserted, are counted from `batch`."""
    keyless = f"valid AND {KEY} IS NULL"
    received = batch.selectExpr(
        "source", "position", "valid", "amt", f"{keyless} AS is_inserted"
    )
    inserted = keyed_inserts.selectExpr("source", "amt", "true AS is_inserted")
    counts = (
        received.unionByName(inserted, allowMissingColumns=True)
        .groupBy("source")
        .agg(
            F.expr("count(valid) AS received"),
            F.expr("count_if(NOT valid) AS rejected"),
            F.expr("count_if(valid) - count_if(is_inserted) AS duplicate"),
            F.expr("count_if(is_inserted) AS inserted"),
            F.expr("sum(if(is_inserted, amt, NULL)) AS inserted_amt"),
            F.expr("max(position) AS last_position"),
        )
    )
    return counts.withColumn("load_name", F.lit(name))
