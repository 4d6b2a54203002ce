"""Writable copies of dataset tables and fixed run timestamps for the queries."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from cardloom.plans.ingest import Store, import_transactions
from cardloom.runtime.folders import Folder, TempFolder
from cardloom.runtime.scratch import scratch_path
from cardloom.schemas import CUMULATIVE, FIELDS, PROFILE_A, SchemaProfile, SnapshotKind
from cardloom.sources.dataset import read_table
from cardloom.sources.tables import FolderTable, snapshot_table
from cardloom.sources.topics import FolderTopic

CUMULATIVE_RUN_TIME = datetime(2025, 1, 1)
QUARTER_RUN_TIME = datetime(2024, 12, 31, 23, 59, 59)


class FaultInjectingTable(FolderTable):
    """A table that fails writes after their files are staged but before they are committed.

    Writes succeed until the table has `intact_writes` commits.
    """

    intact_writes = 0

    def _publish(self, staging: TempFolder, target: Folder) -> None:
        if len(self.commits()) >= self.intact_writes:
            raise InterruptedError(f"stopped before publishing {target.path}")
        super()._publish(staging, target)


def create_empty_store(
    spark: SparkSession, profile: SchemaProfile = PROFILE_A
) -> Store:
    return Store.open(spark, scratch_path(spark, "store"), profile)


def copy_store(
    spark: SparkSession, data_dir: str, profile: SchemaProfile = PROFILE_A
) -> Store:
    store = create_empty_store(spark, profile)
    source_table = "raw_transactions" if profile == PROFILE_A else "raw_transactions_b"
    import_transactions(read_table(spark, data_dir, source_table), store.transactions)
    return store


def read_loaded_transactions(store: Store) -> DataFrame:
    """Read the 22 transaction fields of rows inserted by loads, excluding the initial import."""
    return store.transactions.read(store.ledger.commits()).select(*FIELDS)


def create_empty_history(spark: SparkSession, spec: SnapshotKind) -> FolderTable:
    return snapshot_table(spark, scratch_path(spark, "snapshots"), spec).create()


def copy_history(spark: SparkSession, data_dir: str, spec: SnapshotKind) -> FolderTable:
    table = create_empty_history(spark, spec)
    source_table = (
        "feature_history" if spec == CUMULATIVE else "quarter_feature_history"
    )
    table.append(read_table(spark, data_dir, source_table), "import")
    return table


def create_empty_topic(spark: SparkSession) -> FolderTopic:
    return FolderTopic(spark, scratch_path(spark, "topic")).create()


def copy_topic(spark: SparkSession, data_dir: str) -> FolderTopic:
    topic = create_empty_topic(spark)
    topic.append(read_table(spark, data_dir, "topic_messages"), "import")
    return topic
