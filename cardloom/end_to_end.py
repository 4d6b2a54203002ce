"""End-to-end pipelines. Each stores its tables under one folder and is safe to rerun."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from cardloom.operators.projection import union_all
from cardloom.operators.serving import get_latest_features
from cardloom.plans.feature_runs import RunReport, run_cumulative, run_quarter
from cardloom.plans.ingest import Store, publish_files
from cardloom.runtime.folders import Folder
from cardloom.schemas import CUMULATIVE, PROFILE_A, PROFILE_B, QUARTERLY, SchemaProfile
from cardloom.sources.tables import snapshot_table
from cardloom.sources.topics import FolderTopic, Topic
from cardloom.streaming.consumer import start_consumer


class Warehouse:
    """A store and its snapshot tables under one folder. Missing tables are created on open."""

    def __init__(
        self, spark: SparkSession, path: str, profile: SchemaProfile = PROFILE_A
    ):
        folder = Folder(spark, path)
        self.store = Store.open(spark, path, profile)
        self.cumulative = snapshot_table(
            spark, folder.child("features").path, CUMULATIVE
        ).create()
        self.quarterly = snapshot_table(
            spark, folder.child("quarter_features").path, QUARTERLY
        ).create()
        self.topic = FolderTopic(spark, folder.child("topic").path).create()
        self.position = folder.child("position").path

    def row_counts(self) -> DataFrame:
        """Return the row count of each table, which also verifies that each is readable."""
        tables = {
            "transactions": self.store.transactions,
            "quarantine": self.store.quarantine,
            "features": self.cumulative,
            "quarter_features": self.quarterly,
            "topic": self.topic,
        }
        return union_all(
            table.read().selectExpr(f"'{name}' AS table_name", "count(1) AS row_count")
            for name, table in tables.items()
        )


def files_to_served_features(
    spark: SparkSession, input_path: str, path: str, run_time: datetime
) -> DataFrame:
    """Publish and consume CSV files, append a cumulative snapshot, and return the latest one."""
    warehouse = Warehouse(spark, path)
    publish_files(spark, input_path, warehouse.topic)
    start_consumer(
        warehouse.topic, warehouse.store, warehouse.position
    ).awaitTermination()
    run_cumulative(warehouse.store.transactions.read(), warehouse.cumulative, run_time)
    return get_latest_features(warehouse.cumulative.read())


def topic_to_quarter_features(
    spark: SparkSession, topic: Topic, path: str, run_time: datetime
) -> RunReport:
    """Consume a topic into a profile B store, then snapshot the quarter containing `run_time`."""
    warehouse = Warehouse(spark, path, PROFILE_B)
    start_consumer(topic, warehouse.store, warehouse.position).awaitTermination()
    return run_quarter(
        warehouse.store.transactions.read(), warehouse.quarterly, run_time
    )
