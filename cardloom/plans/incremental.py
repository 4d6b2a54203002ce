"""Feature tables maintained by incremental upserts, without rescanning history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardloom.operators import features
from cardloom.operators.projection import enforce_schema
from cardloom.operators.totals import (
    TOTALS_COLUMNS,
    select_row_per_key,
    sum_aggregates,
    totals,
)
from cardloom.runtime.folders import Folder
from cardloom.scaling.joins import join_null_safe
from cardloom.schemas import CUMULATIVE, GROUP
from cardloom.sources.tables import FolderTable, generate_commit_name
from cardloom.sources.upserts import UpsertTable

_GROUP_COLUMNS = dict.fromkeys(GROUP, "string")


class FeatureTotals:
    """Running totals and distinct cards used to compute the cumulative features."""

    def __init__(self, spark: SparkSession, path: str):
        folder = Folder(spark, path)
        columns = {
            **_GROUP_COLUMNS,
            **TOTALS_COLUMNS,
            "added_rows": "bigint",
            "added_by": "string",
        }
        self._groups = UpsertTable(
            spark, folder.child("groups").path, columns, GROUP
        ).create()
        self._cards = FolderTable(
            spark, folder.child("cards").path, {"cc_num": "bigint"}
        ).create()

    def merge(self, batch: DataFrame, name: str) -> bool:
        """Merge new transactions. Return False without writing if `name` is already committed."""
        if name in self._groups.commits():
            return False
        cards = batch.select("cc_num").distinct()
        known_cards = self._cards.read_before(name)
        self._cards.append(
            join_null_safe(cards, known_cards, ["cc_num"], "left_anti"), name
        )

        deltas = totals(batch, GROUP).withColumn("added_rows", F.col("row_count"))
        existing = (
            self._groups.read().drop("added_by").withColumn("added_rows", F.lit(0))
        )
        sums = sum_aggregates([*TOTALS_COLUMNS, "added_rows"])
        updates = (
            deltas.unionByName(existing)
            .groupBy(*GROUP)
            .agg(*sums)
            .filter("added_rows > 0")
        )
        self._groups.upsert(updates.withColumn("added_by", F.lit(name)), name)
        return True

    def features(self) -> DataFrame:
        """Return cumulative features with each group's action and added rows in the last merge."""
        last_commit = next(reversed(self._groups.commits()), None)
        groups = self._groups.read()
        velocity = features.velocity(
            groups.agg(F.sum("row_count")).scalar(),
            self._cards.read().agg(F.count("*")).scalar(),
        )
        added_rows = F.when(
            F.col("added_by") == last_commit, F.col("added_rows")
        ).otherwise(0)
        action = F.expr("""
            CASE added_rows WHEN 0 THEN 'unchanged' WHEN row_count THEN 'inserted'
            ELSE 'updated' END""")
        annotated = groups.withColumn("added_rows", added_rows).withColumn(
            "merge_action", action
        )
        report_schema = {
            **_GROUP_COLUMNS,
            "merge_action": "string",
            "added_rows": "bigint",
        }
        report = features.compute_group_features(annotated, list(report_schema)).select(
            "*", velocity
        )
        return enforce_schema(report, {**report_schema, **CUMULATIVE.measures})


class ServingTable:
    """The latest features for each category and state across all runs."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = UpsertTable(spark, path, CUMULATIVE.columns, GROUP).create()

    def upsert(self, snapshots: DataFrame) -> None:
        """Upsert rows that are newer than the existing row, comparing run time and then id.

        Snapshots can therefore be applied out of order and replayed safely.
        """
        version = F.struct("batch_run_ts", "id")
        incoming = select_row_per_key(snapshots, GROUP, ["batch_run_ts", "id"])
        existing = self._table.read().select(*GROUP, version.alias("kept"))
        updates = join_null_safe(
            incoming, existing, GROUP, "left_anti", F.col("kept") >= version
        )
        self._table.upsert(updates, generate_commit_name("snapshots"))

    def read(self) -> DataFrame:
        return self._table.read().select(*CUMULATIVE.served_columns)
