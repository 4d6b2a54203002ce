"""An index of stored transaction keys, used to deduplicate batches without shuffling those keys.

Files are bucketed and sorted by key with Spark's `bucketBy`. A join shuffles only the incoming
batch, and a point lookup reads only one bucket.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from functools import cached_property
from typing import Self
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardloom.operators.dedup import anti_join_stored_transactions
from cardloom.runtime.folders import TempFolder
from cardloom.runtime.sizing import get_shuffle_partitions
from cardloom.schemas import TRANSACTION_KEY as KEY
from cardloom.schemas import ColumnTypes, to_ddl
from cardloom.sources.tables import FolderTable

_BUCKETS_PREFIX = "_buckets-"
_SYNCED_MARKER = ".caught-up"
# Per-task limit (about 50 MB of transactions) for the join's hash table, which cannot spill.
MAX_HASHED_ROWS = 100_000


class KeyTable(FolderTable):
    """A table bucketed by transaction key. `load_name` identifies the load that added each row."""

    def __init__(self, spark: SparkSession, path: str, details: ColumnTypes):
        super().__init__(spark, path, {KEY: "string", "load_name": "string", **details})

    def create(self) -> Self:
        """Create the table if needed, fixing its bucket count at the shuffle partition count."""
        super().create()
        if self.folder.marked_number(_BUCKETS_PREFIX) is None:
            self.folder.mark_number(_BUCKETS_PREFIX, get_shuffle_partitions(self.spark))
        return self

    def read_buckets(self) -> DataFrame:
        """Return all current rows as a DataFrame that Spark recognizes as bucketed by key."""
        with self._catalog_entry() as table_name:
            self.spark.sql(
                f"""CREATE TABLE {table_name} ({to_ddl(self.columns)}) USING parquet
                OPTIONS (path :path, recursiveFileLookup true)
                CLUSTERED BY ({KEY}) INTO {self._buckets} BUCKETS""",
                args={"path": self.folder.uri()},
            )
            return self.spark.table(table_name)

    def new_among(
        self, valid_df: DataFrame, load_name: str, row_count: int | None = None
    ) -> DataFrame:
        """Return the first row to arrive for each key no other load added, plus null-key rows.

        A shuffled hash join with the batch as the build side avoids sorting the existing keys.
        If `row_count` is too large for that, a sort-merge join is used instead.
        """
        existing_df = self._additions().filter(F.col("load_name") != load_name)
        fits_in_memory = (
            valid_df.count() if row_count is None else row_count
        ) <= MAX_HASHED_ROWS * self._buckets
        join_hint = "shuffle_hash" if fits_in_memory else "merge"
        return anti_join_stored_transactions(
            valid_df,
            existing_df,
            lambda batch_df: self._aligned(batch_df).hint(join_hint),
        )

    def _additions(self) -> DataFrame:
        return self.read_buckets()

    def _aligned(self, grouped_df: DataFrame) -> DataFrame:
        """Repartition rows grouped by key if the shuffle partition and bucket counts differ."""
        is_aligned = get_shuffle_partitions(grouped_df.sparkSession) == self._buckets
        return grouped_df if is_aligned else grouped_df.repartition(self._buckets, KEY)

    def _stage(self, df: DataFrame, staging_dir: TempFolder) -> None:
        with self._catalog_entry() as table_name:
            writer = self._aligned(df).write.bucketBy(self._buckets, KEY).sortBy(KEY)
            writer.saveAsTable(table_name, "parquet", path=staging_dir.uri())

    @cached_property
    def _buckets(self) -> int:
        return self.folder.marked_number(_BUCKETS_PREFIX)

    @contextmanager
    def _catalog_entry(self) -> Iterator[str]:
        """Yield a temporary catalog table name and drop the table on exit.

        Spark supports bucketing only for catalog tables. Dropping an external one keeps its files.
        """
        table_name = f"cardloom_keys_{uuid4().hex}"
        try:
            yield table_name
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {table_name}")


class KeyIndex(KeyTable):
    """An index of load results by transaction key.

    `id` and `amt` are set if the load stored the transaction; `ignored` counts skipped duplicates.
    """

    def __init__(self, spark: SparkSession, path: str, amount_type: str):
        details = {
            "id": "bigint",
            "amt": amount_type,
            "source": "string",
            "ignored": "bigint",
        }
        super().__init__(spark, path, details)

    def record(
        self, stored_df: DataFrame, load_name: str, valid_df: DataFrame | None = None
    ) -> None:
        """Index the rows that a load stored, and count the duplicates it skipped in `valid_df`.

        A load recorded without `valid_df` can be recorded once more with it.
        """
        combined_df = stored_df.selectExpr(
            KEY, "id", "amt", "NULL AS source", "NULL AS arrival"
        )
        if valid_df is not None:
            combined_df = combined_df.union(
                valid_df.selectExpr(KEY, "NULL", "NULL", "source", "arrival")
            )
        grouped_by_key = combined_df.filter(F.isnotnull(KEY)).groupBy(KEY)
        entries_df = grouped_by_key.agg(
            F.min("id").alias("id"),
            F.min_by("amt", "id").alias("amt"),
            F.min_by("source", "arrival").alias("source"),
            F.greatest(F.count("arrival") - F.count("id"), F.lit(0)).alias("ignored"),
        )
        commit_name = load_name + _SYNCED_MARKER if valid_df is None else load_name
        self.append(entries_df.withColumn("load_name", F.lit(load_name)), commit_name)

    def loads(self) -> set[str]:
        return {
            commit_name.removesuffix(_SYNCED_MARKER) for commit_name in self.commits()
        }

    def entries(self) -> DataFrame:
        """Return each key's inserting load, `id`, `amt` and total number of skipped duplicates."""
        first_value_exprs = [
            F.min_by(column, "id").alias(column)
            for column in ("load_name", "id", "amt")
        ]
        return (
            self.read_buckets()
            .groupBy(KEY)
            .agg(*first_value_exprs, F.sum("ignored").alias("ignored"))
        )

    def lookup(self, transaction_key: str) -> DataFrame:
        return self.entries().filter(F.col(KEY) == transaction_key)

    def _additions(self) -> DataFrame:
        return self.read_buckets().filter(F.isnotnull("id"))
