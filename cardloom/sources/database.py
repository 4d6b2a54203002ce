"""Relational database tables accessed over JDBC."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Self

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession

from cardloom.operators.projection import cast_to_schema, create_empty_df
from cardloom.runtime.folders import Folder, set_jvm_property
from cardloom.runtime.scratch import is_local_mode, scratch_path
from cardloom.schemas import PROFILE_A, ColumnTypes, SchemaProfile, SnapshotKind

URL_SETTING = "spark.cardloom.database.url"

_JDBC_DEFAULTS = {
    "preferTimestampNTZ": "true",
    "fetchsize": "10000",
    "batchsize": "10000",
}


@dataclass(frozen=True)
class Database:
    """Connection settings. `options` are Spark's JDBC options, such as user and password.

    `connections` limits how many tasks access the database concurrently. Set `generates_ids` if
    its tables auto-generate the `id` column.
    """

    spark: SparkSession
    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 16
    generates_ids: bool = False

    @classmethod
    def from_session(cls, spark: SparkSession) -> Database:
        """Use the JDBC URL in the session's `URL_SETTING`, or fall back to an embedded database."""
        url = spark.conf.get(URL_SETTING, None)
        return cls(spark, url) if url else cls.embedded(spark)

    @classmethod
    def embedded(cls, spark: SparkSession) -> Database:
        """Create an embedded Derby database in Spark's JVM, for trying the jobs in local mode."""
        if not is_local_mode(spark):
            raise RuntimeError(
                f"executors cannot share an embedded database; set {URL_SETTING}"
            )
        folder = Folder(spark, scratch_path(spark, "database"))
        folder.create()
        # Derby parses a leading "//" as a network address; `uri` shortens "file:///" to "file:/".
        derby_home = folder.uri().removeprefix("file:")
        set_jvm_property(spark, "derby.stream.error.file", f"{derby_home}/derby.log")
        return cls(spark, f"jdbc:derby:{derby_home}/data;create=true", connections=4)

    def transaction_table(
        self, name: str, profile: SchemaProfile = PROFILE_A
    ) -> DatabaseTable:
        return DatabaseTable(self, name, profile.columns, writers=self.connections)

    def snapshot_table(self, name: str, spec: SnapshotKind) -> DatabaseTable:
        """Return a single-writer snapshot table; one row per group fits in one transaction."""
        return DatabaseTable(self, name, spec.columns, writers=1)


@dataclass(frozen=True)
class DatabaseTable:
    """A JDBC-backed `Table`.

    Each write task commits independently and commit names are not recorded. A retried load
    therefore deduplicates by transaction number, but reinserts rows that have no such number.
    """

    database: Database
    name: str
    columns: ColumnTypes
    writers: int

    def create(self) -> Self:
        """Create the table if it does not exist.

        Spark cannot declare a generated column, so a table that has one must already exist.
        """
        if not self.database.generates_ids:
            self._writer(create_empty_df(self.database.spark, self.columns)).mode(
                "ignore"
            ).save()
            return self
        try:
            self._reader(self.name).load()
        except (Py4JJavaError, PySparkException) as exc:
            hint = "a table that generates its ids must be created in the database"
            raise ValueError(f"cannot read {self.name}; {hint}") from exc
        return self

    def read(self) -> DataFrame:
        """Read each row exactly once, in parallel partitions by `id` range."""
        min_id, max_id = self._id_range()
        reader = self._reader(self.name).options(
            partitionColumn="id",
            lowerBound=min_id,
            upperBound=max_id,
            numPartitions=max(1, min(self.database.connections, max_id - min_id)),
        )
        return cast_to_schema(reader.load(), self.columns).filter(
            f"id IS NULL OR id <= {max_id}"
        )

    def read_before(self, commit_name: str) -> DataFrame:
        return self.read()

    def append(self, df: DataFrame, commit_name: str) -> None:
        output_df = cast_to_schema(df, self.columns)
        if self.database.generates_ids:
            output_df = output_df.drop("id")
        self._writer(output_df).option("numPartitions", self.writers).mode(
            "append"
        ).save()

    def last_id(self) -> int:
        return max(self._id_range()[1], 0)

    def _id_range(self) -> tuple[int, int]:
        bounds_query = f'(SELECT MIN("id") AS lowest, MAX("id") AS highest FROM {self.name}) bounds'
        min_id, max_id = self._reader(bounds_query).load().first()
        return min_id or 0, max_id or 0

    def _reader(self, relation: str) -> DataFrameReader:
        return self.database.spark.read.format("jdbc").options(
            **self._options(relation)
        )

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return df.write.format("jdbc").options(**self._options(self.name))

    def _options(self, relation: str) -> dict[str, str]:
        database = self.database
        # Disable predicate pushdown for Derby, which cannot compare the CLOB columns Spark creates.
        supports_pushdown = not database.url.startswith("jdbc:derby:")
        defaults = {
            **_JDBC_DEFAULTS,
            "pushDownPredicate": str(supports_pushdown).lower(),
        }
        return {
            **defaults,
            **database.options,
            "url": database.url,
            "dbtable": relation,
        }
