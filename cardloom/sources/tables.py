"""Append-only Parquet tables with atomic, idempotent writes.

Each write goes to a hidden staging directory that is then renamed to `commit=<number>-<name>`.
Readers, including plain `spark.read.parquet`, never see a partial write, and each commit name is
written only once. Like a streaming checkpoint, this requires a file system with atomic renames and
a single writer at a time.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Mapping
from itertools import takewhile
from typing import Protocol, Self
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cardloom.functions.times import quarter_label, utc_now
from cardloom.operators.projection import cast_to_schema, create_empty_df
from cardloom.runtime.folders import Folder, TempFolder
from cardloom.schemas import (
    EVENT_TIME,
    PROFILE_A,
    ColumnTypes,
    SchemaProfile,
    SnapshotKind,
    to_ddl,
)

_COMMIT_NAME = r"[A-Za-z0-9_.-]+"
_COMMIT_FOLDER = re.compile(rf"commit=\d+-({_COMMIT_NAME})")
_LAST_ID_PREFIX = "_last-id-"


class Table(Protocol):
    """The interface that jobs use to access transaction stores and snapshot tables."""

    def create(self) -> Self:
        """Create the table if it does not exist, preserving any existing rows."""

    def read(self) -> DataFrame:
        """Return the current rows."""

    def read_before(self, commit_name: str) -> DataFrame:
        """Return the rows written before the named commit, where the table can identify them."""

    def append(self, df: DataFrame, commit_name: str) -> None:
        """Append rows under a commit name that can identify retries of the same write."""

    def last_id(self) -> int:
        """Return the highest id in use, or 0 if there is no positive id."""


class FolderTable:
    """A directory-backed `Table`. `partitions` maps partition columns to their expressions."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: ColumnTypes,
        partitions: Mapping[str, Column] | None = None,
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.columns = columns
        self.partitions = dict(partitions or {})

    def create(self) -> Self:
        self.folder.create()
        return self

    def commits(self) -> list[str]:
        """Return the names of the completed commits, oldest first."""
        return list(self._commit_paths())

    def read(self, commits: Collection[str] | None = None) -> DataFrame:
        """Read all rows, or only the given commits. Later commits do not affect the result."""
        commit_paths = self._commit_paths()
        selected_paths = (
            commit_paths.values()
            if commits is None
            else [commit_paths[name] for name in commits]
        )
        columns = {**self.columns, **dict.fromkeys(self.partitions, "string")}
        if not selected_paths:
            return create_empty_df(self.spark, columns)
        reader = self.spark.read.schema(to_ddl(columns)).option(
            "basePath", self.folder.path
        )
        return reader.parquet(*selected_paths).select(*columns)

    def read_before(self, commit_name: str) -> DataFrame:
        return self.read(
            list(takewhile(lambda name: name != commit_name, self.commits()))
        )

    def stream(self) -> DataFrame:
        """Read the table as a stream. Each micro-batch contains whole commits, in commit order."""
        reader = self.spark.readStream.schema(to_ddl(self.columns))
        return reader.option("recursiveFileLookup", "true").parquet(self.folder.path)

    def append(self, df: DataFrame, commit_name: str) -> None:
        if not re.fullmatch(_COMMIT_NAME, commit_name):
            raise ValueError(
                f"use only letters, digits and '_.-' to name a write, not {commit_name!r}"
            )
        existing_commits = self.commits()
        if commit_name in existing_commits:
            return
        output_df = cast_to_schema(df, self.columns).withColumns(self.partitions)
        staging_dir = TempFolder(self.folder, "_staging")
        try:
            self._stage(output_df, staging_dir)
            self._publish(
                staging_dir,
                self.folder.child(f"commit={len(existing_commits):09d}-{commit_name}"),
            )
        except Exception:
            staging_dir.discard()
            raise

    def last_id(self) -> int:
        """Return the highest id, using the latest commit's marker, if any, to avoid a data scan."""
        commit_paths = list(self._commit_paths().values())
        recorded_id = (
            Folder(self.spark, commit_paths[-1]).marked_number(_LAST_ID_PREFIX)
            if commit_paths
            else 0
        )
        return (
            max(self.read().agg(F.max("id")).first()[0] or 0, 0)
            if recorded_id is None
            else recorded_id
        )

    def _stage(self, df: DataFrame, staging_dir: TempFolder) -> None:
        id_observation = Observation() if "id" in self.columns else None
        if id_observation:
            df = df.observe(id_observation, F.max("id").alias("highest"))
        df.write.partitionBy(*self.partitions).mode("append").parquet(staging_dir.path)
        if id_observation:
            staging_dir.mark_number(
                _LAST_ID_PREFIX, max(id_observation.get["highest"] or 0, self.last_id())
            )

    def _publish(self, staging_dir: TempFolder, target_dir: Folder) -> None:
        staging_dir.publish_as(target_dir)

    def _commit_paths(self) -> dict[str, str]:
        visible_names = [
            name for name in self.folder.names() if not name.startswith(("_", "."))
        ]
        matches = [_COMMIT_FOLDER.fullmatch(name) for name in visible_names]
        if not all(matches):
            raise ValueError(
                f"{self.folder.path} holds files that are not writes to this table"
            )
        return {match[1]: self.folder.child(match[0]).path for match in matches}


def generate_commit_name(prefix: str) -> str:
    """Generate a unique commit name for a write that is not a retry."""
    return f"{prefix}-{utc_now():%Y%m%dT%H%M%S}-{uuid4().hex[:8]}"


def transaction_table(
    spark: SparkSession, path: str, profile: SchemaProfile = PROFILE_A
) -> FolderTable:
    """Return a transaction store partitioned by `event_quarter` to allow partition pruning."""
    return FolderTable(
        spark, path, profile.columns, {"event_quarter": quarter_label(EVENT_TIME)}
    )


def snapshot_table(spark: SparkSession, path: str, spec: SnapshotKind) -> FolderTable:
    """Return a snapshot table. Each run has its own files, so statistics enable data skipping."""
    return FolderTable(spark, path, spec.columns)
