"""A table with one current row per key, stored as an append-only changelog."""

from collections.abc import Collection, Sequence
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardloom.operators.totals import select_row_per_key
from cardloom.scaling.joins import prefilter_by_keys
from cardloom.schemas import ColumnTypes
from cardloom.sources.tables import FolderTable

# Every 16th commit compacts the last 16, every 256th the last 256, and so on. Write amplification
# and the number of commits opened per read both grow logarithmically with the commit count.
MERGE_FACTOR = 16


class UpsertTable:
    """A merge-on-read table: upserts write only changed rows; reads pick each key's latest version.

    Files are partitioned by the string expression `period`, so jobs can read selected periods only.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: ColumnTypes,
        keys: Sequence[str],
        period: Column | None = None,
    ):
        self.columns = columns
        self.keys = keys
        log_columns = {**columns, "_version": "int", "_removed": "boolean"}
        self._log = FolderTable(
            spark, path, log_columns, None if period is None else {"period": period}
        )

    def create(self) -> Self:
        self._log.create()
        return self

    def commits(self) -> list[str]:
        return self._log.commits()

    def read(self) -> DataFrame:
        return self._current(self._recent_log())

    def read_near(
        self, batch_df: DataFrame, join_keys: Sequence[str], periods: Collection[str]
    ) -> DataFrame:
        """Return the current rows in `periods` that match `batch_df` on `join_keys`.

        The result may also include non-matching rows. `join_keys` must be a subset of the table's
        keys. If a row can move to another period, include that period too.
        """
        log_df = self._recent_log().filter(F.col("period").isin(list(periods)))
        return self._current(prefilter_by_keys(log_df, batch_df, join_keys))

    def upsert(
        self, rows: DataFrame, commit_name: str, remove_if: Column | bool = False
    ) -> None:
        """Atomically insert, update or delete `rows` by key. Idempotent per commit name."""
        existing_commits = self.commits()
        version = len(existing_commits) + 1
        changes_df = rows.withColumns(
            {"_version": F.lit(version), "_removed": F.lit(remove_if)}
        )
        base_version = version - _count_covered_commits(version)
        if commits_to_compact := _select_covering_commits(
            existing_commits, after=base_version
        ):
            log_df = self._log.read(commits_to_compact).drop("period")
            changes_df = self._newest(
                log_df.unionByName(changes_df.select(*log_df.columns))
            )
        # Tombstones are needed only while an older commit could still contain the key.
        self._log.append(
            changes_df if base_version else changes_df.filter("NOT _removed"),
            commit_name,
        )

    def _recent_log(self) -> DataFrame:
        return self._log.read(_select_covering_commits(self.commits()))

    def _current(self, log_df: DataFrame) -> DataFrame:
        return self._newest(log_df).filter("NOT _removed").select(*self.columns)

    def _newest(self, log_df: DataFrame) -> DataFrame:
        return select_row_per_key(log_df, self.keys, ["_version"])


def _count_covered_commits(number: int) -> int:
    """Return how many commits are compacted into commit `number` (1-based), including itself."""
    return (
        1
        if number % MERGE_FACTOR
        else MERGE_FACTOR * _count_covered_commits(number // MERGE_FACTOR)
    )


def _select_covering_commits(commits: Sequence[str], after: int = 0) -> list[str]:
    """Return the fewest commits that cover all changes made since the first `after` commits."""
    covering_commits, version = [], len(commits)
    while version > after:
        covering_commits.append(commits[version - 1])
        version -= _count_covered_commits(version)
    return covering_commits
