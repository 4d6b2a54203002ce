"""Split a message backlog into batches, so that a failure reprocesses only one batch.

Spark's per-trigger limits split a stream by file or partition, which could load a later duplicate
of a transaction before the original. This module splits each micro-batch in arrival order instead.
"""

from collections.abc import Collection, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardloom.runtime.folders import Folder
from cardloom.runtime.scratch import materialize
from cardloom.scaling.sequences import with_row_number
from cardloom.schemas import MESSAGE_ORDER, MESSAGES, to_ddl
from cardloom.sources.tables import FolderTable

_POSITION_TYPE = f"struct<{to_ddl({name: MESSAGES[name] for name in MESSAGE_ORDER})}>"
_BATCHES_SCHEMA = {
    "load_name": "string",
    "batch_no": "int",
    "size": "bigint",
    "last": _POSITION_TYPE,
}
_EMPTY_SERIAL_RANGE = (0, -1)


def batches_table(spark: SparkSession, checkpoint: str) -> FolderTable:
    """Open the table of each batch's size and `last` position, the resume point once it is loaded."""
    return FolderTable(
        spark, Folder(spark, checkpoint).child("batches").path, _BATCHES_SCHEMA
    ).create()


def iter_pending_batches(
    messages: DataFrame,
    commit_name: str,
    batch_size: int | None,
    batches: FolderTable,
    completed_loads: Collection[str],
) -> Iterator[tuple[DataFrame, str]]:
    """Yield the messages and load name of each batch that is not in `completed_loads`.

    A `batch_size` of None means a single batch. Batch boundaries are saved before the first load
    and reused on retry, even if the batch size has changed.
    """
    if commit_name not in batches.commits():
        if batch_size is None:
            yield messages, commit_name
            return
        sequenced, batch_ranges = _assign_batches(messages, batch_size, first=1)
        load_name = F.concat_ws(".", F.lit(commit_name), "batch_no")
        batches.append(batch_ranges.withColumn("load_name", load_name), commit_name)
    else:
        sequenced = batch_ranges = None

    boundaries = batches.read([commit_name])
    planned = sorted(boundaries.select("batch_no", "load_name", "size").collect())
    pending = [batch for batch in planned if batch.load_name not in completed_loads]
    if not pending:
        return
    if sequenced is None:
        first_pending = pending[0]
        last_position = (
            boundaries.filter(F.col("batch_no") < first_pending.batch_no)
            .agg(F.max("last"))
            .scalar()
        )
        remaining = messages.filter(
            F.isnull(last_position) | (F.struct(*MESSAGE_ORDER) > last_position)
        )
        if first_pending == planned[-1]:
            yield remaining, first_pending.load_name
            return
        sequenced, batch_ranges = _assign_batches(
            remaining, first_pending.size, first_pending.batch_no
        )
    serial_ranges = dict(batch_ranges.select("batch_no", "serials").collect())
    for batch in pending:
        in_batch = F.col("serial").between(
            *serial_ranges.get(batch.batch_no, _EMPTY_SERIAL_RANGE)
        )
        yield sequenced.filter(in_batch).select(*MESSAGES), batch.load_name


def _assign_batches(
    messages: DataFrame, batch_size: int, first: int
) -> tuple[DataFrame, DataFrame]:
    """Return the messages with a `serial`, and each batch's size, last position and `serials` range.

    Messages are materialized in arrival order, so each batch can skip data using file statistics.
    Serials are increasing but not consecutive, so row numbers are still needed. These are computed
    without the payloads.
    """
    ordered = messages.orderBy(*MESSAGE_ORDER)
    sequenced = materialize(
        ordered.withColumn("serial", F.monotonically_increasing_id())
    )
    positions = sequenced.select("serial", *MESSAGE_ORDER, F.lit(0).alias("queue"))
    numbered = with_row_number(positions, ["queue"], ["serial"], "place")
    batch_ranges = numbered.groupBy(
        F.expr(f"(place - 1) div {batch_size} + {first} AS batch_no")
    ).agg(
        F.count("*").alias("size"),
        F.max(F.struct(*MESSAGE_ORDER)).alias("last"),
        F.array(F.min("serial"), F.max("serial")).alias("serials"),
    )
    return sequenced, materialize(batch_ranges)
