"""Start streaming queries with exactly-once writes.

Spark commits a micro-batch's offsets only after it is written, so a crash reprocesses that batch.
Each micro-batch therefore gets a stable commit name, which makes table writes idempotent.

With an `interval`, such as '1 minute', a query runs until it is stopped. Without one, it processes
all available data and terminates.
"""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from threading import Lock
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cardloom.runtime.folders import Folder
from cardloom.runtime.scratch import scratch_scope
from cardloom.sources.upserts import UpsertTable

# State is never evicted without a watermark, so keep it on disk instead of the executor heap.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_settings_lock = Lock()


def start_stream(
    df: DataFrame,
    checkpoint: str,
    write_fn: Callable[[DataFrame, str], None],
    interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call `write_fn(batch_df, commit_name)` for each micro-batch, resuming from `checkpoint`."""
    stream_name = _get_or_create_stream_name(Folder(df.sparkSession, checkpoint))

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(df.sparkSession):
            write_fn(batch_df, f"{stream_name}-{batch_id}")

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .foreachBatch(write_batch)
        .start()
    )


def start_upserts(
    aggregate_df: DataFrame,
    table: UpsertTable,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Keep `table` in sync with a streaming aggregate by upserting the groups that change."""

    def write_batch(batch_df: DataFrame, commit_name: str) -> None:
        if commit_name in table.commits():
            # Spark commits a micro-batch's state only if the batch is evaluated, even on a retry.
            batch_df.write.format("noop").mode("append").save()
        else:
            table.upsert(batch_df, commit_name)

    with _settings_lock, _settings(aggregate_df.sparkSession, _ROCKSDB_STATE_SETTINGS):
        return start_stream(
            aggregate_df, checkpoint, write_batch, interval, output_mode="update"
        )


def _get_or_create_stream_name(checkpoint: Folder) -> str:
    """Return a name stored per checkpoint, so a replay from a new one isn't mistaken for a retry."""
    checkpoint.create()
    existing_names = [name for name in checkpoint.names() if name.startswith("stream-")]
    if existing_names:
        return existing_names[0]
    name = f"stream-{uuid4().hex[:12]}"
    checkpoint.child(name).create()
    return name


@contextmanager
def _settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings.

    A streaming query copies the settings when it starts, so they can be restored immediately after.
    """
    original_values = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
