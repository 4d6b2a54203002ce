"""Streaming consumer that loads a topic into a store and tracks running totals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cardloom.operators import arrivals
from cardloom.operators.totals import sum_aggregates
from cardloom.plans.ingest import Store, load
from cardloom.sources.topics import Topic
from cardloom.sources.upserts import UpsertTable
from cardloom.streaming.backlog import batches_table, iter_pending_batches
from cardloom.streaming.runner import start_stream

_COUNTS = ("received", "rejected", "duplicate", "inserted")


def progress_table(spark: SparkSession, path: str) -> UpsertTable:
    """Open the table of a consumer's totals and resume offset per partition."""
    columns = dict.fromkeys(
        ("msg_partition", *_COUNTS, "handled", "next_offset"), "bigint"
    )
    return UpsertTable(spark, path, columns, ["msg_partition"]).create()


def start_consumer(
    topic: Topic,
    store: Store,
    checkpoint: str,
    progress: UpsertTable | None = None,
    interval: str | None = None,
    batch_size: int | None = None,
) -> StreamingQuery:
    """Load messages from the offsets saved in `checkpoint`, or from the earliest if there are none.

    The store's keys serve as the deduplication state. This state never expires and includes keys
    from other loads, so there is no watermark and late messages are never dropped. If `batch_size`
    is set, the backlog is loaded in batches of that size and the position is saved after each load.
    """
    if batch_size is not None and batch_size < 1:
        raise ValueError("the batch size must be at least 1")
    batches = batches_table(store.ledger.spark, checkpoint)

    def write_batch(batch_df: DataFrame, commit_name: str) -> None:
        # A micro-batch that started as a single load must not be split on retry.
        effective_size = (
            None
            if batch_size and commit_name in store.quarantine.commits()
            else batch_size
        )
        completed_loads = set((progress or store.ledger).commits())
        for messages, load_name in iter_pending_batches(
            batch_df, commit_name, effective_size, batches, completed_loads
        ):
            load(arrivals.from_messages(messages, store.profile), store, load_name)
            if progress:
                totals = _accumulate_progress(
                    progress.read(), store.ledger.read([load_name])
                )
                progress.upsert(totals, load_name)

    return start_stream(topic.stream(), checkpoint, write_batch, interval)


def _accumulate_progress(totals: DataFrame, load_counts: DataFrame) -> DataFrame:
    increments = load_counts.selectExpr(
        "bigint(source) AS msg_partition",
        *_COUNTS,
        "duplicate + inserted AS handled",
        "last_position + 1 AS next_offset",
    )
    return (
        totals.unionByName(increments)
        .groupBy("msg_partition")
        .agg(
            *sum_aggregates([*_COUNTS, "handled"]),
            F.max("next_offset").alias("next_offset"),
        )
    )
