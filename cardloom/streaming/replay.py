"""Replay historical rows through a streaming job in arrival order."""

from collections.abc import Callable
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cardloom.functions.times import epoch_seconds
from cardloom.sources.tables import FolderTable

NUM_REPLAY_BATCHES = 2


def split_by_arrival_time(
    df: DataFrame, time_column: str, count: int = NUM_REPLAY_BATCHES
) -> list[DataFrame]:
    """Split the rows into consecutive arrival-time ranges with roughly equal row counts.

    Rows with the same timestamp stay in the same batch, and null timestamps go in the first batch.
    """
    arrival_seconds = F.coalesce(epoch_seconds(time_column), F.lit(-(2**62)))
    quantiles = [i / count for i in range(1, count)]
    split_points = (
        df.agg(F.percentile_approx(arrival_seconds, quantiles, 100)).first()[0]
        if quantiles
        else None
    )
    bounds = [-(2**63), *sorted(set(split_points or [])), 2**63 - 1]
    return [
        df.filter((arrival_seconds > start) & (arrival_seconds <= end))
        for start, end in pairwise(bounds)
    ]


def replay(
    batches: list[DataFrame],
    source: FolderTable,
    start_query: Callable[[], StreamingQuery],
) -> None:
    """Append each batch to the job's source, then start the job and wait until it has caught up."""
    for batch_df in batches:
        source.append(batch_df, f"instalment-{len(source.commits())}")
        start_query().awaitTermination()
