"""Size-bounded broadcast joins and sampling."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardloom.runtime.scratch import materialize
from cardloom.runtime.sizing import broadcast_limit

# A large broadcast is worthwhile when it avoids shuffling full documents, but not for narrow rows.
MAX_BROADCAST_BYTES = 64 << 20
_MAX_SUMMARY_BYTES = 8 << 20
_HASH_TABLE_BYTES_PER_ROW = 48


def broadcast_if_small(
    lookup_df: DataFrame, row_bytes: int = 32, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Add a broadcast hint to a materialized table of fixed-size rows if it fits in `max_bytes`.

    Otherwise, return it unchanged for a shuffle join.
    """
    estimated_bytes = lookup_df.count() * (row_bytes + _HASH_TABLE_BYTES_PER_ROW)
    can_broadcast = (
        broadcast_limit(lookup_df.sparkSession) >= 0 and estimated_bytes <= max_bytes
    )
    return F.broadcast(lookup_df) if can_broadcast else lookup_df


def join_aggregate(
    df: DataFrame, aggregate_df: DataFrame, join_key: str, how: str = "inner"
) -> DataFrame:
    """Join a DataFrame to its aggregate without shuffling all rows of a key into one partition.

    Adaptive query execution splits skewed join partitions, but not when an aggregate feeds the join
    directly. Materializing the aggregate removes that restriction and shows whether it is small
    enough to broadcast instead.
    """
    materialized_df = broadcast_if_small(
        materialize(aggregate_df), max_bytes=_MAX_SUMMARY_BYTES
    )
    return df.join(materialized_df, join_key, how)


def bounded_sample(df: DataFrame, limit: int) -> DataFrame:
    """Return a deterministic, hash-based sample of at most `limit` distinct rows."""
    hash_bucket = F.pmod(F.xxhash64(*df.columns), max(df.count(), 1))
    return (
        df.filter(hash_bucket < limit)
        .distinct()
        .orderBy(hash_bucket, *df.columns)
        .limit(limit)
    )
