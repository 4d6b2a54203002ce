"""Null-safe joins with hot-key salting and size-checked broadcasts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from math import ceil, log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardloom.runtime.scratch import materialize, materialize_with_aggregate
from cardloom.runtime.sizing import broadcast_limit, get_shuffle_parallelism

SALT = "_salt"

# A key is hot if it has enough rows to split and fills several shuffle partitions or a large
# fraction of the table. This bounds the number of hot keys at max(partitions / 4, 16).
MIN_HOT_ROWS = 20_000
_HOT_PARTITIONS = 4
_HOT_SHARE_OF_TABLE = 1 / 16
_MIN_SALT_ROWS = 250
_PROBES_PER_HOT_KEY = 64
# Salted keys are hash partitioned, so an even distribution needs several salts per partition.
_SALTS_PER_PIECE = 4
_WORD_BYTES = 8
# A hash table stores a key and a pointer per row, in an array that may be up to half empty.
_HASH_TABLE_BYTES_PER_ROW = 5 * _WORD_BYTES

# Each key sets a few bits in one word of the Bloom filter. Words are broadcast in blocks to
# amortize the per-row overhead of the hash table entry and the array header.
_WORD_BITS = 64
_BIT_NUMBER_WIDTH = 6
_BLOCK_WORDS = 256
_BLOCK_BYTES = (_BLOCK_WORDS + 8) * _WORD_BYTES + _HASH_TABLE_BYTES_PER_ROW
_FILTER_BITS_PER_KEY = 16
_MAX_MARKS_PER_KEY = 4


@dataclass(frozen=True)
class HotKeys:
    """Keys with too many rows for one task. `salts` maps each key's hash to its salt count.

    Hot keys are estimated from a bounded sample. The estimate affects only partitioning: every
    row is processed, and results are the same regardless of which keys are classified as hot.
    """

    keys: tuple[str, ...]
    salts: Mapping[int, int]

    @classmethod
    def find(cls, rows: DataFrame, keys: Sequence[str]) -> HotKeys:
        parallelism = get_shuffle_parallelism(rows.sparkSession)
        total = rows.count()
        threshold = max(
            MIN_HOT_ROWS,
            total * min(_HOT_PARTITIONS / parallelism, _HOT_SHARE_OF_TABLE),
        )
        key_counts = (
            _estimate_hot_key_counts(rows, keys, total, threshold)
            if total >= threshold
            else {}
        )
        rows_per_salt = max(total / parallelism / _SALTS_PER_PIECE, _MIN_SALT_ROWS)
        return cls(
            tuple(keys),
            {key: ceil(count / rows_per_salt) for key, count in key_counts.items()},
        )

    @property
    def hashes(self) -> tuple[int, ...]:
        return tuple(self.salts)

    @property
    def pieces(self) -> int:
        """The number of parallel tasks the hot keys' rows can be split across."""
        return ceil(sum(self.salts.values()) / _SALTS_PER_PIECE)

    def is_hot(self) -> Column:
        return (
            F.xxhash64(*self.keys).isin(*self.hashes) if self.hashes else F.lit(False)
        )

    def spread(self, rows: DataFrame) -> DataFrame:
        """Salt each hot key's rows by row hash. Rows must differ to get different salts."""
        salt = F.pmod(F.hash(*rows.columns), self._salt_count())
        return rows.withColumn(SALT, F.when(self.is_hot(), salt).otherwise(0))

    def replicate(self, lookup_df: DataFrame) -> DataFrame:
        """Replicate each hot key's lookup rows once per salt to match the salted side."""
        max_salt = F.when(self.is_hot(), self._salt_count() - 1).otherwise(0)
        return lookup_df.withColumn(SALT, F.explode(F.sequence(F.lit(0), max_salt)))

    def join(
        self,
        rows: DataFrame,
        lookup_df: DataFrame,
        how: str = "inner",
        where: Column | None = None,
    ) -> DataFrame:
        if not self.hashes:
            return join_null_safe(rows, lookup_df, self.keys, how, where)
        salted_keys = [*self.keys, SALT]
        joined_df = join_null_safe(
            self.spread(rows), self.replicate(lookup_df), salted_keys, how, where
        )
        return joined_df.drop(SALT)

    def _salt_count(self) -> Column:
        entries = ", ".join(f"{key}L, {count}" for key, count in self.salts.items())
        return (
            F.expr(f"map({entries})")[F.xxhash64(*self.keys)]
            if self.salts
            else F.lit(1)
        )


def join_null_safe(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    where: Column | None = None,
) -> DataFrame:
    """Join on same-named keys using null-safe equality, keeping one copy of each key column."""
    aliases = {key: f"_right_{key}" for key in keys}
    conditions = [F.equal_null(key, alias) for key, alias in aliases.items()]
    if where is not None:
        conditions.append(where)
    joined_df = left_df.join(right_df.withColumnsRenamed(aliases), conditions, how)
    if how == "full":
        joined_df = joined_df.withColumns(
            {key: F.coalesce(key, alias) for key, alias in aliases.items()}
        )
    return joined_df.drop(*aliases.values())


def join_skewed(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    where: Column | None = None,
) -> DataFrame:
    """Inner or left join to a lookup table of any size with few rows per key, salting hot keys.

    `rows` is evaluated more than once, so materialize it first if it is expensive to compute.
    """
    return HotKeys.find(rows, keys).join(rows, lookup_df, how, where)


def join_dimension(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    where: Column | None = None,
    sparse: bool = False,
) -> DataFrame:
    """Like `join_skewed`, but broadcast the lookup table if it fits, to avoid shuffling `rows`.

    Set `sparse` if most rows have no match. With a large lookup table, only candidate matches are
    then shuffled.
    """
    lookup_df, size_bytes = materialize_with_aggregate(
        lookup_df, _estimate_row_bytes(lookup_df)
    )
    if (size_bytes or 0) <= broadcast_limit(rows.sparkSession):
        return join_null_safe(rows, F.broadcast(lookup_df), keys, how, where)
    join_fn = _join_sparse if sparse else join_skewed
    return join_fn(rows, lookup_df, keys, how, where)


def prefilter_by_keys(
    history_df: DataFrame,
    batch_df: DataFrame,
    keys: Sequence[str],
    batch_size: int | None = None,
) -> DataFrame:
    """Drop rows of a large table that cannot match a key in `batch_df`, without shuffling it.

    All matching rows are kept, but false positives are possible. Broadcasts one key hash per batch
    row, or a Bloom filter if the hashes exceed the broadcast threshold. The table is returned
    unfiltered only if the threshold allows less than one bit per batch row.
    """
    key_filter = _build_key_filter(
        batch_df, keys, batch_df.count() if batch_size is None else batch_size
    )
    if not key_filter:
        return history_df
    filter_df, may_match = key_filter
    return history_df.join(F.broadcast(filter_df), may_match, "left_semi")


def _join_sparse(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str,
    where: Column | None,
) -> DataFrame:
    """Prefilter both sides by key, then join. In a left join, non-candidates skip the shuffle."""
    key_filter = _build_key_filter(lookup_df, keys, lookup_df.count())
    # Equal values of different types have different hashes.
    if not key_filter or rows.select(*keys).dtypes != lookup_df.select(*keys).dtypes:
        return join_skewed(rows, lookup_df, keys, how, where)
    filter_df, may_match = key_filter
    filter_df = F.broadcast(materialize(filter_df))
    candidates_df = rows.join(filter_df, may_match, "left_semi")
    lookup_df = prefilter_by_keys(lookup_df, candidates_df, keys)
    joined_df = materialize(join_skewed(candidates_df, lookup_df, keys, how, where))
    if how == "inner":
        return joined_df
    return joined_df.unionByName(
        rows.join(filter_df, may_match, "left_anti"), allowMissingColumns=True
    )


def _build_key_filter(
    batch_df: DataFrame, keys: Sequence[str], rows: int
) -> tuple[DataFrame, Column] | None:
    """Build a broadcastable key filter and its join condition, or return None if none fits."""
    key_hash = F.xxhash64(*keys)
    max_bytes = broadcast_limit(batch_df.sparkSession)
    if rows * (_WORD_BYTES + _HASH_TABLE_BYTES_PER_ROW) <= max_bytes:
        return batch_df.select(key_hash.alias("_wanted")), key_hash == F.col("_wanted")
    block_bits = _BLOCK_WORDS * _WORD_BITS
    blocks = min(
        ceil(rows * _FILTER_BITS_PER_KEY / block_bits), max_bytes // _BLOCK_BYTES
    )
    if blocks * block_bits < rows:
        return None
    num_hashes = min(round(blocks * block_bits / rows * log(2)), _MAX_MARKS_PER_KEY)
    return _build_bloom_filter(batch_df, key_hash, blocks, num_hashes)


def _build_bloom_filter(
    batch_df: DataFrame, key_hash: Column, blocks: int, num_hashes: int
) -> tuple[DataFrame, Column]:
    """Build a blocked Bloom filter and the join condition that tests membership.

    The low bits of a key's hash select the `num_hashes` bits to set; the high bits select the word.
    """
    *hash_parts, high_bits = (
        F.shiftrightunsigned(key_hash, n * _BIT_NUMBER_WIDTH)
        for n in range(num_hashes + 1)
    )
    one = F.lit(1).cast("bigint")
    bits = [
        F.call_function("shiftleft", one, (part % _WORD_BITS).cast("int"))
        for part in hash_parts
    ]
    mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
    block_index = F.call_function("div", high_bits, F.lit(_BLOCK_WORDS)) % blocks
    word_index = (high_bits % _BLOCK_WORDS).cast("int")

    blocks_df = (
        batch_df.groupBy(block_index.alias("_block"), word_index.alias("place"))
        .agg(F.bit_or(mask).alias("word"))
        .groupBy("_block")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("place", "word"))).alias("words")
        )
    )
    word_indices = F.sequence(F.lit(0), F.lit(_BLOCK_WORDS - 1))
    words = F.transform(
        word_indices, lambda i: F.coalesce(F.try_element_at("words", i), F.lit(0))
    )
    all_bits_set = F.get("_words", word_index).bitwiseAND(mask) == mask
    return (
        blocks_df.select("_block", words.alias("_words")),
        (block_index == F.col("_block")) & all_bits_set,
    )


def _estimate_hot_key_counts(
    rows: DataFrame, keys: Sequence[str], total: int, threshold: float
) -> dict[int, float]:
    """Estimate row counts by hot key hash. The sample scales with the cluster, not the data."""
    fraction = min(_PROBES_PER_HOT_KEY / threshold, 1.0)
    sample_df = rows.select(F.xxhash64(*keys).alias("key")).sample(fraction, seed=1)
    counts_df = sample_df.groupBy("key").agg(
        F.least(F.count("*") / fraction, F.lit(total)).alias("size")
    )
    return dict(counts_df.filter(F.col("size") >= threshold).collect())


def _estimate_row_bytes(rows: DataFrame) -> Column:
    """Estimate an upper bound on total bytes from each row's string length plus fixed overhead."""
    overhead_bytes = _WORD_BYTES * len(rows.columns) + _HASH_TABLE_BYTES_PER_ROW
    return F.sum(
        F.octet_length(F.struct(*rows.columns).cast("string")) + overhead_bytes
    )
