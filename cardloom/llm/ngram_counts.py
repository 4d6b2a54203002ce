"""Compute exact corpus-wide counts for each chunk's keys when the keys do not fit on one machine.

Each chunk's distinct keys and counts are hash-partitioned into buckets. A bucket sums the counts it
receives, then responds to every chunk with the totals for that chunk's keys. A key is shuffled only
once per chunk, so frequent keys do not cause skew. The same exchange assigns indices to keys.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardloom.llm.arrays import mix64, lookup_sorted, row_sums, run_offsets
from cardloom.llm.tasks import map_batches
from cardloom.runtime.scratch import materialize

_MESSAGE_SCHEMA = "chunk long, bucket int, parcel binary"
_MIN_ROWS_PER_MERGE = 1 << 19


class KeyIndex(NamedTuple):
    """`answers` maps each `chunk` to its key indices (`numbers`). All `size` indices are below `bound`."""

    answers: DataFrame
    size: int
    bound: int


def with_totals(
    chunks: DataFrame,
    count_fn: Callable[[pa.RecordBatch], np.ndarray],
    num_buckets: int,
) -> DataFrame:
    """Add `totals` to materialized rows with unique `chunk` ids. Decode it with `read_responses`.

    `count_fn` maps a single-row batch to a matrix: ascending keys, then any number of count columns.
    """
    responses = map_batches(
        _shuffle_to_buckets(chunks, count_fn, num_buckets),
        _aggregate_and_respond,
        _MESSAGE_SCHEMA,
    )
    return chunks.join(_group_responses_by_chunk(responses, "totals"), "chunk")


def number_keys(
    chunks: DataFrame,
    count_fn: Callable[[pa.RecordBatch], np.ndarray],
    num_buckets: int,
    min_count: int,
) -> KeyIndex:
    """Assign a zero-based index to each key counted at least `min_count` times, and -1 to the rest.

    `count_fn` must return at least one key per chunk, with one count each. A count of 0 is a lookup
    only. Indices are interleaved across buckets, which leaves few gaps and needs no coordination.
    """

    def assign_indices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, frequent_keys = _KeyCounter(), None
        for batch in batches:
            responses = []
            for bucket, (table, is_lookup) in zip(
                batch["bucket"].to_pylist(), _decode_messages(batch)
            ):
                if is_lookup:
                    frequent_keys = (
                        totals.reaching(min_count)
                        if frequent_keys is None
                        else frequent_keys
                    )
                    ranks = lookup_sorted(frequent_keys, table[:, 0])[:, None]
                    responses.append(
                        pack(
                            np.where(
                                ranks < len(frequent_keys),
                                ranks * num_buckets + bucket,
                                -1,
                            )
                        )
                    )
                elif table[:, 1].any():
                    totals.add(table[table[:, 1] > 0])
            if responses:
                sizes = pa.repeat(len(frequent_keys), len(responses))
                yield _build_response_batch(batch, responses).append_column(
                    "size", sizes
                )

    messages = _shuffle_to_buckets(chunks, count_fn, num_buckets)
    responses = materialize(
        map_batches(messages, assign_indices, f"{_MESSAGE_SCHEMA}, size long")
    )
    bucket_sizes = responses.select("bucket", "size").distinct()
    total_size, max_size = bucket_sizes.agg(F.sum("size"), F.max("size")).first()
    return KeyIndex(
        _group_responses_by_chunk(responses, "numbers"),
        total_size or 0,
        (max_size or 0) * num_buckets,
    )


def read_responses(
    payloads: pa.ListArray, keys: np.ndarray, num_buckets: int
) -> np.ndarray:
    """Decode a chunk's responses and restore the original order of its `keys`."""
    bucket_responses = read_responses_by_bucket(payloads)
    responses = np.empty_like(bucket_responses)
    responses[argsort_by_bucket(keys, num_buckets)[0]] = bucket_responses
    return responses


def read_responses_by_bucket(payloads: pa.ListArray) -> np.ndarray:
    """Decode a chunk's responses in `argsort_by_bucket` order, which does not require its keys."""
    return np.concatenate([unpack(payload) for payload in payloads[0].as_py()])


def iter_single_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (batch.slice(row, 1) for batch in batches for row in range(len(batch)))


def argsort_by_bucket(
    keys: np.ndarray, num_buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that stably sort keys by bucket, and the bucket ids in that order."""
    bucket_ids = (mix64(keys.view(np.uint64)) % num_buckets).astype(
        np.min_scalar_type(num_buckets)
    )
    order = np.argsort(bucket_ids, kind="stable")
    return order, bucket_ids[order]


def _shuffle_to_buckets(
    chunks: DataFrame,
    count_fn: Callable[[pa.RecordBatch], np.ndarray],
    num_buckets: int,
) -> DataFrame:
    """Build one partition per bucket: its messages for aggregation, then again for lookup (`asking`)."""

    def build_messages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_single_rows(batches):
            table = count_fn(chunk)
            order, bucket_ids = argsort_by_bucket(table[:, 0], num_buckets)
            offsets = run_offsets(bucket_ids)
            parts = np.split(table[order], offsets[1:-1])
            for part in parts:
                part[1:, 0] = np.diff(part[:, 0])
            yield pa.record_batch(
                {
                    "chunk": pa.repeat(chunk["chunk"][0], len(parts)),
                    "bucket": bucket_ids[offsets[:-1]].astype(np.int32),
                    "parcel": [pack(part) for part in parts],
                }
            )

    # Each bucket reads its messages twice. Spark's sort buffers them, spilling to disk if needed.
    messages = map_batches(chunks, build_messages, _MESSAGE_SCHEMA).repartitionById(
        num_buckets, "bucket"
    )
    duplicated = messages.withColumn("asking", F.explode(F.lit([False, True])))
    return duplicated.sortWithinPartitions("asking")


def _decode_messages(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, bool]]:
    for payload, is_lookup in zip(batch["parcel"], batch["asking"].to_pylist()):
        table = unpack(payload.as_py())
        table[:, 0] = np.cumsum(table[:, 0])
        yield table, is_lookup


def _build_response_batch(
    batch: pa.RecordBatch, responses: list[bytes]
) -> pa.RecordBatch:
    requests = batch.select(["chunk", "bucket"]).filter(batch["asking"])
    return requests.append_column("parcel", pa.array(responses, pa.binary()))


def _group_responses_by_chunk(responses: DataFrame, output_column: str) -> DataFrame:
    sorted_payloads = F.sort_array(F.collect_list(F.struct("bucket", "parcel")))[
        "parcel"
    ]
    return (
        responses.groupBy("chunk")
        .agg(sorted_payloads.alias(output_column))
        .hint("merge")
    )


def _aggregate_and_respond(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    totals = _KeyCounter()
    for batch in batches:
        responses = []
        for table, is_lookup in _decode_messages(batch):
            if is_lookup:
                responses.append(pack(totals.of(table[:, 0])))
            else:
                totals.add(table)
        yield _build_response_batch(batch, responses)


class _KeyCounter:
    """Accumulate counts by key, using memory proportional to the number of distinct keys."""

    def __init__(self):
        self._tables: list[np.ndarray] = []
        self._keys = np.empty(0, np.int64)
        self._unmerged_rows = 0

    def add(self, table: np.ndarray) -> None:
        self._tables.append(table)
        self._unmerged_rows += len(table)
        if self._unmerged_rows > max(len(self._keys), _MIN_ROWS_PER_MERGE):
            self._merge()

    def of(self, keys: np.ndarray) -> np.ndarray:
        if self._unmerged_rows:
            self._merge()
        return self._tables[0][np.searchsorted(self._keys, keys), 1:]

    def reaching(self, min_count: int) -> np.ndarray:
        """Return the keys whose first count is at least `min_count`, in ascending order."""
        if self._unmerged_rows:
            self._merge()
        return (
            self._keys[self._tables[0][:, 1] >= min_count]
            if self._tables
            else self._keys
        )

    def _merge(self) -> None:
        table = np.concatenate(self._tables)
        table = table[np.argsort(table[:, 0])]
        offsets = run_offsets(table[:, 0])
        self._keys, self._unmerged_rows = table[offsets[:-1], 0], 0
        self._tables = [np.column_stack([self._keys, row_sums(table[:, 1:], offsets)])]


def pack(table: np.ndarray) -> bytes:
    """Compress an integer matrix, grouping bytes by significance so small values compress well."""
    byte_planes = np.ascontiguousarray(table, "<i8").view(np.uint8).T
    return bytes([table.shape[1]]) + zstandard.compress(byte_planes.tobytes(), level=1)


def unpack(payload: bytes) -> np.ndarray:
    byte_planes = np.frombuffer(zstandard.decompress(payload[1:]), np.uint8).reshape(
        8 * payload[0], -1
    )
    return byte_planes.T.copy().view("<i8")
