"""Pack documents, in id order, into fixed-capacity training sequences.

The corpus is divided into shards of consecutive documents, and each task tokenizes and packs whole
shards. Dynamic programming chooses the splits that minimize padding plus penalties. The penalty is
zero between documents, small between sentences, and larger inside a sentence too long to keep whole.
"""

import math
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardloom.llm.arrays import lengths_to_offsets, concat_ranges, unique_counts
from cardloom.llm.tasks import SLICE_BYTES, as_text, map_batches, slice_texts
from cardloom.llm.word_encoding import (
    TOKEN_ID_DTYPE,
    WordEncoder,
    require_word_tokenizer,
    word_encoder,
)

_PIECE_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
    "token_ids binary"
)
_SEQUENCES_PER_SHARD = 1 << 40
_SAMPLES_PER_SHARD = 16
_MAX_SHARDS = 1 << 16


@dataclass(frozen=True)
class PackingConfig:
    """Packing settings. Each penalty is the number of padding tokens worth adding to avoid that split.

    Sentences of more than `long_sentence` tokens may be split at every quarter of that length.
    Splits are optimal within each run of about `horizon` tokens, which bounds a task's memory.
    """

    capacity: int = 4096
    end_id: int = 2
    sentence_penalty: int = 16
    truncation_penalty: int = 64
    long_sentence: int = 64
    horizon: int = 1 << 22
    shard_documents: int = 2048


class _TokenizedDocument(NamedTuple):
    shard: int
    doc_id: int | None
    ids: np.ndarray
    sentence_ends: np.ndarray


def pack_documents(
    docs: DataFrame, tokenizer_path: str, config: PackingConfig = PackingConfig()
) -> DataFrame:
    """Tokenize and pack documents, returning one row per document piece in a sequence.

    A document is its token ids followed by `config.end_id`, `doc_tokens` in total. A piece holds
    `length` tokens beginning at `start`, as little-endian 32-bit `token_ids`, and is placed at
    `offset` in its sequence. Sequence ids increase in document order, with gaps between shards.
    The result does not depend on how the input is partitioned.

    A null or empty text has only the end id, and a long text spans multiple sequences. Rows with a
    null id come first. Rows that share an id are each packed, ordered by a hash of their text.
    Other columns are ignored, and empty input gives an empty result.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    require_word_tokenizer(tokenizer_json)
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_id = 0
        for run in _group_into_runs(
            _tokenize_documents(batches, word_encoder(tokenizer_bc.value)),
            config.horizon,
        ):
            pieces = _pack_run(
                run, max(next_id, run[0].shard * _SEQUENCES_PER_SHARD), config
            )
            next_id = pieces["sequence_id"][-1].as_py() + 1
            yield pieces

    sharded = _assign_shards(
        docs.select(F.col("doc_id").cast("long"), as_text("text")), config
    )
    sorted_docs = sharded.repartition("shard").sortWithinPartitions(
        "place", "doc_id", "text"
    )
    return map_batches(sorted_docs, pack_partition, _PIECE_SCHEMA)


def with_checksums(pieces: DataFrame) -> DataFrame:
    """Add an `ids_crc32` checksum so that a piece can be verified without its token ids."""
    checksum = F.crc32("token_ids").alias("ids_crc32")
    return pieces.select(*pieces.columns[:3], checksum, *pieces.columns[3:])


def assemble_sequences(
    pieces: DataFrame, capacity: int = 4096, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence: `n_tokens`, its pieces' `doc_ids` and `offsets`, and `token_ids`.

    Token ids are padded to `capacity` unless the token count is a power of two.
    """
    sorted_pieces = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", "token_ids"))
    )
    n_tokens = F.sum("length")
    ids = F.aggregate(
        sorted_pieces["token_ids"],
        F.lit(b""),
        lambda acc, piece_ids: F.concat(acc, piece_ids),
    )
    padded_ids = F.rpad(
        ids,
        capacity * TOKEN_ID_DTYPE.itemsize,
        F.lit(np.array(pad_id, TOKEN_ID_DTYPE).tobytes()),
    )
    return pieces.groupBy("sequence_id").agg(
        n_tokens.alias("n_tokens"),
        sorted_pieces["doc_id"].alias("doc_ids"),
        sorted_pieces["offset"].alias("offsets"),
        F.when(F.bit_count(n_tokens) == 1, ids)
        .otherwise(padded_ids)
        .alias("token_ids"),
    )


def find_optimal_splits(
    positions: list[int], penalties: list[int], capacity: int
) -> list[int]:
    """Return the ascending split positions, endpoints included, that minimize padding plus penalties.

    Total padding is `capacity` per sequence minus the token count, which is fixed. The cost of a
    split is therefore `capacity` plus its penalty plus the minimum cost within the previous
    `capacity` tokens. A monotonic queue provides that sliding-window minimum in constant time.
    """
    costs = [0] * len(positions)
    predecessors = [0] * len(positions)
    window = deque([0])
    for split in range(1, len(positions)):
        window_start = positions[split] - capacity
        while positions[window[0]] < window_start:
            window.popleft()
        best = predecessors[split] = window[0]
        cost = costs[split] = costs[best] + capacity + penalties[split]
        while window and costs[window[-1]] >= cost:
            window.pop()
        window.append(split)
    path = [len(positions) - 1]
    while path[-1]:
        path.append(predecessors[path[-1]])
    return [positions[split] for split in reversed(path)]


def _assign_shards(docs: DataFrame, config: PackingConfig) -> DataFrame:
    """Add a sort key, `place`, and assign each row a `shard` by range-partitioning on it.

    Spark's range partitioner draws a new sample in every run. Here rows are sampled by hash, so the
    shard boundaries depend only on the data. The sample is capped at about a million rows; beyond
    that the shards grow.
    """
    row_count, min_id = docs.agg(F.count("*"), F.min("doc_id")).first()
    row_hash = F.xxhash64("doc_id", "text")
    tiebreaker = F.shiftrightunsigned(row_hash, 32) / 2**32
    keyed_docs = docs.withColumn(
        "place", F.coalesce("doc_id", F.lit((min_id or 0) - 1.0)) + tiebreaker
    )
    sample_interval = math.ceil(
        max(config.shard_documents, row_count / _MAX_SHARDS) / _SAMPLES_PER_SHARD
    )
    samples = (
        keyed_docs.filter(row_hash % sample_interval == 0)
        .select("place")
        .distinct()
        .toArrow()["place"]
    )
    bounds = np.sort(samples.to_numpy())[
        _SAMPLES_PER_SHARD::_SAMPLES_PER_SHARD
    ].tolist()
    if not bounds:
        return keyed_docs.withColumn("shard", F.lit(0.0))
    splits = [-math.inf, *bounds, math.inf]
    return Bucketizer(splits=splits, inputCol="place", outputCol="shard").transform(
        keyed_docs
    )


def _tokenize_documents(
    batches: Iterator[pa.RecordBatch], encoder: WordEncoder
) -> Iterator[_TokenizedDocument]:
    for batch in batches:
        for row_slice in slice_texts(batch["text"], 4 * SLICE_BYTES):
            sub_batch = batch[row_slice]
            ids, sentence_ends = encoder.encode(sub_batch["text"])
            doc_keys = zip(
                sub_batch["shard"].to_pylist(), sub_batch["doc_id"].to_pylist()
            )
            for row, (shard, doc_id) in enumerate(doc_keys):
                yield _TokenizedDocument(
                    int(shard), doc_id, ids[row], sentence_ends[row]
                )


def _group_into_runs(
    documents: Iterator[_TokenizedDocument], horizon: int
) -> Iterator[list[_TokenizedDocument]]:
    run, n_tokens = [], 0
    for document in documents:
        if run and (n_tokens >= horizon or document.shard != run[0].shard):
            yield run
            run, n_tokens = [], 0
        run.append(document)
        n_tokens += len(document.ids) + 1
    if run:
        yield run


def _pack_run(
    run: list[_TokenizedDocument], first_sequence_id: int, config: PackingConfig
) -> pa.RecordBatch:
    end_token = np.array([config.end_id], TOKEN_ID_DTYPE)
    ids = np.concatenate(
        [part for document in run for part in (document.ids, end_token)]
    )
    doc_bounds = lengths_to_offsets([len(document.ids) + 1 for document in run])
    sentence_ends = [
        document.sentence_ends + offset for document, offset in zip(run, doc_bounds)
    ]
    positions, penalties = _find_candidate_splits(
        doc_bounds, np.concatenate(sentence_ends), config
    )
    splits = np.array(
        find_optimal_splits(positions.tolist(), penalties.tolist(), config.capacity)
    )

    bounds = np.union1d(splits, doc_bounds)
    starts = bounds[:-1]
    doc_indices = np.searchsorted(doc_bounds, starts, side="right") - 1
    sequence_indices = np.searchsorted(splits, starts, side="right") - 1
    buffers = [
        None,
        pa.py_buffer((bounds * ids.itemsize).astype(np.int32)),
        pa.py_buffer(ids),
    ]
    return pa.record_batch(
        {
            "doc_id": pa.array([document.doc_id for document in run], pa.int64()).take(
                doc_indices
            ),
            "start": starts - doc_bounds[doc_indices],
            "length": np.diff(bounds),
            "doc_tokens": np.diff(doc_bounds)[doc_indices],
            "sequence_id": first_sequence_id + sequence_indices,
            "offset": starts - splits[sequence_indices],
            "token_ids": pa.Array.from_buffers(pa.binary(), len(starts), buffers),
        }
    )


def _find_candidate_splits(
    doc_bounds: np.ndarray, sentence_ends: np.ndarray, config: PackingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return ascending candidate split positions, at most one sequence apart, and their penalties."""
    natural_splits, _ = unique_counts(np.concatenate([doc_bounds, sentence_ends]))
    max_gap = min(config.long_sentence, config.capacity)
    step = max(max_gap // 4, 1)
    gaps = np.diff(natural_splits)
    splits_per_gap = np.where(gaps > max_gap, (gaps - 1) // step, 0)
    forced_splits = np.repeat(
        natural_splits[:-1], splits_per_gap
    ) + step * concat_ranges(1, splits_per_gap)
    positions = np.sort(np.concatenate([natural_splits, forced_splits]))
    penalties = np.full(len(positions), config.sentence_penalty)
    penalties[np.searchsorted(positions, forced_splits)] = config.truncation_penalty
    penalties[np.searchsorted(positions, doc_bounds)] = 0
    return positions, penalties
