"""Score documents by cross-entropy difference (Moore and Lewis, ACL 2010).

One n-gram model is trained on the target documents and one on all documents. They share their
vocabulary, order and smoothing, and the background counts are scaled to the size of the target.
The models and vocabulary stay distributed and have no size limit. Scoring is leave-one-out: a
document's own counts are subtracted first, so being in the training data gives it no advantage.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardloom.llm.arrays import (
    RaggedArray,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    unique_counts,
)
from cardloom.llm.ngram_counts import (
    argsort_by_bucket,
    number_keys,
    pack,
    read_responses,
    read_responses_by_bucket,
    iter_single_rows,
    unpack,
    with_totals,
)
from cardloom.llm.tasks import as_text, map_batches, slice_texts
from cardloom.llm.text import match_byte_class, hash_spans, find_class_runs, utf8_bytes
from cardloom.runtime.scratch import materialize
from cardloom.runtime.sizing import get_shuffle_parallelism

# Ids start at 1, so n-grams of different lengths never pack into the same key.
_OUTER_START, _START, _END, _UNKNOWN, _FIRST_WORD = range(1, 6)
_CHUNK_BYTES = 4 << 20
_KEYS_PER_BUCKET = 1 << 22
_CHUNKS = (
    "doc_ids array<long>, in_target array<boolean>, lengths array<long>, places binary, "
    "words binary, target_tokens long, tokens long"
)


@dataclass(frozen=True)
class NgramConfig:
    """N-gram model settings. The vocabulary is every token seen at least `min_count` times in the target.

    All other tokens map to a single unknown token. Each context is smoothed with `prior`
    pseudo-counts from the model of the next lower order.
    """

    order: int = 2
    min_count: int = 2
    prior: float = 200.0

    def __post_init__(self):
        if not 1 <= self.order <= 3:
            raise ValueError("the order must be 1 to 3")


def cross_entropy_difference(
    docs: DataFrame, in_target: Column, settings: NgramConfig = NgramConfig()
) -> DataFrame:
    """Return each row's `doc_id`, `n_tokens`, per-token `target_bits` and `background_bits`, and `score`.

    The score is `target_bits - background_bits`; lower means more similar to the target.
    Tokens are runs of letters and digits, runs of ASCII punctuation, and an end-of-text marker.

    A null or empty text has only the end marker. Long texts are not truncated. Null ids pass
    through, a null `in_target` is treated as false, and duplicate rows are each counted and scored.
    If there are no target rows, all scores are 0. Other columns are ignored.
    """
    target_flag = F.coalesce(in_target, F.lit(False)).alias("in_target")
    rows = docs.select(F.col("doc_id").cast("long"), target_flag, as_text("text"))
    parallelism = get_shuffle_parallelism(docs.sparkSession)
    # A token has at least one byte, so the target's byte size bounds its distinct token count.
    target_bytes = (
        rows.filter("in_target").agg(F.sum(F.octet_length("text"))).first()[0] or 0
    )
    num_word_buckets = max(parallelism, math.ceil(target_bytes / _KEYS_PER_BUCKET))
    chunks = materialize(_encode_chunks(rows, settings.order, num_word_buckets))
    token_totals = [
        total or 0
        for total in chunks.agg(F.sum("target_tokens"), F.sum("tokens")).first()
    ]
    words = chunks.select("chunk", "words")
    vocabulary = number_keys(
        words, _unpack_target_counts, num_word_buckets, settings.min_count
    )
    indexed_chunks = chunks.drop("words").join(vocabulary.answers, "chunk")

    vocab_size = vocabulary.size + len((_END, _UNKNOWN))
    max_keys = min(token_totals[1], vocab_size**settings.order)
    num_buckets = max(parallelism, math.ceil(max_keys / _KEYS_PER_BUCKET))
    models = _NgramModels(
        settings,
        vocab_size,
        vocabulary.bound + _FIRST_WORD,
        np.array(token_totals),
        num_buckets,
    )
    scored = map_batches(
        with_totals(indexed_chunks, models.count, num_buckets),
        lambda batches: map(models.score, iter_single_rows(batches)),
        "doc_id long, n_tokens long, target_bits double, background_bits double",
    )
    return scored.withColumn("score", F.col("target_bits") - F.col("background_bits"))


def _token_hashes(texts: pa.StringArray) -> RaggedArray:
    data = utf8_bytes(texts)
    non_whitespace = match_byte_class(data.values, rb"[^\x20\x09-\x0D]").view(np.uint8)
    classes = non_whitespace + match_byte_class(data.values, rb"[A-Za-z0-9\x80-\xff]")
    hashes = hash_spans(data, find_class_runs(classes, data.offsets))
    return RaggedArray(hashes.values.view(np.int64), hashes.offsets)


def _unpack_target_counts(chunk: pa.RecordBatch) -> np.ndarray:
    return unpack(chunk["words"][0].as_py())


def _encode_chunks(rows: DataFrame, order: int, num_word_buckets: int) -> DataFrame:
    """Dictionary-encode documents in chunks, wrapping each document in start and end markers.

    `words` holds a chunk's distinct token hashes, in bucket response order, and their counts in its
    target texts. `places` indexes a dictionary made of the markers followed by those tokens.
    """

    def encode_chunk(chunk: pa.RecordBatch) -> pa.RecordBatch:
        tokens = _token_hashes(chunk["text"])
        in_target = chunk["in_target"].to_numpy(False)
        # Add an uncounted sentinel hash so that a chunk without words still gets a response.
        hashes, inverse = np.unique(np.append(tokens.values, 0), return_inverse=True)
        inverse = inverse[:-1]
        counts = np.bincount(
            inverse[np.repeat(in_target, tokens.lengths)], minlength=len(hashes)
        )
        bucket_order = argsort_by_bucket(hashes, num_word_buckets)[0]
        offsets = lengths_to_offsets(tokens.lengths + order)
        n_tokens = tokens.lengths + 1
        dict_indices = np.full(offsets[-1], _START)
        dict_indices[offsets[:-1]] = _OUTER_START
        word_indices = np.argsort(bucket_order) + _FIRST_WORD
        dict_indices[concat_ranges(offsets[:-1] + order - 1, tokens.lengths)] = (
            word_indices[inverse]
        )
        dict_indices[offsets[1:] - 1] = _END
        return pa.record_batch(
            {
                "doc_ids": pa.ListArray.from_arrays([0, len(chunk)], chunk["doc_id"]),
                "in_target": pa.ListArray.from_arrays(
                    [0, len(chunk)], chunk["in_target"]
                ),
                "lengths": [np.diff(offsets)],
                "places": [pack(dict_indices[:, None])],
                "words": [pack(np.column_stack([hashes, counts])[bucket_order])],
                "target_tokens": [n_tokens[in_target].sum()],
                "tokens": [n_tokens.sum()],
            }
        )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (
                encode_chunk(batch[row_slice])
                for row_slice in slice_texts(batch["text"], _CHUNK_BYTES)
            )

    chunks = map_batches(rows, encode_batches, _CHUNKS)
    return chunks.withColumn("chunk", F.monotonically_increasing_id())


@dataclass(frozen=True)
class _NgramModels:
    """The target and background n-gram models. Paired counts are ordered (target, background)."""

    settings: NgramConfig
    outcomes: int
    id_bound: int
    sizes: np.ndarray
    buckets: int

    def count(self, chunk: pa.RecordBatch) -> np.ndarray:
        ids, in_target = self._read(chunk)
        target_mask = np.repeat(in_target, ids.lengths)
        tables = []
        for keys in self._keys(ids.values):
            (unique_keys, counts), (target_keys, target_counts) = unique_counts(
                keys
            ), unique_counts(keys[target_mask])
            table = np.column_stack([unique_keys, np.zeros_like(counts), counts])
            table[np.searchsorted(unique_keys, target_keys), 1] = target_counts
            tables.append(table)
        return np.concatenate(tables)

    def score(self, chunk: pa.RecordBatch) -> pa.RecordBatch:
        ids, in_target = self._read(chunk)
        num_start_markers = self.settings.order - 1
        n_tokens = ids.lengths - num_start_markers
        in_model = np.stack([in_target, np.ones_like(in_target)])
        other_tokens = self.sizes[:, None] - in_model * n_tokens
        scale = np.repeat(
            other_tokens[0] / np.maximum(other_tokens, 1), ids.lengths, axis=1
        )

        counts = [
            scale * raw_counts
            for raw_counts in self._counts_elsewhere(chunk, ids, in_model)
        ]
        probs = (counts[0] + 1) / np.repeat(
            other_tokens[0] + self.outcomes, ids.lengths
        )
        for lower_order_counts, ngram_counts in zip(counts, counts[1:]):
            context_counts = np.roll(lower_order_counts, 1, axis=1)
            probs = (ngram_counts + self.settings.prior * probs) / (
                context_counts + self.settings.prior
            )
        probs[
            :, concat_ranges(ids.offsets[:-1], np.full(len(ids), num_start_markers))
        ] = 1
        bits = np.add.reduceat(-np.log2(probs), ids.offsets[:-1], axis=1) / n_tokens
        names = ["doc_id", "n_tokens", "target_bits", "background_bits"]
        return pa.record_batch(
            [chunk["doc_ids"].flatten(), n_tokens, *bits], names=names
        )

    def _counts_elsewhere(
        self, chunk: pa.RecordBatch, ids: RaggedArray, in_model: np.ndarray
    ) -> Iterator[np.ndarray]:
        """For each order, yield the count in other documents of the n-gram ending at each token."""
        unique_keys = [unique_counts(keys)[0] for keys in self._keys(ids.values)]
        totals = read_responses(
            chunk["totals"], np.concatenate(unique_keys), self.buckets
        ).T
        totals_by_order = np.split(
            totals,
            lengths_to_offsets([len(keys) for keys in unique_keys])[1:-1],
            axis=1,
        )
        for keys, corpus_counts in zip(self._keys(ids.values), totals_by_order):
            # A stable sort keeps each document's occurrences of an n-gram together.
            sort_order = np.argsort(keys, kind="stable")
            chunk_counts = np.diff(run_offsets(keys[sort_order]))
            doc_indices = ids.owners[sort_order]
            ranks = np.repeat(np.arange(len(chunk_counts)), chunk_counts)
            doc_counts = np.diff(run_offsets(ranks * len(ids) + doc_indices))
            own_counts = np.repeat(doc_counts, doc_counts) * in_model[:, doc_indices]
            counts = np.empty((2, len(keys)))
            counts[:, sort_order] = (
                np.repeat(corpus_counts, chunk_counts, axis=1) - own_counts
            )
            yield counts

    def _keys(self, ids: np.ndarray) -> Iterator[np.ndarray]:
        """For each order, yield the 64-bit key of the n-gram ending at each token.

        Ids are packed as base-`id_bound` digits, which compresses well, or hashed if they do not fit.
        """
        ids, keys = ids.view(np.uint64), np.zeros(len(ids), np.uint64)
        for length in range(1, self.settings.order + 1):
            prefix_keys = np.roll(keys, 1)
            fits = self.id_bound**length <= 1 << 64
            keys = (
                prefix_keys * np.uint64(self.id_bound) + ids
                if fits
                else mix64(mix64(prefix_keys) + ids)
            )
            yield keys.view(np.int64)

    @staticmethod
    def _read(chunk: pa.RecordBatch) -> tuple[RaggedArray, np.ndarray]:
        offsets = lengths_to_offsets(chunk["lengths"].flatten().to_numpy())
        # Out-of-vocabulary tokens have index -1, which maps to _UNKNOWN, just before _FIRST_WORD.
        word_ids = read_responses_by_bucket(chunk["numbers"])[:, 0] + _FIRST_WORD
        id_lookup = np.concatenate([np.arange(_FIRST_WORD), word_ids])
        ids = RaggedArray(id_lookup[unpack(chunk["places"][0].as_py())[:, 0]], offsets)
        return ids, chunk["in_target"].flatten().to_numpy(False)
