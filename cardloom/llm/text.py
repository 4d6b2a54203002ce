"""Vectorized word splitting, character classification and hashing for batches of texts.

Words and word sequences are compared by 64-bit hashes, with a collision probability of 2 ** -64
per pair.
"""

import sys
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from cardloom.llm.arrays import (
    GOLDEN_RATIO_64,
    RaggedArray,
    mix64,
    lengths_to_offsets,
    concat_ranges,
)


@dataclass(frozen=True)
class Spans:
    """Index ranges into a batch's concatenated texts. `offsets` groups the spans by text."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


def utf8_bytes(texts: pa.Array) -> RaggedArray:
    """Return a zero-copy view of each string's UTF-8 bytes. `texts` must not contain nulls."""
    _, offsets, data = texts.buffers()
    all_bounds = np.frombuffer(
        offsets, "i8" if pa.types.is_large_string(texts.type) else "i4"
    )
    bounds = all_bounds[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    return RaggedArray(
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]
    )


def to_string_array(data: np.ndarray, offsets: np.ndarray) -> pa.StringArray:
    """Wrap UTF-8 bytes in an Arrow string array without copying them."""
    offsets_buffer = pa.py_buffer(offsets.astype(np.int32))
    return pa.StringArray.from_buffers(
        len(offsets) - 1, offsets_buffer, pa.py_buffer(data)
    )


def code_points(texts: pa.StringArray) -> RaggedArray:
    utf32_bytes = str(utf8_bytes(texts).values.data, "utf-8").encode("utf-32-le")
    return RaggedArray(
        np.frombuffer(utf32_bytes, "<u4"),
        lengths_to_offsets(pc.utf8_length(texts).to_numpy()),
    )


@cache
def code_point_class(pattern: str) -> np.ndarray:
    """Build a lookup table of which code points match a character class such as `\\p{L}`."""
    all_code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    table = np.zeros(len(all_code_points), bool)
    for run in regex.finditer(
        f"{pattern}+", str(all_code_points.data, "utf-32-le", "surrogatepass")
    ):
        table[run.start() : run.end()] = True
    return table


def match_byte_class(data: np.ndarray, pattern: bytes) -> np.ndarray:
    """Return a mask of the bytes that match a character class such as `[A-Z]`."""
    return np.frombuffer(
        bytearray(data.data).translate(_byte_class_table(pattern)), bool
    )


@cache
def _byte_class_table(pattern: bytes) -> bytes:
    return bytes(regex.match(pattern, bytes([byte])) is not None for byte in range(256))


def find_class_runs(classes: np.ndarray, offsets: np.ndarray) -> Spans:
    """Find the maximal runs of a single class within each text, skipping class 0 (or False)."""
    is_boundary = np.zeros(len(classes) + 1, bool)
    np.not_equal(classes[1:], classes[:-1], out=is_boundary[1:-1])
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    nonzero_runs = np.flatnonzero(classes[boundaries[:-1]])
    starts = boundaries[nonzero_runs]
    return Spans(starts, boundaries[nonzero_runs + 1], np.searchsorted(starts, offsets))


def words(data: RaggedArray) -> Spans:
    """Return the spans of words delimited by ASCII whitespace."""
    return find_class_runs(
        match_byte_class(data.values, rb"[^\x20\x09-\x0D]"), data.offsets
    )


def hash_spans(data: RaggedArray, spans: Spans) -> RaggedArray:
    """Hash each span in 8-byte chunks, returning one row of hashes per text."""
    padded = np.concatenate([data.values, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data.values) + 1, "<u8", padded, strides=(1,))

    def hash_chunks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        remaining = remaining.view(np.uint64)
        excess_bits = 64 - 8 * np.minimum(remaining, 8)
        return mix64(
            (uint64_view[positions] << excess_bits) + remaining * GOLDEN_RATIO_64
        )

    lengths = spans.ends - spans.starts
    hashes = hash_chunks(spans.starts, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    extra_chunk_counts = (lengths[long_spans] - 1) // 8
    span_indices = np.repeat(long_spans, extra_chunk_counts)
    chunk_offsets = 8 * concat_ranges(1, extra_chunk_counts)
    chunk_hashes = hash_chunks(
        spans.starts[span_indices] + chunk_offsets,
        lengths[span_indices] - chunk_offsets,
    )
    np.add.at(hashes, span_indices, chunk_hashes)
    return RaggedArray(hashes, spans.offsets)


def word_hashes(texts: pa.StringArray) -> RaggedArray:
    data = utf8_bytes(texts)
    return hash_spans(data, words(data))


def shingles(hashes: RaggedArray, width: int) -> RaggedArray:
    """Hash each sliding window of `width` values. A shorter, non-empty row yields one shingle."""
    lengths = hashes.lengths
    starts = hashes.offsets[:-1] + (width - 1) * np.arange(len(hashes))
    size = len(hashes.values) + (width - 1) * len(hashes)
    padded = np.zeros(size + width, np.uint64)
    padded[concat_ranges(starts, lengths)] = hashes.values
    rolling_hashes = padded[:size].copy()
    for step in range(1, width):
        rolling_hashes *= GOLDEN_RATIO_64
        rolling_hashes += padded[step : size + step]
    counts = np.maximum(lengths - width + 1, np.minimum(lengths, 1))
    return RaggedArray(
        mix64(rolling_hashes[concat_ranges(starts, counts)]), lengths_to_offsets(counts)
    )
