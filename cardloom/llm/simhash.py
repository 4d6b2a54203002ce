"""SimHash of sliding windows (Charikar, STOC 2002), and exact search by Hamming distance."""

from collections.abc import Iterator, Sequence

import numpy as np

from cardloom.llm.arrays import lengths_to_offsets, concat_ranges

# A window's total weight must stay below this to avoid overflowing the 16-bit vote counters.
MAX_WINDOW_WEIGHT = 1 << 16
_BLOCKS, _BLOCK_VALUES = 4, 1 << 16
_WORD_BATCH_SIZE = 2048
_CANDIDATE_BATCH_SIZE = 1 << 15


def window_fingerprints(
    hashes: np.ndarray, weights: np.ndarray, window_sizes: Sequence[int]
) -> np.ndarray:
    """Return the weighted 64-bit SimHash for each window size and start position.

    Per-bit votes are differences of prefix sums, so a window's cost is independent of its size.
    Four 16-bit counters are packed into each uint64; carries between them cancel on subtraction.
    Windows that extend past the end of the input are truncated.
    """
    num_words = len(hashes)
    max_size = max(window_sizes)
    hashes = np.pad(hashes, (1, max_size))
    weights = np.pad(weights.astype(np.uint16), (1, max_size))
    fingerprints = np.empty((len(window_sizes), num_words), np.uint64)
    for start in range(0, num_words, _WORD_BATCH_SIZE):
        batch_size = min(_WORD_BATCH_SIZE, num_words - start)
        batch_slice = slice(start, start + batch_size + max_size)
        bits = np.unpackbits(
            hashes[batch_slice].view(np.uint8), bitorder="little"
        ).reshape(-1, 64)
        running_votes = np.cumsum(
            (bits * weights[batch_slice, None]).view(np.uint64), axis=0
        )
        running_weight = np.cumsum(weights[batch_slice], dtype=np.uint16)
        for row, size in zip(fingerprints, window_sizes):
            votes = (
                running_votes[size : size + batch_size] - running_votes[:batch_size]
            ).view(np.uint16)
            half_weight = (
                running_weight[size : size + batch_size] - running_weight[:batch_size]
            ) // 2
            majority = np.packbits(votes > half_weight[:, None], bitorder="little")
            row[start : start + batch_size] = majority.view(np.uint64)
    return fingerprints


class HammingIndex:
    """Multi-index hashing for exact Hamming radius search (Norouzi, Punjani and Fleet, CVPR 2012).

    Fingerprints are split into four blocks whose radii sum to `radius - 3`, so any match is within
    the radius of at least one block. Each fingerprint is indexed under every value within each
    block's radius, so a query needs one lookup per block.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int):
        self._fingerprints = fingerprints
        self._radius = radius
        values = np.arange(_BLOCK_VALUES, dtype=np.uint16)
        self._tables = []
        for block_index, block in enumerate(
            _split_into_blocks(fingerprints)[: radius + 1]
        ):
            flip_masks = values[
                np.bitwise_count(values) <= (radius - block_index) // _BLOCKS
            ]
            keys = (block[:, None] ^ flip_masks).ravel()
            postings = (np.argsort(keys, kind="stable") // len(flip_masks)).astype(
                np.int32
            )
            counts = np.bincount(keys, minlength=_BLOCK_VALUES)
            self._tables.append(
                (counts > 0, lengths_to_offsets(counts).astype(np.int32), postings)
            )
        candidates_per_query = (
            1 + max(len(postings) for *_, postings in self._tables) // _BLOCK_VALUES
        )
        self._queries_at_once = max(_CANDIDATE_BATCH_SIZE // candidates_per_query, 1)

    def search(
        self, queries: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of (query indices, fingerprint indices, distances).

        Pairs are not deduplicated: each appears once per matching block.
        """
        for batch_start in range(0, len(queries), self._queries_at_once):
            batch = queries[batch_start : batch_start + self._queries_at_once]
            for keys, (is_occupied, offsets, postings) in zip(
                _split_into_blocks(batch), self._tables
            ):
                query_ids = np.flatnonzero(is_occupied.take(keys))
                buckets = keys[query_ids].astype(np.intp)
                starts = offsets[buckets]
                counts = offsets[buckets + 1] - starts
                query_ids = np.repeat(query_ids, counts)
                candidate_ids = postings[concat_ranges(starts, counts)]
                distances = np.bitwise_count(
                    batch[query_ids] ^ self._fingerprints.take(candidate_ids)
                )
                matches = np.flatnonzero(distances <= self._radius)
                if len(matches):
                    yield batch_start + query_ids[matches], candidate_ids[
                        matches
                    ], distances[matches]


def _split_into_blocks(fingerprints: np.ndarray) -> np.ndarray:
    return fingerprints.view(np.uint16).reshape(-1, _BLOCKS).T
