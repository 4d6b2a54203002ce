"""Shingle sets, bottom-k sketches (Broder, 1997), and Jaccard clustering within a batch of sets."""

import math
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cardloom.llm.arrays import (
    RaggedArray,
    lengths_to_offsets,
    lookup_sorted,
    concat_ranges,
    row_sums,
    unique_counts,
)
from cardloom.llm.text import shingles, word_hashes


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for matching texts whose shingle Jaccard similarity is at least `min_percent`.

    Sketches are only used to prune candidate pairs. The false negative rate is at most
    `miss_probability` for a pair exactly at the threshold, and far lower for more similar pairs.
    """

    shingle_words: int = 5
    min_percent: int = 75
    sketch_size: int = 64
    miss_probability: float = 1e-9

    @cached_property
    def min_matches(self) -> int:
        """Minimum number of values in a full union sketch that must occur in both sets."""
        k, p = self.sketch_size, self.min_percent / 100
        binomial_cdf = accumulate(
            math.comb(k, n) * p**n * (1 - p) ** (k - n) for n in range(k)
        )
        return max(
            sum(probability <= self.miss_probability for probability in binomial_cdf), 1
        )


def shingle_sets(texts: pa.StringArray, shingle_words: int) -> RaggedArray:
    """Return each text's distinct shingle hashes in ascending order, after ASCII lowercasing."""
    hashes = shingles(word_hashes(pc.ascii_lower(texts)), shingle_words)
    sets = [unique_counts(hashes[row].view(np.int64))[0] for row in range(len(hashes))]
    return RaggedArray(
        np.concatenate(sets), lengths_to_offsets([len(values) for values in sets])
    )


def bottom_k(sets: RaggedArray, k: int) -> RaggedArray:
    lengths = np.minimum(sets.lengths, k)
    return RaggedArray(
        sets.values[concat_ranges(sets.offsets[:-1], lengths)],
        lengths_to_offsets(lengths),
    )


def merge_similar(
    sets: RaggedArray, labels: np.ndarray, config: SimilarityConfig
) -> np.ndarray:
    """Assign each connected component of similar, non-empty sets its minimum label.

    Sets that already share a label are not compared, so a batch of near duplicates takes about one
    comparison per set.
    """
    sketches = bottom_k(sets, config.sketch_size)
    sizes = sets.lengths
    labels = labels.copy()
    order = np.argsort(sketches.values)
    sorted_values = sketches.values[order]
    set_ids = sketches.owners[order]
    min_matches = np.minimum(-(-config.min_percent * sizes // 100), config.min_matches)
    for row in range(len(sets) - 1):
        candidates = row + np.flatnonzero(labels[row:] != labels[row])
        if not len(candidates):
            break
        starts = np.searchsorted(sorted_values, sketches[row])
        lengths = np.searchsorted(sorted_values, sketches[row], side="right") - starts
        overlaps = np.bincount(
            set_ids[concat_ranges(starts, lengths)], minlength=len(sets)
        )
        candidates = candidates[overlaps[candidates] >= min_matches[row]]

        matches = count_union_sketch_matches(
            sketches[row], sketches.take(candidates), config.sketch_size
        )
        candidates = candidates[matches >= min_matches[row]]

        candidate_sets = sets.take(candidates)
        in_both = lookup_sorted(sets[row], candidate_sets.values) < sizes[row]
        num_shared = row_sums(in_both, candidate_sets.offsets)
        similar_rows = candidates[
            100 * num_shared
            >= config.min_percent * (sizes[row] + sizes[candidates] - num_shared)
        ]
        labels_to_merge = labels[np.append(similar_rows, row)]
        labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()
    return labels


def count_union_sketch_matches(
    sketch: np.ndarray, others: RaggedArray, k: int
) -> np.ndarray:
    """Count how many of the k smallest values of each pairwise union occur in both sketches.

    Those values are a uniform sample of the union, so count / k estimates the Jaccard similarity.
    """
    rank_in_sketch = np.searchsorted(sketch, others.values)
    in_both = sketch.take(rank_in_sketch, mode="clip") == others.values
    other_only_cumsum = lengths_to_offsets(~in_both)
    other_only_rank = (
        other_only_cumsum[:-1] - other_only_cumsum[others.offsets[others.owners]]
    )
    return row_sums(in_both & (rank_in_sketch + other_only_rank < k), others.offsets)
