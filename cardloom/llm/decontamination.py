"""Detect verbatim and near-duplicate benchmark items in training documents.

Sliding windows sized to the items cover every word of every document. A window whose SimHash is
close to an item's is a candidate, verified by weighted Jaccard similarity over shingles. The
benchmark is broadcast, so the search needs no shuffle. A benchmark too large to broadcast is split
into shards; each scans the corpus once and materializes only its matches. Shingle weights and
window sizes come from the full benchmark, so the result does not depend on the sharding.
"""

import math
from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardloom.llm.arrays import (
    RaggedArray,
    lookup_sorted,
    concat_ranges,
    make_struct_array,
    unique_counts,
)
from cardloom.llm.bounds import broadcast_if_small
from cardloom.llm.simhash import MAX_WINDOW_WEIGHT, HammingIndex, window_fingerprints
from cardloom.llm.tasks import as_text, filter_rows, with_text_fields
from cardloom.llm.text import (
    match_byte_class,
    hash_spans,
    find_class_runs,
    shingles,
    utf8_bytes,
)
from cardloom.operators.projection import union_all
from cardloom.runtime.scratch import materialize

_MATCHES = "array<struct<item_id: long, first_word: long, similarity: double>>"
_ARROW_MATCHES = pa.list_(
    pa.struct(
        {"item_id": pa.int64(), "first_word": pa.int64(), "similarity": pa.float64()}
    )
)
_DIGEST_BYTES, _MATCH_BYTES = 96, 48
_MAX_WORD_WEIGHT = 4
_MAX_WINDOW = MAX_WINDOW_WEIGHT // _MAX_WORD_WEIGHT - 1


@dataclass(frozen=True)
class MatchConfig:
    """Settings for matching text against benchmark items.

    Items of similar length share a window size, at most `size_step` times shorter than they are,
    and every window of that size in an item is indexed. A step of 1 gives every length its own
    window size. Verification always uses a window of the item's full length. Search time grows with
    the Hamming `radius` and the benchmark size; each pass covers about `pass_bytes` of benchmark.
    """

    radius: int = 11
    size_step: float = 1.25
    shingle_words: int = 3
    min_similarity: float = 0.5
    pass_bytes: int = 2 << 20


@dataclass(frozen=True)
class BenchmarkProfile:
    """Benchmark-wide statistics shared by all shards.

    `lengths` holds the items' word counts. `repeated` holds the shingles that occur in multiple
    items, in ascending order, and `holders` holds their document frequencies.
    """

    lengths: np.ndarray
    repeated: np.ndarray
    holders: np.ndarray

    def weigh(self, shingle_hashes: list[int]) -> list[float]:
        """Return IDF-style weights that downweight common shingles, such as template text."""
        return self._weights[
            lookup_sorted(self.repeated, np.array(shingle_hashes, np.uint64))
        ].tolist()

    @cached_property
    def _weights(self) -> np.ndarray:
        return np.append(1 / (1 + np.log(self.holders)), 1.0)


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Add a `contaminated` flag and `matches`, the best window for each item found in the text.

    `benchmark` has `item_id` and `text`. A match has the `item_id`, the window's `first_word` and
    its `similarity`. Case, punctuation and spacing are ignored; a verbatim copy is always found.

    Texts and items that are null or have no words never match; an empty benchmark gives no matches.
    Items are deduplicated, and only the first verbatim copy is reported. Long texts are not
    truncated. Each input row gives one row; other columns pass through unless their names collide.
    """
    items = benchmark.select(F.col("item_id").cast("long"), as_text("text"))
    total_bytes = items.agg(F.sum(F.octet_length("text") + 8)).first()[0]
    n_shards = math.ceil((total_bytes or 1) / config.pass_bytes)
    shard_key = F.pmod(F.xxhash64("item_id", "text"), n_shards)
    shards = (
        items.filter(shard_key == shard_id).distinct().toArrow()
        for shard_id in range(n_shards)
    )
    profile = _profile(items, config) if n_shards > 1 else None
    indexes = (ItemIndex(shard, config, profile) for shard in shards)
    results = _search_index(docs, next(indexes))
    if n_shards > 1:
        results = _add_matches(
            results, _materialize_matches(docs.select("text"), indexes)
        )
    matches = F.array_sort("matches")
    return results.withColumns(
        {"matches": matches, "contaminated": F.size("matches") > 0}
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop the rows flagged by `find_contamination`, preserving all input columns."""
    return filter_rows(
        docs,
        ("text",),
        lambda df: find_contamination(df, benchmark, config).filter("NOT contaminated"),
    )


def _profile(items: DataFrame, config: MatchConfig) -> BenchmarkProfile:
    """Profile the full benchmark, since a window may contain repeated shingles from any shard."""

    def extract_features(texts: pa.StringArray) -> pa.StructArray:
        words, _ = _weighted_word_hashes(texts)
        item_shingles = shingles(words, config.shingle_words).to_arrow()
        return make_struct_array(
            length=np.minimum(words.lengths, _MAX_WINDOW), shingles=item_shingles
        )

    features = with_text_fields(
        items.distinct(), extract_features, "length long, shingles array<long>"
    )
    lengths = features.select("length").distinct().toArrow()["length"].to_numpy()
    exploded = features.select(F.explode(F.array_distinct("shingles")).alias("shingle"))
    counts = exploded.groupBy("shingle").count().filter("count > 1").toArrow()
    repeated = counts["shingle"].to_numpy().view(np.uint64)
    order = np.argsort(repeated)
    return BenchmarkProfile(lengths, repeated[order], counts["count"].to_numpy()[order])


def _search_index(docs: DataFrame, index: "ItemIndex") -> DataFrame:
    broadcast_index = docs.sparkSession.sparkContext.broadcast(index)
    return with_text_fields(
        docs,
        lambda texts: make_struct_array(matches=broadcast_index.value.matches(texts)),
        f"matches {_MATCHES}",
    )


def _materialize_matches(texts: DataFrame, indexes: Iterable["ItemIndex"]) -> DataFrame:
    """Materialize (digest, matches) per distinct matching text. Workers hold one index at a time."""

    def search_shard(index: ItemIndex) -> DataFrame:
        matched = _search_index(texts, index).filter("size(matches) > 0")
        return materialize(
            matched.select(_text_digest().alias("digest"), "matches").distinct()
        )

    by_digest = union_all(map(search_shard, indexes)).groupBy("digest")
    return materialize(
        by_digest.agg(F.flatten(F.collect_list("matches")).alias("matches"))
    )


def _add_matches(results: DataFrame, stored_matches: DataFrame) -> DataFrame:
    temp_col = f"stored_{uuid4().hex}"
    avg_matches = math.ceil(
        stored_matches.agg(F.avg(F.size("matches"))).first()[0] or 0
    )
    row_bytes = _DIGEST_BYTES + avg_matches * _MATCH_BYTES
    lookup = broadcast_if_small(
        stored_matches.select(F.struct("*").alias(temp_col)), row_bytes
    )
    joined = results.join(lookup, _text_digest() == F.col(temp_col)["digest"], "left")
    matches = F.coalesce(F.concat("matches", F.col(temp_col)["matches"]), "matches")
    return joined.withColumn("matches", matches).drop(temp_col)


def _text_digest() -> Column:
    return F.unhex(F.sha2(as_text("text"), 256))


class ItemIndex:
    """A search index over benchmark items. Each worker builds the lookup tables once.

    If `profile` is omitted, the items are treated as the full benchmark.
    """

    def __init__(
        self,
        items: pa.Table,
        config: MatchConfig,
        profile: BenchmarkProfile | None = None,
    ):
        self._rules = config
        self._given_profile = profile
        self._item_ids = items["item_id"].to_pylist()
        self._words, self._weights = _weighted_word_hashes(
            items["text"].combine_chunks()
        )

    def matches(self, texts: pa.StringArray) -> pa.ListArray:
        words, weights = _weighted_word_hashes(texts)
        best_matches: list[dict[int, tuple]] = [{} for _ in range(len(texts))]
        text_shingles = shingles(words, self._rules.shingle_words)
        for row, item, start in self._candidates(words, weights):
            _, _, best_similarity = best_matches[row].get(item, (None, None, 0.0))
            if best_similarity == 1:
                continue
            first = max(start, 0)
            end = start + len(self._words[item])
            window_shingles = self._window_shingles(
                words[row], text_shingles[row], first, end
            )
            similarity = self._similarity(self._shingle_sets[item], window_shingles)
            if (
                similarity >= self._rules.min_similarity
                and similarity > best_similarity
            ):
                best_matches[row][item] = (self._item_ids[item], first, similarity)
        return pa.array(
            [list(row_matches.values()) for row_matches in best_matches], _ARROW_MATCHES
        )

    def _candidates(
        self, words: RaggedArray, weights: np.ndarray
    ) -> list[tuple[int, int, int]]:
        """Return (row, item, item's word offset in the text) candidates by ascending distance."""
        if not self._by_size:
            return []
        min_distances: dict[tuple[int, int, int], int] = {}
        fingerprints = window_fingerprints(words.values, weights, list(self._by_size))
        for queries, (size, (index, items, window_offsets)) in zip(
            fingerprints, self._by_size.items()
        ):
            for starts, entries, distances in index.search(queries):
                rows = np.searchsorted(words.offsets, starts, side="right") - 1
                item_starts = starts - words.offsets[rows] - window_offsets[entries]
                hits = np.stack([distances, rows, items[entries], item_starts])
                hits = hits[:, starts + size <= words.offsets[rows + 1]]
                hits = hits[:, np.lexsort(hits)]
                is_nearest = np.diff(hits[1:], prepend=-1).any(axis=0)
                for distance, *candidate in hits[:, is_nearest].T.tolist():
                    min_distances[*candidate] = min(
                        distance, min_distances.get(tuple(candidate), distance)
                    )
        return sorted(
            min_distances, key=lambda candidate: (min_distances[candidate], candidate)
        )

    def _window_shingles(
        self, words: np.ndarray, text_shingles: np.ndarray, first: int, end: int
    ) -> set:
        window = words[first:end]
        width = self._rules.shingle_words
        if len(window) >= width:
            return set(text_shingles[first : end - width + 1].tolist())
        return set(
            shingles(
                RaggedArray(window, np.array([0, len(window)])), width
            ).values.tolist()
        )

    def _similarity(self, item_shingles: set[int], window_shingles: set[int]) -> float:
        """Return the weighted Jaccard similarity of two shingle sets."""
        intersection = item_shingles & window_shingles
        weights = self._profile.weigh(
            [*intersection, *(item_shingles ^ window_shingles)]
        )
        return math.fsum(weights[: len(intersection)]) / math.fsum(weights)

    @cached_property
    def _shingle_sets(self) -> list[set[int]]:
        item_shingles = shingles(self._words, self._rules.shingle_words)
        return [set(item_shingles[item].tolist()) for item in range(len(item_shingles))]

    @cached_property
    def _profile(self) -> BenchmarkProfile:
        if self._given_profile:
            return self._given_profile
        all_shingles = np.fromiter(
            (shingle for item in self._shingle_sets for shingle in item), np.uint64
        )
        distinct, doc_freqs = unique_counts(all_shingles)
        return BenchmarkProfile(
            self._words.lengths, distinct[doc_freqs > 1], doc_freqs[doc_freqs > 1]
        )

    @cached_property
    def _by_size(self) -> dict[int, tuple[HammingIndex, np.ndarray, np.ndarray]]:
        """Map each window size to its index and each fingerprint's item and offset in that item."""
        lengths = self._words.lengths
        sizes = _quantize_window_sizes(
            lengths, self._profile.lengths, self._rules.size_step
        )
        indexes = {}
        for size in np.unique(sizes[sizes > 0]).tolist():
            n_windows = np.where(sizes == size, lengths - size + 1, 0)
            items = np.repeat(np.arange(len(sizes)), n_windows)
            window_offsets = concat_ranges(0, n_windows)
            [fingerprints] = window_fingerprints(
                self._words.values, self._weights, [size]
            )
            item_fingerprints = fingerprints[
                self._words.offsets[items] + window_offsets
            ]
            indexes[size] = (
                HammingIndex(item_fingerprints, self._rules.radius),
                items,
                window_offsets,
            )
        return indexes


def _quantize_window_sizes(
    lengths: np.ndarray, all_lengths: np.ndarray, step: float
) -> np.ndarray:
    """Round `lengths` down to the fewest sizes that cover `all_lengths` within a factor of `step`."""
    sizes = [0]
    for length in np.unique(np.minimum(all_lengths, _MAX_WINDOW)).tolist():
        if length > sizes[-1] * step:
            sizes.append(length)
    return np.array(sizes)[np.searchsorted(sizes, lengths, side="right") - 1]


def _weighted_word_hashes(texts: pa.StringArray) -> tuple[RaggedArray, np.ndarray]:
    """Return the hashes and SimHash weights of the lowercased alphanumeric words.

    Short words are common and would make all fingerprints similar, so they get lower weights.
    Chinese and Japanese do not use spaces, so each of their characters is treated as a word.
    """
    folded = pc.replace_substring(pc.utf8_lower(texts), "ß", "ss")
    split_pattern = r"([\p{Han}\p{Hiragana}\p{Katakana}])|[^\x00-\x7f\pL\pN\pM]"
    data = utf8_bytes(pc.replace_substring_regex(folded, split_pattern, r" \1 "))
    spans = find_class_runs(
        match_byte_class(data.values, rb"[a-z0-9\x80-\xff]"), data.offsets
    )
    return hash_spans(data, spans), np.clip(
        spans.ends - spans.starts - 2, 1, _MAX_WORD_WEIGHT
    )
