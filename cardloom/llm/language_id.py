"""Language identification by rank-order profiles of character n-grams (Cavnar and Trenkle, 1994).

A profile lists the most frequent n-grams of a language or a document. The out-of-place distance
sums, over a document's n-grams, the difference between their document and language ranks.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardloom.llm.arrays import (
    GOLDEN_RATIO_64,
    concat_ranges,
    make_struct_array,
    unique_counts,
)
from cardloom.llm.tasks import as_text, map_batches, slice_texts, with_text_fields
from cardloom.llm.text import code_point_class, code_points

UNDETERMINED = "und"
MAX_LANGUAGES = 2000
# Two-stage top-k: rank a language's n-grams in this many buckets, then merge the top of each.
_SHARES_PER_LANGUAGE = 16

# One 64-bit sort key packs the row index within a slice, the frequency rank and the n-gram hash.
_SLICE_BYTES = 1 << 18
_GRAM_BITS, _COUNT_BITS = 32, 18
_NGRAM_MASK = (1 << _GRAM_BITS) - 1


@dataclass(frozen=True)
class LanguageProfiles:
    """Profiles stored as parallel arrays sorted by n-gram hash. `holders` indexes `languages`."""

    languages: list[str]
    grams: np.ndarray
    holders: np.ndarray
    ranks: np.ndarray
    size: int
    longest_gram: int


def fit_profiles(
    docs: DataFrame, profile_size: int = 1000, max_n: int = 4
) -> LanguageProfiles:
    """Fit language profiles on the full `text` of every row with a non-null `lang`.

    Frequency ties are broken by n-gram hash. A language whose texts have no letters is skipped.
    """

    def count_partition_ngrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            partial_counts = []
            for rows in slice_texts(batch["text"], _SLICE_BYTES):
                langs = batch["lang"][rows].dictionary_encode()
                lang_ids, ngrams, n = count_ngrams(
                    batch["text"][rows], langs.indices, max_n
                )
                lang = langs.dictionary.take(lang_ids)
                partial_counts.append(pa.table({"lang": lang, "gram": ngrams, "n": n}))
            groups = pa.concat_tables(partial_counts).group_by(
                ["lang", "gram"], use_threads=False
            )
            yield from groups.aggregate([("n", "sum")]).to_batches()

    labelled = docs.select(F.col("lang").cast("string"), as_text("text")).filter(
        "lang IS NOT NULL"
    )
    counts = map_batches(
        labelled, count_partition_ngrams, "lang string, gram long, n_sum long"
    )
    totals = counts.groupBy("lang", "gram").agg(F.sum("n_sum").alias("n"))
    bucket_window = Window.partitionBy("lang", F.col("gram") % _SHARES_PER_LANGUAGE)
    bucket_rank = F.row_number().over(bucket_window.orderBy(F.desc("n"), "gram"))
    candidates = totals.withColumn("place", bucket_rank).filter(
        F.col("place") <= profile_size
    )
    sorted_ngrams = F.sort_array(F.collect_list(F.struct(-F.col("n"), "gram")))["gram"]
    profiles = candidates.groupBy("lang").agg(
        F.slice(sorted_ngrams, 1, profile_size).alias("grams")
    )
    ranked = profiles.select("lang", F.posexplode("grams").alias("rank", "gram"))
    table = ranked.limit(profile_size * MAX_LANGUAGES + 1).toArrow().sort_by("gram")
    if len(table) > profile_size * MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    languages, lang_indices = np.unique(table["lang"].to_numpy(), return_inverse=True)
    ngrams = table["gram"].to_numpy()
    ranks = table["rank"].to_numpy()
    return LanguageProfiles(
        languages.tolist(), ngrams, lang_indices, ranks, profile_size, max_n
    )


def identify_language(
    docs: DataFrame, profiles: LanguageProfiles, document_grams: int = 300
) -> DataFrame:
    """Add `lang_pred` and a `score` ranging from 1 (zero distance) to 0 (maximum distance).

    Uses only the text, without truncation. Ties are broken by language name. A text that is null
    or has no letters gets `und` with a score of 0, as does every text if `profiles` is empty.
    Each input row gives one row; other columns pass through unless their names collide.
    """
    broadcast_profiles = docs.sparkSession.sparkContext.broadcast(profiles)

    def predict_language(texts: pa.StringArray) -> pa.StructArray:
        labels = pa.array([UNDETERMINED, *broadcast_profiles.value.languages])
        similarity = _profile_similarity(
            texts, broadcast_profiles.value, document_grams
        )
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(False)
        scores = np.column_stack([np.where(has_letter, -1, 2), similarity])
        best = scores.argmax(axis=1)
        return make_struct_array(
            lang_pred=labels.take(best), score=np.where(best, scores.max(axis=1), 0.0)
        )

    return with_text_fields(
        docs, predict_language, "lang_pred string, score double", _SLICE_BYTES
    )


def count_ngrams(
    texts: pa.StringArray, group_ids: np.ndarray, max_n: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (group ID, n-gram hash, count) arrays over lowercased, space-padded words.

    `group_ids` assigns each text a small integer; counts are aggregated per group.
    """
    chars = code_points(pc.binary_join_element_wise("", pc.utf8_lower(texts), "", " "))
    is_letter = code_point_class(r"[\p{L}\p{M}]")[chars.values]
    symbols = (chars.values * is_letter + 1).astype(np.uint64)
    prefixes = np.repeat(np.asarray(group_ids, np.uint64) << _GRAM_BITS, chars.lengths)

    hashes = symbols * GOLDEN_RATIO_64
    keys = [(prefixes | hashes >> 64 - _GRAM_BITS)[is_letter]]
    in_one_word = is_letter[:-1] | is_letter[1:]
    for n in range(2, max_n + 1):
        hashes = (hashes[:-1] + symbols[n - 1 :]) * GOLDEN_RATIO_64
        keys.append((prefixes[n - 1 :] | hashes >> 64 - _GRAM_BITS)[in_one_word])
        in_one_word = in_one_word[:-1] & is_letter[n - 1 : -1]
    unique_keys, counts = unique_counts(np.concatenate(keys).view(np.int64))
    return unique_keys >> _GRAM_BITS, unique_keys & _NGRAM_MASK, counts


def _profile_similarity(
    texts: pa.StringArray, profiles: LanguageProfiles, top_k: int
) -> np.ndarray:
    """Return 1 minus the normalized out-of-place distance for each text and language.

    An n-gram missing from a language's profile incurs the maximum penalty, the profile size.
    """
    rows, ngrams, counts = count_ngrams(
        texts, np.arange(len(texts)), profiles.longest_gram
    )
    distinct_freqs, _ = unique_counts(counts)
    freq_ranks = len(distinct_freqs) - np.searchsorted(distinct_freqs, counts)
    ranked_ngrams = (
        np.sort((rows << _COUNT_BITS | freq_ranks) << _GRAM_BITS | ngrams) & _NGRAM_MASK
    )
    ngrams_per_text = np.bincount(rows, minlength=len(texts))
    ranks = concat_ranges(0, ngrams_per_text)
    top_idx = np.flatnonzero(ranks < top_k)

    match_starts = np.searchsorted(profiles.grams, ranked_ngrams[top_idx])
    match_counts = (
        np.searchsorted(profiles.grams, ranked_ngrams[top_idx], side="right")
        - match_starts
    )
    doc_idx = np.repeat(top_idx, match_counts)
    profile_idx = concat_ranges(match_starts, match_counts)
    scores = np.maximum(
        profiles.size - np.abs(ranks[doc_idx] - profiles.ranks[profile_idx]), 0
    )
    shape = (len(texts), len(profiles.languages))
    totals = np.bincount(
        rows[doc_idx] * shape[1] + profiles.holders[profile_idx], scores, np.prod(shape)
    )
    return (
        totals.reshape(shape)
        / (profiles.size * np.clip(ngrams_per_text, 1, top_k))[:, None]
    )
