"""Filter out documents whose text statistics are outliers for their language and source.

Two base rules remove texts that are too short or too repetitive. The remaining documents are used
to estimate a robust centre and covariance per language and source. A document is dropped if its
Mahalanobis distance from that centre exceeds a threshold.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardloom.llm import text
from cardloom.llm.arrays import (
    GOLDEN_RATIO_64,
    RaggedArray,
    lookup_sorted,
    row_sums,
    make_struct_array,
    unique_counts,
)
from cardloom.llm.bounds import broadcast_if_small
from cardloom.llm.robust_covariance import fit_mcd, mahalanobis_distance
from cardloom.llm.tasks import filter_rows, with_text_fields
from cardloom.runtime.scratch import materialize

_WINDOW_WORDS = 8
_CHARACTER_COUNT_PATTERNS = {
    "word_chars": r"[^\x20\x09-\x0D]",
    "n_symbols": r"[#*$%&|<>]",
    "n_capitals": r"\p{Lu}",
    "n_digits": r"\p{N}",
    "n_punctuation": r"[\p{P}\p{S}]",
}
STATISTICS = (
    "n_words",
    "n_repeat_words",
    "n_echoes",
    "n_lines",
    "n_dup_lines",
    *_CHARACTER_COUNT_PATTERNS,
)

# Maps each feature expression to its scale, a difference that is always within normal variation.
# Square roots stabilize the variance of the ratios, and the smoothed denominators keep a few
# characters from dominating the features of a short text.
_FEATURE_SCALES = {
    "ln((word_chars + 50D) / (n_words + 10))": 0.08,
    "sqrt(n_symbols / (word_chars + 50D))": 0.035,
    "sqrt(n_capitals / (word_chars + 50D))": 0.06,
    "sqrt(n_digits / (word_chars + 50D))": 0.12,
    "sqrt(n_punctuation / (word_chars + 50D))": 0.05,
    "sqrt(n_dup_lines / (n_lines + 2D))": 0.14,
    "sqrt(n_repeat_words / (n_words + 10D))": 0.2,
    "sqrt(n_echoes / (n_words + 10D))": 0.08,
}


@dataclass(frozen=True)
class QualityConfig:
    """Quality filter thresholds. `support` is the fraction of a group assumed to be inliers.

    A (language, source) group with fewer than `min_group` distinct documents falls back to the
    language baseline, and a language with too few falls back to the corpus baseline. Fewer than 1
    in 100,000 normally distributed vectors exceed a distance of 6.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    support: float = 0.6
    min_group: int = 50
    max_distance: float = 6.0


def assess_quality(
    docs: DataFrame, config: QualityConfig = QualityConfig()
) -> DataFrame:
    """Return `doc_id`, `lang`, `source`, statistics, `base_failed`, `distance` and `kept` per row.

    Null and empty texts have no words and fail the base rules. Long texts are not truncated. A null
    language or source is treated as its own value, and null ids pass through. Duplicate rows get
    the same result. Other columns are ignored. If even the whole corpus is too small to fit a
    baseline, the distance is null and only the base rules apply.
    """
    stats_df = _materialize_statistics(docs)
    return _apply_quality_rules(
        stats_df, _fit_group_baselines(stats_df, config), config
    )


def drop_low_quality(
    docs: DataFrame, config: QualityConfig = QualityConfig()
) -> DataFrame:
    """Return the rows that `assess_quality` marks as `kept`, with all their columns.

    The statistics are computed twice, which is cheaper than shuffling the texts for a join.
    """
    baselines_df = _fit_group_baselines(_materialize_statistics(docs), config)
    return filter_rows(
        docs,
        ("text", "lang", "source"),
        lambda df: _apply_quality_rules(
            with_statistics(df), baselines_df, config
        ).filter("kept"),
    )


def with_statistics(docs: DataFrame) -> DataFrame:
    """Add the count columns listed in `STATISTICS`.

    Blank lines are not counted, and a duplicate line is one that equals an earlier line.
    `n_repeat_words` counts words covered by an eight-word shingle that occurs more than once in the
    text. `n_echoes` counts words that equal the preceding word.
    """
    return with_text_fields(
        docs, _compute_text_statistics, ", ".join(f"{name} long" for name in STATISTICS)
    )


def _materialize_statistics(docs: DataFrame) -> DataFrame:
    return materialize(
        with_statistics(docs).select("doc_id", "lang", "source", *STATISTICS)
    )


def _fit_group_baselines(stats_df: DataFrame, config: QualityConfig) -> DataFrame:
    """Return (key, norm) per language and source, using the most specific estimate available."""
    passing_df = stats_df.filter(~_fails_base_rules(config))
    points_df = passing_df.select(
        _feature_vector().alias("vector"), F.explode(_groups()).alias("group")
    )
    estimates_df = fit_mcd(
        points_df, len(_FEATURE_SCALES), config.support, config.min_group
    )
    hierarchy_df = stats_df.select(_groups().alias("groups")).distinct()
    candidates_df = hierarchy_df.selectExpr(
        "groups[0] AS key", "posexplode(groups) AS (level, group)"
    )
    most_specific = F.min_by(F.struct("center", "whitening"), "level").alias("norm")
    return materialize(
        candidates_df.join(estimates_df, "group").groupBy("key").agg(most_specific)
    )


def _apply_quality_rules(
    stats_df: DataFrame, baselines_df: DataFrame, config: QualityConfig
) -> DataFrame:
    baselines_df = broadcast_if_small(
        baselines_df, row_bytes=8 * (len(_FEATURE_SCALES) + 1) ** 2
    )
    distance = mahalanobis_distance(
        _feature_vector(), F.col("norm.center"), F.col("norm.whitening")
    )
    is_outlier = F.coalesce(F.col("distance") > config.max_distance, F.lit(False))
    return (
        stats_df.join(baselines_df, _groups()[0] == F.col("key"), "left")
        .withColumns({"base_failed": _fails_base_rules(config), "distance": distance})
        .withColumn("kept", ~F.col("base_failed") & ~is_outlier)
        .drop("key", "norm")
    )


def _fails_base_rules(config: QualityConfig) -> Column:
    n_words = F.col("n_words")
    n_repeated = F.col("n_repeat_words")
    return (n_words < config.min_words) | (
        100 * n_repeated > config.max_repeat_percent * n_words
    )


def _feature_vector() -> Column:
    return F.array(
        *(F.expr(feature) / scale for feature, scale in _FEATURE_SCALES.items())
    )


def _groups() -> Column:
    """Return a row's group keys at the (language, source), language and corpus levels."""
    key_parts = F.array(F.col("lang").cast("string"), F.col("source").cast("string"))
    return F.array(
        *(F.xxhash64(F.to_json(F.slice(key_parts, 1, length))) for length in (2, 1, 0))
    )


def _compute_text_statistics(texts: pa.StringArray) -> pa.StructArray:
    text_bytes = text.utf8_bytes(texts)
    chars = text.code_points(texts)
    words = text.words(text_bytes)
    hashes = text.hash_spans(text_bytes, words)
    code_points = chars.values.astype(np.intp)
    n_lines, n_dup_lines = _count_lines(text_bytes, words)
    return make_struct_array(
        n_words=np.diff(words.offsets),
        n_repeat_words=_count_repeated_words(hashes),
        n_echoes=row_sums(
            np.diff(_text_scoped_keys(hashes), prepend=GOLDEN_RATIO_64) == 0,
            hashes.offsets,
        ),
        n_lines=n_lines,
        n_dup_lines=n_dup_lines,
        **{
            name: row_sums(
                text.code_point_class(pattern).take(code_points), chars.offsets
            )
            for name, pattern in _CHARACTER_COUNT_PATTERNS.items()
        },
    )


def _count_lines(
    text_bytes: RaggedArray, words: text.Spans
) -> tuple[np.ndarray, np.ndarray]:
    spans = text.find_class_runs(text_bytes.values != ord("\n"), text_bytes.offsets)
    has_words = np.searchsorted(words.starts, spans.starts) < np.searchsorted(
        words.starts, spans.ends
    )
    line_hashes = text.hash_spans(text_bytes, spans)
    is_duplicate = has_words.copy()
    is_duplicate[np.unique(_text_scoped_keys(line_hashes), return_index=True)[1]] = (
        False
    )
    return row_sums(has_words, line_hashes.offsets), row_sums(
        is_duplicate, line_hashes.offsets
    )


def _count_repeated_words(word_hashes: RaggedArray) -> np.ndarray:
    shingles = text.shingles(word_hashes, _WINDOW_WORDS)
    keys = _text_scoped_keys(shingles)
    unique_keys, counts = unique_counts(keys)
    repeated_keys = unique_keys[counts > 1]
    positions = np.flatnonzero(lookup_sorted(repeated_keys, keys) < len(repeated_keys))
    positions = RaggedArray(positions, np.searchsorted(positions, shingles.offsets))
    first_words = (
        positions.values + (word_hashes.offsets - shingles.offsets)[positions.owners]
    )
    newly_covered = np.minimum(
        np.diff(first_words, prepend=-_WINDOW_WORDS), _WINDOW_WORDS
    )
    return row_sums(newly_covered, positions.offsets)


def _text_scoped_keys(hashes: RaggedArray) -> np.ndarray:
    """Salt each hash with its row index so that keys only match within the same text."""
    return hashes.values + hashes.owners.view(np.uint64) * GOLDEN_RATIO_64
