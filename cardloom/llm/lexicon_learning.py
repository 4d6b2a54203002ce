"""Learn a toxicity lexicon's terms, exceptions and weights from labelled texts."""

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardloom.llm.arrays import RaggedArray, make_struct_array
from cardloom.llm.bounds import bounded_sample
from cardloom.llm.folding import fold_texts
from cardloom.llm.tasks import map_batches, slice_texts, with_text_fields
from cardloom.llm.text import shingles, word_hashes
from cardloom.llm.toxicity import Lexicon, length_factor, logistic
from cardloom.runtime.scratch import materialize

_STEM_LENGTHS = range(3, 11)
_FITTING_STEPS = 300


@dataclass(frozen=True)
class LexiconLearningConfig:
    """Settings for learning up to `max_entries` terms and exceptions from up to `max_examples` rows.

    A term must be `min_ratio` times as frequent in toxic texts as in others, with a likelihood-ratio
    statistic of at least `min_evidence`; about 1 in 100,000 words reaches 20 by chance. A stem must
    reach that ratio without its most toxic extension, so "trash" does not get "travel" flagged. An
    exception is a matching phrase found in at least `min_innocent_uses` texts, none of them toxic.
    """

    max_examples: int = 20_000
    max_entries: int = 2_000
    min_ratio: float = 8.0
    min_evidence: float = 20.0
    min_innocent_uses: int = 3


def learn_lexicon(
    examples: DataFrame, config: LexiconLearningConfig = LexiconLearningConfig()
) -> Lexicon:
    """Learn a lexicon from rows with non-null `text` and a `toxic` label of 0 or 1, ignoring others.

    Near-duplicates count once; otherwise every word of a heavily duplicated toxic text would look
    toxic. The lexicon has no terms unless both classes are present.
    """
    valid_examples = examples.filter("toxic IN (0, 1) AND text IS NOT NULL")
    labelled = valid_examples.select("text", F.col("toxic").cast("long"))
    sample = materialize(
        _deduplicate_by_minhash(bounded_sample(labelled, config.max_examples))
    )
    log_ratios = _term_log_ratios(sample, config)
    exceptions = _find_exceptions(sample, Lexicon(log_ratios), config)
    return _fit_weights(sample, Lexicon(log_ratios, exceptions))


def _deduplicate_by_minhash(examples: DataFrame) -> DataFrame:
    """Keep one text per label and MinHash value, which near-duplicates are likely to share."""

    def compute_minhash(texts: pa.StringArray) -> pa.StructArray:
        hashes = shingles(word_hashes(texts), 5)
        min_hashes = [hashes[row].min(initial=2**64 - 1) for row in range(len(hashes))]
        return make_struct_array(family=np.array(min_hashes).view(np.int64))

    duplicate_groups = with_text_fields(
        examples, compute_minhash, "family long"
    ).groupBy("family", "toxic")
    return duplicate_groups.agg(F.min("text").alias("text"))


def _term_log_ratios(
    sample: DataFrame, config: LexiconLearningConfig
) -> dict[str, float]:
    """Return log frequency ratios for the words and stems overrepresented in toxic texts."""

    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_freqs = (Counter(), Counter())
            for chunk in map(batch.__getitem__, slice_texts(batch["text"])):
                for toxic, folded in zip(
                    chunk["toxic"].to_pylist(), fold_texts(chunk["text"])
                ):
                    doc_freqs[toxic].update(set(folded.split()))
            for toxic, counts in enumerate(doc_freqs):
                n = np.fromiter(counts.values(), np.int64)
                words = pa.array(list(counts), pa.string())
                yield pa.record_batch(
                    {"word": words, "bad": n * toxic, "good": n * (1 - toxic)}
                )

    counts = materialize(
        map_batches(sample, count_doc_freqs, "word string, bad long, good long")
    )
    sum_exprs = [F.sum(name).alias(name) for name in ("bad", "good")]
    total_toxic, total_benign = counts.agg(*sum_exprs).first()
    if not total_toxic or not total_benign:
        return {}

    word = F.col("word")
    n_toxic = F.col("bad")
    n_benign = F.col("good")
    stems = [
        F.when(F.length(word) >= n, F.concat(word[1:n], F.lit("*")))
        for n in _STEM_LENGTHS
    ]
    term = F.explode(F.array(word, *stems))
    terms = (
        counts.groupBy("word")
        .agg(*sum_exprs)
        .withColumn("term", term)
        .filter("term IS NOT NULL")
    )
    toxic_fraction = total_toxic / (total_toxic + total_benign)
    expected = (n_toxic + n_benign) * toxic_fraction
    g_statistic = 2 * (
        _surprise(n_toxic, expected)
        + _surprise(n_benign, n_toxic + n_benign - expected)
    )
    ratio = _toxic_frequency_ratio(n_toxic, n_benign, toxic_fraction)
    candidates = terms.groupBy("term").agg(*sum_exprs)
    candidates = candidates.filter(
        (ratio >= config.min_ratio) & (g_statistic >= config.min_evidence)
    )
    top_terms = candidates.orderBy(F.desc(g_statistic), "term").limit(
        config.max_entries
    )
    term_counts = {row.term: (row.bad, row.good) for row in top_terms.collect()}
    return {
        term: math.log(_toxic_frequency_ratio(*term_counts[term], toxic_fraction))
        for term, residual_counts in _discount_longer_terms(term_counts).items()
        if _toxic_frequency_ratio(*residual_counts, toxic_fraction) >= config.min_ratio
    }


def _toxic_frequency_ratio[Count: (Column, float)](
    n_toxic: Count, n_benign: Count, toxic_fraction: float
) -> Count:
    """Return the smoothed toxic-to-benign frequency ratio, given the fraction of words in toxic texts."""
    return (
        (n_toxic + toxic_fraction)
        / toxic_fraction
        / ((n_benign + 1 - toxic_fraction) / (1 - toxic_fraction))
    )


def _discount_longer_terms(
    term_counts: dict[str, tuple[int, int]],
) -> dict[str, tuple[int, int]]:
    """Subtract from each term's (toxic, benign) counts those of its most toxic extension."""
    max_extension_counts = dict.fromkeys(term_counts, (0, 0))
    for term, counts in term_counts.items():
        for stem in term_counts.keys() & {f"{term[:n]}*" for n in _STEM_LENGTHS} - {
            term
        }:
            max_extension_counts[stem] = max(max_extension_counts[stem], counts)
    return {
        term: (
            n_toxic - max_extension_counts[term][0],
            n_benign - max_extension_counts[term][1],
        )
        for term, (n_toxic, n_benign) in term_counts.items()
    }


def _surprise(observed: Column, expected: Column) -> Column:
    return F.when(observed > 0, observed * F.ln(observed / expected)).otherwise(0)


def _find_exceptions(
    sample: DataFrame, lexicon: Lexicon, config: LexiconLearningConfig
) -> list[str]:
    """Matched words, alone or with a neighbour, that only harmless texts have."""

    def iter_matched_phrases(folded: str) -> Iterator[str]:
        for start, _ in lexicon.matches(folded):
            end = folded.index(" ", start + 1)
            prev_space = folded.rfind(" ", 0, start)
            next_space = folded.find(" ", end + 1)
            yield from (
                folded[start:end],
                folded[prev_space + 1 : end],
                folded[start:next_space],
            )

    def extract_distinct_phrases(texts: pa.StringArray) -> pa.StructArray:
        phrases = [
            list({phrase.strip() for phrase in iter_matched_phrases(folded)})
            for folded in fold_texts(texts)
        ]
        return make_struct_array(phrases=pa.array(phrases, pa.list_(pa.string())))

    with_phrases = with_text_fields(
        sample, extract_distinct_phrases, "phrases array<string>"
    )
    by_phrase = with_phrases.select(
        "toxic", F.explode("phrases").alias("phrase")
    ).groupBy("phrase")
    phrase_counts = by_phrase.agg(
        F.count("*").alias("texts"), F.sum("toxic").alias("toxic")
    )
    benign_phrases = phrase_counts.filter(
        (F.col("texts") >= config.min_innocent_uses) & (F.col("toxic") == 0)
    )
    top_phrases = benign_phrases.orderBy(F.desc("texts"), "phrase").limit(
        config.max_entries
    )
    return [row.phrase for row in top_phrases.collect()]


def _fit_weights(sample: DataFrame, lexicon: Lexicon) -> Lexicon:
    term_ids = {term: term_id for term_id, term in enumerate(lexicon.weights)}

    def extract_features(texts: pa.StringArray) -> pa.StructArray:
        terms, densities = [], []
        for folded in fold_texts(texts):
            counts = Counter(term_ids[term] for _, term in lexicon.matches(folded))
            terms.append(np.fromiter(counts, np.int64))
            densities.append(
                np.fromiter(counts.values(), float) * length_factor(folded)
            )
        return make_struct_array(terms=terms, densities=densities)

    features = with_text_fields(
        sample, extract_features, "terms array<long>, densities array<double>"
    )
    sort_keys = [("family", "ascending"), ("toxic", "ascending")]
    table = features.drop("text").toArrow().sort_by(sort_keys)
    terms = RaggedArray.from_arrow(table["terms"].combine_chunks())
    densities = table["densities"].combine_chunks().flatten().to_numpy()
    priors = np.array(list(lexicon.weights.values()))
    weights, bias = _fit_logistic_regression(
        terms, densities, table["toxic"].to_numpy(), priors, lexicon.bias
    )
    return Lexicon(dict(zip(term_ids, weights.tolist())), lexicon.exceptions, bias)


def _fit_logistic_regression(
    terms: RaggedArray,
    densities: np.ndarray,
    labels: np.ndarray,
    priors: np.ndarray,
    prior_bias: float,
) -> tuple[np.ndarray, float]:
    """Fit a logistic regression with non-negative weights, L2-regularized towards their priors.

    Each step divides the gradient by an upper bound on the curvature, so the loss never increases.
    """
    rows, l2_penalty = terms.owners, 0.25
    row_norms = 1 + np.bincount(rows, densities, len(labels))
    curvature = (
        np.bincount(terms.values, densities * row_norms[rows], len(priors)) / 4
        + l2_penalty
    )
    weights, bias = priors, prior_bias
    for _ in range(_FITTING_STEPS):
        log_odds = bias + np.bincount(
            rows, densities * weights[terms.values], len(labels)
        )
        errors = logistic(log_odds) - labels
        gradient = np.bincount(terms.values, densities * errors[rows], len(priors))
        weights = np.maximum(
            weights - (gradient + l2_penalty * (weights - priors)) / curvature, 0
        )
        bias -= (errors.sum() + l2_penalty * (bias - prior_bias)) / (
            row_norms.sum() / 4 + l2_penalty
        )
    return weights, float(bias)
