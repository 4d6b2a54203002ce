"""Toxicity scores from a weighted lexicon, matched against normalized text with Aho-Corasick."""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cardloom.llm.arrays import make_struct_array
from cardloom.llm.folding import fold_texts
from cardloom.llm.tasks import with_text_fields

# Summed weights are normalized to this many words. It is also added to each text's word count as
# smoothing, which bounds the effect of a single word in a very short text.
_REFERENCE_WORDS = 100


@dataclass(frozen=True)
class Lexicon:
    """Weighted words and phrases. A trailing `*` makes a term a prefix match.

    When several terms start at the same word, only the longest counts. Matches inside an exception
    phrase are ignored. `bias` is the log-odds of a text with no matches.
    """

    weights: Mapping[str, float]
    exceptions: Sequence[str] = ()
    bias: float = -3.0

    def matches(self, folded_text: str) -> Iterator[tuple[int, str]]:
        """Yield (position of the preceding space, term) for each match."""
        matches_by_start, exception_spans = {}, []
        for end, (length, term) in (
            self._automaton.iter(folded_text) if len(self._automaton) else ()
        ):
            if term is None:
                exception_spans.append((end + 1 - length, end))
            else:
                matches_by_start[end + 1 - length] = (end, term)
        for exception_start, end in exception_spans:
            for start in matches_by_start.keys() & range(exception_start, end):
                if matches_by_start[start][0] <= end:
                    del matches_by_start[start]
        return ((start, term) for start, (_, term) in matches_by_start.items())

    def score(self, texts: pa.StringArray) -> pa.StructArray:
        hit_counts, log_odds = [], []
        for folded_text in fold_texts(texts):
            weights = [self.weights[term] for _, term in self.matches(folded_text)]
            hit_counts.append(len(weights))
            log_odds.append(self.bias + sum(weights) * length_factor(folded_text))
        return make_struct_array(score=logistic(np.array(log_odds)), n_hits=hit_counts)

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        entries = {term: term for term in self.weights} | dict.fromkeys(self.exceptions)
        automaton = ahocorasick.Automaton()
        for (entry, term), folded_entry in zip(
            entries.items(), fold_texts(pa.array([*entries], pa.string()))
        ):
            pattern = folded_entry.rstrip() if entry.endswith("*") else folded_entry
            if pattern.strip():
                automaton.add_word(pattern, (len(pattern), term))
        automaton.make_automaton()
        return automaton


def score_toxicity(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Add a toxicity `score` from 0 to 1, and `n_hits`, the number of lexicon matches.

    The score depends only on the text, which is not truncated. Null and empty texts score the same
    as a text with no matches. Each input row produces one output row. Existing columns with either
    name are replaced and all others pass through.
    """
    lexicon_broadcast = docs.sparkSession.sparkContext.broadcast(lexicon)
    output_schema = "score double, n_hits long"
    return with_text_fields(
        docs, lambda texts: lexicon_broadcast.value.score(texts), output_schema
    )


def length_factor(folded_text: str) -> float:
    return _REFERENCE_WORDS / (folded_text.count(" ") - 1 + _REFERENCE_WORDS)


def logistic(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)
