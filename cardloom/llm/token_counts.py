"""Exact token counts for byte-level BPE, without encoding most of the text.

BPE merges never cross pre-token boundaries. Before the job starts, every vocabulary string is
encoded on its own to check whether it produces a single token. Pre-tokens that match one of these
single-token strings are counted by a set lookup. The rest are deduplicated and then merged.
"""

import json
import sys
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from cardloom.llm import bpe
from cardloom.llm.arrays import lengths_to_offsets, row_sums, make_struct_array
from cardloom.llm.tasks import with_text_fields
from cardloom.llm.text import code_points, to_string_array, utf8_bytes

_UNKNOWN, _LETTER, _NUMBER, _SPACE, _OTHER = range(5)
# Suffixes that the split pattern keeps attached to a leading apostrophe.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
# Larger slices have a smaller share of distinct pre-tokens, so they deduplicate better.
_SLICE_BYTES = 4 << 20


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add `n_bytes` and `n_tokens`, matching `tokenizers` with `add_special_tokens=False`.

    A special token that appears literally in a text counts as one token. Null and empty texts count
    as zero, and long texts are not truncated. Each input row, including duplicates, produces one
    output row. Existing columns with either name are replaced and all others pass through. The
    tokenizer file is read on the driver and broadcast to the executors.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    _require_byte_level_split(json.loads(tokenizer_json))
    single_token_strings = find_single_token_strings(Tokenizer.from_str(tokenizer_json))
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        (tokenizer_json, single_token_strings)
    )

    def count_batch(texts: pa.StringArray) -> pa.StructArray:
        return _get_token_counter(*tokenizer_broadcast.value).count(texts)

    return with_text_fields(
        docs, count_batch, "n_bytes long, n_tokens long", _SLICE_BYTES
    )


def find_single_token_strings(tokenizer: Tokenizer) -> tuple[bytes, ...]:
    """Return the vocabulary strings that encode to exactly one token.

    Being in the vocabulary is not enough: a higher-priority merge can block the merges that would
    build the string.
    """
    return tuple(
        bpe.unicode_to_bytes(vocab_string)
        for vocab_string in sorted(tokenizer.get_vocab(with_added_tokens=False))
        if [token.value for token in tokenizer.model.tokenize(vocab_string)]
        == [vocab_string]
    )


class TokenCounter:
    def __init__(self, tokenizer_json: str, proven: tuple[bytes, ...]):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._proven = pa.array(proven, pa.binary())
        self._merges = bpe.MergeTable(json.loads(tokenizer_json)["model"])
        self._classes = np.full(sys.maxunicode + 1, _UNKNOWN, np.uint8)
        special_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        longest_first = sorted(special_tokens, key=len, reverse=True)
        self._specials = "|".join(rf"\Q{token}\E" for token in longest_first)

    def count(self, texts: pa.StringArray) -> pa.StructArray:
        parts = texts
        parts_per_text = np.ones(len(texts), np.int64)
        if self._specials:
            split = pc.split_pattern_regex(texts, self._specials)
            parts = split.flatten()
            parts_per_text = pc.list_value_length(split).to_numpy()
        ordinary_counts = row_sums(
            self._count_ordinary(parts), lengths_to_offsets(parts_per_text)
        )
        return make_struct_array(
            n_bytes=utf8_bytes(texts).lengths,
            n_tokens=ordinary_counts + parts_per_text - 1,
        )

    def _count_ordinary(self, texts: pa.StringArray) -> np.ndarray:
        data = utf8_bytes(texts)
        is_lead_byte = (data.values & 0xC0) != 0x80
        is_start = np.zeros(len(data.values), bool)
        is_start[is_lead_byte] = self._begins_pre_token(texts)
        starts = np.flatnonzero(is_start)
        pre_tokens = to_string_array(data.values, np.append(starts, len(data.values)))
        needs_merge = pc.invert(pc.is_in(pre_tokens.cast(pa.binary()), self._proven))
        dict_encoded = pre_tokens.filter(needs_merge).dictionary_encode()
        merged_lengths = self._merged_lengths(dict_encoded.dictionary)
        counts = np.ones(len(pre_tokens), np.int64)
        counts[needs_merge.to_numpy(False)] = merged_lengths[
            dict_encoded.indices.to_numpy()
        ]
        return row_sums(counts, np.searchsorted(starts, data.offsets))

    def _begins_pre_token(self, texts: pa.StringArray) -> np.ndarray:
        """Return a mask of the characters at which the byte-level split pattern starts a match."""
        chars = code_points(texts)
        codepoints = chars.values
        classes = self._classify(chars.values)
        is_text_boundary = np.zeros(len(codepoints) + 1, bool)
        is_text_boundary[chars.offsets] = True
        is_start = is_text_boundary.copy()
        is_start[1:-1] |= classes[1:] != classes[:-1]

        # Split off the last character of a whitespace run. A space joins the next pre-token.
        is_last_space = (
            (classes[:-1] == _SPACE) & (classes[1:] != _SPACE) & ~is_text_boundary[1:-1]
        )
        is_start[:-2] |= is_last_space
        is_start[1:-1] &= ~(is_last_space & (codepoints[:-1] == ord(" ")))

        apostrophes = np.flatnonzero((codepoints == ord("'")) & is_start[:-1])
        for suffix in _CONTRACTIONS:
            matches = apostrophes
            for step, letter in enumerate(suffix, start=1):
                matches = matches[~is_text_boundary[matches + step]]
                matches = matches[codepoints[matches + step] == ord(letter)]
            is_start[matches + 1] = False
            is_start[matches + 1 + len(suffix)] = True
        return is_start[:-1]

    def _classify(self, codepoints: np.ndarray) -> np.ndarray:
        classes = self._classes[codepoints]
        uncached = np.unique(codepoints[classes == _UNKNOWN]).tolist()
        for codepoint in uncached:
            self._classes[codepoint] = self._ask_class(chr(codepoint))
        return self._classes[codepoints] if uncached else classes

    def _ask_class(self, char: str) -> int:
        """Classify `char` by probing the pre-tokenizer, so counts match its Unicode version."""
        for char_class, probe_char in ((_LETTER, "a"), (_NUMBER, "1"), (_SPACE, "\t")):
            if (
                len(self._tokenizer.pre_tokenizer.pre_tokenize_str(probe_char + char))
                == 1
            ):
                return char_class
        return _OTHER

    def _merged_lengths(self, pre_tokens: pa.StringArray) -> np.ndarray:
        is_short = utf8_bytes(pre_tokens).lengths <= bpe.MAX_PRE_TOKEN_BYTES
        lengths = np.empty(len(pre_tokens), np.int64)
        lengths[is_short] = self._merges.apply(pre_tokens.filter(is_short)).lengths
        long_pre_tokens = (
            bpe.bytes_to_unicode(text.encode())
            for text in pre_tokens.filter(~is_short).to_pylist()
        )
        lengths[~is_short] = [
            len(self._tokenizer.model.tokenize(pre_token))
            for pre_token in long_pre_tokens
        ]
        return lengths


@lru_cache(maxsize=1)
def _get_token_counter(tokenizer_json: str, proven: tuple[bytes, ...]) -> TokenCounter:
    return TokenCounter(tokenizer_json, proven)


def _require_byte_level_split(config: dict) -> None:
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = ("lstrip", "rstrip", "single_word")
    if (
        pre_tokenizer.get("type") != "ByteLevel"
        or config["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(
            token[option]
            for token in config["added_tokens"]
            for option in unsupported_options
        )
    ):
        raise ValueError(
            "expected byte-level BPE with the standard split and no normalizer"
        )
