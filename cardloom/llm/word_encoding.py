"""Token ids and sentence boundaries for tokenizers that drop whitespace and encode word by word.

Such a tokenizer gives a word the same ids regardless of context, so only the distinct words of a
batch are encoded. Words of plain letters use vectorized BPE; the rest fall back to `tokenizers`.
"""

import json
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from cardloom.llm import bpe
from cardloom.llm.arrays import RaggedArray, lengths_to_offsets
from cardloom.llm.text import match_byte_class, to_string_array, utf8_bytes

TOKEN_ID_DTYPE = np.dtype("<u4")

# The normalization and pre-tokenization steps of a BPE tokenizer with end-of-word suffixes.
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PRE_TOKENIZER = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}
# Latin, Greek and Cyrillic letters that the steps above only lowercase and never split.
PLAIN_LETTER = "[A-Za-zÀ-ÖØ-öø-įı-žΑ-ΡΣ-ώЀ-џ]"


def require_word_tokenizer(tokenizer_json: str) -> None:
    """Raise `ValueError` unless word-by-word encoding is known to be exact for this tokenizer."""
    config = json.loads(tokenizer_json)
    normalizers = (config["normalizer"] or {}).get("normalizers")
    pre_tokenizers = (config["pre_tokenizer"] or {}).get("pretokenizers", [])
    later_steps = [
        (step["type"], step.get("add_prefix_space")) for step in pre_tokenizers[1:]
    ]
    if (normalizers, pre_tokenizers[:1], later_steps) != (
        _NORMALIZERS,
        [_WORD_PRE_TOKENIZER],
        [("ByteLevel", False)],
    ):
        raise ValueError(
            "expected a lower-casing, byte-level BPE tokenizer with word ends"
        )


class WordEncoder:
    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._merges = bpe.MergeTable(json.loads(tokenizer_json)["model"])

    def encode(self, texts: pa.StringArray) -> tuple[RaggedArray, RaggedArray]:
        """Return each text's token ids and the token offsets at which its sentences end."""
        data = utf8_bytes(texts)
        starts = _word_starts(data)
        bounds = np.append(starts, len(data.values))
        untrimmed_words = to_string_array(data.values, bounds)
        words = pc.ascii_rtrim_whitespace(untrimmed_words)
        dict_encoded = words.dictionary_encode()
        ids_per_word = self._encode_words(dict_encoded.dictionary).take(
            dict_encoded.indices.to_numpy()
        )

        first_words = np.searchsorted(starts, data.offsets)
        ids = RaggedArray(ids_per_word.values, ids_per_word.offsets[first_words])
        ends = starts + pc.binary_length(words).to_numpy()
        is_sentence_end = match_byte_class(data.values[ends - 1], rb"[.!?]")
        is_sentence_end |= match_byte_class(
            data.values.take(ends, mode="clip"), rb"[\r\n]"
        )
        last_words = np.flatnonzero(is_sentence_end & (ends < bounds[1:]))
        sentence_ends = RaggedArray(
            ids_per_word.offsets[last_words + 1],
            np.searchsorted(last_words, first_words),
        )
        return ids, RaggedArray(
            sentence_ends.values - ids.offsets[sentence_ends.owners],
            sentence_ends.offsets,
        )

    def _encode_words(self, words: pa.StringArray) -> RaggedArray:
        is_plain = pc.match_substring_regex(words, f"^{PLAIN_LETTER}+$").to_numpy(False)
        is_plain &= utf8_bytes(words).lengths <= bpe.MAX_PRE_TOKEN_BYTES
        plain_ids = self._merges.apply(pc.utf8_lower(words.filter(is_plain)))
        fallback_words = words.filter(~is_plain).to_pylist()
        fallback_ids = [
            self._tokenizer.encode(word, add_special_tokens=False).ids
            for word in fallback_words
        ]
        ids = np.concatenate(
            [plain_ids.values, np.fromiter(chain.from_iterable(fallback_ids), np.int64)]
        )
        lengths = np.concatenate(
            [plain_ids.lengths, np.fromiter(map(len, fallback_ids), np.int64)]
        )
        row_indices = (
            np.where(
                is_plain, np.cumsum(is_plain), len(plain_ids) + np.cumsum(~is_plain)
            )
            - 1
        )
        return RaggedArray(
            ids.astype(TOKEN_ID_DTYPE), lengths_to_offsets(lengths)
        ).take(row_indices)


@lru_cache(maxsize=1)
def word_encoder(tokenizer_json: str) -> WordEncoder:
    """Return this worker process's cached encoder. Building one takes longer than a small task."""
    return WordEncoder(tokenizer_json)


def _word_starts(data: RaggedArray) -> np.ndarray:
    """Find word starts: after whitespace, and at punctuation that follows an ASCII letter.

    No token crosses these boundaries.
    """
    is_non_space = match_byte_class(data.values, rb"[^\x20\x09-\x0D]")
    is_letter = match_byte_class(data.values, rb"[A-Za-z]")
    is_start = np.zeros(len(data.values) + 1, bool)
    is_start[1:-1] = ~is_non_space[:-1] | (
        is_letter[:-1] & match_byte_class(data.values, rb"[!-/:-@]")[1:]
    )
    is_start[data.offsets] = True
    return np.flatnonzero(is_start[:-1] & is_non_space)
