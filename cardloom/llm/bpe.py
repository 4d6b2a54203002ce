"""Vectorized byte-level BPE merges for batches of short strings."""

import os
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa

from cardloom.llm.arrays import RaggedArray, lengths_to_offsets, row_sums
from cardloom.llm.text import utf8_bytes

# Each merge takes one iteration, so longer strings are better handled by the tokenizer library.
MAX_PRE_TOKEN_BYTES = 32

# Byte-level vocabularies map printable Latin-1 bytes to themselves and the rest to U+0100 onward.
_NON_PRINTABLE_BYTES = [*range(0x00, 0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_TO_UNICODE = {
    byte: 0x100 + index for index, byte in enumerate(_NON_PRINTABLE_BYTES)
}
_UNICODE_TO_BYTE = {code_point: byte for byte, code_point in _BYTE_TO_UNICODE.items()}


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer in `tokenizer_dir`, which defaults to $TOKENIZER_DIR."""
    return str(Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / name)


def bytes_to_unicode(data: bytes) -> str:
    return data.decode("latin-1").translate(_BYTE_TO_UNICODE)


def unicode_to_bytes(text: str) -> bytes:
    return text.translate(_UNICODE_TO_BYTE).encode("latin-1")


class MergeTable:
    def __init__(self, model: dict):
        """Build the merge table from the `model` section of a tokenizer file."""
        unsupported_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
        if model["type"] != "BPE" or any(
            model.get(option) for option in unsupported_options
        ):
            raise ValueError(
                f"expected a BPE model without {', '.join(unsupported_options)}"
            )
        vocab = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        alphabet = bytes_to_unicode(bytes(range(256)))
        self._inner_bytes = np.array([vocab[char] for char in alphabet])
        self._last_bytes = np.array([vocab[char + suffix] for char in alphabet])
        self._pairs = pd.Index(
            [vocab[left] << 32 | vocab[right] for left, right in pairs], dtype="i8"
        )
        self._results = np.array(
            [vocab[left + right] for left, right in pairs], np.int64
        )

    def apply(self, pre_tokens: pa.StringArray) -> RaggedArray:
        """Encode non-empty strings as token IDs, repeatedly merging each one's best-ranked pair."""
        data = utf8_bytes(pre_tokens)
        token_ids = self._inner_bytes[data.values]
        last_indices = data.offsets[1:] - 1
        token_ids[last_indices] = self._last_bytes[data.values[last_indices]]
        keep_mask = np.ones(len(token_ids), bool)
        active_indices = np.arange(len(token_ids))
        lengths = data.lengths
        while len(active_indices):
            active_ids = token_ids[active_indices]
            offsets = lengths_to_offsets(lengths)
            ranks = self._pairs.get_indexer(active_ids << 32 | np.roll(active_ids, -1))
            ranks[offsets[1:] - 1] = -1
            # Pairs without a merge rule have rank -1, which sorts last when viewed as unsigned.
            sort_keys = (ranks << 32 | np.arange(len(ranks))).view(np.uint64)
            best_keys = np.minimum.reduceat(sort_keys, offsets[:-1]).view(np.int64)
            has_merge = best_keys >= 0
            left_indices = best_keys[has_merge] & 0xFFFFFFFF
            token_ids[active_indices[left_indices]] = self._results[ranks[left_indices]]
            keep_mask[active_indices[left_indices + 1]] = False
            still_active = np.repeat(has_merge, lengths)
            still_active[left_indices + 1] = False
            active_indices = active_indices[still_active]
            lengths = lengths[has_merge] - 1
        return RaggedArray(
            token_ids[keep_mask], lengths_to_offsets(row_sums(keep_mask, data.offsets))
        )
