"""Normalize homoglyphs and leetspeak so that words such as `1d10t` and `idiot` compare equal."""

import sys
import unicodedata
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cardloom.llm.arrays import lengths_to_offsets, concat_ranges, row_sums
from cardloom.llm.text import code_point_class, code_points, find_class_runs

# Cyrillic and Greek homoglyphs of Latin letters. "l" folds to "i" because "1" can represent either.
HOMOGLYPHS = {
    "a": "аАαΑ",
    "b": "ВвΒβ",
    "c": "сС",
    "d": "ԁ",
    "e": "еЕεΕ",
    "h": "һНнΗη",
    "i": "іІιΙılL",
    "j": "јЈ",
    "k": "кКκΚ",
    "m": "мМΜμ",
    "n": "Νν",
    "o": "оОοΟ",
    "p": "рРρΡ",
    "s": "ѕЅ",
    "t": "тТτΤ",
    "x": "хХχΧ",
    "y": "уУΥυ",
    "z": "Ζζ",
}
DIGIT_SUBSTITUTES = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "8": "b",
    "9": "g",
}
SYMBOL_SUBSTITUTES = {"@": "a", "$": "s", "!": "i"}

_INVISIBLE, _BLANK = 0, ord(" ")


def fold_texts(texts: pa.StringArray) -> list[str]:
    """Return each text as normalized words, separated and surrounded by single spaces.

    Folds case and strips accents and invisible characters. Digits map to letters only next to a
    letter, and symbols only before one, so numbers and trailing punctuation are not read as words.
    """
    chars = code_points(pc.binary_join_element_wise("", texts, "", " "))
    codes = _skeleton_table()[chars.values]
    offsets = chars.offsets
    is_visible = codes != _INVISIBLE
    if not is_visible.all():
        codes = codes[is_visible]
        offsets = lengths_to_offsets(row_sums(is_visible, offsets))

    is_letter = code_point_class(r"\p{L}")
    digit_runs = find_class_runs(codes - np.uint32(ord("0")) < 10, offsets)
    in_word = (
        is_letter[codes[digit_runs.starts - 1]] | is_letter[codes[digit_runs.ends]]
    )
    positions = concat_ranges(
        digit_runs.starts[in_word], (digit_runs.ends - digit_runs.starts)[in_word]
    )
    for digit, letter in DIGIT_SUBSTITUTES.items():
        codes[positions[codes[positions] == ord(digit)]] = ord(letter)
    for symbol, letter in SYMBOL_SUBSTITUTES.items():
        positions = np.flatnonzero(codes == ord(symbol))
        codes[positions] = np.where(
            is_letter[codes[positions + 1]], ord(letter), _BLANK
        )

    keep_mask = codes != _BLANK
    keep_mask[1:] |= codes[:-1] != _BLANK
    keep_mask[offsets[:-1]] = True
    joined = str(codes[keep_mask].data, "utf-32-le")
    bounds = lengths_to_offsets(row_sums(keep_mask, offsets)).tolist()
    return [joined[start:end] for start, end in zip(bounds, bounds[1:])]


@cache
def _skeleton_table() -> np.ndarray:
    """Build the lookup table of context-independent code point replacements."""
    homoglyph_to_latin = {
        char: letter for letter, chars in HOMOGLYPHS.items() for char in chars
    }
    table = np.arange(sys.maxunicode + 1, dtype="<u4")
    table[~code_point_class(r"[\p{L}\p{N}\p{M}]")] = _BLANK
    for code_point in np.flatnonzero(code_point_class(r"[\p{Cased}\p{N}]")).tolist():
        base = unicodedata.normalize("NFKD", chr(code_point))[0].lower()[0]
        if base.isalnum():
            table[code_point] = ord(homoglyph_to_latin.get(base, base))
    table[code_point_class(r"[\p{Cf}\p{InCombiningDiacriticalMarks}]")] = _INVISIBLE
    for symbol in SYMBOL_SUBSTITUTES:
        table[ord(symbol)] = ord(symbol)
    return table
