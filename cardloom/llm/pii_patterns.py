"""Detect PII with regex patterns and validators."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex


class Span(NamedTuple):
    """A PII span. Offsets are in code points, and `end` is exclusive."""

    kind: str
    start: int
    end: int


def _extract_digits(text: str) -> list[int]:
    return [int(char) for char in text if char.isdigit()]


def _is_ipv4_address(text: str) -> bool:
    return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in text.split("."))


def _is_card_number(text: str) -> bool:
    digits = _extract_digits(text)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0


# (*SKIP) does not change the matches. It avoids retrying a long non-matching run at every offset.
PATTERNS: dict[str, tuple[str, Callable[[str], bool]]] = {
    "email": (r"[A-Za-z0-9._%+-]+(*SKIP)@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(*SKIP)\.[0-9]+\.[0-9]+\.[0-9]+", _is_ipv4_address),
    "card": (r"[0-9](?:[\x20-]?[0-9])+", _is_card_number),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda text: 9 <= len(_extract_digits(text)) <= 15,
    ),
}


def find_pattern_spans(texts: pa.StringArray) -> list[list[Span]]:
    """Return each text's leftmost non-overlapping matches that pass validation, by kind and start."""
    spans: list[list[Span]] = [[] for _ in range(len(texts))]
    for kind, (pattern, is_valid) in PATTERNS.items():
        has_match = pc.match_substring_regex(texts, pattern.replace("(*SKIP)", ""))
        for row in np.flatnonzero(has_match.to_numpy(False)).tolist():
            matches = regex.finditer(pattern, texts[row].as_py())
            spans[row] += [
                Span(kind, *match.span()) for match in matches if is_valid(match[0])
            ]
    return spans
