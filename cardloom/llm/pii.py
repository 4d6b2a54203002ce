"""Detect and redact e-mail and IP addresses, card and phone numbers, and secret keys.

Regex patterns find PII that can be validated. A character-level tagger then scans every text for
what they miss: other formats, numbers that fail a checksum, keys, and any other kind it was trained on.
"""

import re
from bisect import bisect_left
from itertools import accumulate, groupby
from operator import attrgetter, itemgetter
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardloom.llm.arrays import RaggedArray, make_struct_array
from cardloom.llm.bilstm_crf import encode_code_points
from cardloom.llm.pii_patterns import Span, find_pattern_spans
from cardloom.llm.pii_training import PiiTagger
from cardloom.llm.tasks import with_text_fields
from cardloom.llm.text import code_points
from cardloom.llm.window_tagging import tag_texts

# Minimum requirements for each kind, in any format. Predicted spans that fail them are dropped.
_PLAUSIBILITY_PATTERNS = {
    "email": r"(?i)@|\Wat\W",
    "ip": r"(?:\d\D*+){4}",
    "card": r"(?:\d\D*+){12}",
    "phone": r"(?:\d\D*+){7}",
    "secret": r"^(?=\S{12})\D*+\d",
}
_SPANS_TYPE = "array<struct<kind: string, start: long, end: long, proven: boolean>>"
_ARROW_SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "proven": pa.bool_(),
        }
    )
)


def find_pii(docs: DataFrame, tagger: PiiTagger) -> DataFrame:
    """Add `spans`: (kind, start, end, proven) with code point offsets, sorted by kind and start.

    A span is `proven` if a pattern found it. All pattern spans are kept, and tagger spans are added
    unless they overlap one. Null and empty texts have no spans, and long texts are not truncated.
    Each input row gives one output row; other columns pass through unless they are named `spans`.
    """

    def detect_batch(texts: pa.StringArray) -> pa.StructArray:
        rows = [
            [(*span, True) for span in pattern_spans]
            + [(*span, False) for span in tagger_spans]
            for pattern_spans, tagger_spans in _detect_spans(texts, tagger)
        ]
        kind_index = tagger.kinds.index
        sorted_spans = [
            sorted(row, key=lambda span: (kind_index(span[0]), span[1])) for row in rows
        ]
        return make_struct_array(spans=pa.array(sorted_spans, _ARROW_SPANS_TYPE))

    return with_text_fields(docs, detect_batch, f"spans {_SPANS_TYPE}")


def redact_pii(
    docs: DataFrame, tagger: PiiTagger, length_column: str | None = None
) -> DataFrame:
    """Replace each span that `find_pii` detects with a placeholder for its kind, such as `<EMAIL>`.

    Overlapping spans become one placeholder. If given, `length_column` is set to the new length of
    each redacted text. Rows without spans, including null texts, and all other columns are unchanged.
    """
    temp_column = f"redacted_{uuid4().hex}"

    def redact_batch(texts: pa.StringArray) -> pa.StructArray:
        redacted = [
            (
                _redact(text.as_py(), pattern_spans + tagger_spans)
                if pattern_spans or tagger_spans
                else None
            )
            for text, (pattern_spans, tagger_spans) in zip(
                texts, _detect_spans(texts, tagger)
            )
        ]
        return make_struct_array(**{temp_column: pa.array(redacted, pa.string())})

    redacted_docs = with_text_fields(docs, redact_batch, f"{temp_column} string")
    if length_column:
        redacted_docs = redacted_docs.withColumn(
            length_column, F.coalesce(F.length(temp_column), length_column)
        )
    return redacted_docs.withColumn("text", F.coalesce(temp_column, "text")).drop(
        temp_column
    )


def _detect_spans(
    texts: pa.StringArray, tagger: PiiTagger
) -> list[tuple[list[Span], list[Span]]]:
    """Return each text's pattern spans and the additional spans found by the tagger."""
    chars = code_points(texts)
    predictions = tag_texts(
        tagger.network, RaggedArray(encode_code_points(chars.values), chars.offsets)
    )
    tagger_spans: list[list[Span]] = [[] for _ in range(len(texts))]
    for row, spans in groupby(
        zip(*(column.tolist() for column in predictions)), itemgetter(0)
    ):
        text = texts[row].as_py()
        candidates = (
            Span(tagger.kinds[tag - 1], start, end) for _, tag, start, end in spans
        )
        tagger_spans[row] = [span for span in candidates if _is_plausible(span, text)]
    pattern_spans = find_pattern_spans(texts)
    return list(
        zip(pattern_spans, map(_drop_overlapping_spans, pattern_spans, tagger_spans))
    )


def _is_plausible(span: Span, text: str) -> bool:
    return bool(
        re.search(
            _PLAUSIBILITY_PATTERNS.get(span.kind, r"\w"), text[span.start : span.end]
        )
    )


def _drop_overlapping_spans(
    existing_spans: list[Span], candidates: list[Span]
) -> list[Span]:
    sorted_spans = sorted(existing_spans, key=attrgetter("start"))
    starts = [span.start for span in sorted_spans]
    max_ends = list(accumulate((span.end for span in sorted_spans), max, initial=0))
    return [
        span
        for span in candidates
        if max_ends[bisect_left(starts, span.end)] <= span.start
    ]


def _redact(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for kind, start, end in sorted(spans, key=attrgetter("start")):
        if start >= cursor:
            parts += [text[cursor:start], f"<{kind.upper()}>"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
