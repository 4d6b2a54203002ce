"""Render conversations as training text with a loss mask, and parse them back into turns.

    <s><<SYS>>\\nBe brief.\\n<</SYS>>\\n\\n[INST] Hello [/INST] Hi</s>

Control strings in a message are escaped with a backslash after their first character, and
backslashes are doubled, so no message can inject a turn. Rendering is vectorized: segment lengths
determine the offsets, and the segment bytes are scattered into one preallocated Arrow buffer.
"""

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardloom.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    row_sums,
    make_struct_array,
)
from cardloom.llm.bounds import broadcast_if_small
from cardloom.llm.tasks import make_arrow_udf, as_text, slice_by_size
from cardloom.llm.text import to_string_array, utf8_bytes
from cardloom.runtime.scratch import materialize

# Chat template: the beginning-of-sequence token and each role's opening and closing markers.
BOS_TOKEN = "<s>"
ROLE_MARKERS = {
    "system": ("<<SYS>>\n", "\n<</SYS>>\n\n"),
    "user": ("[INST] ", " [/INST]"),
    "assistant": (" ", "</s>"),
}
# For any other role, the first two markers enclose the role name and the third ends its text.
FALLBACK_ROLE_MARKERS = ("[ROLE]", "[/ROLE]", "[/TURN]")
CONTROL_STRINGS = (
    "<s>",
    "</s>",
    "<<SYS>>",
    "<</SYS>>",
    "[INST]",
    "[/INST]",
    *FALLBACK_ROLE_MARKERS,
)

_RENDERED_SCHEMA = "text string, loss_spans array<struct<start: long, end: long>>"
_TEMPLATE_BYTES_PER_TURN = 32


def format_conversations(
    turns: DataFrame, part_turns: int = 4096, part_bytes: int = 8 << 20
) -> DataFrame:
    """Render (conv_id, turn, role, text) rows as `conv_id`, `part`, `whole`, `text`, `loss_spans`.

    Loss spans are half-open code point ranges covering the assistant's messages. A conversation is
    one row unless it exceeds `part_turns` turn numbers or `part_bytes`, in which case it is split
    at turn boundaries into rows ordered by `part`. Rows known to hold a complete conversation are
    marked `whole`, so downstream steps need not look for other parts.

    A null text or role is treated as empty, and rows with a null `conv_id` form one conversation.
    Rows with a null turn come last, in a separate part. Rows with duplicate turn numbers are all
    kept, ordered by role and text. Other columns are ignored, and empty input gives empty output.
    """
    id_cols = (F.col(name).cast("long") for name in ("conv_id", "turn"))
    turn_bucket = F.expr(f"coalesce(turn, {2**63 - 1}) div {part_turns}")
    bucketed = turns.select(*id_cols, as_text("role"), as_text("text")).withColumn(
        "turns", turn_bucket
    )
    turn_bytes = (
        F.octet_length("role") + F.octet_length("text") + _TEMPLATE_BYTES_PER_TURN
    )
    turn_window = Window.partitionBy("conv_id", "turns").orderBy("turn", "role", "text")
    byte_offset = (
        F.sum(turn_bytes).over(turn_window.rowsBetween(Window.unboundedPreceding, 0))
        - turn_bytes
    )
    full_window = turn_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    # Evaluate the condition inside the window so `whole` and `NOT whole` filters share its shuffle.
    first_bucket_bytes = F.sum(
        F.when(F.expr("turns = 0 AND conv_id IS NOT NULL"), turn_bytes)
    ).over(full_window)
    fits_one_part = F.coalesce(first_bucket_bytes <= part_bytes, F.lit(False))
    parts = bucketed.withColumns(
        {"bytes": F.floor(byte_offset / part_bytes), "uncut": fits_one_part}
    )
    grouped = parts.groupBy("conv_id", "turns", "bytes", "uncut").agg(
        F.sum(turn_bytes).alias("size"),
        F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("rows"),
    )
    formatted = grouped.join(
        _flag_multipart_conversations(bucketed), ["conv_id", "turns"], "left"
    ).select(
        "conv_id",
        F.struct("turns", "bytes").alias("part"),
        F.expr("uncut AND continued IS NULL AS whole"),
        make_arrow_udf(turns.sparkSession, _render, _RENDERED_SCHEMA)(
            "rows", "size"
        ).alias("rendered"),
    )
    return formatted.select("conv_id", "part", "whole", "rendered.*")


def _flag_multipart_conversations(bucketed: DataFrame) -> DataFrame:
    """Flag turn bucket 0 of each conversation that has turns in other buckets."""
    flags = bucketed.filter("turns <> 0").selectExpr(
        "conv_id", "0L AS turns", "true AS continued"
    )
    return broadcast_if_small(materialize(flags.distinct()))


def _render(conversations: pa.Array, sizes: pa.Array) -> pa.Array:
    chunks = (
        apply_chat_template(conversations[rows])
        for rows in slice_by_size(sizes.to_numpy())
    )
    return pa.concat_arrays(
        [make_struct_array(text=texts, loss_spans=spans) for texts, spans in chunks]
    )


def apply_chat_template(
    conversations: pa.ListArray,
) -> tuple[pa.StringArray, pa.ListArray]:
    """Return the rendered texts and loss spans for non-empty lists of (role, text) turns."""
    turns = conversations.flatten()
    roles = turns.field("role")
    turn_counts = conversations.value_lengths().to_numpy()
    turn_offsets = lengths_to_offsets(turn_counts)
    role_indices = pc.index_in(roles, pa.array(list(ROLE_MARKERS))).fill_null(
        len(ROLE_MARKERS)
    )
    is_fallback_role = pc.equal(role_indices, len(ROLE_MARKERS))
    openings, closings = zip(
        *ROLE_MARKERS.values(), (FALLBACK_ROLE_MARKERS[0], FALLBACK_ROLE_MARKERS[2])
    )
    segments = [
        pc.if_else(concat_ranges(0, turn_counts) == 0, BOS_TOKEN, ""),
        pa.array(openings).take(role_indices),
        pc.if_else(is_fallback_role, escape(roles), ""),
        pc.if_else(is_fallback_role, FALLBACK_ROLE_MARKERS[1], ""),
        escape(turns.field("text")),
        pa.array(closings).take(role_indices),
    ]

    sources = [utf8_bytes(segment) for segment in segments]
    byte_offsets = lengths_to_offsets(
        np.column_stack([source.lengths for source in sources]).ravel()
    )
    output = np.frombuffer(pa.allocate_buffer(byte_offsets[-1]), np.uint8)
    for source, starts in zip(sources, byte_offsets[:-1].reshape(-1, len(segments)).T):
        output[concat_ranges(starts, source.lengths)] = source.values
    texts = to_string_array(output, byte_offsets[turn_offsets * len(segments)])

    char_offsets = lengths_to_offsets(
        np.column_stack([pc.utf8_length(segment) for segment in segments]).ravel()
    )
    char_offsets = char_offsets[:-1].reshape(-1, len(segments))
    char_offsets = (
        char_offsets
        - np.repeat(char_offsets[turn_offsets[:-1], 0], turn_counts)[:, None]
    )
    is_assistant = pc.equal(roles, "assistant").to_numpy(False)
    spans = make_struct_array(
        start=char_offsets[is_assistant, -2], end=char_offsets[is_assistant, -1]
    )
    span_offsets = lengths_to_offsets(row_sums(is_assistant, turn_offsets)).astype(
        np.int32
    )
    return texts, pa.ListArray.from_arrays(span_offsets, spans)


def escape(texts: pa.StringArray) -> pa.StringArray:
    escaped = pc.replace_substring(texts, "\\", "\\\\")
    for control in CONTROL_STRINGS:
        escaped = pc.replace_substring(escaped, control, f"{control[0]}\\{control[1:]}")
    return escaped


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text)


def parse_turns(formatted: str) -> Iterator[tuple[str, str]]:
    """Parse one formatted row back into its (role, text) turns."""
    position = len(BOS_TOKEN)
    while position < len(formatted):
        for role, (opening, closing) in ROLE_MARKERS.items():
            if formatted.startswith(opening, position):
                start = position + len(opening)
                break
        else:
            name_prefix, name_suffix, closing = FALLBACK_ROLE_MARKERS
            name_end = formatted.index(name_suffix, position)
            role = unescape(formatted[position + len(name_prefix) : name_end])
            start = name_end + len(name_suffix)
        end = formatted.index(closing, start)
        yield role, unescape(formatted[start:end])
        position = end + len(closing)
