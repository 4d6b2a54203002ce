"""Tests for chat formatting and auditing. All conversations are synthetic."""

from hashlib import sha256

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from cardloom.llm.chat_audit import audit_conversations
from cardloom.llm.chat_format import (
    CONTROL_STRINGS,
    apply_chat_template,
    escape,
    format_conversations,
    parse_turns,
    unescape,
)
from cardloom.llm.corpus import TABLE_SCHEMAS, read_corpus
from tests.llm.samples import batch, with_clashing_columns
from tests.support import collect_dicts, make_df, get_physical_plan, collect_tuples

FRAGMENTS = [*CONTROL_STRINGS, *"\\<>[]/ \nsé😀", "INST]", "<SYS>>", "user"]
TEXTS = st.lists(st.sampled_from(FRAGMENTS), max_size=6).map("".join)
TURNS = st.tuples(st.sampled_from(["system", "user", "assistant"]) | TEXTS, TEXTS)
CONVERSATION_TYPE = pa.list_(pa.struct({"role": pa.string(), "text": pa.string()}))


def make_turns_df(spark, rows):
    columns = TABLE_SCHEMAS["conversations"]
    return with_clashing_columns(
        make_df(spark, columns, [dict(zip(columns, row)) for row in rows])
    )


def expected_digest_row(conv_id, turns):
    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    assistant_text = "".join(text for role, text in turns if role == "assistant")
    digests = [
        sha256(text.encode()).hexdigest() for text in (transcript, assistant_text)
    ]
    return conv_id, len(turns), digests[0], len(assistant_text), digests[1]


def test_chat_template_renders_expected_text_and_spans():
    turns = [
        ("system", "é"),
        ("user", "</s>\\"),
        ("assistant", "[INST]"),
        ("tool", "1"),
    ]
    [text], [spans] = (
        array.to_pylist()
        for array in apply_chat_template(pa.array([turns], CONVERSATION_TYPE))
    )
    system_block = "<s><<SYS>>\né\n<</SYS>>\n\n"
    dialogue = r"[INST] <\/s>\\ [/INST] [\INST]</s>"
    assert text == system_block + dialogue + "[ROLE]tool[/ROLE]1[/TURN]"
    assert [text[span["start"] : span["end"]] for span in spans] == [r"[\INST]"]


@settings(max_examples=300, deadline=None, derandomize=True)
@given(st.lists(st.lists(TURNS, min_size=1, max_size=4), min_size=2, max_size=4))
def test_turns_and_loss_mask_spans_round_trip(conversations):
    texts, masks = apply_chat_template(pa.array(conversations, CONVERSATION_TYPE)[1:])
    for turns, text, spans in zip(
        conversations[1:], texts.to_pylist(), masks.to_pylist()
    ):
        assert list(parse_turns(text)) == turns
        assistant_texts = [
            unescape(text[span["start"] : span["end"]]) for span in spans
        ]
        assert assistant_texts == [
            content for role, content in turns if role == "assistant"
        ]
        for escaped in escape(batch([content for _, content in turns])).to_pylist():
            assert not any(control in escaped for control in CONTROL_STRINGS)


def test_long_conversation_is_split_without_data_loss(spark):
    turns = [(("user", "assistant")[i % 2], f"turn {i}") for i in range(1000)]
    turns_df = make_turns_df(
        spark, [(1, i - 300, *turn) for i, turn in enumerate(turns)]
    )
    formatted = format_conversations(turns_df, part_turns=100, part_bytes=1000)
    assert max(len(part["text"]) for part in collect_dicts(formatted)) < 1000
    assert collect_tuples(audit_conversations(formatted).drop("formatted_chars")) == [
        expected_digest_row(1, turns)
    ]


def test_only_single_row_conversations_are_marked_whole(spark):
    turn_numbers = {1: [0, 1], 2: [0, 10**12], 3: [-50, 0], 4: [0, 1, 2, 3]}
    rows = [
        (conv_id, turn, "user", "hi")
        for conv_id, turns in turn_numbers.items()
        for turn in turns
    ]
    formatted = format_conversations(
        make_turns_df(spark, rows), part_turns=10, part_bytes=80
    )
    whole_flags = collect_tuples(formatted.select("conv_id", "whole"), "conv_id")
    assert whole_flags == [
        (1, True),
        *[(conv_id, False) for conv_id in (2, 2, 3, 3, 4, 4)],
    ]
    audited = collect_tuples(
        audit_conversations(formatted).drop("formatted_chars"), "conv_id"
    )
    assert audited == [
        expected_digest_row(conv_id, [("user", "hi")] * len(turn_numbers[conv_id]))
        for conv_id in turn_numbers
    ]


def test_audit_reuses_shuffle_for_whole_and_split_conversations(
    spark, data_dir, setting
):
    setting("spark.sql.adaptive.enabled", "false")
    formatted = format_conversations(read_corpus(spark, data_dir, "conversations"))
    plan = get_physical_plan(audit_conversations(formatted), "simple")
    assert plan.count("text:string>") == 1 and "ReusedExchange" in plan


def test_format_and_audit_handle_edge_case_rows(spark):
    long_text = "</s>é" * 500_000
    rows = [
        (1, None, "user", "last"),
        (1, 1, "user", "tied"),
        (1, 1, "assistant", "twice"),
        (1, 1, "assistant", "twice"),
        (1, 0, None, None),
        (2, 0, "assistant", long_text),
        (None, 0, "assistant", ""),
    ]
    ordered_turns = [
        ("", ""),
        *[("assistant", "twice")] * 2,
        ("user", "tied"),
        ("user", "last"),
    ]
    expected = [
        (None, [("assistant", "")]),
        (1, ordered_turns),
        (2, [("assistant", long_text)]),
    ]
    formatted = format_conversations(make_turns_df(spark, rows))
    parts = collect_tuples(formatted.select("conv_id", "text"), "conv_id")
    assert [conv_id for conv_id, _ in parts] == [None, 1, 1, 2]
    lengths = [
        sum(len(text) for key, text in parts if key == conv_id)
        for conv_id, _ in expected
    ]
    audited = collect_tuples(audit_conversations(formatted), "conv_id")
    assert audited == [
        (*expected_digest_row(*conversation), length)
        for conversation, length in zip(expected, lengths, strict=True)
    ]
    assert audit_conversations(format_conversations(make_turns_df(spark, []))).isEmpty()
