"""Tests for JSON payloads and topics. The malformed payloads are synthetic."""

import json
from datetime import datetime
from random import Random

from hypothesis import given, settings
from hypothesis import strategies as st

from cardloom.operators.messages import decode_messages, encode_messages
from cardloom.operators.validation import validate_messages
from cardloom.schemas import FIELDS, MESSAGE_ORDER, MESSAGES
from cardloom.sources.dataset import read_table
from cardloom.sources.topics import FolderTopic, from_kafka_records
from tests.support import (
    assert_same_rows,
    collect_column,
    collect_dicts,
    messages,
    collect_tuples,
)

INVALID_PAYLOADS = [
    None,
    "",
    " ",
    "null",
    "12",
    '"ping"',
    '""',
    "[]",
    '[{"amt": "1"}]',
    "{'amt': '1'}",
    '{amt: "1"}',
    '{"amt": "1"',
    '{"amt": "1",}',
    '{"amt": NaN}',
    '{"amt": 01}',
    '{"amt": 1.}',
    '{"amt": "1"} and more',
    '{"amt": "1"}{"amt": "2"}',
    '{"amt": "1"},{"amt": "2"}',
    '{"amt": "1"}]}',
    '{"amt":"1"}],"end":1} junk',
    '{"amt":"1"}],"x":[1',
    '{"amt":"1"},{"_end":"1"}] junk',
    '],"values":[{"amt":"1"}',
    '{1: 2, "amt": "1"}',
    '{"job": "line\nbreak", "amt": "1"}',
    '{"job": "bad\\q, "amt": "1"}',
]

AMOUNT_CASES = {
    "{}": None,
    ' \n{ "amt" : " 1 " }\n': " 1 ",
    '{"amt": ""}': "",
    '{"amt": null}': None,
    '{"AMT": "1"}': None,
    '{"terminal": {"amt": "1"}}': None,
    '{"amt": "1", "amt": "2"}': "2",
    '{"amt": "1", "amt": null}': None,
    '{"\\u0061mt": "\\u00e9\\n\\"\\ud83d\\ude42"}': 'é\n"🙂',
    '{"amt": 12}': "12",
    '{"amt": 12.50}': "12.50",
    '{"\\u0061mt":12.50}': "12.50",
    '{"amt": {"zip": 12345, "amt": [1.50, "2"]}}': '{"zip":12345,"amt":[1.50,"2"]}',
    '{"amt": "1", "_end": 2}': "1",
    '{"amt": "1", "x": ' + "9" * 1200 + "}": "1",
    '{"amt": "1", "x": ' + "[" * 1100 + "]" * 1100 + "}": "1",
    '{"amt":-1E400}': "-1E400",
    '{"amt": true}': "true",
    '{"amt": [1, {"a": null}]}': '[1,{"a":null}]',
    '{"amt": "\\"amt\\": 1.0", "lat": 2.0}': '"amt": 1.0',
}


def test_decode_requires_single_well_formed_json_object(spark):
    rows = collect_dicts(
        decode_messages(messages(spark, INVALID_PAYLOADS)), "msg_offset"
    )
    for payload, row in zip(INVALID_PAYLOADS, rows, strict=True):
        assert row["is_object"] is False and {row[name] for name in FIELDS} == {
            None
        }, payload
    assert set(
        collect_column(validate_messages(messages(spark, INVALID_PAYLOADS)), "reasons")
    ) == {"payload"}


def test_decode_matches_exact_field_names_and_preserves_value_text(spark):
    rows = collect_dicts(
        decode_messages(messages(spark, list(AMOUNT_CASES))), "msg_offset"
    )
    assert {
        row["payload"]: row["amt"] for row in rows if row["is_object"]
    } == AMOUNT_CASES


@settings(max_examples=4, deadline=None, derandomize=True)
@given(
    st.lists(
        st.dictionaries(st.sampled_from(FIELDS), st.none() | st.text()), min_size=30
    )
)
def test_decode_is_independent_of_whitespace_and_escaping(spark, records):
    styles = [{}, {"ensure_ascii": False, "indent": 1, "sort_keys": True}]
    payloads = [json.dumps(record, **style) for style in styles for record in records]
    rows = collect_dicts(decode_messages(messages(spark, payloads)), "msg_offset")
    for record, row in zip(records * len(styles), rows, strict=True):
        assert [row[name] for name in FIELDS] == [record.get(name) for name in FIELDS]


def parse_strict_json(text):
    """Parse JSON in Python, keeping numeric literals as bytes. Return None for invalid JSON."""
    try:
        return json.loads(
            text, parse_int=str.encode, parse_float=str.encode, parse_constant=int
        )
    except ValueError:
        return None


def test_decode_matches_python_parser_on_fuzzed_payloads(spark):
    rng = Random(0)
    keys = ['"amt"', '"\\u0061mt"', '"zip"', '"job"', '"_end"', '"x1"']
    scalars = [
        "12.50",
        "-0",
        "1E+2",
        "true",
        "null",
        '"7"',
        '"a\\":1,"',
        '"\\\\"',
        '"[2]"',
    ]
    mutations = [*'{}[],:"\\ 0.e-', "}]", '],"x":[1', ',{"_end":1}]', "NaN", ""]

    def generate_json(depth, kind=None):
        kind = kind or rng.choice("{[..." if depth else ".")
        size = rng.randrange(4)
        if kind == ".":
            return rng.choice(scalars)
        if kind == "[":
            return f"[{','.join(generate_json(depth - 1) for _ in range(size))}]"
        colon = rng.choice([":", " :\n"])
        members = (
            rng.choice(keys) + colon + generate_json(depth - 1) for _ in range(size)
        )
        return f"{{{', '.join(members)}}}"

    payloads = [generate_json(3, "{") for _ in range(2000)]
    for payload in payloads[:]:
        index = rng.randrange(len(payload))
        payloads.append(
            payload[:index]
            + rng.choice(mutations)
            + payload[index + rng.randrange(2) :]
        )
        payloads.append(payload + "".join(rng.choices(mutations, k=rng.randint(1, 3))))

    for row in collect_dicts(decode_messages(messages(spark, payloads))):
        expected = parse_strict_json(row["payload"])
        assert row["is_object"] == isinstance(expected, dict), row["payload"]
        for name in ("amt", "zip", "job") if row["is_object"] else ():
            is_text = isinstance(expected.get(name), str | None)
            decoded = row[name] if is_text else parse_strict_json(row[name])
            assert decoded == expected.get(name), row["payload"]


def test_stored_rows_round_trip_through_encoding_and_validation(spark, awkward_dir):
    stored_df = read_table(spark, awkward_dir, "raw_transactions").filter(
        "NOT state <=> 'C '"
    )
    round_trip_df = validate_messages(encode_messages(stored_df).select("payload"))
    assert_same_rows(
        collect_tuples(round_trip_df.filter("valid").select(*FIELDS)),
        collect_tuples(stored_df.select(*FIELDS)),
    )


def test_publish_is_idempotent_and_preserves_order_across_tasks(
    spark, setting, tmp_path
):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    topic = FolderTopic(spark, str(tmp_path / "topic"))
    for name, start in (("first", 0), ("first", 0), ("second", 500)):
        shuffled_df = spark.range(start, start + 500).repartition(5)
        batch_df = shuffled_df.selectExpr("id", "string(id) AS payload")
        topic.publish(batch_df, ["id"], name)
    assert collect_column(topic.read(), "payload", *MESSAGE_ORDER) == [
        str(n) for n in range(1000)
    ]
    assert len(set(collect_column(topic.read(), "msg_offset"))) == 1000


def test_converts_kafka_records_to_messages(spark):
    records_df = spark.sql("""
        SELECT 3 AS `partition`, `offset`, TIMESTAMP '2024-03-10 02:30:00Z' AS `timestamp`, value
        FROM VALUES (7L, X'7B7D'), (8L, X'FF') AS records(`offset`, value)""")
    messages_df = from_kafka_records(records_df)
    published_at = datetime(2024, 3, 10, 2, 30)
    assert dict(messages_df.dtypes) == MESSAGES
    assert collect_tuples(messages_df, "msg_offset") == [
        (3, 7, published_at, "{}"),
        (3, 8, published_at, None),
    ]
