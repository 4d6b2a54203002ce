"""Tests for PII detection and redaction. All names, addresses, numbers and keys are synthetic."""

import re
from hashlib import sha256
from itertools import product
from random import Random

import numpy as np
import pytest

from cardloom.llm import queries
from cardloom.llm.arrays import RaggedArray
from cardloom.llm.bilstm_crf import compute_gradients, init_tagger, encode_code_points
from cardloom.llm.pii import find_pii, redact_pii
from cardloom.llm.pii_patterns import find_pattern_spans
from cardloom.llm.pii_training import (
    KINDS,
    fit_on_labels,
    fit_pii_tagger,
    generate_synthetic_examples,
)
from cardloom.llm.text import code_points
from cardloom.llm.window_tagging import WINDOW, tag_texts
from tests.llm.samples import EDGE_CASE_ROWS, batch, documents, generate_prose, words
from tests.support import (
    assert_same_rows,
    collect_column,
    collect_dicts,
    stored_rows,
    collect_tuples,
)

KEY = "9f2c41d07be35a68c1d94e0b7a3f5c82d6e1b049"


def plain_spans(text):
    def extract_digits(match):
        return [int(digit) for digit in re.findall("[0-9]", match)]

    def passes_luhn(match):
        weighted = (
            digit * (1 + i % 2) for i, digit in enumerate(extract_digits(match)[::-1])
        )
        return sum(extract_digits("".join(map(str, weighted)))) % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+){3}", lambda m: max(map(int, m.split("."))) <= 255),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda m: 13 <= len(extract_digits(m)) <= 19 and passes_luhn(m),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda m: 9 <= len(extract_digits(m)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def get_tagged_spans(tagger, texts):
    chars = code_points(batch(texts))
    spans = tag_texts(
        tagger.network, RaggedArray(encode_code_points(chars.values), chars.offsets)
    )
    return {(row, KINDS[tag - 1], start, end) for row, tag, start, end in zip(*spans)}


def path_scores(tagger, symbols):
    """Return the per-window scores of every possible tag path."""
    emissions = tagger.emissions(symbols).astype(float)
    return {
        path: emissions[range(len(path)), path].sum(axis=0)
        + tagger.transitions[path[:-1], path[1:]].sum()
        for path in product(range(len(tagger.bias)), repeat=len(symbols))
    }


@pytest.fixture
def untrained():
    tagger = init_tagger(tags=3, hidden=3, width=2)
    rng = np.random.default_rng(1)
    for weights in tagger:
        weights[:] = rng.normal(0, 0.7, weights.shape)
    return tagger


@pytest.fixture(scope="module")
def tagger(awkward_docs):
    return fit_pii_tagger(awkward_docs)


def test_gradients_match_finite_differences(untrained):
    symbols = np.array([[48], [64], [97], [130]])
    true_tags = (0, 2, 2, 1)

    def compute_loss():
        scores = path_scores(untrained, symbols)
        return (np.logaddexp.reduce(list(scores.values())) - scores[true_tags]).item()

    for weights, gradients in zip(
        untrained, compute_gradients(untrained, symbols, np.array(true_tags)[:, None])
    ):
        for index in np.argsort(-np.abs(gradients), axis=None)[:40]:
            losses = []
            for delta in (0.005, -0.01, 0.005):
                weights.flat[index] += delta
                losses.append(compute_loss())
            assert (losses[0] - losses[1]) / 0.01 == pytest.approx(
                gradients.flat[index], abs=2e-3
            )


@pytest.mark.parametrize("lean_to_outside", [0, 1, 2])
def test_viterbi_finds_highest_scoring_path(untrained, lean_to_outside):
    untrained.output[:] *= 4
    untrained.bias[0] += lean_to_outside
    symbols = np.random.default_rng(2).integers(128, size=(5, 200))
    scores = path_scores(untrained, symbols)
    expected = np.array(list(scores))[np.argmax(list(scores.values()), axis=0)]
    assert (untrained.best_tags(untrained.emissions(symbols)).T == expected).all()


def test_pattern_spans_match_reference_regexes():
    rng = Random(0)
    numbers = ["1.2", ".255", "256", "0007", "4111111111111111", "+1 555 0100"]
    fragments = [*"a@._+- (é", *numbers, "a@b.c"]
    texts = ["".join(rng.choices(fragments, k=12)) for _ in range(4000)]
    assert find_pattern_spans(batch(texts)) == list(map(plain_spans, texts))


def test_long_non_matching_prefixes_are_scanned_in_linear_time():
    texts = ["x" * 10**6 + " a@b.c", "9" * 10**6 + " 1.2.3.4", "0" * 5000 + "1.2.3.4"]
    assert [
        [span.kind for span in row] for row in find_pattern_spans(batch(texts))
    ] == [
        ["email"],
        ["ip"],
        ["ip"],
    ]


def test_tagger_is_accurate_on_held_out_examples(tagger):
    held_out = list(
        generate_synthetic_examples(
            [generate_prose(Random(n), 60) for n in range(200)], 500, seed=9
        )
    )
    predicted = get_tagged_spans(tagger, [text for text, _ in held_out])
    expected = {
        (row, *span) for row, (_, spans) in enumerate(held_out) for span in spans
    }
    assert len(predicted & expected) >= 0.97 * max(len(predicted), len(expected))


def test_detects_full_spans_across_window_boundaries(tagger):
    filler = generate_prose(Random(1), 200)
    texts = [f"{filler[:offset]} {KEY} {filler[:50]}" for offset in range(2 * WINDOW)]
    expected = {
        (offset, "secret", offset + 1, offset + 1 + len(KEY))
        for offset in range(2 * WINDOW)
    }
    assert get_tagged_spans(tagger, texts) == expected
    assert get_tagged_spans(tagger, ["", KEY * 20, ""]) == {
        (1, "secret", 0, 20 * len(KEY))
    }


def test_preserves_pattern_spans_and_adds_tagger_spans(spark, tagger):
    cases = {
        "é😀 jo.doe@example.org or 555-010-4477, ok": "é😀 <EMAIL> or <PHONE>, ok",
        "to 10.0.0.1@example.org now": "to <EMAIL> now",
        f'token = "{KEY}" since 2024-05-17': 'token = "<SECRET>" since 2024-05-17',
        **{text: text for text in ("Version 2.0 costs $12.50", "AB-CD EF", "-" * 3000)},
    }
    docs = documents(spark, list(cases))
    assert collect_column(redact_pii(docs, tagger), "text", "doc_id") == list(
        cases.values()
    )
    first_spans, second_spans, *_ = collect_column(
        find_pii(docs, tagger), "spans", "doc_id"
    )
    assert [tuple(span.values()) for span in first_spans + second_spans] == [
        ("email", 3, 21, True),
        ("phone", 25, 37, False),
        ("email", 3, 23, True),
        ("ip", 3, 11, True),
    ]


def test_learns_new_pii_kinds_from_labelled_spans(spark):
    rng, rows, expected = Random(3), [], []
    for _ in range(700):
        prefix = f"{generate_prose(rng, 60)} é😀 Dr. "
        suffix = f", {generate_prose(rng, 30)}"
        name = " ".join(words(rng, 2)).title()
        rows.append(
            (prefix + name + suffix, [("name", len(prefix), len(prefix + name))])
        )
        expected.append(f"{prefix}<NAME>{suffix}")
    invalid_spans = [
        None,
        (None, 0, 2),
        ("name", None, 2),
        ("name", 0, None),
        ("name", 900, 999),
    ]
    edge_cases = [(None, []), ("", []), ("unlabelled", None), ("short", invalid_spans)]
    schema = "text string, spans array<struct<kind: string, start: long, end: long>>"
    conflicting_columns = ("1 AS first", "2 AS passage")
    labelled_df = spark.createDataFrame(rows[100:] + edge_cases, schema).selectExpr(
        "*", *conflicting_columns
    )

    tagger = fit_on_labels(labelled_df)
    held_out = documents(spark, [text for text, _ in rows[:100]])
    assert tagger.kinds == (*KINDS, "name")
    redacted = collect_column(redact_pii(held_out, tagger), "text", "doc_id")
    assert (
        sum(text == expected_text for text, expected_text in zip(redacted, expected))
        >= 97
    )
    baseline_tagger = fit_on_labels(labelled_df.limit(0), steps=50)
    assert collect_column(find_pii(held_out, baseline_tagger), "spans") == [[]] * 100


def test_query_reports_pattern_spans_and_ignores_plain_prose(spark, data_dir):
    texts = {row["doc_id"]: row["text"] for row in stored_rows(data_dir, "documents")}
    rows = collect_dicts(queries.document_pii(spark, data_dir))
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row["doc_id"]]
        base_spans = [":".join(map(str, span)) for span in plain_spans(text)]
        assert row["base_sha256"] == sha256(",".join(base_spans).encode()).hexdigest()
        assert [
            span for span in row["spans"].split(",") if span in base_spans
        ] == base_spans
        assert all(
            row[f"n_{kind}"] == ",".join(base_spans).count(kind) for kind in KINDS[:4]
        )
        assert re.search(r"\d\d", text) or not row["spans"]


def test_handles_edge_case_rows(awkward_docs, no_docs, tagger):
    assert collect_column(find_pii(awkward_docs, tagger), "spans") == [[]] * len(
        EDGE_CASE_ROWS
    )
    redacted_df = redact_pii(awkward_docs, tagger)
    assert redacted_df.dtypes == awkward_docs.dtypes
    assert_same_rows(collect_tuples(redacted_df), collect_tuples(awkward_docs))
    assert find_pii(no_docs, tagger).isEmpty()
