from collections import Counter
from random import Random

import pytest
import regex

from cardloom.llm import queries
from cardloom.llm.arrays import GOLDEN_RATIO_64
from cardloom.llm.language_id import fit_profiles, identify_language
from tests.llm.samples import EDGE_CASE_ROWS, documents, generate_prose
from tests.support import collect_column, collect_dicts, stored_rows, collect_tuples


def hash_ngram(ngram):
    value = 0
    for char in ngram:
        value = (value + ord(char) + 1) * int(GOLDEN_RATIO_64) % 2**64
    return value >> 32


def make_labelled_documents(spark, texts_by_lang):
    return documents(
        spark, [{"lang": lang, "text": text} for lang, text in texts_by_lang.items()]
    )


def profile(text, size):
    padded = [f"\0{word}\0" for word in regex.findall(r"[\p{L}\p{M}]+", text.lower())]
    ngram_counts = Counter(
        word[i : i + n]
        for word in padded
        for n in range(1, 5)
        for i in range(len(word) - n + 1)
    )
    del ngram_counts["\0"]
    ranked = sorted(
        ngram_counts, key=lambda ngram: (-ngram_counts[ngram], hash_ngram(ngram))
    )
    return {ngram: rank for rank, ngram in enumerate(ranked[:size])}


def test_scores_match_reference_out_of_place_distance(spark):
    rng = Random(0)
    char_maps = {
        "aa": {},
        "bb": str.maketrans("ae", "äy"),
        "cc": str.maketrans("kmo", "ждо"),
    }
    train_texts = {
        lang: generate_prose(rng, 800).translate(table)
        for lang, table in char_maps.items()
    }
    texts = [
        generate_prose(rng, n).translate(table)
        for table in char_maps.values()
        for n in (1, 7, 300)
    ]
    model = fit_profiles(make_labelled_documents(spark, train_texts), 400)
    result = identify_language(documents(spark, texts), model, document_grams=50)

    profiles = {lang: profile(text, 400) for lang, text in train_texts.items()}
    for row in collect_dicts(result):
        doc_profile = profile(row["text"], 50)
        distance, lang = min(
            (
                sum(
                    abs(ranks[g] - rank) if g in ranks else 400
                    for g, rank in doc_profile.items()
                ),
                lang,
            )
            for lang, ranks in profiles.items()
        )
        assert row["lang_pred"] == lang
        assert row["score"] == pytest.approx(1 - distance / (400 * len(doc_profile)))


def test_query_is_accurate_on_held_out_documents(spark, data_dir):
    labels = {row["doc_id"]: row["lang"] for row in stored_rows(data_dir, "documents")}
    rows = collect_dicts(queries.document_languages(spark, data_dir))
    correct = [
        row["lang_pred"] == labels[row["doc_id"]] for row in rows if row["held_out"]
    ]
    assert len(rows) == len(labels) and all(0 <= row["score"] <= 1 for row in rows)
    assert 0.15 < len(correct) / len(rows) < 0.25 and sum(correct) >= 0.98 * len(
        correct
    )


def test_handles_ties_non_alphabetic_text_and_mixed_languages(spark):
    train_texts = {
        "b": "same",
        "a": "same",
        "c": "ülü",
        None: "ülü ülü",
        "digits": "12",
    }
    model = fit_profiles(make_labelled_documents(spark, train_texts))
    docs = documents(spark, ["same", "12 \u0301!", "中", "same " * 500 + "ülü " * 5000])
    assert model.languages == ["a", "b", "c"]
    result = identify_language(docs, model, document_grams=8)
    assert collect_column(result, "lang_pred", "doc_id") == ["a", "und", "a", "c"]


def test_handles_edge_case_rows(awkward_docs, no_docs):
    model = fit_profiles(awkward_docs)
    rows = collect_dicts(identify_language(awkward_docs, model))
    assert len(rows) == len(EDGE_CASE_ROWS) and list(rows[0]) == awkward_docs.columns
    for row in rows:
        assert row["lang_pred"] == ("xx" if (row["text"] or "").strip() else "und")
    empty_model_result = identify_language(awkward_docs, fit_profiles(no_docs))
    assert set(collect_tuples(empty_model_result.select("lang_pred", "score"))) == {
        ("und", 0.0)
    }
    assert identify_language(no_docs, model).isEmpty()
