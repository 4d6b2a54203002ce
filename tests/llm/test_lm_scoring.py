import math
import re
from collections import Counter
from random import Random
from statistics import fmean

import pytest
from pyspark.sql import functions as F

from cardloom.llm import lm_scoring, queries
from cardloom.llm.lm_scoring import NgramConfig, cross_entropy_difference
from cardloom.llm.ngram_counts import number_keys
from tests.llm.samples import EDGE_CASE_ROWS, documents, generate_prose
from tests.support import (
    assert_same_rows,
    collect_column,
    collect_dicts,
    stored_rows,
    collect_tuples,
)


def compute_reference_losses(texts, in_target, config):
    """Yield leave-one-out losses, refitting the target and background models for each text."""
    tokens = [re.findall(r"[^\W_]+|[^\w\s]+", text) for text in texts]
    target_counts = Counter(
        t for row, is_target in zip(tokens, in_target) if is_target for t in row
    )
    vocab = {
        token for token, count in target_counts.items() if count >= config.min_count
    }
    start_tokens = ["<start>"] * (config.order - 1)
    padded = [
        [*start_tokens, *(t if t in vocab else "<rare>" for t in row), "<end>"]
        for row in tokens
    ]
    ngrams_by_doc = [
        list(zip(*(row[n:] for n in range(config.order)))) for row in padded
    ]

    def compute_loss(doc_ngrams, train_ngrams, target_size):
        ngram_counts = Counter(
            ngram[n:] for ngram in train_ngrams for n in range(config.order)
        )
        context_counts = Counter(
            ngram[n:-1] for ngram in train_ngrams for n in range(config.order)
        )
        scale = target_size / len(train_ngrams)
        token_losses = []
        for ngram in doc_ngrams:
            prob = (scale * ngram_counts[ngram[-1:]] + 1) / (
                target_size + len(vocab) + 2
            )
            for n in range(2, config.order + 1):
                prob = scale * ngram_counts[ngram[-n:]] + config.prior * prob
                prob /= scale * context_counts[ngram[-n:-1]] + config.prior
            token_losses.append(-math.log2(prob))
        return fmean(token_losses)

    for doc_id, doc_ngrams in enumerate(ngrams_by_doc):
        train_ids = [n for n in range(len(texts)) if n != doc_id]
        background = [ngram for n in train_ids for ngram in ngrams_by_doc[n]]
        target = [
            ngram for n in train_ids if in_target[n] for ngram in ngrams_by_doc[n]
        ]
        losses = [
            compute_loss(doc_ngrams, train_ngrams, len(target))
            for train_ngrams in (target, background)
        ]
        yield doc_id, len(doc_ngrams), *losses, losses[0] - losses[1]


@pytest.mark.parametrize("order", [1, 2, 3])
def test_losses_match_reference_implementation(spark, order):
    rng = Random(order)
    short_texts = [
        " ".join(rng.choices(["a", "b", "c,", "é!!"], k=n)) for n in range(25)
    ]
    texts = [
        *short_texts,
        *short_texts[:9],
        *[generate_prose(rng, 40) for _ in range(15)],
    ]
    config = NgramConfig(order, prior=3.0)
    docs = documents(spark, texts).repartition(4)
    result = cross_entropy_difference(docs, F.col("doc_id") % 3 == 0, config)
    in_target = [doc_id % 3 == 0 for doc_id in range(len(texts))]
    assert_same_rows(
        collect_tuples(result), list(compute_reference_losses(texts, in_target, config))
    )


def test_trigram_keys_do_not_collide_for_large_token_ids(spark):
    tokens = [f"w{i}" for i in range(60_000)]
    texts = [" ".join(tokens), " ".join(tokens[::-1]), " ".join(tokens[:40_000])]
    config = NgramConfig(order=3, min_count=1)
    result = cross_entropy_difference(
        documents(spark, texts), F.col("doc_id") < 2, config
    )
    assert_same_rows(
        collect_tuples(result),
        list(compute_reference_losses(texts, [True, True, False], config)),
    )


def test_vocabulary_includes_every_token_meeting_min_count(spark):
    tokens = [f"w{i}" for i in range(70_000)]
    texts = [
        " ".join(tokens),
        " ".join(tokens[::-1]),
        " ".join(tokens[:9000]),
        "unheard of",
    ]
    docs = documents(spark, texts).repartition(3)
    result = cross_entropy_difference(docs, F.col("doc_id") < 2)
    expected = compute_reference_losses(
        texts, [True, True, False, False], NgramConfig()
    )
    assert_same_rows(collect_tuples(result), list(expected))


@pytest.mark.parametrize("bound", [1 << 22, 1 << 40])
def test_losses_match_reference_when_ids_are_too_large_to_pack(
    spark, monkeypatch, bound
):
    monkeypatch.setattr(
        lm_scoring,
        "number_keys",
        lambda *args: number_keys(*args)._replace(bound=bound),
    )
    rng = Random(4)
    config = NgramConfig(order=3, prior=3.0)
    texts = [" ".join(rng.choices("abcdef", k=n)) for n in range(30)]
    docs = documents(spark, texts).repartition(4)
    result = cross_entropy_difference(docs, F.col("doc_id") % 2 == 0, config)
    assert_same_rows(
        collect_tuples(result),
        list(compute_reference_losses(texts, [True, False] * 15, config)),
    )


def test_scores_partitions_containing_only_blank_text(spark):
    texts = ["a b a", "b a b", "", " "]
    docs = documents(spark, texts).repartitionById(4, F.col("doc_id").cast("int"))
    result = cross_entropy_difference(docs, F.lit(True))
    assert_same_rows(
        collect_tuples(result),
        list(compute_reference_losses(texts, [True] * 4, NgramConfig())),
    )


def test_query_ranks_high_quality_documents_first(spark, data_dir):
    scores = dict(
        collect_tuples(
            queries.cross_entropy_scores(spark, data_dir).select("doc_id", "score")
        )
    )
    labels = stored_rows(data_dir, "labels")
    bad_scores, good_scores = (
        [scores[row["doc_id"]] for row in labels if row["quality"] == n] for n in (0, 1)
    )
    assert len(scores) == len(stored_rows(data_dir, "documents"))
    assert fmean(good < bad for good in good_scores for bad in bad_scores) > 0.85


def test_handles_edge_case_rows(awkward_docs, no_docs):
    rows = collect_dicts(
        cross_entropy_difference(awkward_docs, F.col("lang") == "xx"), "n_tokens"
    )
    assert Counter(row["doc_id"] for row in rows) == Counter(
        r["doc_id"] for r in EDGE_CASE_ROWS
    )
    assert [row["n_tokens"] for row in rows[:5]] == [1, 1, 1, 1, 2] and rows[-1][
        "n_tokens"
    ] > 2e5
    assert all(math.isfinite(row["score"]) for row in rows)
    assert set(
        collect_column(cross_entropy_difference(awkward_docs, F.lit(False)), "score")
    ) == {0}
    assert cross_entropy_difference(no_docs, F.lit(True)).isEmpty()


def test_config_rejects_order_too_large_for_ngram_key():
    with pytest.raises(ValueError):
        NgramConfig(order=4)
