"""Tests for document quality filtering. All low-quality texts are synthetic."""

from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cardloom.llm import queries, robust_covariance
from cardloom.llm.quality import assess_quality, drop_low_quality, with_statistics
from cardloom.llm.robust_covariance import (
    CovarianceEstimate,
    fit_block_mcd,
    fit_mcd,
    mahalanobis_distance,
)
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    documents,
    generate_prose,
    generate_edge_case_texts,
)
from tests.support import (
    assert_same_rows,
    collect_column,
    collect_dicts,
    stored_rows,
    collect_tuples,
)

BASE_METRICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
COVARIANCE = np.array([[400.0, 300.0, 0.0], [300.0, 400.0, 0.0], [0.0, 0.0, 100.0]])


def base_statistics(text):
    words = text.encode().split()
    lines = [line for line in text.encode().split(b"\n") if line.split()]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + n for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for n in range(8)
    }
    n_chars, n_symbols = len(b"".join(words).decode()), sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        n_chars,
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


@pytest.fixture(scope="module")
def vectors():
    """Return Gaussian inliers followed by a tight outlier cluster (25% of all vectors)."""
    rng = np.random.default_rng(0)
    inliers = rng.multivariate_normal([0, 0, 0], COVARIANCE, 6000)
    return np.concatenate([inliers, rng.normal([60, -60, 0], 8, (2000, 3))])


def test_statistics_match_reference_implementation(spark):
    rng = Random(0)
    repetitive_texts = [
        "".join(rng.choices(["a ", "a ", "b\n", " \n", "a\r\n"], k=n))
        for n in range(150)
    ]
    texts = [
        *generate_edge_case_texts(300, longest=40),
        *repetitive_texts,
        *repetitive_texts,
        "a " * 8,
        "a " * 9,
    ]
    result = (
        with_statistics(documents(spark, texts)).orderBy("doc_id").select(*BASE_METRICS)
    )
    assert collect_tuples(result) == list(map(base_statistics, texts))


def test_mcd_estimate_is_robust_to_outlier_cluster(vectors):
    estimate = fit_block_mcd(vectors, support=0.6)
    distances = np.sqrt(estimate.squared_distances(vectors))
    assert (
        np.abs(estimate.center).max() < 2
        and distances[:6000].max() < distances[6000:].min()
    )
    whitening = fit_block_mcd(vectors[:6000], support=0.6).whitening.reshape(3, 3)
    assert np.linalg.inv(whitening.T @ whitening) == pytest.approx(COVARIANCE, abs=40)


def test_multi_block_mcd_approximates_single_block_estimate(
    spark, vectors, monkeypatch
):
    monkeypatch.setattr(robust_covariance, "BLOCK_VECTORS", 200)
    duplicates = np.tile([99.0, 99.0, 99.0], (9000, 1))
    groups = [0] * (len(vectors) + len(duplicates)) + [1] * 49 + [2] * 60
    rows = [*vectors, *duplicates, *vectors[:49], *duplicates[:60]]
    vectors_df = spark.createDataFrame(pa.table({"group": groups, "vector": rows}))
    estimates = fit_mcd(vectors_df, dimensions=3, support=0.6, min_vectors=50)

    [(group, center, whitening)] = collect_tuples(estimates)
    distances = np.sqrt(
        CovarianceEstimate(center, whitening, 0).squared_distances(vectors)
    )
    single_block_distances = np.sqrt(
        fit_block_mcd(vectors, 0.6).squared_distances(vectors)
    )
    assert group == 0 and distances == pytest.approx(
        single_block_distances, rel=0.1, abs=0.1
    )
    distance = mahalanobis_distance(
        F.lit(vectors[0]), F.col("center"), F.col("whitening")
    )
    assert estimates.select(distance).first()[0] == pytest.approx(distances[0])


def test_outliers_are_detected_per_source(spark):
    rng = Random(1)

    def make_rows(count, source, transform=str, lang="xx"):
        texts = [
            transform(generate_prose(rng, rng.randint(30, 300))) for _ in range(count)
        ]
        return [{"lang": lang, "source": source, "text": text} for text in texts]

    def repeat_words(text):
        return " ".join(word for word in text.split() for _ in range(3))

    small_group_rows = [*make_rows(2, None), *make_rows(2, "a", lang="b")]
    inliers = [
        *make_rows(400, "web"),
        *make_rows(80, "telex", str.upper),
        *small_group_rows,
    ]
    outliers = [
        *make_rows(9, "web", str.upper),
        *make_rows(9, "web", lambda text: text.replace(" ", " | ")),
        *make_rows(9, "web", repeat_words),
        *make_rows(3, "telex"),
        *make_rows(1, None, str.upper),
        *make_rows(1, "a", str.upper, lang="b"),
    ]
    result = assess_quality(documents(spark, inliers + outliers))
    assert not any(collect_column(result, "base_failed"))
    assert collect_column(result, "kept", "doc_id") == [True] * len(inliers) + [
        False
    ] * len(outliers)


def test_query_matches_reference_statistics_and_labels(spark, data_dir):
    rows_by_id = {
        row["doc_id"]: row
        for row in collect_dicts(queries.document_quality(spark, data_dir))
    }
    for doc in stored_rows(data_dir, "documents"):
        row, expected = rows_by_id[doc["doc_id"]], base_statistics(doc["text"])
        assert tuple(row[name] for name in BASE_METRICS) == expected
        assert row["base_failed"] == (
            expected[0] < 20 or 100 * expected[4] > 30 * expected[0]
        )
        assert not (row["base_failed"] and row["kept"])
    labelled = [
        (rows_by_id[r["doc_id"]], r["quality"]) for r in stored_rows(data_dir, "labels")
    ]
    correct = [
        row["kept"] == quality for row, quality in labelled if not row["base_failed"]
    ]
    assert sum(correct) >= 0.99 * len(correct)


def test_handles_edge_case_rows(awkward_docs, no_docs):
    result = assess_quality(awkward_docs).select("doc_id", *BASE_METRICS, "distance")
    expected = [
        (r["doc_id"], *base_statistics(r["text"] or ""), None) for r in EDGE_CASE_ROWS
    ]
    assert_same_rows(collect_tuples(result), expected)
    filtered_df = drop_low_quality(awkward_docs)
    assert filtered_df.schema == awkward_docs.schema
    assert collect_column(filtered_df, "doc_id", "doc_id") == [
        None,
        4,
        5,
        5,
        5,
        2**63 - 1,
    ]
    assert assess_quality(no_docs).isEmpty()
