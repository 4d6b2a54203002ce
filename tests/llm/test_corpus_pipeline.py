"""Tests for the corpus pipeline. The documents, benchmark item and email address are synthetic."""

from random import Random

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from cardloom.llm.corpus import TABLE_SCHEMAS
from cardloom.runtime.scratch import materialize
from tests.llm.samples import generate_prose
from tests.support import make_arrow_table, collect_column, collect_dicts

BENCHMARK_ITEM = generate_prose(Random(7), 30)


@pytest.fixture
def corpus_dir(tmp_path):
    items = make_arrow_table(
        TABLE_SCHEMAS["benchmark"], [{"item_id": 1, "text": BENCHMARK_ITEM}, {}]
    )
    pq.write_table(items, tmp_path / "benchmark.parquet")
    return tmp_path


def iter_stage_results(spark, docs, corpus_dir):
    for _, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, str(corpus_dir)))
        yield docs


def test_each_stage_transforms_previous_stage_output(spark, corpus_dir, monkeypatch):
    rng = Random(0)
    clean_texts = [generate_prose(rng, 150) for _ in range(80)]
    texts = {
        **dict(enumerate(clean_texts, start=10)),
        1: clean_texts[0].upper(),
        2: "too short",
        100: f"{clean_texts[1]} and more",
        101: f"{generate_prose(rng, 80)} {BENCHMARK_ITEM} {generate_prose(rng, 80)}",
        102: f"Write to jo.doe@example.org {generate_prose(rng, 150)}",
    }
    rows = [
        {"doc_id": doc_id, "text": text, "n_chars": len(text)}
        for doc_id, text in texts.items()
    ]
    pq.write_table(
        make_arrow_table(TABLE_SCHEMAS["documents"], rows),
        corpus_dir / "documents.parquet",
    )
    stage_outputs = []

    def materialize_and_capture(docs):
        stage_outputs.append(materialize(docs))
        return stage_outputs[-1]

    monkeypatch.setattr(corpus_pipeline, "materialize", materialize_and_capture)
    assert corpus_pipeline.run(spark, str(corpus_dir)) is stage_outputs[-1]
    dropped_ids = [
        sorted(texts.keys() - collect_column(docs, "doc_id")) for docs in stage_outputs
    ]
    assert dropped_ids == [[1, 2], [1, 2, 100], *[[1, 2, 100, 101]] * 3]
    for row in collect_dicts(stage_outputs[3]):
        expected = texts[row["doc_id"]].replace("jo.doe@example.org", "<EMAIL>")
        assert (row["text"], row["n_chars"]) == (expected, len(expected))


def test_all_stages_handle_edge_case_rows(spark, awkward_docs, corpus_dir):
    *filtered, packed = iter_stage_results(spark, awkward_docs, corpus_dir)
    assert all(docs.dtypes == awkward_docs.dtypes for docs in filtered)
    assert collect_column(packed.filter("start = 0"), "doc_id", "doc_id") == [
        None,
        4,
        5,
        5,
    ]


def test_all_stages_handle_empty_input(spark, no_docs, corpus_dir):
    assert all(
        docs.isEmpty() for docs in iter_stage_results(spark, no_docs, corpus_dir)
    )
