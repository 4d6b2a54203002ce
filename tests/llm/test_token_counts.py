import json
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from cardloom.llm import queries
from cardloom.llm.bpe import bytes_to_unicode, resolve_tokenizer_path
from cardloom.llm.token_counts import (
    TokenCounter,
    count_tokens,
    find_single_token_strings,
)
from tests.llm.samples import EDGE_CASE_ROWS, batch, generate_edge_case_texts
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    stored_rows,
    collect_tuples,
)

TOKENIZER_PATH = resolve_tokenizer_path(queries.COUNTING_TOKENIZER)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(TOKENIZER_PATH)


def sizes(tokenizer, text):
    return len(text.encode()), len(tokenizer.encode(text, add_special_tokens=False).ids)


def counted(tokenizer, texts):
    counter = TokenCounter(tokenizer.to_str(), find_single_token_strings(tokenizer))
    return [tuple(row.values()) for row in counter.count(batch(texts)).to_pylist()]


def test_counts_match_reference_tokenizer_on_edge_cases(library):
    unicode_texts = [f"a{chr(n)} {chr(n)}1 {chr(n) * 2}'s" for n in range(1, 0xD800, 7)]
    texts = [
        *generate_edge_case_texts(5000),
        *unicode_texts,
        "ab" * 500,
        " " * 100 + "x",
    ]
    assert counted(library, texts) == [sizes(library, text) for text in texts]


def test_single_token_fast_path_excludes_tokens_unreachable_by_merges():
    tokenizer_config = json.loads(Path(TOKENIZER_PATH).read_text())
    tokens = [*bytes_to_unicode(bytes(range(256))), "bc", "ab", "abc"]
    tokenizer_config["added_tokens"] = []
    tokenizer_config["model"]["vocab"] = {
        token: token_id for token_id, token in enumerate(tokens)
    }
    tokenizer_config["model"]["merges"] = [["b", "c"], ["a", "b"], ["ab", "c"]]
    tokenizer = Tokenizer.from_str(json.dumps(tokenizer_config))
    assert {b"ab", b"bc", b"abc"}.intersection(
        find_single_token_strings(tokenizer)
    ) == {b"ab", b"bc"}
    assert counted(tokenizer, ["abc", "ab"]) == [(3, 2), (2, 1)]


def test_query_counts_tokens_for_every_document_without_shuffle(
    spark, data_dir, library
):
    result = queries.document_token_counts(spark, data_dir)
    rows = [
        (d["doc_id"], *sizes(library, d["text"]))
        for d in stored_rows(data_dir, "documents")
    ]
    assert_same_rows(collect_tuples(result), [(*row, row[2] > 512) for row in rows])
    assert "Exchange" not in get_physical_plan(result)


def test_handles_edge_case_rows(awkward_docs, no_docs, library):
    result = count_tokens(awkward_docs, TOKENIZER_PATH)
    assert result.columns == [*awkward_docs.columns, "n_bytes"]
    expected = [
        (row["doc_id"], *sizes(library, row["text"] or "")) for row in EDGE_CASE_ROWS
    ]
    assert_same_rows(
        collect_tuples(result.select("doc_id", "n_bytes", "n_tokens")), expected
    )
    assert count_tokens(no_docs, TOKENIZER_PATH).isEmpty()


def test_rejects_nonstandard_pre_tokenizer(no_docs):
    with pytest.raises(ValueError, match="standard split"):
        count_tokens(no_docs, resolve_tokenizer_path(queries.PACKING_TOKENIZER))
