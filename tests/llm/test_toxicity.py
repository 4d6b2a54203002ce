"""Tests for toxicity scoring. The toxic terms and their obfuscated spellings are synthetic."""

from collections import Counter
from random import Random

import pytest

from cardloom.llm import queries
from cardloom.llm.folding import fold_texts
from cardloom.llm.lexicon_learning import learn_lexicon
from cardloom.llm.toxicity import Lexicon, logistic, score_toxicity
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    batch,
    generate_prose,
    generate_edge_case_texts,
    with_clashing_columns,
)
from tests.support import collect_column, collect_dicts, make_df, stored_rows

LEXICON = Lexicon(
    {"idiot": 8, "trash": 6, "dolt*": 3, "doltish": 1, "shut up": 4},
    exceptions=["trash can", "take out the trash", "dolton"],
)


def terms(text, lexicon=LEXICON):
    [normalized] = fold_texts(batch([text]))
    return [term for _, term in sorted(lexicon.matches(normalized))]


def make_examples_df(spark, examples):
    rows = [{"text": text, "toxic": toxic} for text, toxic in examples]
    return with_clashing_columns(
        make_df(spark, {"text": "string", "toxic": "int"}, rows)
    )


@pytest.mark.parametrize(
    "spelling",
    [
        "IDIOT!!",
        "1d10t",
        "!diot$$$",
        "\u0456d\u0456\u043et",
        "ｉｄｉｏｔ",
        "𝐢𝐝𝐢𝐨𝐭",
        "íd\u200bio\u0308t",
    ],
)
def test_obfuscated_spellings_are_normalized(spelling):
    assert terms(f"You, {spelling}.") == ["idiot"]


def test_normalization_preserves_numbers_and_is_independent_of_batching():
    assert fold_texts(batch(["1337  h4x,\n$5", "", "..."])) == [
        " 1337 hax 5 ",
        " ",
        " ",
    ]
    texts = generate_edge_case_texts(300)
    assert fold_texts(batch(texts)) == [fold_texts(batch([text]))[0] for text in texts]


def test_terms_match_whole_words_and_prefer_longest_match():
    assert terms("idiot idiot idiotic anidiot") == ["idiot", "idiot"]
    assert terms("dolts, doltish; SHUT\n up") == ["dolt*", "doltish", "shut up"]


def test_exceptions_suppress_only_matches_within_their_span():
    assert terms("Dolton, take out the trash to the tr4sh can") == []
    assert terms("trash trash can trash cannot") == ["trash", "trash"]


def test_score_normalizes_summed_weights_by_text_length():
    texts = ["idiot trash" + " word" * 98, "idiot trash" + " word" * 898, ""]
    scores = LEXICON.score(batch(texts)).field("score").to_pylist()
    assert scores == pytest.approx(
        [logistic(-3 + 14 / 2), logistic(-3 + 14 / 10), logistic(-3)]
    )


def test_learns_terms_stems_and_exceptions_from_deduplicated_examples(spark):
    rng = Random(0)

    def embed_in_prose(words):
        return f"{generate_prose(rng, 30)} {words} {generate_prose(rng, 30)}"

    duplicated_text = embed_in_prose("zorch bystander")
    examples = [
        *[(embed_in_prose("zorch"), 1) for _ in range(60)],
        *[(embed_in_prose(f"xwy{generate_prose(rng, 1)}"), 1) for _ in range(60)],
        *[(f"{duplicated_text} {i}", 1) for i in range(60)],
        *[(embed_in_prose("zorch pudding"), 0) for _ in range(6)],
        *[(embed_in_prose(""), 0) for _ in range(600)],
        *[(None, 1), ("zorch", None), ("zorch", 7), ("", 0)],
    ]
    lexicon = learn_lexicon(make_examples_df(spark, examples))
    texts = [
        embed_in_prose(words)
        for words in ("Z0RCH", "xwyunseen", "zorch pudding", "bystander")
    ]
    scores = lexicon.score(batch(texts)).field("score").to_pylist()
    assert [score >= 0.3 for score in scores] == [True, True, False, False]
    assert terms("zorba zorchard", lexicon) == []


def test_toxicity_query_is_accurate_on_held_out_documents(spark, large_data_dir):
    labels = {
        row["doc_id"]: row["toxic"] for row in stored_rows(large_data_dir, "labels")
    }
    rows = collect_dicts(queries.toxicity_scores(spark, large_data_dir))
    assert all(
        0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.3) for r in rows
    )
    confusion = Counter(
        (labels.get(r["doc_id"]), r["predicted"]) for r in rows if r["held_out"]
    )
    assert confusion[1, 1] >= 9 * max(confusion[1, 0], confusion[0, 1], 1)


def test_handles_edge_case_rows_and_empty_inputs(spark, awkward_docs, no_docs):
    trailing_phrase = " ".join(EDGE_CASE_ROWS[3]["text"].split()[-6:])
    scored_df = score_toxicity(awkward_docs, Lexicon({trailing_phrase: 1.0}))
    assert scored_df.columns == [*awkward_docs.columns, "n_hits"]
    assert collect_column(scored_df, "n_hits", "doc_id") == [0] * 6 + [1] + [0] * 4
    for examples in ([], [("only harmless", 0)]):
        lexicon = learn_lexicon(make_examples_df(spark, examples))
        assert not lexicon.weights
        assert max(collect_column(score_toxicity(awkward_docs, lexicon), "score")) < 0.1
    assert score_toxicity(no_docs, LEXICON).isEmpty()
