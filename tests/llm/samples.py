"""Synthetic text generators, and edge-case rows that every operator must handle."""

from random import Random

import pyarrow as pa
from pyspark.sql import functions as F

from cardloom.llm.corpus import TABLE_SCHEMAS
from tests.support import make_df

SYLLABLES = [consonant + vowel for consonant in "bdfgkmnprstv" for vowel in "aeiou"]

# Names that the operators use for output or intermediate columns.
CLASHING_COLUMNS = (
    *(
        "score",
        "kept",
        "matches",
        "contaminated",
        "spans",
        "n_tokens",
        "n_words",
        "lang_pred",
    ),
    *(
        "distance",
        "key",
        "norm",
        "row",
        "count",
        "shard",
        "place",
        "linked",
        "digest",
        "value",
    ),
    *("in_target", "family", "bytes", "turns", "size", "other_0", "a.b"),
)

# Edge cases for text splitting, case conversion and normalization.
EDGE_CASE_FRAGMENTS = [
    *"abZ  \n\t\r'1.,!<#é😀中ßİΣ",
    *("s", "re", "ll", "\x00", "\x1c", "\x85", "\u00a0", "\u0301", "\u0338", "\u2003"),
    *("<|endoftext|>", "<|startoftext|>"),
]


def words(rng: Random, count: int) -> list[str]:
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def generate_prose(rng: Random, num_words: int) -> str:
    """Generate text with about nine words per sentence and a few sentences per line."""
    text, starts_sentence = "", True
    for word in words(rng, num_words):
        ends_sentence = rng.random() < 1 / 9
        text += word.title() if starts_sentence else word
        text += rng.choice([". ", ". ", ".\n"]) if ends_sentence else " "
        starts_sentence = ends_sentence
    return text.strip()


def apply_random_edits(rng: Random, original: list[str], num_edits: int) -> list[str]:
    edited = list(original)
    for index in rng.sample(range(len(edited)), num_edits):
        edited[index] = "".join(rng.choices(SYLLABLES, k=3))
    return edited


def generate_edge_case_texts(count: int, longest: int = 14) -> list[str]:
    rng = Random(count)
    return [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randrange(longest)))
        for _ in range(count)
    ]


def documents(spark, rows):
    """Build a documents DataFrame from texts or dicts. `doc_id` defaults to the 0-based row index."""
    records = [row if isinstance(row, dict) else {"text": row} for row in rows]
    return make_df(
        spark,
        TABLE_SCHEMAS["documents"],
        [{"doc_id": i, **record} for i, record in enumerate(records)],
    )


def batch(texts) -> pa.StringArray:
    """Return the texts as a sliced Arrow array with a non-zero offset."""
    return pa.array(["skipped", *texts], pa.string())[1:]


def _build_edge_case_rows() -> list[dict]:
    rng = Random(1)
    defaults = {"lang": "xx", "source": "web"}
    duplicate_row = {"doc_id": 5, "text": generate_prose(rng, 60), **defaults}
    return [
        {"doc_id": 1, "text": None, **defaults},
        {"doc_id": 2, "text": "", "lang": "xx"},
        {"doc_id": 3, "text": " \n\t", "source": "web"},
        {"doc_id": 4, "text": generate_prose(rng, 200_000), **defaults},
        duplicate_row,
        duplicate_row,
        {"doc_id": 5, "text": generate_prose(rng, 50)},
        {"doc_id": None, "text": generate_prose(rng, 40), **defaults},
        {"doc_id": None, "text": None},
        {"doc_id": -(2**63), "text": "x" * 20_000, **defaults},
        {"doc_id": 2**63 - 1, "text": duplicate_row["text"], **defaults},
    ]


EDGE_CASE_ROWS = _build_edge_case_rows()


def with_clashing_columns(df):
    return df.withColumns(dict.fromkeys(CLASHING_COLUMNS, F.expr("map('any', 1)")))
