"""Train the PII tagger from labelled spans, or from synthetic examples when there are no labels.

Synthetic PII values are inserted into corpus passages. They cover many more formats than the
patterns match, and are mixed with hard negatives such as dates, prices and version numbers.
"""

import random
import re
import string
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardloom.llm.bilstm_crf import Tagger, encode_code_points, train_tagger
from cardloom.llm.bounds import bounded_sample
from cardloom.llm.pii_patterns import PATTERNS, Span
from cardloom.llm.window_tagging import MARGIN, PADDING

KINDS = (*PATTERNS, "secret")

type Example = tuple[str, Sequence[Span]]

# Template placeholders: # is a digit, {w} a word and {b} an integer from 0 to 255. {x8}, {a8} and
# {r8} are eight hex characters, eight alphanumeric characters and one letter repeated eight times.
_PII_TEMPLATES = {
    "email": (
        "{w}@{w}.com",
        "{w}.{w}@{w}.org",
        "{w}_{w}##@{w}-{w}.de",
        "{w}.##@{w}#.{w}.com",
        "{w}+{w}@{w}.co.uk",
        "{w}[at]{w}.net",
        "{w}.{w}(at){w}(dot)com",
    ),
    "ip": (
        "{b}.{b}.{b}.{b}",
        "{b}.{b}.{b}.{b}",
        "{b}[.]{b}[.]{b}[.]{b}",
        "{x4}:" * 7 + "{x4}",
    ),
    "card": (
        "#" * 16,
        "#" * 15,
        "#### #### #### ####",
        "####-####-####-####",
        "#### ###### #####",
    ),
    "phone": (
        "+# (###) ###-####",
        "+## ### #######",
        "+## # ## ## ## ##",
        "+###########",
        "(###) ###-####",
        "###-###-####",
    ),
    "secret": (
        "{x20}",
        "{x32}",
        "{x40}",
        "{x64}",
        "{a20}",
        "{a40}",
        "sk-{a32}",
        "ghp_{a36}",
    ),
}
_NON_PII_TEMPLATES = (
    *(
        "#",
        "##",
        "{b}",
        "19##",
        "20##",
        "#####",
        "#######",
        "#,###",
        "#,###,###",
        "##%",
        "$##.##",
    ),
    *(
        "#.#",
        "#.#.",
        "v#.##.#",
        "20##-0#-##",
        "##/##/20##",
        "##.##.20##",
        "##:##",
        "##:##:##",
    ),
    *(
        "(20##)",
        "[##]",
        "19##-20##",
        "##-##",
        "+#",
        "+##",
        "{w}#",
        "{w}-##",
        "{w} = #",
        "{w}_{w}",
    ),
    *(
        "@{w}",
        "{w}.com",
        "https://www.{w}.org/{w}/##",
        "({w})",
        '"{w}"',
        "{w}{w}{w}{w}",
        "{w}/{w}",
    ),
    *("{w}-{w}", "{w}" * 16, "{r100}", "-" * 40),
)
_CONTEXT_AFFIXES = (
    *[("", "")] * 6,
    *[("", "."), ("", ","), ("", "!"), ("<", ">"), ('= "', '"'), (": ", ";")],
)
_PASSAGE_BYTES, _LABELLED_CHARS = 400, 160
_TRAINING_WINDOW, _WINDOWS_PER_BATCH = 80, 64


class PiiTagger(NamedTuple):
    """A trained network and its PII kinds. Tag i + 1 maps to `kinds[i]`; `KINDS` come first."""

    network: Tagger
    kinds: tuple[str, ...]


def fit_pii_tagger(
    docs: DataFrame, max_passages: int = 4000, num_examples: int = 8000
) -> PiiTagger:
    """Train on synthetic PII inserted into at most `max_passages` passages, one per document."""
    text_bytes = F.col("text").cast("binary")
    start = F.pmod(
        F.xxhash64(text_bytes),
        F.greatest(F.length(text_bytes) - _PASSAGE_BYTES, F.lit(1)),
    )
    passages_df = docs.select(
        F.substr(text_bytes, start + 1, F.lit(_PASSAGE_BYTES)).alias("passage")
    ).dropna()
    sample = bounded_sample(passages_df, max_passages).collect()
    passages = [row.passage.decode(errors="ignore") for row in sample]
    return train_on_spans(generate_synthetic_examples(passages, num_examples))


def fit_on_labels(
    labelled_df: DataFrame, max_passages: int = 8000, steps: int = 400
) -> PiiTagger:
    """Train on rows of `text` and labelled `spans` (kind, start, end), such as names or addresses.

    Samples at most `max_passages` passages, half around spans and half at pseudorandom offsets.
    Rows with null `text` or `spans`, spans with a null field, and other columns are ignored.
    Duplicate rows count once. If there are no spans, the resulting tagger detects nothing.
    """
    valid_df = labelled_df.select("text", "spans").dropna()
    span_offset = F.explode(
        F.transform("spans.start", lambda start: start - _LABELLED_CHARS // 3)
    )
    random_offset = F.pmod(
        F.xxhash64("text"), F.greatest(F.length("text") - _LABELLED_CHARS, F.lit(1))
    )
    examples = [
        (passage, [Span(*span) for span in spans])
        for offset in (span_offset, random_offset)
        for passage, spans in bounded_sample(
            _extract_passages(valid_df, offset), max_passages // 2
        ).collect()
    ]
    return train_on_spans(examples, steps)


def train_on_spans(examples: Iterable[Example], steps: int = 400) -> PiiTagger:
    """Train on fully labelled texts, including any span kinds that are not in `KINDS`."""
    examples = list(examples) or [("", [])]
    labels = {kind for _, spans in examples for kind, _, _ in spans}
    kinds = (*KINDS, *sorted(labels.difference(KINDS)))
    texts, tags = [], []
    for index, (text, spans) in enumerate(examples):
        texts.append(text + chr(PADDING) * (1 if index % 4 else MARGIN))
        tags.append(np.zeros(len(texts[-1]), np.uint8))
        for kind, start, end in spans:
            tags[-1][start:end] = 1 + kinds.index(kind)
    symbols = encode_code_points(
        np.frombuffer("".join(texts).encode("utf-32-le"), "<u4")
    )
    targets = np.concatenate(tags)
    rng = np.random.default_rng(0)

    def generate_batches() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        while True:
            starts = rng.integers(len(targets), size=_WINDOWS_PER_BATCH)
            positions = (starts + np.arange(_TRAINING_WINDOW)[:, None]) % len(targets)
            yield symbols[positions], targets[positions]

    return PiiTagger(train_tagger(generate_batches(), 1 + len(kinds), steps), kinds)


def generate_synthetic_examples(
    passages: Sequence[str], num_examples: int, seed: int = 0
) -> Iterator[Example]:
    """Yield examples that interleave passage excerpts with labelled PII and non-PII values.

    Words that might be real PII are removed first, since they would be unlabelled.
    """
    rng = random.Random(seed)
    contexts = [words for words in map(_extract_non_pii_words, passages) if words]
    contexts += [_random_words(rng) for _ in range(50 + len(contexts) // 4)]
    for _ in range(num_examples):
        words, text, spans = rng.choice(contexts), "", []
        for _ in range(3):
            start = rng.randrange(len(words))
            text += "".join(words[start : start + rng.randrange(12)])
            kind = rng.choice((*KINDS, None, None, None))
            value = _fill_template(
                rng.choice(_PII_TEMPLATES.get(kind, _NON_PII_TEMPLATES)), words, rng
            )
            prefix, suffix = rng.choice(_CONTEXT_AFFIXES)
            if kind:
                spans.append(Span(kind, len(text + prefix), len(text + prefix + value)))
            text += prefix + value + suffix + re.search(r"\W*\Z", rng.choice(words))[0]
        yield text[:-1], spans


def _extract_passages(labelled_df: DataFrame, offset: Column) -> DataFrame:
    """Extract the passage at `offset` from each text, with its spans shifted and clipped to fit."""

    def clip_span(span: Column) -> Column:
        start = F.greatest(span["start"] - F.col("first"), F.lit(0))
        end = F.least(span["end"] - F.col("first"), F.length("passage"))
        is_valid = F.isnotnull(span["kind"]) & (span["start"] < span["end"])
        return F.when(is_valid & (start < end), F.struct(span["kind"], start, end))

    offsets_df = labelled_df.withColumn("first", offset).withColumn(
        "first", F.greatest("first", F.lit(0))
    )
    passages_df = offsets_df.withColumn(
        "passage", F.substr("text", F.col("first") + 1, F.lit(_LABELLED_CHARS))
    )
    return passages_df.select(
        "passage", F.array_compact(F.transform("spans", clip_span)).alias("spans")
    )


def _extract_non_pii_words(passage: str) -> list[str]:
    return [
        word for word in re.findall(r"\S+\s", passage) if not re.search(r"@|\d\d", word)
    ]


def _fill_template(template: str, words: Sequence[str], rng: random.Random) -> str:
    def fill_placeholder(match: re.Match) -> str:
        match match[1]:
            case None:
                return rng.choice(string.digits)
            case "b":
                return str(rng.randrange(256))
            case "w":
                word = re.sub("[^a-z]", "", rng.choice(words).lower())[:12]
                return word if word and rng.random() < 0.5 else _random_word(rng)
            case "x":
                return "".join(rng.choices(string.hexdigits[:16], k=int(match[2])))
            case "r":
                return rng.choice(string.ascii_lowercase) * int(match[2])
            case _:
                return "".join(
                    rng.choices(string.ascii_letters + string.digits, k=int(match[2]))
                )

    value = re.sub(r"#|\{([wbxra])(\d*)}", fill_placeholder, template)
    return value.upper() if rng.random() < 0.1 else value


def _random_word(rng: random.Random) -> str:
    return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(1, 10)))


def _random_words(rng: random.Random) -> list[str]:
    """Generate random words so that letters absent from the passages cause no false positives."""
    cases = (str.lower, str.lower, str.lower, str.title)
    separators = (" ", " ", " ", ", ", ". ", ".\n")
    return [
        rng.choice(cases)(_random_word(rng)) + rng.choice(separators) for _ in range(40)
    ]
