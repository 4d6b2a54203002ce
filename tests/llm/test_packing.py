import re
import zlib
from collections import defaultdict
from itertools import combinations, pairwise
from pathlib import Path
from random import Random

import numpy as np
import pytest
from tokenizers import Tokenizer

from cardloom.llm import queries
from cardloom.llm.bpe import resolve_tokenizer_path
from cardloom.llm.packing import (
    PackingConfig,
    assemble_sequences,
    find_optimal_splits,
    pack_documents,
)
from cardloom.llm.word_encoding import PLAIN_LETTER, WordEncoder
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    batch,
    documents,
    generate_prose,
    generate_edge_case_texts,
)
from tests.support import collect_dicts, stored_rows, collect_tuples

TOKENIZER_PATH = resolve_tokenizer_path(queries.PACKING_TOKENIZER)
ORDER = ("sequence_id", "offset")


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(TOKENIZER_PATH)
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


def sequence_sizes(pieces):
    """Return each sequence's length, asserting that its pieces are contiguous and non-empty."""
    sizes = defaultdict(int)
    for piece in pieces:
        assert piece["offset"] == sizes[piece["sequence_id"]] and piece["length"] > 0
        sizes[piece["sequence_id"]] += piece["length"]
    return list(sizes.values())


def unpack_sequences(pieces):
    docs = []
    for piece in pieces:
        if piece["start"] == 0:
            docs.append((piece["doc_id"], []))
        assert (piece["doc_id"], piece["start"]) == (docs[-1][0], len(docs[-1][1]))
        docs[-1][1].extend(np.frombuffer(piece["token_ids"], "<u4").tolist())
    return docs


def test_token_ids_match_reference_tokenizer_on_edge_cases(ids_of):
    letters = re.findall(PLAIN_LETTER, "".join(map(chr, range(0x500))))
    texts = [
        *generate_edge_case_texts(5000),
        *[f"{c} a{c}{c} J{c}." for c in letters],
        "J\u030c",
        "ab" * 99,
    ]
    ids, _ = WordEncoder(Path(TOKENIZER_PATH).read_text()).encode(batch(texts))
    assert [[*ids[row].tolist(), 2] for row in range(len(ids))] == list(
        map(ids_of, texts)
    )


def test_sentences_end_at_newlines_or_terminal_punctuation_before_whitespace():
    _, sentence_ends = WordEncoder(Path(TOKENIZER_PATH).read_text()).encode(
        batch(["a b. c 1.5 d\ne", "", "f! g"])
    )
    assert [sentence_ends[row].tolist() for row in range(3)] == [[3, 8], [], [2]]


@pytest.mark.parametrize("seed", range(25))
def test_optimal_splits_minimize_cost(seed):
    rng, capacity = Random(seed), 10
    positions = np.cumsum([0, *rng.choices(range(1, 8), k=11)]).tolist()
    penalties = {position: rng.choice([0, 3, 12]) for position in positions}

    def compute_cost(splits):
        return sum(
            capacity - (end - start) + penalties[end] for start, end in pairwise(splits)
        )

    interior_splits = (
        subset for size in range(11) for subset in combinations(positions[1:-1], size)
    )
    candidates = [[0, *subset, positions[-1]] for subset in interior_splits]
    feasible = [splits for splits in candidates if max(np.diff(splits)) <= capacity]
    actual = find_optimal_splits(positions, list(penalties.values()), capacity)
    assert actual in feasible and compute_cost(actual) == min(
        map(compute_cost, feasible)
    )


def test_splits_prefer_document_then_sentence_boundaries(spark):
    docs = documents(spark, ["a b. c d", "a b. c d", "a b c d. e f g h i"])
    pieces = pack_documents(docs, TOKENIZER_PATH, PackingConfig(capacity=8)).orderBy(
        *ORDER
    )
    expected = [(0, 6, 0), (1, 6, 0), (2, 5, 0), (2, 6, 0)]
    assert collect_tuples(pieces.select("doc_id", "length", "offset")) == expected


def test_sharded_packing_preserves_order_regardless_of_partitioning(spark, ids_of):
    rng = Random(2)
    texts = [generate_prose(rng, rng.randrange(120)) for _ in range(300)]
    docs = documents(spark, texts)
    config = PackingConfig(128, horizon=3000, shard_documents=64)
    baseline, repartitioned = (
        collect_dicts(
            pack_documents(docs.repartition(n), TOKENIZER_PATH, config), *ORDER
        )
        for n in (1, 5)
    )
    assert baseline == repartitioned and baseline[-1]["sequence_id"] >> 40 >= 2
    assert unpack_sequences(baseline) == list(enumerate(map(ids_of, texts)))
    assert max(sequence_sizes(baseline)) <= 128


def test_query_packs_every_token_once_with_little_padding(spark, data_dir, ids_of):
    ids = {
        row["doc_id"]: ids_of(row["text"]) for row in stored_rows(data_dir, "documents")
    }
    pieces = collect_dicts(queries.packed_pieces(spark, data_dir), *ORDER)
    packed_counts = defaultdict(int)
    for doc_id, start, length, checksum, doc_tokens, *_ in map(dict.values, pieces):
        assert (start, doc_tokens) == (packed_counts[doc_id], len(ids[doc_id]))
        assert checksum == zlib.crc32(
            np.array(ids[doc_id][start : start + length], "<u4")
        )
        packed_counts[doc_id] += length
    assert packed_counts == {doc_id: len(tokens) for doc_id, tokens in ids.items()}
    sizes = sequence_sizes(pieces)
    assert max(sizes) <= 4096 and sum(sizes) > 0.99 * 4096 * len(sizes)


@pytest.mark.parametrize(("texts", "padding"), [(["a", "b"], 0), (["a", "b c"], 11)])
def test_sequences_are_padded_unless_length_is_power_of_two(
    spark, ids_of, texts, padding
):
    pieces = pack_documents(
        documents(spark, texts), TOKENIZER_PATH, PackingConfig(capacity=16)
    )
    [sequence] = collect_dicts(assemble_sequences(pieces, capacity=16, pad_id=7))
    assert (sequence["doc_ids"], sequence["offsets"]) == ([0, 1], [0, 2])
    expected = [*ids_of(texts[0]), *ids_of(texts[1]), *[7] * padding]
    assert np.frombuffer(sequence["token_ids"], "<u4").tolist() == expected


def test_handles_edge_case_rows(awkward_docs, no_docs, ids_of):
    pieces = collect_dicts(pack_documents(awkward_docs, TOKENIZER_PATH), *ORDER)
    unpacked = unpack_sequences(pieces)
    assert [doc_id for doc_id, _ in unpacked] == [
        None,
        None,
        -(2**63),
        1,
        2,
        3,
        4,
        5,
        5,
        5,
        2**63 - 1,
    ]
    assert sorted(ids for _, ids in unpacked) == sorted(
        ids_of(row["text"]) for row in EDGE_CASE_ROWS
    )
    assert max(sequence_sizes(pieces)) <= 4096
    assert pack_documents(no_docs, TOKENIZER_PATH).isEmpty()


def test_rejects_whitespace_preserving_tokenizer(no_docs):
    with pytest.raises(ValueError, match="word ends"):
        pack_documents(no_docs, resolve_tokenizer_path(queries.COUNTING_TOKENIZER))
