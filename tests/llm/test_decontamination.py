"""Tests for benchmark decontamination. All benchmark items are synthetic."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from cardloom.llm import decontamination, queries
from cardloom.llm.corpus import TABLE_SCHEMAS
from cardloom.llm.decontamination import (
    ItemIndex,
    MatchConfig,
    drop_contaminated,
    find_contamination,
)
from cardloom.llm.simhash import HammingIndex, window_fingerprints
from cardloom.runtime.scratch import materialize
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    batch,
    documents,
    apply_random_edits,
    generate_prose,
    words,
)
from tests.support import (
    collect_column,
    collect_dicts,
    make_df,
    get_physical_plan,
    stored_rows,
)


def matches(items, texts, config=MatchConfig()):
    index = ItemIndex(pa.table({"item_id": range(len(items)), "text": items}), config)
    rows = index.matches(batch(texts)).to_pylist()
    return [[tuple(match.values()) for match in row] for row in rows]


def item_ids(df):
    return collect_column(df.select("doc_id", "matches.item_id"), "item_id", "doc_id")


def benchmark(spark, texts):
    rows = [{"item_id": item_id, "text": text} for item_id, text in enumerate(texts)]
    return make_df(spark, TABLE_SCHEMAS["benchmark"], rows)


def test_window_fingerprints_match_weighted_bit_majority():
    rng = np.random.default_rng(0)
    sizes = [1, 17, 16_000]
    hashes = rng.integers(2**64, size=70_000, dtype="u8")
    weights = rng.integers(1, 5, 70_000)
    bits = hashes[:, None] >> np.arange(64, dtype="u8") & 1
    for size, fingerprints in zip(sizes, window_fingerprints(hashes, weights, sizes)):
        for start in (0, 2047, 2048, 50_001, 69_999):
            window = slice(start, start + size)
            majority = 2 * weights[window] @ bits[window] > weights[window].sum()
            assert fingerprints[start] == sum(
                1 << int(bit) for bit in np.flatnonzero(majority)
            )


@pytest.mark.parametrize("radius", [0, 1, 3, 4, 7, 10, 11, 12, 13])
def test_hamming_index_matches_brute_force_radius_search(radius):
    rng = Random(radius)
    indexed = [rng.getrandbits(64) for _ in range(300)]
    flip_masks = [
        sum(1 << bit for bit in rng.sample(range(64), n % 16)) for n in range(6000)
    ]
    probes = np.array([rng.choice(indexed) ^ mask for mask in flip_masks], "u8")
    indexed = np.array(indexed, "u8")
    actual = {
        pair
        for hits in HammingIndex(indexed, radius).search(probes)
        for pair in zip(*hits[:2])
    }
    assert actual == set(
        zip(*np.nonzero(np.bitwise_count(probes[:, None] ^ indexed) <= radius))
    )


@pytest.mark.parametrize("step", [1, 1.25, 2])
def test_matches_copies_of_any_length_ignoring_case_and_punctuation(step):
    rng = Random(1)
    items = [
        ["unheard"],
        *[words(rng, size) for size in (2, 9, 10, 11, 40, 47, 17_000)],
    ]
    texts = [f"one two “{',  '.join(item).upper()}” three" for item in items]
    rows = matches(
        [" ".join(item) for item in items], texts, MatchConfig(size_step=step)
    )
    assert all((item_id, 2, 1.0) in row for item_id, row in enumerate(rows))


def test_matches_edited_copies_but_not_shuffled_or_truncated_items():
    rng = Random(2)
    items = [words(rng, rng.randint(25, 60)) for _ in range(100)]
    item_texts = [" ".join(item) for item in items]

    def count_flagged(transform):
        texts = [
            f"{generate_prose(rng, 50)} {' '.join(transform(i))} {generate_prose(rng, 9)}"
            for i in items
        ]
        return sum(map(bool, matches(item_texts, texts)))

    assert count_flagged(lambda item: apply_random_edits(rng, item, 1)) >= 98
    assert count_flagged(lambda item: item[:10] + item[11:]) >= 98
    assert (
        count_flagged(lambda item: apply_random_edits(rng, item, len(item) // 12)) >= 85
    )
    assert (
        count_flagged(lambda item: rng.sample(item, len(item)))
        == count_flagged(lambda item: item[:8])
        == 0
    )


def test_matches_do_not_cross_document_boundaries():
    item = words(Random(3), 20)
    assert matches([" ".join(item)], [" ".join(item[:9]), " ".join(item[9:])]) == [
        [],
        [],
    ]


def test_shared_template_alone_does_not_match():
    rng = Random(4)
    template = " ".join(words(rng, 30))
    items = [f"{template} {' '.join(words(rng, 6))}" for _ in range(50)]
    template_matches, copy_matches = matches(
        items, [f"{template} {' '.join(words(rng, 6))}", items[7]]
    )
    assert (template_matches, copy_matches) == ([], [(7, 0, 1.0)])


def test_scripts_without_spaces_are_matched_by_character():
    assert matches(["一二三四五六七八"], ["百千一二三四五六七八万"]) == [[(0, 2, 1.0)]]


def test_multi_pass_matching_finds_all_items(spark):
    rng = Random(5)
    items = [generate_prose(rng, 20) for _ in range(9)]
    docs = documents(spark, [" ".join(items), generate_prose(rng, 99)])
    result = find_contamination(
        docs, benchmark(spark, items), MatchConfig(pass_bytes=500)
    )
    assert item_ids(result) == [[*range(9)], []]


def test_similarities_and_windows_are_independent_of_pass_count(spark):
    rng = Random(6)
    passage = words(rng, 30)
    similar = [passage + words(rng, 10) for _ in range(4)]
    unrelated = [words(rng, size) for size in range(33, 45, 2)]
    texts = [passage + words(rng, 10), *(item[:-5] + passage[:5] for item in unrelated)]
    texts += [
        apply_random_edits(rng, item, n_edits)
        for item in similar + unrelated
        for n_edits in (1, 2, 3, 4)
    ]
    docs = documents(spark, [" ".join(text) for text in texts])
    items = benchmark(spark, [" ".join(item) for item in similar + unrelated])
    single_pass, multi_pass = (
        collect_column(
            find_contamination(docs, items.union(items), config), "matches", "doc_id"
        )
        for config in (MatchConfig(), MatchConfig(pass_bytes=1500))
    )
    assert (
        multi_pass == single_pass
        and not single_pass[0]
        and sum(map(bool, single_pass)) > 20
    )


@pytest.mark.parametrize("broadcast_limit", ["64m", "-1"])
def test_multi_pass_matching_preserves_rows_without_materializing_text(
    spark, awkward_docs, monkeypatch, setting, broadcast_limit
):
    def check_and_materialize(df):
        assert df.columns == ["digest", "matches"]
        return materialize(df)

    monkeypatch.setattr(decontamination, "materialize", check_and_materialize)
    setting("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    tokens = EDGE_CASE_ROWS[4]["text"].split()
    items = benchmark(
        spark, [" ".join(tokens[start : start + 20]) for start in range(0, 40, 5)]
    )
    result = find_contamination(awkward_docs, items, MatchConfig(pass_bytes=400))
    assert result.columns == awkward_docs.columns and result.count() == len(
        EDGE_CASE_ROWS
    )
    assert item_ids(result.filter("contaminated")) == [[*range(8)]] * 3


def test_query_flags_contaminated_documents_without_shuffle(spark, data_dir):
    items = {row["item_id"]: row["text"] for row in stored_rows(data_dir, "benchmark")}
    texts = {row["doc_id"]: row["text"] for row in stored_rows(data_dir, "documents")}
    result = queries.benchmark_contamination(spark, data_dir)
    rows = collect_dicts(result)
    assert len(rows) == len(texts) and "Exchange" not in get_physical_plan(result)
    for row in rows:
        text, flagged_ids = texts[row["doc_id"]], {
            int(n) for n in row["item_ids"].split(",") if n
        }
        assert {
            item_id for item_id, item in items.items() if item in text
        } <= flagged_ids
        for item in (items[item_id].lower().split() for item_id in flagged_ids):
            assert sum(word in text.lower() for word in item) > 0.7 * len(item)


def test_handles_edge_case_rows(spark, awkward_docs, no_docs):
    suffix = EDGE_CASE_ROWS[3]["text"][-200:].split(" ", 1)[1]
    items = benchmark(spark, [None, "", "...", suffix, EDGE_CASE_ROWS[4]["text"]])
    contaminated_df = find_contamination(awkward_docs, items.union(items)).filter(
        "contaminated"
    )
    assert item_ids(contaminated_df) == [[3], *[[4]] * 3]
    clean_df = drop_contaminated(awkward_docs, items)
    assert (
        clean_df.schema == awkward_docs.schema
        and clean_df.count() == len(EDGE_CASE_ROWS) - 4
    )
    assert drop_contaminated(awkward_docs, items.limit(0)).count() == len(
        EDGE_CASE_ROWS
    )
    assert find_contamination(no_docs, items).isEmpty()
