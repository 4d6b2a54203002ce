from itertools import combinations
from random import Random

import numpy as np
import pytest

from cardloom.llm import near_duplicates, queries
from cardloom.llm.arrays import RaggedArray, lengths_to_offsets
from cardloom.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from cardloom.llm.sketches import SimilarityConfig, count_union_sketch_matches
from tests.llm.samples import EDGE_CASE_ROWS, documents, apply_random_edits, words
from tests.support import collect_column, stored_rows, collect_tuples


def brute_force_near_duplicates(texts_by_id):
    """Return the expected rows by computing the Jaccard similarity of all document pairs."""
    shingle_sets = {}
    for doc_id, text in sorted(texts_by_id.items()):
        tokens = text.encode().lower().split()
        shingle_sets[doc_id] = {
            tuple(tokens[n : n + 5]) for n in range(max(len(tokens) - 4, bool(tokens)))
        }
    components = {doc_id: doc_id for doc_id in shingle_sets}
    for (left_id, left), (right_id, right) in combinations(shingle_sets.items(), 2):
        if left and 4 * min(len(left), len(right)) >= 3 * max(len(left), len(right)):
            overlap = len(left & right)
            if 4 * overlap >= 3 * (len(left) + len(right) - overlap):
                low, high = sorted((components[left_id], components[right_id]))
                components.update(
                    (n, low) for n in shingle_sets if low < high == components[n]
                )
    return [
        (n, len(shingle_sets[n]), components[n], components[n] == n)
        for n in shingle_sets
    ]


def make_near_threshold_corpus():
    """Build a shuffled corpus of document groups with similarities near the match threshold."""
    rng = Random(0)
    template, passage, window_source, prefix_source = (
        words(rng, n) for n in (110, 70, 400, 44)
    )
    texts = [
        *(apply_random_edits(rng, template, rng.randint(1, 3)) for _ in range(200)),
        *(passage + words(rng, rng.randrange(3, 60)) for _ in range(200)),
        *(window_source[start : start + 60] for start in range(0, 340, 7)),
        *(prefix_source[:size] for size in (44, 34, 26, 26, 26)),
        *(
            ["Ab", "é"],
            ["aB\t", "é\n"],
            ["ab", "É"],
            ["ab"],
            ["ab"] * 5,
            ["ab"] * 9,
            [],
            [],
        ),
    ]
    for _ in range(40):
        original = words(rng, rng.randrange(10, 200))
        texts += [original, apply_random_edits(rng, original, len(original) // 35 + 1)]
    rng.shuffle(texts)
    return [" ".join(text) for text in texts]


@pytest.mark.parametrize("pack_shingles", [3000, near_duplicates.PACK_SHINGLES])
def test_duplicate_groups_match_brute_force(spark, monkeypatch, pack_shingles):
    monkeypatch.setattr(near_duplicates, "PACK_SHINGLES", pack_shingles)
    texts = make_near_threshold_corpus()
    result = find_near_duplicates(documents(spark, texts))
    assert collect_tuples(result, "doc_id") == brute_force_near_duplicates(
        dict(enumerate(texts))
    )


@pytest.mark.usefixtures("no_broadcasts")
def test_large_groups_and_shared_passages_scale_linearly_with_bounded_packs(
    spark, monkeypatch
):
    rng = Random(1)
    original_links = near_duplicates._links
    pack_sizes = []

    def record_pack_sizes(packs, config):
        pack_sizes.extend(
            collect_column(packs.selectExpr("size(members) AS size"), "size")
        )
        return original_links(packs, config)

    monkeypatch.setattr(near_duplicates, "PACK_SHINGLES", 10_000)
    monkeypatch.setattr(near_duplicates, "_links", record_pack_sizes)
    template = words(rng, 150)
    passage = words(rng, 60)
    edited_copies = [apply_random_edits(rng, template, 1) for _ in range(2000)]
    overlapping_texts = [passage + words(rng, 30) for _ in range(2000)]
    texts = [
        " ".join(text)
        for text in [*edited_copies, *overlapping_texts, *[passage[::-1]] * 2000]
    ]
    components = collect_column(
        find_near_duplicates(documents(spark, texts)), "component_id", "doc_id"
    )
    assert components == [*[0] * 2000, *range(2000, 4000), *[4000] * 2000]
    assert max(pack_sizes) < 100 and sum(pack_sizes) < 2 * len(texts)


def test_sketch_match_count_equals_shared_values_in_bottom_k_of_union():
    rng = Random(2)
    probe, *candidates = (
        set(rng.sample(range(40), rng.randint(1, 30))) for _ in range(200)
    )
    sketches = [sorted(candidate)[:8] for candidate in candidates]
    packed = RaggedArray(
        np.concatenate(sketches),
        lengths_to_offsets([len(sketch) for sketch in sketches]),
    )
    expected = [
        len(probe & candidate & set(sorted(probe | candidate)[:8]))
        for candidate in candidates
    ]
    assert (
        count_union_sketch_matches(np.array(sorted(probe)[:8]), packed, 8).tolist()
        == expected
    )


def test_min_matches_depends_on_miss_probability_and_sketch_size():
    assert SimilarityConfig(miss_probability=0.5).min_matches == 48
    assert 20 < SimilarityConfig().min_matches < 30
    assert SimilarityConfig(sketch_size=8).min_matches == 1


def test_query_matches_brute_force(spark, data_dir):
    texts = {row["doc_id"]: row["text"] for row in stored_rows(data_dir, "documents")}
    assert collect_tuples(
        queries.near_duplicate_groups(spark, data_dir), "doc_id"
    ) == brute_force_near_duplicates(texts)


def test_handles_edge_case_rows(awkward_docs, no_docs):
    rows = collect_tuples(find_near_duplicates(awkward_docs), "doc_id", "n_shingles")
    assert len(rows) == len(EDGE_CASE_ROWS) and rows.pop() == (2**63 - 1, 56, 5, False)
    assert all(
        is_kept and doc_id == component_id for doc_id, _, component_id, is_kept in rows
    )
    assert [row[1] for row in rows[:6]] == [0, 36, 1, 0, 0, 0]
    deduplicated_df = drop_near_duplicates(awkward_docs)
    assert deduplicated_df.dtypes == awkward_docs.dtypes
    assert collect_column(deduplicated_df, "doc_id", "doc_id") == [
        None,
        None,
        -(2**63),
        1,
        2,
        3,
        4,
        5,
        5,
    ]
    assert find_near_duplicates(no_docs).isEmpty()
