from random import Random

import numpy as np

from cardloom.llm.bounds import bounded_sample, broadcast_if_small
from cardloom.llm.tasks import slice_texts
from cardloom.llm.text import code_points, shingles, word_hashes
from tests.llm.samples import batch, generate_edge_case_texts
from tests.support import collect_column, get_physical_plan


def test_word_hashes_are_consistent_and_do_not_collide():
    rng = Random(0)
    long_words = [
        "".join(rng.choices("a\x00", k=rng.randrange(1, 26))) for _ in range(3000)
    ]
    texts = [
        *generate_edge_case_texts(500),
        " ".join(long_words),
        "abcdefgh12345678 12345678abcdefgh",
    ]
    hashes = word_hashes(batch(texts))
    pairs = {
        pair
        for row, text in enumerate(texts)
        for pair in zip(text.encode().split(), hashes[row].tolist(), strict=True)
    }
    assert (
        len(pairs)
        == len({word for word, _ in pairs})
        == len({value for _, value in pairs})
    )


def test_shingles_respect_document_boundaries_and_word_order():
    result = shingles(
        word_hashes(batch(["a b c d", "", "a b", "b c d", "b a", "a"])), 3
    )
    assert result.lengths.tolist() == [2, 0, 1, 1, 1, 1]
    assert result[0][1] == result[3][0] and len(np.unique(result.values)) == 5


def test_code_points_round_trip_to_original_text():
    texts = generate_edge_case_texts(200)
    chars = code_points(batch(texts))
    assert ["".join(map(chr, chars[row])) for row in range(len(chars))] == texts


def test_slices_cover_all_rows_within_byte_and_row_limits():
    texts = batch(["x" * 5000, *["y" * 300] * 10, *[""] * 100])
    chunks = [texts[row_slice].to_pylist() for row_slice in slice_texts(texts, 1000)]
    assert sum(chunks, []) == texts.to_pylist()
    assert all(
        len("".join(chunk[:-1])) <= 1000 and len(chunk) <= 16 for chunk in chunks
    )


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    baseline, repartitioned = (
        bounded_sample(spark.range(0, 5000, 1, n_partitions), 100)
        for n_partitions in (1, 7)
    )
    assert (
        collect_column(baseline, "id") == collect_column(repartitioned, "id")
        and 70 <= baseline.count() <= 100
    )
    assert bounded_sample(spark.range(30), 100).count() == 30


def test_broadcasts_only_small_lookup_tables(spark, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", "1b")
    for row_bytes, should_broadcast in ((8, True), (10**6, False)):
        joined_df = spark.range(5).join(
            broadcast_if_small(spark.range(1000), row_bytes), "id"
        )
        assert ("Broadcast" in get_physical_plan(joined_df)) == should_broadcast
