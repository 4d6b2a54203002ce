"""Tests comparing sketches with exact counts and risk propagation with a Python reference."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from cardloom.analytics import networks, sketches
from cardloom.functions.times import Quarter
from cardloom.queries import behaviour
from cardloom.schemas import EVENT_TIME
from tests.support import (
    assert_same_rows,
    collect_dicts,
    stored_rows,
    transactions,
    collect_tuples,
)


@pytest.fixture(params=["large_data_dir", "awkward_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def group_values_by_key(rows, key_fn, value_column):
    groups = defaultdict(list)
    for row in rows:
        groups[key_fn(row)].append(row[value_column])
    return groups


def assert_close(estimate, cards):
    assert abs(estimate - len(set(cards))) <= max(2, 0.05 * len(set(cards)))


def test_estimates_distinct_cards_per_group(spark, folder):
    rows = stored_rows(folder, "raw_transactions")
    groups = group_values_by_key(
        rows, lambda row: (row["category"], row["state"]), "cc_num"
    )
    result = collect_tuples(behaviour.approx_group_velocity(spark, folder))
    for category, state, count, approx_cards, velocity in result:
        cards = groups.pop((category, state))
        assert (count, velocity) == (len(cards), len(cards) / approx_cards)
        assert_close(approx_cards, cards)
    assert not groups


def test_card_sketches_stay_within_error_bound_at_high_cardinality(spark):
    df = spark.range(600_000).selectExpr(
        "id cc_num", "string(id % 6) category", "'' state"
    )
    for row in collect_dicts(sketches.estimate_group_velocity(df)):
        assert row["approx_cards"] == pytest.approx(100_000, rel=0.05)


def test_estimates_cumulative_distinct_cards_per_category(spark, folder):
    rows = [
        row | {"quarter": Quarter.containing(row[EVENT_TIME]).label}
        for row in stored_rows(folder, "raw_transactions")
        if None not in (row["cc_num"], row[EVENT_TIME])
    ]
    groups = group_values_by_key(
        rows, lambda row: (row["category"], row["quarter"]), "cc_num"
    )
    cumulative_cards = defaultdict(list)
    for row in collect_dicts(
        behaviour.approx_cumulative_cards(spark, folder), "event_quarter"
    ):
        cards = groups.pop((row["category"], row["event_quarter"]))
        cumulative_cards[row["category"]] += cards
        assert row["cumulative_transactions"] == len(cumulative_cards[row["category"]])
        assert_close(row["quarter_cards"], cards)
        assert_close(row["cumulative_cards"], cumulative_cards[row["category"]])
    assert not groups


def test_amount_quantiles_are_observed_values_within_rank_tolerance(spark, folder):
    rows = [
        row for row in stored_rows(folder, "raw_transactions") if row["amt"] is not None
    ]
    groups = group_values_by_key(
        rows, lambda row: (row["category"], row["is_fraud"]), "amt"
    )
    result = collect_tuples(behaviour.approx_amount_quantiles(spark, folder))
    for category, label, count, *estimates in result:
        amounts = sorted(groups.pop((category, label)))
        assert count == len(amounts) and estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            min_rank = bisect_left(amounts, estimate) + 1
            max_rank = bisect_right(amounts, estimate)
            tolerance = 0.001 * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * count <= max_rank + tolerance
            )
    assert not groups


def test_finds_all_heavy_hitters_with_counts_within_error_bound(spark, folder):
    rows = stored_rows(folder, "raw_transactions")
    result = collect_tuples(behaviour.heavy_cards_and_merchants(spark, folder))
    for kind, field in (("card", "cc_num"), ("merchant", "merchant")):
        counts = Counter(str(row[field]) for row in rows if row[field] is not None)
        total = counts.total()
        heavy_hitters = {
            name: metrics for row_kind, name, *metrics in result if row_kind == kind
        }
        assert {
            name for name, count in counts.items() if count > 0.01 * total
        } <= heavy_hitters.keys()
        for name, (estimate, counted_rows) in heavy_hitters.items():
            assert counts[name] >= 0.008 * total and counted_rows == total
            assert abs(estimate - counts[name]) <= 0.002 * total


def test_risk_propagation_matches_ten_reference_iterations(spark, any_dir):
    adjacency, seeds = defaultdict(set), set()
    for row in stored_rows(any_dir, "raw_transactions"):
        if row["cc_num"] is not None and row["merchant"]:
            card = ("card", str(row["cc_num"]))
            merchant = ("merchant", row["merchant"])
            adjacency[card].add(merchant)
            adjacency[merchant].add(card)
            seeds |= {card} if row["is_fraud"] == 1 else set()
    risk = seed_risk = {node: (node in seeds) / len(seeds) for node in adjacency}
    for _ in range(10):
        risk = {
            node: 0.15 * seed_risk[node]
            + 0.85 * sum(risk[n] / len(adjacency[n]) for n in neighbours)
            for node, neighbours in adjacency.items()
        }
    result = collect_tuples(behaviour.fraud_risk_propagation(spark, any_dir))
    assert_same_rows(result, [(*node, value) for node, value in risk.items()])


def test_risk_sums_to_one_with_skewed_merchant_key(spark, no_broadcasts):
    df = spark.range(12_000).selectExpr(
        "id div 2 AS cc_num",
        "if(id % 2 = 0, 'hub', string(id % 500)) AS merchant",
        "int(id < 9) AS is_fraud",
    )
    risks = [risk for *_, risk in collect_tuples(networks.propagate_risk(df, steps=3))]
    assert (len(risks), sum(risks)) == (6000 + 251, pytest.approx(1))


def test_networks_without_fraud(spark):
    df = transactions(spark, [{"cc_num": 7, "merchant": "7", "is_fraud": 2}])
    risks = collect_tuples(networks.propagate_risk(df, steps=2), "kind")
    assert risks == [("card", "7", 0.0), ("merchant", "7", 0.0)]
    assert collect_tuples(networks.find_fraud_rings(df)) == []
    assert collect_tuples(networks.find_households(df)) == [(7, 7, 1, 1, 2)]
