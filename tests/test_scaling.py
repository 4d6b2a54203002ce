"""Test that skew-handling operators match naive implementations and split hot keys across tasks."""

from bisect import bisect_right
from collections import defaultdict
from itertools import accumulate
from math import ceil
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cardloom.operators.totals import select_row_per_key
from cardloom.runtime.sizing import broadcast_limit
from cardloom.scaling import sequences
from cardloom.scaling.components import connected_components
from cardloom.scaling.joins import (
    HotKeys,
    join_dimension,
    join_null_safe,
    join_skewed,
    prefilter_by_keys,
)
from cardloom.scaling.quantiles import exact_percentiles
from cardloom.scaling.sequences import running_max, running_sum
from cardloom.schemas import MESSAGES
from cardloom.sources.dataset import read_for_parsing
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    make_df,
    get_physical_plan,
    collect_tuples,
)

EVENT_SCHEMA = {"id": "bigint", "key": "string", "instant": "bigint", "value": "int"}


@pytest.fixture(scope="module")
def rows():
    """Generate skewed rows where null is the most frequent key and about half share a timestamp."""
    rng = Random(5)
    return [
        {
            "id": row_id,
            "key": rng.choice(
                [None, None, None, "warm", "warm", str(rng.randrange(300))]
            ),
            "instant": rng.choice([500, rng.randrange(-50, 1000)]),
            "value": rng.choice([None, rng.randrange(-9, 99)]),
        }
        for row_id in range(40_000)
    ]


@pytest.fixture(scope="module")
def events(spark, rows, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("events") / "table")
    make_df(spark, EVENT_SCHEMA, rows).write.parquet(path)
    return spark.read.parquet(path)


def group_and_sort_by_key(rows):
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row["instant"], row["id"])):
        groups[row["key"]].append(row)
    return groups.values()


def prefix_sums(group):
    """Return the sum of the first n values for each n, or None until the first non-null value."""
    values = [row["value"] for row in group]
    return [
        None,
        *accumulate(values, lambda acc, x: acc if x is None else (acc or 0) + x),
    ]


def largest_partition_fraction(df):
    partition_stats_df = df.groupBy(F.spark_partition_id()).agg(
        F.count("*"), F.max(F.hash(*df.columns))
    )
    sizes = [size for _, size, _ in collect_tuples(partition_stats_df)]
    return max(sizes) / sum(sizes)


def test_running_aggregates_match_sequential_scan(events, rows):
    measures = {
        "total": running_sum(F.col("value")),
        "last": running_max(F.struct("instant", "id")),
    }
    result_df = sequences.with_running_aggregates(
        events, ["key"], ["instant", "id"], measures
    )
    expected = [
        (row["id"], total, previous and previous["id"])
        for group in group_and_sort_by_key(rows)
        for row, total, previous in zip(group, prefix_sums(group), [None, *group])
    ]
    assert_same_rows(
        collect_tuples(result_df.selectExpr("id", "total", "last.id AS last")), expected
    )


def test_lagged_aggregates_match_per_row_binary_search(events, rows):
    lags = {"now": 0, "before": 1, "long_ago": 300}
    measures = {"total": running_sum(F.col("value"))}
    result_df = sequences.with_lagged_aggregates(
        events, ["key"], "instant", lags, measures
    )
    expected = []
    for group in group_and_sort_by_key(rows):
        timestamps, sums = [row["instant"] for row in group], prefix_sums(group)
        for row in group:
            prefix_lengths = [
                bisect_right(timestamps, row["instant"] - lag) for lag in lags.values()
            ]
            expected.append((row["id"], *[sums[length] for length in prefix_lengths]))
    assert_same_rows(
        collect_tuples(result_df.select("id", *[f"total_{name}" for name in lags])),
        expected,
    )


@pytest.mark.usefixtures("no_broadcasts")
def test_hot_key_is_split_across_partitions(events, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    hot_key_df = events.filter("key IS NULL").withColumn("instant", F.lit(0))
    numbered_df = sequences.with_row_number(hot_key_df, ["key"], ["instant", "id"], "n")
    lagged_df = sequences.with_lagged_aggregates(
        hot_key_df,
        ["key"],
        "instant",
        {"now": 0},
        {"total": running_sum(F.col("value"))},
    )
    joined_df = join_skewed(hot_key_df, events.groupBy("key").count(), ["key"])
    for result_df in (numbered_df, lagged_df, joined_df):
        assert largest_partition_fraction(result_df) < 0.4


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(spark, events, rows, how):
    labels = [(None, "x"), (None, "y"), ("7", "z"), ("absent", "w")]
    lookup_df = spark.createDataFrame(labels, "key string, label string")
    assert len(HotKeys.find(events, ["key"]).hashes) == 2
    unmatched_labels = [None] if how == "left" else []
    expected = [
        (row["id"], label)
        for row in rows
        for label in [label for key, label in labels if key == row["key"]]
        or unmatched_labels
    ]
    joined_df = join_skewed(events, lookup_df, ["key"], how)
    assert_same_rows(collect_tuples(joined_df.select("id", "label")), expected)


def test_salting_scales_with_key_frequency_and_skips_uniform_keys(spark, setting):
    setting("spark.sql.shuffle.partitions", "2000")
    lookup_df = spark.range(2000).toDF("key")
    fact_df = spark.range(8_000_000)
    uniform = HotKeys.find(fact_df.selectExpr("id % 2000 AS key"), ["key"])
    assert uniform.replicate(lookup_df).count() == 2000
    key_expr = (
        "CASE WHEN id < 800000 THEN 0 WHEN id < 880000 THEN 1 ELSE id % 2000 END AS key"
    )
    skewed = HotKeys.find(fact_df.selectExpr(key_expr), ["key"])
    assert sorted(skewed.salts.values()) == pytest.approx([80, 800], rel=0.2)


def test_broadcasts_only_within_threshold(events, setting):
    lookup_df = events.groupBy("key").count()
    for threshold, size_bytes, should_broadcast in (
        ("1MB", 2**20, True),
        ("100b", 100, False),
        ("-1", -1, False),
    ):
        setting("spark.sql.autoBroadcastJoinThreshold", threshold)
        assert broadcast_limit(events.sparkSession) == size_bytes
        for df in (
            join_dimension(events, lookup_df, ["key"]),
            prefilter_by_keys(events, lookup_df, ["key"]),
        ):
            assert ("Broadcast" in get_physical_plan(df)) == should_broadcast


@pytest.mark.parametrize(
    ("limit", "strays"), [("64k", 0.01), ("20k", 0.05), ("5k", 0.5)]
)
def test_prefilter_bounds_false_positives_when_batch_is_too_large_to_broadcast(
    spark, setting, limit, strays
):
    setting("spark.sql.autoBroadcastJoinThreshold", limit)
    history_df = spark.range(200_000).selectExpr("id", "nullif(string(id), '0') AS key")
    filtered_df = prefilter_by_keys(
        history_df, history_df.filter("id % 10 = 0"), ["key"]
    )
    matches, false_positives = filtered_df.selectExpr(
        "count_if(id % 10 = 0)", "count_if(id % 10 > 0)"
    ).first()
    assert matches == 20_000 and false_positives < 180_000 * strays


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize(
    ("limit", "kind"), [("3k", "bigint"), ("3k", "int"), ("-1", "bigint")]
)
def test_sparse_join_matches_null_safe_join(spark, setting, how, limit, kind):
    setting("spark.sql.autoBroadcastJoinThreshold", limit)
    df = spark.range(30_000).selectExpr(
        "if(id < 5000, NULL, id div 2) AS key", "id div 2 AS n"
    )
    key_expr = f"CAST(nullif(id div 2 * 7, 0) AS {kind}) AS key"
    lookup_df = spark.range(8000).selectExpr(key_expr, "id AS label")
    condition = F.expr("(n + label) % 3 = 0")
    joined_df = join_dimension(df, lookup_df, ["key"], how, condition, sparse=True)
    assert_same_rows(
        collect_tuples(joined_df),
        collect_tuples(join_null_safe(df, lookup_df, ["key"], how, condition)),
    )


def test_select_row_per_key_drops_keys_failing_having_condition(spark):
    df = spark.range(5).selectExpr("id div 2 AS key", "id")
    duplicate_keys_df = select_row_per_key(df, ["key"], ["id"], having=F.count("*") > 1)
    assert collect_tuples(duplicate_keys_df, "key") == [(0, 1), (1, 3)]


def test_single_large_row_group_is_repartitioned_for_parsing(spark, tmp_path):
    if spark.sparkContext.defaultParallelism < 3:
        pytest.skip("needs three cores")
    path = str(tmp_path / "messages.parquet")
    rng = Random(2)
    payloads = [{"payload": rng.randbytes(1000).hex()} for _ in range(5000)]
    pq.write_table(make_arrow_table(MESSAGES, payloads), path)
    assert largest_partition_fraction(read_for_parsing(spark, path, MESSAGES)) < 0.4


def test_connected_components_handles_long_chain_hub_and_isolated_node(spark):
    chain = [
        (node, f"link {link}") for link in range(2000) for node in (link, link + 1)
    ]
    hub = [(node, "hub") for node in range(10_000, 15_000)]
    small_components = [(-1, "pair"), (-2, "pair"), (-3, "alone")]
    edges = [
        {"node": node, "shared": shared_key}
        for node, shared_key in chain + hub + small_components
    ]
    components_df = connected_components(
        make_df(spark, {"node": "bigint", "shared": "string"}, edges)
    )
    nodes_by_component = defaultdict(list)
    for node, component in collect_tuples(components_df, "node"):
        nodes_by_component[component].append(node)
    assert list(nodes_by_component.values()) == [
        [-2, -1],
        [*range(2001)],
        [*range(10_000, 15_000)],
    ]


def test_percentiles_are_exact(events, rows):
    percentiles = {
        "least": 0,
        "median": 50,
        "also_median": 50,
        "high": 99,
        "greatest": 100,
    }
    scaled_df = events.withColumn("value", F.expr("value * instant * 37"))
    expected = []
    for group in group_and_sort_by_key(rows):
        values = sorted(
            r["value"] * r["instant"] * 37 for r in group if r["value"] is not None
        )
        ranks = [
            max(ceil(len(values) * percentile / 100), 1)
            for percentile in percentiles.values()
        ]
        expected.append((group[0]["key"], *[values[rank - 1] for rank in ranks]))
    assert_same_rows(
        collect_tuples(exact_percentiles(scaled_df, ["key"], "value", percentiles)),
        expected,
    )
