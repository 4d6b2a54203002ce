"""Tests for the physical plan properties that determine whether a job scales."""

import re

import pytest

from cardloom.functions.times import Quarter
from cardloom.operators import arrivals, dedup, features
from cardloom.queries.catalog import get_all_queries
from cardloom.scaling.joins import join_null_safe
from cardloom.schemas import EVENT_TIME, PROFILES
from cardloom.sources.dataset import read_table
from cardloom.sources.register import KeyIndex
from cardloom.sources.tables import transaction_table
from tests.support import NOON, get_physical_plan, transactions

# The JVM interprets methods larger than this many bytes instead of JIT-compiling them.
JIT_METHOD_SIZE_LIMIT = 8000


def get_scanned_columns(plan):
    schemas = re.findall(r"ReadSchema: struct<(.*)>", plan)
    return sorted(sorted(re.findall(r"(\w+):", schema)) for schema in schemas)


def test_cumulative_snapshot_scans_each_required_column_once(spark, data_dir):
    snapshot_df = features.build_cumulative_snapshot(
        read_table(spark, data_dir, "raw_transactions"), NOON
    )
    plan = get_physical_plan(snapshot_df)
    assert get_scanned_columns(plan) == [
        ["amt", "category", "is_fraud", "state"],
        ["cc_num"],
    ]
    assert "partial_sum" in plan and "Join" not in plan


def test_quarter_snapshot_uses_partition_pruning_and_predicate_pushdown(
    spark, tmp_path
):
    table = transaction_table(spark, str(tmp_path))
    table.append(transactions(spark, [{EVENT_TIME: NOON}]), "import")
    plan = get_physical_plan(
        features.build_quarter_snapshot(table.read(), Quarter.parse("2024-Q2"), NOON)
    )
    assert re.search(r"PartitionFilters: .*event_quarter#\d+ = 2024-Q2", plan)
    assert re.search(
        rf"PushedFilters: .*LessThanOrEqual\({EVENT_TIME},2024-06-30T23:59:59\)", plan
    )


def test_ingest_scans_only_stored_keys_and_filters_before_shuffle(spark, data_dir):
    batch_df = spark.range(5).selectExpr("string(id) AS trans_num", "id AS arrival")
    stored_df = read_table(spark, data_dir, "raw_transactions")
    plan = get_physical_plan(dedup.filter_new_transactions(batch_df, stored_df))
    assert get_scanned_columns(plan) == [["trans_num"]]
    assert "BroadcastHashJoin LeftSemi" in plan and "partial_min_by" in plan


@pytest.mark.usefixtures("no_broadcasts")
@pytest.mark.parametrize(
    ("rows", "join"),
    [(None, "ShuffledHashJoin .* BuildLeft"), (10**9, "SortMergeJoin")],
)
def test_key_index_is_not_shuffled_and_lookup_prunes_buckets(
    spark, data_dir, tmp_path, setting, rows, join
):
    key_index = KeyIndex(spark, str(tmp_path), "decimal(10,2)").create()
    key_index.record(read_table(spark, data_dir, "raw_transactions"), "one")
    setting("spark.sql.shuffle.partitions", "20")
    key_index.record(transactions(spark, [{"trans_num": key} for key in "123"]), "two")
    batch_df = spark.range(5).selectExpr("string(id) AS trans_num", "id AS arrival")
    new_df = key_index.new_among(batch_df, "three", rows)
    plan = get_physical_plan(new_df, "simple")
    index_side = plan[plan.index("Range") : plan.index("FileScan")]
    assert "Exchange" not in index_side and "Bucketed: true" in plan
    assert re.search(join, plan)
    assert sorted(row.trans_num for row in new_df.collect()) == ["0", "4"]
    assert "SelectedBucketsCount: 1 out of 8" in get_physical_plan(
        key_index.lookup("2")
    )
    assert key_index.lookup("2").first().load_name == "two"


@pytest.mark.parametrize("profile", PROFILES.values(), ids=PROFILES)
def test_input_is_parsed_once_and_codegen_stays_within_jit_limit(
    spark, data_dir, setting, profile
):
    setting("spark.sql.adaptive.enabled", "false")
    messages_df = read_table(spark, data_dir, "topic_messages")
    records_df = read_table(spark, data_dir, "csv_records")
    sources = {
        "from_json(": arrivals.from_messages(messages_df, profile),
        "regexp_extract_all(": arrivals.from_records(records_df, profile),
    }
    for parser, parsed_df in sources.items():
        valid_df = parsed_df.filter("valid AND trans_num IS NOT NULL")
        assert get_physical_plan(valid_df).count(parser) == 1
        method_sizes = re.findall(
            r"maxMethodCodeSize:(\d+)", get_physical_plan(valid_df, "codegen")
        )
        assert max(map(int, method_sizes)) < JIT_METHOD_SIZE_LIMIT


def test_hot_key_plan_does_not_grow_with_shuffle_partitions(
    spark, awkward_dir, setting
):
    def get_operators(num_partitions):
        setting("spark.sql.shuffle.partitions", num_partitions)
        plan = get_physical_plan(
            get_all_queries()["card_velocity_windows"](spark, awkward_dir)
        )
        return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)

    assert get_operators("20000") == get_operators("8")


def test_join_with_empty_table_avoids_nested_loop_join(spark, tmp_path):
    empty_df = transaction_table(spark, str(tmp_path)).read().select("id")
    joined_df = join_null_safe(spark.range(3), empty_df, ["id"], "left_anti")
    assert "NestedLoopJoin" not in get_physical_plan(joined_df)


def test_lookup_uses_predicate_pushdown_and_top_k(spark, data_dir):
    plan = get_physical_plan(
        get_all_queries()["feature_history_lookup"](spark, data_dir)
    )
    assert "EqualTo(quarter_label,2024-Q1)" in plan and "EqualTo(state,CA)" in plan
    assert "TakeOrderedAndProject" in plan and "Exchange" not in plan


def test_merchant_ranking_applies_limit_before_shuffle(spark, data_dir):
    plan = get_physical_plan(
        get_all_queries()["merchant_risk_ranking"](spark, data_dir)
    )
    assert re.search(r"row_number\(\), 10, Partial", plan)


@pytest.mark.parametrize(
    "name",
    [
        "batch_feature_lookups",
        "card_history_features",
        "card_transaction_counts",
        "card_velocity_windows",
        "category_volume_forecast",
        "conflicting_redeliveries",
        "feature_documents",
        "ingest_lag_report",
        "point_in_time_features",
        "raw_column_profile",
        "snapshot_catalog",
        "snapshot_drift",
    ],
)
def test_query_avoids_cartesian_products_and_python_udfs(spark, awkward_dir, name):
    plan = get_physical_plan(get_all_queries()[name](spark, awkward_dir))
    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython", plan)
