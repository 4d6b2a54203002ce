from pathlib import Path
from random import Random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from cardloom.plans.maintenance import read_quarter, remove_keyless_duplicates
from cardloom.runtime.folders import Folder
from cardloom.runtime.scratch import materialize
from cardloom.schemas import EVENT_TIME, PROFILE_A
from cardloom.sources import upserts
from cardloom.sources.dataset import read_table
from cardloom.sources.tables import FolderTable, transaction_table
from cardloom.sources.upserts import UpsertTable
from tests.support import (
    NOON,
    assert_same_rows,
    collect_column,
    make_df,
    transactions,
    collect_tuples,
)

ID_SCHEMA = {"id": "bigint"}
KEY_VALUE_SCHEMA = {"key": "string", "value": "int"}


def test_empty_table_is_readable_and_create_is_idempotent(spark, tmp_path):
    table = transaction_table(spark, str(tmp_path / "new")).create()
    assert dict(table.read().dtypes) == {**PROFILE_A.columns, "event_quarter": "string"}
    assert (table.read().count(), table.last_id()) == (0, 0)
    table.append(transactions(spark, []), "nothing")
    assert table.read().count() == 0
    table.append(transactions(spark, [{"id": 9}]), "no-time")
    assert collect_tuples(table.create().read().select("id", "event_quarter")) == [
        (9, None)
    ]


def test_read_raises_for_missing_table(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        FolderTable(spark, str(tmp_path / "typo"), ID_SCHEMA).read()


def test_read_rejects_directory_with_non_table_files(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "plain"))
    with pytest.raises(ValueError, match="not writes to this table"):
        FolderTable(spark, str(tmp_path / "plain"), ID_SCHEMA).read()


def test_append_is_idempotent_per_commit_name_and_reads_are_snapshots(spark, tmp_path):
    table = FolderTable(spark, str(tmp_path), ID_SCHEMA)
    table.append(spark.range(2), "z")
    snapshot_df = table.read()
    table.append(spark.range(50), "z")
    table.append(spark.range(2, 3), "a")
    assert table.commits() == ["z", "a"]
    assert collect_column(table.read(), "id", "id") == [0, 1, 2]
    assert (
        collect_column(snapshot_df, "id", "id")
        == collect_column(table.read_before("a"), "id", "id")
        == [0, 1]
    )
    assert spark.read.parquet(str(tmp_path)).count() == 3


def test_failed_append_leaves_no_partial_data(spark, tmp_path):
    table = FolderTable(spark, str(tmp_path), ID_SCHEMA)
    df = spark.range(100, numPartitions=10)
    failing_df = df.selectExpr("if(id < 95, id, raise_error('cut')) AS id")
    with pytest.raises(PySparkException, match="cut"):
        table.append(failing_df, "load")
    assert (table.commits(), table.read().count()) == ([], 0)
    table.append(spark.range(100), "load")
    assert spark.read.parquet(str(tmp_path)).count() == 100


def test_append_rejects_path_traversal_in_commit_name(spark, tmp_path):
    with pytest.raises(ValueError):
        FolderTable(spark, str(tmp_path), ID_SCHEMA).append(
            spark.range(1), "../elsewhere"
        )


def test_upserts_match_dict_semantics_across_compactions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(upserts, "MERGE_FACTOR", 3)
    table = UpsertTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"])
    expected = {}
    rng = Random(1)
    for step in range(10):
        deleted_key, *upserted_keys = rng.sample([None, "", "a", "A", "b"], 3)
        expected.pop(deleted_key, None)
        expected.update(dict.fromkeys(upserted_keys, step))
        rows = [
            {"key": deleted_key},
            *[{"key": key, "value": step} for key in upserted_keys],
        ]
        table.upsert(
            make_df(spark, KEY_VALUE_SCHEMA, rows),
            f"step-{step}",
            remove_if=F.isnull("value"),
        )
        table.upsert(
            make_df(spark, KEY_VALUE_SCHEMA, [{"key": "retry"}]), f"step-{step}"
        )
        assert_same_rows(collect_tuples(table.read()), list(expected.items()))
    assert all(
        "step-8" in path or "step-9" in path for path in table.read().inputFiles()
    )


def test_compaction_skips_older_rows_and_preserves_tombstones(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(upserts, "MERGE_FACTOR", 3)
    table = UpsertTable(spark, str(tmp_path), ID_SCHEMA, ["id"])
    table.upsert(spark.range(1000), "step-0")
    for step in range(1, 6):
        table.upsert(spark.range(step, step + 1), f"step-{step}", remove_if=True)
    [compacted_dir] = tmp_path.glob("*step-5")
    assert collect_column(spark.read.parquet(str(compacted_dir)), "id", "id") == [
        3,
        4,
        5,
    ]
    assert collect_column(table.read(), "id", "id") == [0, *range(6, 1000)]


def test_folder_listing_preserves_special_characters(spark, tmp_path):
    assert Folder(spark, str(tmp_path)).names() == []
    names = sorted(["a b", "a,b", "50%", "%20", "_mark", "line\nbreak", "é"])
    for name in names:
        (tmp_path / name).mkdir()
    assert Folder(spark, str(tmp_path)).names() == names


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None) or ""
    [path] = materialize(spark.range(1, numPartitions=1)).inputFiles()
    assert f"{checkpoint_dir}/cardloom-" in path


def test_read_quarter_prunes_partitions_and_rejects_invalid_labels(spark, tmp_path):
    table = transaction_table(spark, str(tmp_path))
    rows = [{EVENT_TIME: NOON}, {EVENT_TIME: NOON.replace(month=8)}, {}]
    table.append(transactions(spark, rows), "import")
    for path in Path(tmp_path).glob("*/event_quarter=2024-Q3/*.parquet"):
        path.write_text("made-up damage that any read of this file would trip over")
    assert collect_column(read_quarter(table, "2024-Q2"), "id") == [1]
    for label in ("2024-Q5", "2024-q2", "24-Q2", "2024-Q2\n", ""):
        with pytest.raises(ValueError):
            read_quarter(table, label)


def test_keyless_deduplication_preserves_other_rows_and_is_idempotent(
    spark, awkward_dir, tmp_path
):
    raw_df = read_table(spark, awkward_dir, "raw_transactions")
    deduped_table, rerun_table = (
        transaction_table(spark, str(tmp_path / name)) for name in "ab"
    )
    removed_ids = set(
        collect_column(remove_keyless_duplicates(raw_df, deduped_table), "id")
    )
    expected = [row for row in collect_tuples(raw_df) if row[0] not in removed_ids]
    assert removed_ids
    assert_same_rows(
        collect_tuples(deduped_table.read().select(*raw_df.columns)), expected
    )
    assert remove_keyless_duplicates(deduped_table.read(), rerun_table).isEmpty()
