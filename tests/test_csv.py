"""Tests for CSV file reading and record parsing. The malformed records are synthetic."""

import csv
import json
from collections import defaultdict
from random import Random

import pytest

from cardloom.operators.records import parse_records
from cardloom.plans.ingest import (
    Store,
    build_delivery_report,
    load_files,
    publish_files,
)
from cardloom.queries.ingest import publish_csv_messages
from cardloom.queries.ingest_sql import SCAN_CSV_FILES
from cardloom.schemas import FIELDS, IS_HEADER, MESSAGE_ORDER, RECORD_ORDER
from cardloom.sources.csv_files import read_csv_records
from cardloom.sources.dataset import table_path
from cardloom.sources.topics import FolderTopic
from tests.support import (
    assert_matches_sql,
    collect_column,
    csv_records,
    collect_dicts,
    get_physical_plan,
    stored_rows,
    collect_tuples,
)


def collect_parsed_records(records_df, *fields):
    return [
        row[3:]
        for row in collect_tuples(parse_records(records_df, fields), *RECORD_ORDER)
    ]


def read_expected_records(data_dir):
    """Parse all data records with Python's csv module, ordered by file name and record number."""
    files = defaultdict(list)
    for row in sorted(
        stored_rows(data_dir, "csv_records"), key=lambda row: row["record_no"]
    ):
        files[row["file_name"]].append(row["record_text"])
    readers = [csv.DictReader(files[name]) for name in sorted(files)]
    return [
        {k: v for k, v in row.items() if k is not None}
        for reader in readers
        for row in reader
    ]


def test_fields_are_resolved_by_per_file_header(spark):
    files = {
        "a": [",amt,job", "0,1,x"],
        "b": ['"job","AMT"', "y,2"],
        "c": ["amt,job,amt", "3,z,4"],
    }
    assert collect_parsed_records(csv_records(spark, files), "amt", "job") == [
        ("1", "x"),
        (None, "y"),
        ("4", "z"),
    ]


def test_parsing_distinguishes_empty_from_null_and_preserves_text(spark):
    expected = {
        ",": ("", ""),
        '"",""': ("", ""),
        " ": (" ", None),
        "null, \\N ,surplus": ("null", " \\N "),
        '"A, ""B"" C","ends in \\"': ('A, "B" C', "ends in \\"),
        '"two\nlines",#1': ("two\nlines", "#1"),
        '"""",5" pipe': ('"', '5" pipe'),
        "amt,job": ("amt", "job"),
        '"' + 'x""' * 50_000 + '",': ('x"' * 50_000, ""),
    }
    records_df = csv_records(spark, {"f": ["amt,job", "", *expected]})
    assert collect_parsed_records(records_df, "amt", "job") == list(expected.values())


@pytest.mark.parametrize("line_end", ["\n", "\r\n", "\r"])
def test_file_split_across_partitions_round_trips(spark, setting, tmp_path, line_end):
    rng = Random(3)
    fragments = ["a", "é", " ", ",", '"', "\n", "\r\n", "\r", "\\", '",', ',"']
    rows = [
        tuple("".join(rng.choices(fragments, k=rng.randrange(6))) for _ in range(3))
        for _ in range(4000)
    ]
    with open(tmp_path / "one big+file.csv", "w", newline="", encoding="utf-8") as file:
        csv.writer(file, lineterminator=line_end).writerows(
            [("job", "amt", "city"), *rows]
        )
    setting("spark.sql.files.maxPartitionBytes", "3000")

    records_df = read_csv_records(spark, str(tmp_path))
    assert collect_parsed_records(records_df, "job", "amt", "city") == rows
    assert set(collect_column(records_df, "file_name")) == {"one big+file.csv"}


def test_file_names_are_relative_to_input_path(spark, tmp_path):
    for month in ("07", "08"):
        (tmp_path / month).mkdir()
        (tmp_path / month / "part.csv").write_text(f"﻿amt\n{month}", encoding="utf-8")
    records_df = parse_records(read_csv_records(spark, str(tmp_path))).select(
        "file_name", "amt"
    )
    assert collect_tuples(records_df, "amt") == [
        ("07/part.csv", "07"),
        ("08/part.csv", "08"),
    ]
    single_file_df = read_csv_records(spark, str(tmp_path / "07" / "part.csv"))
    assert set(collect_column(single_file_df, "file_name")) == {"part.csv"}


def test_quote_in_unquoted_field_does_not_merge_records(spark, tmp_path):
    (tmp_path / "f.csv").write_text(
        'job,amt\npipe 5",1\nb,2\n"c\nd",3\n7" nail,4\ne,5\n'
    )
    jobs = collect_parsed_records(read_csv_records(spark, str(tmp_path)), "job")
    assert jobs == [('pipe 5"',), ("b",), ("c\nd",), ('7" nail',), ("e",)]


def test_multiline_field_has_no_line_limit(spark, tmp_path):
    field = "line\n" * 20_000
    (tmp_path / "f.csv").write_text(f'job,amt\n"{field}",1\nb,2\n')
    assert collect_parsed_records(
        read_csv_records(spark, str(tmp_path)), "job", "amt"
    ) == [(field, "1"), ("b", "2")]


def test_multiline_records_over_broadcast_threshold_do_not_shuffle_other_lines(
    spark, setting, tmp_path
):
    setting("spark.sql.autoBroadcastJoinThreshold", "4k")
    rows = [("one line" if i % 10 else "two\nlines", str(i)) for i in range(1000)]
    (tmp_path / "f.csv").write_text(
        "job,amt\n" + "".join(f'"{job}",{amt}\n' for job, amt in rows)
    )
    records_df = read_csv_records(spark, str(tmp_path))
    assert collect_parsed_records(records_df, "job", "amt") == rows
    assert "BroadcastHashJoin LeftAnti" in get_physical_plan(records_df)


def test_reads_all_files_regardless_of_name_or_line_ending(spark, tmp_path):
    names = [".b.csv", "_a.csv", "_old/c.csv", "d[1]{*} 5%.csv", "new/_e.csv"]
    for i, name in enumerate(names):
        line_end = ["\n", "\r", "\r\n"][i % 3]
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text(
            f'"odd\n\rname",x,amt{line_end},,{i}{line_end}', newline=""
        )
    (tmp_path / "_SUCCESS").touch()
    records_df = parse_records(read_csv_records(spark, str(tmp_path)))
    assert collect_column(records_df, "file_name", "amt") == names
    assert collect_parsed_records(
        read_csv_records(spark, str(tmp_path / "_a.csv")), "amt"
    ) == [("1",)]
    assert read_csv_records(spark, str(tmp_path / "_SUCCESS")).isEmpty()


def test_load_quarantines_truncated_records_and_keeps_valid_ones(spark, tmp_path):
    (input_dir := tmp_path / "deliveries").mkdir()
    (input_dir / "a.csv").write_text("amt,job\n1,a\n")
    (input_dir / "cut.csv").write_text('amt,job\n2,"b\nb"\n3,"c')
    (input_dir / "open.csv").write_text('amt,job\n4,"d\n5,e\n')
    store = Store.open(spark, str(tmp_path / "store"))
    report_df = build_delivery_report(store, load_files(spark, str(input_dir), store))
    assert collect_column(store.transactions.read(), "job", "amt") == ["a", "b\nb", "e"]
    assert collect_column(report_df, "damaged", "file_name") == [False, True, True]
    assert collect_tuples(store.quarantine.read().drop("rejected_at"), "source") == [
        ("cut.csv", 3, '3,"c', "unclosed_quote"),
        ("open.csv", 1, '4,"d', "unclosed_quote"),
    ]

    topic = FolderTopic(spark, str(tmp_path / "topic"))
    publish_files(spark, str(input_dir / "cut.csv"), topic)
    payloads = map(json.loads, collect_column(topic.read(), "payload", *MESSAGE_ORDER))
    assert list(payloads) == [{"amt": "2", "job": "b\nb"}, '3,"c']


@pytest.mark.parametrize(("last_record", "line_scans"), [('2,"cut', 0), ("2,b", 1)])
def test_load_avoids_extra_scan_for_headers(
    spark, tmp_path, written_plans, last_record, line_scans
):
    (tmp_path / "f.csv").write_text(f"amt,job\n1,a\n{last_record}")
    load_files(
        spark, str(tmp_path / "f.csv"), Store.open(spark, str(tmp_path / "store"))
    )
    layout_plan = next(plan for plan in written_plans if "slots#" in plan)
    assert (
        layout_plan.count("serial:bigint") == line_scans
        and "Subquery" not in layout_plan
    )


@pytest.mark.parametrize("broadcast_limit", ["64m", "4k", "-1"])
def test_marking_headers_preserves_records(spark, setting, tmp_path, broadcast_limit):
    setting("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    files = {
        "alone": "amt,job",
        "blank": "\namt\n",
        "cut": 'amt,"job\n1,a\n',
        "long": "job,amt\n" + '"b\nb",2\n' * 100,
        "repeats": "amt\r3\r3\r\ramt\r",
        "spanning": '"x\r\ny\r\nz",amt\r\n,4\r\n',
    }
    for name, text in files.items():
        (tmp_path / name).write_text(text, newline="")
    unmarked_df = read_csv_records(spark, str(tmp_path))
    marked_df = read_csv_records(spark, str(tmp_path), mark_headers=True)
    assert collect_dicts(marked_df.drop(IS_HEADER), *RECORD_ORDER) == collect_dicts(
        unmarked_df, *RECORD_ORDER
    )
    assert collect_column(
        marked_df.filter(IS_HEADER), "file_name", "file_name"
    ) == list(files)
    amounts = [(amt,) for amt in (None, "1", *["2"] * 100, "3", "3", "amt", "4")]
    assert (
        collect_parsed_records(marked_df, "amt")
        == collect_parsed_records(unmarked_df, "amt")
        == amounts
    )


def test_records_read_from_files_match_reference_sql(spark, any_dir, tmp_path):
    for row in sorted(
        stored_rows(any_dir, "csv_records"), key=lambda row: row["record_no"]
    ):
        with open(
            tmp_path / row["file_name"], "a", newline="", encoding="utf-8"
        ) as file:
            file.write(row["record_text"] + "\n")
    parsed_df = parse_records(read_csv_records(spark, str(tmp_path))).select(
        "file_name", *FIELDS
    )
    assert_matches_sql(parsed_df, any_dir, SCAN_CSV_FILES)


def test_publishing_sends_every_record_in_order(spark, any_dir, tmp_path):
    topic = FolderTopic(spark, str(tmp_path))
    publish_files(spark, table_path(any_dir, "csv_records"), topic)
    payloads = collect_column(topic.read(), "payload", *MESSAGE_ORDER)
    assert [json.loads(payload) for payload in payloads] == read_expected_records(
        any_dir
    )


def test_published_message_columns_match_payload_fields(spark, data_dir):
    rows = collect_dicts(publish_csv_messages(spark, data_dir))
    assert len(rows) == len(read_expected_records(data_dir))
    for row in rows:
        payload = json.loads(row.pop("payload"))
        assert list(row) == ["trans_num", "merchant", "street", "amt"]
        assert row == {name: payload.get(name) for name in row}


def test_missing_input_raises_and_publishes_nothing(spark, tmp_path):
    topic = FolderTopic(spark, str(tmp_path / "topic")).create()
    with pytest.raises(FileNotFoundError, match="absent.csv"):
        publish_files(spark, str(tmp_path / "absent.csv"), topic)
    assert topic.commits() == []
