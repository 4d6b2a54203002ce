"""End-to-end CLI tests, from CSV files on disk to JSON output. The input data is synthetic."""

import json

import pytest

from cardloom import cli
from cardloom.sources.database import Database
from cardloom.sources.dataset import table_path
from tests.support import stored_rows

SAMPLE_CSV = """\
trans_num,trans_date_trans_time,cc_num,category,state,amt,is_fraud,street
t1,2024-05-01 10:00:00,1.1E+2,fuel,CA,10.00,0,"1 Elm Row
Rear door"
t2,5/2/2024 9:30,110,fuel,CA,20.00,1,
t1,2024-05-01 10:00:00,110,fuel,CA,99.00,0,
t3,2024-05-03,111,fuel,Texas,5.00,0,
"""
SERVED_FEATURES = {
    "quarter_label": "2024-Q2",
    "batch_run_ts": "2024-06-30T22:00:00",
    "category": "fuel",
    "state": "CA",
    "avg_amt": 15,
    "total_transactions": 2,
    "fraud_count": 1,
    "fraud_rate": 0.5,
    "avg_velocity_per_card": 2,
}
RUN_TIME_ARG = "--run-time 2024-07-01T00:00+02:00"


@pytest.fixture
def run(spark, tmp_path, capsys, monkeypatch):
    """Provide a CLI runner that uses the test session, expands @ to tmp_path and returns stdout."""
    (tmp_path / "may.csv").write_text(SAMPLE_CSV)
    monkeypatch.setattr(cli, "build_session", lambda: spark)

    def run_command(command, status=0):
        assert cli.main(command.replace("@", f"{tmp_path}/").split()) == status
        return capsys.readouterr().out

    return run_command


def test_pipeline_stages_run_individually(run):
    run("publish --input @may.csv --topic @topic")
    run(f"features --store @store --snapshots @features {RUN_TIME_ARG}", status=1)
    run(
        "consume --topic @topic --store @store --position @at --progress @progress --batch-size 3"
    )
    assert "|10.00|1 " in run("find-number --store @store --number t1")
    run(f"features --store @store --snapshots @features {RUN_TIME_ARG}")
    run(f"check --store @store --snapshots @features {RUN_TIME_ARG}")
    run("check --store @store --snapshots @features --run-time 2024-07-02", status=1)
    latest = json.loads(run("latest --snapshots @features"))
    assert latest == {"quarter": "2024-Q2", "count": 1, "data": [SERVED_FEATURES]}
    lookup_result = json.loads(
        run("lookup --snapshots @features --quarter 2024-Q2 --state ca")
    )
    assert lookup_result == {"count": 1, "data": [SERVED_FEATURES]}
    run("lookup --snapshots @features --limit 5001", status=1)
    run(
        f"correct --topic @topic --store @store --corrected @corrected --snapshots @restated {RUN_TIME_ARG}"
    )
    assert json.loads(run("latest --snapshots @restated"))["data"] == [
        {**SERVED_FEATURES, "avg_amt": 59.5}
    ]
    run(
        "correct --topic @topic --store @store --corrected @store --snapshots @restated",
        status=1,
    )
    assert "0.333333" in run(
        f"topic-to-quarter --topic @topic --warehouse @second {RUN_TIME_ARG}"
    )


def test_loads_files_and_snapshots_earlier_quarter(run):
    counts = run("load --input @may.csv --store @store --name may")
    assert "|may|may.csv|4|1|1|2|" in counts.replace(" ", "")
    preview = run(
        "quarter-features --store @store --snapshots @out --for-quarter 2024-Q2"
    )
    assert "0.500000" in preview
    run("load --input @june.csv --store @store", status=1)


def test_end_to_end_pipeline_is_idempotent(run):
    for _ in range(2):
        stdout = run(
            f"files-to-features --input @may.csv --warehouse @warehouse {RUN_TIME_ARG}"
        )
        assert json.loads(stdout)["data"] == [SERVED_FEATURES]


def test_existing_parquet_tables_can_be_read_and_imported(run, data_dir):
    transactions_path = table_path(data_dir, "raw_transactions")
    history_path = table_path(data_dir, "feature_history")
    run(
        f"check --store {transactions_path} --snapshots {history_path} --run-time 2024-12-21"
    )
    assert json.loads(run(f"lookup --snapshots {history_path} --limit 3"))["count"] == 3
    for _ in range(2):
        run(f"import-store --source {transactions_path} --store @store")
    run("features --store @store --snapshots @features")
    feature_rows = json.loads(run("latest --snapshots @features"))["data"]
    expected_count = len(stored_rows(data_dir, "raw_transactions"))
    assert sum(row["total_transactions"] for row in feature_rows) == expected_count


def test_commands_support_database_backend(run, spark):
    db_arg = f"--database {Database.embedded(spark).url}"
    run(f"load --input @may.csv --store @store {db_arg}")
    run(f"import-store --source @other.parquet --store @store {db_arg}", status=1)
    run(f"features --store @store --snapshots features {db_arg} {RUN_TIME_ARG}")
    assert json.loads(run(f"lookup --snapshots features --state ca {db_arg}"))[
        "data"
    ] == [SERVED_FEATURES]


def test_report_is_written_to_output_path(run, spark, data_dir, tmp_path):
    run(f"report --query raw_column_profile --data {data_dir} --output @profile")
    assert spark.read.parquet(str(tmp_path / "profile")).count() == 22
