import os
from pathlib import Path

import pytest

from cardloom.runtime.scratch import scratch_scope
from cardloom.runtime.session import build_session
from cardloom.scaling import joins
from tests.awkward import write_edge_case_tables
from tests.support import get_physical_plan


@pytest.fixture(scope="session")
def spark():
    """Create a SparkSession in a time zone with daylight saving, to expose time zone dependencies."""
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    with scratch_scope(session):
        yield session


@pytest.fixture(scope="session", autouse=True)
def small_keys_count_as_hot():
    """Lower the hot-key threshold so that small test tables exercise the salting and slicing paths."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(joins, "MIN_HOT_ROWS", 3_000)
        yield


@pytest.fixture(scope="session")
def data_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def large_data_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    output_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(output_dir)
    return str(output_dir)


@pytest.fixture(params=["data_dir", "awkward_dir"])
def any_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def setting(spark):
    """Yield a function that overrides session settings for the duration of the test."""
    original_values = {}

    def set_conf(key, value):
        original_values.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_values.items():
        spark.conf.set(key, value)


@pytest.fixture
def no_broadcasts(setting):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")


@pytest.fixture
def written_plans(spark, monkeypatch):
    """Capture the physical plan of each DataFrame written during the test, in write order."""
    df_class, plans = type(spark.range(0)), []
    get_writer = df_class.write.fget

    def capture_plan(df):
        plans.append(get_physical_plan(df))
        return get_writer(df)

    monkeypatch.setattr(df_class, "write", property(capture_plan))
    return plans
