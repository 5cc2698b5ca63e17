import os
import re

import pytest

from orderlake.session import build_session
from orderlake.sources.parquet import create_table
from tests.awkward import write_edge_case_tables


@pytest.fixture(scope="session")
def spark():
    """Provide a session in a time zone with daylight saving time, which must not affect results."""
    settings = {
        "spark.driver.memory": "4g",
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("orderlake tests", local_cores=8, settings=settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Provide a function that overrides a Spark config value for the duration of the test."""
    original_conf = {}

    def set_conf(name, value):
        original_conf.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def broadcast_keys(monkeypatch, capsys):
    """Provide a function listing each broadcast join's first key, including in scratch tables."""

    def explain_and_create(df, path):
        df.explain()
        return create_table(df, path)

    def get_join_keys(result_df):
        result_df.explain()
        return re.findall(r"Broadcast\w+Join .*?(\w+)#", capsys.readouterr().out)

    monkeypatch.setattr("orderlake.sources.scratch.create_table", explain_and_create)
    return get_join_keys


def _get_data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.", 2
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def small_dir():
    return _get_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return _get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return _get_data_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("empty"), size=0)
