import os
from pathlib import Path

import pytest

from tests.support.feeds import write_inputs
from tillhouse import RunConfig
from tillhouse.session import build_session

pytest.register_assert_rewrite("tests.support.results")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # Use a time zone with DST to check that store-local timestamps are unaffected by it.
        "spark.sql.session.timeZone": "America/Halifax",
        "spark.ui.showConsoleProgress": "false",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root():
    """Return the directory containing the sample tables for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def inputs(tmp_path):
    """Write the given input tables, with small defaults for the rest, and return the directory."""
    return lambda **tables: write_inputs(tmp_path / "data", **tables)


@pytest.fixture
def config(tmp_path):
    return RunConfig(output_root=str(tmp_path / "warehouse"))


@pytest.fixture
def set_conf(spark):
    """Override Spark session settings for one test and restore them on teardown."""
    original_conf = {}

    def override_conf(settings):
        for name, value in settings.items():
            original_conf.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield override_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)
