import os

import pytest

from duesbook.session import build_session
from tests import association, odd_rows
from tests.tables import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.driver.memory": "4g",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def spark_without_broadcasts(spark):
    """Return a session with auto-broadcast joins disabled, so jobs run as they would at scale."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def get_sample_dir(scale):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


@pytest.fixture(scope="session")
def small_dir():
    return get_sample_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return get_sample_dir("sf0.1")


@pytest.fixture(scope="session")
def association_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("association"), **association.tables())


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), **odd_rows.tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))
