import os
from contextlib import ExitStack

import pytest

from daycast.session import build_session, with_setting
from tests import odd_tables
from tests.support import LARGE_DATA_SETTINGS, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tiny_data():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def small_data():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def medium_data():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), **odd_tables.all_tables())


@pytest.fixture(scope="session")
def learnable_data(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("learnable"), **odd_tables.learnable_tables()
    )


@pytest.fixture(scope="session")
def no_data(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def configure(spark):
    """Override session settings for the duration of one test."""
    with ExitStack() as stack:
        yield lambda name, value: stack.enter_context(with_setting(spark, name, value))


@pytest.fixture
def as_if_large(configure):
    for setting in LARGE_DATA_SETTINGS.items():
        configure(*setting)
