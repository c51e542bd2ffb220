"""Shared pytest fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from quilate.core.scratch import CHECKPOINT_SETTING
from quilate.operators.phone_rules import PhoneRules
from quilate.session import build_session
from quilate.sources.tables import PHONE_RULES_SCHEMA
from tests.awkward_tables import RULES, write_edge_case_tables
from tests.support import NO_BROADCAST_CONF, NON_UTC_CONF, session_settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "quilate-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "3g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get(CHECKPOINT_SETTING, None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    yield session
    session.stop()


@pytest.fixture
def as_if_large(spark):
    with session_settings(spark, NO_BROADCAST_CONF):
        yield


@pytest.fixture
def far_from_utc(spark):
    with session_settings(spark, NON_UTC_CONF):
        yield


@pytest.fixture(scope="session")
def sample_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(data_dir, seed=1)
    return str(data_dir)


@pytest.fixture(scope="session")
def rules(spark):
    return PhoneRules(spark.createDataFrame(RULES, PHONE_RULES_SCHEMA))
