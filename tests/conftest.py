"""Shared fixtures for the Spark session and input directories."""

from __future__ import annotations

import os

import pytest

from tallymill.operators.skew import HOT_KEY_SETTING
from tallymill.session import build_session
from tests import awkward_inputs
from tests.support import write_inputs


@pytest.fixture(scope="session")
def spark():
    # Use a time zone with daylight saving to expose results that depend on the session time zone.
    session = build_session(
        4,
        {"spark.sql.session.timeZone": "America/New_York", "spark.driver.memory": "6g"},
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def typical(data_dir) -> str:
    """Return a directory of realistic, medium-sized tables."""
    return f"{data_dir}/sf0.01"


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    """Return a directory of small tables with many nulls, ties, duplicates, boundary values and hot keys."""
    return write_inputs(
        tmp_path_factory.mktemp("awkward"), **awkward_inputs.tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    """Return a directory of empty tables."""
    return write_inputs(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["typical", "awkward", "empty"])
def folder(request) -> str:
    """Parametrize a test over all input directories."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def many_hot_keys(spark):
    """Treat every key with more than two rows as hot."""
    spark.conf.set(HOT_KEY_SETTING, "2")
    yield
    spark.conf.unset(HOT_KEY_SETTING)
