"""Shared fixtures for the Spark session, test data and settings that force the query plans for large, skewed data."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from playcut import LogParser, build_session
from tests import made_up
from tests.helpers import LARGE_DATA_SETTINGS, settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    spark_conf = {
        # Use four cores and retry a failed task once.
        "spark.master": "local[4,2]",
        "spark.driver.memory": "6g",
        # Non-UTC time zones expose any dependence on the system or session time zone.
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Duser.timezone=Asia/Kolkata",
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.sql.shuffle.partitions": "2",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
    }
    session = build_session("playcut-tests", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def as_if_large(spark):
    with settings(spark, LARGE_DATA_SETTINGS):
        yield


@pytest.fixture(params=["small", "large"])
def either_size(request, spark):
    with settings(spark, LARGE_DATA_SETTINGS if request.param == "large" else {}):
        yield


@pytest.fixture(scope="session")
def lookup(spark):
    return made_up.create_lookup_df(spark)


@pytest.fixture(scope="session")
def parser(lookup):
    return LogParser(lookup)
