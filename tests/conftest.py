"""Shared fixtures for the Spark session and test archives."""

import os
import time

import pytest
from pyspark.sql import SparkSession

from tests import awkward_archive


@pytest.fixture(scope="session")
def spark():
    # Spark returns timestamps to Python in the process time zone, and expected values are in UTC.
    os.environ["TZ"] = "UTC"
    time.tzset()
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.ui.retainedExecutions", "10")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample(spark):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.001", pytrace=False)
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def awkward(spark, tmp_path_factory):
    return awkward_archive.write(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty(spark, tmp_path_factory):
    return awkward_archive.write(tmp_path_factory.mktemp("empty"), with_rows=False)
