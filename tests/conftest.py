"""Fixtures shared by all tests."""

from __future__ import annotations

import os

import pytest

from lendflow.session import build_session
from lendflow.sinks.outputs import OutputFolder
from tests.awkward import build_edge_case_library
from tests.library import Library


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A Spark session deliberately not in UTC, since results must not depend on its time zone."""
    overrides = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "6g",
    }
    session = build_session("lendflow tests", "local[*]", overrides)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def conf(spark):
    """Override the Spark session configuration for one test and restore it afterwards."""
    original_conf = {}

    def set_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture(scope="session")
def sample():
    """Path to a realistic sample library dataset."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder with the sample tables in sf0.01/", False
        )
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    """Path to a small edge-case dataset with nulls, duplicates, ties and orphaned foreign keys."""
    return build_edge_case_library(tmp_path_factory.mktemp("awkward"), seed=1).save()


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    """Path to a dataset in which every table is empty."""
    return Library(tmp_path_factory.mktemp("empty")).save()


@pytest.fixture(params=["sample", "awkward"])
def data(request):
    """Input path, parametrized over the sample and edge-case datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def library(tmp_path):
    """An empty ``Library`` builder for a test to populate."""
    return Library(tmp_path / "input")


@pytest.fixture
def outputs(spark, tmp_path):
    """An empty output folder."""
    return OutputFolder(spark, tmp_path / "out")
