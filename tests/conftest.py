"""Shared fixtures: a local Spark session and the datasets used to test the queries."""

import os
from pathlib import Path

import pytest

from cellfade.session import build_session
from tests import awkward
from tests.helpers import LOW_LIMITS, Warehouse, configured


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.default.parallelism": "8",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def tight_limits(spark):
    with configured(spark, LOW_LIMITS):
        yield


@pytest.fixture(scope="session")
def sample_tables(spark):
    return Warehouse(spark, Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_tables(spark, tmp_path_factory):
    return Warehouse(spark, awkward.write_tables(tmp_path_factory.mktemp("awkward")))


@pytest.fixture(scope="session")
def empty_tables(spark, tmp_path_factory):
    return Warehouse(
        spark, awkward.write_empty_tables(tmp_path_factory.mktemp("empty"))
    )


@pytest.fixture(params=["sample", "awkward"])
def warehouse(request):
    """Parametrize over the sample tables with default limits and the edge-case tables with ``LOW_LIMITS``."""
    if request.param == "awkward":
        request.getfixturevalue("tight_limits")
    return request.getfixturevalue(f"{request.param}_tables")
