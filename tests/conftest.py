"""Shared Spark session and dataset fixtures."""

import os
from pathlib import Path

import pytest

from tests import awkward_data
from tests.support import SIMULATED_CLUSTER_CONF, write_test_tables
from wardlight.session import build_session, session_settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    scratch_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(scratch_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(scratch_dir / "catalog"),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def as_on_a_cluster(spark):
    with session_settings(spark, SIMULATED_CLUSTER_CONF):
        yield


@pytest.fixture(scope="session")
def data_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def hospital_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_hospital_dir(data_root):
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_test_tables(
        tmp_path_factory.mktemp("awkward"), awkward_data.tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_test_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["hospital", "awkward", "empty"])
def any_dir(request):
    """Parametrize over the datasets, using the simulated cluster config for the edge-case dataset."""
    if request.param == "awkward":
        request.getfixturevalue("as_on_a_cluster")
    return request.getfixturevalue(f"{request.param}_dir")
