import os
from pathlib import Path

import pytest

from tallyhall.session import build_session, temporary_settings
from tests.awkward import EdgeCaseGenerator, write_tables
from tests.support import NO_AUTO_BROADCAST_CONF


@pytest.fixture(scope="session")
def spark():
    # Use a time zone with DST to expose any dependence on the session time zone.
    options = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/Sao_Paulo",
        "spark.driver.memory": "6g",
    }
    session = build_session("local[*]", options)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tiny_dir(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def small_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_tables():
    return EdgeCaseGenerator(seed=1).tables()


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory, awkward_tables):
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward_tables)


@pytest.fixture
def large_plans(spark):
    """Disable automatic broadcast joins to exercise the query plans used at cluster scale."""
    with temporary_settings(spark, NO_AUTO_BROADCAST_CONF):
        yield


@pytest.fixture(params=["small plans", "large plans"])
def either_plan(request):
    if request.param == "large plans":
        request.getfixturevalue("large_plans")
