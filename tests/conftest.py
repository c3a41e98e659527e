import os
from pathlib import Path

import pytest

from tallyhour.deployment import Deployment
from tallyhour.session import build_session
from tests.extracts import build_edge_case_tables, write_extract


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        # Plan compilation dominates run time on inputs this small, so cache and share the generated code.
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(autouse=True)
def far_from_utc(request):
    """Set the session time zone to UTC+05:45 to catch results that wrongly depend on it."""
    if "spark" in request.fixturenames:
        request.getfixturevalue("spark").conf.set(
            "spark.sql.session.timeZone", "Asia/Kathmandu"
        )


@pytest.fixture
def deployment(spark, tmp_path):
    """Return an empty deployment whose path contains URI and glob special characters."""
    root = tmp_path / "a b+[1]"
    return Deployment(spark, str(root), str(root / "landing"))


@pytest.fixture(scope="session")
def small_extract():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def large_extract():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def awkward_extract(tmp_path_factory):
    return write_extract(tmp_path_factory.mktemp("awkward"), build_edge_case_tables())


@pytest.fixture(scope="session")
def empty_extract(tmp_path_factory):
    return write_extract(
        tmp_path_factory.mktemp("empty"),
        {"event_origins": build_edge_case_tables()["event_origins"]},
    )
