"""Shared test fixtures."""

import uuid

import pytest

from martwright.session import build_session
from martwright.storage.namespace import Namespace
from tests.landings import EdgeCaseTables, write_landing

pytest.register_assert_rewrite("tests.support")

# Test inputs are too small to benefit from the optimizing JIT compiler or a concurrent GC. Huge pages, where available,
# avoid most page faults, which are expensive on a virtual machine.
JAVA_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g -XX:+UseParallelGC -XX:MetaspaceSize=512m "
    "-XX:+IgnoreUnrecognizedVMOptions -XX:+UseTransparentHugePages"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A local SparkSession shared by all tests."""
    folder = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "8g",
            "spark.driver.extraJavaOptions": f"{JAVA_OPTIONS} -Dderby.system.home={folder}",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.warehouse.dir": str(folder / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def namespace(spark, tmp_path):
    """An empty namespace."""
    return Namespace(spark, f"test_{uuid.uuid4().hex}", str(tmp_path / "namespace"))


@pytest.fixture(scope="session")
def odd_folder(tmp_path_factory):
    """A landing directory of edge-case tables that pass staging validation."""
    return EdgeCaseTables(seed=3, loadable=True).write(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def refused_folder(tmp_path_factory):
    """A landing directory of edge-case tables with duplicate keys and invalid flags in their current rows."""
    return EdgeCaseTables(seed=2, loadable=False).write(
        tmp_path_factory.mktemp("refused")
    )


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory):
    """A landing directory of empty tables."""
    return write_landing(tmp_path_factory.mktemp("empty"))
