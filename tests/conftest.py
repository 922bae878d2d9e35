"""Fixtures for a local Spark session, the sample tables, and an edge-case copy of them."""

import os
from pathlib import Path

import pytest

from clonoseek.session import build_session, default_settings
from tests.awkward_tables import write_edge_case_copy, write_empty_copy
from tests.helpers import as_if_large


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            # The tests run thousands of tiny jobs, too short to benefit from the optimising JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            # Use a large UTC offset to catch jobs that depend on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Auckland",
        }
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def sample_dir():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def large_dir():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.1"))


@pytest.fixture(scope="session")
def awkward_dir(small_dir, tmp_path_factory):
    return write_edge_case_copy(small_dir, tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(small_dir, tmp_path_factory):
    return write_empty_copy(small_dir, tmp_path_factory.mktemp("empty"))


@pytest.fixture
def at_scale(spark):
    with as_if_large(spark):
        yield


@pytest.fixture
def tiny_splits(spark, monkeypatch):
    """Force even small files into many input splits, each divided into blocks of a few lines."""
    monkeypatch.setattr("clonoseek.sources.split_tables.LINES_PER_BLOCK", 4)
    with default_settings(spark, {"spark.sql.files.maxPartitionBytes": "700"}):
        yield


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request):
    """Run a test on the sample tables, and on the edge-case copy with settings that simulate large tables."""
    if request.param == "awkward":
        request.getfixturevalue("at_scale")
    return request.getfixturevalue(f"{request.param}_dir")
