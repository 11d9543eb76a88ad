"""Shared fixtures: a Spark session and two directories of input tables."""

import itertools
import os

import pytest

from eventsieve import Store, build_session
from eventsieve.sources import filesystem
from tests import odd_tables

JVM_OPTIONS = (
    # Java 17's default encoding when no locale is set. Results must not depend on it.
    "-Dfile.encoding=US-ASCII",
    # Test jobs are too short to benefit from the optimising JIT compiler.
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -XX:+UseTransparentHugePages -Xms2g",
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    config = {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Results must not depend on the time zone. This one has a half-hour offset and a DST change in the test data.
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": " ".join(JVM_OPTIONS),
    }
    session = build_session("local[*]", config)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """Return the directory of realistic sample tables, on the order of ten thousand rows."""
    return os.path.join(
        os.environ.get("TEST_DATA_DIR") or pytest.skip("TEST_DATA_DIR is not set"),
        "sf0.01",
    )


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Write small tables of edge cases and return their directory."""
    return odd_tables.write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session", params=["odd_dir", "sample_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def stop_before_commit(monkeypatch):
    """Return a function that lets ``after`` commits succeed, then fails the next one once its tables are written."""
    original_publish = filesystem.publish_text

    def inject_failure(after: int = 0):
        call_counter = itertools.count()

        def publish_or_fail(*args):
            if next(call_counter) == after:
                raise InterruptedError("stopped by the test")
            original_publish(*args)

        monkeypatch.setattr(filesystem, "publish_text", publish_or_fail)

    return inject_failure
