import os
import time
from pathlib import Path

import pytest

from tests.awkward_tables import write_edge_case_tables
from tieout.session import start_session

pytest.register_assert_rewrite("tests.helpers")

_JVM_OPTIONS = (
    "-XX:+UseParallelGC",
    "-Xmn300m",
    "-XX:TieredStopAtLevel=1",
    "-XX:ReservedCodeCacheSize=400m",
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a SparkSession with two attempts per task and a DST time zone, which must not affect results.

    Python itself runs in UTC, so collected timestamps are in UTC.
    """
    os.environ["TZ"] = "UTC"
    time.tzset()
    session = start_session(
        "tieout tests",
        {
            "spark.master": "local[*,2]",
            "spark.driver.memory": "3g",
            # Thousands of tiny jobs run fastest with a small young generation and only the C1 JIT compiler.
            "spark.driver.extraJavaOptions": " ".join(_JVM_OPTIONS),
            "spark.buffer.pageSize": "1m",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.codegen.cache.maxEntries": "4000",
            "spark.sql.ui.explainMode": "simple",
            "spark.default.parallelism": "4",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


class _DataDirs(dict):
    """Resolves the ``typical`` directory lazily, so only tests that use it require ``TEST_DATA_DIR``."""

    def __missing__(self, name):
        return str(Path(os.environ["TEST_DATA_DIR"], {"typical": "sf0.01"}[name]))


@pytest.fixture(scope="session")
def data_dirs(tmp_path_factory):
    """Return the directories of the ``typical``, ``awkward`` (small, edge-case) and ``empty`` datasets."""
    edge_case_dir = tmp_path_factory.mktemp("awkward")
    empty_dir = tmp_path_factory.mktemp("empty")
    write_edge_case_tables(edge_case_dir)
    write_edge_case_tables(empty_dir, size=0)
    return _DataDirs(awkward=str(edge_case_dir), empty=str(empty_dir))
