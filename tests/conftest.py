"""Shared Spark session and archive fixtures."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from minutegauge import configure
from tests.awkward import make_edge_case_tables
from tests.building import write_archive

# The suite runs thousands of jobs too short to benefit from the JVM's optimising JIT compiler.
FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    """Yield a local session allowing two attempts per task, to simulate executor loss recovery."""
    session = (
        SparkSession.builder.master("local[*, 2]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", FAST_STARTUP_JVM_OPTIONS)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield configure(session)
    session.stop()


@pytest.fixture
def short_of_cores(spark) -> SparkSession:
    """Return a new session that splits files by size only, as if splits far outnumbered cores."""
    session = spark.newSession()
    session.conf.set("spark.sql.files.minPartitionNum", "1")
    return configure(session)


@pytest.fixture(scope="session")
def small_archive() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_archive() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_archive(tmp_path_factory, small_archive) -> str:
    """Extend the small archive with edge cases: ties, boundaries, hot keys and unusual values."""
    return write_archive(
        tmp_path_factory.mktemp("awkward"), make_edge_case_tables(), base=small_archive
    )


@pytest.fixture(scope="session")
def empty_archive(tmp_path_factory) -> str:
    return write_archive(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def root(tmp_path) -> str:
    """Return a temporary path that does not exist yet."""
    return str(tmp_path / "root")
