"""Shared fixtures for the Spark session and synthetic course datasets."""

from __future__ import annotations

import pytest
from pyspark.sql import SparkSession

from cohortwatch.runtime import session_settings
from tests.courses import write_course
from tests.support import LARGE_SCALE_CONF

# This zone skips an hour for DST during the course, which exposes unintended time zone conversions.
ZONE_WITH_DAYLIGHT_SAVING = "America/New_York"
# These options reduce JVM startup time, since the tests run many short queries.
FAST_JVM_OPTIONS = (
    "-XX:+UseSerialGC -Xmn192m -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=400m"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", ZONE_WITH_DAYLIGHT_SAVING)
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.buffer.pageSize", "1m")
        .config("spark.stage.maxConsecutiveAttempts", "50")
        .config("spark.sql.ui.retainedExecutions", "10")
        .config("spark.driver.memory", "2g")
        .config("spark.driver.extraJavaOptions", FAST_JVM_OPTIONS)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if session.conf.get("spark.checkpoint.dir", None) is None:
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    return session


@pytest.fixture
def as_if_huge(spark):
    """Force the code paths used for large datasets."""
    with session_settings(spark, LARGE_SCALE_CONF):
        yield


@pytest.fixture(scope="session")
def odd_course(tmp_path_factory) -> str:
    """A small course dataset with many nulls, ties, duplicates and hot keys."""
    return write_course(tmp_path_factory.mktemp("odd-course"))


@pytest.fixture(scope="session")
def empty_course(tmp_path_factory) -> str:
    """A course dataset whose tables are all empty."""
    return write_course(tmp_path_factory.mktemp("empty-course"), filled=())
