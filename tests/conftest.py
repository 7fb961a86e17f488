from datetime import datetime

import pytest
from pyspark.sql import SparkSession

from floodmark.session import configure
from floodmark.storage.warehouse import Warehouse
from tests.awkward import EdgeCaseGenerator
from tests.support import write_exports

# Test runtime is dominated by query planning and compilation rather than data processing.
SMALL_QUERY_SETTINGS = {
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    "spark.driver.memory": "3g",
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


@pytest.fixture(scope="session")
def spark():
    """Create a local SparkSession that retries a failed task once, to mimic a cluster."""
    session = (
        SparkSession.builder.master("local[*, 2]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config(map=SMALL_QUERY_SETTINGS)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return configure(session)


@pytest.fixture
def set_conf(spark):
    """Override Spark configuration values for the duration of one test."""
    original_conf = {}

    def override_conf(name, value):
        original_conf.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, str(value))

    yield override_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    timestamps = [
        None,
        datetime(1970, 1, 1),
        datetime(2025, 1, 1),
        datetime(2025, 1, 1, 0, 0, 0, 1),
    ]
    events = [
        {"event_id": key or None, "ts": ts}
        for key in range(5)
        for ts in timestamps[: key or None] * 2
    ]
    return write_exports(
        tmp_path_factory.mktemp("awkward"),
        events=events,
        **EdgeCaseGenerator(seed=1).tables()
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return write_exports(tmp_path_factory.mktemp("empty"))
