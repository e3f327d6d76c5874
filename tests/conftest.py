import os
from pathlib import Path

import pytest

from pairfold import build_session
from tests.support import override_spark_conf

# The tests run many tiny jobs, so fast JIT compilation matters more than full optimization.
JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -Xmn512m"
)


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": 8,
            "spark.sql.session.timeZone": "UTC",
            "spark.sql.codegen.cache.maxEntries": 2000,
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": JVM_OPTIONS,
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def get_sample_dir(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def small_data():
    return get_sample_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_data():
    return get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def large_data():
    return get_sample_dir("sf0.1")


@pytest.fixture
def no_broadcasts(spark):
    """Disable broadcast joins to exercise the join strategies used for large tables."""
    with override_spark_conf(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        yield


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing so that small results span multiple partitions."""
    with override_spark_conf(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        yield
