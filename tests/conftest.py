"""Shared SparkSession and configuration fixtures."""

import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from tests.parallel import pytest_addoption, pytest_runtestloop
from tieflow.plans import limits
from tieflow.session import session_builder

__all__ = ["pytest_addoption", "pytest_runtestloop"]

# These limits force a graph with a few dozen edges to use the plans designed for billions of edges.
LARGE_SCALE_CONF = {
    limits.BROADCAST_BYTES: 200,
    limits.HOT_KEY_ROWS: 3,
    limits.TASK_ROWS: 12,
    limits.COMPONENT_EDGES: 4,
    limits.TASK_WORK: 12,
    limits.HUB_DEGREE: 2,
    limits.ROWS_PER_BUCKET: 8,
}

# The tests run thousands of tiny jobs whose runtime is dominated by code compilation and buffer allocation.
TINY_JOB_SETTINGS = {
    "spark.driver.memory": "4g",
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    "spark.buffer.pageSize": "1m",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.aggregate.fastHashMap.capacityBit": "10",
    "spark.sql.ui.explainMode": "simple",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """A small local SparkSession. Uses a non-UTC time zone to catch accidental dependencies on UTC."""
    session = (
        session_builder("tieflow tests")
        .master("local[2]")
        .config("spark.sql.shuffle.partitions", "2")
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("checkpoints")))
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.ui.showConsoleProgress", "false")
        .config(map=TINY_JOB_SETTINGS)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir() -> str:
    """The data directory for the smallest scale factor."""
    return _data_dir("sf0.001")


@pytest.fixture(scope="session")
def larger_data_dir() -> str:
    """A data directory with tables large enough to evaluate a model."""
    return _data_dir("sf0.01")


@pytest.fixture
def set_limits(
    spark: SparkSession,
) -> Iterator[Callable[[dict[limits.Limit, int]], None]]:
    """Override size limits for the duration of one test."""
    overridden_keys = []

    def apply_overrides(overrides: dict[limits.Limit, int]) -> None:
        for limit, value in overrides.items():
            spark.conf.set(limit.setting, value)
            overridden_keys.append(limit.setting)

    yield apply_overrides
    for key in overridden_keys:
        spark.conf.unset(key)


@pytest.fixture(params=["small_scale", "large_scale"])
def any_scale(request: pytest.FixtureRequest, set_limits: Callable) -> None:
    """Run a test once with the default plans and once with the large-scale plans."""
    set_limits(LARGE_SCALE_CONF if request.param == "large_scale" else {})


def _data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)
