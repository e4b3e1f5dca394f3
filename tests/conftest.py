import os
import uuid
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests import odd_data
from tierline.session import build_session, settings
from tierline.tables.warehouse import Warehouse

_SMALL_JOB_SPARK_CONF = {
    "spark.default.parallelism": "3",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    options = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("managed")),
        # Use a time zone with daylight saving to expose results that incorrectly depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*,2]", options | _SMALL_JOB_SPARK_CONF)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory, small_dir: str) -> str:
    return odd_data.write(tmp_path_factory.mktemp("odd"), small_dir, odd_data.build())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory, small_dir: str) -> str:
    return odd_data.write(
        tmp_path_factory.mktemp("empty"), small_dir, dict.fromkeys(odd_data.build(), [])
    )


@pytest.fixture(params=["medium_dir", "odd_dir", "empty_dir"])
def data_dir(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over the regular, edge-case and empty datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path) -> Iterator[Warehouse]:
    yield Warehouse(spark, f"test_{uuid.uuid4().hex}", str(tmp_path / "hourly tables"))
    assert not spark.streams.active


@pytest.fixture
def no_broadcast(spark: SparkSession) -> Iterator[None]:
    """Disable automatic broadcast joins."""
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield
