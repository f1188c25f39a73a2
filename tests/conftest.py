import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from barlake.session import overridden
from tests import awkward


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    base_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.checkpoint.dir": str(base_dir / "shared"),
        "spark.driver.memory": "3g",
        "spark.log.level": "OFF",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    # Retry failed tasks, as a cluster would.
    session = (
        SparkSession.builder.master("local[*,2]").config(map=settings).getOrCreate()
    )
    yield session
    session.stop()


@pytest.fixture
def no_broadcasts(spark) -> Iterator[None]:
    """Disable automatic broadcast joins so that Spark plans as it would for large tables."""
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        yield


@pytest.fixture
def zone_with_clock_changes(spark) -> Iterator[None]:
    """Use a session time zone in which 2024-03-10 02:30 falls in a DST gap."""
    with overridden(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        yield


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return awkward.write_tables(
        tmp_path_factory.mktemp("awkward"), awkward.make_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return awkward.write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def folder(tmp_path):
    """Return a function that builds paths under the test's temporary directory."""
    return lambda name: str(tmp_path / name)
