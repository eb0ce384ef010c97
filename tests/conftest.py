"""Shared fixtures for the Spark session and test warehouses."""

import os
import threading
from collections.abc import Callable, Iterator
from itertools import count
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from loadcast.operators.skew import HOT_KEY_ROWS_CONF
from loadcast.session import build_session, overridden
from tests.awkward import write_edge_case_warehouse
from tests.books import write_warehouse

pytest.register_assert_rewrite("tests.comparison")

# The suite runs many short queries, which finish faster without the optimizing JIT compiler.
JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)

# Exercise large-data code paths on small tables: disable auto-broadcast joins and lower the hot key threshold.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    HOT_KEY_ROWS_CONF: "8",
}

LOSSES = 30


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    session = build_session(
        "loadcast tests",
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            # Use a time zone with daylight saving time; results must not depend on it.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": JVM_OPTIONS,
            "spark.stage.maxConsecutiveAttempts": "100",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.ui.explainMode": "simple",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
        },
    )
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    with overridden(spark, LARGE_DATA_SETTINGS):
        yield


@pytest.fixture
def losing_executors(spark: SparkSession) -> Iterator[None]:
    """Simulate host failures by unregistering all shuffle output at increasing intervals."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    host = spark_env.blockManager().blockManagerId().host()
    stop_event = threading.Event()

    def drop_shuffle_outputs():
        for iteration in range(LOSSES):
            if not stop_event.wait(0.2 + 0.02 * iteration):
                spark_env.mapOutputTracker().removeOutputsOnHost(host)

    fault_injector = threading.Thread(target=drop_shuffle_outputs)
    fault_injector.start()
    yield
    stop_event.set()
    fault_injector.join()


@pytest.fixture(scope="session")
def data_folder() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_books(data_folder: Path) -> str:
    return str(data_folder / "sf0.01")


@pytest.fixture(scope="session")
def awkward_books(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_edge_case_warehouse(
        tmp_path_factory.mktemp("awkward"),
        seed=int(os.environ.get("AWKWARD_SEED", "1")),
    )


@pytest.fixture
def books(tmp_path: Path) -> Callable[..., str]:
    """Return a factory that writes the given rows to a new warehouse directory."""
    counter = count()
    return lambda **rows_by_table: write_warehouse(
        tmp_path / f"books{next(counter)}", **rows_by_table
    )


@pytest.fixture
def output(tmp_path: Path) -> str:
    return str(tmp_path / "output")
