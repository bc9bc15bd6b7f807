from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from spokehouse.session import start_session
from spokehouse.settings import (
    BROADCAST_BYTES,
    DENSE_POSITION_THRESHOLD,
    JOIN_ROWS_PER_TASK,
    MEDIAN_SORT_ROWS,
)
from spokehouse.sinks.warehouse import Warehouse
from spokehouse.sources.tables import INPUT_SCHEMAS
from spokehouse.workspace import unique_id
from tests.support.odd_tables import EdgeCaseTables
from tests.support.tables import add_rows


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    session = start_session(
        "tests",
        {
            # Allow two attempts per task, so that tests can exercise task retries as on a cluster.
            "spark.master": "local[*,2]",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            # Use a time zone with daylight saving, since results must not depend on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def cramped_spark(spark) -> SparkSession:
    """Return a session with thresholds low enough that small inputs take the code paths meant for large ones."""
    session = spark.newSession()
    session.conf.set(BROADCAST_BYTES.key, 0)
    session.conf.set(JOIN_ROWS_PER_TASK.key, 20)
    session.conf.set(MEDIAN_SORT_ROWS.key, 3)
    session.conf.set(DENSE_POSITION_THRESHOLD.key, 1)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return session


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"), f"test_{unique_id()}")


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("odd")
    EdgeCaseTables(seed=1).write(folder)
    return str(folder)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("empty")
    for table in INPUT_SCHEMAS:
        add_rows(folder, table, [])
    return str(folder)
