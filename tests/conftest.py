from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from stocktide.operators.skew import MIN_HOT_ROWS_SETTING
from stocktide.session import build_session
from stocktide.sources.inputs import TABLES, Inputs
from stocktide.storage.store import Store
from tests.awkward import write_edge_case_tables
from tests.build import make_arrow_table
from tests.settings import changed_settings


@pytest.fixture(scope="session", autouse=True)
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Create a non-UTC Spark session to expose results that depend on the session time zone."""
    settings = {
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.driver.memory": "4g",
        "spark.log.level": "FATAL",
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.showConsoleProgress": "false",
    }
    return build_session("local[*]", settings)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(data_dir)
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    data_dir = tmp_path_factory.mktemp("empty")
    for name, schema in TABLES.items():
        pq.write_table(make_arrow_table(schema, []), data_dir / f"{name}.parquet")
    return str(data_dir)


@pytest.fixture
def awkward(spark: SparkSession, awkward_dir: str) -> Inputs:
    return Inputs(spark, awkward_dir)


@pytest.fixture
def store(spark: SparkSession, tmp_path: Path) -> Store:
    return Store(spark, str(tmp_path / "the store"))


@pytest.fixture
def as_on_a_cluster(spark: SparkSession) -> Iterator[None]:
    """Simulate large data: disable auto-broadcast and coalescing, and lower the hot key threshold."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        MIN_HOT_ROWS_SETTING: "1",
    }
    with changed_settings(spark, settings):
        yield
