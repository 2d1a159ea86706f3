"""Fixtures shared by all tests."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from panelrisk.queries.folder import DataFolder
from panelrisk.session import build_session
from tests.samples import write_edge_case_tables

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "8g",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Root directory of the sample tables, with one subdirectory per scale factor."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small(spark: SparkSession, data_root: Path) -> DataFolder:
    """Sample tables at the smallest scale factor."""
    return DataFolder(spark, str(data_root / "sf0.001"))


@pytest.fixture(scope="session")
def sample(spark: SparkSession, data_root: Path) -> DataFolder:
    """Sample tables with enough closure events to train a model."""
    return DataFolder(spark, str(data_root / "sf0.01"))


@pytest.fixture(scope="session")
def awkward(
    spark: SparkSession, data_root: Path, tmp_path_factory: pytest.TempPathFactory
) -> DataFolder:
    """Sample tables in random row order, with edge-case rows added."""
    output_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(data_root / "sf0.01", output_dir)
    return DataFolder(spark, str(output_dir))
