import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests.odd_shop import generate_edge_case_tables
from tests.shops import write_tables
from tillbook.session import start_session, temporary_defaults


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    settings = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = start_session("tillbook-tests", "local[4]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def as_on_a_cluster(spark) -> Iterator[None]:
    """Disable automatic broadcast joins and partition coalescing to simulate large-table plans."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with temporary_defaults(spark, settings):
        yield


@pytest.fixture(scope="session")
def small_source() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_source() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_source(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_source(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def folder(tmp_path) -> str:
    return str(tmp_path / "output")
