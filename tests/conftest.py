import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tallyplane.session import build_session
from tallyplane.settings import BROADCAST_BYTES, TILE_ROWS, configured
from tests.odd_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        }
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(folder)
    return str(folder)


@pytest.fixture
def cramped(spark) -> Iterator[SparkSession]:
    """Lower the size limits so that small tables are split, tiled and shuffled like large ones."""
    limits = {
        BROADCAST_BYTES: "300",
        TILE_ROWS: "16",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "37",
        "spark.sql.files.maxPartitionBytes": "3000",
        "spark.sql.files.openCostInBytes": "1",
        "spark.sql.shuffle.partitions": "3",
    }
    with configured(spark, limits):
        yield spark


@pytest.fixture(params=["roomy", "cramped"])
def any_limits(request, spark) -> SparkSession:
    return request.getfixturevalue("cramped") if request.param == "cramped" else spark


@pytest.fixture(params=["sample", "odd"])
def data_dir(request, spark) -> str:
    """Provide the sample tables with default limits, then the edge-case tables with low limits."""
    if request.param == "odd":
        request.getfixturevalue("cramped")
    return request.getfixturevalue(f"{request.param}_dir")
