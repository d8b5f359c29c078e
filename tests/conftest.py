import os

import pytest
from pyspark.sql import SparkSession

from tests.awkward_tables import write_tables
from tests.support import large_data_paths


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a SparkSession in a time zone with daylight saving time to expose any reliance on UTC."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .config("spark.sql.session.timeZone", "America/Sao_Paulo")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("checkpoints")))
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample_tables(data_dir):
    return f"{data_dir}/sf0.01"


@pytest.fixture(scope="session")
def large_sample_tables(data_dir):
    """Return the path to a sample dataset with enough assets to measure model accuracy."""
    return f"{data_dir}/sf0.1"


@pytest.fixture(scope="session")
def awkward_tables(spark, tmp_path_factory):
    return write_tables(spark, str(tmp_path_factory.mktemp("awkward")))


@pytest.fixture(scope="session")
def empty_tables(spark, tmp_path_factory):
    return write_tables(spark, str(tmp_path_factory.mktemp("empty")), empty=True)


@pytest.fixture
def as_if_large(spark):
    with large_data_paths(spark):
        yield
