import os
from pathlib import Path

import pytest

from faremill.session import build_session, overriding
from faremill.sources.warehouse import Warehouse
from tests import made_up


@pytest.fixture(scope="session")
def spark():
    # A time zone with DST and a half-hour offset exposes any job that depends on the session time zone.
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.driver.memory": "4g",
        # Tests run many short jobs, where the overhead of the JVM's optimising JIT compiler outweighs the speedup.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.ui.showConsoleProgress": "false",
    }
    # Retry failed tasks once to mimic a cluster.
    session = build_session("local[4,2]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def small_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def data_dir_of(spark, tmp_path_factory):
    """Return a factory that builds a directory of input tables from lists of rows; omitted tables are empty."""
    return lambda **tables: made_up.write_tables(
        tmp_path_factory.mktemp("tables"), tables
    )


@pytest.fixture(scope="session")
def awkward_dir(data_dir_of):
    return data_dir_of(**made_up.make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(data_dir_of):
    return data_dir_of()


@pytest.fixture(scope="session")
def model_only_dir(data_dir_of):
    return data_dir_of(fare_models=[made_up.make_model_record(1, "net", 1, [8])])


@pytest.fixture
def unmerged_shuffles(spark):
    """Disable AQE shuffle partition coalescing so that a test can inspect how rows are distributed."""
    with overriding(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        yield
