import uuid

import pytest
from pyspark.sql import SparkSession

from stridebeat.sinks.tables import create_database
from tests.awkward_data import make_edge_case_tables, write_tables
from tests.support import data_dir, settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        # Retry failed tasks, as a cluster would.
        SparkSession.builder.master("local[*, 2]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        # Results must not depend on the session time zone, so run the tests in an unusual one.
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def database(spark, tmp_path):
    """Create an empty database with a unique name."""
    return create_database(
        spark, f"test_{uuid.uuid4().hex}", str(tmp_path / "the database")
    )


@pytest.fixture
def no_broadcast(spark):
    """Disable automatic broadcast joins so that joins are planned as they are on large data."""
    with settings(spark, autoBroadcastJoinThreshold="-1"):
        yield


@pytest.fixture(scope="session")
def sample_data():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["sample_data", "awkward_data"])
def data(request):
    """Return each data directory for query comparisons. Edge-case data runs with shuffle joins."""
    if request.param == "awkward_data":
        request.getfixturevalue("no_broadcast")
    return request.getfixturevalue(request.param)
