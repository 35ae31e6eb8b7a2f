import os

import pytest
from pyspark import cloudpickle

import tests
from passagemill.operators.blocks import RoutedProbes
from passagemill.session import get_session
from tests.awkward_tables import make_edge_case_rows, make_no_match_rows, write_tables
from tests.support import settings

cloudpickle.register_pickle_by_value(tests)

FAST_STARTUP_JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"

# Low thresholds force small test tables through the code paths for large tables.
LOW_LIMITS_CONF = {
    "spark.passagemill.broadcast.maxRows": 16,
    "spark.passagemill.block.maxRows": 24,
    "spark.sql.execution.arrow.maxRecordsPerBatch": 7,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}


def pytest_addoption(parser):
    parser.addoption(
        "--all-tables", action="store_true", help="add barren and empty tables"
    )


def pytest_generate_tests(metafunc):
    if "any_tables" in metafunc.fixturenames:
        extra_datasets = (
            ["barren", "empty"]
            if metafunc.config.getoption("--all-tables", False)
            else []
        )
        metafunc.parametrize(
            "any_tables", ["sample", "awkward", *extra_datasets], indirect=True
        )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a local SparkSession that retries failed tasks, as a cluster would."""
    session = get_session(
        "passagemill-tests",
        {
            "spark.master": "local[*, 2]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": FAST_STARTUP_JVM_OPTIONS,
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_tables():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def larger_tables():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def awkward_tables(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), make_edge_case_rows())


@pytest.fixture(scope="session")
def barren_tables(spark, tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("barren"), make_no_match_rows(), n_files=1
    )


@pytest.fixture(scope="session")
def empty_tables(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {}, n_files=1)


@pytest.fixture
def any_tables(request):
    return request.getfixturevalue(f"{request.param}_tables")


@pytest.fixture
def tiny_limits(spark):
    with settings(spark, LOW_LIMITS_CONF):
        yield


@pytest.fixture
def probed_cells(monkeypatch):
    """Return a list that records each cell scan's total number of probes across all queries."""
    probe_counts = []
    original_join = RoutedProbes.join

    def counting_join(probes, *args):
        probe_counts.append(probes.n_meetings)
        return original_join(probes, *args)

    monkeypatch.setattr(RoutedProbes, "join", counting_join)
    return probe_counts
