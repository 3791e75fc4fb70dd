import itertools

import pytest
from pyspark.sql import functions as F

from clickledger import Warehouse
from clickledger.jobs.steps import Stopped
from clickledger.schemas import INPUT_SCHEMAS
from clickledger.session import build_session
from clickledger.sources.folders import Folder
from tests.awkward import generate_edge_case_tables
from tests.support import CLUSTER_SETTINGS, sample_dir, write_warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "clickledger-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_dir / "shared"),
            "spark.sql.warehouse.dir": str(tmp_dir / "catalog"),
            "spark.sql.maxMetadataStringLength": "10000",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    session._jvm.java.lang.System.setProperty(
        "derby.stream.error.file", str(tmp_dir / "derby.log")
    )
    return session


@pytest.fixture
def warehouse(spark, tmp_path):
    """Return a factory that builds a warehouse from rows keyed by table name."""
    counter = itertools.count()
    return lambda **tables: Warehouse(
        spark, write_warehouse(tmp_path / f"input-{next(counter)}", **tables)
    )


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark session config for the duration of the test."""
    original_conf = {}

    def apply_overrides(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield apply_overrides
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def as_on_a_cluster(settings):
    settings(CLUSTER_SETTINGS)


@pytest.fixture
def crash_at_commit(monkeypatch):
    """Return a function that injects a one-time commit failure for the table whose path contains ``table``.

    The failure occurs once all data files are written: just before the commit, or just after it if ``after`` is set.
    """
    original_create_text = Folder.create_text

    def inject_failure(table, after=False):
        def failing_create_text(folder, name, text):
            if table not in folder.path:
                return original_create_text(folder, name, text)
            monkeypatch.setattr(Folder, "create_text", original_create_text)
            if after:
                original_create_text(folder, name, text)
            raise Stopped(table)

        monkeypatch.setattr(Folder, "create_text", failing_create_text)

    return inject_failure


@pytest.fixture
def rows_read(spark, monkeypatch):
    """Return a function that starts counting rows read per input table and returns a getter for the current counts."""
    original_scan = Warehouse._scan

    def start_counting():
        accumulators = {
            name: spark.sparkContext.accumulator(0) for name in INPUT_SCHEMAS
        }

        def instrumented_scan(tables, name):
            df = original_scan(tables, name)
            accumulator = accumulators[name]

            @F.udf("boolean")
            def count_row(_):
                accumulator.add(1)
                return True

            return df.filter(count_row(df[0]))

        monkeypatch.setattr(Warehouse, "_scan", instrumented_scan)
        return lambda: {
            name: accumulator.value
            for name, accumulator in accumulators.items()
            if accumulator.value
        }

    return start_counting


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_warehouse(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_warehouse(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request, awkward_dir):
    return sample_dir("sf0.01") if request.param == "sample" else awkward_dir
