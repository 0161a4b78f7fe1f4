"""Shared pytest fixtures for the Spark session and sample tables."""

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hoopmill.jobs.workspace import Workspace
from hoopmill.operators.sequences import GROUP_ROWS_SETTING
from hoopmill.runtime import build_session
from hoopmill.sources.tables import SCHEMAS, read_table, table_path
from tests.builders import table


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
        # A time zone with daylight saving exposes results that depend on the session time zone.
        "spark.sql.session.timeZone": "Europe/Paris",
        "spark.driver.memory": "3g",
        # Tests run many tiny jobs, which are faster with only the C1 JIT compiler.
        # Hadoop spawns a process for every local file that it writes, which vfork makes cheaper.
        "spark.driver.extraJavaOptions": (
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
            " -Djdk.lang.Process.launchMechanism=VFORK"
        ),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def archive(spark, data_dir):
    return read_table(spark, data_dir, "box_scores")


@pytest.fixture
def workspace(spark, tmp_path):
    return Workspace(spark, str(tmp_path / "work space"))


@pytest.fixture
def ask(spark, tmp_path):
    """Return a helper that writes the given rows as input tables and runs a query on them."""

    def run_query(query, **tables):
        for name, rows in tables.items():
            schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
            pq.write_table(
                pa.Table.from_pylist(rows, schema), table_path(str(tmp_path), name)
            )
        return query(spark, str(tmp_path))

    return run_query


@pytest.fixture
def arrive(spark, tmp_path):
    """Return a helper that appends rows to a table's directory and reads it as a new stream."""

    def append_and_stream(name, *rows):
        folder = tmp_path / name
        folder.mkdir(exist_ok=True)
        if rows:
            table(spark, name, list(rows)).coalesce(1).write.parquet(
                str(folder), mode="append"
            )
        return spark.readStream.schema(SCHEMAS[name]).parquet(str(folder))

    return append_and_stream


@pytest.fixture
def set_conf(spark):
    """Override session config for the duration of a test."""
    original_values = {}

    def override(name, value):
        original_values.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, value)

    yield override
    for name, value in original_values.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def tiny_windows(set_conf):
    """Treat any group of more than eight rows as too large for one task."""
    set_conf(GROUP_ROWS_SETTING, "8")
