import os
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from monthwise.session import build_session
from monthwise.sources.inputs import SCHEMAS, table_path
from monthwise.storage.folders import Folder
from tests.support.build import make_arrow_table
from tests.support.odd_rows import EDGE_CASE_ROWS


@pytest.fixture(scope="session")
def spark():
    config = {
        "spark.master": "local[*]",
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "2g",
        # Tests run many short jobs, which are best served by the JVM's C1 compiler and parallel garbage collector.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=256m -XX:+UseParallelGC",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("monthwise tests", config)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_data() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def data(spark, tmp_path_factory) -> str:
    """Directory of the sample tables with edge-case rows appended."""
    sample_dir = Path(os.environ["TEST_DATA_DIR"], "sf0.01")
    data_dir = tmp_path_factory.mktemp("data")
    for name, schema in SCHEMAS.items():
        tables = [
            pq.read_table(table_path(sample_dir, name)),
            make_arrow_table(schema, EDGE_CASE_ROWS[name]),
        ]
        pq.write_table(pa.concat_tables(tables), table_path(data_dir, name))
    return str(data_dir)


@pytest.fixture(scope="session")
def duck(data) -> duckdb.DuckDBPyConnection:
    """DuckDB connection with a view for each table in `data`."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.read_parquet(table_path(data, name)).create_view(name)
    return connection


@pytest.fixture
def folder(spark, tmp_path) -> Folder:
    return Folder(spark, str(tmp_path))
