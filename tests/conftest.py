"""Shared fixtures for the Spark session, sample data and test data factories.

All customers, accounts and codes created by the tests are synthetic.
"""

import inspect
import os
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from parcelmill import Run, Settings, build_session
from parcelmill.queries import discover_queries
from parcelmill.sources.store import TableStore
from parcelmill.sources.tables import SCHEMAS, Sources
from tests import awkward

pytest.register_assert_rewrite("tests.comparing")


def make_arrow_table(schema, rows):
    records = [dict(zip(schema.names, row)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    config = {
        "spark.driver.memory": "4g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", config)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    """Return the folder containing the sample data at several scale factors."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tiny(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def small(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_tables(tiny, tmp_path_factory):
    folder = tmp_path_factory.mktemp("awkward")
    awkward.write_edge_case_tables(Path(tiny), folder)
    return str(folder)


@pytest.fixture(scope="session")
def empty_tables(tiny, tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty")
    awkward.write_empty_tables(Path(tiny), folder)
    return str(folder)


@pytest.fixture(scope="session")
def frame(spark):
    """Build a DataFrame from a DDL schema or source table name, padding short rows with nulls."""

    def make_df(schema, *rows):
        struct = StructType.fromDDL(SCHEMAS.get(schema, schema))
        return spark.createDataFrame(make_arrow_table(struct, rows), struct)

    return make_df


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path / "tables"))


@pytest.fixture
def run_over(spark, frame, empty_tables, tmp_path):
    """Build a ``Run`` from the given source rows. Runs within a test share an output directory."""

    def make_run(target=None, **tables):
        frames = {name: frame(name, *rows) for name, rows in tables.items()}
        settings = Settings(output_dir=str(tmp_path / "out"), target=target)
        return Run(spark, Sources(spark, empty_tables, frames), settings)

    return make_run


@pytest.fixture
def answer(spark, tmp_path, tmp_path_factory):
    """Run a query on the given source rows, using the same output directory as ``run_over``."""

    def run_query(name, **tables):
        folder = tmp_path_factory.mktemp("sources")
        query = discover_queries()[name]
        for table, schema in SCHEMAS.items():
            arrow_table = make_arrow_table(
                StructType.fromDDL(schema), tables.get(table, ())
            )
            pq.write_table(arrow_table, folder / f"{table}.parquet")
        if "settings" in inspect.signature(query).parameters:
            return query(spark, str(folder), Settings(output_dir=str(tmp_path / "out")))
        return query(spark, str(folder))

    return run_query
