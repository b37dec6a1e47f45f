"""Shared fixtures for the Spark session and input tables."""

import os
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from tests.building import make_arrow_table
from tests.odd_rows import EDGE_CASE_ROWS
from tickfold.session import build_session
from tickfold.sources.tables import TABLE_SCHEMAS


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    spark_conf = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        # Tests run many tiny jobs, for which the optimising JIT compiler only adds overhead.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("scratch")),
        # Use a half-hour UTC offset so that any dependence on local time shows in the results.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session(8, spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tables_root() -> Path:
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 datasets."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(spark: SparkSession, tables_root: Path, tmp_path_factory) -> str:
    """Return a directory of the sf0.001 input tables with `EDGE_CASE_ROWS` added."""
    directory = tmp_path_factory.mktemp("tables")
    for name, schema in TABLE_SCHEMAS.items():
        edge_cases = make_arrow_table(schema, EDGE_CASE_ROWS[name])
        sample_table = pq.read_table(tables_root / "sf0.001" / f"{name}.parquet").cast(
            edge_cases.schema
        )
        pq.write_table(
            pa.concat_tables([edge_cases, sample_table]), directory / f"{name}.parquet"
        )
    return str(directory)


@pytest.fixture(scope="session")
def empty_dir(spark: SparkSession, tmp_path_factory) -> str:
    """Return a directory of empty input tables."""
    directory = tmp_path_factory.mktemp("empty-tables")
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(make_arrow_table(schema, []), directory / f"{name}.parquet")
    return str(directory)
