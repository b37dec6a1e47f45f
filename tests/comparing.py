"""Helpers for comparing Spark results with reference SQL, other results and expected rows."""

from collections.abc import Iterable, Sequence
from math import isclose, isnan

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tickfold.plans.sql import load_sql
from tickfold.sources.tables import TABLE_SCHEMAS


def run_sql(name: str, data_dir: str) -> pa.Table:
    """Run the library's SQL query `name` in DuckDB against the tables in `data_dir`."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in TABLE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return connection.sql(load_sql(name)).to_arrow_table()


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect the rows as tuples, with timestamps in UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float | int):
        return isclose(left, right, rel_tol=1e-9, abs_tol=1e-11) or (
            isnan(left) and isnan(right)
        )
    return left == right


def assert_rows_equal(
    actual: DataFrame | pa.Table, expected: Iterable[Sequence]
) -> None:
    """Assert that the rows match in any order, comparing floats within a tolerance."""
    table = actual.toArrow() if isinstance(actual, DataFrame) else actual
    is_float = [pa.types.is_floating(field.type) for field in table.schema]
    sort_columns = sorted(range(len(is_float)), key=is_float.__getitem__)

    def sort_key(row: Sequence) -> list[tuple]:
        return [(row[column] is not None, row[column]) for column in sort_columns]

    actual_rows = sorted(collect_rows(table), key=sort_key)
    expected_rows = sorted(expected, key=sort_key)
    for row, expected_row in zip(actual_rows, expected_rows):
        assert len(row) == len(expected_row) and all(
            map(_values_equal, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_tables_equal(actual: DataFrame, expected: DataFrame | pa.Table) -> None:
    """Assert that the column names, types and rows match."""
    tables = [
        result.toArrow() if isinstance(result, DataFrame) else result
        for result in (actual, expected)
    ]
    actual_schema, expected_schema = (
        [(field.name, field.type.id) for field in table.schema] for table in tables
    )
    assert actual_schema == expected_schema, f"{tables[0].schema} != {tables[1].schema}"
    assert_rows_equal(tables[0], collect_rows(tables[1]))
