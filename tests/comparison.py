"""Helpers for comparing Spark results with DuckDB and inspecting query plans."""

import contextlib
import io
import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from regulars.plans import shared_sql_steps
from regulars.sources.parquet import INPUT_SCHEMAS, table_path

SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "BIGINT": "bigint",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR[]": "array<string>",
    "MAP(VARCHAR, DOUBLE)": "map<string,double>",
}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each input table."""
    connection = duckdb.connect()
    for table in INPUT_SCHEMAS:
        path = Path(table_path(data_dir, table))
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).create_view(table)
    return connection


def run_reference_sql(data_dir: str, query: str) -> list[tuple]:
    """Run a query in DuckDB and return its rows. The query may reference the shared SQL steps."""
    with connect_duckdb(data_dir) as connection:
        return connection.sql(shared_sql_steps() + query).fetchall()


def assert_matches_sql(result: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that column names, types, column order and rows match DuckDB, ignoring row order."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        expected_types = [SPARK_TYPES[str(dtype)] for dtype in expected.types]
        assert result.dtypes == list(zip(expected.columns, expected_types))
        assert_same_rows(result.collect(), expected.fetchall())


def assert_same_rows(actual: list, expected: list) -> None:
    def sort_key(row: tuple) -> str:
        return repr([value for value in row if not isinstance(value, (float, dict))])

    for left, right in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"{left} != {right}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def get_physical_plan(df: DataFrame) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-12, abs_tol=1e-12)
    return left == right
