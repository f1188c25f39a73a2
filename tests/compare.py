"""Compare Spark results against expected rows or a query's reference SQL run in DuckDB."""

import math
from collections.abc import Callable, Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from barlake.sources.tables import TABLE_SCHEMAS
from barlake.sqlfiles import load_query_sql

TABLES = (*TABLE_SCHEMAS, "wide_frames")

Rows = DataFrame | Iterable[Sequence]

_REL_TOLERANCE = 1e-9
_ABS_TOLERANCE = 1e-11


def database(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with one view per input table."""
    connection = duckdb.connect()
    for table in TABLES:
        path = Path(data_dir) / f"{table}.parquet"
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {table} AS SELECT * FROM '{files}'")
    return connection


def run_reference_sql(query: Callable, data_dir: str) -> pa.Table:
    with database(data_dir) as connection:
        return connection.sql(load_query_sql(query)).to_arrow_table()


def fetch_sql_rows(query: Callable, data_dir: str) -> list[tuple]:
    return _to_tuples(run_reference_sql(query, data_dir))


def assert_matches_sql(spark: SparkSession, query: Callable, data_dir: str) -> None:
    """Assert that the query returns the same columns, types and rows as its reference SQL."""
    expected = run_reference_sql(query, data_dir)
    actual = query(spark, data_dir).toArrow()
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert_rows(_to_tuples(actual), _to_tuples(expected))


def assert_rows(actual: Rows, expected: Rows) -> None:
    """Assert that rows match in any order. Doubles use a tolerance; NaN equals only NaN."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for row, wanted in zip(actual, expected):
        assert len(row) == len(wanted) and all(
            map(_values_match, row, wanted)
        ), f"{row} is not {wanted}"
    assert len(actual) == len(expected)


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _sort_rows(rows: Rows) -> list[tuple]:
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return sorted(map(tuple, rows), key=_sort_key)


def _sort_key(row: tuple) -> tuple:
    """Sort by non-float values first, so that rounding errors rarely affect the order."""
    exact = [repr(value) for value in row if not isinstance(value, float)]
    rounded = [
        f"{value + 0.0:.7g}" if isinstance(value, float) else "" for value in row
    ]
    return exact, rounded


def _values_match(value: object, wanted: object) -> bool:
    if isinstance(value, float) and isinstance(wanted, float):
        both_nan = math.isnan(value) and math.isnan(wanted)
        return both_nan or math.isclose(
            value, wanted, rel_tol=_REL_TOLERANCE, abs_tol=_ABS_TOLERANCE
        )
    return value == wanted
