"""Test helpers for comparing results with each other and with the reference SQL statements."""

from __future__ import annotations

import math
from collections.abc import Iterable
from itertools import product

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from ledgerhouse.plain_sql import statement
from ledgerhouse.sources.schemas import BY_TABLE

TABLES = (*BY_TABLE, "landed_files", "landed_lines")
SMALL_DATASETS = ("sample", "awkward", "empty")


def parametrize_jobs(
    *jobs: str, on: Iterable[str] = SMALL_DATASETS
) -> pytest.MarkDecorator:
    """Parametrize a test over each job and dataset so it can request the ``result`` and ``duck`` fixtures."""
    return pytest.mark.parametrize(("job", "data"), list(product(jobs, on)))


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection loaded with the tables in ``data_dir``."""
    connection = duckdb.connect(config={"threads": 2})
    for table in TABLES:
        connection.execute(f"CREATE TABLE {table} AS FROM '{data_dir}/{table}.parquet'")
    return connection


def query_expected_result(
    connection: duckdb.DuckDBPyConnection, name: str, query: str = "FROM plain"
) -> pa.Table:
    """Return the result of a reference SQL statement, or of a query that reads it as the ``plain`` CTE."""
    return connection.sql(f"WITH plain AS ({statement(name)}) {query}").to_arrow_table()


def sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows as tuples in ascending order, with nulls last."""
    table = result.toArrow() if isinstance(result, DataFrame) else result

    def sort_key(row: tuple) -> list[tuple]:
        return [
            (value is None, round(value, 5) if isinstance(value, float) else value)
            for value in row
        ]

    return sorted(
        zip(*(column.to_pylist() for column in table.columns), strict=True),
        key=sort_key,
    )


def assert_tables_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order and floating-point rounding errors."""
    actual, expected = (
        result.toArrow() if isinstance(result, DataFrame) else result
        for result in (actual, expected)
    )
    assert actual.column_names == expected.column_names, (
        actual.column_names,
        expected.column_names,
    )
    for got, want in zip(actual.schema, expected.schema, strict=True):
        assert getattr(got.type, "value_type", got.type) == getattr(
            want.type, "value_type", want.type
        ), (got, want)
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)
    for got, want in zip(sorted_rows(actual), sorted_rows(expected), strict=True):
        assert got == want or all(map(_values_match, got, want)), (got, want)


def _values_match(got: object, want: object) -> bool:
    if isinstance(got, float) and isinstance(want, float):
        return math.isclose(got, want, rel_tol=1e-12, abs_tol=1e-13)
    return got == want
