"""Helpers for comparing results with a DuckDB reference query, ignoring row order."""

from __future__ import annotations

import contextlib
import io
import math
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from linekin.sources.inputs import INPUT_SCHEMAS

# SQL predicate: true if a row meets all ``conditions`` of an entry in the reference query's ``requests``.
PASSES_FILTERS = """len(conditions) = len([c FOR c IN conditions IF list_contains(
    c.allowed, [source_region, export_country, import_domestic, banner, department_num, class_num][c.field_no])])"""


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with the input tables registered as views."""
    connection = duckdb.connect()
    for table in INPUT_SCHEMAS:
        connection.execute(
            f"CREATE VIEW {table} AS SELECT * FROM '{data_dir}/{table}.parquet'"
        )
    return connection


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows as tuples in a deterministic order."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return in_order(zip(*[column.to_pylist() for column in table.columns]))


def explain_plan(df: DataFrame) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def in_order(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(
        rows, key=lambda row: repr([_normalize_for_sort(value) for value in row])
    )


def assert_same_rows(
    result: DataFrame | pa.Table, connection: duckdb.DuckDBPyConnection, sql: str
) -> None:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    reference = connection.sql(sql)
    assert (
        table.column_names == reference.columns
    ), f"{table.column_names} != {reference.columns}"
    actual = collect_sorted_rows(table)
    expected = in_order(reference.fetchall())
    for actual_row, expected_row in zip(actual, expected):
        assert _values_equal(
            actual_row, expected_row
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows, not {len(expected)}"
    assert expected, "two empty results prove nothing"


def _normalize_for_sort(value):
    if isinstance(value, list):
        return [_normalize_for_sort(element) for element in value]
    return round(value, 5) + 0.0 if isinstance(value, float) else value


def _values_equal(found, expected) -> bool:
    if isinstance(found, list | tuple) and isinstance(expected, list | tuple):
        return len(found) == len(expected) and all(map(_values_equal, found, expected))
    if isinstance(found, float) and isinstance(expected, float):
        return math.isclose(found, expected, rel_tol=1e-10, abs_tol=1e-12)
    return type(found) is type(expected) and found == expected
