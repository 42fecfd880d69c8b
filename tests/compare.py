"""Helpers for comparing a DataFrame with expected rows or a SQL query result, ignoring row order."""

import math
import re
from pathlib import Path

import duckdb

from salesmart.sources.tables import SCHEMAS, get_table_path

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def connect(data_dir):
    """Return a DuckDB connection with the source tables in ``data_dir`` registered as views."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        path = get_table_path(data_dir, table)
        file_pattern = f"{path}/*.parquet" if Path(path).is_dir() else path
        connection.execute(
            f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{file_pattern}')"
        )
    return connection


def fetch_sql_rows(data_dir, query):
    """Run a query against the source tables in ``data_dir`` and return its rows."""
    return connect(data_dir).sql(query).fetchall()


def _row_sort_key(row):
    non_float_keys = [
        (value is None, str(value)) for value in row if not isinstance(value, float)
    ]
    return non_float_keys, [
        float(f"{value:.8g}") for value in row if isinstance(value, float)
    ]


def _values_equal(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def _normalize_row(row):
    return tuple(
        value.normalize() + 0 if hasattr(value, "normalize") else value for value in row
    )


def assert_rows_equal(df, expected):
    """Assert that ``df`` has exactly the expected rows, including duplicates, with a float tolerance of 1e-9."""
    actual, expected = (
        sorted(map(_normalize_row, rows), key=_row_sort_key)
        for rows in (df.collect(), expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"found {actual_row}, wanted {expected_row}"
    assert len(actual) == len(
        expected
    ), f"surplus {actual[len(expected):][:3]}, missing {expected[len(actual):][:3]}"


def assert_matches_sql(df, data_dir, query):
    """Assert that ``df`` has the same columns, types and rows as the DuckDB query result."""
    relation = connect(data_dir).sql(query)
    expected_types = [
        _SPARK_TYPES.get(str(dtype), re.sub(r"\s", "", str(dtype).lower()))
        for dtype in relation.types
    ]
    assert df.dtypes == list(zip(relation.columns, expected_types))
    assert_rows_equal(df, relation.fetchall())
