"""Helpers for collecting and comparing query results."""

import math

import duckdb
import pytest

from tillhouse.plans.sql import inline_dependencies
from tillhouse.sources.schemas import INPUT_COLUMNS


def rows(df, *columns):
    """Collect a DataFrame's rows as sorted tuples, nulls last."""
    selected_df = df.select(*columns) if columns else df
    return sorted(map(tuple, selected_df.collect()), key=_nulls_last_key)


def values(df, column):
    """Collect one column's values in sorted order, nulls last."""
    return [value for (value,) in rows(df, column)]


def collect_by_key(df, key_column, *columns):
    """Collect a DataFrame into a dict by unique key. Values are tuples for multiple columns."""
    result_rows = rows(df, key_column, *columns)
    mapping = {row[0]: row[1] if len(columns) == 1 else row[1:] for row in result_rows}
    assert len(mapping) == len(result_rows), f"{key_column} is not unique"
    return mapping


def run_sql(data_dir, query):
    """Run self-contained SQL in DuckDB against a data directory and return an Arrow table."""
    with duckdb.connect() as connection:
        for table_name in INPUT_COLUMNS:
            connection.execute(
                f"CREATE VIEW {table_name} AS FROM '{data_dir}/{table_name}.parquet'"
            )
        return connection.sql(query).to_arrow_table()


def run_dependent_sql(data_dir, dependency, query):
    """Run SQL that depends on one of the library's statements and return a pandas DataFrame."""
    return run_sql(
        data_dir, inline_dependencies(f"-- uses: {dependency}\n{query}")
    ).to_pandas()


def assert_same_table(actual, expected):
    """Assert two Arrow tables have the same columns, types and rows, with a tolerance for doubles."""
    expected_types = {field.name: field.type for field in expected.schema}
    assert {field.name: field.type for field in actual.schema} == expected_types
    columns = sorted(
        expected_types, key=lambda name: str(expected_types[name]) == "double"
    )
    actual_rows, expected_rows = (
        sorted(
            zip(*(table[name].to_pylist() for name in columns), strict=True),
            key=_nulls_last_key,
        )
        for table in (actual, expected)
    )
    assert len(actual_rows) == len(expected_rows)
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=True):
        if actual_row != expected_row and not all(
            map(_values_match, actual_row, expected_row)
        ):
            pytest.fail(f"{columns}: {actual_row} != {expected_row}")


def _values_match(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def _nulls_last_key(row):
    return [(value is None, 0 if value is None else value) for value in row]
