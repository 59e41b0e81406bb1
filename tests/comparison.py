"""Helpers for comparing Spark results with each other and with DuckDB."""

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from alertctl.sources.tables import SCHEMAS, get_table_path


def run_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("set TimeZone = 'UTC'")
        for name in SCHEMAS:
            connection.execute(
                f"create view {name} as select * from '{get_table_path(data_dir, name)}'"
            )
        return connection.sql(statement).to_arrow_table()


def _to_sorted_rows(table: pa.Table) -> list[dict]:
    def sort_key(row: dict) -> list:
        return [
            (value is None, round(value, 6) if isinstance(value, float) else value)
            for value in row.values()
        ]

    return sorted(table.to_pylist(), key=sort_key)


def assert_tables_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal column names, order and types, and equal rows (including duplicates), ignoring row order."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert [(field.name, field.type) for field in actual.schema] == [
        (field.name, field.type) for field in expected.schema
    ]
    for actual_row, expected_row in zip(
        _to_sorted_rows(actual), _to_sorted_rows(expected)
    ):
        approx_floats = {
            name: pytest.approx(value, rel=1e-9)
            for name, value in expected_row.items()
            if isinstance(value, float)
        }
        assert actual_row == expected_row | approx_floats
    assert actual.num_rows == expected.num_rows
