"""Helpers for comparing Spark job output with DuckDB results on the same files."""

import re
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwork.sources.tables import FEED_TABLES, STORED_TABLES
from tillwork.statements import render_statement


def run_sql(extract_dir: str, sql: str, **dataframes: DataFrame) -> pa.Table:
    """Run SQL in DuckDB against an extract's tables and any DataFrames passed by name."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for table in (*STORED_TABLES, *FEED_TABLES):
            path = Path(extract_dir) / f"{table.name}.parquet"
            conn.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table.name)
        for name, df in dataframes.items():
            conn.register(name, df.toArrow())
        return conn.sql(sql).to_arrow_table()


def run_named_query(extract_dir: str, name: str) -> pa.Table:
    """Run one of the library's named SQL statements against an extract."""
    return run_sql(extract_dir, render_statement(name))


def collect_rows(result: DataFrame | pa.Table, ordered: bool = False) -> list[tuple]:
    """Return the rows as tuples with naive UTC timestamps, sorting them unless ``ordered`` is set."""
    table = _to_arrow(result)
    rows = [
        tuple(
            value.replace(tzinfo=None) if isinstance(value, datetime) else value
            for value in row
        )
        for row in zip(*(column.to_pylist() for column in table.columns), strict=True)
    ]
    return (
        rows
        if ordered
        else sorted(
            rows, key=lambda row: repr([v for v in row if not isinstance(v, float)])
        )
    )


def assert_results_equal(
    result: DataFrame | pa.Table, expected: DataFrame | pa.Table, ordered: bool = False
) -> None:
    """Assert that columns, types and rows match, allowing a small tolerance for floating-point values."""
    actual = _to_arrow(result)
    expected = _to_arrow(expected)
    assert _column_types(actual) == _column_types(expected)
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        collect_rows(actual, ordered), collect_rows(expected, ordered), strict=True
    ):
        assert actual_row == tuple(
            pytest.approx(v, rel=1e-9) if isinstance(v, float) else v
            for v in expected_row
        )


def max_partition_rows(df: DataFrame) -> int:
    """Return the row count of the largest partition."""
    return (
        df.withColumn("task", F.spark_partition_id())
        .toArrow()["task"]
        .to_pandas()
        .value_counts()
        .max()
    )


def _to_arrow(result: DataFrame | pa.Table) -> pa.Table:
    return result.toArrow() if isinstance(result, DataFrame) else result


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (column.name, re.split(r"[\[<]", str(column.type))[0])
        for column in table.schema
    ]
