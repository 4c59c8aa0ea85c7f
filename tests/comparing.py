"""Helpers for comparing Spark results with DuckDB results."""

from __future__ import annotations

from collections import Counter

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from lendflow.sources.schemas import SCHEMAS


def connect(folder) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each input table in ``folder``."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for table in SCHEMAS:
        connection.read_parquet(f"{folder}/{table}.parquet").create_view(table)
    return connection


def _to_hashable(value):
    if isinstance(value, float):
        return float(f"{value:.11g}")
    return tuple(map(_to_hashable, value)) if isinstance(value, list) else value


def _to_tuples(table: pa.Table) -> list[tuple]:
    columns = (
        [_to_hashable(value) for value in column.to_pylist()]
        for column in table.columns
    )
    return list(zip(*columns, strict=True))


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect all or selected columns as sorted tuples, with nulls first and timestamps in UTC."""
    collected = _to_tuples((df.select(*columns) if columns else df).toArrow())
    return sorted(
        collected, key=lambda row: [(value is not None, value) for value in row]
    )


def assert_matches_sql(df: DataFrame, folder, sql: str) -> int:
    """Assert that columns and rows match ``sql``, including duplicates. Return the row count."""
    with connect(folder) as connection:
        expected = connection.sql(sql).to_arrow_table()
    assert df.columns == expected.column_names
    actual_counts = Counter(_to_tuples(df.toArrow()))
    expected_counts = Counter(_to_tuples(expected))
    extra = actual_counts - expected_counts
    missing = expected_counts - actual_counts
    assert not extra and not missing, (
        f"{extra.total()} rows too many, such as {list(extra)[:3]}; "
        f"{missing.total()} rows lacking, such as {list(missing)[:3]}"
    )
    return actual_counts.total()
