"""Small DataFrames built from in-memory values, such as a date spine or a list of job outputs."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Build a local relation from ``rows``, which has a known size and needs no Python worker."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def build_date_spine(
    spark: SparkSession, days: Iterable[date], col_name: str
) -> DataFrame:
    """Return one row per day, so that days without data still appear in a report."""
    return literal_table(spark, [(day,) for day in days], f"{col_name} date")
