"""Shared helpers for reading corpus tables, sanitizing text, sampling and aliasing columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\v\f\r"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from a corpus folder on any file system that Spark supports."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def sanitize_text(column: str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 with replacement characters."""
    return F.make_valid_utf8(F.coalesce(F.col(column), F.lit("")))


def first_by_hash(rows: DataFrame, size: int) -> DataFrame:
    """Return the ``size`` rows of a small table with the lowest id hashes, for any partitioning."""
    return rows.orderBy(F.xxhash64("doc_id"), *rows.columns).limit(size)


def sample_by_id(rows: DataFrame, size: int) -> DataFrame:
    """Sample up to ``size`` rows for model fitting; a scalable version of ``first_by_hash``.

    A first pass counts the hashes in 65 buckets, each twice as wide as the previous one. Only the
    required buckets reach the task that selects the sample, instead of ``size`` rows per partition.
    """
    bucket = F.floor(F.log2(F.xxhash64("doc_id").cast("double") + 2.0**63 + 1))
    n_rows = 0
    for max_bucket, count in sorted(rows.groupBy(bucket).count().collect()):
        n_rows += count
        if n_rows >= size:
            return first_by_hash(rows.filter(bucket <= max_bucket), size)
    return first_by_hash(rows, size)


def alias_input_columns(
    rows: DataFrame, **columns: Column
) -> tuple[DataFrame, dict[str, str]]:
    """Rename the input columns to internal aliases to avoid name collisions, and add ``columns``.

    Also returns a mapping from alias to original name, for ``restore_input_columns``.
    """
    names = {f"_kept{index}": name for index, name in enumerate(rows.columns)}
    return rows.select("*", *columns.values()).toDF(*names, *columns), names


def restore_input_columns(
    rows: DataFrame, names: dict[str, str], **results: Column
) -> DataFrame:
    """Undo ``alias_input_columns`` and add ``results``, replacing any columns of the same name."""
    remaining_results = dict(results)
    restored_columns = [
        remaining_results.pop(name.lower(), F.col(alias)).alias(name)
        for alias, name in names.items()
        if name.lower() not in results or name in remaining_results
    ]
    return rows.select(
        *restored_columns,
        *(column.alias(name) for name, column in remaining_results.items()),
    )
