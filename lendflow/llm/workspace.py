"""Intermediate tables whose disk space is released as soon as a job no longer needs them."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from lendflow.scratch import create_scratch_folder, get_shared_folder
from lendflow.sinks.files import HadoopFileSystem

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Packed parts are already compressed and all unique, so skip compression and dictionary encoding.
_UNCOMPRESSED_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
}

Store = Callable[[DataFrame], DataFrame]


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` to a new Parquet table and return a DataFrame that reads it.

    Shuffle files are cleaned up when the write finishes. Spark would otherwise keep them until its
    next garbage collection, so they would accumulate over multiple passes through a corpus.
    """
    spark = rows.sparkSession
    is_packed = ("entries", "array<binary>") in rows.dtypes
    options = _UNCOMPRESSED_PARQUET_OPTIONS if is_packed else {"compression": "zstd"}
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        rows.write.options(**options).parquet(path)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
    return spark.read.schema(rows.schema).parquet(path)


def keep(rows: DataFrame) -> DataFrame:
    """Persist a result in the shared folder for the lifetime of the application."""
    return write_table(
        rows, f"{create_scratch_folder(rows.sparkSession, 'result')}/rows"
    )


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Store]:
    """Yield a function that writes temporary tables to the shared folder, deleting them on exit."""
    parent = f"{get_shared_folder(spark)}/lendflow"
    table_ids = count()
    with HadoopFileSystem(spark, parent).staging(parent) as folder:
        yield lambda rows: write_table(rows, f"{folder}/{next(table_ids)}")
