"""Materialize intermediate results in shared storage, where they survive executor loss."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession

from lendflow.errors import LendflowError
from lendflow.sinks.files import HadoopFileSystem
from lendflow.sources.literals import literal_table


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset, and then gets a temporary folder.
    """
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", context.master):
        raise LendflowError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="lendflow-"))
    return context.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique, unused path in the shared directory."""
    return f"{get_shared_folder(spark)}/lendflow/{prefix}-{uuid.uuid4().hex}"


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create a scratch directory in shared storage that is deleted when the application exits."""
    parent = f"{get_shared_folder(spark)}/lendflow"
    return HadoopFileSystem(spark, parent).temporary_folder(parent, prefix)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch table once and return a DataFrame that reads from it.

    Unlike a cache, the table survives executor loss and truncates the lineage. Spark also gets
    accurate size statistics, so it broadcasts the table only when it is small.
    """
    return WorkingTable(rows.sparkSession).replace(rows)


def materialize_apart(
    rows: DataFrame, is_rare: Column
) -> tuple[DataFrame, DataFrame | None]:
    """Materialize ``rows`` split by ``is_rare``, as (remaining rows, rare rows or None).

    Rare rows are detected from the partition directories of the single write, with no extra query.
    """
    spark = rows.sparkSession
    path = f"{create_scratch_folder(spark, 'step')}/rows"
    flagged_df = rows.withColumn("rare", is_rare.eqNullSafe(True))
    _scratch_writer(flagged_df).parquet(path, partitionBy="rare")
    reader = spark.read.schema(rows.schema)
    partition_dirs = HadoopFileSystem(spark, path).find(path, "rare=*")
    partition_dfs = {name: reader.parquet(f"{path}/{name}") for name in partition_dirs}
    rare_df = partition_dfs.pop("rare=true", None)
    return (
        partition_dfs.get("rare=false") or literal_table(spark, [], rows.schema),
        rare_df,
    )


def _scratch_writer(rows: DataFrame) -> DataFrameWriter:
    """Return a writer that skips ``_SUCCESS``, since only the writing job reads a scratch table."""
    return rows.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False)


class WorkingTable:
    """A scratch table for iterative jobs that retains only the latest iteration's rows."""

    def __init__(self, spark: SparkSession):
        self._parent = f"{get_shared_folder(spark)}/lendflow"
        self._files = HadoopFileSystem(spark, self._parent)
        self._folder: str | None = None

    def replace(self, rows: DataFrame) -> DataFrame:
        """Write ``rows``, then delete the previous version, from which they may be derived."""
        previous_dir, self._folder = self._folder, self._files.temporary_folder(
            self._parent, "step"
        )
        _scratch_writer(rows).parquet(f"{self._folder}/rows")
        if previous_dir:
            self._files.remove_temporary(previous_dir)
        return rows.sparkSession.read.schema(rows.schema).parquet(
            f"{self._folder}/rows"
        )
