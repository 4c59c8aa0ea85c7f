"""Named, versioned outputs with atomic commits.

Each write goes to a new directory ``<name>/v000001``, ``v000002``, ... and is committed with a
``_COMPLETE`` marker. Readers use the highest committed version, so they never see partial writes, a
failed run leaves the previous version current, and a job may read the version it is replacing.
This module never deletes data from earlier runs: ``obsolete`` lists the directories that the
storage system's own cleanup can remove. Each output supports only one writer at a time.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from lendflow.concurrency import run_concurrently
from lendflow.scratch import new_scratch_path
from lendflow.sinks.files import HadoopFileSystem
from lendflow.sources.literals import literal_table

COMPLETE_MARKER = "_COMPLETE"
RETIRED_MARKER = "_RETIRED"
VERSION_GLOB = "v[0-9]*"
MARKER_GLOB = f"{VERSION_GLOB}/{{{COMPLETE_MARKER},{RETIRED_MARKER}}}"
# Partition column that routes each row to its output when several are written in one pass.
OUTPUT_COLUMN = "output_name"


class OutputFolder:
    """A directory of named outputs. ``root`` defaults to a new scratch path in shared storage."""

    def __init__(self, spark: SparkSession, root: str | os.PathLike | None = None):
        self.spark = spark
        self.root = (
            os.fspath(root).rstrip("/") if root else new_scratch_path(spark, "output")
        )
        self.files = HadoopFileSystem(spark, self.root)

    def folder(self, name: str) -> OutputFolder:
        """Return the ``OutputFolder`` for a subdirectory."""
        return OutputFolder(self.spark, f"{self.root}/{name}")

    def current(self, name: str) -> str | None:
        """Return the path of an output's current version, or None if never committed or retired."""
        markers = self.files.find(f"{self.root}/{name}", MARKER_GLOB)
        return self._in_force(f"{name}/{marker}" for marker in markers).get(name)

    def listing(self) -> dict[str, str]:
        """Map the name of each published output to the path of its current version."""
        return self._in_force(self.files.find(self.root, f"*/{MARKER_GLOB}"))

    def names(self) -> list[str]:
        """List every output with a stored version, including retired and uncommitted ones."""
        return sorted(
            {
                path.split("/")[0]
                for path in self.files.find(self.root, f"*/{VERSION_GLOB}")
            }
        )

    def obsolete(self) -> list[str]:
        """Recursively list the version directories superseded or retired by a later version."""
        obsolete_paths = []
        for name in self.files.find(self.root, "*"):
            output_dir = f"{self.root}/{name}"
            markers = self.files.find(output_dir, MARKER_GLOB)
            if markers:
                latest_version = max(
                    _parse_version_number(marker.split("/")[0]) for marker in markers
                )
                older_versions = (
                    v
                    for v in self._versions(name)
                    if _parse_version_number(v) < latest_version
                )
                obsolete_paths += [
                    f"{output_dir}/{version}" for version in older_versions
                ]
            elif self.files.find(output_dir, "*/*"):
                obsolete_paths += self.folder(name).obsolete()
        return obsolete_paths

    @contextmanager
    def publish(self, name: str) -> Iterator[str]:
        """Yield a new version path to write to, and commit it only if the block succeeds."""
        path = self._next_version(name)
        yield path
        self.files.write_text(f"{path}/{COMPLETE_MARKER}", "")

    def publish_each(
        self,
        names: Iterable[str],
        write: Callable[[str], None],
        write_empty: Callable[[str], None] | None = None,
    ) -> None:
        """Publish multiple outputs from one Spark job, leaving all others untouched.

        ``write`` saves rows partitioned by ``OUTPUT_COLUMN`` to the given path. An output with no
        rows still gets a new version, containing whatever ``write_empty`` writes.
        """

        def commit_partition(name: str, staging_path: str) -> None:
            partition_path = f"{staging_path}/{OUTPUT_COLUMN}={name}"
            with self.publish(name) as path:
                if self.files.exists(partition_path):
                    self.files.move(partition_path, path)
                elif write_empty:
                    write_empty(path)

        with self.files.staging(self.root) as staging_path:
            write(staging_path)
            run_concurrently(
                self.spark,
                [partial(commit_partition, name, staging_path) for name in names],
            )

    def retire(self, name: str) -> None:
        """Soft-delete an output: write a tombstone that hides it and makes its data obsolete."""
        self.files.write_text(f"{self._next_version(name)}/{RETIRED_MARKER}", "")

    def retire_before(
        self, cutoff: date, parse_date: Callable[[str], date | None]
    ) -> None:
        """Retire the outputs whose names ``parse_date`` resolves to a date before ``cutoff``."""
        for name in self.listing():
            output_date = parse_date(name)
            if output_date is not None and output_date < cutoff:
                self.retire(name)

    def move(self, name: str, target: OutputFolder) -> None:
        """Move an output to ``target``, superseding any output with the same name."""
        if not self.files.exists(f"{target.root}/{name}"):
            self.files.move(f"{self.root}/{name}", f"{target.root}/{name}")
            return
        for version in self._versions(name):
            self.files.move(f"{self.root}/{name}/{version}", target._next_version(name))

    def write_table(self, name: str, df: DataFrame, by: str | None = None) -> DataFrame:
        """Publish ``df`` as Parquet, optionally partitioned ``by`` a column, and read it back."""
        with self.publish(name) as path:
            df.write.parquet(path, partitionBy=by)
        return self.spark.read.schema(df.schema).parquet(path).select(*df.columns)

    def write_tables(
        self, names: Iterable[str], df: DataFrame, name_col: Column
    ) -> None:
        """Publish one Parquet output per name, such as the daily partitions of a history table."""
        output_df = df.withColumn(OUTPUT_COLUMN, name_col).hint(
            "rebalance", OUTPUT_COLUMN
        )
        self.publish_each(names, output_df.write.partitionBy(OUTPUT_COLUMN).parquet)

    def read_table(self, name: str, schema: StructType | str) -> DataFrame:
        """Read one Parquet output, or return an empty DataFrame if it has no current version."""
        path = self.current(name)
        return self.read_parquet([path] if path else [], schema)

    def read_tables(self, schema: StructType | str) -> DataFrame:
        """Read all Parquet outputs in this directory as one DataFrame."""
        return self.read_parquet(list(self.listing().values()), schema)

    def write_record(self, name: str, record: Mapping[str, object]) -> None:
        """Publish one small JSON record, such as a status message or a ledger entry."""
        with self.publish(name) as path:
            self.files.write_text(
                f"{path}/record.json", json.dumps(record, default=str) + "\n"
            )

    def read_record(self, name: str) -> dict | None:
        """Read one JSON record, or return None if it has no current version."""
        path = self.current(name)
        return json.loads(self.files.read_text(f"{path}/record.json")) if path else None

    def read_records(self, schema: StructType | str) -> DataFrame:
        """Read all JSON records in this directory as one DataFrame."""
        reader = self.spark.read.schema(schema).option("mode", "FAILFAST")
        return reader.json(list(self.listing().values()))

    def read_parquet(self, paths: list[str], schema: StructType | str) -> DataFrame:
        """Read the given Parquet directories as one DataFrame, which is empty if there are none."""
        if not paths:
            return literal_table(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def _versions(self, name: str) -> list[str]:
        return sorted(
            self.files.find(f"{self.root}/{name}", VERSION_GLOB),
            key=_parse_version_number,
        )

    def _next_version(self, name: str) -> str:
        latest_version = max(
            map(_parse_version_number, self._versions(name)), default=0
        )
        return f"{self.root}/{name}/v{latest_version + 1:06d}"

    def _in_force(self, markers: Iterable[str]) -> dict[str, str]:
        entries = [marker.rsplit("/", 2) for marker in markers]
        entries.sort(key=lambda entry: _parse_version_number(entry[1]))
        latest_by_name = {name: (version, marker) for name, version, marker in entries}
        return {
            name: f"{self.root}/{name}/{version}"
            for name, (version, marker) in sorted(latest_by_name.items())
            if marker == COMPLETE_MARKER
        }


def _parse_version_number(version: str) -> int:
    return int(version.removeprefix("v"))
