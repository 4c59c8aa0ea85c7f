"""File and directory operations on any file system Spark writes to: local, HDFS or object store."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class HadoopFileSystem:
    """Wraps the Hadoop file system for ``location``. Handles paths and markers, not table data."""

    def __init__(self, spark: SparkSession, location: str):
        context = spark.sparkContext
        self._gateway = context._gateway
        self._path = self._class("Path")
        self._system = self._path(location).getFileSystem(
            context._jsc.hadoopConfiguration()
        )

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists."""
        return self._system.exists(self._path(path))

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._system.getContentSummary(self._path(path)).getLength()

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._system.makeQualified(self._path(path)).toString()

    def find(self, base_dir: str, pattern: str) -> list[str]:
        """Return the sorted paths that match a glob pattern, relative to ``base_dir``."""
        escaped_dir = re.sub(r"([\\*?\[\]{}])", r"\\\1", base_dir)
        matches = self._system.globStatus(self._path(f"{escaped_dir}/{pattern}")) or []
        depth = pattern.count("/") + 1
        return sorted(
            "/".join(match.getPath().toString().split("/")[-depth:])
            for match in matches
        )

    def write_text(self, path: str, text: str) -> None:
        """Create a small UTF-8 file and its parent directories. Fails if the file exists."""
        stream = self._system.create(self._path(path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_text(self, path: str) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory. Fails if ``target`` exists."""
        destination = self._path(target)
        if self._system.exists(destination):
            raise FileExistsError(target)
        self._system.mkdirs(destination.getParent())
        if not self._system.rename(self._path(source), destination):
            raise OSError(f"could not move {source} to {target}")

    def supersede(self, source: str, target: str) -> None:
        """Atomically rename a file to ``target``, overwriting any existing file."""
        fs = self._system
        paths = (self._path(source), self._path(target))
        # The checksum sidecar file cannot be renamed atomically with the data, so leave it behind.
        if self._class("ChecksumFileSystem")._java_lang_class.isInstance(fs):
            fs = fs.getRawFileSystem()
        if self.find(target, "*"):
            raise IsADirectoryError(target)
        if not fs.rename(*paths):
            # HDFS requires the OVERWRITE option to rename onto an existing file.
            options = self._gateway.new_array(self._class("Options$Rename"), 1)
            options[0] = self._class("Options$Rename").OVERWRITE
            context = self._class("FileContext").getFileContext(
                fs.getUri(), fs.getConf()
            )
            context.rename(*paths, options)

    def make_folder(self, path: str) -> None:
        """Create a directory. Fails if the path exists."""
        if self.exists(path):
            raise FileExistsError(path)
        self._system.mkdirs(self._path(path))

    def temporary_folder(self, parent: str, prefix: str) -> str:
        """Create a uniquely named directory that is deleted when the application exits."""
        temp_dir = self._unique_folder(parent, prefix)
        self._system.deleteOnExit(self._path(temp_dir))
        return temp_dir

    def remove_temporary(self, temp_dir: str) -> None:
        """Delete a ``temporary_folder`` of this application early. No-op for any other path."""
        if self._system.cancelDeleteOnExit(self._path(temp_dir)):
            self._system.delete(self._path(temp_dir), True)

    @contextmanager
    def staging(self, parent: str) -> Iterator[str]:
        """Yield an unused path in a new hidden staging directory, deleted when the block exits."""
        staging_dir = self._unique_folder(parent, "_staging")
        try:
            yield f"{staging_dir}/rows"
        finally:
            self._system.delete(self._path(staging_dir), True)

    def _class(self, name: str):
        return getattr(self._gateway.jvm, f"org.apache.hadoop.fs.{name}")

    def _unique_folder(self, parent: str, prefix: str) -> str:
        path = f"{parent}/{prefix}-{uuid.uuid4().hex}"
        self.make_folder(path)
        return path
