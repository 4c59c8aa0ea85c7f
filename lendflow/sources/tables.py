"""Registry of the input tables that jobs read."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable
from functools import partial
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from lendflow.concurrency import run_concurrently
from lendflow.errors import LendflowError
from lendflow.operators.bloom import BloomFilter
from lendflow.operators.joins import skew_safe_join
from lendflow.scratch import materialize
from lendflow.sinks.files import HadoopFileSystem
from lendflow.sinks.outputs import OutputFolder
from lendflow.sources.buckets import BUCKET_KEYS, count_buckets, read_bucketed
from lendflow.sources.schemas import DAILY_TABLES, SCHEMAS, validate_schema

# A table no larger than a full-size Bloom filter is cheaper to join directly than to pre-filter.
SIFT_SETTING = "spark.lendflow.siftAboveBytes"
DEFAULT_SIFT_BYTES = "16000000"


class Tables:
    """Input tables indexed by name, such as ``tables["checkout"]``.

    DataFrames passed in ``frames`` take precedence. Any other table is read from the first of
    ``folders`` that contains it as ``<name>.parquet`` or as a published output. Tables are loaded
    lazily, using their declared schema.
    """

    def __init__(self, spark: SparkSession, *folders: str, **frames: DataFrame):
        unknown_tables = frames.keys() - SCHEMAS.keys()
        if unknown_tables:
            raise KeyError(f"not input tables: {', '.join(sorted(unknown_tables))}")
        self.spark = spark
        self.folders = folders
        self._given = frames
        self._opened: dict[str, DataFrame] = dict(frames)
        self._paths: dict[str, str] = {}
        self._buckets = dict.fromkeys(frames.keys() & BUCKET_KEYS, 0)

    @classmethod
    def of(cls, spark: SparkSession, source: Source) -> Tables:
        """Resolve a job's ``source`` argument to a ``Tables`` instance."""
        return source if isinstance(source, Tables) else cls(spark, os.fspath(source))

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = self._open(name)
        return self._opened[name]

    def replace(self, **frames: DataFrame) -> Tables:
        """Return a copy with the given tables overridden, for example by streaming DataFrames."""
        updated = Tables(self.spark, *self.folders, **{**self._given, **frames})
        updated._opened = {**self._opened, **frames}
        updated._paths = dict(self._paths)
        updated._buckets = self._buckets | updated._buckets
        return updated

    def sifted(self, bloom_filter: BloomFilter, **key_cols: str) -> Tables:
        """Return a copy with each named table pre-filtered by ``bloom_filter`` on its key column.

        As with Spark's runtime filters, tables known to be small are skipped, and an unused filter
        is never built. Callers must follow up with an exact join to remove false positives, so the
        final result is the same either way.
        """
        dfs = {name: self[name] for name in key_cols}
        large_tables = filter(self._is_worth_sifting, key_cols)
        filtered = self.replace(
            **{
                name: bloom_filter.sift(dfs[name], key_cols[name])
                for name in large_tables
            }
        )
        filtered._buckets = dict(self._buckets)
        return filtered

    def join(
        self, fact_df: DataFrame, dim_df: DataFrame, key: str, how: str = "inner"
    ) -> DataFrame:
        """Join catalogue DataFrames on the id that both are bucketed by in a snapshot.

        Bucketed tables are joined without a shuffle. Unbucketed tables need a shuffle anyway, so
        they use a skew-safe join that can split hot keys.
        """
        if self._n_buckets:
            return fact_df.join(dim_df, key, how)
        return skew_safe_join(fact_df, dim_df, key, how)

    def aligned(self, df: DataFrame, key: str) -> DataFrame:
        """Repartition ``df`` to match the snapshot's buckets, if any, so only ``df`` is shuffled."""
        return df.repartition(self._n_buckets, key) if self._n_buckets else df

    def derived(self, name: str, build_fn: Callable[[], DataFrame]) -> DataFrame:
        """Build an intermediate result used by several jobs. ``SharedTables`` builds it once."""
        return build_fn()

    def stored(self, name: str, build_fn: Callable[[], DataFrame]) -> DataFrame:
        """Like ``derived``, but always materialize, for results reused within a single job."""
        return materialize(build_fn())

    def check(self, names: Iterable[str] = DAILY_TABLES) -> None:
        """Raise ``SchemaMismatchError`` unless the named tables match their declared schemas."""
        run_concurrently(self.spark, [partial(self._check_one, name) for name in names])

    def _check_one(self, name: str) -> None:
        provided_df = self._given.get(name)
        df = (
            self.spark.read.parquet(self._path(name))
            if provided_df is None
            else provided_df
        )
        validate_schema(name, df.schema)

    def _is_worth_sifting(self, name: str) -> bool:
        if name in self._given:
            return True
        path = self._path(name)
        threshold_bytes = int(self.spark.conf.get(SIFT_SETTING, DEFAULT_SIFT_BYTES))
        return HadoopFileSystem(self.spark, path).size(path) > threshold_bytes

    @property
    def _n_buckets(self) -> int:
        """The bucket count shared by all catalogue tables in use, or 0 if there is none."""
        bucket_counts = set(self._buckets.values())
        return bucket_counts.pop() if len(bucket_counts) == 1 else 0

    def _open(self, name: str) -> DataFrame:
        path = self._path(name)
        if name in BUCKET_KEYS:
            self._buckets[name] = count_buckets(self.spark, path)
        if self._buckets.get(name):
            return read_bucketed(self.spark, name, path, self._buckets[name])
        return self.spark.read.schema(SCHEMAS[name]).parquet(path)

    def _path(self, name: str) -> str:
        if name not in self._paths:
            self._paths[name] = self._find(name)
        return self._paths[name]

    def _find(self, name: str) -> str:
        for folder in self.folders:
            outputs = OutputFolder(self.spark, folder)
            parquet_path = f"{folder}/{name}.parquet"
            path = (
                parquet_path
                if outputs.files.exists(parquet_path)
                else outputs.current(name)
            )
            if path:
                return path
        raise LendflowError(
            f"table {name} was not given and is not in {list(self.folders)}"
        )


class SharedTables(Tables):
    """Tables that cache intermediate results across jobs run together with the same settings."""

    def __init__(self, tables: Tables):
        super().__init__(tables.spark, *tables.folders, **tables._given)
        self._derived: dict[str, DataFrame] = {}
        self._locks: dict[str, Lock] = {}

    def derived(self, name: str, build_fn: Callable[[], DataFrame]) -> DataFrame:
        with self._locks.setdefault(name, Lock()):
            if name not in self._derived:
                self._derived[name] = materialize(build_fn())
            return self._derived[name]

    stored = derived


Source = str | os.PathLike | Tables
