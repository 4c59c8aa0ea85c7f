"""Tables that a streaming job writes one micro-batch at a time.

Batches are grouped into *periods*. When a period ends its partitions are compacted into one, so the
number of directories to list and read grows by one per period rather than one per batch.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendflow.errors import LendflowError
from lendflow.operators.joins import skew_safe_join
from lendflow.operators.ranking import first_per_key
from lendflow.sinks.outputs import OutputFolder

BATCHES_PER_PERIOD = 100


def get_period_id(batch_id: int) -> int:
    """Return the ID of the period that contains a batch."""
    return batch_id // BATCHES_PER_PERIOD


class BatchLog:
    """A table partitioned by micro-batch, where a replayed batch overwrites its own partition."""

    def __init__(self, folder: OutputFolder, schema: str):
        self.folder = folder
        self.schema = f"{schema}, batch_id bigint"
        self._merged = folder.folder("merged")

    def write(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch with a ``batch_id`` column and return the stored rows."""
        # Keep a period's last batch until the next period's first batch can no longer be replayed.
        if batch_id > 1 and get_period_id(batch_id - 2) < get_period_id(batch_id - 1):
            self._close(get_period_id(batch_id - 2))
        batch_df = df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        return self.folder.write_table(_part_name(batch_id), batch_df)

    def read(self, periods: Iterable[int] | None = None) -> DataFrame:
        """Read all batches, or only those in the given periods."""
        compacted, paths = self._merged.listing(), []
        for name in map(_period_name, self._periods() if periods is None else periods):
            paths += (
                [compacted[name]] if name in compacted else self._parts(name).values()
            )
        return self.folder.read_parquet(paths, self.schema)

    def read_previous(self, batch_id: int) -> DataFrame:
        """Read the batch preceding ``batch_id``. The result is empty for the first batch."""
        previous = _part_name(batch_id - 1)
        if batch_id > 0 and self.folder.current(previous) is None:
            raise LendflowError(
                f"cannot resume: {previous} is missing from {self.folder.root}"
            )
        return self.folder.read_table(previous, self.schema)

    def read_last(self) -> DataFrame:
        """Read the latest stored batch."""
        listings = (
            self._parts(_period_name(period)) for period in reversed(self._periods())
        )
        paths = list(next(filter(None, listings), {}).values())
        return self.folder.read_parquet(paths[-1:], self.schema)

    def _periods(self) -> list[int]:
        names = self.folder.files.find(self.folder.root, "period[0-9]*")
        return [int(name.removeprefix("period")) for name in names]

    def _parts(self, period_name: str) -> dict[str, str]:
        return self.folder.folder(period_name).listing()

    def _close(self, period: int) -> None:
        name = _period_name(period)
        if self._merged.current(name) is None:
            self._merge(period)
        for partition in self._parts(name):
            self.folder.retire(f"{name}/{partition}")

    def _merge(self, period: int) -> None:
        self._merged.write_table(_period_name(period), self.read([period]))


class BatchState(BatchLog):
    """A log that retains only the latest batch, plus the previous one in case of a replay."""

    def write(self, df: DataFrame, batch_id: int) -> DataFrame:
        if batch_id >= 2:
            self.folder.retire(_part_name(batch_id - 2))
        return super().write(df, batch_id)

    def _merge(self, period: int) -> None:
        """Skip compaction, since completed periods are never read again."""


class UpsertLog(BatchLog):
    """A log where each batch writes only the keys it inserts or updates.

    Compacting a period keeps the latest row for every key so far and retires all earlier data. Rows
    that fail ``retention_filter`` are neither read nor compacted, so keys expire without a write.
    """

    def __init__(
        self,
        folder: OutputFolder,
        schema: str,
        keys: Sequence[str],
        retention_filter: Column | str = "true",
    ):
        super().__init__(folder, schema)
        self.keys = list(keys)
        self._still_needed = retention_filter

    def read_current(self) -> DataFrame:
        """Return the latest row for each key."""
        return self._latest(self._in_force()).drop("batch_id")

    def read_keys(self, keys_df: DataFrame, batch_id: int) -> DataFrame:
        """Return the latest row before ``batch_id`` for each key that matches ``keys_df``."""
        self.read_previous(batch_id)
        prior_df = self._in_force().filter(F.col("batch_id") < batch_id)
        join_keys = [key for key in self.keys if key in keys_df.columns]
        return self._latest(
            skew_safe_join(prior_df, keys_df.select(*join_keys), join_keys, "semi")
        ).drop("batch_id")

    def _in_force(self) -> DataFrame:
        latest_compacted = max(self._merged.listing(), default="")
        periods = (
            period
            for period in self._periods()
            if _period_name(period) >= latest_compacted
        )
        return self.read(periods).filter(self._still_needed)

    def _latest(self, df: DataFrame) -> DataFrame:
        return first_per_key(df, self.keys, [F.desc("batch_id")])

    def _merge(self, period: int) -> None:
        superseded = self._merged.listing()
        active_df = self._in_force().filter(
            F.col("batch_id") < (period + 1) * BATCHES_PER_PERIOD
        )
        self._merged.write_table(_period_name(period), self._latest(active_df))
        for name in superseded:
            self._merged.retire(name)


def _period_name(period: int) -> str:
    return f"period{period:09d}"


def _part_name(batch_id: int) -> str:
    return f"{_period_name(get_period_id(batch_id))}/batch{batch_id:012d}"
