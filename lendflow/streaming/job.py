"""Base class for streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from functools import partial
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from lendflow.concurrency import run_concurrently
from lendflow.scratch import materialize
from lendflow.settings import DEFAULTS, Settings
from lendflow.sinks.outputs import OutputFolder
from lendflow.sources.tables import Tables
from lendflow.streaming.logs import BatchLog, BatchState, UpsertLog


class StreamJob(ABC):
    """A set of streaming queries whose checkpoints and outputs share one directory.

    Restarting a job on the same directory resumes it without data loss or duplicates.
    """

    # The job name, and the names of the input tables that are read as streams.
    name: ClassVar[str]
    streamed: ClassVar[tuple[str, ...]]

    def __init__(self, outputs: OutputFolder, settings: Settings = DEFAULTS):
        self.outputs = outputs
        self.settings = settings
        self._built: list[DataFrame] | None = None

    @abstractmethod
    def start(self, tables: Tables) -> list[StreamingQuery]:
        """Start the job's queries. Tables listed in ``streamed`` must be streaming DataFrames."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output that the job has written so far."""

    def _log(self, name: str, schema: str) -> BatchLog:
        return BatchLog(self.outputs.folder(name), schema)

    def _state(self, name: str, schema: str) -> BatchState:
        return BatchState(self.outputs.folder(name), schema)

    def _updates(self, name: str, schema: str, key_cols: Sequence[str]) -> UpsertLog:
        return UpsertLog(self.outputs.folder(name), schema, key_cols)

    def _lookups(
        self, tables: Tables, *builders: Callable[[Tables], DataFrame]
    ) -> list[DataFrame]:
        """Return the job's lookup tables, materialized once from the static tables, not per batch.

        To refresh them, stop the job and start a new instance on the same directory.
        """

        def materialize_lookup(builder: Callable[[Tables], DataFrame]) -> DataFrame:
            return materialize(builder(tables))

        if self._built is None:
            self._built = run_concurrently(
                tables.spark,
                [partial(materialize_lookup, builder) for builder in builders],
            )
        return self._built

    def _for_each_batch(
        self,
        stream_df: DataFrame,
        batch_fn: Callable[[DataFrame, int], None],
        output_mode: str = "append",
        checkpoint_name: str = "batches",
    ) -> StreamingQuery:
        writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(batch_fn)
        return writer.start(
            checkpointLocation=f"{self.outputs.root}/checkpoints/{checkpoint_name}"
        )
