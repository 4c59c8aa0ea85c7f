"""Stage ``foreachBatch`` output as a streaming source for Spark's stateful operators."""

from __future__ import annotations

from pyspark.sql import DataFrame

from lendflow.settings import Settings
from lendflow.sinks.outputs import OutputFolder


class StreamStagingDir:
    """A staging directory that streams one query's micro-batches to another query exactly once."""

    def __init__(self, folder: OutputFolder, schema: str):
        self._folder = folder
        self._schema = schema
        self._loads = f"{folder.root}/loads"

    def send(self, df: DataFrame, batch_id: int) -> None:
        """Publish a batch atomically. A replayed batch that was already published is skipped."""
        fs = self._folder.files
        batch_path = f"{self._loads}/batch{batch_id:012d}"
        if not fs.exists(batch_path):
            with fs.staging(self._folder.root) as staging_path:
                df.write.parquet(staging_path)
                fs.move(staging_path, batch_path)

    def stream(self, settings: Settings) -> DataFrame:
        """Read the batches as a stream for update mode, with ``state_partitions`` state stores.

        The stream uses its own Spark session, so this configuration does not affect other queries.
        """
        if not self._folder.files.exists(self._loads):
            self._folder.files.make_folder(self._loads)
        session = self._folder.spark.newSession()
        session.conf.set("spark.sql.shuffle.partitions", settings.state_partitions)
        session.conf.set("spark.sql.streaming.noDataMicroBatches.enabled", False)
        reader = session.readStream.schema(self._schema).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(self._loads)
