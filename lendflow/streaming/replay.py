"""Replay stored tables through a streaming job to backfill its results or test a change."""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lendflow.concurrency import run_concurrently
from lendflow.operators.multisets import union_by_name
from lendflow.scratch import create_scratch_folder
from lendflow.settings import Settings
from lendflow.sinks.files import HadoopFileSystem
from lendflow.sinks.outputs import OutputFolder
from lendflow.sources.tables import Source, Tables
from lendflow.streaming.arrivals import read_inbox
from lendflow.streaming.job import StreamJob

# SQL expression that defines the arrival order of each table's rows.
ARRIVAL_ORDER = {
    "checkout": "unix_seconds(recorded_gmt)",
    "hold_request": "unix_seconds(recorded_gmt)",
    "bib_record": "record_id",
}


class ReplayLoads:
    """Stored tables range-partitioned into similar-sized loads for ordered delivery to an inbox."""

    def __init__(self, tables: Tables, names: tuple[str, ...], n_loads: int):
        spark = tables.spark
        self._names = names
        self._root = create_scratch_folder(spark, "replay")
        self._files = HadoopFileSystem(spark, self._root)

        arrivals_df = union_by_name(
            tables[name].selectExpr(f"{ARRIVAL_ORDER[name]} AS at") for name in names
        )
        quantiles = [load / n_loads for load in range(1, n_loads + 1)]
        (bounds,) = arrivals_df.agg(F.percentile_approx("at", quantiles, 1000)).first()

        def write_loads(name: str) -> None:
            lower_bounds = F.filter(
                F.lit(bounds or []), lambda bound: bound < F.expr(ARRIVAL_ORDER[name])
            )
            loads_df = tables[name].withColumn("load", F.size(lower_bounds))
            loads_df.write.parquet(f"{self._root}/pending/{name}", partitionBy="load")
            self._files.make_folder(f"{self._root}/inbox/{name}")

        run_concurrently(spark, [partial(write_loads, name) for name in names])
        streams = {
            name: read_inbox(spark, f"{self._root}/inbox", name) for name in names
        }
        self.tables = tables.replace(**streams)

    def deliver(self, load_id: int) -> None:
        """Move one load of each table into the inbox read by the streams in ``tables``."""
        for name in self._names:
            pending_path = f"{self._root}/pending/{name}/load={load_id}"
            if self._files.exists(pending_path):
                self._files.move(
                    pending_path, f"{self._root}/inbox/{name}/load{load_id}"
                )


@contextmanager
def running(job: StreamJob, tables: Tables) -> Iterator[list[StreamingQuery]]:
    """Start a job's streaming queries and stop them when the context exits."""
    queries = job.start(tables)
    try:
        yield queries
    finally:
        for query in queries:
            query.stop()


def replay(
    job_type: type[StreamJob],
    spark: SparkSession,
    source: Source,
    settings: Settings,
    out: str | None,
) -> DataFrame:
    """Stream all stored rows through a job in arrival order and return its result.

    Each load is one micro-batch, and ``settings.replay_loads`` gives the number of loads per run.
    The job is stopped after each run, and the next run resumes from its checkpoint. A replay always
    starts from empty state and overwrites the output of any previous replay.
    """
    tables = Tables.of(spark, source)
    loads = ReplayLoads(tables, job_type.streamed, sum(settings.replay_loads))
    load_ids = itertools.count()
    with OutputFolder(spark, out).publish(f"{job_type.name}_replay") as path:
        job = job_type(OutputFolder(spark, path), settings)
        for n_loads in settings.replay_loads:
            with running(job, loads.tables) as queries:
                for load_id in itertools.islice(load_ids, n_loads):
                    loads.deliver(load_id)
                    for query in queries:
                        query.processAllAvailable()
    return job.result()
