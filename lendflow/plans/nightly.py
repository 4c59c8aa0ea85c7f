"""Entry point for all daily jobs, with a completion ledger so an interrupted run can resume."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from lendflow.concurrency import run_concurrently
from lendflow.errors import LendflowError
from lendflow.plans.circulation.hold_limits import (
    hold_limit_patrons,
    hold_limit_summary,
)
from lendflow.plans.circulation.utilization import location_utilization_report
from lendflow.plans.exports.checkouts import daily_checkout_export
from lendflow.plans.exports.collection import collection_export
from lendflow.plans.feeds.galleries import gallery_json_files
from lendflow.plans.feeds.rss import rss_feed_files
from lendflow.plans.feeds.search_lists import search_list_files
from lendflow.plans.notices.loans import overdue_notices, renewal_notices
from lendflow.plans.notices.pickup import pickup_notices
from lendflow.settings import DEFAULTS, Settings
from lendflow.sinks.outputs import OutputFolder
from lendflow.sources.tables import SharedTables, Source, Tables

DAILY_JOBS = {
    job.__name__: job
    for job in (
        location_utilization_report,
        hold_limit_patrons,
        hold_limit_summary,
        daily_checkout_export,
        collection_export,
        pickup_notices,
        overdue_notices,
        renewal_notices,
        search_list_files,
        rss_feed_files,
        gallery_json_files,
    )
}
LEDGER_SCHEMA = "job string, as_of date, attempt int, n_rows bigint"


class JobsFailedError(LendflowError):
    """Raised when some jobs in an attempt fail. The others completed and are in the ledger."""

    def __init__(self, failed: list[str]):
        super().__init__(f"failed jobs: {', '.join(failed)}")
        self.failed = failed


def run_pending_jobs(
    tables: Tables,
    outputs: OutputFolder,
    settings: Settings,
    jobs: Sequence[str] = tuple(DAILY_JOBS),
) -> DataFrame:
    """Run the ``jobs`` that are not yet in the day's ledger, and return the ledger.

    The jobs are independent and run concurrently. A job is recorded only after its output is
    complete, so the next attempt retries any job that failed or was interrupted.
    """
    unknown_jobs = [name for name in jobs if name not in DAILY_JOBS]
    if unknown_jobs:
        raise ValueError(f"not daily jobs: {', '.join(unknown_jobs)}")
    tables.check()
    shared_tables = SharedTables(tables)

    ledger = outputs.folder(f"ledger/{settings.as_of}/jobs")
    attempts = outputs.folder(f"ledger/{settings.as_of}/attempts")
    attempt = len(attempts.listing()) + 1

    def get_pending_jobs() -> list[str]:
        completed_jobs = ledger.listing()
        return [
            name for name in DAILY_JOBS if name in jobs and name not in completed_jobs
        ]

    def run_job(name: str) -> None:
        n_rows = DAILY_JOBS[name](
            tables.spark, shared_tables, settings, outputs.root
        ).count()
        entry = {
            "job": name,
            "as_of": settings.as_of,
            "attempt": attempt,
            "n_rows": n_rows,
        }
        ledger.write_record(name, entry)

    pending_jobs = get_pending_jobs()
    attempts.write_record(
        f"attempt{attempt:04d}", {"attempt": attempt, "jobs": pending_jobs}
    )
    try:
        run_concurrently(
            tables.spark, [partial(run_job, name) for name in pending_jobs]
        )
    except Exception as error:
        raise JobsFailedError(get_pending_jobs()) from error
    return ledger.read_records(LEDGER_SCHEMA)


def nightly_run(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    out: str | None = None,
    pause_after: int = 4,
) -> DataFrame:
    """Run the nightly jobs in two attempts, and return the ledger.

    The first attempt runs the first ``pause_after`` jobs, by default the circulation reports
    needed at closing time. The second resumes using only the persisted ledger.
    """
    tables = Tables.of(spark, source)
    outputs = OutputFolder(spark, out)
    run_pending_jobs(tables, outputs, settings, list(DAILY_JOBS)[:pause_after])
    return run_pending_jobs(tables, outputs, settings)
