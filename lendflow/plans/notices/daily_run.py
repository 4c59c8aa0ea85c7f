"""Daily notice job: archive previous outputs, write the current day's and summarize them."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace
from datetime import date, timedelta
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendflow.concurrency import run_named_tasks
from lendflow.errors import LendflowError
from lendflow.operators.multisets import union_by_name
from lendflow.plans.notices import loans, pickup
from lendflow.plans.notices.kinds import (
    KINDS,
    LOAN_COLUMNS,
    OVERDUE,
    PICKUP,
    RENEWAL,
    NoticeKind,
)
from lendflow.settings import DEFAULTS, Settings
from lendflow.sinks.delimited import PIPE_SEPARATED
from lendflow.sinks.outputs import OUTPUT_COLUMN, OutputFolder
from lendflow.sources.literals import literal_table
from lendflow.sources.tables import SharedTables, Source, Tables

ARCHIVE_FOLDER = "archive"
RETENTION = timedelta(days=30)


class IncompleteNoticesError(LendflowError):
    """Raised when some outputs of a notice run fail to write. All other outputs were written."""

    def __init__(self, failed: list[str]):
        super().__init__(f"notice outputs not written: {', '.join(failed)}")
        self.failed = failed


def _parse_run_day(name: str) -> date | None:
    return next(filter(None, (kind.stamp.day(name) for kind in KINDS)), None)


def archive_notices(outputs: OutputFolder, run_date: date) -> None:
    """Archive outputs dated before ``run_date``, and purge those past the retention period."""
    archive = outputs.folder(ARCHIVE_FOLDER)
    for kind in KINDS:
        delivery_folder = outputs.folder(kind.folder)
        for name in delivery_folder.listing():
            if (kind.stamp.day(name) or run_date) < run_date:
                delivery_folder.move(name, archive)
    archive.retire_before(run_date - RETENTION, _parse_run_day)


class NoticeOutput(NamedTuple):
    """A single output of a daily run. Calling ``rows`` builds its notices in file order."""

    kind: NoticeKind
    name: str
    rows: Callable[[], DataFrame]


class DueNotices:
    """Notices for the last ``days`` days. Each kind is computed lazily and reused across days."""

    def __init__(self, tables: Tables, settings: Settings, days: int = 1):
        self._tables = SharedTables(tables)
        self._settings = settings
        self._days = days

    def outputs(self, run_date: date) -> list[NoticeOutput]:
        """Return the pickup, per-week overdue and renewal outputs for ``run_date``."""
        settings = replace(self._settings, as_of=run_date)
        overdue_specs = zip(
            loans.overdue_output_names(settings),
            loans.overdue_notice_days(settings),
            strict=True,
        )
        build_renewals = partial(
            self._reminders, run_date, -settings.renewal_days_ahead
        )
        return [
            NoticeOutput(PICKUP, PICKUP.stamp.name(run_date), self._pickups),
            *(
                NoticeOutput(OVERDUE, name, partial(self._reminders, run_date, n))
                for name, n in overdue_specs
            ),
            NoticeOutput(RENEWAL, RENEWAL.stamp.name(run_date), build_renewals),
        ]

    def _pickups(self) -> DataFrame:
        return self._tables.derived(
            "pickups", partial(pickup.pickup_rows, self._tables)
        )

    def _reminders(self, run_date: date, days_overdue: int) -> DataFrame:
        """Return notices for loans that were exactly ``days_overdue`` days overdue on ``run_date``."""
        offsets = {
            n + days_ago
            for n in loans.notice_days(self._settings)
            for days_ago in range(self._days)
        }
        build_notices = partial(
            loans.loan_notice_rows, self._tables, sorted(offsets), self._settings
        )
        current_days_overdue = days_overdue + (self._settings.as_of - run_date).days
        notices = self._tables.derived("reminders", build_notices).filter(
            F.col("days_overdue") == current_days_overdue
        )
        return notices.select(*LOAN_COLUMNS).sort(*loans.NOTICE_ORDER)


def publish_notices(
    due_notices: DueNotices, outputs: OutputFolder, run_date: date
) -> None:
    """Archive earlier outputs and write those for ``run_date``. Safe to rerun if interrupted.

    Outputs are written independently, so one failure does not block the others. Failed outputs
    are reported at the end in an ``IncompleteNoticesError``.
    """

    def write_output(output: NoticeOutput) -> None:
        PIPE_SEPARATED.write(
            outputs.folder(output.kind.folder), output.name, output.rows()
        )

    archive_notices(outputs, run_date)
    write_tasks = {
        output.name: partial(write_output, output)
        for output in due_notices.outputs(run_date)
    }
    run_named_tasks(outputs.spark, write_tasks, IncompleteNoticesError)


def summarize_stored_notices(outputs: OutputFolder) -> DataFrame:
    """Count the rows and patrons in each notice output in the delivery folders and the archive."""
    spark = outputs.spark
    stored_outputs = [
        (folder, name, path)
        for folder in (ARCHIVE_FOLDER, *(kind.folder for kind in KINDS))
        for name, path in outputs.folder(folder).listing().items()
        if _parse_run_day(name)
    ]
    notices = union_by_name(
        PIPE_SEPARATED.read(
            spark,
            [path for _, name, path in stored_outputs if kind.stamp.day(name)],
            kind.columns,
        ).select(
            F.col(OUTPUT_COLUMN).alias("name"),
            F.element_at(F.split("file_name", "/"), -4).alias("folder"),
            "patron_no",
        )
        for kind in KINDS
    )
    counts = notices.groupBy("name", "folder").agg(
        F.count("*").alias("n_rows"), F.count_distinct("patron_no").alias("n_patrons")
    )
    listing_rows = [
        (_parse_run_day(name), name, folder) for folder, name, _ in stored_outputs
    ]
    return (
        literal_table(spark, listing_rows, "run_day date, name string, folder string")
        .join(counts, ["name", "folder"], "left")
        .select("run_day", "name", "folder", "n_rows", "n_patrons")
        .fillna(0)
    )


def notice_run(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    out: str | None = None,
    days: int = 2,
) -> DataFrame:
    """Run the notice job for each of the last ``days`` days in order, and summarize the outputs.

    Outputs for the business date remain in the delivery folders; earlier ones are archived.
    """
    due_notices = DueNotices(Tables.of(spark, source), settings, days)
    outputs = OutputFolder(spark, out)
    for run_date in settings.last_days(days):
        publish_notices(due_notices, outputs, run_date)
    return summarize_stored_notices(outputs)
