"""Watermark-based polling for hold confirmations, and detection of the late holds it misses."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendflow.catalog.holds import get_local_holds
from lendflow.functions.dates import (
    SECONDS_PER_HOUR,
    day_end,
    get_max_timestamp,
    period_index,
)
from lendflow.operators.joins import skew_safe_join
from lendflow.operators.running import with_preceding_max
from lendflow.plans.notices.confirmations import (
    CONFIRMATION_COLUMNS,
    CONFIRMATION_SCHEMA,
    compose_digests,
    confirmations_since,
)
from lendflow.scratch import materialize
from lendflow.settings import DEFAULTS, Settings
from lendflow.sinks.outputs import OutputFolder
from lendflow.sources.tables import Source, Tables


class HoldPoller:
    """Queues confirmations for the holds placed since the previous run.

    Outputs are named by run number, which advances only when the watermark is committed as the
    last step. Retrying a failed run therefore overwrites its outputs instead of duplicating them.
    The poll time is stored with the watermark, so a completed run is never repeated.
    """

    def __init__(self, outputs: OutputFolder, settings: Settings = DEFAULTS):
        self.settings = settings
        self.marks = outputs.folder("poll_marks")
        self.selections = outputs.folder("poll_selections")
        self.outbox = outputs.folder("poll_outbox")

    def start_from(self, watermark: datetime) -> None:
        """Initialize the watermark if unset. Without one, the first run selects every hold."""
        if not self.marks.listing():
            self._save_mark(0, watermark, None)

    def saved_mark(self) -> tuple[int, datetime | None]:
        """Return the run number and watermark of the last completed run."""
        record = self._last_record()
        return record.get("run", 0), _parse_timestamp(record.get("mark_after"))

    def poll(self, tables: Tables, *poll_times: datetime) -> None:
        """For each poll time, confirm the new holds recorded before it and advance the watermark.

        Poll times at or before that of the last completed run are skipped. Catch-up runs in the
        same call share a single scan of the catalogue.
        """
        candidates_df = materialize(confirmations_since(tables, self.saved_mark()[1]))
        for poll_time in poll_times:
            last_poll_time = _parse_timestamp(self._last_record().get("polled_at"))
            if last_poll_time is None or poll_time > last_poll_time:
                self._run(
                    candidates_df.filter(F.col("recorded_gmt") < F.lit(poll_time)),
                    poll_time,
                )

    def history(self) -> DataFrame:
        """Return the confirmations of all completed runs, with ``run`` and ``mark_after``."""
        selected_df = self.selections.read_tables(f"run int, {CONFIRMATION_SCHEMA}")
        watermarks_df = self.marks.read_records("run int, mark_after timestamp")
        return selected_df.join(watermarks_df, "run").select(
            "run", *CONFIRMATION_COLUMNS, "mark_after"
        )

    def _last_record(self) -> dict:
        latest_name = max(self.marks.listing(), default=None)
        return self.marks.read_record(latest_name) if latest_name else {}

    def _run(self, recorded_df: DataFrame, poll_time: datetime) -> None:
        previous_run, watermark = self.saved_mark()
        run = previous_run + 1
        selected_df = (
            recorded_df
            if watermark is None
            else recorded_df.filter(F.col("placed_gmt") > F.lit(watermark))
        )
        selected_df = self.selections.write_table(
            _format_run_name(run), selected_df.withColumn("run", F.lit(run))
        )
        self.outbox.write_table(
            _format_run_name(run),
            compose_digests(selected_df, self.settings).drop("lines"),
        )
        self._save_mark(
            run, get_max_timestamp(selected_df, "placed_gmt") or watermark, poll_time
        )

    def _save_mark(
        self, run: int, watermark: datetime | None, poll_time: datetime | None
    ) -> None:
        timestamps = {
            "mark_after": watermark and watermark.isoformat(),
            "polled_at": poll_time and poll_time.isoformat(),
        }
        self.marks.write_record(_format_run_name(run), {"run": run, **timestamps})


def _parse_timestamp(text: str | None) -> datetime | None:
    return datetime.fromisoformat(text) if text else None


def _format_run_name(run: int) -> str:
    return f"run{run:09d}"


def incremental_hold_confirmations(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    out: str | None = None,
) -> DataFrame:
    """Poll for new holds at the end of each recent day and return each run's confirmations."""
    poller = HoldPoller(OutputFolder(spark, out), settings)
    poller.start_from(settings.confirm_since)
    poll_times = map(day_end, settings.last_days(settings.confirmation_days))
    poller.poll(Tables.of(spark, source), *poll_times)
    return poller.history()


def missed_hold_confirmations(spark: SparkSession, source: Source) -> DataFrame:
    """Find the late-arriving holds that an hourly watermark-based poll would miss.

    A hold is missed if the watermark has already reached its placement time by the hour it arrives.
    """
    holds_df = (
        get_local_holds(Tables.of(spark, source))
        .filter("placed_gmt IS NOT NULL")
        .withColumn("hour", period_index("recorded_gmt", SECONDS_PER_HOUR))
    )
    hourly_max_df = materialize(
        holds_df.groupBy("hour").agg(F.max("placed_gmt").alias("newest"))
    )
    watermarks_df = with_preceding_max(hourly_max_df, "hour", "newest", "mark_gmt")
    return (
        skew_safe_join(holds_df, watermarks_df, "hour")
        .filter("placed_gmt <= mark_gmt")
        .select("hold_id", "placed_gmt", "recorded_gmt", "mark_gmt")
    )
