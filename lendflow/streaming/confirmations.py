"""Streaming jobs that generate hold confirmations and digests."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lendflow.catalog import fields, holds
from lendflow.catalog.contacts import raw_emails
from lendflow.catalog.records import PATRON_ID
from lendflow.concurrency import run_concurrently
from lendflow.operators.joins import skew_safe_join
from lendflow.plans.notices import confirmations
from lendflow.plans.notices.confirmations import (
    CONFIRMATION_COLUMNS,
    CONFIRMATION_SCHEMA,
)
from lendflow.settings import DEFAULTS, Settings
from lendflow.sources.schemas import SCHEMAS
from lendflow.sources.tables import Source, Tables
from lendflow.streaming.arrivals import is_on_time, filter_on_time_events
from lendflow.streaming.job import StreamJob
from lendflow.streaming.logs import BatchLog
from lendflow.streaming.replay import replay
from lendflow.streaming.state import StreamStagingDir

RESOLVED_SCHEMA = f"{CONFIRMATION_SCHEMA}, recorded_gmt timestamp"


def _hold_targets_with_titles(tables: Tables) -> DataFrame:
    with_titles = fields.with_counted_notice_titles(
        holds.resolve_hold_targets(tables), tables
    )
    return with_titles.select("record_id", "bib_num", "title")


class NewHolds(StreamJob):
    """Appends deduplicated confirmations to a table and routes late holds to a side table.

    The first query enriches each batch of holds, using skew-safe joins to handle hot patrons and
    titles, and stages the confirmations. The second query deduplicates them. Duplicates share the
    same event time, so the state store evicts each entry as soon as the watermark passes it. Each
    batch therefore writes only its own new rows.
    """

    name = "new_holds"
    streamed = ("hold_request",)

    @property
    def too_late(self) -> BatchLog:
        """The holds that arrived too late to be confirmed."""
        return self._log("too_late", SCHEMAS["hold_request"])

    @property
    def _confirmed(self) -> BatchLog:
        return self._log("confirmations", CONFIRMATION_SCHEMA)

    def start(self, tables: Tables) -> list[StreamingQuery]:
        targets, emails = self._lookups(tables, _hold_targets_with_titles, raw_emails)
        staging = StreamStagingDir(self.outputs.folder("resolved"), RESOLVED_SCHEMA)
        on_time = is_on_time("placed_gmt", self.settings)

        def enrich_holds(batch_df: DataFrame, batch_id: int) -> None:
            enriched = (
                skew_safe_join(
                    skew_safe_join(batch_df.filter(on_time), emails, PATRON_ID),
                    targets,
                    "record_id",
                )
                .groupBy(*CONFIRMATION_COLUMNS)
                .agg(F.min("recorded_gmt").alias("recorded_gmt"))
            )
            writes = {
                staging.send: enriched,
                self.too_late.write: batch_df.filter(~on_time),
            }
            run_concurrently(
                batch_df.sparkSession,
                [partial(*write, batch_id) for write in writes.items()],
            )

        def write_confirmations(batch_df: DataFrame, batch_id: int) -> None:
            self._pass_on(self._confirmed.write(batch_df, batch_id), batch_id)

        staged = filter_on_time_events(
            staging.stream(self.settings), "placed_gmt", self.settings
        )
        deduplicated = staged.select(*CONFIRMATION_COLUMNS).dropDuplicates()
        return [
            self._for_each_batch(
                tables["hold_request"].filter("is_ill = false"), enrich_holds
            ),
            self._for_each_batch(
                deduplicated, write_confirmations, "update", "confirmations"
            ),
        ]

    def result(self) -> DataFrame:
        return self._confirmed.read().drop("batch_id")

    def _pass_on(self, new_confirmations: DataFrame, batch_id: int) -> None:
        """Hook for subclasses, called after a batch's confirmations have been written."""


class HoldDigests(NewHolds):
    """Also queues one digest per email address for each batch's new confirmations."""

    name = "hold_digests"

    @property
    def outbox(self) -> BatchLog:
        """The queued digest messages, by batch."""
        return self._log(
            "outbox",
            "email string, n_holds bigint, subject string, body string, "
            "lines array<struct<line: string, placed_gmt: timestamp>>",
        )

    def result(self) -> DataFrame:
        """Count the occurrences of each line in the queued message bodies, per email address."""
        return (
            self.outbox.read()
            .filter(
                F.col("body")
                == confirmations.format_digest_body(F.col("lines"), self.settings)
            )
            .select("email", F.inline("lines"))
            .groupBy("email", "line")
            .agg(
                F.count("*").alias("n_times"),
                F.min("placed_gmt").alias("first_placed_gmt"),
                F.max("placed_gmt").alias("last_placed_gmt"),
            )
        )

    def _pass_on(self, new_confirmations: DataFrame, batch_id: int) -> None:
        self.outbox.write(
            confirmations.compose_digests(new_confirmations, self.settings), batch_id
        )


def stream_new_holds(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    out: str | None = None,
) -> DataFrame:
    """Enrich incoming holds with titles and email addresses, emitting each confirmation once."""
    return replay(NewHolds, spark, source, settings, out)


def stream_hold_digests(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    out: str | None = None,
) -> DataFrame:
    """Queue a digest per email address and batch of holds, and aggregate the outbox by line."""
    return replay(HoldDigests, spark, source, settings, out)
