"""Streaming jobs that compute real-time loan metrics."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lendflow.catalog import records
from lendflow.catalog.records import ITEM_ID, PATRON_ID
from lendflow.functions.dates import period_index
from lendflow.operators.multisets import union_by_name
from lendflow.plans.circulation.utilization import with_pct_out
from lendflow.settings import DEFAULTS, Settings
from lendflow.sources.literals import literal_table
from lendflow.sources.schemas import SCHEMAS
from lendflow.sources.tables import Source, Tables
from lendflow.streaming.arrivals import (
    watermark_after_batch,
    is_on_time,
    filter_on_time_events,
)
from lendflow.streaming.job import StreamJob
from lendflow.streaming.logs import BatchLog, UpsertLog
from lendflow.streaming.replay import replay
from lendflow.streaming.state import StreamStagingDir

# Session gap: a longer interval between a patron's consecutive loans starts a new visit.
VISIT_GAP_SECONDS = 30 * 60


def _count_items_by_location(tables: Tables) -> DataFrame:
    items = records.items(tables).filter("location_code IS NOT NULL")
    return items.groupBy("location_code").agg(F.count("*").alias("total_items"))


class LocationUtilization(StreamJob):
    """Writes a full snapshot of the items on loan per location after every batch."""

    name = "location_utilization"
    streamed = ("checkout",)

    @property
    def _table(self) -> BatchLog:
        return self._state(
            "utilization",
            "location_code string, total_items bigint, checked_out bigint, pct_out double, "
            "last_checkout_gmt timestamp",
        )

    def start(self, tables: Tables) -> list[StreamingQuery]:
        (item_counts,) = self._lookups(tables, _count_items_by_location)
        loans = (
            tables["checkout"]
            .join(records.items(tables).filter("location_code IS NOT NULL"), ITEM_ID)
            .selectExpr(
                "location_code",
                "1L AS checked_out",
                "checkout_gmt AS last_checkout_gmt",
            )
        )

        def write_snapshot(new_loans: DataFrame, version: int) -> None:
            location_totals = (
                union_by_name(
                    [
                        item_counts,
                        new_loans,
                        self._table.read_previous(version).drop("total_items"),
                    ]
                )
                .groupBy("location_code")
                .agg(
                    F.max("total_items").alias("total_items"),
                    F.coalesce(F.sum("checked_out"), F.lit(0)).alias("checked_out"),
                    F.max("last_checkout_gmt").alias("last_checkout_gmt"),
                )
            )
            self._table.write(with_pct_out(location_totals), version)

        # Version 0 is the initial snapshot, before any loans have arrived.
        if self._table.read_last().isEmpty():
            write_snapshot(literal_table(tables.spark, [], loans.schema), 0)
        return [
            self._for_each_batch(
                loans, lambda batch_df, batch_id: write_snapshot(batch_df, batch_id + 1)
            )
        ]

    def result(self) -> DataFrame:
        return self._table.read_last().drop("batch_id")


class HourlyCheckouts(StreamJob):
    """Computes exact counts of loans and distinct borrowers per desk and hour.

    The first query looks up desks for only the items in each batch and stages the loans. The
    second query aggregates them. Streaming aggregations do not support distinct counts, and
    collecting a set of patrons per hour would produce large state for a busy desk. Instead, the
    loans are unioned with a copy deduplicated by hour, desk and patron, which gives the borrower
    count. The deduplication key includes the patron, so that state is spread across partitions.
    """

    name = "hourly_checkouts"
    streamed = ("checkout",)

    @property
    def _counts(self) -> UpsertLog:
        schema = "hour_start timestamp, desk int, loans bigint, patrons bigint"
        return self._updates("counts", schema, ["hour_start", "desk"])

    @property
    def _set_aside(self) -> BatchLog:
        return self._log("set_aside", SCHEMAS["checkout"])

    def start(self, tables: Tables) -> list[StreamingQuery]:
        staging = StreamStagingDir(
            self.outputs.folder("at_desks"), f"{SCHEMAS['checkout']}, desk int"
        )
        is_valid = F.coalesce(is_on_time("checkout_gmt", self.settings), F.lit(False))

        def enrich_with_desks(batch_df: DataFrame, batch_id: int) -> None:
            desks = (
                records.items(tables)
                .join(batch_df, ITEM_ID, "left_semi")
                .select(ITEM_ID, "desk")
            )
            staging.send(
                desks.join(batch_df.filter(is_valid), ITEM_ID, "right"), batch_id
            )
            self._set_aside.write(batch_df.filter(~is_valid), batch_id)

        loans = filter_on_time_events(
            staging.stream(self.settings), "checkout_gmt", self.settings
        )
        loans = loans.select(F.window("checkout_gmt", "1 hour"), "desk", PATRON_ID)
        borrowers = loans.filter(F.isnotnull(PATRON_ID)).dropDuplicates()
        counts = (
            union_by_name([loans.drop(PATRON_ID), borrowers])
            .groupBy("window", "desk")
            .agg(
                F.count_if(F.isnull(PATRON_ID)).alias("loans"),
                F.count(PATRON_ID).alias("patrons"),
            )
            .selectExpr("window.start AS hour_start", "desk", "loans", "patrons")
        )
        return [
            self._for_each_batch(tables["checkout"], enrich_with_desks),
            self._for_each_batch(counts, self._counts.write, "update", "counts"),
        ]

    def result(self) -> DataFrame:
        return self._counts.read_current()

    def set_aside(self) -> DataFrame:
        """Return the loans quarantined for having a null timestamp or arriving too late."""
        return self._set_aside.read().drop("batch_id")


class CheckoutVisits(StreamJob):
    """Sessionizes each patron's loans into visits, including visits that are still open.

    Once no on-time loan could extend a visit, it is closed and never reprocessed. Each batch
    merges only its own loans with the open visits. Spark's built-in session windows would omit
    open visits from the output and shuffle all of a patron's loans to a single task.
    """

    name = "checkout_visits"
    streamed = ("checkout",)

    @property
    def _visits(self) -> BatchLog:
        return self._log(
            "visits",
            f"{PATRON_ID} bigint, first_gmt timestamp, last_gmt timestamp, n_loans bigint, "
            "first_due_gmt timestamp, is_open boolean",
        )

    def start(self, tables: Tables) -> list[StreamingQuery]:
        loans = tables["checkout"].filter(
            F.isnotnull(PATRON_ID) & is_on_time("checkout_gmt", self.settings)
        )
        single_loan_visits = loans.selectExpr(
            PATRON_ID,
            "checkout_gmt AS first_gmt",
            "checkout_gmt AS last_gmt",
            "1L AS n_loans",
            "due_gmt AS first_due_gmt",
            "recorded_gmt",
        )
        return [self._for_each_batch(single_loan_visits, self._absorb)]

    def result(self) -> DataFrame:
        closed_visits = self._visits.read().filter("NOT is_open")
        open_visits = self._visits.read_last().filter("is_open")
        return closed_visits.unionByName(open_visits).drop("is_open", "batch_id")

    def _absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        watermark = watermark_after_batch(
            batch_df, self.settings, timedelta(seconds=VISIT_GAP_SECONDS)
        )
        # A patron's loans in the same gap-sized time bucket always belong to one visit.
        # Pre-aggregating them before the shuffle leaves at most 48 rows per patron per day.
        pre_aggregated = _merge_visits(
            batch_df, period_index("first_gmt", VISIT_GAP_SECONDS)
        )
        partial_visits = union_by_name(
            [pre_aggregated, self._visits.read_previous(batch_id).filter("is_open")]
        )

        patron_window = Window.partitionBy(PATRON_ID).orderBy("first_gmt")
        prev_end = F.max("last_gmt").over(
            patron_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        gap_micros = F.unix_micros("first_gmt") - F.unix_micros(prev_end)
        sessionized = partial_visits.withColumn(
            "opens", gap_micros > VISIT_GAP_SECONDS * 1_000_000
        ).withColumn("visit", F.count_if("opens").over(patron_window))
        visits = _merge_visits(sessionized, F.col("visit"))
        self._visits.write(
            visits.withColumn("is_open", F.col("last_gmt") >= watermark), batch_id
        )


def _merge_visits(partial_visits: DataFrame, group_key: Column) -> DataFrame:
    return (
        partial_visits.groupBy(PATRON_ID, group_key.alias("key"))
        .agg(
            F.min("first_gmt").alias("first_gmt"),
            F.max("last_gmt").alias("last_gmt"),
            F.sum("n_loans").alias("n_loans"),
            F.min("first_due_gmt").alias("first_due_gmt"),
        )
        .drop("key")
    )


def stream_location_utilization(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    out: str | None = None,
) -> DataFrame:
    """Maintain a running count of items on loan per location, including those with no loans."""
    return replay(LocationUtilization, spark, source, settings, out)


def stream_hourly_checkouts(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    out: str | None = None,
) -> DataFrame:
    """Count loans and distinct borrowers per lending desk and hour, quarantining late loans."""
    return replay(HourlyCheckouts, spark, source, settings, out)


def stream_checkout_visits(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    out: str | None = None,
) -> DataFrame:
    """Sessionize each patron's incoming loans into visits, for one receipt per visit."""
    return replay(CheckoutVisits, spark, source, settings, out)
