"""Streaming jobs for hold limit alerts, trending titles and already satisfied holds."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lendflow.catalog import records
from lendflow.catalog.holds import get_local_holds, title_targets
from lendflow.catalog.records import BIB_ID, ITEM_ID, PATRON_ID
from lendflow.functions.dates import SECONDS_PER_HOUR, add_hours, period_index, utc_day
from lendflow.operators.joins import skew_safe_join
from lendflow.operators.multisets import union_by_name
from lendflow.operators.ranking import top_k
from lendflow.scratch import materialize
from lendflow.settings import DEFAULTS, Settings
from lendflow.sources.tables import Source, Tables
from lendflow.streaming.arrivals import watermark_after_batch, is_on_time
from lendflow.streaming.job import StreamJob
from lendflow.streaming.logs import BatchLog, UpsertLog, get_period_id
from lendflow.streaming.replay import replay

TREND_DAYS = 7
TRENDING_TITLES = 10
# A loan satisfies a hold on the same title if it occurs within this many hours after the hold.
SATISFIED_WITHIN_HOURS = 720
MATCH_SCHEMA = (
    f"hold_id bigint, {ITEM_ID} bigint, {PATRON_ID} bigint, {BIB_ID} bigint, placed_gmt timestamp, "
    "checkout_gmt timestamp"
)
# High-water marks saved per period, in microseconds: each stream's max event and arrival time.
WATERMARK_EXPRS = {
    "placed": "placed_gmt",
    "lent": "checkout_gmt",
    "holds_arrived": "if(hold_id IS NULL, NULL, recorded_gmt)",
    "loans_arrived": "if(hold_id IS NULL, recorded_gmt, NULL)",
}


class HoldLimitAlerts(StreamJob):
    """Emits one alert per patron, in the batch in which they reach the hold limit.

    The state is one hold count per patron, and each batch upserts only the counts it increments.
    Batches are reduced to each patron's earliest holds before the shuffle, so a burst of holds
    from one patron does not cause task skew.
    """

    name = "hold_limit_alerts"
    streamed = ("hold_request",)

    @property
    def _tallies(self) -> UpsertLog:
        schema = f"{PATRON_ID} bigint, n_holds int, first_gmt timestamp"
        return self._updates("tallies", schema, [PATRON_ID])

    @property
    def _alerts(self) -> BatchLog:
        schema = f"{PATRON_ID} bigint, hold_id bigint, reached_gmt timestamp, first_gmt timestamp"
        return self._log("alerts", schema)

    def start(self, tables: Tables) -> list[StreamingQuery]:
        limit = self.settings.hold_limit
        individual_patrons = records.get_individual_patrons(tables, self.settings)
        sorted_holds = F.sort_array(F.collect_list(F.struct("recorded_gmt", "hold_id")))

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            new_holds = materialize(
                top_k(batch_df, [PATRON_ID], ["recorded_gmt", "hold_id"], limit)
                .groupBy(PATRON_ID)
                .agg(
                    sorted_holds.alias("arrived"), F.max("position").alias("n_arrived")
                )
            )
            hold_counts = (
                individual_patrons.join(new_holds, PATRON_ID)
                .join(self._tallies.read_keys(new_holds, batch_id), PATRON_ID, "left")
                .fillna(0, ["n_holds"])
                .filter(F.col("n_holds") < limit)
                .selectExpr(
                    PATRON_ID,
                    f"least(n_holds + n_arrived, {limit}) AS n_holds",
                    "least(first_gmt, arrived[0].recorded_gmt) AS first_gmt",
                    f"get(arrived, {limit} - n_holds - 1) AS decisive",
                )
            )
            at_limit = self._tallies.write(hold_counts, batch_id).filter(
                "decisive IS NOT NULL"
            )
            alerts = at_limit.selectExpr(
                PATRON_ID,
                "decisive.hold_id",
                "decisive.recorded_gmt AS reached_gmt",
                "first_gmt",
            )
            self._alerts.write(alerts, batch_id)

        hold_stream = get_local_holds(tables).select(
            PATRON_ID, "hold_id", "recorded_gmt"
        )
        return [self._for_each_batch(hold_stream, process_batch)]

    def result(self) -> DataFrame:
        return self._alerts.read().drop("batch_id")


class TrendingTitles(StreamJob):
    """Maintains the top titles by hold count for each seven-day sliding window.

    The state is a hold count per title and day, and each batch upserts only the counts it
    increments. Counts never decrease, so a window's new top titles must come from its previous top
    titles or the current batch. Only those are ranked, and only changed positions are written.
    """

    name = "trending_titles"
    streamed = ("hold_request",)

    def _daily(self, retention_condition: Column) -> UpsertLog:
        schema = f"day date, {BIB_ID} bigint, n_holds bigint"
        return UpsertLog(
            self.outputs.folder("daily"), schema, ["day", BIB_ID], retention_condition
        )

    @property
    def _rankings(self) -> UpsertLog:
        schema = f"last_day date, position int, {BIB_ID} bigint, n_holds bigint"
        return self._updates("rankings", schema, ["last_day", "position"])

    def start(self, tables: Tables) -> list[StreamingQuery]:
        (targets,) = self._lookups(tables, title_targets)
        total_holds = F.sum("n_holds").alias("n_holds")
        is_updated = F.max("touched").alias("touched")
        window_ends = F.explode(
            F.array(*(F.date_add("day", offset) for offset in range(TREND_DAYS)))
        )

        def update_daily_counts(batch_df: DataFrame, batch_id: int) -> DataFrame:
            """Upsert daily counts and return them for the batch's titles in all affected windows."""
            earliest_arrival = batch_df.agg(F.min("recorded_gmt").alias("recorded_gmt"))
            watermark = watermark_after_batch(
                earliest_arrival, self.settings, timedelta(days=TREND_DAYS - 1)
            )
            daily_log = self._daily(F.col("day") >= utc_day(watermark))
            by_record = batch_df.groupBy(
                "record_id", utc_day("placed_gmt").alias("day")
            )
            by_record = by_record.agg(
                F.count("*").alias("n_holds"), F.lit(True).alias("touched")
            )
            new_counts = skew_safe_join(by_record, targets, "record_id")
            prev_counts = daily_log.read_keys(
                new_counts.select(BIB_ID).distinct(), batch_id
            )
            daily_counts = materialize(
                union_by_name([new_counts, prev_counts])
                .groupBy("day", BIB_ID)
                .agg(total_holds, is_updated)
            )
            daily_log.write(daily_counts.filter("touched").drop("touched"), batch_id)
            return daily_counts

        def update_rankings(batch_df: DataFrame, batch_id: int) -> None:
            windowed = update_daily_counts(batch_df, batch_id).withColumn(
                "last_day", window_ends
            )
            updated_totals = (
                windowed.groupBy("last_day", BIB_ID)
                .agg(total_holds, is_updated)
                .filter("touched")
            )
            prev_rankings = self._rankings.read_keys(
                updated_totals.select("last_day").distinct(), batch_id
            )
            candidates = (
                union_by_name([updated_totals, prev_rankings])
                .groupBy("last_day", BIB_ID)
                .agg(
                    F.max("n_holds").alias("n_holds"),
                    F.max("position").alias("was"),
                    is_updated,
                )
            )
            ranked = top_k(
                candidates, ["last_day"], [F.desc("n_holds"), BIB_ID], TRENDING_TITLES
            )
            changed = ranked.filter("touched OR position <> was").drop("touched", "was")
            self._rankings.write(changed, batch_id)

        hold_stream = get_local_holds(tables).filter(
            is_on_time("placed_gmt", self.settings)
        )
        return [self._for_each_batch(hold_stream, update_rankings)]

    def result(self) -> DataFrame:
        return self._rankings.read_current()


class SatisfiedHolds(StreamJob):
    """Matches incoming holds and loans against each other and against earlier open events.

    A hold stays open while a loan could still fall within its match window, and a loan stays open
    while a late-arriving hold could still precede it. A match is emitted in the batch in which its
    second event arrives. Each batch appends only its own events to the log. High-water marks for
    both streams are saved alongside it and used to prune periods that cannot contain open events.
    """

    name = "satisfied_holds"
    streamed = ("hold_request", "checkout")

    @property
    def _events(self) -> BatchLog:
        return self._log("events", MATCH_SCHEMA)

    @property
    def _progress(self) -> BatchLog:
        return self._state(
            "progress",
            ", ".join(f"{name} bigint" for name in ("period", *WATERMARK_EXPRS)),
        )

    @property
    def _matches(self) -> BatchLog:
        return self._log("matches", MATCH_SCHEMA)

    def start(self, tables: Tables) -> list[StreamingQuery]:
        holds = tables["hold_request"].filter(is_on_time("placed_gmt", self.settings))
        holds = holds.selectExpr(
            "id hold_id", PATRON_ID, "record_id", "placed_gmt", "recorded_gmt"
        )
        loans = tables["checkout"].filter(is_on_time("checkout_gmt", self.settings))
        loans = loans.select(ITEM_ID, PATRON_ID, "checkout_gmt", "recorded_gmt")
        (links,) = self._lookups(tables, records.primary_links)

        def match_events(batch_df: DataFrame, batch_id: int) -> None:
            new_holds = batch_df.filter(F.isnull(ITEM_ID)).withColumnRenamed(
                "record_id", BIB_ID
            )
            new_loans = skew_safe_join(links, batch_df.drop("record_id"), ITEM_ID)
            new_events = self._events.write(
                union_by_name([new_loans, new_holds]), batch_id
            )
            open_events = self.open_events(batch_id)
            candidates = skew_safe_join(
                open_events,
                new_events.select(PATRON_ID, BIB_ID),
                [PATRON_ID, BIB_ID],
                "left_semi",
            )
            events = union_by_name([new_events, candidates]).withColumn(
                "is_new", F.col("batch_id") == batch_id
            )
            self._matches.write(_find_new_matches(events), batch_id)
            self._save_progress(batch_df, batch_id)

        return [
            self._for_each_batch(
                union_by_name([holds, loans]).filter(F.isnotnull(PATRON_ID)),
                match_events,
            )
        ]

    def result(self) -> DataFrame:
        return self._matches.read().drop("batch_id")

    def open_events(self, batch_id: int) -> DataFrame:
        """Return holds and loans from earlier batches that this or a later batch could match."""
        progress_rows = (
            self._progress.read_previous(batch_id).fillna(-(2**62)).collect()
        )
        micros_per_hour = SECONDS_PER_HOUR * 1_000_000
        lateness_hours = self.settings.lateness_hours

        def get_watermark(arrival_col: str) -> int:
            return (
                max((row[arrival_col] for row in progress_rows), default=0)
                - lateness_hours * micros_per_hour
            )

        # Either stream may lag, so each side's events expire based on the other side's watermark.
        hold_cutoff = (
            get_watermark("loans_arrived") - SATISFIED_WITHIN_HOURS * micros_per_hour
        )
        loan_cutoff = get_watermark("holds_arrived")
        open_periods = (
            row.period
            for row in progress_rows
            if row.placed >= hold_cutoff or row.lent >= loan_cutoff
        )
        return self._events.read(open_periods).filter(
            f"batch_id < {batch_id} AND (placed_gmt >= timestamp_micros({hold_cutoff})"
            f" OR checkout_gmt >= timestamp_micros({loan_cutoff}))"
        )

    def _save_progress(self, batch_df: DataFrame, batch_id: int) -> None:
        micros_exprs = (
            f"unix_micros({expr}) AS {name}" for name, expr in WATERMARK_EXPRS.items()
        )
        batch_times = batch_df.selectExpr(
            f"{get_period_id(batch_id)}L AS period", *micros_exprs
        )
        by_period = union_by_name(
            [self._progress.read_previous(batch_id), batch_times]
        ).groupBy("period")
        self._progress.write(
            by_period.agg(*(F.max(name).alias(name) for name in WATERMARK_EXPRS)),
            batch_id,
        )


def _find_new_matches(events: DataFrame) -> DataFrame:
    """Pair holds with the loans that satisfy them, where at least one of the two ``is_new``."""
    # A loan can only match holds from the same or the previous period. Adding the period to the
    # join key avoids a quadratic self-join when a patron has a long history with one title.
    period_seconds = SATISFIED_WITHIN_HOURS * SECONDS_PER_HOUR
    loan_period = period_index("checkout_gmt", period_seconds)
    holds = (
        events.filter(F.isnotnull("hold_id"))
        .selectExpr(PATRON_ID, BIB_ID, "hold_id", "placed_gmt", "is_new AS new_hold")
        .withColumn("period", period_index("placed_gmt", period_seconds))
    )
    loans = (
        events.filter(F.isnotnull(ITEM_ID))
        .selectExpr(PATRON_ID, BIB_ID, ITEM_ID, "checkout_gmt", "is_new AS new_loan")
        .withColumn("period", F.explode(F.array(loan_period - 1, loan_period)))
    )
    deadline = add_hours("placed_gmt", SATISFIED_WITHIN_HOURS)
    return (
        skew_safe_join(loans, holds, [PATRON_ID, BIB_ID, "period"])
        .filter("new_hold OR new_loan")
        .filter(F.col("checkout_gmt").between(F.col("placed_gmt"), deadline))
        .select("hold_id", ITEM_ID, PATRON_ID, BIB_ID, "placed_gmt", "checkout_gmt")
    )


def stream_hold_limit_alerts(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    out: str | None = None,
) -> DataFrame:
    """Emit one alert when an incoming hold brings a patron to the hold limit."""
    return replay(HoldLimitAlerts, spark, source, settings, out)


def stream_trending_titles(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    out: str | None = None,
) -> DataFrame:
    """Track the top ten titles by hold count over a seven-day sliding window."""
    return replay(TrendingTitles, spark, source, settings, out)


def stream_satisfied_holds(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    out: str | None = None,
) -> DataFrame:
    """Find holds that are still open although the patron has since borrowed the title."""
    return replay(SatisfiedHolds, spark, source, settings, out)
