"""Reports on patrons at the open hold limit and on the impact of changing the limit."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendflow.catalog import records
from lendflow.catalog.holds import get_local_holds
from lendflow.catalog.records import PATRON_ID
from lendflow.functions.dates import day_end, days_since, utc_day
from lendflow.operators.multisets import union_by_name
from lendflow.scratch import materialize
from lendflow.settings import DEFAULTS, Settings
from lendflow.sinks.delimited import PLAIN_CSV
from lendflow.sinks.outputs import OutputFolder
from lendflow.sources.literals import build_date_spine, literal_table
from lendflow.sources.tables import Source, Tables

MAX_CANDIDATE_LIMIT = 50


def _hold_counts_per_patron(tables: Tables, settings: Settings) -> DataFrame:
    """Return the hold count and days since the latest hold per individual patron with holds."""
    return (
        get_local_holds(tables)
        .groupBy(PATRON_ID)
        .agg(
            F.count("*").alias("n_holds"),
            days_since(F.max("placed_gmt"), settings.as_of).alias("wait_time"),
        )
        .join(records.get_individual_patrons(tables, settings), PATRON_ID, "left_semi")
    )


def _patrons_at_limit(tables: Tables, settings: Settings) -> DataFrame:
    return _hold_counts_per_patron(tables, settings).filter(
        F.col("n_holds") >= settings.hold_limit
    )


def _write_daily_log(
    df: DataFrame, history_folder: OutputFolder, day: date
) -> DataFrame:
    snapshot_df = materialize(df.select(F.lit(day).alias("as_of"), "*"))
    PLAIN_CSV.write(history_folder, day.isoformat(), snapshot_df)
    return snapshot_df


def hold_limit_patrons(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    out: str | None = None,
) -> DataFrame:
    """List the patrons at the hold limit, with the days since their latest hold.

    Inter-library loans and institutions are excluded. The rows are written as that day's partition
    of a headerless CSV history.
    """
    patrons_df = _patrons_at_limit(Tables.of(spark, source), settings).select(
        PATRON_ID, "wait_time"
    )
    return _write_daily_log(
        patrons_df,
        OutputFolder(spark, out).folder("hold_limit_patrons"),
        settings.as_of,
    )


def hold_limit_summary(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    out: str | None = None,
) -> DataFrame:
    """Count the patrons at the hold limit and average their wait, in one row per day.

    The row is written to a headerless CSV history, even if no patron is at the limit.
    """
    summary_df = _patrons_at_limit(Tables.of(spark, source), settings).agg(
        F.count("*").alias("patrons"), F.avg("wait_time").alias("avg_wait_days")
    )
    return _write_daily_log(
        summary_df,
        OutputFolder(spark, out).folder("hold_limit_summary"),
        settings.as_of,
    )


def daily_limit_summaries(
    tables: Tables, days: Sequence[date], settings: Settings
) -> DataFrame:
    """Compute the hold-limit summary as of the end of each day, in one pass over the holds."""
    start_date, end_date = min(days), max(days)
    # Clamp earlier holds to the day before the period; each patron has at most one row per day.
    clamped_day = F.greatest(
        utc_day("placed_gmt"), F.lit(start_date - timedelta(days=1))
    )
    daily_holds_df = (
        get_local_holds(tables)
        .filter(F.col("placed_gmt") < F.lit(day_end(end_date)))
        .groupBy(PATRON_ID, clamped_day.alias("day"))
        .agg(F.count("*").alias("placed"), utc_day(F.max("placed_gmt")).alias("latest"))
        .join(records.get_individual_patrons(tables, settings), PATRON_ID, "left_semi")
    )
    patron_window = Window.partitionBy(PATRON_ID).orderBy("day")
    at_limit_intervals_df = daily_holds_df.withColumns(
        {
            "n_holds": F.sum("placed").over(patron_window),
            "until": F.coalesce(
                F.date_sub(F.lead("day").over(patron_window), 1), F.lit(end_date)
            ),
        }
    ).filter(F.col("n_holds") >= settings.hold_limit)
    is_newly_at_limit = F.expr("as_of = day") & (
        F.expr("n_holds - placed") < settings.hold_limit
    )
    summaries_df = (
        at_limit_intervals_df.withColumn("as_of", F.explode(F.sequence("day", "until")))
        .groupBy("as_of")
        .agg(
            F.count("*").alias("patrons"),
            F.avg(F.datediff("as_of", "latest")).alias("avg_wait_days"),
            F.count_if(is_newly_at_limit).alias("new_patrons"),
        )
    )
    all_days_df = build_date_spine(tables.spark, days, "as_of").join(
        summaries_df, "as_of", "left"
    )
    return all_days_df.fillna(0, ["patrons", "new_patrons"])


def write_limit_history(
    history_folder: OutputFolder, summaries_df: DataFrame, days: Sequence[date]
) -> None:
    """Write the summaries for ``days``, overwriting only those days' partitions."""
    selected_df = summaries_df.filter(F.col("as_of").isin(*days))
    history_folder.write_tables(
        map(str, days), selected_df, F.col("as_of").cast("string")
    )


def hold_limit_history(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    out: str | None = None,
) -> DataFrame:
    """Backfill the daily hold-limit log, to show whether more patrons reach the limit over time.

    After the backfill, the business date's partition is rewritten, as its daily run would do.
    Returns the stored history.
    """
    history_folder = OutputFolder(spark, out).folder("hold_limit_history")
    summaries_df = daily_limit_summaries(
        Tables.of(spark, source), settings.history, settings
    )
    summaries_df = materialize(summaries_df)
    write_limit_history(history_folder, summaries_df, settings.history)
    write_limit_history(history_folder, summaries_df, [settings.as_of])
    return history_folder.read_tables(summaries_df.schema)


def hold_limit_scenarios(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare limits of 1 to 50 by the number of patrons at each limit and of holds over it."""
    histogram_df = (
        _hold_counts_per_patron(Tables.of(spark, source), settings)
        .groupBy(F.least("n_holds", F.lit(MAX_CANDIDATE_LIMIT)).alias("reach"))
        .agg(
            F.count("*").alias("holders"),
            F.sum("n_holds").alias("holds"),
            F.sum("wait_time").alias("waited"),
            F.count("wait_time").alias("timed"),
        )
    )
    # Add an empty bucket so that every limit appears in the result even when there are no holds.
    buckets_df = union_by_name(
        [histogram_df, literal_table(spark, [(0, 0)], "reach bigint, holders bigint")]
    )
    candidate_limits = F.explode(F.sequence(F.lit(1), F.lit(MAX_CANDIDATE_LIMIT)))

    def sum_at_limit(value_sql: str) -> Column:
        return F.sum(
            F.when(F.expr("reach >= hold_limit"), F.expr(value_sql)).otherwise(0)
        )

    return (
        buckets_df.withColumn("hold_limit", candidate_limits)
        .groupBy("hold_limit")
        .agg(
            sum_at_limit("holders").alias("patrons"),
            sum_at_limit("holds - holders * hold_limit").alias("holds_over"),
            F.try_divide(100 * sum_at_limit("holders"), F.sum("holders")).alias(
                "pct_of_holders"
            ),
            F.try_divide(sum_at_limit("waited"), sum_at_limit("timed")).alias(
                "avg_wait_days"
            ),
        )
    )
