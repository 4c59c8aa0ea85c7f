"""Monthly metrics from the loan and hold history tables, and a report of skipped holds."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendflow.catalog import holds, records
from lendflow.catalog.records import BIB_ID, ITEM_ID, PATRON_ID
from lendflow.functions.dates import start_of_day, utc_day, in_date_range
from lendflow.operators.joins import skew_safe_join
from lendflow.operators.multisets import union_by_name
from lendflow.operators.running import reverse_running_totals, running_totals
from lendflow.scratch import materialize
from lendflow.settings import DEFAULTS, Settings
from lendflow.sources.tables import Source, Tables

# Outcome values that the circulation system records for closed holds.
OUTCOMES = ("collected", "expired", "cancelled")
WAIT_PERCENTILES = (50, 90)


def hold_outcome_report(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report local hold outcomes and exact wait percentiles by month placed and pickup location.

    Wait time is the number of days from when a closed hold was placed to when it was ready.
    Percentiles come from a histogram of wait times, which avoids sorting a busy location's holds.
    """
    tables = Tables.of(spark, source)
    group_keys = ["month", "pickup_location_code"]
    wait_days = F.datediff(utc_day("ready_gmt"), utc_day("placed_gmt"))
    outcome = F.when(F.col("outcome").isin(*OUTCOMES), F.col("outcome")).otherwise(
        "other"
    )
    closed_df = tables["hold_history"].withColumns(
        {"state": outcome, "wait": F.when(wait_days >= 0, wait_days)}
    )
    states = ("open", *OUTCOMES, "other")
    count_conditions = {"n_placed": F.lit(True)} | {
        f"n_{state}": F.col("state") == state for state in states
    }
    histogram_df = (
        union_by_name(
            [closed_df, tables["hold_request"].withColumn("state", F.lit("open"))]
        )
        .filter("is_ill = false")
        .filter(in_date_range("placed_gmt", settings.month_starts[0], settings.as_of))
        .groupBy(
            F.trunc(utc_day("placed_gmt"), "month").alias("month"),
            group_keys[1],
            "wait",
        )
        .agg(
            *(
                F.count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            )
        )
    )
    n_waits = F.sum(F.expr("if(wait IS NULL, 0, n_placed)"))
    group_window = Window.partitionBy(*group_keys)
    return (
        histogram_df.withColumn("n_waits", n_waits.over(group_window))
        .withColumn("n_within", n_waits.over(group_window.orderBy("wait")))
        .groupBy(*group_keys)
        .agg(
            *(F.sum(name).alias(name) for name in count_conditions),
            *(
                F.expr(
                    f"min(wait) FILTER (WHERE 100 * n_within >= {p} * n_waits) p{p}_wait_days"
                )
                for p in WAIT_PERCENTILES
            ),
        )
    )


def monthly_circulation_report(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report loans, returns, borrowers and percentage of time on loan by month and location.

    An item is on loan while it has any open loan, so overlapping loans count once. Each transition
    to on-loan adds the time remaining in the month, and each transition back subtracts it. This
    avoids collecting all of an item's loans in one place.
    """
    tables = Tables.of(spark, source)
    group_keys = ["month", "location_code"]
    items_df = records.items(tables).select(ITEM_ID, "location_code")
    loans_df = materialize(
        skew_safe_join(_loans_in_report_period(tables, settings), items_df, ITEM_ID)
    )
    events_sql = (
        "inline(array(struct(checkout_gmt, 1), struct(returned_gmt checkout_gmt, -1)))"
    )
    events_df = loans_df.selectExpr(ITEM_ID, f"{events_sql} AS (at, change)").filter(
        "at IS NOT NULL"
    )
    transitions_df = (
        running_totals(events_df, ITEM_ID)
        .withColumn("turn", F.expr("int(total > 0) - int(total > change)"))
        .filter("turn <> 0")
    )
    loan_months_df = _explode_report_months(loans_df, settings).filter(
        "checkout_gmt < until"
    )
    borrowers_df = loan_months_df.filter(
        f"checkout_gmt >= since AND {PATRON_ID} IS NOT NULL"
    ).select(*group_keys, PATRON_ID)
    remaining_micros_sql = "unix_micros(until) - unix_micros(greatest(at, since))"
    metrics_df = union_by_name(
        [
            _explode_report_months(
                items_df.groupBy("location_code").count(), settings
            ).selectExpr(
                *group_keys,
                "count AS total_items",
                "double(count) * (unix_micros(until) - unix_micros(since)) AS shelf_time",
            ),
            loan_months_df.selectExpr(
                *group_keys,
                "int(checkout_gmt >= since) AS n_lent",
                "int(returned_gmt >= since AND returned_gmt < until) AS n_returned",
                "int(returned_gmt IS NULL OR returned_gmt >= until) AS open_at_end",
            ),
            borrowers_df.distinct().selectExpr(*group_keys, "1 AS n_borrowers"),
            _explode_report_months(
                skew_safe_join(transitions_df, items_df, ITEM_ID), settings
            )
            .filter("at < until")
            .selectExpr(
                *group_keys,
                f"CAST(turn * ({remaining_micros_sql}) AS decimal(28)) AS time_out",
            ),
        ]
    )
    count_columns = (
        "total_items",
        "n_lent",
        "n_returned",
        "n_borrowers",
        "open_at_end",
    )
    return metrics_df.groupBy(*group_keys).agg(
        *(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in count_columns),
        F.expr(
            "100 * double(coalesce(sum(time_out), 0)) / sum(shelf_time) AS pct_time_out"
        ),
    )


def _loans_in_report_period(tables: Tables, settings: Settings) -> DataFrame:
    """Return loans that overlap the report period. Open loans have a null ``returned_gmt``."""
    period_start, period_end = (
        F.lit(start_of_day(settings.month_starts[index])) for index in (0, -1)
    )
    checkout_at = F.col("checkout_gmt")
    returned_at = F.col("returned_gmt")
    returned_df = (
        tables["loan_history"]
        .filter((returned_at > checkout_at) & (returned_at >= period_start))
        .distinct()
    )
    loans_df = union_by_name([returned_df, tables["checkout"]]).filter(
        checkout_at < period_end
    )
    return loans_df.select(ITEM_ID, PATRON_ID, "checkout_gmt", "returned_gmt")


def _explode_report_months(df: DataFrame, settings: Settings) -> DataFrame:
    """Repeat each row for every report ``month``, adding the month's bounds ``[since, until)``."""
    months = (
        F.struct(
            *map(
                F.lit,
                (
                    month_start,
                    start_of_day(month_start),
                    start_of_day(next_month_start),
                ),
            )
        )
        for month_start, next_month_start in pairwise(settings.month_starts)
    )
    return df.select("*", F.inline(F.array(*months)).alias("month", "since", "until"))


def passed_over_holds(spark: SparkSession, source: Source) -> DataFrame:
    """Find the waiting holds that were skipped while later requests for their title were filled.

    A title-level hold belongs to the title's queue. An item-level hold belongs to the copy's queue
    and can only be skipped by requests filled with that copy. A reverse running total of filled
    holds per queue avoids a many-to-many join of a popular title's waiting and filled holds.
    """
    tables = Tables.of(spark, source)
    filled_df = tables["hold_history"].filter(
        "is_ill = false AND ready_gmt IS NOT NULL"
    )
    placed_df = union_by_name([holds.get_waiting_holds(tables), filled_df]).filter(
        "placed_gmt IS NOT NULL"
    )
    filled_keys_sql = f"array_distinct(array(NULL, {ITEM_ID}))"
    waiting_keys_sql = f"array(nullif(record_id, {BIB_ID}))"
    queued_df = materialize(
        holds.with_bib_id(placed_df, tables)
        .withColumn(
            "copy",
            F.explode(
                F.expr(f"if(hold_id IS NULL, {filled_keys_sql}, {waiting_keys_sql})")
            ),
        )
        .selectExpr(
            f"struct({BIB_ID}, copy) queue",
            "placed_gmt at",
            "hold_id",
            PATRON_ID,
            "ready_gmt",
        )
    )
    aggregations = {
        "times_passed": F.sum,
        "first_passed_gmt": F.min,
        "last_passed_gmt": F.max,
    }
    events_df = queued_df.selectExpr(
        "queue", "at", "int(hold_id IS NULL)", "ready_gmt", "ready_gmt"
    )
    skip_stats_df = reverse_running_totals(
        events_df.toDF("queue", "at", *aggregations), "queue", aggregations
    )
    return skew_safe_join(
        queued_df.filter("hold_id IS NOT NULL"),
        skip_stats_df.filter("times_passed > 0"),
        ["queue", "at"],
    ).selectExpr(
        f"queue.{BIB_ID}", "hold_id", PATRON_ID, "at AS placed_gmt", *aggregations
    )
