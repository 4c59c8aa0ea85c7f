"""Forecast when waiting holds will be ready for pickup."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendflow.catalog import holds, records
from lendflow.catalog.records import BIB_ID, IN_CIRCULATION, ITEM_ID, PATRON_ID
from lendflow.functions.dates import days_since, utc_day
from lendflow.operators.joins import skew_safe_join
from lendflow.operators.ranges import explode_range
from lendflow.operators.ranking import join_by_position, with_group_position
from lendflow.plans.circulation.queues import queue_order
from lendflow.scratch import materialize
from lendflow.settings import DEFAULTS, Settings
from lendflow.sources.tables import Source, Tables

# Fallback for locations with no open loans to estimate a loan period from.
DEFAULT_LOAN_DAYS = 21
# An overdue copy is expected back this many days from now, after the next weekly notice.
OVERDUE_RETURN_DAYS = 7


def _median_loan_periods(tables: Tables, settings: Settings) -> DataFrame:
    """Return the median unrenewed loan period per location, excluding institutions (own terms)."""
    institutions_df = records.get_patrons(tables).filter(
        F.col("ptype_code") == settings.institution_ptype
    )
    loan_days = F.datediff(utc_day("due_gmt"), utc_day("checkout_gmt"))
    return (
        skew_safe_join(tables["checkout"], institutions_df, PATRON_ID, "left_anti")
        .filter(F.expr("coalesce(renewal_count, 0) = 0") & (loan_days > 0))
        .join(records.items(tables), ITEM_ID)
        .groupBy("location_code")
        .agg(F.ceil(F.median(loan_days)).alias("loan_days"))
    )


def _usable_copies(tables: Tables, settings: Settings) -> DataFrame:
    """Return each usable item with its ``loan_days`` and days until available (``free_in``)."""
    days_until_due = -days_since("due_gmt", settings.as_of)
    days_until_available = (
        F.when(days_until_due >= 0, days_until_due)
        .when(days_until_due < 0, OVERDUE_RETURN_DAYS)
        .when(
            F.col("on_loan") | (F.col("item_status_code") != IN_CIRCULATION),
            F.col("loan_days"),
        )
        .otherwise(0)
    )
    items_df = records.get_items_with_loan_status(tables).filter("usable")
    return (
        skew_safe_join(
            items_df, _median_loan_periods(tables, settings), "location_code", "left"
        )
        .fillna(DEFAULT_LOAN_DAYS, ["loan_days"])
        .select(ITEM_ID, "loan_days", days_until_available.alias("free_in"))
    )


def _copy_supply(
    tables: Tables, waiting_df: DataFrame, settings: Settings
) -> DataFrame:
    """Return the copies that can fill each ``record_id``'s queue and when each is available."""
    queues_df = holds.count_holds(waiting_df, "record_id", "queue_length")
    copies_df = _usable_copies(tables, settings).join(
        queues_df.toDF(ITEM_ID, "own_holds"), ITEM_ID, "left"
    )
    titles_df = skew_safe_join(
        records.copies(tables), queues_df.toDF(BIB_ID, "queue_length"), BIB_ID
    )
    round_robin_df = with_group_position(
        titles_df.filter(F.col(BIB_ID) != F.col(ITEM_ID)), [ITEM_ID], [BIB_ID]
    )
    bib_supply_df = skew_safe_join(round_robin_df, copies_df, ITEM_ID).selectExpr(
        ITEM_ID,
        f"{BIB_ID} AS record_id",
        "queue_length",
        "free_in + (coalesce(own_holds, 0) + position - 1) * loan_days AS free_in",
        "loan_days * group_size AS loan_days",
    )
    item_supply_df = copies_df.select(
        ITEM_ID, ITEM_ID, "own_holds", "free_in", "loan_days"
    )
    return bib_supply_df.union(item_supply_df.filter("own_holds > 0"))


def _project_copy_availability(supply_df: DataFrame) -> DataFrame:
    """Return one row per availability slot of each copy, until its whole queue is filled."""
    # By day h a copy provides at least (h - free_in) / loan_days slots. Setting the sum over all
    # copies to the queue length and solving for h gives a horizon with few more slots than holds.
    horizon = F.expr(
        "ceil((max(queue_length) + sum(free_in / loan_days)) / sum(1 / loan_days))"
    )
    horizons_df = supply_df.groupBy("record_id").agg(horizon.alias("horizon"))
    range_args = (F.col(name) for name in ("free_in", "horizon", "loan_days"))
    slots_df = explode_range(
        skew_safe_join(supply_df, horizons_df, "record_id"), "wait_days", *range_args
    )
    return slots_df.select("record_id", ITEM_ID, "wait_days")


def hold_wait_forecast(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Predict the day on which each waiting hold will be ready, and the copy that will fill it.

    A copy becomes available on its due date and after each subsequent loan, whose length is
    estimated per location. It fills its item-level holds first, then its title's queue; the n-th
    hold in a queue gets the n-th slot across the copies. A copy linked to several titles serves
    their queues round-robin. The forecast is null for a hold that no usable copy can fill.
    """
    tables = Tables.of(spark, source)
    waiting_df = holds.get_waiting_holds(tables).select(
        "record_id", "hold_id", PATRON_ID, "placed_gmt"
    )
    slots_df = _project_copy_availability(
        materialize(_copy_supply(tables, waiting_df, settings))
    )
    order_by = [*queue_order(), "wait_days", ITEM_ID]
    wait_days = F.col("wait_days")
    in_range_wait_days = F.when(
        wait_days <= (date.max - settings.as_of).days, wait_days
    ).cast("int")
    return join_by_position(
        waiting_df, slots_df, ["record_id"], order_by, "left"
    ).select(
        "hold_id",
        PATRON_ID,
        "record_id",
        "position",
        ITEM_ID,
        "wait_days",
        F.date_add(F.lit(settings.as_of), in_range_wait_days).alias("ready_day"),
    )
