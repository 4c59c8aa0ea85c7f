"""Patron account reports covering loans, holds and fines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendflow.catalog import fields, records
from lendflow.catalog.records import ITEM_ID, ON_PICKUP_SHELF, PATRON_ID
from lendflow.functions.dates import start_of_day, days_since, utc_day
from lendflow.functions.text import round_to_cents
from lendflow.operators.joins import skew_safe_join
from lendflow.settings import DEFAULTS, Settings
from lendflow.sources.tables import Source, Tables


def patron_account_summary(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return one row per patron with their loans, overdue items, holds, fines and email address."""
    tables = Tables.of(spark, source)
    due_at = F.col("due_gmt")
    is_overdue = due_at < F.lit(start_of_day(settings.as_of))
    loan_stats_df = (
        tables["checkout"]
        .groupBy(PATRON_ID)
        .agg(
            F.count("*").alias("loans"),
            F.count_if(is_overdue).alias("overdue_loans"),
            days_since(F.min(F.when(is_overdue, due_at)), settings.as_of).alias(
                "max_days_overdue"
            ),
            utc_day(F.min(F.when(~is_overdue, due_at))).alias("next_due_day"),
        )
    )
    pickup_items_df = records.items(tables).filter(
        F.col("item_status_code") == ON_PICKUP_SHELF
    )
    ready_df = pickup_items_df.selectExpr(f"{ITEM_ID} AS record_id", "true AS ready")
    hold_counts_df = (
        skew_safe_join(tables["hold_request"], ready_df, "record_id", "left")
        .groupBy(PATRON_ID)
        .agg(F.count("*").alias("holds"), F.count("ready").alias("ready_holds"))
    )
    emails_df = (
        fields.EMAIL.values(tables, "email", PATRON_ID)
        .filter(F.col("email").contains("@"))
        .groupBy(PATRON_ID)
        .agg(F.min("email").alias("email"))
    )
    return (
        records.get_patrons(tables)
        .join(loan_stats_df, PATRON_ID, "left")
        .join(hold_counts_df, PATRON_ID, "left")
        .withColumn("money_owed", round_to_cents("owed_amt"))
        .join(emails_df, PATRON_ID, "left")
        .fillna(0, ["loans", "overdue_loans", "holds", "ready_holds"])
        .drop("ptype_code", "owed_amt")
    )


def overdue_aging(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate overdue loans and their patrons' fines by patron type and notice week.

    Loans past the last notice week fall into a single overflow bucket. A patron's fines are
    counted once, in the week of their longest overdue loan.
    """
    tables = Tables.of(spark, source)
    weeks_overdue = F.floor(days_since("due_gmt", settings.as_of) / 7)
    week_bucket = F.least(weeks_overdue, F.lit(settings.overdue_weeks + 1)).cast("int")
    is_max_week = F.col("week") == F.max("week").over(Window.partitionBy(PATRON_ID))
    ptype_total_loans = F.sum("loans").over(Window.partitionBy("ptype_code"))
    return (
        tables["checkout"]
        .filter(F.col("due_gmt") < F.lit(start_of_day(settings.as_of)))
        .groupBy(PATRON_ID, week_bucket.alias("week"))
        .agg(F.count("*").alias("loans"))
        .join(records.get_patrons(tables), PATRON_ID)
        .withColumn("owed_amt", F.when(is_max_week, F.col("owed_amt")))
        .groupBy("ptype_code", "week")
        .agg(
            F.sum("loans").alias("loans"),
            F.count("*").alias("patrons"),
            round_to_cents(F.coalesce(F.sum("owed_amt"), F.lit(0)), precision=38).alias(
                "money_owed"
            ),
        )
        .withColumn("pct_of_type", 100 * F.col("loans") / ptype_total_loans)
    )
