"""Loan history reports on notice effectiveness and surplus copies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendflow.catalog import records
from lendflow.catalog.records import BIB_ID, ITEM_ID, MISSING_OR_WITHDRAWN, PATRON_ID
from lendflow.functions.dates import day_end, utc_day
from lendflow.operators.joins import skew_safe_join
from lendflow.operators.multisets import union_by_name
from lendflow.operators.running import running_totals
from lendflow.plans.notices.loans import notice_days
from lendflow.settings import DEFAULTS, Settings
from lendflow.sources.tables import Source, Tables

# A return is attributed to a notice within this many days, including the day of the notice.
RESPONSE_DAYS = 7


def all_loans(tables: Tables) -> DataFrame:
    """Union the deduplicated loan history with open loans, which have a null ``returned_gmt``."""
    return union_by_name([tables["loan_history"].distinct(), tables["checkout"]])


def overdue_notice_yield(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Measure how many loans are returned within a week of each notice, per patron type.

    Week 0 is the courtesy notice and the others are the weekly overdue notices. A notice counts if
    its loan was still open that day and its whole response window falls within ``review_days``.
    """
    tables = Tables.of(spark, source)
    review_dates = settings.last_days(settings.review_days)
    days_to_return = F.datediff(utc_day("returned_gmt"), "notice_day")
    patron_counts_df = (
        all_loans(tables)
        .select(
            "*",
            F.posexplode(F.lit(notice_days(settings))).alias("week", "days_overdue"),
        )
        .withColumn("notice_day", F.date_add(utc_day("due_gmt"), "days_overdue"))
        .filter(
            F.col("notice_day").between(
                review_dates[0], F.date_sub(F.lit(review_dates[-1]), RESPONSE_DAYS - 1)
            )
        )
        .filter(days_to_return.isNull() | (days_to_return >= 0))
        .groupBy("week", PATRON_ID)
        .agg(
            F.count("*").alias("notices"),
            F.count_if(days_to_return < RESPONSE_DAYS).alias("returned"),
        )
    )
    return (
        patron_counts_df.join(records.get_patrons(tables), PATRON_ID, "left")
        .groupBy("week", "ptype_code")
        .agg(
            F.sum("notices").alias("n_notices"),
            F.count(PATRON_ID).alias("n_patrons"),
            F.sum("returned").alias("n_returned"),
        )
        .withColumn("return_rate", F.col("n_returned") / F.col("n_notices"))
    )


def _peak_concurrent_loans(tables: Tables, settings: Settings) -> DataFrame:
    """Return each bib's peak number of copies on loan in the review period, as ``peak_out``."""
    review_start = F.lit(settings.review_since)
    review_end = F.lit(day_end(settings.as_of))
    loan_start = F.greatest("checkout_gmt", review_start)
    loan_end = F.least("returned_gmt", review_end)

    def build_event(timestamp: Column, delta: int) -> Column:
        return F.struct(timestamp.alias("at"), F.lit(delta).alias("change"))

    loans_df = union_by_name([tables["loan_history"], tables["checkout"]])
    events_df = loans_df.filter(
        F.isnotnull("checkout_gmt") & (loan_start < loan_end)
    ).select(
        ITEM_ID,
        F.inline(F.array(build_event(loan_start, 1), build_event(loan_end, -1))),
    )
    # A copy's loans may overlap or be duplicated, so keep only changes to its on-loan status.
    transitions_df = (
        running_totals(events_df, ITEM_ID)
        .selectExpr(ITEM_ID, "at", "int(total > 0) - int(total > change) AS change")
        .filter("change <> 0")
    )
    concurrent_loans_df = running_totals(
        skew_safe_join(transitions_df, records.copies(tables), ITEM_ID), BIB_ID
    )
    return concurrent_loans_df.groupBy(BIB_ID).agg(F.max("total").alias("peak_out"))


def weeding_list(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find titles with more usable copies than their peak number of concurrent loans.

    Only titles catalogued before the ``review_days`` period are included. Removing the ``surplus``
    leaves a title enough copies for its peak demand, and at least one.
    """
    tables = Tables.of(spark, source)
    status = F.coalesce("item_status_code", F.lit(""))
    usable_items_df = records.items(tables).filter(~status.isin(*MISSING_OR_WITHDRAWN))
    copy_counts_df = (
        skew_safe_join(
            records.primary_links(tables), usable_items_df, ITEM_ID, "left_semi"
        )
        .groupBy(BIB_ID)
        .count()
    )
    return (
        records.get_bibs(tables)
        .filter(F.col("cataloging_date_gmt") < F.lit(settings.review_since))
        .join(
            copy_counts_df.toDF(BIB_ID, "usable_copies").filter("usable_copies > 1"),
            BIB_ID,
        )
        .join(_peak_concurrent_loans(tables, settings), BIB_ID, "left")
        .fillna(0, ["peak_out"])
        .withColumn("surplus", F.expr("usable_copies - greatest(peak_out, 1)"))
        .filter("surplus > 0")
        .join(records.get_best_titles(tables), BIB_ID, "left")
        .select(BIB_ID, "title", "usable_copies", "peak_out", "surplus")
    )
