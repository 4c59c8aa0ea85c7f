"""Loan reminders: a courtesy notice before the due date, and weekly overdue notices after it."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendflow.catalog import fields, holds, records
from lendflow.catalog.contacts import get_personal_contacts
from lendflow.catalog.records import BIB_ID, ITEM_ID, PATRON_ID
from lendflow.functions.dates import days_since, format_date, in_date_range
from lendflow.functions.identifiers import format_record_label
from lendflow.functions.text import (
    round_to_cents,
    remove_spaces,
    without_trailing_slashes,
)
from lendflow.operators.joins import skew_safe_join
from lendflow.plans.notices.kinds import LOAN_COLUMNS, OVERDUE, RENEWAL
from lendflow.scratch import materialize
from lendflow.settings import DEFAULTS, Settings
from lendflow.sinks.delimited import PIPE_SEPARATED
from lendflow.sinks.outputs import OutputFolder
from lendflow.sources.tables import Source, Tables

# Including the item in the sort key lets a high-volume patron's notices span several files.
NOTICE_ORDER = ("patron_no", "item_no")


def overdue_notice_days(settings: Settings) -> list[int]:
    """Return the days-overdue values that trigger an overdue notice."""
    return [7 * week for week in range(1, settings.overdue_weeks + 1)]


def notice_days(settings: Settings) -> list[int]:
    """Return the days-overdue values that trigger any notice. Negative means not yet due."""
    return [-settings.renewal_days_ahead, *overdue_notice_days(settings)]


def overdue_output_names(settings: Settings) -> list[str]:
    """Return the day's overdue output names, one per week overdue."""
    base_name = OVERDUE.stamp.name(settings.as_of)
    return [f"{base_name}_{days // 7}" for days in overdue_notice_days(settings)]


def _loans_overdue_by(
    tables: Tables, days: Sequence[int], settings: Settings
) -> DataFrame:
    due_dates = [settings.as_of - timedelta(days=offset) for offset in days]
    return (
        tables["checkout"]
        .filter(in_date_range("due_gmt", min(due_dates), max(due_dates)))
        .withColumn("days_overdue", days_since("due_gmt", settings.as_of))
        .filter(F.col("days_overdue").isin(*days))
    )


def _reported_hold_count(
    count_col: str, other_count_col: str, settings: Settings
) -> Column:
    """Return the aggregate expression for a notice's item or bib hold count. Null means no holds.

    Unless ``settings.true_hold_counts`` is set, this is the legacy count: the size of the cross
    product of item holds, bib holds and title rows, so 2 and 3 holds are reported as 6 and 6. The
    counts are multiplied to avoid the join fan-out.
    """
    if settings.true_hold_counts:
        return F.max(count_col).alias(count_col)
    return F.sum(
        F.col(count_col) * F.coalesce(other_count_col, F.lit(1)) * F.col("n_titles")
    ).alias(count_col)


def loan_notice_rows(
    tables: Tables, days: Sequence[int], settings: Settings
) -> DataFrame:
    """Build the notices for all loans whose ``days_overdue`` is in ``days``, in a single pass.

    Loans without a patron number, item number, barcode or bib link are dropped. Large tables are
    prefiltered to the relevant items and bibs at scan time.
    """
    due_loans = _loans_overdue_by(tables, days, settings)
    item_tables, bib_tables = records.prefilter_by_items(tables, due_loans)
    loans = (
        due_loans.join(records.items(item_tables), ITEM_ID, "left_semi")
        .join(records.get_item_numbers(item_tables), ITEM_ID)
        .join(holds.count_item_holds(item_tables), ITEM_ID, "left")
    )
    patrons = records.get_patrons(tables).join(
        records.get_patron_numbers(tables), PATRON_ID
    )
    loans = skew_safe_join(loans, patrons, PATRON_ID)
    loans = skew_safe_join(
        loans, fields.BARCODE.values(item_tables, "barcode", ITEM_ID), ITEM_ID
    )
    loans = skew_safe_join(loans, records.get_bib_item_links(item_tables), ITEM_ID)
    bibs = records.get_bib_numbers(bib_tables).join(
        holds.count_bib_holds(bib_tables), BIB_ID, "full"
    )
    loans = skew_safe_join(loans, bibs, BIB_ID, "left")
    return (
        fields.with_counted_notice_titles(loans, bib_tables)
        .groupBy(
            format_record_label("p", "patron_num").alias("patron_no"),
            remove_spaces("barcode").alias("item_barcode"),
            without_trailing_slashes("title").alias("title"),
            format_date("due_gmt").alias("due_date"),
            format_record_label("i", "item_num").alias("item_no"),
            round_to_cents("owed_amt").alias("money_owed"),
            F.col("loanrule_code_num").alias("loan_rule"),
            F.col("renewal_count").alias("renewals"),
            format_record_label("b", "bib_num").alias("bib_no"),
            "days_overdue",
        )
        .agg(
            _reported_hold_count("item_holds", "bib_holds", settings),
            _reported_hold_count("bib_holds", "item_holds", settings),
        )
        .select(*LOAN_COLUMNS, "days_overdue")
    )


def _materialize_notices(
    tables: Tables, days: Sequence[int], settings: Settings
) -> DataFrame:
    """Materialize the day's notices whose ``days_overdue`` is in ``days``.

    Unless the notices are shared between jobs, the filter is pushed down below the joins.
    """
    build_all_notices = partial(
        loan_notice_rows, tables, notice_days(settings), settings
    )
    notices = tables.derived("loan_notices", build_all_notices)
    return materialize(notices.filter(F.col("days_overdue").isin(*days)))


def _overdue_week() -> Column:
    return F.expr("CAST(days_overdue DIV 7 AS int)")


def write_overdue_notices(
    outputs: OutputFolder, notices: DataFrame, settings: Settings
) -> None:
    """Write the overdue notices from a ``loan_notice_rows`` result, one output per week overdue."""
    PIPE_SEPARATED.write_each(
        outputs.folder(OVERDUE.folder),
        overdue_output_names(settings),
        notices.filter(F.col("days_overdue").isin(*overdue_notice_days(settings))),
        F.concat(F.lit(f"{OVERDUE.stamp.name(settings.as_of)}_"), _overdue_week()),
        LOAN_COLUMNS,
        NOTICE_ORDER,
    )


def write_renewal_notices(
    outputs: OutputFolder, notices: DataFrame, settings: Settings
) -> None:
    """Write the courtesy notices from a ``loan_notice_rows`` result."""
    due_soon = notices.filter(F.col("days_overdue") == -settings.renewal_days_ahead)
    PIPE_SEPARATED.write(
        outputs.folder(RENEWAL.folder),
        RENEWAL.stamp.name(settings.as_of),
        due_soon.select(*LOAN_COLUMNS).sort(*NOTICE_ORDER),
    )


def overdue_notices(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    out: str | None = None,
) -> DataFrame:
    """Generate notices for loans that are exactly one to seven weeks overdue.

    Each notice includes the patron's fines and the item's hold counts. Each week is written to its
    own pipe-separated output, sorted lexicographically by patron label.
    """
    notices = _materialize_notices(
        Tables.of(spark, source), overdue_notice_days(settings), settings
    )
    write_overdue_notices(OutputFolder(spark, out), notices, settings)
    return notices.select(*LOAN_COLUMNS, _overdue_week().alias("week"))


def renewal_notices(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    out: str | None = None,
) -> DataFrame:
    """Generate courtesy notices for loans due in two days, using the overdue notice layout."""
    notices = _materialize_notices(
        Tables.of(spark, source), [-settings.renewal_days_ahead], settings
    )
    write_renewal_notices(OutputFolder(spark, out), notices, settings)
    return notices.select(*LOAN_COLUMNS)


def overdue_notice_gaps(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find loans that should get a notice but do not, with the first missing record as ``reason``."""
    tables = Tables.of(spark, source)
    patrons = records.get_patrons(tables).join(
        records.get_patron_numbers(tables), PATRON_ID
    )
    item_ids_by_flag = {
        "has_item": records.items(tables)
        .join(records.get_item_numbers(tables), ITEM_ID)
        .select(ITEM_ID),
        "has_barcode": fields.BARCODE.values(tables, "barcode", ITEM_ID)
        .select(ITEM_ID)
        .distinct(),
        "has_link": records.get_bib_item_links(tables).select(ITEM_ID).distinct(),
    }
    loans = _loans_overdue_by(tables, notice_days(settings), settings)
    for flag_col, item_ids in item_ids_by_flag.items():
        loans = loans.join(item_ids.withColumn(flag_col, F.lit(True)), ITEM_ID, "left")
    reason = (
        F.when(F.isnull("patron_num"), "unknown_patron")
        .when(F.isnull("has_item"), "unknown_item")
        .when(F.isnull("has_barcode"), "no_barcode")
        .when(F.isnull("has_link"), "no_bib_link")
    )
    return (
        skew_safe_join(loans, patrons, PATRON_ID, "left")
        .select(ITEM_ID, PATRON_ID, "days_overdue", reason.alias("reason"))
        .filter("reason IS NOT NULL")
    )


def unreachable_patrons(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """List patrons who are due a loan notice but have no usable email address or phone number.

    Their notices are undeliverable, so they need a letter instead. A contact shared by more than
    ten patrons is treated as a placeholder and ignored.
    """
    tables = Tables.of(spark, source)
    return (
        _loans_overdue_by(tables, notice_days(settings), settings)
        .groupBy(PATRON_ID)
        .agg(
            F.count("*").alias("n_loans"),
            F.max("days_overdue").alias("max_days_overdue"),
        )
        .join(records.get_patrons(tables), PATRON_ID)
        .join(
            get_personal_contacts(tables).select(PATRON_ID).distinct(),
            PATRON_ID,
            "left_anti",
        )
        .select(
            PATRON_ID,
            "n_loans",
            "max_days_overdue",
            round_to_cents("owed_amt").alias("money_owed"),
        )
    )
