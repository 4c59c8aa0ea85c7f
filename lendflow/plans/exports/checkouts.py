"""Write, repair and reload the daily checkout export for an analytics partner."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendflow.catalog import fields, records
from lendflow.catalog.records import BIB_ID, ITEM_ID, PATRON_ID
from lendflow.concurrency import run_concurrently
from lendflow.functions.dates import format_minute, utc_day, in_date_range
from lendflow.functions.identifiers import parse_record_number, format_record_label
from lendflow.operators.joins import skew_safe_join
from lendflow.scratch import materialize
from lendflow.settings import DEFAULTS, Settings
from lendflow.sinks.delimited import MALFORMED_COLUMN, QUOTED_CSV
from lendflow.sinks.outputs import OUTPUT_COLUMN, OutputFolder
from lendflow.sinks.stamps import DateStamp
from lendflow.sources.literals import build_date_spine, literal_table
from lendflow.sources.tables import SharedTables, Source, Tables

# Maps export columns to the header labels that the partner expects.
HEADER = {
    "patron_record_num": "RECORD #(PATRON)",
    "checkout_date": "OUT DATE",
    "item_location": "LOCATION",
    "material_type": "MAT TYPE",
    "item_checkout_location": "OUT LOC",
    "item_record_num": "RECORD #(ITEM)",
    "call_number": "CALL #(BIBLIO)",
    "oclc_number": "OCLC #",
    "bib_record_number": "RECORD #(BIBLIO)",
    "lccn": "LCCN",
    "language": "LANG",
}
ATTRIBUTES = {
    "call_number": fields.CALL_NUMBER,
    "whole_call_number": fields.CALL_NUMBER_VARFIELD,
    "oclc_number": fields.CONTROL_NUMBER,
    "lccn": fields.LCCN,
    "whole_lccn": fields.LCCN_VARFIELD,
}
FOLDER = "checkout_exports"
EXPORT_STAMP = DateStamp("checkouts_")
RETENTION = timedelta(days=60)


def _loans_for_days(tables: Tables, days: Sequence[date]) -> DataFrame:
    """Return the loans made on ``days``, flagging those recorded on a later day as ``late``."""
    export_day = utc_day("checkout_gmt")
    return (
        tables["checkout"]
        .filter(
            in_date_range("checkout_gmt", min(days), max(days)) & export_day.isin(*days)
        )
        .withColumns(
            {"export_day": export_day, "late": utc_day("recorded_gmt") > export_day}
        )
    )


def checkout_rows(
    tables: Tables, days: Sequence[date], settings: Settings
) -> DataFrame:
    """Build the export rows for the given days, with their ``export_day`` and ``late`` flag.

    A loan appears once per linked bib and per combination of that bib's repeated attributes.
    """
    loans = _loans_for_days(tables, days).join(records.items(tables), ITEM_ID)
    loans = loans.join(records.get_item_numbers(tables), ITEM_ID)
    loans = skew_safe_join(loans, records.get_patron_numbers(tables), PATRON_ID)
    titles = (
        records.get_bibs(tables)
        .join(tables["bib_record_property"], BIB_ID, "left")
        .join(records.get_bib_numbers(tables), BIB_ID, "left")
    )
    enriched = skew_safe_join(
        skew_safe_join(loans, records.get_bib_item_links(tables), ITEM_ID),
        titles,
        BIB_ID,
    ).select(
        format_record_label("p", "patron_num").alias("patron_record_num"),
        format_minute("checkout_gmt", settings.clock_24_hours).alias("checkout_date"),
        F.col("location_code").alias("item_location"),
        F.col("material_code").alias("material_type"),
        F.col("desk").alias("item_checkout_location"),
        format_record_label("i", "item_num").alias("item_record_num"),
        format_record_label("b", "bib_num").alias("bib_record_number"),
        F.col("language_code").alias("language"),
        BIB_ID,
        "export_day",
        "late",
    )
    loaned_bibs = skew_safe_join(
        records.get_bib_item_links(tables),
        _loans_for_days(tables, days),
        ITEM_ID,
        "left_semi",
    )
    return (
        fields.with_fields(
            enriched, fields.prefilter_by_bibs(tables, loaned_bibs), **ATTRIBUTES
        )
        .withColumns(
            {
                name: F.coalesce(name, f"whole_{name}")
                for name in ("call_number", "lccn")
            }
        )
        .select(*HEADER, "export_day", "late")
    )


def write_export_days(
    exports: OutputFolder, rows: DataFrame, days: Sequence[date]
) -> None:
    """Publish ``checkout_rows`` as a quoted CSV for each of ``days``, leaving other days as is."""
    QUOTED_CSV.write_each(
        exports,
        map(EXPORT_STAMP.name, days),
        rows.filter(F.col("export_day").isin(*days)),
        EXPORT_STAMP.name_column("export_day"),
        [F.col(column).alias(label) for column, label in HEADER.items()],
    )


def read_export_days(exports: OutputFolder, days: Sequence[date]) -> DataFrame:
    """Read the current exports for ``days`` as text, parsing ``export_day`` from output names."""
    paths = [
        path
        for name, path in exports.listing().items()
        if EXPORT_STAMP.day(name) in days
    ]
    return (
        QUOTED_CSV.read(exports.spark, paths, list(HEADER.values()))
        .withColumnsRenamed({label: column for column, label in HEADER.items()})
        .withColumn("export_day", EXPORT_STAMP.day_column(OUTPUT_COLUMN))
    )


def daily_checkout_export(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    out: str | None = None,
) -> DataFrame:
    """Export the day's loans with their item and title attributes as a quoted CSV.

    A rerun overwrites that day's output. Outputs dated more than 60 days earlier are expired.
    """
    exports = OutputFolder(spark, out).folder(FOLDER)
    rows = checkout_rows(Tables.of(spark, source), [settings.as_of], settings).select(
        *HEADER
    )
    QUOTED_CSV.write(
        exports, EXPORT_STAMP.name(settings.as_of), rows.withColumnsRenamed(HEADER)
    )
    exports.retire_before(settings.as_of - RETENTION, EXPORT_STAMP.day)
    return rows


def _count_per_day(df: DataFrame, count_column: str) -> DataFrame:
    return df.groupBy("export_day").agg(F.count("*").alias(count_column))


def _recent_checkout_rows(tables: Tables, settings: Settings) -> DataFrame:
    return tables.derived(
        "checkouts", partial(checkout_rows, tables, settings.history, settings)
    )


def repair_checkout_exports(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    out: str | None = None,
) -> DataFrame:
    """Re-export the days in the last month with late-arriving loans, and return counts per day.

    Other days are unchanged. Each day is replaced atomically, so an interrupted job leaves either
    its old or its new output.
    """
    tables = Tables.of(spark, source)
    late_counts = _count_per_day(
        _loans_for_days(tables, settings.history).filter("late"), "late_loans"
    )
    counts_by_day = dict(late_counts.take(settings.history_days))
    if counts_by_day:
        exports = OutputFolder(spark, out).folder(FOLDER)
        write_export_days(
            exports, _recent_checkout_rows(tables, settings), list(counts_by_day)
        )
    return literal_table(spark, counts_by_day.items(), late_counts.schema)


def checkout_export_backfill(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    out: str | None = None,
) -> DataFrame:
    """Backfill a month of daily exports, then repair only the days with late-arriving loans.

    Each day is first published with the loans recorded by the end of that day. Returns the row
    counts per day before and after the repair.
    """
    tables = SharedTables(Tables.of(spark, source))
    days = settings.history
    outputs = OutputFolder(spark, out)
    exports = outputs.folder(FOLDER)
    write_export_days(
        exports, _recent_checkout_rows(tables, settings).filter("NOT late"), days
    )
    # This still reads the initial versions, which the repair supersedes but does not delete.
    initial_counts = _count_per_day(read_export_days(exports, days), "first_rows")
    late_counts = repair_checkout_exports(spark, tables, settings, outputs.root)
    return (
        build_date_spine(spark, days, "export_day")
        .join(initial_counts, "export_day", "left")
        .join(late_counts, "export_day", "left")
        .withColumn("rewritten", F.isnotnull("late_loans"))
        .join(
            _count_per_day(read_export_days(exports, days), "final_rows"),
            "export_day",
            "left",
        )
        .fillna(0)
    )


def reload_exports(
    exports: OutputFolder, outputs: OutputFolder, days: Sequence[date] | None = None
) -> DataFrame:
    """Load archived daily exports into a typed history table, and return that table.

    Records with a wrong field count or an unparseable label go to a quarantine table with their
    file name. Reloading a day overwrites it in both tables. The files do not distinguish empty
    strings from nulls, so both load as null. The checkout time is dropped because its 12-hour
    format is ambiguous. By default every day in the archive is loaded.
    """
    archived_days = [
        day for name in exports.listing() if (day := EXPORT_STAMP.day(name))
    ]
    days = [day for day in archived_days if days is None or day in days]
    reject_reason = (
        F.when(F.isnotnull(MALFORMED_COLUMN), "wrong field count")
        .when(F.isnull("patron_num"), "unreadable patron label")
        .when(F.isnull("item_num"), "unreadable item label")
        .when(
            F.isnull("bib_num") & F.isnotnull("bib_record_number"),
            "unreadable bib label",
        )
        .when(
            F.isnull("desk") & F.isnotnull("item_checkout_location"), "unreadable desk"
        )
    )
    numeric_columns = {
        "patron_num": parse_record_number("p", "patron_record_num"),
        "item_num": parse_record_number("i", "item_record_num"),
        "bib_num": parse_record_number("b", "bib_record_number"),
        "desk": F.col("item_checkout_location").try_cast("int"),
    }
    parsed = (
        read_export_days(exports, days)
        .withColumns(numeric_columns)
        .withColumn("reason", reject_reason)
    )
    parsed = materialize(parsed)
    loans = parsed.filter("reason IS NULL").select(
        "export_day",
        *numeric_columns,
        "item_location",
        "material_type",
        "call_number",
        "language",
    )
    rejects = parsed.filter("reason IS NOT NULL").select(
        "export_day", "file_name", "reason", MALFORMED_COLUMN, *HEADER
    )
    history = outputs.folder("checkout_history")
    quarantine = outputs.folder("checkout_quarantine")
    output_names = [str(day) for day in days]
    name_column = F.col("export_day").cast("string")
    run_concurrently(
        exports.spark,
        [
            partial(history.write_tables, output_names, loans, name_column),
            partial(quarantine.write_tables, output_names, rejects, name_column),
        ],
    )
    return history.read_tables(loans.schema)
