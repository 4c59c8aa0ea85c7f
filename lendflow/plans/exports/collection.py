"""Full collection export for a readers' advisory partner, with exclusion and change reports."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendflow.catalog import fields, records
from lendflow.catalog.records import BIB_ID, ITEM_ID
from lendflow.errors import LendflowError
from lendflow.functions.identifiers import format_record_label
from lendflow.operators.joins import skew_safe_join
from lendflow.operators.multisets import diff_row_counts
from lendflow.scratch import materialize
from lendflow.settings import DEFAULTS, Settings
from lendflow.sinks.delimited import TAB_SEPARATED
from lendflow.sinks.outputs import OutputFolder
from lendflow.sinks.stamps import DateStamp
from lendflow.sources.tables import Source, Tables

# Maps export columns to the header labels that the partner expects.
HEADER = {
    "barcode": "itemid",
    "isbn_field": "isbn",
    "call_number": "bibrecordcallno",
    "bib_num": "bibrecordid",
    "title": "title",
}
ATTRIBUTES = {
    "isbn": fields.ISBN,
    "upc": fields.UPC,
    "call": fields.CALL_NUMBER,
    "whole_call": fields.CALL_NUMBER_VARFIELD,
}
SCHEMA = ", ".join(f"{column} string" for column in HEADER)
FOLDER = "collection_exports"
EXPORT_STAMP = DateStamp("collection_")
ROWS_STAMP = DateStamp("rows_")
STATUS_STAMP = DateStamp("status_")
CHANGES_STAMP = DateStamp("changes_")
STAMPS = (EXPORT_STAMP, ROWS_STAMP, STATUS_STAMP, CHANGES_STAMP)
RETENTION = timedelta(days=100)


def _exported_barcodes(tables: Tables, settings: Settings) -> DataFrame:
    """Return the full-length barcodes of known items, once per primary bib."""
    barcodes = fields.BARCODE.values(tables, "barcode", ITEM_ID)
    barcodes = barcodes.filter(F.length("barcode") >= settings.min_barcode_length)
    barcodes = tables.join(barcodes, records.items(tables), ITEM_ID, "left_semi")
    return tables.join(barcodes, records.primary_links(tables), ITEM_ID)


def collection_rows(tables: Tables, settings: Settings) -> DataFrame:
    """Return each full-length barcode with its bib's ISBN (or else UPC), call number and title.

    A barcode appears once per combination of its bib's repeated attributes. The title side and
    the copy side are each joined on their own id, which avoids a shuffle on a bucketed snapshot.
    The two sides are then combined in a single join.
    """
    titles = (
        records.get_bibs(tables)
        .join(records.get_bib_numbers(tables), BIB_ID, "left")
        .join(records.get_best_titles(tables), BIB_ID, "left")
        .select(BIB_ID, format_record_label("b", "bib_num").alias("bib_num"), "title")
    )
    copies = _exported_barcodes(tables, settings).drop(ITEM_ID)
    return (
        fields.with_fields(titles, tables, copies, **ATTRIBUTES)
        .withColumn("isbn_field", F.coalesce("isbn", "upc"))
        .withColumn("call_number", F.coalesce("call", "whole_call"))
        .filter("isbn_field IS NOT NULL")
        .select(*HEADER)
    )


def write_collection_snapshot(
    exports: OutputFolder, rows: DataFrame, day: date
) -> DataFrame:
    """Write a day's export rows as a table, which unlike TSV distinguishes null from empty."""
    return exports.write_table(ROWS_STAMP.name(day), rows)


def collection_export(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    out: str | None = None,
) -> DataFrame:
    """Export every barcoded item that has an identifier as a tab-separated file.

    A status record is written on both success and failure. A rerun overwrites that day's output,
    and outputs dated more than 100 days earlier are expired.
    """
    exports = OutputFolder(spark, out).folder(FOLDER)
    day = settings.as_of
    name = EXPORT_STAMP.name(day)

    def write_status(completed: bool, message: str) -> None:
        status = {"output": name, "completed": completed, "message": message}
        exports.write_record(STATUS_STAMP.name(day), status)

    try:
        rows = write_collection_snapshot(
            exports, collection_rows(Tables.of(spark, source), settings), day
        )
        TAB_SEPARATED.write(exports, name, rows.withColumnsRenamed(HEADER))
    except Exception as error:
        write_status(False, f"{name} was not completed: {error}")
        raise
    write_status(True, f"{name} is complete and ready for delivery.")
    for stamp in STAMPS:
        exports.retire_before(day - RETENTION, stamp.day)
    return rows


def export_changes(exports: OutputFolder, earlier: date, later: date) -> DataFrame:
    """Diff two stored exports and publish the added and removed rows as a tab-separated file.

    Duplicate rows are counted, so applying the diff to the earlier export reproduces the later
    one exactly.
    """

    def read_snapshot(day: date) -> DataFrame:
        if exports.current(ROWS_STAMP.name(day)) is None:
            raise LendflowError(f"no collection export of {day} in {exports.root}")
        return exports.read_table(ROWS_STAMP.name(day), SCHEMA)

    count_delta = F.col("n_later") - F.col("n_earlier")
    changes = diff_row_counts(
        read_snapshot(earlier), read_snapshot(later), "n_earlier", "n_later"
    ).select(
        *HEADER,
        F.when(count_delta > 0, "added").otherwise("removed").alias("change"),
        F.abs(count_delta).alias("n_rows"),
    )
    changes = materialize(changes)
    TAB_SEPARATED.write(
        exports, CHANGES_STAMP.name(later), changes.withColumnsRenamed(HEADER)
    )
    return changes


def collection_export_exclusions(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """List items excluded from the export for cataloguers, with the first applicable reason."""
    tables = Tables.of(spark, source)
    identifiers = (fields.ISBN | fields.UPC).values(tables, "identifier").dropna()
    identified_bibs = (
        identifiers.select(BIB_ID).distinct().withColumn("identified", F.lit(True))
    )
    titles = (
        records.get_bibs(tables)
        .withColumn("known", F.lit(True))
        .join(identified_bibs, BIB_ID, "left")
    )
    link_counts = (
        skew_safe_join(records.primary_links(tables), titles, BIB_ID, "left")
        .groupBy(ITEM_ID)
        .agg(
            F.count("known").alias("n_known"),
            F.count("identified").alias("n_identified"),
        )
    )
    barcode_lengths = (
        fields.BARCODE.values(tables, "barcode", ITEM_ID)
        .groupBy(ITEM_ID)
        .agg(F.max(F.length("barcode")).alias("longest"))
    )
    reason = (
        F.when(F.isnull("n_known"), "no_primary_link")
        .when(F.col("n_known") == 0, "unknown_bib")
        .when(F.isnull("longest"), "no_barcode")
        .when(F.col("longest") < settings.min_barcode_length, "short_barcode")
        .when(F.col("n_identified") == 0, "no_identifier")
    )
    return (
        records.items(tables)
        .join(link_counts, ITEM_ID, "left")
        .join(barcode_lengths, ITEM_ID, "left")
        .select(ITEM_ID, "location_code", reason.alias("reason"))
        .filter("reason IS NOT NULL")
    )


def collection_export_repeats(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report the titles whose repeated fields fan out the export, and the extra rows they add.

    Row counts are calculated from field counts without building the rows, so this is safe to run
    before a very large export.
    """
    tables = Tables.of(spark, source)
    subfields = {"isbn": fields.ISBN, "upc": fields.UPC, "call": fields.CALL_NUMBER}
    # A missing attribute still contributes one null row, so each count is at least 1.
    field_counts = (
        (fields.ISBN | fields.UPC | fields.CALL_NUMBER)
        .rows(tables)
        .groupBy(F.col("record_id").alias(BIB_ID))
        .agg(
            *(
                F.greatest(F.count_if(f.selects), F.lit(1)).alias(name)
                for name, f in subfields.items()
            ),
            F.count(fields.ISBN.value).alias("filled_isbn"),
            F.count(fields.UPC.value).alias("filled_upc"),
        )
    )
    call_varfield_counts = (
        fields.CALL_NUMBER_VARFIELD.values(tables, "call").groupBy(BIB_ID).count()
    )
    barcode_counts = _exported_barcodes(tables, settings).groupBy(BIB_ID).count()
    identifier_rows_sql = "isbn * upc - (isbn - filled_isbn) * (upc - filled_upc)"
    return (
        field_counts.join(records.get_bibs(tables), BIB_ID, "left_semi")
        .join(barcode_counts.toDF(BIB_ID, "n_barcodes"), BIB_ID)
        .join(call_varfield_counts.toDF(BIB_ID, "whole_call"), BIB_ID, "left")
        .selectExpr(
            BIB_ID,
            "n_barcodes",
            f"({identifier_rows_sql}) * call * nvl(whole_call, 1) AS rows_per_barcode",
        )
        .withColumn("extra_rows", F.expr("n_barcodes * (rows_per_barcode - 1)"))
        .filter("extra_rows > 0")
    )
