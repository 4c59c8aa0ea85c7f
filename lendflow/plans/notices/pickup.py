"""Pickup notices for reserved items that are on the pickup shelf."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendflow.catalog import fields, records
from lendflow.catalog.records import BIB_ID, ITEM_ID, ON_PICKUP_SHELF, PATRON_ID
from lendflow.functions.dates import format_date
from lendflow.functions.identifiers import format_record_label
from lendflow.functions.text import without_trailing_slashes
from lendflow.operators.joins import skew_safe_join
from lendflow.plans.notices.kinds import PICKUP
from lendflow.settings import DEFAULTS, Settings
from lendflow.sinks.delimited import PIPE_SEPARATED
from lendflow.sinks.outputs import OutputFolder
from lendflow.sources.tables import Source, Tables


def _items_on_pickup_shelf(tables: Tables) -> DataFrame:
    return records.items(tables).filter(F.col("item_status_code") == ON_PICKUP_SHELF)


def pickup_rows(tables: Tables) -> DataFrame:
    """Build one notice per hold, primary bib and title for items on the pickup shelf.

    Large hold, record number, link and title tables are prefiltered to those items at scan time.
    """
    shelf_item_ids = _items_on_pickup_shelf(tables).select(ITEM_ID)
    item_tables, bib_tables = records.prefilter_by_items(tables, shelf_item_ids)
    shelf_items = shelf_item_ids.join(records.get_item_numbers(item_tables), ITEM_ID)
    links = records.primary_links(item_tables)
    patrons = records.get_patrons(tables).join(
        records.get_patron_numbers(tables), PATRON_ID
    )
    ready_holds = skew_safe_join(
        item_tables["hold_request"].withColumnRenamed("record_id", ITEM_ID),
        shelf_items,
        ITEM_ID,
    )
    enriched_holds = skew_safe_join(
        skew_safe_join(ready_holds, patrons, PATRON_ID), links, ITEM_ID
    )
    enriched_holds = enriched_holds.select(
        BIB_ID, "updated_gmt", "item_num", "patron_num", "pickup_location_code"
    )
    return fields.with_notice_titles(enriched_holds, bib_tables).select(
        without_trailing_slashes("title").alias("title"),
        format_date("updated_gmt").alias("last_update"),
        format_record_label("i", "item_num").alias("item_no"),
        format_record_label("p", "patron_num").alias("patron_no"),
        F.col("pickup_location_code").alias("pickup_location"),
    )


def write_pickup_notices(outputs: OutputFolder, rows: DataFrame, day: date) -> None:
    """Write the pickup notices for ``day``."""
    PIPE_SEPARATED.write(outputs.folder(PICKUP.folder), PICKUP.stamp.name(day), rows)


def pickup_notices(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    out: str | None = None,
) -> DataFrame:
    """Generate pipe-separated notices for reserved items that are on the pickup shelf.

    Every patron with an item-level hold on such an item is notified, regardless of hold status.
    """
    notices = pickup_rows(Tables.of(spark, source))
    write_pickup_notices(OutputFolder(spark, out), notices, settings.as_of)
    return notices


def contested_pickup_items(spark: SparkSession, source: Source) -> DataFrame:
    """Find items on the pickup shelf with holds from multiple patrons, and each one's earliest hold.

    All of those patrons get a pickup notice, but only one can check out the item.
    """
    tables = Tables.of(spark, source)
    holds = (
        tables["hold_request"]
        .filter(F.isnotnull(PATRON_ID))
        .withColumnRenamed("record_id", ITEM_ID)
    )
    earliest_hold = F.min(
        F.struct(F.isnull("placed_gmt"), "placed_gmt", "id", PATRON_ID)
    )
    return (
        skew_safe_join(holds, _items_on_pickup_shelf(tables), ITEM_ID, "left_semi")
        .groupBy(ITEM_ID)
        .agg(
            F.count_distinct(PATRON_ID).alias("n_patrons"),
            earliest_hold["id"].alias("first_hold_id"),
            earliest_hold[PATRON_ID].alias("first_patron_id"),
        )
        .filter("n_patrons > 1")
    )
