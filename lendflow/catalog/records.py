"""Patrons, items and bibs with consistent join key names, and the links between them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendflow.operators.bloom import BloomFilter
from lendflow.operators.joins import skew_safe_join
from lendflow.settings import Settings
from lendflow.sources.tables import Tables

PATRON_ID = "patron_record_id"
ITEM_ID = "item_record_id"
BIB_ID = "bib_record_id"

# Item status codes of the circulation system.
IN_CIRCULATION = "-"
ON_PICKUP_SHELF = "!"
MISSING_OR_WITHDRAWN = ("m", "w")


def get_patrons(tables: Tables) -> DataFrame:
    """Return one row per patron."""
    return tables["patron_record"].withColumnRenamed("id", PATRON_ID)


def get_individual_patrons(tables: Tables, settings: Settings) -> DataFrame:
    """Return the ids of non-institutional patrons, excluding those with a null patron type."""
    return (
        get_patrons(tables)
        .filter(F.col("ptype_code") != settings.institution_ptype)
        .select(PATRON_ID)
    )


def items(tables: Tables) -> DataFrame:
    """Return one row per item, with its location, status and lending ``desk``."""
    return tables["item_record"].selectExpr(
        f"id AS {ITEM_ID}",
        "location_code",
        "item_status_code",
        "checkout_statistic_group_code_num AS desk",
    )


def get_items_with_loan_status(tables: Tables) -> DataFrame:
    """Return one row per item, with ``on_loan`` and ``usable`` flags."""
    loans = tables["checkout"].select(ITEM_ID, "due_gmt", F.lit(True).alias("on_loan"))
    is_unusable = F.col("item_status_code").isin(*MISSING_OR_WITHDRAWN)
    return (
        items(tables)
        .join(loans, ITEM_ID, "left")
        .withColumns(
            {
                "on_loan": F.isnotnull("on_loan"),
                "usable": F.coalesce(~is_unusable, F.lit(True)),
            }
        )
    )


def get_bibs(tables: Tables) -> DataFrame:
    """Return one row per bib."""
    return tables["bib_record"].withColumnRenamed("record_id", BIB_ID)


def get_best_titles(tables: Tables) -> DataFrame:
    """Return the display ``title`` of each bib that has a property row."""
    return tables["bib_record_property"].selectExpr(BIB_ID, "best_title AS title")


def _get_record_metadata(tables: Tables, type_code: str) -> DataFrame:
    return tables["record_metadata"].filter(F.col("record_type_code") == type_code)


def get_patron_numbers(tables: Tables) -> DataFrame:
    """Return the public ``patron_num`` of each numbered patron."""
    return _get_record_metadata(tables, "p").selectExpr(
        f"id AS {PATRON_ID}", "record_num AS patron_num"
    )


def get_item_numbers(tables: Tables) -> DataFrame:
    """Return the public ``item_num`` and last-updated timestamp of each numbered item."""
    return _get_record_metadata(tables, "i").selectExpr(
        f"id AS {ITEM_ID}",
        "record_num AS item_num",
        "record_last_updated_gmt AS updated_gmt",
    )


def get_bib_numbers(tables: Tables) -> DataFrame:
    """Return the public ``bib_num`` of each numbered bib."""
    return _get_record_metadata(tables, "b").selectExpr(
        f"id AS {BIB_ID}", "record_num AS bib_num"
    )


def get_bib_item_links(tables: Tables) -> DataFrame:
    """Return all bib-item links. Works that are bound together share an item."""
    return tables["bib_record_item_record_link"].select(BIB_ID, ITEM_ID)


def primary_links(tables: Tables) -> DataFrame:
    """Return the links that mark an item as a copy of a bib. An item may have none or several."""
    return (
        tables["bib_record_item_record_link"]
        .filter("bibs_display_order = 0")
        .select(BIB_ID, ITEM_ID)
    )


def prefilter_by_items(
    tables: Tables, target_items: DataFrame
) -> tuple[Tables, Tables]:
    """Return the tables Bloom-filtered by the given items, and Bloom-filtered by their bibs.

    False positives may remain. Shuffle size then scales with those items, not the whole library.
    """
    item_filter = BloomFilter(target_items.select(ITEM_ID))
    bib_filter = BloomFilter(
        item_filter.sift(get_bib_item_links(tables), ITEM_ID).select(BIB_ID)
    )
    shared_keys = {
        "record_metadata": "id",
        "hold_request": "record_id",
        "varfield": "record_id",
    }
    return (
        tables.sifted(
            item_filter,
            item_record="id",
            bib_record_item_record_link=ITEM_ID,
            **shared_keys,
        ),
        tables.sifted(bib_filter, subfield="record_id", **shared_keys),
    )


def filter_known_bibs(df: DataFrame, tables: Tables) -> DataFrame:
    """Keep the rows whose bib exists in ``bib_record``."""
    return skew_safe_join(df, get_bibs(tables).select(BIB_ID), BIB_ID, "left_semi")


def copies(tables: Tables) -> DataFrame:
    """Return the primary links whose item and bib both exist."""
    return skew_safe_join(
        filter_known_bibs(primary_links(tables), tables),
        items(tables),
        ITEM_ID,
        "left_semi",
    )


def get_primary_bibs(tables: Tables) -> DataFrame:
    """Return the lowest primary bib id of each item, to avoid double-counting items."""
    return (
        filter_known_bibs(primary_links(tables), tables)
        .groupBy(ITEM_ID)
        .agg(F.min(BIB_ID).alias(BIB_ID))
    )
