"""Holds and the titles they are for. A hold references either a bib or a specific item."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendflow.catalog import records
from lendflow.catalog.records import BIB_ID, ITEM_ID, PATRON_ID
from lendflow.operators.joins import skew_safe_join
from lendflow.operators.multisets import union_by_name
from lendflow.sources.tables import Tables

# The status of a hold that no copy has been assigned to yet.
STATUS_WAITING = "0"


def get_local_holds(tables: Tables) -> DataFrame:
    """Return holds that are not inter-library loans, excluding those with a null ``is_ill``."""
    return (
        tables["hold_request"]
        .filter("is_ill = false")
        .withColumnRenamed("id", "hold_id")
    )


def get_waiting_holds(tables: Tables) -> DataFrame:
    """Return local holds that are still waiting for a copy."""
    return get_local_holds(tables).filter(F.col("status") == STATUS_WAITING)


def count_holds(holds: DataFrame, key_col: str, count_col: str) -> DataFrame:
    """Count holds per referenced record, as columns ``key_col`` and ``count_col``."""
    return holds.groupBy(F.col("record_id").alias(key_col)).agg(
        F.count("*").alias(count_col)
    )


def count_item_holds(tables: Tables) -> DataFrame:
    """Count the waiting holds that reference each item, as ``item_holds``."""
    return count_holds(
        tables["hold_request"].filter(F.col("status") == STATUS_WAITING),
        ITEM_ID,
        "item_holds",
    )


def count_bib_holds(tables: Tables) -> DataFrame:
    """Count the holds of any status that reference each bib, as ``bib_holds``."""
    return count_holds(tables["hold_request"], BIB_ID, "bib_holds")


def title_targets(tables: Tables) -> DataFrame:
    """Map ``record_id`` to bib id for every bib in ``bib_record`` and each of its copies."""
    bib_targets = records.get_bibs(tables).selectExpr(f"{BIB_ID} AS record_id", BIB_ID)
    copies = records.copies(tables).filter(f"{ITEM_ID} <> {BIB_ID}")
    return bib_targets.unionByName(copies.selectExpr(f"{ITEM_ID} AS record_id", BIB_ID))


def with_bib_id(df: DataFrame, tables: Tables) -> DataFrame:
    """Add the bib id, with one row per input row and bib that its ``record_id`` resolves to."""
    return skew_safe_join(df, title_targets(tables), "record_id")


def resolve_hold_targets(tables: Tables) -> DataFrame:
    """Map each ``record_id`` to its numbered bib, including the item id if the record is an item.

    The record type is determined only by ``record_metadata``, as it is for public links.
    """
    bib_numbers = records.get_bib_numbers(tables)
    bib_targets = bib_numbers.selectExpr(f"{BIB_ID} AS record_id", BIB_ID, "bib_num")
    copies = skew_safe_join(
        records.primary_links(tables),
        records.get_item_numbers(tables),
        ITEM_ID,
        "left_semi",
    )
    item_targets = skew_safe_join(copies, bib_numbers, BIB_ID).withColumn(
        "record_id", F.col(ITEM_ID)
    )
    return union_by_name([bib_targets, item_targets])


def get_patron_bib_pairs(tables: Tables) -> DataFrame:
    """Return the distinct (patron, bib) pairs in which the patron borrowed or reserved the bib."""
    reserved = with_bib_id(tables["hold_request"], tables).select(PATRON_ID, BIB_ID)
    borrowed = skew_safe_join(
        records.copies(tables), tables["checkout"], ITEM_ID
    ).select(PATRON_ID, BIB_ID)
    return reserved.unionByName(borrowed).filter(F.isnotnull(PATRON_ID)).distinct()
