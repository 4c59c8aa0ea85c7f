"""Hold demand reports: title resolution, queue positions, pull lists and purchase alerts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendflow.catalog import holds, records
from lendflow.catalog.records import BIB_ID, IN_CIRCULATION, ITEM_ID, PATRON_ID
from lendflow.functions.dates import days_since
from lendflow.operators.joins import skew_safe_join
from lendflow.operators.ranking import join_by_position, with_group_position
from lendflow.settings import DEFAULTS, Settings
from lendflow.sources.tables import Source, Tables


def queue_order() -> list[Column]:
    """Return the FIFO sort order for holds, with null timestamps last."""
    return [F.asc_nulls_last("placed_gmt"), F.asc("hold_id")]


def resolve_hold_titles(spark: SparkSession, source: Source) -> DataFrame:
    """Resolve every title-level or item-level hold to its bib number and title."""
    tables = Tables.of(spark, source)
    resolved_df = skew_safe_join(
        tables["hold_request"], holds.resolve_hold_targets(tables), "record_id"
    )
    return skew_safe_join(
        resolved_df, records.get_best_titles(tables), BIB_ID, "left"
    ).select(
        F.col("id").alias("hold_id"),
        BIB_ID,
        F.when(F.isnull(ITEM_ID), "bib").otherwise("item").alias("hold_level"),
        ITEM_ID,
        "bib_num",
        "title",
    )


def loan_hold_demand(spark: SparkSession, source: Source) -> DataFrame:
    """Return each open loan with the number of holds on its copy and on its linked titles."""
    tables = Tables.of(spark, source)
    bib_hold_counts_df = (
        skew_safe_join(
            records.get_bib_item_links(tables), holds.count_bib_holds(tables), BIB_ID
        )
        .groupBy(ITEM_ID)
        .agg(F.sum("bib_holds").alias("bib_holds"))
    )
    return (
        tables["checkout"]
        .select(ITEM_ID, PATRON_ID)
        .join(holds.count_item_holds(tables), ITEM_ID, "left")
        .join(bib_hold_counts_df, ITEM_ID, "left")
        .fillna(0, ["item_holds", "bib_holds"])
        .withColumn("wanted", F.expr("item_holds > 0 OR bib_holds > 0"))
    )


def hold_queue_positions(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank each waiting hold within its title's queue, scaling to queues of any length."""
    tables = Tables.of(spark, source)
    waiting_df = holds.with_bib_id(holds.get_waiting_holds(tables), tables)
    queued_df = waiting_df.select(BIB_ID, "hold_id", PATRON_ID, "placed_gmt")
    return with_group_position(queued_df, [BIB_ID], queue_order()).select(
        BIB_ID,
        "hold_id",
        PATRON_ID,
        "position",
        F.col("group_size").alias("queue_length"),
        days_since("placed_gmt", settings.as_of).alias("days_waiting"),
    )


def purchase_alerts(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Flag titles with too many waiting patrons per usable copy, with the number to buy."""
    tables = Tables.of(spark, source)
    demand_df = (
        holds.with_bib_id(holds.get_waiting_holds(tables), tables)
        .groupBy(BIB_ID)
        .agg(F.count_distinct(PATRON_ID).alias("waiting_patrons"))
    )
    usable_items_df = records.get_items_with_loan_status(tables).filter("usable")
    copy_counts_df = (
        skew_safe_join(records.primary_links(tables), usable_items_df, ITEM_ID)
        .groupBy(BIB_ID)
        .agg(
            F.count("*").alias("usable_copies"), F.count_if("on_loan").alias("on_loan")
        )
    )
    required_copies = F.ceil(F.col("waiting_patrons") / settings.patrons_per_copy)
    return (
        demand_df.join(copy_counts_df, BIB_ID, "left")
        .fillna(0, ["usable_copies", "on_loan"])
        .withColumn("copies_to_buy", required_copies - F.col("usable_copies"))
        .filter("copies_to_buy > 0")
        .join(records.get_best_titles(tables), BIB_ID, "left")
        .select(
            BIB_ID,
            "title",
            "waiting_patrons",
            "usable_copies",
            "on_loan",
            "copies_to_buy",
        )
    )


def hold_pull_list(spark: SparkSession, source: Source) -> DataFrame:
    """Assign available copies to waiting title-level holds, oldest first, for staff to pull.

    A copy is available if it is in circulation, not on loan and has no item-level hold. It is
    matched only to its lowest primary bib, so no copy is assigned twice.
    """
    tables = Tables.of(spark, source)
    waiting_df = holds.get_waiting_holds(tables).selectExpr(
        f"record_id AS {BIB_ID}", "hold_id", "placed_gmt", "pickup_location_code"
    )
    reserved_df = (
        tables["hold_request"].selectExpr(f"record_id AS {ITEM_ID}").distinct()
    )
    available_df = (
        records.items(tables)
        .filter(F.col("item_status_code") == IN_CIRCULATION)
        .join(tables["checkout"], ITEM_ID, "left_anti")
        .join(reserved_df, ITEM_ID, "left_anti")
        .join(records.get_primary_bibs(tables), ITEM_ID)
        .select(BIB_ID, ITEM_ID, "location_code")
    )
    candidates_df = skew_safe_join(
        available_df, waiting_df.select(BIB_ID).distinct(), BIB_ID, "left_semi"
    )
    return join_by_position(
        waiting_df, candidates_df, [BIB_ID], [*queue_order(), ITEM_ID]
    ).select("hold_id", BIB_ID, ITEM_ID, "location_code", "pickup_location_code")
