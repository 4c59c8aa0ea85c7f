"""Collection utilization reports: the share of items on loan."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendflow.catalog import records
from lendflow.catalog.records import BIB_ID, ITEM_ID
from lendflow.operators.joins import skew_safe_join
from lendflow.scratch import materialize
from lendflow.settings import DEFAULTS, Settings
from lendflow.sinks.delimited import PLAIN_CSV
from lendflow.sinks.outputs import OutputFolder
from lendflow.sources.tables import Source, Tables


def with_pct_out(counts_df: DataFrame) -> DataFrame:
    """Add the percentage of ``total_items`` that is ``checked_out``."""
    return counts_df.withColumn("pct_out", F.expr("100 * checked_out / total_items"))


def _aggregate_utilization(items_df: DataFrame, *group_keys: str) -> DataFrame:
    return items_df.groupBy(*group_keys).agg(
        F.count_if("on_loan").alias("checked_out"), F.count("*").alias("total_items")
    )


def location_utilization_report(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    out: str | None = None,
) -> DataFrame:
    """Count each location's items and how many of them are on loan.

    Locations with no items on loan are excluded unless ``include_idle_locations`` is set. The rows
    overwrite the previous headerless CSV snapshot, sorted by location.
    """
    items_df = records.get_items_with_loan_status(Tables.of(spark, source)).filter(
        "location_code IS NOT NULL"
    )
    counts_df = _aggregate_utilization(items_df, "location_code")
    if not settings.include_idle_locations:
        counts_df = counts_df.filter("checked_out > 0")
    report_df = materialize(with_pct_out(counts_df))
    PLAIN_CSV.write(
        OutputFolder(spark, out),
        "location_utilization",
        report_df.sort("location_code"),
    )
    return report_df


def collection_use_cube(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the share of items on loan by location, format and language, with all subtotals.

    Every item counts once, under its lowest primary bib. ``rolled_up`` is the grouping id bitmask
    that distinguishes subtotals from null codes: 4 for location, 2 for format and 1 for language.
    """
    tables = Tables.of(spark, source)
    dimensions = ["location_code", "bcode2", "language_code"]
    items_df = records.get_items_with_loan_status(tables).join(
        records.get_primary_bibs(tables), ITEM_ID, "left"
    )
    enriched_df = skew_safe_join(items_df, records.get_bibs(tables), BIB_ID, "left")
    # The cube expands each input row eight times, so pre-aggregate to the finest grain first.
    cube_df = (
        _aggregate_utilization(enriched_df, *dimensions)
        .cube(*dimensions)
        .agg(
            F.grouping_id().cast("int").alias("rolled_up"),
            F.sum("total_items").alias("total_items"),
            F.sum("checked_out").alias("checked_out"),
        )
    )
    return with_pct_out(
        cube_df.select("rolled_up", *dimensions, "total_items", "checked_out")
    )
