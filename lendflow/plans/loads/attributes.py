"""Denormalize the catalogue into one wide row per title, for analysts and downstream systems."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendflow.catalog import fields, records
from lendflow.catalog.records import BIB_ID, ITEM_ID
from lendflow.operators.joins import skew_safe_join
from lendflow.sinks.outputs import OutputFolder
from lendflow.sources.tables import Source, Tables

ARRAY_COLUMNS = {
    "titles": fields.TITLE,
    "isbns": fields.ISBN,
    "upcs": fields.UPC,
    "lccns": fields.LCCN,
    "call_numbers": fields.CALL_NUMBER,
    "publication_dates": fields.PUBLICATION_DATE,
    "summaries": fields.SUMMARY,
}


def catalog_attribute_pivot(
    spark: SparkSession, source: Source, out: str | None = None
) -> DataFrame:
    """Pivot the subfield table to one row of sorted attribute arrays per title, and write it.

    Only values needed in the output are shuffled: other subfields, such as a periodical's issue
    notes, are filtered out in the scan, and a title's copies are partially aggregated to their
    distinct locations before the shuffle.
    """
    tables = Tables.of(spark, source)
    array_aggs = (
        F.sort_array(F.collect_list(field.value)).alias(name)
        for name, field in ARRAY_COLUMNS.items()
    )
    attributes = (
        reduce(or_, ARRAY_COLUMNS.values(), fields.SERIAL_MARKER)
        .rows(tables)
        .groupBy(F.col("record_id").alias(BIB_ID))
        .agg(*array_aggs, F.bool_or(fields.SERIAL_MARKER.selects).alias("is_serial"))
    )
    locations = (
        skew_safe_join(records.primary_links(tables), records.items(tables), ITEM_ID)
        .groupBy(BIB_ID)
        .agg(F.sort_array(F.collect_set("location_code")).alias("locations"))
    )
    pivoted = (
        records.get_bibs(tables)
        .join(attributes, BIB_ID, "left")
        .join(locations, BIB_ID, "left")
        .select(
            BIB_ID,
            *(
                F.coalesce(name, F.array()).alias(name)
                for name in [*ARRAY_COLUMNS, "locations"]
            ),
            F.coalesce("is_serial", F.lit(False)).alias("is_serial"),
        )
    )
    return OutputFolder(spark, out).write_table("catalog_attributes", pivoted)
