"""Data quality checks for catalogue and item records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendflow.catalog import fields, records
from lendflow.catalog.records import ITEM_ID
from lendflow.functions.identifiers import (
    cleaned_identifier,
    is_valid_upc,
    search_token,
    to_isbn13,
)
from lendflow.functions.text import remove_spaces
from lendflow.operators.joins import skew_safe_join
from lendflow.operators.multisets import diff_row_counts, union_by_name
from lendflow.sources.tables import Source, Tables


def identifier_cleanup(spark: SparkSession, source: Source) -> DataFrame:
    """Normalize and validate every ISBN and UPC in the catalogue.

    Where ``search_token`` differs from ``cleaned``, searches and cover lookups miss the title.
    """
    cleaned = F.col("cleaned")
    is_isbn = F.col("id_kind") == "isbn"
    is_valid = F.when(is_isbn, F.isnotnull("isbn13")).otherwise(is_valid_upc(cleaned))
    return (
        (fields.ISBN | fields.UPC)
        .rows(Tables.of(spark, source))
        .select(
            "record_id", F.when(fields.ISBN.selects, "isbn").otherwise("upc"), "content"
        )
        .toDF("record_id", "id_kind", "raw")
        .filter("raw IS NOT NULL")
        .distinct()
        .withColumns(
            {"search_token": search_token("raw"), "cleaned": cleaned_identifier("raw")}
        )
        .withColumn("isbn13", F.when(is_isbn, to_isbn13(cleaned)))
        .withColumn("is_valid", F.coalesce(is_valid, F.lit(False)))
        .select(
            "record_id",
            "id_kind",
            "raw",
            "search_token",
            "cleaned",
            "is_valid",
            "isbn13",
        )
    )


def split_into_subfields(varfields_df: DataFrame) -> DataFrame:
    """Explode MARC fields such as ``|aFirst|bSecond`` into one row per subfield.

    A field that is not in this format yields a single subfield with a null tag.
    """
    content = F.col("field_content")
    segment = F.col("piece")
    is_delimited = F.isnotnull("marc_tag") & content.startswith("|")
    segments = F.when(
        is_delimited, F.array_remove(F.split(content, r"\|"), "")
    ).otherwise(F.array(content))
    return varfields_df.withColumn("piece", F.explode(segments)).select(
        "record_id",
        "marc_tag",
        F.when(is_delimited, F.substring(segment, 1, 1)).alias("tag"),
        F.when(is_delimited, F.substr(segment, F.lit(2)))
        .otherwise(segment)
        .alias("content"),
    )


def field_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Split ``varfield`` rows into subfields and report mismatches with the ``subfield`` table."""
    tables = Tables.of(spark, source)
    expected_df = split_into_subfields(tables["varfield"])
    actual_df = tables["subfield"].select(*expected_df.columns)
    return diff_row_counts(expected_df, actual_df, "n_expected", "n_found")


def marc_field_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Profile the usage and repetition of each subfield, since repeats fan out rows in exports."""
    subfields_df = Tables.of(spark, source)["subfield"]
    group_keys = ["record_type_code", "field_type_code", "marc_tag", "tag"]
    is_blank = F.coalesce(F.trim("content") == "", F.lit(True))
    per_record_df = subfields_df.groupBy(*group_keys, "record_id").agg(
        F.count("*").alias("on_record")
    )
    per_value_df = subfields_df.groupBy(*group_keys, "content").agg(
        F.count_if(is_blank).alias("blank")
    )
    return (
        union_by_name([per_record_df, per_value_df])
        .groupBy(*group_keys)
        .agg(
            F.sum("on_record").alias("n_rows"),
            F.count("on_record").alias("n_records"),
            F.count_if(F.col("on_record") > 1).alias("repeating_records"),
            F.max("on_record").alias("max_per_record"),
            F.sum("blank").alias("n_blank"),
            F.count("content").alias("n_values"),
            F.max(F.length("content")).alias("max_length"),
        )
    )


def barcode_conflicts(spark: SparkSession, source: Source) -> DataFrame:
    """Find barcodes shared by more than one item after removing spaces."""
    tables = Tables.of(spark, source)
    barcodes_df = (
        fields.BARCODE.values(tables, "barcode", ITEM_ID)
        .withColumn("barcode", remove_spaces("barcode"))
        .filter("barcode <> ''")
    )
    return (
        skew_safe_join(barcodes_df, records.get_items_with_loan_status(tables), ITEM_ID)
        .select("barcode", ITEM_ID, "on_loan")
        .distinct()
        .groupBy("barcode")
        .agg(
            F.count("*").alias("n_items"),
            F.count_if("on_loan").alias("n_on_loan"),
            F.min(ITEM_ID).alias("first_item_id"),
            F.max(ITEM_ID).alias("last_item_id"),
        )
        .filter("n_items > 1")
    )
