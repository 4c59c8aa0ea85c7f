"""Detect and merge duplicate catalogue records."""

from __future__ import annotations

from fractions import Fraction
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendflow.catalog import fields, holds, records
from lendflow.catalog.records import BIB_ID, ITEM_ID
from lendflow.concurrency import run_concurrently
from lendflow.functions.identifiers import search_token
from lendflow.functions.text import words
from lendflow.operators.components import edges_from_shared_keys, with_components
from lendflow.operators.joins import skew_safe_join
from lendflow.operators.multisets import union_by_name
from lendflow.operators.ranking import first_per_key
from lendflow.operators.similarity import find_similar_pairs
from lendflow.scratch import materialize
from lendflow.sinks.outputs import OutputFolder
from lendflow.sources.tables import Source, Tables

ISBN_LENGTHS = (10, 13)
# MARC tags for the control number, LCCN, ISBN, ISSN and UPC.
IDENTIFIER_TAGS = ("001", "010", "020", "022", "024")
MIN_SIMILARITY = Fraction(4, 5)
# Shorter titles produce too many false positives: different works often share them.
MIN_WORDS = 4


def _build_match_keys(tables: Tables) -> DataFrame:
    """Return each bib's ISBNs, LCCNs and control numbers as ``match_key``, with ``marc_tag``."""
    isbn = search_token(fields.ISBN.value)
    isbn_or_lccn = F.coalesce(
        F.when(F.length(isbn).isin(*ISBN_LENGTHS), isbn), F.trim(fields.LCCN.value)
    )
    key_exprs = {
        fields.ISBN | fields.LCCN: isbn_or_lccn,
        fields.CONTROL_NUMBER: F.trim("field_content"),
    }
    keys = union_by_name(
        field.rows(tables).select(
            F.col("record_id").alias(BIB_ID), "marc_tag", key.alias("match_key")
        )
        for field, key in key_exprs.items()
    )
    return records.filter_known_bibs(keys.filter("match_key <> ''"), tables)


def duplicate_bib_clusters(spark: SparkSession, source: Source) -> DataFrame:
    """Cluster bibs that share an ISBN, LCCN or control number, directly or transitively."""
    tables = Tables.of(spark, source)
    keys = materialize(_build_match_keys(tables))
    edges = edges_from_shared_keys(keys, BIB_ID, ["marc_tag", "match_key"])
    return with_components(records.get_bibs(tables), BIB_ID, edges, "cluster")


def similar_title_pairs(spark: SparkSession, source: Source) -> DataFrame:
    """Find every pair of bibs whose title and author share at least 80% of their words.

    This catches likely duplicates that identifier matching misses. The similarity join is exact,
    so every qualifying pair is returned.
    """
    text = F.concat_ws(" ", "best_title", "best_author")
    titles = (
        Tables.of(spark, source)["bib_record_property"]
        .select(F.col(BIB_ID).alias("id"), F.array_distinct(words(text)).alias("words"))
        .filter(F.size("words") >= MIN_WORDS)
    )
    return find_similar_pairs(titles, MIN_SIMILARITY).toDF(
        BIB_ID, "other_bib_id", "similarity"
    )


def plan_merges(tables: Tables) -> DataFrame:
    """Return one row per bib that has duplicates, with the ``survivor_id`` of its cluster.

    The survivor is chosen to minimize rework: prefer a record with a title, then the most items,
    then the most holds, then the lowest id.
    """
    title_flags = records.get_best_titles(tables).select(
        BIB_ID, (F.trim("title") != "").alias("has_title")
    )
    members = materialize(
        duplicate_bib_clusters(tables.spark, tables)
        .filter("cluster_size > 1")
        .join(title_flags, BIB_ID, "left")
        .join(
            records.get_bib_item_links(tables)
            .groupBy(BIB_ID)
            .count()
            .toDF(BIB_ID, "n_items"),
            BIB_ID,
            "left",
        )
        .join(holds.count_bib_holds(tables).toDF(BIB_ID, "n_holds"), BIB_ID, "left")
        .fillna({"has_title": False, "n_items": 0, "n_holds": 0})
    )
    survivor_order = [
        F.desc("has_title"),
        F.desc("n_items"),
        F.desc("n_holds"),
        F.asc(BIB_ID),
    ]
    survivors = first_per_key(members, ["cluster_id"], survivor_order).select(
        "cluster_id", BIB_ID
    )
    return skew_safe_join(
        members, survivors.toDF("cluster_id", "survivor_id"), "cluster_id"
    ).select(
        BIB_ID,
        "survivor_id",
        (F.col(BIB_ID) == F.col("survivor_id")).alias("survives"),
        "cluster_size",
        "n_items",
        "n_holds",
    )


def apply_merges(tables: Tables, plan: DataFrame) -> dict[str, DataFrame]:
    """Return the tables updated by a merge plan, preserving every item, hold and identifier."""
    id_mapping = plan.filter("NOT survives").select(BIB_ID, "survivor_id")

    def remap_to_survivor(name: str, key: str) -> DataFrame:
        joined = skew_safe_join(
            tables[name], id_mapping.withColumnRenamed(BIB_ID, key), key, "left"
        )
        return joined.withColumn(key, F.coalesce("survivor_id", key)).select(
            *tables[name].columns
        )

    def drop_merged_bibs(name: str, key: str) -> DataFrame:
        return tables[name].join(
            id_mapping.withColumnRenamed(BIB_ID, key), key, "left_anti"
        )

    # Deduplicate an item's links within a cluster, keeping the display order closest to zero.
    links = (
        remap_to_survivor("bib_record_item_record_link", BIB_ID)
        .groupBy(BIB_ID, ITEM_ID)
        .agg(F.min_by("bibs_display_order", F.abs("bibs_display_order")))
        .toDF(BIB_ID, ITEM_ID, "bibs_display_order")
    )
    return {
        "bib_record": drop_merged_bibs("bib_record", "record_id"),
        "bib_record_property": drop_merged_bibs("bib_record_property", BIB_ID),
        "bib_record_item_record_link": links,
        "hold_request": remap_to_survivor("hold_request", "record_id"),
        "subfield": merge_fields(tables["subfield"], plan),
        "varfield": merge_fields(tables["varfield"], plan),
    }


def merge_fields(field_rows: DataFrame, plan: DataFrame) -> DataFrame:
    """Apply a merge plan to a long-format field table, leaving no rows for removed bibs.

    A survivor keeps all its own rows. From its duplicates it inherits any identifiers it does not
    already have, and the fields for any MARC tag it lacks. Inherited rows are deduplicated.
    """
    members = plan.selectExpr(f"{BIB_ID} AS record_id", "survivor_id", "survives")
    retained = skew_safe_join(
        field_rows, members.filter("NOT survives"), "record_id", "left_anti"
    )
    cluster_fields = skew_safe_join(
        field_rows.filter("marc_tag IS NOT NULL"), members, "record_id"
    )
    cluster_fields = cluster_fields.withColumn("record_id", F.col("survivor_id"))
    is_own = F.bool_or("survives").alias("is_own")
    inheritable_tags = (
        cluster_fields.groupBy("record_id", "marc_tag")
        .agg(is_own)
        .filter(~F.col("is_own") | F.col("marc_tag").isin(*IDENTIFIER_TAGS))
    )
    candidates = (
        cluster_fields.groupBy(*field_rows.columns).agg(is_own).filter("NOT is_own")
    )
    inherited = skew_safe_join(
        candidates, inheritable_tags, ["record_id", "marc_tag"], "left_semi"
    )
    return union_by_name([retained, inherited]).select(*field_rows.columns)


def merge_duplicate_bibs(
    spark: SparkSession, source: Source, out: str | None = None
) -> DataFrame:
    """Merge each cluster of duplicates into one record, and reassign their copies and holds to it.

    The six affected tables are published together, using the input folder layout. Returns the
    merge plan, which maps each bib to its survivor and includes its item and hold counts.
    """
    tables = Tables.of(spark, source)
    with OutputFolder(spark, out).publish("merged_catalog") as path:
        plan = plan_merges(tables)
        plan.write.parquet(f"{path}/merge_plan.parquet")
        plan = spark.read.schema(plan.schema).parquet(f"{path}/merge_plan.parquet")
        merged = apply_merges(tables, plan)
        writes = [
            partial(merged[name].write.parquet, f"{path}/{name}.parquet")
            for name in merged
        ]
        run_concurrently(spark, writes)
    return plan
