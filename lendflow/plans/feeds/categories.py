"""Title classification and per-category reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendflow.catalog import holds, records
from lendflow.catalog.categories import TitleClassifier, matches_any_pattern, load_rules
from lendflow.catalog.records import BIB_ID, ITEM_ID
from lendflow.operators.joins import skew_safe_join
from lendflow.operators.multisets import union_by_name
from lendflow.sources.tables import Source, Tables


def classify_titles(spark: SparkSession, source: Source) -> DataFrame:
    """Label every title in the catalogue with each category whose rule it matches."""
    tables = Tables.of(spark, source)
    classifier = TitleClassifier(load_rules(tables))
    return classifier.categorize(classifier.profiles(tables)).select("category", BIB_ID)


def category_scorecard(spark: SparkSession, source: Source) -> DataFrame:
    """Compare stock, loans and demand across all categories, including empty ones.

    A copy or hold shared by several titles in a category is counted once for that category.
    """
    tables = Tables.of(spark, source)
    titles = records.get_bibs(tables).selectExpr(
        BIB_ID, f"{BIB_ID} AS record_id", "true AS is_bib"
    )
    copies = skew_safe_join(
        records.primary_links(tables),
        records.get_items_with_loan_status(tables),
        ITEM_ID,
    )
    copies = copies.selectExpr(BIB_ID, f"{ITEM_ID} AS record_id", "on_loan")
    category_records = (
        skew_safe_join(
            union_by_name([titles, copies]), classify_titles(spark, tables), BIB_ID
        )
        .groupBy("category", "record_id")
        .agg(F.max("is_bib").alias("is_bib"), F.max("on_loan").alias("on_loan"))
    )
    hold_counts = holds.count_holds(
        holds.get_local_holds(tables), "record_id", "n_holds"
    )
    totals = (
        category_records.join(hold_counts, "record_id", "left")
        .groupBy("category")
        .agg(
            F.count("is_bib").alias("n_bibs"),
            F.count("on_loan").alias("n_copies"),
            F.count_if("on_loan").alias("on_loan"),
            F.sum("n_holds").alias("n_holds"),
        )
    )
    return (
        tables["category_rule"]
        .select("category")
        .join(totals, "category", "left")
        .fillna(0)
        .withColumn("pct_out", F.try_divide(100 * F.col("on_loan"), "n_copies"))
        .withColumn("holds_per_copy", F.try_divide("n_holds", "n_copies"))
    )


def uncategorized_locations(spark: SparkSession, source: Source) -> DataFrame:
    """List the location codes that match no rule, such as new shelves or typos.

    ``likely_meant`` is the trimmed, lowercased code if that matches a rule, and null otherwise.
    """
    tables = Tables.of(spark, source)
    rules = load_rules(tables)
    patterns = {
        p for rule in rules for p in (*(rule.location_like or ()), rule.exempt_like)
    }
    patterns = sorted(patterns - {None})
    code = F.col("location_code")
    normalized_code = F.lower(F.trim(code))
    return (
        records.items(tables)
        .filter(code.isNotNull())
        .groupBy(code)
        .agg(F.count("*").alias("n_items"))
        .filter(~matches_any_pattern("location_code", patterns))
        .withColumn("likely_meant", normalized_code)
        .withColumn(
            "likely_meant",
            F.when(matches_any_pattern("likely_meant", patterns), normalized_code),
        )
    )
