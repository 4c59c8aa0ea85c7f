"""Referential integrity checks for dangling foreign keys, which silently drop rows from joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendflow.operators.multisets import union_by_name
from lendflow.scratch import materialize
from lendflow.sinks.outputs import OutputFolder
from lendflow.sources.literals import literal_table
from lendflow.sources.tables import Source, Tables

# Bit flags for the parent key sets in which an id can exist.
(
    PATRONS,
    ITEMS,
    BIBS,
    PROPERTIES,
    METADATA,
    PATRON_NUMBERS,
    ITEM_NUMBERS,
    BIB_NUMBERS,
) = (1 << bit for bit in range(8))
NUMBERS_BY_TYPE = {"p": PATRON_NUMBERS, "i": ITEM_NUMBERS, "b": BIB_NUMBERS}

# Check name -> (table, foreign key column, bitmask of parents). At least one must contain the id.
FOREIGN_KEY_CHECKS = {
    "loan_item": ("checkout", "item_record_id", ITEMS),
    "loan_patron": ("checkout", "patron_record_id", PATRONS),
    "hold_patron": ("hold_request", "patron_record_id", PATRONS),
    "hold_target": ("hold_request", "record_id", BIBS | ITEMS),
    "link_bib": ("bib_record_item_record_link", "bib_record_id", BIBS),
    "link_item": ("bib_record_item_record_link", "item_record_id", ITEMS),
    "bib_property": ("bib_record", "record_id", PROPERTIES),
    "bib_number": ("bib_record", "record_id", BIB_NUMBERS),
    "item_number": ("item_record", "id", ITEM_NUMBERS),
    "patron_number": ("patron_record", "id", PATRON_NUMBERS),
    "subfield_owner": ("subfield", "record_id", METADATA),
    "varfield_owner": ("varfield", "record_id", METADATA),
}


def _known_ids(tables: Tables) -> DataFrame:
    """Return every parent id with a ``places`` bitmask of the key sets that contain it."""
    record_type = F.col("record_type_code")
    type_flags = [
        F.when(record_type == code, flag) for code, flag in NUMBERS_BY_TYPE.items()
    ]
    parent_dfs = [
        tables["patron_record"].select("id", F.lit(PATRONS)),
        tables["item_record"].select("id", F.lit(ITEMS)),
        tables["bib_record"].select("record_id", F.lit(BIBS)),
        tables["bib_record_property"].select("bib_record_id", F.lit(PROPERTIES)),
        tables["record_metadata"].select(
            "id", F.coalesce(*type_flags, F.lit(0)) + METADATA
        ),
    ]
    parent_keys_df = union_by_name(df.toDF("id", "place") for df in parent_dfs)
    return parent_keys_df.groupBy("id").agg(F.bit_or("place").alias("places"))


def reference_integrity_audit(
    spark: SparkSession, source: Source, out: str | None = None
) -> DataFrame:
    """Count null and dangling foreign keys for each of twelve checks, and store the missing ids.

    References are pre-aggregated by id before the lookup, and all checks share a single join.
    """
    tables = Tables.of(spark, source)
    references_df = union_by_name(
        tables[table]
        .select(F.lit(name), F.lit(parent_mask), column)
        .toDF("check_name", "wanted", "id")
        for name, (table, column, parent_mask) in FOREIGN_KEY_CHECKS.items()
    )
    missing_id = F.when(F.expr("coalesce(places & wanted, 0) = 0"), F.col("id"))
    results_df = materialize(
        references_df.groupBy("check_name", "wanted", "id")
        .agg(F.count("*").alias("n_rows"))
        .join(_known_ids(tables), "id", "left")
        .groupBy(
            "check_name",
            F.isnull("id").alias("is_null"),
            missing_id.alias("missing_id"),
        )
        .agg(F.sum("n_rows").alias("n_rows"))
    )
    violations_df = results_df.filter("missing_id IS NOT NULL").drop("is_null")
    OutputFolder(spark, out).write_table("integrity_findings", violations_df)
    # Add zero counts so that checks on empty tables still appear in the result.
    zero_counts_df = literal_table(
        spark,
        [(name, 0) for name in FOREIGN_KEY_CHECKS],
        "check_name string, n_rows bigint",
    )
    by_check = union_by_name([results_df, zero_counts_df]).groupBy("check_name")
    return by_check.agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum(F.expr("if(is_null, n_rows, 0)")).alias("n_null"),
        F.sum(F.expr("if(missing_id IS NULL, 0, n_rows)")).alias("n_dangling"),
        F.count("missing_id").alias("n_missing_ids"),
    )
