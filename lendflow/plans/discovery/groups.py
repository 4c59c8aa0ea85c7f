"""Group related records using connected components over shared keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendflow.catalog import records
from lendflow.catalog.contacts import get_personal_contacts
from lendflow.catalog.records import BIB_ID, ITEM_ID, PATRON_ID
from lendflow.operators.components import (
    connected_components,
    edges_from_shared_keys,
    with_components,
)
from lendflow.operators.joins import skew_safe_join
from lendflow.operators.multisets import union_by_name
from lendflow.sources.tables import Source, Tables


def patron_households(spark: SparkSession, source: Source) -> DataFrame:
    """Group patrons into households by shared address or phone number, to combine their notices.

    Addresses are trimmed and compared ignoring ASCII case. Phone numbers are compared by digits.
    """
    tables = Tables.of(spark, source)
    return with_components(
        records.get_patrons(tables),
        PATRON_ID,
        get_personal_contacts(tables),
        "household",
    )


def bound_with_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Group titles linked by shared volumes, which must be moved or withdrawn together."""
    links = records.get_bib_item_links(Tables.of(spark, source))
    non_roots = connected_components(
        edges_from_shared_keys(links, BIB_ID, [ITEM_ID])
    ).toDF(BIB_ID, "group_id")
    members = union_by_name(
        [
            non_roots,
            non_roots.selectExpr(f"group_id AS {BIB_ID}", "group_id").distinct(),
        ]
    )
    group_sizes = (
        skew_safe_join(links, members, BIB_ID)
        .groupBy("group_id")
        .agg(
            F.count_distinct(BIB_ID).alias("n_bibs"),
            F.count_distinct(ITEM_ID).alias("n_items"),
        )
    )
    return skew_safe_join(members, group_sizes, "group_id").select(
        BIB_ID, "group_id", "n_bibs", "n_items"
    )
