"""Maintain the item master table with incremental upserts and deletes."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendflow.catalog import records
from lendflow.catalog.records import ITEM_ID
from lendflow.functions.dates import get_max_timestamp
from lendflow.settings import DEFAULTS, Settings
from lendflow.sinks.outputs import OutputFolder
from lendflow.sources.tables import Source, Tables

MASTER_TABLE = "item_master"
MASTER_SCHEMA = (
    "id bigint, location_code string, item_status_code string, updated_gmt timestamp, "
    "last_action string"
)
TRACKED_COLUMNS = ("location_code", "item_status_code", "updated_gmt")


def get_item_changes(tables: Tables, since: datetime | None) -> DataFrame:
    """Return items changed at or after ``since`` (all items if None), with a ``deleted`` flag."""
    changed_items = records.get_item_numbers(tables)
    if since is not None:
        changed_items = changed_items.filter(F.col("updated_gmt") >= F.lit(since))
    current_items = records.items(tables).withColumn("present", F.lit(True))
    return changed_items.join(current_items, ITEM_ID, "left").selectExpr(
        f"{ITEM_ID} AS id", *TRACKED_COLUMNS, "present IS NULL AS deleted"
    )


def apply_item_changes(master: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply inserts, updates and deletes to the master table. Both inputs must be unique by ``id``.

    A change that is no newer than the stored row is ignored, so the merge is idempotent.
    """
    should_apply = F.expr(
        "new.id IS NOT NULL AND coalesce(new.updated_gmt > old.updated_gmt, true)"
    )
    action = F.when(F.isnull("old.id"), "inserted").otherwise("updated")
    new_values = {name: F.col(f"new.{name}") for name in ("id", *TRACKED_COLUMNS)}
    merged_columns = (
        F.when(should_apply, value).otherwise(F.col(f"old.{name}")).alias(name)
        for name, value in {**new_values, "last_action": action}.items()
    )
    return (
        master.alias("old")
        .join(changes.alias("new"), F.expr("old.id = new.id"), "full")
        .filter(~(should_apply & F.col("new.deleted")))
        .select(*merged_columns)
    )


def upsert_item_changes(outputs: OutputFolder, changes: DataFrame) -> DataFrame:
    """Atomically merge changes into the stored master table, and return the updated table."""
    master = outputs.read_table(MASTER_TABLE, MASTER_SCHEMA)
    return outputs.write_table(MASTER_TABLE, apply_item_changes(master, changes))


def refresh_item_master(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    out: str | None = None,
) -> DataFrame:
    """Incrementally refresh the item master table. The first run is a full load.

    Later runs load changes since the watermark (the latest stored ``updated_gmt``), and always
    look back at least to ``settings.recent_since`` to pick up late-arriving changes.
    """
    outputs = OutputFolder(spark, out)
    watermark = get_max_timestamp(
        outputs.read_table(MASTER_TABLE, MASTER_SCHEMA), "updated_gmt"
    )
    since = watermark and min(watermark, settings.recent_since)
    return upsert_item_changes(
        outputs, get_item_changes(Tables.of(spark, source), since)
    )
