"""Load the raw extracts into a dated snapshot for downstream jobs."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendflow.concurrency import run_concurrently
from lendflow.operators.multisets import union_by_name
from lendflow.settings import DEFAULTS, Settings
from lendflow.sinks.outputs import OutputFolder
from lendflow.sources.buckets import BUCKET_KEYS, write_bucketed
from lendflow.sources.literals import literal_table
from lendflow.sources.tables import Source, Tables

# The tables to load, and the columns that must be non-null for a row to be valid.
REQUIRED_COLUMNS = {
    "subfield": ["record_id", "content"],
    "varfield": ["record_id", "field_content"],
    "record_metadata": ["id"],
    "item_record": ["id"],
    "bib_record_item_record_link": ["bib_record_id"],
    "hold_request": ["id", "patron_record_id", "record_id", "placed_gmt"],
    "checkout": ["item_record_id", "patron_record_id", "checkout_gmt", "due_gmt"],
    "bib_record": ["record_id"],
    "bib_record_property": ["bib_record_id"],
    "patron_record": ["id"],
}
# Sort files by the columns that jobs filter on, so predicate pushdown skips most of each file.
SORT_COLUMNS = {
    "subfield": ["marc_tag", "tag", "field_type_code"],
    "varfield": ["marc_tag", "varfield_type_code"],
    "record_metadata": ["record_type_code"],
    "hold_request": ["placed_gmt"],
    "checkout": ["checkout_gmt"],
}
QUARANTINE_FOLDER = "quarantine"


def _load_table(extracts: Tables, snapshot: str, n_buckets: int, name: str) -> None:
    df = extracts[name]
    required_columns = REQUIRED_COLUMNS[name]
    is_invalid = " OR ".join(f"{column} IS NULL" for column in required_columns)
    valid_df = df.filter(f"NOT ({is_invalid})")
    sort_columns = SORT_COLUMNS.get(name, [])
    path = f"{snapshot}/{name}.parquet"
    if n_buckets and name in BUCKET_KEYS:
        write_bucketed(valid_df, name, path, n_buckets, sort_columns)
    else:
        (
            valid_df.sortWithinPartitions(*sort_columns) if sort_columns else valid_df
        ).write.parquet(path)
    # This second scan is cheap: Parquet null counts let it skip row groups with no invalid rows.
    reason = F.concat_ws(
        ", ", *(F.when(F.isnull(column), f"no {column}") for column in required_columns)
    )
    invalid_df = df.filter(is_invalid).withColumn("reason", reason)
    invalid_df.write.parquet(f"{snapshot}/{QUARANTINE_FOLDER}/{name}.parquet")


def snapshot_load(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    out: str | None = None,
) -> DataFrame:
    """Load the raw extracts into the day's snapshot, quarantining invalid rows with a reason.

    A schema mismatch in any table fails the load before anything is written. The snapshot is
    published only once all its tables are complete, and uses the input folder layout. Its
    catalogue tables are bucketed by record id, so that the day's jobs join them without a
    shuffle. Returns the number of rows read, loaded and quarantined per table.
    """
    extracts = Tables.of(spark, source)
    extracts.check(REQUIRED_COLUMNS)
    n_buckets = settings.snapshot_buckets
    if n_buckets is None:
        n_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    with OutputFolder(spark, out).folder("snapshots").publish(
        str(settings.as_of)
    ) as path:
        load = partial(_load_table, extracts, path, n_buckets)
        run_concurrently(spark, [partial(load, name) for name in REQUIRED_COLUMNS])

    stages = {
        "rows_read": extracts,
        "rows_loaded": Tables(spark, path),
        "rows_quarantined": Tables(spark, f"{path}/{QUARANTINE_FOLDER}"),
    }
    stage_dfs = [
        tables[name].selectExpr(f"'{name}' AS table_name", f"'{stage}' AS stage")
        for stage, tables in stages.items()
        for name in REQUIRED_COLUMNS
    ]
    table_names_df = literal_table(
        spark, [(name,) for name in REQUIRED_COLUMNS], "table_name string"
    )
    return (
        union_by_name([*stage_dfs, table_names_df])
        .groupBy("table_name")
        .agg(*(F.count_if(F.col("stage") == stage).alias(stage) for stage in stages))
    )
