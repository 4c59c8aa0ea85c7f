"""Tables bucketed by record id, so that joins and aggregations on that id avoid a shuffle.

A bucketed table is a regular Parquet directory plus a layout metadata file. Spark only reads
bucketing information from its catalog, so each session registers the table there on first read.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from lendflow.sinks.files import HadoopFileSystem
from lendflow.sources.schemas import SCHEMAS, get_declared_schema

LAYOUT_FILE = "_buckets.json"
# Bucket key of each library catalogue table. Patrons, items and bibs share one id space.
BUCKET_KEYS = {
    "record_metadata": "id",
    "patron_record": "id",
    "item_record": "id",
    "bib_record": "record_id",
    "bib_record_property": "bib_record_id",
    "bib_record_item_record_link": "item_record_id",
    "subfield": "record_id",
    "varfield": "record_id",
}


def write_bucketed(
    df: DataFrame, table: str, path: str, n_buckets: int, sort_cols: Sequence[str] = ()
) -> None:
    """Write a table's declared columns in buckets, sorting each file by ``sort_cols``, then id.

    A bucket skewed by a hot key is split across several tasks and written as several files.
    """
    bucket_key = BUCKET_KEYS[table]
    fs = HadoopFileSystem(df.sparkSession, path)
    path = fs.qualified(path)
    rebalanced = df.select(*get_declared_schema(table).names).hint(
        "rebalance", n_buckets, bucket_key
    )
    writer = rebalanced.write.bucketBy(n_buckets, bucket_key).sortBy(
        *sort_cols, bucket_key
    )
    writer.saveAsTable(
        _catalog_name(table, path, n_buckets), format="parquet", path=path
    )
    fs.write_text(
        f"{path}/{LAYOUT_FILE}", json.dumps({"key": bucket_key, "n_buckets": n_buckets})
    )


def count_buckets(spark: SparkSession, path: str) -> int:
    """Return the bucket count of the table at ``path``, or 0 if it is not bucketed."""
    fs = HadoopFileSystem(spark, path)
    layout_path = f"{path}/{LAYOUT_FILE}"
    return (
        int(json.loads(fs.read_text(layout_path))["n_buckets"])
        if fs.exists(layout_path)
        else 0
    )


def read_bucketed(
    spark: SparkSession, table: str, path: str, n_buckets: int
) -> DataFrame:
    """Register and read the table that ``write_bucketed`` wrote to ``path``."""
    path = HadoopFileSystem(spark, path).qualified(path)
    catalog_table = _catalog_name(table, path, n_buckets)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {catalog_table} ({SCHEMAS[table]}) USING parquet "
        f"CLUSTERED BY ({BUCKET_KEYS[table]}) INTO {n_buckets} BUCKETS "
        f"LOCATION {json.dumps(path, ensure_ascii=False)}"
    )
    return spark.table(catalog_table)


def _catalog_name(table: str, path: str, n_buckets: int) -> str:
    return (
        f"lendflow_{table}_{n_buckets}_{hashlib.sha256(path.encode()).hexdigest()[:16]}"
    )
