"""Streaming file sources, watermarks and late-data handling."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendflow.functions.dates import add_hours, get_max_timestamp
from lendflow.settings import Settings
from lendflow.sources.schemas import SCHEMAS


def read_inbox(spark: SparkSession, inbox_dir: str, table: str) -> DataFrame:
    """Read a table as a file stream, using its declared schema.

    Each load is a directory of Parquet files, moved into ``<inbox_dir>/<table>`` once complete.
    """
    reader = spark.readStream.schema(SCHEMAS[table]).option("recursiveFileLookup", True)
    return reader.parquet(f"{inbox_dir}/{table}")


def is_on_time(event_time_col: str, settings: Settings) -> Column:
    """Return whether a row arrived within the allowed lateness; null if its event time is null."""
    return F.col("recorded_gmt") <= add_hours(event_time_col, settings.lateness_hours)


def watermark_after_batch(
    batch_df: DataFrame, settings: Settings, margin: timedelta = timedelta()
) -> Column:
    """Return the earliest event time that is still on time in later batches, minus ``margin``."""
    max_recorded_ts = get_max_timestamp(batch_df, "recorded_gmt")
    if max_recorded_ts is None:
        return F.lit(datetime.min.replace(tzinfo=UTC))
    return F.lit(max_recorded_ts - timedelta(hours=settings.lateness_hours) - margin)


def filter_on_time_events(
    stream_df: DataFrame, event_time_col: str, settings: Settings
) -> DataFrame:
    """Filter out late rows and apply a watermark that never drops an on-time row.

    Rows arrive in ``recorded_gmt`` order, so a watermark that trails the latest event by the
    allowed lateness is safe, provided no event time is later than its arrival time. A single
    future-dated row would advance the watermark past valid rows that have yet to arrive. Such rows
    therefore bypass the watermark: they are processed normally but do not advance it.
    """
    on_time = stream_df.filter(is_on_time(event_time_col, settings))
    has_valid_event_time = F.col(event_time_col) <= F.col("recorded_gmt")
    # Spark also drops rows exactly at the watermark, hence the extra second.
    delay = f"{settings.lateness_hours} hours 1 second"
    watermarked = on_time.filter(has_valid_event_time).withWatermark(
        event_time_col, delay
    )
    return watermarked.union(on_time.filter(~has_valid_event_time))
