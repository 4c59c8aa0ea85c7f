"""Approximate metrics from sketches: single pass, low memory and a fixed-size shuffle per group."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendflow.catalog import fields, holds, records
from lendflow.catalog.records import ITEM_ID, PATRON_ID
from lendflow.functions.dates import day_end, utc_day, in_date_range
from lendflow.functions.text import without_edge_punctuation
from lendflow.operators.multisets import union_by_name
from lendflow.settings import DEFAULTS, Settings
from lendflow.sinks.outputs import OutputFolder
from lendflow.sources.literals import build_date_spine
from lendflow.sources.tables import Source, Tables

# 2^14 HyperLogLog registers give a standard error of 0.8%, in at most 16 KB per sketch.
SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
QUANTILES = {"p50_seconds": 0.5, "p90_seconds": 0.9, "p99_seconds": 0.99}
ROLLING_PERIODS = (1, 7, 30)
DAILY_SKETCH_TABLE = "hold_patron_sketches"
DAILY_SKETCH_SCHEMA = "day date, n_holds bigint, sketch binary"
# Per-task sketches are pre-aggregated into this many groups, so no single task merges them all.
SKETCH_GROUPS = 256
# With this many counters the count error is under 0.04% of all rows. A 0.45% threshold therefore
# keeps every subject above 0.5% and none below 0.4%, so at most 250 subjects qualify.
SUBJECT_COUNTERS = 10_000
MIN_SUBJECT_SHARE = 0.0045
MAX_SUBJECTS = 250


def _estimate_distinct_count(sketch: Column | str) -> Column:
    """Return an aggregate that merges a group's HLL sketches and estimates the distinct count."""
    return F.hll_sketch_estimate(F.hll_union_agg(sketch))


def approx_borrowers_by_location(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the number of distinct borrowers per location and for the whole library."""
    tables = Tables.of(spark, source)
    sketches_df = (
        tables["checkout"]
        .join(records.items(tables), ITEM_ID)
        .groupBy("location_code")
        .agg(
            F.count("*").alias("loans"),
            F.hll_sketch_agg(PATRON_ID, SKETCH_BITS).alias("sketch"),
        )
    )
    per_location_df = sketches_df.select(
        F.lit("location").alias("scope"),
        "location_code",
        "loans",
        F.hll_sketch_estimate("sketch").alias("borrowers"),
    )
    overall_df = sketches_df.agg(
        F.lit("all").alias("scope"),
        F.coalesce(F.sum("loans"), F.lit(0)).alias("loans"),
        _estimate_distinct_count("sketch").alias("borrowers"),
    )
    return union_by_name([per_location_df, overall_df])


def approx_hold_wait_quantiles(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate wait time quantiles of waiting holds per pickup location, as of end of day."""
    wait_micros = F.unix_micros(F.lit(day_end(settings.as_of))) - F.unix_micros(
        "placed_gmt"
    )
    wait_seconds = F.unix_seconds(F.timestamp_micros(wait_micros))
    quantiles = F.percentile_approx(
        wait_seconds, list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        holds.get_waiting_holds(Tables.of(spark, source))
        .filter("placed_gmt IS NOT NULL")
        .groupBy("pickup_location_code")
        .agg(
            F.count("*").alias("n_holds"),
            *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )


def write_daily_sketches(
    tables: Tables, outputs: OutputFolder, start_date: date, end_date: date
) -> None:
    """Overwrite the daily hold sketches in the date range only. Rows contain no patron ids."""
    updates_df = (
        holds.get_local_holds(tables)
        .filter(
            F.isnotnull(PATRON_ID) & in_date_range("placed_gmt", start_date, end_date)
        )
        .groupBy(utc_day("placed_gmt").alias("day"))
        .agg(
            F.count("*").alias("n_holds"),
            F.hll_sketch_agg(PATRON_ID, SKETCH_BITS).alias("sketch"),
        )
    )
    existing_df = outputs.read_table(DAILY_SKETCH_TABLE, DAILY_SKETCH_SCHEMA)
    unchanged_df = existing_df.filter(~F.col("day").between(start_date, end_date))
    outputs.write_table(DAILY_SKETCH_TABLE, updates_df.unionByName(unchanged_df))


def estimate_rolling_patron_counts(
    sketches_df: DataFrame, days: Sequence[date]
) -> DataFrame:
    """Return daily hold counts and rolling distinct patron counts, using only the sketches."""
    age = F.col("age")
    totals_df = (
        sketches_df.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(max(ROLLING_PERIODS) - 1)))
        )
        .groupBy(F.date_add("day", age).alias("as_of"))
        .agg(
            F.sum(F.when(age == 0, F.col("n_holds"))).alias("n_holds"),
            *(
                _estimate_distinct_count(F.when(age < period, F.col("sketch"))).alias(
                    f"patrons_{period}d"
                )
                for period in ROLLING_PERIODS
            ),
        )
    )
    return (
        build_date_spine(sketches_df.sparkSession, days, "as_of")
        .join(totals_df, "as_of", "left")
        .fillna(0)
    )


def approx_rolling_hold_patrons(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    out: str | None = None,
) -> DataFrame:
    """Estimate the daily, weekly and monthly numbers of distinct patrons who place holds."""
    outputs = OutputFolder(spark, out)
    lookback_days = settings.last_days(settings.history_days + max(ROLLING_PERIODS) - 1)
    write_daily_sketches(
        Tables.of(spark, source), outputs, lookback_days[0], lookback_days[-1]
    )
    sketches_df = outputs.read_table(DAILY_SKETCH_TABLE, DAILY_SKETCH_SCHEMA)
    return estimate_rolling_patron_counts(sketches_df, settings.history)


def approx_frequent_subjects(spark: SparkSession, source: Source) -> DataFrame:
    """Find subjects that make up at least 0.5% of headings, as candidates for new categories."""
    partial_sketch = F.expr(f"approx_top_k_accumulate(subject, {SUBJECT_COUNTERS})")
    merged_sketch = F.expr(f"approx_top_k_combine(sketch, {SUBJECT_COUNTERS})")
    top_subjects = F.expr(f"approx_top_k_estimate(sketch, {MAX_SUBJECTS})")
    return (
        fields.SUBJECT.rows(Tables.of(spark, source))
        .select(without_edge_punctuation("content").alias("subject"))
        .filter("subject <> ''")
        .withColumn("group", F.spark_partition_id() % SKETCH_GROUPS)
        .groupBy("group")
        .agg(partial_sketch.alias("sketch"), F.count("*").alias("n_rows"))
        .groupBy(F.lit("all"))
        .agg(merged_sketch.alias("sketch"), F.sum("n_rows").alias("total_rows"))
        .select(F.inline(top_subjects).alias("subject", "approx_count"), "total_rows")
        .filter(F.col("approx_count") >= F.col("total_rows") * MIN_SUBJECT_SHARE)
    )
