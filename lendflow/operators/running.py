"""Running aggregates over an entire table, without an unpartitioned window."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendflow.functions.dates import utc_day
from lendflow.scratch import materialize

BLOCK_BITS = 12


def with_preceding_max(
    df: DataFrame, period_col: str, value_col: str, output_col: str
) -> DataFrame:
    """Add the maximum ``value_col`` over all earlier periods, given one row per integer period.

    Blocks of 4,096 periods are processed in parallel. Only one maximum per block is collected into
    a single task, which for hourly periods is two or three values per year.
    """
    blocked = df.withColumn("_block", F.shiftright(period_col, BLOCK_BITS))
    prior_block_max = (
        blocked.groupBy("_block")
        .agg(F.max(value_col).alias("top"))
        .agg(F.collect_list(F.struct("_block", "top")).alias("tops"))
        .select("tops", F.explode("tops._block").alias("_block"))
        .selectExpr(
            "_block", "array_max(filter(tops, t -> t._block < _block).top) AS _carried"
        )
    )
    block_window = Window.partitionBy("_block").orderBy(period_col)
    preceding_window = block_window.rowsBetween(Window.unboundedPreceding, -1)
    preceding_max = F.greatest("_carried", F.max(value_col).over(preceding_window))
    return blocked.join(prior_block_max, "_block").select(
        *df.columns, preceding_max.alias(output_col)
    )


def running_totals(changes: DataFrame, key: str) -> DataFrame:
    """Return the net ``change`` and running ``total`` for each ``key`` and timestamp ``at``.

    Each key's days are processed in parallel, and only one sum per day is combined across days.
    """
    net_changes = changes.groupBy(key, "at").agg(F.sum("change").alias("change"))
    net_changes = materialize(net_changes.withColumn("_day", utc_day("at")))
    closing_total = F.sum("change").over(Window.partitionBy(key).orderBy("_day"))
    opening_totals = (
        net_changes.groupBy(key, "_day")
        .agg(F.sum("change").alias("change"))
        .select(key, "_day", (closing_total - F.col("change")).alias("_carried"))
    )
    intraday_total = F.sum("change").over(Window.partitionBy(key, "_day").orderBy("at"))
    total = (F.col("_carried") + intraday_total).alias("total")
    return net_changes.join(opening_totals, [key, "_day"]).select(
        key, "at", "change", total
    )


def reverse_running_totals(
    events: DataFrame, key: str, agg_funcs: Mapping[str, Callable[[str], Column]]
) -> DataFrame:
    """For each ``key`` and timestamp ``at``, aggregate that key's strictly later events.

    ``agg_funcs`` maps each column to a sum, min or max function. Each key's days are processed in
    parallel, each with one extra row that summarizes all subsequent days.
    """

    def aggregate_by(df: DataFrame, *keys: str) -> DataFrame:
        return df.groupBy(*keys).agg(
            *(agg_func(name).alias(name) for name, agg_func in agg_funcs.items())
        )

    def aggregate_later_rows(df: DataFrame, time_col: str, *keys: str) -> DataFrame:
        desc_window = Window.partitionBy(*keys).orderBy(F.desc_nulls_first(time_col))
        later_window = desc_window.rowsBetween(Window.unboundedPreceding, -1)
        return df.withColumns(
            {
                name: agg_func(name).over(later_window)
                for name, agg_func in agg_funcs.items()
            }
        )

    timestamp_totals = materialize(
        aggregate_by(events, key, "at").withColumn("_day", utc_day("at"))
    )
    later_day_totals = aggregate_later_rows(
        aggregate_by(timestamp_totals, key, "_day"), "_day", key
    )
    unioned = timestamp_totals.unionByName(later_day_totals, allowMissingColumns=True)
    return (
        aggregate_later_rows(unioned, "at", key, "_day")
        .filter("at IS NOT NULL")
        .drop("_day")
    )
