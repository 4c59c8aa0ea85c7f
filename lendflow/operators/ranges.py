"""Explode rows over numeric ranges that may be very large."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

VALUES_PER_BLOCK = 10_000


def explode_range(
    rows: DataFrame, name: str, first: Column, last: Column, step: Column | int = 1
) -> DataFrame:
    """Explode each row into one row per value from ``first`` to ``last``, in column ``name``.

    An empty range produces no rows. Ranges are split into blocks and distributed across tasks, so
    they are never built as one huge array.
    """
    block_span = F.lit(step).cast("bigint") * VALUES_PER_BLOCK
    values = F.sequence(
        "_block", F.least(last, F.col("_block") + block_span - 1), F.lit(step)
    )
    # Block rows are small but have a high fan-out, so stop AQE from coalescing partitions.
    n_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        rows.filter(first <= last)
        .withColumn("_block", F.explode(F.sequence(first, last, block_span)))
        .repartition(n_partitions, *rows.columns, "_block")
        .withColumn(name, F.explode(values))
        .drop("_block")
    )
