"""Row numbering within groups, without shuffling an entire group to a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendflow.operators.multisets import union_by_name
from lendflow.scratch import materialize

Order = Sequence[Column | str]


def top_k(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    k: int,
    rank_col: str = "position",
) -> DataFrame:
    """Return the first ``k`` rows of each group, numbered from 1 in ``rank_col``.

    Spark applies the limit within each input partition before the shuffle, so a group of any size
    shuffles at most ``k`` rows per partition.
    """
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, position).filter(F.col(rank_col) <= k)


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: Order) -> DataFrame:
    """Return the first row of each group."""
    return top_k(df, keys, order_by, 1, "_rank").drop("_rank")


def with_group_position(
    df: DataFrame, keys: Sequence[str], order_by: Order
) -> DataFrame:
    """Add each row's 1-based ``position`` within its group, and the ``group_size``.

    A window would sort each group in a single task. A range-partitioned sort on ``keys`` and
    ``order_by`` instead spreads a large group over as many partitions as it needs.
    """
    return number_presorted_rows(
        df.orderBy(*keys, *order_by), keys, F.spark_partition_id()
    )


def number_presorted_rows(
    df: DataFrame, keys: Sequence[str], segment_id: Column
) -> DataFrame:
    """Add ``position`` and ``group_size`` to rows that are already sorted.

    Each group is split into segments ordered by ``segment_id``, and a segment's rows must be
    contiguous within one partition. Only per-segment counts are combined across a group.
    """
    indexed = df.withColumns(
        {"_piece": segment_id, "_row": F.monotonically_increasing_id()}
    )
    # A struct key makes the join below null-safe, and gives a single group when there are no keys.
    keyed = materialize(indexed.withColumn("_group", F.struct(F.lit(True), *keys)))
    group_window = Window.partitionBy("_group")
    segment_offsets = (
        keyed.groupBy("_group", "_piece")
        .agg(F.count("*").alias("_size"), F.max("_row").alias("_last"))
        .select(
            "_group",
            "_piece",
            (
                F.sum("_size").over(group_window.orderBy("_piece")) - F.col("_last")
            ).alias("_shift"),
            F.sum("_size").over(group_window).alias("group_size"),
        )
    )
    return keyed.join(segment_offsets, ["_group", "_piece"]).select(
        *df.columns, (F.col("_row") + F.col("_shift")).alias("position"), "group_size"
    )


def join_by_position(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    how: str = "inner",
) -> DataFrame:
    """Join the nth left row of each group to the nth right row of the same group.

    ``order_by`` may reference columns from either side. Each side is ordered by its own columns only.
    """
    unioned = union_by_name(
        [left.withColumn("_left", F.lit(True)), right.withColumn("_left", F.lit(False))]
    )
    numbered = with_group_position(unioned, [*keys, "_left"], order_by)
    left_numbered = numbered.filter("_left").select(*left.columns, "position")
    right_numbered = numbered.filter("NOT _left").select(*right.columns, "position")
    return left_numbered.join(right_numbered, [*keys, "position"], how)
