"""DataFrame operations with multiset semantics, where duplicate rows are significant."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def diff_row_counts(
    left: DataFrame, right: DataFrame, left_count_col: str, right_count_col: str
) -> DataFrame:
    """Return each distinct row whose count differs between the two DataFrames, with both counts.

    The comparison is null-safe. It needs one shuffle, with duplicates pre-aggregated map-side.
    """
    from_left = F.col("_from_left")
    unioned = union_by_name(
        [
            left.withColumn("_from_left", F.lit(True)),
            right.withColumn("_from_left", F.lit(False)),
        ]
    )
    return (
        unioned.groupBy(*left.columns)
        .agg(
            F.count_if(from_left).alias(left_count_col),
            F.count_if(~from_left).alias(right_count_col),
        )
        .filter(F.col(left_count_col) != F.col(right_count_col))
    )


def collect_ordered(value: Column, order_by: Sequence[str]) -> Column:
    """Aggregate a group's values into an array, sorted ascending by ``order_by``.

    The whole group becomes one value, so use this only for inherently single-record output, such
    as a message or a line.
    """
    return F.sort_array(F.collect_list(F.struct(*order_by, value.alias("_value"))))[
        "_value"
    ]


def concat_ordered(
    text: Column, order_by: Sequence[str], separator: str = ""
) -> Column:
    """Like ``collect_ordered``, but concatenate the values into one string, skipping nulls."""
    return F.array_join(collect_ordered(text, order_by), separator)
