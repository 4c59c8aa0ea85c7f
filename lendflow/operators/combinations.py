"""Joins for multi-valued attributes, where one key's Cartesian product may dominate the output."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendflow.operators.joins import skew_safe_join
from lendflow.operators.multisets import union_by_name
from lendflow.operators.ranges import explode_range
from lendflow.operators.ranking import top_k
from lendflow.scratch import materialize, materialize_apart

# Keys above either threshold are treated as skewed and split across tasks. Results are unaffected.
MANY_VALUES, MANY_COMBINATIONS = 64, 1000


def with_combinations(
    rows: DataFrame,
    values: DataFrame,
    key: str,
    names: Sequence[str],
    facts: DataFrame | None = None,
) -> DataFrame:
    """Expand each row to every combination of its key's values, with one column per attribute.

    ``values`` has ``key``, ``attribute`` and ``value`` columns. The result is equivalent to one
    left join per attribute in ``names``: duplicates and nulls are preserved, and a missing
    attribute yields one null. If ``facts`` is given, it is joined too, and ``rows`` must be unique
    on the key.

    Values of non-skewed keys are collected into arrays, joined once and only then exploded. The
    same pass detects skewed keys. Only if there are any are their values re-read, counted and
    distributed across a grid of tasks.
    """
    attribute_arrays = _collect_attribute_arrays(values, key, names)
    if facts is None:
        joined = skew_safe_join(rows, attribute_arrays, key, "left")
    else:
        joined = rows.join(attribute_arrays, key, "left")
    combined, skewed_df = (
        (
            split_df
            if split_df is None or facts is None
            else skew_safe_join(facts, split_df, key)
        )
        for split_df in materialize_apart(joined, F.col("_heavy"))
    )
    columns = combined.drop("_heavy").columns
    for name in names:
        combined = combined.withColumn(name, F.explode_outer(name))
    if skewed_df is not None:
        combined = union_by_name(
            [
                combined,
                _join_skewed_keys(skewed_df.drop("_heavy", *names), values, key, names),
            ]
        )
    return combined.select(*columns)


def _collect_attribute_arrays(
    values: DataFrame, key: str, names: Sequence[str]
) -> DataFrame:
    """Collect one array per attribute for each key, flagging skewed keys as ``_heavy``."""
    # One value over the limit is enough to detect skew, so the remaining values are never shuffled.
    capped_values = top_k(values, [key], [key], MANY_VALUES + 1)
    # The rows are already sorted, which a window can exploit but an aggregate cannot.
    key_window = f"OVER (PARTITION BY {key})"
    # Wrap values in a struct so that collect_list preserves nulls.
    collect_exprs = (
        f"collect_list(if(attribute = '{name}', struct(value), NULL)) {key_window} AS {name}"
        for name in names
    )
    collected = capped_values.selectExpr(key, "position", *collect_exprs).filter(
        "position = 1"
    )
    n_values = " + ".join(f"size({name})" for name in names)
    n_combinations = " * ".join(f"greatest(size({name}), 1D)" for name in names)
    is_skewed = f"{n_values} > {MANY_VALUES} OR {n_combinations} > {MANY_COMBINATIONS}"
    return collected.selectExpr(
        key, *(f"{n}.value AS {n}" for n in names), f"{is_skewed} AS _heavy"
    )


def _join_skewed_keys(
    rows: DataFrame, values: DataFrame, key: str, names: Sequence[str]
) -> DataFrame:
    """Salt rows by ``_lane`` and values by ``_share``, then join every pair of salt buckets."""
    n_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_row_buckets = math.isqrt(n_partitions) + 1
    join_keys = [key, "_lane", "_share"]
    skewed_values = skew_safe_join(
        values, materialize(rows.select(key).distinct()), key, "left_semi"
    )
    value_counts = skewed_values.groupBy(key, "attribute", "value").agg(
        F.count("*").alias("_repeats")
    )
    value_counts = materialize(value_counts)
    count_exprs = (
        F.count_if(F.col("attribute") == name).alias(f"_n_{name}") for name in names
    )
    cardinalities = value_counts.groupBy(key).agg(*count_exprs)
    combined = skew_safe_join(rows, cardinalities, key).withColumn(
        "_times", F.lit(1).cast("bigint")
    )
    for name in names:
        n_value_buckets = F.greatest(
            F.least(f"_n_{name}", F.lit(n_row_buckets)), F.lit(1)
        )
        null_placeholders = cardinalities.filter(F.col(f"_n_{name}") == 0).withColumn(
            "_repeats", F.lit(1)
        )
        salted_values = union_by_name(
            [value_counts.filter(F.col("attribute") == name), null_placeholders]
        ).select(
            key,
            F.col("value").alias(name),
            "_repeats",
            F.pmod(F.xxhash64("value"), n_value_buckets).alias("_share"),
            F.explode(F.lit(list(range(n_row_buckets)))).alias("_lane"),
        )
        combined = (
            combined.withColumn(
                "_lane", F.pmod(F.hash(*combined.columns), n_row_buckets)
            )
            .withColumn("_share", F.explode(F.sequence(F.lit(0), n_value_buckets - 1)))
            # The input is small but has a high fan-out, so stop AQE from coalescing partitions.
            .repartition(n_partitions, *join_keys)
            .join(salted_values, join_keys)
            .withColumn("_times", F.col("_times") * F.col("_repeats"))
            .drop("_lane", "_share", "_repeats")
        )
    return explode_range(combined, "_copy", F.lit(1), F.col("_times"))
