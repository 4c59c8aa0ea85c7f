"""Joins that tolerate heavily skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

_KEY_HASH = "_key_hash"


def skew_safe_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Equi-join two DataFrames where one key may account for a large share of ``fact_df``.

    ``lookup_df`` is broadcast if it is under Spark's broadcast threshold. Otherwise, adaptive query
    execution (AQE) splits skewed partitions of ``fact_df`` across tasks, but only if the join reads
    two dedicated shuffles and no downstream operator relies on its partitioning. A plain join next
    to an aggregate or another join on the same key meets neither condition, so a hot key ends up
    in a single task. Joining on a value derived from the key satisfies both conditions.

    If both sides are unique on the key, a plain join is cheaper because it can reuse a shuffle.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if len(keys) == 1 and fact_df.schema[keys[0]].dataType == LongType():
        # The bitwise complement keeps the key a single long, which Spark sorts and hashes fastest.
        inverted_key = {keys[0]: F.bitwise_not(keys[0])}
        return (
            fact_df.withColumns(inverted_key)
            .join(lookup_df.withColumns(inverted_key), keys, how)
            .withColumns(inverted_key)
        )
    key_hash = F.hash(*keys)
    left, right = (df.withColumn(_KEY_HASH, key_hash) for df in (fact_df, lookup_df))
    return left.join(right, [*keys, _KEY_HASH], how).drop(_KEY_HASH)
