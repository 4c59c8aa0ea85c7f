"""Find the k-th smallest key in a DataFrame without a sort or shuffle.

Each block of rows reports the median and count of its remaining keys. The count-weighted median of
those medians has at least a quarter of the remaining keys on each side, so using it as the pivot
discards at least a quarter per pass. See Saukas and Song, "Efficient Selection Algorithms on
Distributed Memory Computers" (1998).
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendflow.llm.batches import map_batches
from lendflow.llm.workspace import workspace

# Partitions with more rows than this are processed in multiple blocks.
BLOCK_ROWS = 2_000_000
# Materialize the remaining keys again once they have shrunk by this factor, so the total cost is
# only a few full table scans.
SHRINKAGE = 16
BELOW, AT, ABOVE = -1, 0, 1

Key = tuple[int, ...]
Medians = list[tuple[Key, int]]


def compare_to_pivot(columns: Sequence[str], pivot: Key) -> Column:
    """Compare each row's key to the pivot lexicographically, returning ``BELOW``, ``AT`` or ``ABOVE``."""
    pairs = zip(map(F.col, columns), pivot, strict=True)
    comparisons = (
        F.when(column < value, BELOW).when(column > value, ABOVE)
        for column, value in pairs
    )
    return F.coalesce(*comparisons, F.lit(AT))


def kth_smallest(keys: DataFrame, k: int) -> Key:
    """Return the ``k``-th smallest row (1-based) of ``keys``, ordered by its columns from left to right.

    ``keys`` must be materialized and contain only non-null integers. Duplicate rows are counted
    individually. Each pass collects at most three medians per block to the driver.
    """
    medians = _collect_block_medians(keys, F.lit(AT))[AT]
    bounds = {BELOW: F.lit(True), ABOVE: F.lit(True)}
    n_materialized = _size(medians)
    if not 1 <= k <= n_materialized:
        raise ValueError(f"there is no key {k} among {n_materialized}")
    with workspace(keys.sparkSession) as materialize:
        while True:
            remaining = keys.filter(bounds[BELOW] & bounds[ABOVE])
            if _size(medians) * SHRINKAGE <= n_materialized:
                keys = remaining = materialize(remaining)
                n_materialized = _size(medians)
            pivot = weighted_median(medians)
            side = compare_to_pivot(keys.columns, pivot)
            medians_by_side = _collect_block_medians(remaining, side)
            n_below, n_equal = _size(medians_by_side[BELOW]), _size(medians_by_side[AT])
            if n_below < k <= n_below + n_equal:
                return pivot
            target_side, k = (
                (BELOW, k) if k <= n_below else (ABOVE, k - n_below - n_equal)
            )
            bounds[target_side], medians = (
                side == target_side,
                medians_by_side[target_side],
            )


def weighted_median(medians: Medians) -> Key:
    """Return the smallest key whose cumulative weight is at least half of the total."""
    keys, weights = zip(*sorted(medians), strict=True)
    total = sum(weights)
    return next(
        key for key, n in zip(keys, accumulate(weights), strict=True) if 2 * n >= total
    )


def _size(medians: Medians) -> int:
    return sum(weight for _, weight in medians)


def _collect_block_medians(keys: DataFrame, side: Column) -> dict[int, Medians]:
    """Collect each block's median key and row count for each side of the pivot in a single scan."""
    keys_with_side = keys.select(
        *(column.cast("bigint") for column in (side, *map(F.col, keys.columns)))
    )
    block_stats = map_batches(
        keys_with_side, _block_medians, "side bigint, median array<bigint>, size bigint"
    )
    medians_by_side = defaultdict(list)
    for row in block_stats.collect():
        medians_by_side[row.side].append((tuple(row.median), row.size))
    return medians_by_side


def _block_medians(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in _iter_blocks(batches):
        for side in np.unique(block[0]).tolist():
            keys = block[1:, block[0] == side]
            stats = {"side": side, "median": _lower_median(keys), "size": keys.shape[1]}
            yield pa.RecordBatch.from_pylist([stats])


def _iter_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    buffer, n_buffered = [], 0
    for batch in batches:
        buffer.append(np.stack([column.to_numpy() for column in batch.columns]))
        n_buffered += batch.num_rows
        if n_buffered >= BLOCK_ROWS:
            yield np.hstack(buffer)
            buffer, n_buffered = [], 0
    if buffer:
        yield np.hstack(buffer)


def _lower_median(keys: np.ndarray) -> list[int]:
    """Return the lower median in linear time. ``keys`` has shape ``(n_columns, n_keys)``."""
    rank = (keys.shape[1] - 1) // 2
    for column in range(len(keys)):
        value = np.partition(keys[column], rank)[rank]
        rank -= np.count_nonzero(keys[column] < value)
        keys = keys[:, keys[column] == value]
    return keys[:, 0].tolist()
