"""Sort-based group-by on integer keys, for about a million rows within a single task.

Sorting scalars is much faster than a multi-column sort, so each key is compressed to an
order-preserving *label* and packed into the bits above the row index. Label collisions are rare,
and the affected rows are re-sorted by their full keys, so the grouping is exact.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property
from itertools import pairwise

import numpy as np

from lendflow.llm.arrays import row_change_mask, concat_ranges

Columns = list[np.ndarray]

# Labels are computed in chunks of this many rows so that the data stays in the CPU cache.
_ROWS_PER_CHUNK = 1 << 14
_BITS_OF_ONE, _BITS_OF_LIMIT = np.array([1.0, 2.0**65]).view(np.int64).tolist()


class BucketedGroups:
    """Rows grouped by ``keys``, sorted by bucket and then by key, compared as unsigned integers.

    ``bucket_fn`` maps a chunk of key columns to bucket ids, each less than ``n_buckets``.
    """

    def __init__(
        self,
        keys: Columns,
        n_buckets: int = 1,
        bucket_fn: Callable[[Columns], np.ndarray] | None = None,
    ):
        fits_uint32 = all(
            column.view(np.uint64).max(initial=0) < 2**32 for column in keys
        )
        # Signed integers convert to floats faster than unsigned ones.
        keys = [column.view(np.int64 if fits_uint32 else np.uint64) for column in keys]
        n_rows = len(keys[0])
        row_bits = max(n_rows.bit_length(), 1)
        self._n_buckets = n_buckets
        self._key_bits = 64 - row_bits - n_buckets.bit_length()

        sort_keys = np.arange(n_rows, dtype=np.uint64)
        # Pad rows to a power-of-two size, which NumPy can copy in a single operation.
        self._width = len(keys)
        padded_width = 1 << (len(keys) - 1).bit_length()
        key_matrix = np.zeros(
            (n_rows, padded_width), np.uint32 if fits_uint32 else np.uint64
        )
        for start in range(0, n_rows, _ROWS_PER_CHUNK):
            rows = slice(start, start + _ROWS_PER_CHUNK)
            chunk = [column[rows] for column in keys]
            labels = _labels(chunk, self._key_bits)
            if bucket_fn:
                labels |= bucket_fn(chunk) << self._key_bits
            sort_keys[rows] |= labels << row_bits
            for col_idx, column in enumerate(chunk):
                key_matrix[rows, col_idx] = column
        sort_keys.sort()

        self._order = (sort_keys & (2**row_bits - 1)).view(np.int64)
        self._labels = np.right_shift(sort_keys, row_bits, out=sort_keys)
        self._keys = key_matrix.take(self._order, axis=0)
        self._is_new = row_change_mask(*self._keys.T[: self._width])
        self._order_shared_labels()

    def keys(self) -> Columns:
        """Return the key columns, with one row per group."""
        columns = self._keys.take(self._starts, axis=0).T[: self._width]
        return [column.astype(np.int64) for column in columns]

    def first_rows(self) -> np.ndarray:
        """Return the index of the first input row in each group."""
        return self._order.take(self._starts)

    def sums(self, values: np.ndarray | None) -> np.ndarray:
        """Sum ``values`` per group, or count the rows per group if ``values`` is None."""
        if values is None:
            return np.diff(self._starts, append=len(self._order))
        return np.bincount(self._ranks, values.take(self._order)).astype(
            values.dtype, copy=False
        )

    def spread(self, values: np.ndarray) -> np.ndarray:
        """Map per-group ``values`` back to the input rows, in their original order."""
        row_values = np.empty(len(self._order), values.dtype)
        row_values[self._order] = values.take(self._ranks)
        return row_values

    def by_bucket(self) -> dict[int, slice]:
        """Return the slice of groups for each non-empty bucket."""
        boundaries = np.arange(self._n_buckets + 1, dtype=np.uint64) << self._key_bits
        ranges = pairwise(
            self._starts.searchsorted(self._labels.searchsorted(boundaries)).tolist()
        )
        return {
            bucket: slice(start, stop)
            for bucket, (start, stop) in enumerate(ranges)
            if start < stop
        }

    @cached_property
    def _starts(self) -> np.ndarray:
        return np.flatnonzero(self._is_new)

    @cached_property
    def _ranks(self) -> np.ndarray:
        ranks = self._is_new.astype(np.int64)
        ranks[:1] = 0
        return np.cumsum(ranks, out=ranks)

    def _order_shared_labels(self) -> None:
        colliding_labels = np.unique(
            self._labels[self._is_new > row_change_mask(self._labels)]
        )
        starts = self._labels.searchsorted(colliding_labels)
        rows = concat_ranges(
            starts, self._labels.searchsorted(colliding_labels, "right") - starts
        )
        sorted_rows = rows[np.lexsort([*self._keys[rows].T[::-1], self._labels[rows]])]
        self._order[rows], self._keys[rows] = (
            self._order[sorted_rows],
            self._keys[sorted_rows],
        )
        self._is_new[rows] = row_change_mask(*self._keys[rows].T)


def _labels(keys: Columns, n_bits: int) -> np.ndarray:
    """Encode keys as order-preserving labels of ``n_bits``, using fewer bits for small values.

    A float's bit pattern approximates its logarithm. This is used to compress the later columns
    into a fraction, which is added to the preceding column. Frequent words have small ids, which
    leaves more bits for the remaining columns.
    """
    fraction = 0.0
    for column in reversed(keys):
        value = column.astype(np.float64)
        value += fraction + 1
        fraction = (value.view(np.int64) - _BITS_OF_ONE) * (
            1 / (_BITS_OF_LIMIT - _BITS_OF_ONE)
        )
    return (fraction * 2.0**n_bits).astype(np.int64).view(np.uint64)
