"""Find maximal repeats using the LCP interval tree of an enhanced suffix array.

Sorted suffixes that share a prefix form an LCP interval, and the intervals nest like the internal
nodes of a suffix tree. An interval's prefix is right-maximal: extending it loses an occurrence.
It is a *maximal repeat* if it is also left-maximal, that is, if its suffixes are not all preceded
by the same byte. See Abouelhoda, Kurtz and Ohlebusch, "Replacing Suffix Trees with Enhanced Suffix
Arrays" (2004).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import chain
from typing import NamedTuple

import numpy as np

from lendflow.llm.arrays import row_change_mask, segment_ids

# Sentinel preceding the first byte of a text. Treated as unequal to every value, including itself.
TEXT_START = -1


class Repeat(NamedTuple):
    """The rank interval ``[first, end)`` of all suffixes sharing a prefix of ``length`` bytes."""

    length: int
    first: int
    end: int


class SuffixArray:
    """A suffix array built from suffixes, their preceding bytes (``before``) and their ``counts``.

    ``order`` maps each rank to a suffix index. A suffix that occurs more than once takes two ranks,
    so it forms a repeat on its own. ``lcp`` holds the longest common prefix length of each pair of
    adjacent ranks.
    """

    def __init__(
        self, suffixes: Sequence[bytes], before: np.ndarray, counts: np.ndarray
    ):
        order = np.array(
            sorted(range(len(suffixes)), key=suffixes.__getitem__), np.int64
        )
        self.order = order[segment_ids(np.minimum(counts[order], 2))]
        sorted_suffixes = [suffixes[index] for index in self.order.tolist()]
        self.lcp = list(map(common_prefix, sorted_suffixes, sorted_suffixes[1:]))
        before = before[self.order]
        self._left_changes = np.cumsum(
            row_change_mask(before) | (before == TEXT_START)
        ).tolist()

    def maximal_repeats(self, min_length: int) -> Iterator[Repeat]:
        """Yield the left-diverse intervals of at least ``min_length`` bytes, innermost first."""
        for repeat in lcp_intervals(self.lcp, min_length):
            if self._left_changes[repeat.first] < self._left_changes[repeat.end - 1]:
                yield repeat

    def longest_repeats(self, min_length: int) -> np.ndarray:
        """Return the length of the longest maximal repeat starting at each rank, or 0 if none."""
        max_lengths = np.zeros(len(self.order), np.int64)
        for length, start, end in reversed(list(self.maximal_repeats(min_length))):
            max_lengths[start:end] = length
        return max_lengths


def common_prefix(one: bytes, other: bytes) -> int:
    """Return the length of the longest common prefix of two byte strings."""
    length = min(len(one), len(other))
    diff_bits = int.from_bytes(one[:length]) ^ int.from_bytes(other[:length])
    return length - (diff_bits.bit_length() + 7) // 8


def lcp_intervals(lcp: Iterable[int], min_length: int) -> Iterator[Repeat]:
    """Traverse the LCP interval tree bottom-up, using a stack of open intervals."""
    stack = [(0, 0)]
    for rank, length in enumerate(chain(lcp, [0])):
        start = rank
        while length < stack[-1][0]:
            interval_lcp, start = stack.pop()
            yield Repeat(interval_lcp, start, rank + 1)
        if length >= min_length and length > stack[-1][0]:
            stack.append((length, start))


def find_candidate_suffixes(
    prefix_hashes: np.ndarray, before: np.ndarray
) -> np.ndarray:
    """Return the indices of suffixes that may start a maximal repeat, given their prefix hashes.

    A hash bucket whose suffixes are all preceded by the same byte contains no maximal repeat. This
    prunes nearly every bucket before sorting, and hash collisions can only add false positives.
    """
    order = np.argsort(prefix_hashes)
    is_bucket_start = row_change_mask(prefix_hashes[order])
    before = before[order]
    bucket_ids = np.cumsum(is_bucket_start)
    is_left_diverse = np.zeros(len(order) + 1, bool)
    is_left_diverse[
        bucket_ids[(row_change_mask(before) > is_bucket_start) | (before == TEXT_START)]
    ] = True
    return order[is_left_diverse[bucket_ids]]
