"""Split texts into overlapping passages so that identical windows share a partition key.

A *window* is a fixed-length byte sequence. Its *anchor* (minimizer) is the minimum hash over its
substrings of a fixed length, so identical windows have the same anchor regardless of position.
Adjacent windows usually share an anchor and are grouped into a *passage*. Every window belongs to
exactly one passage. See Schleimer, Wilkerson and Aiken, "Winnowing" (2003).
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from lendflow.llm.arrays import (
    row_change_mask,
    lengths_to_offsets,
    segment_ids,
    slice_by_weight,
    concat_ranges,
)

# Number of windows per processing section, sized to fit in the CPU cache.
SECTION = 1 << 16
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_LOW_32_BITS_MASK = np.uint64(2**32 - 1)


class PassageSpans(NamedTuple):
    """Passage text indices, starts and lengths. In periodic text, an anchor can recur in a passage."""

    texts: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    anchors: np.ndarray
    n_anchors: np.ndarray


def hash_byte_windows(data: np.ndarray, width: int) -> np.ndarray:
    """Hash every ``width``-byte window by repeatedly combining the hashes of shorter windows."""
    span = 8 if width >= 8 else 1
    words = np.ndarray(len(data) - span + 1, f"<u{span}", data, strides=1)
    hashes = words.astype(np.uint64) * np.uint64(_HASH_MULTIPLIER)
    hashes ^= hashes >> np.uint64(32)
    while span < width:
        step = min(span, width - span)
        combined = hashes[:-step] * np.uint64(pow(_HASH_MULTIPLIER, span + 1, 2**64))
        hashes = np.add(combined, hashes[step:], out=combined)
        span = span + step
    return hashes


def split_passages(
    data: np.ndarray, offsets: np.ndarray, width: int, stride: int
) -> Iterator[PassageSpans]:
    """Yield the passages of the texts at ``offsets``, in batches of one or two sections' size.

    Each window selects its anchor from ``stride`` substrings. A passage contains about
    ``stride / 2`` windows, and always fewer than ``2 * stride``.
    """
    n_windows = (np.diff(offsets) - width + 1).clip(0)
    n_sections = -(-n_windows // SECTION)
    text_indices = segment_ids(n_sections)
    section_starts = SECTION * concat_ranges(np.zeros_like(n_sections), n_sections)
    section_sizes = np.minimum(n_windows[text_indices] - section_starts, SECTION)
    for chunk in slice_by_weight(section_sizes, SECTION):
        byte_offsets = offsets[text_indices[chunk]] + section_starts[chunk]
        window_offsets = lengths_to_offsets(section_sizes[chunk])
        windows = concat_ranges(byte_offsets - byte_offsets[0], section_sizes[chunk])
        hashes = hash_byte_windows(
            data[byte_offsets[0] : byte_offsets[0] + windows[-1] + width],
            width - stride + 1,
        )
        anchor_positions = _sliding_argmin(hashes, stride)[windows]

        is_run_start = row_change_mask(anchor_positions)
        is_run_start[window_offsets[:-1]] = True
        run_offsets = np.flatnonzero(is_run_start)
        run_sections = np.searchsorted(window_offsets, run_offsets, "right") - 1
        run_starts = (
            run_offsets
            - window_offsets[run_sections]
            + section_starts[chunk][run_sections]
        )
        run_anchors = hashes[anchor_positions[run_offsets]]
        first_runs = np.flatnonzero(
            row_change_mask(run_sections, run_anchors, run_starts // stride)
        )
        yield PassageSpans(
            text_indices[chunk][run_sections[first_runs]],
            run_starts[first_runs],
            np.diff(run_offsets[first_runs], append=len(windows)) + width - 1,
            run_anchors[first_runs].view(np.int64),
            np.diff(first_runs, append=len(run_offsets)),
        )


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the minimum in each window of ``width`` hashes; ties take the first."""
    minima = (hashes & ~_LOW_32_BITS_MASK) | np.arange(len(hashes), dtype=np.uint64)
    span = 1
    while span < width:
        step = min(span, width - span)
        minima = np.minimum(minima[:-step], minima[step:])
        span = span + step
    return (minima & _LOW_32_BITS_MASK).view(np.int64)
