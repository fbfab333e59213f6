"""NumPy utilities for hashing, ragged arrays and spans.

A ragged array is a flat array with `offsets`: group `i` is `values[offsets[i] : offsets[i + 1]]`.
"""

from __future__ import annotations

from itertools import count

import numpy as np

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def mix(values: np.ndarray) -> np.ndarray:
    """Hash integers to 64 bits with the bijective SplitMix64 mixing function."""
    bits = values.astype(np.uint64) + _ODD_MULTIPLIER
    bits ^= bits >> 30
    bits *= np.uint64(0xBF58476D1CE4E5B9)
    bits ^= bits >> 27
    bits *= np.uint64(0x94D049BB133111EB)
    bits ^= bits >> 31
    return bits


def gram_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Hash every n-gram of `width` 64-bit values, using prefix doubling."""
    if len(values) < width:
        return values[:0]
    hashes, current_width = values, 1
    while current_width < width:
        step = min(current_width, width - current_width)
        combined = hashes[:-step] * _ODD_MULTIPLIER
        combined ^= combined >> 32
        combined += hashes[step:]
        hashes = combined
        current_width = current_width + step
    return hashes


def sliding_window_min(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each sliding window of `width` values."""
    minima, current_width = values, 1
    while current_width < width:
        step = min(current_width, width - current_width)
        minima = np.minimum(minima[:-step], minima[step:])
        current_width = current_width + step
    return minima


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the offsets of consecutive groups of the given sizes."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def offsets_to_group_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the group id of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def group_ids_at(offsets: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return the group ids of the elements at `indices`."""
    return np.searchsorted(offsets, indices, side="right") - 1


def group_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each group using a 64-bit accumulator; empty groups sum to 0."""
    sums = np.zeros(len(offsets) - 1, np.result_type(values, np.int64))
    non_empty = np.diff(offsets) > 0
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=sums.dtype)
    return sums


def group_counts(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the true elements of each group."""
    return np.diff(np.searchsorted(np.flatnonzero(mask), offsets))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and sizes."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def window_starts(offsets: np.ndarray, width: int) -> np.ndarray:
    """Return the start index of every window of `width` elements that fits within one group."""
    return concat_ranges(offsets[:-1], np.maximum(np.diff(offsets) - width + 1, 0))


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs in which no column changes."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.any(
        [column[1:] != column[:-1] for column in columns], axis=0
    )
    return np.flatnonzero(is_boundary)


def merge_overlapping_spans(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping half-open spans. Spans that are only adjacent are not merged."""
    starts, ends = np.sort(starts), np.sort(ends)
    gaps = np.flatnonzero(starts[1:] >= ends[:-1])
    return np.append(starts[:1], starts[gaps + 1]), np.append(ends[gaps], ends[-1:])


def span_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length `size` that is true inside any of the half-open spans."""
    boundaries = np.column_stack(merge_overlapping_spans(starts, ends)).ravel()
    return np.repeat(
        np.arange(len(boundaries) + 1) % 2 == 1,
        np.diff(boundaries, prepend=0, append=size),
    )


def group_equal_windows(
    ids: np.ndarray, starts: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Group identical windows of `ids` at `starts`, returning the sort order and group offsets.

    The sort key is a hash, but the result is exact: adjacent windows with equal hashes are compared
    element-wise, and a collision triggers a retry with a new seed.
    """
    for seed in count():
        hashes = gram_hashes(mix(mix(ids) + np.uint64(seed)), width)[starts]
        order = np.argsort(hashes)
        hashes = hashes[order]
        sorted_starts = starts[order]
        tie_indices = np.flatnonzero(hashes[1:] == hashes[:-1])
        left, right = sorted_starts[tie_indices], sorted_starts[tie_indices + 1]
        if all(
            np.array_equal(ids[left + offset], ids[right + offset])
            for offset in range(width)
        ):
            return order, run_offsets(hashes)
