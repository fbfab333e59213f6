"""Suffix array and LCP (longest common prefix) array construction by external induced sorting.

A suffix is *L-type* if it is greater than the next one, and *S-type* otherwise; an *LMS* (leftmost
S-type) suffix is an S-type suffix preceded by an L-type one. Given the sorted LMS suffixes, an
ascending pass induces the order of all L-type suffixes, and a descending pass that of the S-type
ones. The LMS suffixes are sorted by ranking the LMS substrings and recursing on the reduced string
of ranks.

Each pass is driven by a disk-backed priority queue. Its tuples encode a suffix's first symbol and
run length, the rank of the suffix after that run, its position, and its LCP with the previous tuple
(Bingmann, Fischer and Osipov, "Inducing Suffix and LCP Arrays in External Memory"). Arrays that
exceed the memory budget are memory-mapped, so memory use doesn't depend on the length of the text.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from playledger.llm.arrays import concat_ranges
from playledger.llm.spill import NO_KEY, MemoryBudget, PriorityQueue, AppendOnlyArray

# Queue keys pack (bucket, seed flag, rank). Values pack (position, LCP).
_SEED = 1 << 31
_LOW_MASK = _SEED - 1


class Suffixes(NamedTuple):
    """Suffix start positions, and each suffix's LCP with the previous one."""

    positions: np.ndarray
    common: np.ndarray


class _Buckets(NamedTuple):
    """A text with one bucket per symbol and run length, numbered from `firsts[symbol]`."""

    text: np.ndarray
    repeats: np.ndarray
    firsts: np.ndarray


def sort_suffixes(
    text: np.ndarray, alphabet_size: int, max_lcp: int, budget: MemoryBudget
) -> Suffixes:
    """Sort the suffixes of a text with symbols below `alphabet_size`, capping LCPs at `max_lcp`."""
    if len(text) >= _LOW_MASK:
        raise ValueError("the text is too long for 31-bit positions")
    if not len(text):
        return Suffixes(np.empty(0, np.int32), np.empty(0, np.int32))
    bounds = _find_lms_boundaries(text, budget)
    buckets = _build_buckets(text, alphabet_size, budget)
    lms = Suffixes(bounds[:-1], budget.zeros(len(bounds) - 1, np.int32))
    if len(lms.positions) > 1:
        substring_order = _induce(buckets, lms, 0, budget).positions
        order, ranks, n_distinct = _rank_lms_substrings(
            text, bounds, substring_order, budget
        )
        if n_distinct < len(ranks):
            reduced = sort_suffixes(ranks, n_distinct, max_lcp, budget)
        else:
            reduced = Suffixes(order, lms.common)
        lms = _expand_reduced_suffixes(text, bounds, reduced, max_lcp, budget)
    return _induce(buckets, lms, max_lcp, budget)


def _build_buckets(
    text: np.ndarray, alphabet_size: int, budget: MemoryBudget
) -> _Buckets:
    """Compute the run length ending at each position, and bucket offsets from the longest runs."""
    run_lengths = budget.zeros(len(text), np.int32)
    offsets = budget.zeros(alphabet_size + 1, np.int32)
    run_start = 0
    for chunk in budget.parts(len(text)):
        indices = np.arange(chunk.start, chunk.stop)
        starts = np.maximum.accumulate(
            np.where(text[chunk] != text[indices - 1], indices, run_start)
        )
        run_lengths[chunk], run_start = indices - starts + 1, starts[-1]
        np.maximum.at(offsets[1:], text[chunk], run_lengths[chunk])
    for chunk in budget.parts(alphabet_size):
        offsets[1:][chunk] = offsets[chunk.start] + np.cumsum(offsets[1:][chunk])
    return _Buckets(text, run_lengths, offsets)


def _find_lms_boundaries(text: np.ndarray, budget: MemoryBudget) -> np.ndarray:
    """Return the LMS positions in text order, followed by the length of the text."""
    bounds = AppendOnlyArray(budget, np.int32)
    last_descent = np.empty(0, np.int64)
    for chunk in budget.parts(len(text) - 1):
        deltas = np.diff(text[chunk.start : chunk.stop + 1].astype(np.int32))
        changes = np.flatnonzero(deltas)
        positions = np.append(last_descent, changes + chunk.start + 1)
        is_descent = np.append(np.ones(len(last_descent), bool), deltas[changes] < 0)
        bounds.append(positions[:-1][is_descent[:-1] & ~is_descent[1:]])
        last_descent = positions[-1:][is_descent[-1:]]
    bounds.append(np.array([len(text)]))
    return bounds.finish()


def _rank_lms_substrings(
    text: np.ndarray,
    bounds: np.ndarray,
    substring_order: np.ndarray,
    budget: MemoryBudget,
) -> tuple[np.ndarray, np.ndarray, int]:
    """Return the LMS substrings' sort order, their dense ranks and the number of distinct ranks."""
    lms_positions = bounds[:-1]
    lms_lookup = budget.zeros(len(text) // 2 + 1, np.int32)
    for chunk in budget.parts(len(lms_positions)):
        lms_lookup[lms_positions[chunk] // 2] = np.arange(chunk.start, chunk.stop)

    order = AppendOnlyArray(budget, np.int32)
    for chunk in budget.parts(len(substring_order)):
        indices = lms_lookup[substring_order[chunk] // 2]
        order.append(indices[lms_positions[indices] == substring_order[chunk]])
    order = order.finish()

    ranks = budget.zeros(len(lms_positions), np.int32)
    last_rank = 0
    for chunk in budget.parts(len(order) - 1):
        prev, curr = order[:-1][chunk], order[1:][chunk]
        length = bounds[curr + 1] - bounds[curr] + 1
        limit = np.where(length == bounds[prev + 1] - bounds[prev] + 1, length, 0)
        differs = (
            _common_prefix_lengths(text, bounds[prev], bounds[curr], limit) < length
        )
        ranks[curr] = last_rank + np.cumsum(differs)
        last_rank += int(differs.sum())
    return order, ranks, last_rank + 1


def _expand_reduced_suffixes(
    text: np.ndarray,
    bounds: np.ndarray,
    reduced: Suffixes,
    max_lcp: int,
    budget: MemoryBudget,
) -> Suffixes:
    """Map the reduced string's sorted suffixes to LMS suffixes, with LCPs in original symbols."""
    size = len(reduced.positions)
    lms = Suffixes(budget.zeros(size, np.int32), budget.zeros(size, np.int32))
    lms.positions[0] = bounds[reduced.positions[0]]
    for chunk in budget.parts(size - 1):
        prev = reduced.positions[:-1][chunk]
        curr = reduced.positions[1:][chunk]
        reduced_lcp = reduced.common[1:][chunk]
        left = bounds[prev + reduced_lcp]
        right = bounds[curr + reduced_lcp]
        matched = np.minimum(right - bounds[curr], max_lcp)
        lms.positions[1:][chunk] = bounds[curr]
        lms.common[1:][chunk] = matched + _common_prefix_lengths(
            text, left, right, max_lcp - matched
        )
    return lms


def _common_prefix_lengths(
    text: np.ndarray, left: np.ndarray, right: np.ndarray, limit: np.ndarray | int
) -> np.ndarray:
    """Compute the LCP of each pair of suffixes by direct comparison, up to `limit`."""
    limit = np.minimum(limit, len(text) - np.maximum(left, right))
    lcp = np.zeros(len(left), np.int64)
    active = np.flatnonzero(limit > 0)
    offset = 0
    while len(active):
        active = active[text[left[active] + offset] == text[right[active] + offset]]
        offset += 1
        lcp[active] = offset
        active = active[limit[active] > offset]
    return lcp


def _induce(
    buckets: _Buckets, lms: Suffixes, max_lcp: int, budget: MemoryBudget
) -> Suffixes:
    """Induce the L-type suffixes from the LMS suffixes, then the S-type from the L-type."""
    suffixes = lms
    for descending in (False, True):
        positions = AppendOnlyArray(budget, np.int32)
        lcp = AppendOnlyArray(budget, np.int32)
        for batch, is_seed in _InductionPass(buckets, descending, max_lcp, budget).run(
            suffixes
        ):
            selected = slice(None) if descending else ~is_seed
            positions.append(batch.positions[selected])
            lcp.append(batch.common[selected])
        lcp.append(np.zeros(1))
        suffixes = Suffixes(positions.finish()[::-1], lcp.finish()[:0:-1])
    return suffixes


class _InductionPass:
    """A single induced-sorting pass over a priority queue.

    Suffixes are popped in order. For each, the suffixes starting in the preceding run of symbols
    are pushed if they belong to a later bucket.

    A descending pass is an ascending one over mirrored buckets. Among suffixes with the same
    first symbol, shorter runs come first and seeds last.
    """

    def __init__(
        self, buckets: _Buckets, descending: bool, max_lcp: int, budget: MemoryBudget
    ) -> None:
        self._text, self._repeats, self._firsts = buckets
        self._descending = descending
        self._cap = max_lcp
        self._budget = budget
        self._queue = PriorityQueue(budget)
        self._prefixes = _InducedLcp(int(self._firsts[-1]), budget)
        self._next_rank = 1
        self._last_position = 0
        self._after_seed = True

    def run(self, seeds: Suffixes) -> Iterator[tuple[Suffixes, np.ndarray]]:
        """Yield batches of seed and induced suffixes, each with a mask of the seeds."""
        for chunk in self._budget.parts(len(seeds.positions)):
            positions = seeds.positions[chunk].astype(np.int64)
            keys = self._bucket(positions, last=True) << 32 | _SEED | np.r_[chunk]
            entries = np.array([keys, positions << 32 | seeds.common[chunk]])
            self._queue.push(entries.take(keys.argsort(kind="stable"), axis=1))
        if not self._descending:
            # The empty suffix sorts before every bucket and induces the text's final run.
            self._pop(np.array([-1 << 32]), np.array([len(self._text) << 32]))
        n_popped = 0
        while (entries := self._queue.peek(3 * n_popped + 512)).size:
            batch, is_seed = self._pop(*entries)
            n_popped = len(is_seed)
            yield batch, is_seed

    def _bucket(self, positions: np.ndarray, last: bool = False) -> np.ndarray:
        """Return this pass's first (or `last`) bucket for the symbol at each position."""
        offsets = self._firsts[1:] if last != self._descending else self._firsts
        edges = offsets.take(self._text[positions]).astype(np.int64)
        return (self._firsts[-1] - edges if self._descending else edges) - last

    def _pop(self, keys: np.ndarray, values: np.ndarray) -> tuple[Suffixes, np.ndarray]:
        """Pop the entries that sort before every suffix they induce, and push those suffixes."""
        positions = values >> 32
        ranks = np.arange(self._next_rank, self._next_rank + len(keys))
        targets = self._bucket(positions - 1)
        induced = np.where(
            (targets > keys >> 32) & (positions > 0), targets << 32 | ranks, NO_KEY
        )
        count = np.count_nonzero(keys < np.minimum.accumulate(induced))
        self._queue.drop(count)
        batch = Suffixes(positions[:count], values[:count] & _LOW_MASK)
        is_seed = keys[:count] & _SEED > 0
        if self._cap:
            self._join_seeds(batch, is_seed)
        self._push_runs(batch, ranks[:count], induced[:count])
        self._next_rank += count
        return batch, is_seed

    def _push_runs(
        self, batch: Suffixes, ranks: np.ndarray, induced: np.ndarray
    ) -> None:
        """Push whole runs at once, to avoid needing one batch per repeated symbol."""
        inducing = np.flatnonzero(induced != NO_KEY)
        keys = induced[inducing]
        n_extra = self._repeats[batch.positions[inducing] - 1] - 1
        if len(long_runs := np.flatnonzero(n_extra)):
            depths = concat_ranges(np.ones_like(long_runs), n_extra[long_runs])
            keys = np.append(
                keys, np.repeat(keys[long_runs], n_extra[long_runs]) + (depths << 32)
            )
        keys.sort()
        inducers = (keys & _LOW_MASK) - ranks[0]
        depths = keys - induced[inducers] >> 32
        values = batch.positions[inducers] - depths - 1 << 32
        if self._cap:
            lcp = depths + self._prefixes.advance(ranks, batch.common, keys)
            values |= np.minimum(lcp, self._cap)
        self._queue.push(np.array([keys, values]))

    def _join_seeds(self, batch: Suffixes, is_seed: np.ndarray) -> None:
        """Compute LCPs directly where a seed follows an induced suffix (at most one run long)."""
        boundaries = np.flatnonzero(
            is_seed & ~np.concatenate([[self._after_seed], is_seed[:-1]])
        )
        prev = np.where(
            boundaries > 0, batch.positions[boundaries - 1], self._last_position
        )
        batch.common[boundaries] = _common_prefix_lengths(
            self._text, prev, batch.positions[boundaries], self._cap
        )
        self._after_seed, self._last_position = is_seed[-1], batch.positions[-1]


class _InducedLcp:
    """LCP values of induced suffixes (Fischer, "Inducing the LCP-Array").

    The LCP of adjacent suffixes in a bucket is their leading run length plus the LCP of their
    inducers, which is a range minimum over the LCPs popped between those. From earlier batches,
    only values smaller than all later ones can be a minimum, so they are kept in a monotonic stack
    whose size is bounded by the LCP cap.
    """

    def __init__(self, buckets: int, budget: MemoryBudget) -> None:
        self._last_inducer = budget.zeros(buckets, np.int32)
        self._ranks = np.empty(0, np.int64)
        self._minima = np.empty(0, np.int32)

    def advance(
        self, ranks: np.ndarray, lcp: np.ndarray, induced: np.ndarray
    ) -> np.ndarray:
        """Consume a popped batch; return the LCPs of its sorted `induced` keys minus run depth."""
        stack_size = len(self._ranks)
        values = np.concatenate([self._minima, lcp, [_LOW_MASK]], dtype=np.int32)
        buckets = induced >> 32
        inducers = induced & _LOW_MASK
        bucket_starts = np.flatnonzero(buckets != np.concatenate([[-1], buckets[:-1]]))
        prev_inducers = self._last_inducer[buckets[bucket_starts]]
        self._last_inducer[buckets[bucket_starts - 1]] = inducers[bucket_starts - 1]

        ranges = np.empty((len(induced), 2), np.int64)
        ranges[:, 1] = inducers + (stack_size + 1 - ranks[0])
        ranges[1:, 0] = ranges[:-1, 1]
        ranges[bucket_starts, 0] = self._ranks.searchsorted(prev_inducers, side="right")
        result = np.minimum.reduceat(values, ranges.ravel())[::2] + 1
        result[bucket_starts[prev_inducers == 0]] = 0

        retained = np.flatnonzero(
            values[:-1] < np.minimum.accumulate(values[::-1])[-2::-1]
        )
        self._ranks, self._minima = (
            np.concatenate([self._ranks, ranks])[retained],
            values[retained],
        )
        return result
