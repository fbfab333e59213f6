"""Bin packing over a histogram of lengths, using the configuration linear program (LP).

A *configuration* is a multiset of lengths that fits in one sequence. The LP minimizes the total,
possibly fractional, count of configurations needed to cover the demand for every length (Gilmore
and Gomory). Its size and the solver's cost depend on the capacity, not on the number of items.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter, defaultdict
from collections.abc import Mapping

import numpy as np

# (length, number of copies) pairs, in the order they appear in a sequence.
Configuration = tuple[tuple[int, int], ...]

_PRICE_SCALE = 1 << 30
_PRICING_ITERATIONS = 6000
_TOLERANCE = 1e-9


def plan_packing(
    histogram: Mapping[int, int], capacity: int
) -> dict[Configuration, int]:
    """Return sequence counts per configuration that pack exactly the items in `histogram`."""
    if not all(1 <= length <= capacity for length in histogram):
        raise ValueError(f"every length must be from 1 to {capacity}")
    lp_solution = solve_relaxation(histogram, capacity)
    plans = [
        _round_solution(lp_solution, histogram, capacity, threshold)
        for threshold in (1.0, 0.5, 0.2)
    ]
    return min(plans, key=lambda plan: sum(plan.values()))


def solve_relaxation(
    histogram: Mapping[int, int], capacity: int
) -> dict[Configuration, float]:
    """Solve the LP relaxation by multiplicative weights (Young; Fleischer's round robin).

    The demand is covered several times over, and the result scaled down. A length's price is its
    size times a weight that decays exponentially with its coverage. In each pass, every
    under-covered length, longest first, is packed with the items that the knapsack solver selects
    for the remaining capacity.
    """
    sizes = np.array(sorted(histogram), np.int64)
    demand = np.array([histogram[size] for size in sizes.tolist()], float)
    num_passes = int(np.clip(_PRICING_ITERATIONS // max(len(sizes), 1), 2, 100))
    decay_rate = 0.2 / np.sqrt(num_passes)
    coverage = np.zeros(len(sizes))
    prices = sizes * _PRICE_SCALE
    lp_solution = defaultdict(float)
    for target in range(1, num_passes + 1):
        for index in reversed(range(len(sizes))):
            while coverage[index] < target - _TOLERANCE:
                half_unit_price = prices[index] / sizes[index] / 2
                selected = solve_knapsack(
                    sizes, prices, capacity - sizes[index], half_unit_price
                )
                items, copies = np.array(
                    sorted(Counter([index, *selected]).items())[::-1]
                ).T
                coverage_caps = np.where(
                    items == index, target, np.minimum(coverage[items] + 1, num_passes)
                )
                step = np.min(
                    (coverage_caps - coverage[items]) * demand[items] / copies
                )
                lp_solution[tuple(zip(sizes[items].tolist(), copies.tolist()))] += (
                    step / num_passes
                )
                coverage[items] += step * copies / demand[items]
                weights = np.exp(-decay_rate * coverage[items]) * (
                    coverage[items] < num_passes - _TOLERANCE
                )
                prices[items] = sizes[items] * np.round(_PRICE_SCALE * weights)
    return dict(lp_solution)


def solve_knapsack(
    sizes: np.ndarray, prices: np.ndarray, capacity: int, tolerance: float = 0
) -> list[int]:
    """Solve the unbounded knapsack by dynamic programming (DP), returning selected item indices.

    `sizes` must be ascending and `prices` must be integers. A solution is any one item plus the DP
    optimum for the remaining capacity, so items larger than half the capacity need not be added to
    the DP table. The others are added in descending order of unit price. An item is pruned if the
    table already matches its value at its size, or if its upper bound (filling the remaining
    capacity at the highest unit price) beats the best solution by no more than `tolerance`.
    """
    items = np.flatnonzero(
        prices[: np.searchsorted(sizes, capacity, side="right")] > 0
    )[::-1]
    if not len(items):
        return []
    values = prices[items]
    residuals = capacity - sizes[items]
    density = values / sizes[items]
    upper_bounds = values + residuals * density.max() - tolerance
    dp = np.zeros(capacity + 1, np.int64)
    added_items = []
    totals = values
    candidates = np.flatnonzero(
        (2 * residuals >= capacity) & (upper_bounds > totals.max())
    )
    while len(candidates):
        added_items.append(int(items[candidates[density[candidates].argmax()]]))
        size = int(sizes[added_items[-1]])
        price = int(prices[added_items[-1]])
        while size <= capacity:
            np.maximum(dp[size:], dp[:-size] + price, out=dp[size:])
            size, price = 2 * size, 2 * price
        totals = values + dp[residuals]
        candidates = candidates[upper_bounds[candidates] > totals.max()]
        candidates = candidates[
            values[candidates] > dp[capacity - residuals[candidates]]
        ]

    selected = [int(items[totals.argmax()])]
    capacity -= sizes[selected[0]]
    for item in added_items:
        while (
            sizes[item] <= capacity
            and dp[capacity] == dp[capacity - sizes[item]] + prices[item]
        ):
            selected.append(item)
            capacity -= sizes[item]
    return selected


def _round_solution(
    lp_solution: Mapping[Configuration, float],
    histogram: Mapping[int, int],
    capacity: int,
    threshold: float,
) -> dict[Configuration, int]:
    """Round the LP solution to an integer packing plan.

    Counts are rounded down, then fractional parts of at least `threshold` are rounded up while
    enough items remain. Leftover items are packed by best-fit decreasing.
    """
    remaining = dict(histogram)
    bins = _OpenBins(capacity)
    floor_counts = {
        config: int(lp_count + _TOLERANCE) for config, lp_count in lp_solution.items()
    }
    fractions = {
        config: lp_count - floor_counts[config]
        for config, lp_count in lp_solution.items()
    }
    to_round_up = sorted(
        (config for config in fractions if fractions[config] >= threshold),
        key=fractions.get,
        reverse=True,
    )
    for configuration, target_count in [
        *floor_counts.items(),
        *dict.fromkeys(to_round_up, 1).items(),
    ]:
        count = min(
            target_count,
            *(remaining[length] // copies for length, copies in configuration),
        )
        bins.add(configuration, count)
        for length, copies in configuration:
            remaining[length] -= count * copies
    for length in sorted(remaining, reverse=True):
        bins.best_fit(length, remaining[length])
    return bins.plan()


class _OpenBins:
    """Groups of sequences with the same configuration, sorted by remaining capacity."""

    def __init__(self, capacity: int) -> None:
        self._capacity = capacity
        self._groups: list[tuple[int, Configuration, int]] = []

    def add(self, configuration: Configuration, count: int) -> None:
        """Add `count` sequences of one configuration."""
        if count and configuration:
            free_space = self._capacity - sum(
                length * copies for length, copies in configuration
            )
            insort(self._groups, (free_space, configuration, count))

    def best_fit(self, length: int, num_items: int) -> None:
        """Pack each item into the fullest sequence it fits in, opening a new one if needed."""
        while num_items:
            index = bisect_left(self._groups, (length,))
            empty_bins = (self._capacity, (), num_items)
            free_space, configuration, count = (
                self._groups.pop(index) if index < len(self._groups) else empty_bins
            )
            copies = min(free_space // length, num_items)
            num_filled = min(count, num_items // copies)
            self.add((*configuration, (length, copies)), num_filled)
            self.add(configuration, count - num_filled)
            num_items -= num_filled * copies

    def plan(self) -> dict[Configuration, int]:
        """Return the number of sequences by configuration."""
        counts = Counter()
        for _, configuration, count in self._groups:
            counts[configuration] += count
        return dict(counts)
