"""Solve the cutting-stock problem by column generation (Gilmore and Gomory, 1961).

The input is a histogram of sizes, so runtime depends on bin capacity rather than corpus size.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np

_TOLERANCE = 1e-7
# The LP is considered solved within this relative gap, or half a bin, of the lower bound.
_OPTIMALITY_GAP = 1e-4
_PIVOTS_PER_PRICING = 20


class Pattern(NamedTuple):
    """A packing pattern for ``repeats`` bins, with ``contents`` mapping item size to count."""

    contents: dict[int, int]
    repeats: int

    @property
    def load(self) -> int:
        """The total size of the items in one bin."""
        return sum(size * count for size, count in self.contents.items())


def price_columns(sizes: np.ndarray, prices: np.ndarray, capacity: int) -> np.ndarray:
    """Solve the unbounded knapsack; row i is the most valuable pattern containing ``sizes[i]``."""
    best_values = np.zeros(capacity + 1)
    patterns = np.zeros((capacity + 1, len(sizes)))
    for limit in range(sizes[0], capacity + 1):
        n_feasible = np.searchsorted(sizes, limit, side="right")
        gains = prices[:n_feasible] + best_values[limit - sizes[:n_feasible]]
        item = gains.argmax()
        if gains[item] > 0:
            best_values[limit] = gains[item]
            patterns[limit] = patterns[limit - sizes[item]]
            patterns[limit, item] += 1
    return patterns[capacity - sizes] + np.eye(len(sizes))


def _find_fullest_bin(
    sizes: np.ndarray, available: np.ndarray, capacity: int
) -> np.ndarray:
    """Return the fullest pattern containing the largest available item, preferring large items."""
    counts = np.zeros(len(sizes), np.int64)
    items = np.flatnonzero(available)
    counts[items[-1]] = 1
    free_space = int(capacity - sizes[items[-1]])
    candidates = np.repeat(
        items, np.minimum(available - counts, free_space // sizes)[items]
    )
    # Bit n of reachable[i] is set if a subset of the first i candidates has total size n.
    reachable = [1]
    for size in sizes[candidates].tolist():
        reachable.append(
            (reachable[-1] | reachable[-1] << size) & (2 << free_space) - 1
        )
    load = reachable.pop().bit_length() - 1
    for item, size in zip(
        candidates[::-1], sizes[candidates[::-1]].tolist(), strict=True
    ):
        if reachable.pop() << size >> load & 1:
            counts[item] += 1
            load -= size
    return counts


def _build_initial_basis(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Build a greedy basis; each pattern exhausts one size, ensuring linear independence."""
    basis = np.zeros((len(sizes), len(sizes)))
    repeats = np.zeros(len(sizes))
    remaining = demand.copy()
    is_active = np.ones(len(sizes), bool)
    for row in range(len(sizes)):
        basis[row] = _find_fullest_bin(
            sizes, is_active * np.maximum(remaining, 1).astype(np.int64), capacity
        )
        items = np.flatnonzero(basis[row])
        ratios = remaining[items] / basis[row, items]
        repeats[row], is_active[items[ratios.argmin()]] = ratios.min(), False
        remaining = np.maximum(remaining - repeats[row] * basis[row], 0)
    return basis, repeats


def solve_relaxation(
    sizes: np.ndarray, demand: np.ndarray, capacity: int, max_pricing_rounds: int = 100
) -> tuple[np.ndarray, np.ndarray]:
    """Solve the bin-minimizing LP relaxation, returning patterns as rows and fractional repeats.

    Uses the revised simplex method. Dual prices feed the knapsack subproblem, whose patterns enter
    the basis by the steepest-edge rule while their value exceeds one bin. Every iterate meets the
    demand, so stopping at ``max_pricing_rounds`` may add padding but never drops an item.
    """
    # Perturb the demand to avoid degenerate ties that could make the simplex method cycle.
    perturbed_demand = demand * (
        1 + _TOLERANCE * np.random.default_rng(0).random(len(sizes))
    )
    basis, repeats = _build_initial_basis(sizes, perturbed_demand, capacity)
    inverse = np.linalg.inv(basis.T)
    lower_bound = sizes @ demand / capacity
    for _ in range(max_pricing_rounds):
        prices = inverse.sum(axis=0)
        columns = price_columns(sizes, prices, capacity)
        values = columns @ prices
        # Scaling the prices down to dual feasibility gives a lower bound (Farley, 1990).
        lower_bound = max(lower_bound, repeats.sum() / values.max())
        if repeats.sum() - lower_bound <= max(_OPTIMALITY_GAP * lower_bound, 0.5):
            break
        columns = columns[values > 1 + _TOLERANCE]
        tableau = np.hstack([inverse, inverse @ columns.T])
        inverse, directions = np.hsplit(tableau, [len(sizes)])
        for _ in range(_PIVOTS_PER_PRICING):
            edge_norms = np.sqrt(1 + np.einsum("ij,ij->j", directions, directions))
            slopes = (directions.sum(axis=0) - 1) / edge_norms
            if slopes.max() <= _TOLERANCE:
                break
            direction = directions[:, slopes.argmax()].copy()
            eligible_rows = np.flatnonzero(direction > _TOLERANCE)
            leaving = eligible_rows[
                (repeats[eligible_rows] / direction[eligible_rows]).argmin()
            ]
            step_size = repeats[leaving] / direction[leaving]
            pivot_row = tableau[leaving] / direction[leaving]
            nonzero_rows = np.flatnonzero(np.abs(direction) > _TOLERANCE**2)
            tableau[nonzero_rows] -= direction[nonzero_rows, None] * pivot_row
            repeats = np.maximum(repeats - step_size * direction, 0)
            tableau[leaving], repeats[leaving] = pivot_row, step_size
            basis[leaving] = columns[slopes.argmax()]
    return basis.astype(np.int64), repeats


def _max_repeats(counts: np.ndarray, remaining: np.ndarray) -> int:
    return int((remaining[counts > 0] // counts[counts > 0]).min())


def _generate_greedy_patterns(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> Iterator[tuple[np.ndarray, int]]:
    remaining = demand.copy()
    for counts, repeats in zip(*solve_relaxation(sizes, demand, capacity), strict=True):
        n_bins = min(int(repeats + _OPTIMALITY_GAP), _max_repeats(counts, remaining))
        remaining -= n_bins * counts
        yield counts, n_bins
    while remaining.any():
        counts = _find_fullest_bin(sizes, remaining, capacity)
        n_bins = _max_repeats(counts, remaining)
        remaining -= n_bins * counts
        yield counts, n_bins


def plan_bins(histogram: Mapping[int, int], capacity: int) -> list[Pattern]:
    """Return patterns with exactly one slot per item; ``histogram`` maps size to item count.

    The LP's fractional repeats are rounded down. The remaining items, less than one bin per
    pattern, are packed greedily into additional bins.
    """
    if not histogram:
        return []
    sizes, demand = np.array(sorted(histogram.items())).T
    return [
        Pattern(
            {int(sizes[item]): int(counts[item]) for item in counts.nonzero()[0]},
            n_bins,
        )
        for counts, n_bins in _generate_greedy_patterns(sizes, demand, capacity)
        if n_bins
    ]
