"""Bin packing with linear grouping over a length histogram.

Sequences with the same layout are represented as one pattern with a count, so time and memory depend on the
capacity and the number of groups rather than on the number of pieces.
"""

from bisect import bisect_left, insort
from collections import Counter, defaultdict, deque
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np

GROUPS = 256

# Candidate thresholds, as fractions of capacity, above which a piece counts as large. A higher one leaves more small
# pieces to fill the space wasted by rounding, while a lower one lets the linear program optimise more of the problem.
LARGE_PIECE_FRACTIONS = (1 / 3, 1 / 5)

# The LP solver stops once it is provably within this relative gap of the optimum, or at the iteration limit.
_OPTIMALITY_GAP = 1e-4
_MAX_ROUNDS = 400
_EPSILON = 1e-9


class Pattern(NamedTuple):
    """A layout shared by `count` sequences, with `runs` of (length, repeats) and `free` unused tokens in each."""

    free: int
    runs: tuple[tuple[int, int], ...]
    count: int

    def plus(self, length: int, repeats: int, count: int) -> "Pattern":
        """Return a pattern for `count` of these sequences with `repeats` pieces of `length` appended."""
        return Pattern(
            self.free - length * repeats, (*self.runs, (length, repeats)), count
        )


def _take_pieces(pieces: deque, limit: int) -> Iterator[tuple[int, int]]:
    """Pop up to `limit` pieces from the front of a queue of (length, count) pairs."""
    while limit and pieces:
        length, count = pieces.popleft()
        if count > limit:
            pieces.appendleft((length, count - limit))
        yield length, min(count, limit)
        limit -= min(count, limit)


def build_linear_groups(
    large_pieces: Mapping[int, int], groups: int
) -> dict[int, deque]:
    """Split the pieces, longest first, into groups of equal cardinality, keyed by each group's maximum length."""
    pieces = deque(sorted(large_pieces.items(), reverse=True))
    cardinality = -(-sum(large_pieces.values()) // groups)
    queues_by_size = defaultdict(deque)
    while pieces:
        queues_by_size[pieces[0][0]].extend(_take_pieces(pieces, cardinality))
    return dict(queues_by_size)


def _solve_knapsack(
    sizes: np.ndarray, dual_prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Solve an unbounded knapsack and return, for each size, the highest-value configuration that contains it."""
    best_value = np.zeros(capacity + 1)
    best_item = np.full(capacity + 1, -1)
    step = sizes.min()
    for start in range(step, capacity - step + 1, step):
        capacities = np.arange(start, start + step)
        remaining = capacities[:, None] - sizes
        candidate_values = np.where(
            remaining >= 0, dual_prices + best_value[np.maximum(remaining, 0)], 0
        )
        best_value[capacities] = np.maximum(candidate_values.max(axis=1), 0)
        best_item[capacities] = np.where(
            best_value[capacities] > 0, candidate_values.argmax(axis=1), -1
        )
    configurations = np.eye(len(sizes))
    capacities = capacity - sizes
    while (active_rows := np.flatnonzero(best_item[capacities] >= 0)).size:
        items = best_item[capacities[active_rows]]
        configurations[active_rows, items] += 1
        capacities[active_rows] -= sizes[items]
    return configurations


def solve_cutting_stock_lp(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Solve the cutting stock LP relaxation using the revised simplex method with column generation.

    Return the configurations (rows of piece counts per size) and the fractional usage of each that meets the demand
    with the fewest sequences.
    """
    basis = np.diag(capacity // sizes).astype(float)
    inverse = np.diag(1 / np.diag(basis))
    # Perturb the demand slightly, since equal demands cause many degenerate pivots.
    usage = inverse @ (demand + np.random.default_rng(0).uniform(0, 1e-3, len(sizes)))
    for _ in range(_MAX_ROUNDS):
        dual_prices = inverse.sum(axis=0)
        candidates = _solve_knapsack(sizes, dual_prices, capacity)
        if (candidates @ dual_prices).max() <= 1 + _OPTIMALITY_GAP:
            break
        for _ in sizes:
            values = candidates @ inverse.sum(axis=0)
            if values.max() <= 1 + _OPTIMALITY_GAP:
                break
            entering = candidates[values.argmax()]
            direction = inverse @ entering
            leaving = np.where(
                direction > _EPSILON, usage / np.maximum(direction, _EPSILON), np.inf
            ).argmin()
            pivot_row = inverse[leaving] / direction[leaving]
            step_size = usage[leaving] / direction[leaving]
            inverse -= np.outer(direction, pivot_row)
            usage = np.maximum(usage - step_size * direction, 0)
            basis[leaving], inverse[leaving], usage[leaving] = (
                entering,
                pivot_row,
                step_size,
            )
    return basis.astype(np.int64), usage


def _round_lp_solution(
    configurations: np.ndarray, usage: np.ndarray, demand: np.ndarray
) -> np.ndarray:
    """Round the usage down, then round up fractional parts above 0.5, largest first, while demand remains."""
    rounded_usage = np.zeros(len(usage), np.int64)
    remaining = demand.copy()
    for increments in (np.floor(usage), usage % 1 > 0.5):
        for i in np.argsort(-(usage % 1), kind="stable"):
            required = configurations[i]
            count = min(
                int(increments[i]),
                (remaining[required > 0] // required[required > 0]).min(),
            )
            rounded_usage[i] += count
            remaining -= count * required
    return rounded_usage


def _pack_groups(queues_by_size: dict[int, deque], capacity: int) -> Iterator[Pattern]:
    """Pack the rounded sizes, then fill the slots with actual pieces, removing them from their queues."""
    sizes = np.array(list(queues_by_size))
    demand = np.array(
        [sum(count for _, count in pieces) for pieces in queues_by_size.values()]
    )
    configurations, usage = solve_cutting_stock_lp(sizes, demand, capacity)
    for configuration, count in zip(
        configurations, _round_lp_solution(configurations, usage, demand)
    ):
        patterns = [Pattern(capacity, (), int(count))]
        for size in np.repeat(sizes, configuration):
            patterns = [
                pattern.plus(length, 1, num_pieces)
                for pattern in patterns
                for length, num_pieces in _take_pieces(
                    queues_by_size[size], pattern.count
                )
            ]
        yield from patterns


def best_fit_decreasing(
    patterns: list[Pattern], pieces: Mapping[int, int], capacity: int
) -> list[Pattern]:
    """Add each piece, longest first, to the fullest sequence it fits in, or to a new sequence if there is none."""
    patterns = sorted(patterns)
    for length, remaining in sorted(pieces.items(), reverse=True):
        while remaining:
            index = bisect_left(patterns, (length,))
            best_fit = (
                patterns.pop(index)
                if index < len(patterns)
                else Pattern(capacity, (), remaining)
            )
            repeats = min(best_fit.free // length, remaining)
            count = min(best_fit.count, remaining // repeats)
            insort(patterns, best_fit.plus(length, repeats, count))
            if best_fit.runs and count < best_fit.count:
                insort(patterns, best_fit._replace(count=best_fit.count - count))
            remaining -= repeats * count
    return patterns


def _build_plan(
    histogram: Mapping[int, int], capacity: int, groups: int, large_fraction: float
) -> list[Pattern]:
    large_pieces = {
        length: count
        for length, count in histogram.items()
        if capacity * large_fraction < length < capacity
    }
    queues_by_size = build_linear_groups(large_pieces, groups)
    patterns = list(_pack_groups(queues_by_size, capacity)) if queues_by_size else []
    remaining_pieces = Counter(
        {
            length: count
            for length, count in histogram.items()
            if length not in large_pieces
        }
    )
    for unassigned in queues_by_size.values():
        for length, count in unassigned:
            remaining_pieces[length] += count
    return best_fit_decreasing(patterns, remaining_pieces, capacity)


def _repack_partial_sequences(patterns: list[Pattern], capacity: int) -> list[Pattern]:
    """Repack all partially filled sequences with best-fit decreasing, using the actual piece lengths."""
    pieces = Counter()
    for pattern in patterns:
        for length, repeats in pattern.runs if pattern.free else ():
            pieces[length] += repeats * pattern.count
    return best_fit_decreasing(
        [pattern for pattern in patterns if not pattern.free], pieces, capacity
    )


def sequences_in(patterns: list[Pattern]) -> int:
    """Return the number of sequences in a plan."""
    return sum(pattern.count for pattern in patterns)


def plan_sequences(
    histogram: Mapping[int, int], capacity: int, groups: int = GROUPS
) -> list[Pattern]:
    """Pack exactly the pieces in a length-to-count histogram and return the plan found with the fewest sequences."""
    plans = [
        _build_plan(histogram, capacity, groups, fraction)
        for fraction in LARGE_PIECE_FRACTIONS
    ]
    return min(
        [*plans, *(_repack_partial_sequences(plan, capacity) for plan in plans)],
        key=sequences_in,
    )
