"""Solve the cutting-stock problem by column generation (Gilmore and Gomory, 1961).

A pattern specifies how many pieces of each width are packed into one sequence. A linear program
(LP) chooses how often to use each pattern; its dual prices feed a knapsack subproblem that
generates better patterns. Runtime depends on the capacity and the number of widths, not on the
number of pieces.
"""

from collections import Counter
from dataclasses import dataclass

import numpy as np

_TOLERANCE = 1e-9
# Stop once the LP is provably within this relative gap, or half a sequence, of its optimum.
_OPTIMALITY_GAP = 5e-4
_MAX_PRICING_ROUNDS = 100
_PIVOTS_PER_WIDTH = 8
_CANDIDATES_PER_WIDTH = 8
_DUAL_SMOOTHING = 0.9


@dataclass(frozen=True)
class CuttingPlan:
    """A cutting-stock solution: patterns and their repeat counts.

    Pattern ``p`` has ``patterns[p, w]`` slots of width ``widths[w]`` and is used ``repeats[p]``
    times. The plan has exactly one slot per piece, of the smallest width that fits the piece.
    """

    widths: np.ndarray
    patterns: np.ndarray
    repeats: np.ndarray

    @property
    def sequences(self) -> int:
        """The total number of sequences in the plan."""
        return int(self.repeats.sum())


def plan_cutting(histogram: np.ndarray, max_widths: int) -> CuttingPlan:
    """Pack ``histogram[n]`` pieces of length ``n`` into sequences of size ``len(histogram) - 1``."""
    capacity = len(histogram) - 1
    widths, demands = compute_width_classes(histogram, max_widths)
    if not len(widths):
        return CuttingPlan(widths, np.zeros((0, 0), np.int64), demands)
    patterns, usage = solve_relaxation(widths, demands, capacity)
    solution = _round_to_integer_solution(patterns, usage, widths, demands, capacity)
    return CuttingPlan(
        widths, np.array(list(solution)), np.array(list(solution.values()))
    )


def compute_width_classes(
    histogram: np.ndarray, max_widths: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return at most ``max_widths`` ascending widths and their demands.

    Repeatedly merges a width into the next larger one, choosing the merge that adds least padding.
    """
    widths = np.flatnonzero(histogram)
    demands = histogram[widths]
    while len(widths) > max_widths:
        merge_idx = np.argmin(demands[:-1] * np.diff(widths))
        demands[merge_idx + 1] += demands[merge_idx]
        widths = np.delete(widths, merge_idx)
        demands = np.delete(demands, merge_idx)
    return widths, demands


def solve_relaxation(
    widths: np.ndarray, demands: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Solve the LP relaxation by revised simplex, returning patterns and their fractional usage."""
    basis = np.diag(capacity // widths)
    inverse = np.diag(1 / basis.diagonal())
    # Perturb the demands to break ties in the ratio test and prevent cycling.
    perturbed_demands = demands + np.random.default_rng(0).uniform(
        1e-5, 1e-4, len(widths)
    )
    usage = inverse @ perturbed_demands
    lower_bound = widths @ demands / capacity
    # Warm-start near the optimum with the patterns from a greedy packing.
    candidates = np.array(list(_fill_greedily(widths, demands, capacity)), float)
    for _ in range(_MAX_PRICING_ROUNDS):
        for _ in range(_PIVOTS_PER_WIDTH * len(widths)):
            pattern_values = candidates @ inverse.sum(axis=0)
            if pattern_values.max() <= 1 + _TOLERANCE:
                break
            _pivot(basis, inverse, usage, candidates[pattern_values.argmax()])
        # One Newton step corrects the numerical error that pivoting accumulates in the inverse.
        inverse = 2 * inverse - inverse @ basis.T @ inverse
        usage = np.maximum(inverse @ perturbed_demands, 0)

        prices = inverse.sum(axis=0)
        new_patterns = price_patterns(widths, prices, capacity)
        lower_bound = max(
            lower_bound, usage.sum() / max(1, (new_patterns @ prices).max())
        )
        if usage.sum() - lower_bound <= max(_OPTIMALITY_GAP * lower_bound, 0.5):
            break
        # Dual prices oscillate. Smoothing them towards the widths yields patterns that stay useful.
        smoothed_prices = (
            _DUAL_SMOOTHING * widths / capacity + (1 - _DUAL_SMOOTHING) * prices
        )
        recent_patterns = candidates[-_CANDIDATES_PER_WIDTH * len(widths) :]
        candidates = np.vstack(
            [
                recent_patterns,
                new_patterns,
                price_patterns(widths, smoothed_prices, capacity),
            ]
        )
    return basis, usage


def _pivot(
    basis: np.ndarray, inverse: np.ndarray, usage: np.ndarray, pattern: np.ndarray
) -> None:
    """Pivot ``pattern`` into the basis in place, choosing the leaving pattern by the ratio test."""
    direction = inverse @ pattern
    eligible = np.flatnonzero(direction > 1e-7)
    leaving = eligible[np.argmin(usage[eligible] / direction[eligible])]
    step = usage[leaving] / direction[leaving]
    pivot_row = inverse[leaving] / direction[leaving]
    usage -= step * direction
    inverse -= np.outer(direction, pivot_row)
    basis[leaving], usage[leaving], inverse[leaving] = pattern, step, pivot_row


def price_patterns(widths: np.ndarray, prices: np.ndarray, capacity: int) -> np.ndarray:
    """Solve an unbounded knapsack to find, for each width, the best pattern containing it."""
    best_values = np.zeros(capacity + 1)
    last_piece = np.full(capacity + 1, -1)
    for piece, (size, value) in enumerate(zip(widths.tolist(), prices.tolist())):
        if value <= best_values[size] + _TOLERANCE:
            continue
        # Binary decomposition: trying 1, 2, 4, ... copies in turn covers every possible count.
        while size <= capacity:
            new_values = best_values[:-size] + value
            is_better = new_values > best_values[size:] + _TOLERANCE
            best_values[size:][is_better], last_piece[size:][is_better] = (
                new_values[is_better],
                piece,
            )
            size, value = 2 * size, 2 * value

    patterns = np.eye(len(widths), dtype=np.int64)
    free_capacity = capacity - widths
    while len(unfinished := np.flatnonzero(last_piece[free_capacity] >= 0)):
        pieces = last_piece[free_capacity[unfinished]]
        patterns[unfinished, pieces] += 1
        free_capacity[unfinished] -= widths[pieces]
    return patterns


def _round_to_integer_solution(
    patterns: np.ndarray,
    usage: np.ndarray,
    widths: np.ndarray,
    demands: np.ndarray,
    capacity: int,
) -> Counter:
    """Round pattern usage to integer counts, then pack the remaining demand greedily."""
    solution, remaining = Counter(), demands.copy()
    for pattern, fractional_usage in zip(patterns, usage):
        if repeats := min(
            int(fractional_usage + 0.01), _max_pattern_repeats(pattern, remaining)
        ):
            solution[tuple(pattern.tolist())] += repeats
            remaining -= repeats * pattern
    return solution + _fill_greedily(widths, remaining, capacity)


def _max_pattern_repeats(pattern: np.ndarray, remaining: np.ndarray) -> int:
    in_pattern = pattern > 0
    return int((remaining[in_pattern] // pattern[in_pattern]).min())


def _fill_greedily(widths: np.ndarray, demands: np.ndarray, capacity: int) -> Counter:
    solution, remaining = Counter(), demands.copy()
    while remaining.any():
        pattern = _find_best_fit_pattern(widths, remaining, capacity)
        solution[tuple(pattern.tolist())] = repeats = _max_pattern_repeats(
            pattern, remaining
        )
        remaining -= repeats * pattern
    return solution


def _find_best_fit_pattern(
    widths: np.ndarray, remaining: np.ndarray, capacity: int
) -> np.ndarray:
    """Build a pattern from the longest remaining piece and the best-fitting subset of the rest."""
    available = np.minimum(remaining, capacity // widths)
    longest, *other_pieces = np.repeat(np.arange(len(widths)), available)[::-1].tolist()
    sizes = widths.tolist()
    free_capacity = capacity - sizes[longest]
    # Subset-sum bitsets: bit n of sums[i] is set if a subset of other_pieces[:i] has total size n.
    sums = [1]
    for piece in other_pieces:
        if sums[-1] >> free_capacity:
            break
        sums.append((sums[-1] | sums[-1] << sizes[piece]) & ((2 << free_capacity) - 1))
    pieces = [longest]
    target_sum = sums[-1].bit_length() - 1
    for piece, previous_sums in reversed(list(zip(other_pieces, sums[:-1]))):
        if not previous_sums >> target_sum & 1:
            pieces.append(piece)
            target_sum -= sizes[piece]
    return np.bincount(pieces, minlength=len(widths))
