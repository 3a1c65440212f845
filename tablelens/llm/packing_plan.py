"""Plan the bin packing of chunks into sequences from a histogram of chunk lengths.

A *pattern* is a tuple of lengths that fit in one sequence. The configuration linear program finds
how often to use each pattern to cover all chunks with the fewest sequences. It has one constraint
per length, so planning cost depends on the capacity and not on the size of the corpus.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Mapping

import numpy as np

Pattern = tuple[int, ...]

# Step size and number of phases for each run. Coarse runs only warm-start the last run's prices.
_SCHEDULE = ((0.1, 40), (0.03, 40), (0.01, 40), (0.003, 120))

# Prune a length once its price per token falls below this fraction of the best pattern's, since it
# then only fills gaps.
_TOLERANCE = 1e-3


def plan_sequences(histogram: Mapping[int, int], capacity: int) -> Counter[Pattern]:
    """Return the number of sequences per pattern that pack exactly the chunks in ``histogram``."""
    if any(not 0 < length <= capacity for length in histogram):
        raise ValueError(f"Lengths must be between 1 and {capacity}")
    if not histogram:
        return Counter()
    return round_solution(solve_relaxation(histogram, capacity), histogram, capacity)


def solve_relaxation(
    histogram: Mapping[int, int], capacity: int
) -> dict[Pattern, float]:
    """Find a near-optimal solution to the LP relaxation using multiplicative weights.

    Every length has a dual price. Each phase prices all patterns with one knapsack table and uses
    those whose value is close to the best. Using a pattern multiplies the price of each of its
    lengths by a factor that decreases with the fraction of that length's chunks it covers.
    Under-covered lengths become relatively expensive and are selected next, until all are covered
    at the same rate.
    """
    lengths = sorted(histogram, reverse=True)
    prices = [float(length in histogram) * length for length in range(capacity + 1)]
    for step, n_phases in _SCHEDULE:
        usage: Counter[Pattern] = Counter()
        for _ in range(n_phases):
            best_values, best_patterns = _solve_knapsack(prices)
            threshold = (1 - step) * best_values[capacity]
            for length in lengths:
                pattern = (length, *best_patterns[capacity - length])
                while (
                    all(values := [prices[size] for size in pattern])
                    and sum(values) > threshold
                ):
                    amount = min(
                        histogram[size] / pattern.count(size) for size in set(pattern)
                    )
                    usage[tuple(sorted(pattern, reverse=True))] += amount
                    for size in pattern:
                        prices[size] *= math.exp(-step * amount / histogram[size])
                        if prices[size] < _TOLERANCE * threshold * size / capacity:
                            prices[size] = 0.0
    covered_value = sum(
        amount * sum(prices[size] for size in sizes) for sizes, amount in usage.items()
    )
    coverage = covered_value / sum(
        prices[length] * histogram[length] for length in lengths
    )
    return {pattern: amount / coverage for pattern, amount in usage.items()}


def _solve_knapsack(prices: list[float]) -> tuple[np.ndarray, list[Pattern]]:
    """Solve the unbounded knapsack, returning the best value and pattern for every capacity."""
    price_array = np.array(prices)
    best_values = np.zeros(len(prices))
    patterns = [()]
    for capacity in range(1, len(prices)):
        candidate_values = best_values[:capacity] + price_array[capacity:0:-1]
        rest = int(candidate_values.argmax())
        best_values[capacity] = candidate_values[rest]
        patterns.append(
            (capacity - rest, *patterns[rest])
            if prices[capacity - rest]
            else patterns[rest]
        )
    return best_values, patterns


def round_solution(
    usage: Mapping[Pattern, float], histogram: Mapping[int, int], capacity: int
) -> Counter[Pattern]:
    """Round fractional pattern ``usage`` to integer sequence counts.

    Counts are rounded down first, then up while enough chunks remain. The few leftover chunks are
    packed with best-fit decreasing.
    """
    ranked_patterns = sorted(usage, key=usage.get, reverse=True)
    remaining, plan = Counter(histogram), Counter()
    for round_fn in (math.floor, math.ceil):
        for pattern in ranked_patterns:
            max_count = min(
                remaining[size] // pattern.count(size) for size in set(pattern)
            )
            if n := min(round_fn(usage[pattern]) - plan[pattern], max_count):
                plan[pattern] += n
                for size in pattern:
                    remaining[size] -= n
    return _pack_best_fit(plan, remaining, capacity)


def _pack_best_fit(
    partial_plan: Counter[Pattern], remaining: Counter[int], capacity: int
) -> Counter[Pattern]:
    """Add each ``remaining`` chunk, longest first, to the fullest sequence that can fit it."""
    sequences = sorted(
        (capacity - sum(pattern), pattern, n) for pattern, n in partial_plan.items()
    )
    for length, n_remaining in sorted(remaining.items(), reverse=True):
        while n_remaining:
            index = bisect_left(sequences, (length,))
            free_space, pattern, n_open = (
                sequences.pop(index) if index < len(sequences) else (capacity, (), 0)
            )
            per_sequence = min(free_space // length, n_remaining)
            n = min(n_remaining // per_sequence, n_open or n_remaining)
            insort(
                sequences,
                (
                    free_space - per_sequence * length,
                    pattern + (length,) * per_sequence,
                    n,
                ),
            )
            if n_open > n:
                insort(sequences, (free_space, pattern, n_open - n))
            n_remaining -= n * per_sequence
    plan: Counter[Pattern] = Counter()
    for _, pattern, n in sequences:
        plan[pattern] += n
    return plan
