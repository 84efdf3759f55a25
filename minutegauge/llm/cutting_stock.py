"""Sequence packing as a cutting-stock problem, solved by column generation.

See Gilmore and Gomory, "A linear programming approach to the cutting-stock problem", 1961. The
input is a histogram of lengths, so the running time is independent of the corpus size.
"""

from collections import Counter
from dataclasses import dataclass

import numpy as np

# Stop once the objective is within this fraction of the dual bound, or within one sequence of it.
_OPTIMALITY_GAP = 1e-3
_TOLERANCE = 1e-9


@dataclass(frozen=True)
class Pattern:
    """A packing pattern used for `repeats` sequences.

    Each sequence has `counts[length]` slots for items of up to that length.
    """

    counts: dict[int, int]
    repeats: int


def bucket_lengths(histogram: dict[int, int], max_buckets: int) -> dict[int, int]:
    """Round lengths up into at most `max_buckets` buckets, merging greedily to limit padding."""
    lengths = np.array(sorted(histogram), np.int64)
    counts = np.array([histogram[length] for length in lengths], np.int64)
    while len(lengths) > max_buckets:
        merge_index = np.argmin(counts[:-1] * np.diff(lengths))
        counts[merge_index + 1] += counts[merge_index]
        lengths, counts = np.delete(lengths, merge_index), np.delete(
            counts, merge_index
        )
    return dict(zip(lengths.tolist(), counts.tolist()))


def solve_cutting_stock(histogram: dict[int, int], capacity: int) -> list[Pattern]:
    """Return a small set of patterns that fit `capacity` and provide exactly one slot per item.

    The LP solution is rounded down, leaving less than one sequence of residual demand per
    pattern. The remaining items are packed with first-fit decreasing.
    """
    if not histogram:
        return []
    lengths = np.array(sorted(histogram))
    demand = np.array([histogram[length] for length in lengths], np.int64)
    columns, solution = solve_lp_relaxation(lengths, demand, capacity)
    patterns = []
    for column, fractional_repeats in zip(columns.T, solution):
        nonzero = np.flatnonzero(column)
        repeats = int(
            min(fractional_repeats + 1e-6, (demand[nonzero] // column[nonzero]).min())
        )
        if repeats > 0:
            demand -= column * repeats
            counts = dict(zip(lengths[nonzero].tolist(), column[nonzero].tolist()))
            patterns.append(Pattern(counts, repeats))
    return patterns + _first_fit(lengths, demand, capacity)


def solve_lp_relaxation(
    lengths: np.ndarray, demand: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return patterns (as columns) and their fractional repeats, using the revised simplex method.

    The initial basis has one pattern per length. Each iteration prices new patterns using the
    duals and also reconsiders the first-fit patterns, which reduces the tailing-off effect.
    """
    basis = np.diag(capacity // lengths)
    seed_patterns = _first_fit(lengths, demand, capacity)
    seeds = [
        [pattern.counts.get(length, 0) for length in lengths]
        for pattern in seed_patterns
    ]
    # Perturb the demand to prevent the simplex method from cycling on degenerate vertices.
    rhs = (
        demand
        / demand.sum()
        * np.random.default_rng(0).uniform(1, 1 + 1e-6, len(demand))
    )
    lower_bound = rhs @ lengths / capacity
    while True:
        inverse = np.linalg.inv(basis)
        solution = inverse @ rhs
        duals = inverse.sum(axis=0)
        candidates = _best_patterns(lengths, duals, capacity)
        lower_bound = max(lower_bound, solution.sum() / (candidates @ duals).max())
        if solution.sum() - lower_bound <= max(
            lower_bound * _OPTIMALITY_GAP, 1 / demand.sum()
        ):
            return basis, inverse @ demand
        candidates = np.concatenate([candidates, seeds])
        while (
            pattern_values := candidates @ inverse.sum(axis=0)
        ).max() > 1 + _OPTIMALITY_GAP / 2:
            entering = candidates[pattern_values.argmax()]
            direction = inverse @ entering
            eligible = np.flatnonzero(direction > _TOLERANCE)
            leaving = eligible[
                np.argmin((inverse[eligible] @ rhs) / direction[eligible])
            ]
            pivot_row = inverse[leaving] / direction[leaving]
            inverse -= np.outer(direction, pivot_row)
            inverse[leaving] = pivot_row
            basis[:, leaving] = entering


def _best_patterns(
    lengths: np.ndarray, prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Solve an unbounded knapsack for the best pattern containing each length, one per row."""
    values = np.zeros(capacity + 1)
    last_item = np.full(capacity + 1, -1)
    for item, (length, price) in enumerate(zip(lengths.tolist(), prices.tolist())):
        if price <= values[length] + _TOLERANCE:
            continue  # Dominated: shorter items give at least as much value in the same space.
        while length <= capacity:
            new_values = values[:-length] + price
            improved = np.flatnonzero(new_values > values[length:] + _TOLERANCE)
            values[improved + length], last_item[improved + length] = (
                new_values[improved],
                item,
            )
            length, price = 2 * length, 2 * price

    patterns = np.eye(len(lengths))
    free_space = capacity - lengths
    while len(unfilled := np.flatnonzero(last_item[free_space] >= 0)):
        items = last_item[free_space[unfilled]]
        patterns[unfilled, items] += 1
        free_space[unfilled] -= lengths[items]
    return patterns


def _first_fit(lengths: np.ndarray, demand: np.ndarray, capacity: int) -> list[Pattern]:
    patterns, remaining_demand = [], Counter(
        dict(zip(lengths.tolist(), demand.tolist()))
    )
    while remaining_demand := +remaining_demand:
        counts, free_space = {}, capacity
        for length in sorted(remaining_demand, reverse=True):
            if length <= free_space:
                counts[length] = min(remaining_demand[length], free_space // length)
                free_space -= counts[length] * length
        repeats = min(
            remaining_demand[length] // count for length, count in counts.items()
        )
        remaining_demand.subtract(
            {length: count * repeats for length, count in counts.items()}
        )
        patterns.append(Pattern(counts, repeats))
    return patterns
