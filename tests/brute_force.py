"""Brute-force reference implementations for testing results that cannot be expressed in SQL."""

import math
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Hashable, Iterable, Iterator, Sequence
from fractions import Fraction
from statistics import mean, median_low, pvariance


def group_by_key(pairs: Iterable[tuple[Hashable, object]]) -> dict[Hashable, list]:
    """Group values by key, preserving input order."""
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return dict(groups)


def is_error(event: dict) -> bool:
    return event["status_code"] is not None and not 200 <= event["status_code"] <= 299


def nearest_rank_percentile(values: Sequence[int], percent: float) -> int:
    return sorted(values)[math.ceil(Fraction(percent) * len(values) / 100) - 1]


def find_connected_components(edges: Sequence[tuple]) -> Iterator[set]:
    """Yield the nodes of each connected component using breadth-first search."""
    neighbours = group_by_key([*edges, *((b, a) for a, b in edges)])
    unvisited = set(neighbours)
    while unvisited:
        component, frontier = set(), {unvisited.pop()}
        while frontier:
            component |= frontier
            frontier = {
                neighbour for node in frontier for neighbour in neighbours[node]
            } - component
        unvisited -= component
        yield component


def sigma_clip(latencies: Sequence[int]) -> tuple[list[Fraction], int]:
    """Repeatedly drop values above mean + 3 sigma; return the inliers and the iteration count."""
    remaining, iterations = list(map(Fraction, latencies)), 0
    while True:
        mean_latency, variance = mean(remaining), pvariance(remaining)
        inliers = [
            x
            for x in remaining
            if x <= mean_latency or (x - mean_latency) ** 2 <= 9 * variance
        ]
        if len(inliers) == len(remaining):
            return inliers, iterations
        remaining, iterations = inliers, iterations + 1


def find_change_points(series: Sequence[tuple], depth: int = 1) -> Iterator[tuple]:
    """Yield the change points of an (hour, latency) series by exhaustive binary segmentation."""

    def compute_l1_cost(points: Sequence[int]) -> int:
        median = median_low(points)
        return sum(abs(point - median) for point in points)

    values = [value for _, value in series]
    candidate_splits = [
        (compute_l1_cost(values[:n]) + compute_l1_cost(values[n:]), n)
        for n in range(6, len(values) - 5)
    ]
    if candidate_splits and 5 * min(candidate_splits)[0] < 4 * compute_l1_cost(values):
        n = min(candidate_splits)[1]
        yield series[n][0], depth, median_low(values[:n]), median_low(values[n:])
        yield from find_change_points(series[:n], depth + 1)
        yield from find_change_points(series[n:], depth + 1)


def area_under_roc(labelled_scores: Iterable[tuple[bool, float]]) -> float:
    """Return ROC AUC: the probability that a positive outscores a negative, with ties as half."""
    scores_by_label = group_by_key(labelled_scores)
    negatives = sorted(scores_by_label[False])
    doubled_ranks = [
        bisect_left(negatives, s) + bisect_right(negatives, s)
        for s in scores_by_label[True]
    ]
    return mean(doubled_ranks) / (2 * len(negatives))
