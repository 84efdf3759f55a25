"""Change point detection on each service's hourly median latency, using binary segmentation."""

from collections.abc import Iterable, Iterator, Sequence
from fractions import Fraction
from functools import partial
from heapq import heappush, heappushpop
from statistics import median_low

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from minutegauge.analytics.latency import hourly_percentiles
from minutegauge.functions.times import to_epoch_minute, from_epoch_minute
from minutegauge.scaling.folds import fold_sorted_groups
from minutegauge.schemas import INT, LONG, STRING, columns

_CHANGE_POINT_SCHEMA = columns(
    service=STRING, change_hour=LONG, depth=INT, before_ms=INT, after_ms=INT
)


def latency_change_points(
    events: DataFrame, min_hours: int = 6, cost_share: Fraction = Fraction(4, 5)
) -> DataFrame:
    """Detect change points in each service's series of hourly median latencies.

    A segment's cost is the sum of absolute deviations from its median. The lowest-cost split with
    at least `min_hours` points per side is accepted if it costs less than `cost_share` times the
    unsplit cost, and both sides are then split recursively. The medians are computed across the
    cluster; only the search, over a service's 24 values per day, runs in a single task.
    """
    series = (
        hourly_percentiles(events)
        .filter(col("latency_count") > 0)
        .select("service", to_epoch_minute("hour_start").alias("hour"), "p50_ms")
    )
    change_points = fold_sorted_groups(
        series,
        col("hour"),
        partial(_find_change_points, min_hours, cost_share),
        _CHANGE_POINT_SCHEMA,
    )
    return change_points.withColumn(
        "change_hour", from_epoch_minute(col("change_hour"))
    )


def _find_change_points(
    min_hours: int, cost_share: Fraction, series: Iterator[tuple]
) -> Iterator[tuple]:
    hours, medians = zip(*series)
    segments = [(0, len(medians), 1)]
    while segments:
        start, stop, depth = segments.pop()
        offset = _find_best_split(medians[start:stop], min_hours, cost_share)
        if offset:
            split = start + offset
            yield hours[split], depth, median_low(medians[start:split]), median_low(
                medians[split:stop]
            )
            segments += [(start, split, depth + 1), (split, stop, depth + 1)]


def _find_best_split(
    points: Sequence[int], min_hours: int, cost_share: Fraction
) -> int | None:
    """Return the offset of the lowest-cost split (earliest on ties), or None if none qualifies."""
    size = len(points)
    if size < 2 * min_hours:
        return None
    prefix_costs = _prefix_costs(points)
    suffix_costs = _prefix_costs(reversed(points))
    offsets = range(min_hours, size - min_hours + 1)
    cost, offset = min(
        (prefix_costs[offset] + suffix_costs[size - offset], offset)
        for offset in offsets
    )
    return offset if cost < cost_share * prefix_costs[size] else None


def _prefix_costs(points: Iterable[int]) -> list[int]:
    """Return each prefix's L1 cost (upper-half sum minus lower-half sum), indexed by length."""
    lower_negated = []
    upper = []
    difference = 0
    costs = [0]
    for point in points:
        if len(lower_negated) == len(upper):
            popped = heappushpop(upper, point)
            heappush(lower_negated, -popped)
            difference += point - 2 * popped
            # With an odd count, the median is in the lower heap and must not add to the cost.
            costs.append(difference - lower_negated[0])
        else:
            popped = -heappushpop(lower_negated, -point)
            heappush(upper, popped)
            difference += 2 * popped - point
            costs.append(difference)
    return costs
