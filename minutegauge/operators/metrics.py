"""Request count, mean latency and error rate per service and period.

All totals use map-side partial aggregation and a single shuffle, so a service that produces a
third of all events shuffles no more rows than any other.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import to_date

from minutegauge.functions.measures import (
    error_rate,
    event_totals,
    mean_latency,
    measures,
)
from minutegauge.functions.times import HOUR, floor_time
from minutegauge.schemas import METRIC_KEY


def minute_totals(events: DataFrame) -> DataFrame:
    """Aggregate events by minute (`event_ts`) and service, omitting empty minutes."""
    return events.groupBy(*METRIC_KEY).agg(*event_totals())


def hourly_totals(events: DataFrame) -> DataFrame:
    """Aggregate events by hour (`hour_start`) and service, omitting empty hours."""
    hour_start = floor_time("event_ts", HOUR).alias("hour_start")
    return events.groupBy(hour_start, "service").agg(*event_totals())


def daily_totals(events: DataFrame) -> DataFrame:
    """Aggregate events by date (`event_date`) and service, omitting empty dates."""
    return events.groupBy(to_date("event_ts").alias("event_date"), "service").agg(
        *event_totals()
    )


def to_mergeable_metrics(totals: DataFrame) -> DataFrame:
    """Derive minute metrics, keeping the totals so later events can be merged incrementally."""
    return totals.withColumns(
        {"avg_latency_ms": mean_latency(), "error_rate": error_rate()}
    )


def to_minute_metrics(totals: DataFrame) -> DataFrame:
    """Derive the published measures from minute totals."""
    return totals.select(*METRIC_KEY, *measures())


def minute_metrics(events: DataFrame) -> DataFrame:
    """Compute metrics per minute and service, omitting empty minutes and counting duplicates."""
    return to_minute_metrics(minute_totals(events))


def sort_metrics(metrics: DataFrame) -> DataFrame:
    """Sort metrics for export by minute, then service."""
    return metrics.orderBy(*METRIC_KEY)
