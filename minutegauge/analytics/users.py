"""Per-user reliability metrics. Probes and bulk imports can heavily skew the data by user."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count_distinct, desc, when

from minutegauge.functions.measures import (
    event_totals,
    is_error,
    mean_latency,
    sum_totals,
)
from minutegauge.functions.times import MICROS_PER_SECOND, floor_time, micros_between
from minutegauge.scaling.windows import sessionize_slots
from minutegauge.sources.workspace import leaving_only_its_result, materialize


@leaving_only_its_result
def user_sessions(events: DataFrame, max_gap_minutes: int = 30) -> DataFrame:
    """Sessionize each user's events across services, splitting on gaps over `max_gap_minutes`.

    Events in one time slot of that length always share a session, so only the slots are sorted.
    """
    slot_keys = ["user_id", "slot"]
    session_bounds = F.min("session_start").alias("session_start"), F.max(
        "session_end"
    ).alias("session_end")
    slot_totals = materialize(
        events.filter(col("user_id").isNotNull())
        .groupBy(
            "user_id", floor_time("event_ts", max_gap_minutes).alias("slot"), "service"
        )
        .agg(
            F.min("event_time").alias("session_start"),
            F.max("event_time").alias("session_end"),
            *event_totals(),
        )
    )
    slots = slot_totals.groupBy(*slot_keys).agg(*session_bounds)
    sessions = sessionize_slots(
        slots, "user_id", "session_start", "session_end", max_gap_minutes
    )
    return (
        slot_totals.join(sessions.select(*slot_keys, "run_start"), slot_keys)
        .groupBy("user_id", "run_start")
        .agg(
            *session_bounds,
            *sum_totals(),
            count_distinct("service").alias("service_count"),
        )
        .select(
            "user_id",
            "session_start",
            "session_end",
            "request_count",
            "service_count",
            "error_count",
            mean_latency().alias("avg_latency_ms"),
        )
    )


@leaving_only_its_result
def recovery_times(events: DataFrame) -> DataFrame:
    """For each failed request, find the next success for the same user and service.

    To avoid joining each failure to all later successes, the search runs in two steps: first
    across the later minutes of a user and service, then across the distinct timestamps within
    each minute that has a failure.
    """
    user_service_keys = ["user_id", "service"]
    minute_keys = [*user_service_keys, "event_ts"]
    requests = events.filter(col("user_id").isNotNull()).select(
        "event_id", *minute_keys, "event_time", is_error().alias("failed")
    )
    later_minute_successes = materialize(
        _next_success(requests, user_service_keys, "event_ts", "in_later_minute")
    )
    failure_minute_requests = materialize(
        requests.join(later_minute_successes, minute_keys)
    )
    same_minute_successes = _next_success(
        failure_minute_requests, minute_keys, "event_time", "in_same_minute"
    )

    recovered_at = coalesce("in_same_minute", "in_later_minute")
    recovery_seconds = micros_between("event_time", recovered_at) / MICROS_PER_SECOND
    return (
        failure_minute_requests.filter("failed")
        .join(same_minute_successes, [*minute_keys, "event_time"])
        .select(
            "event_id",
            *user_service_keys,
            col("event_time").alias("failed_at"),
            recovered_at.alias("recovered_at"),
            recovery_seconds.alias("recovery_seconds"),
        )
    )


def _next_success(
    requests: DataFrame, keys: Sequence[str], time_col: str, output_col: str
) -> DataFrame:
    """For each key and `time_col` value with a failure, find the first success at a later value."""
    descending_window = Window.partitionBy(*keys).orderBy(desc(time_col))
    lookahead_window = descending_window.rowsBetween(Window.unboundedPreceding, -1)
    return (
        requests.groupBy(*keys, time_col)
        .agg(
            bool_or("failed").alias("has_failure"),
            F.min(when(~col("failed"), col("event_time"))).alias("first_success"),
        )
        .withColumn(output_col, F.min("first_success").over(lookahead_window))
        .filter("has_failure")
        .select(*keys, time_col, output_col)
    )
