"""Usage and response health of metric lookups, computed from the lookup logs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when, zeroifnull

from minutegauge.functions.measures import is_timeout
from minutegauge.functions.times import HOUR, floor_time
from minutegauge.operators.lookup_log import compute_lookup_outcomes
from minutegauge.scaling.quantiles import build_histogram, compute_percentiles
from minutegauge.sources.workspace import materialize


def summarize_lookup_usage(requests: DataFrame, metrics: DataFrame) -> DataFrame:
    """Count total, rejected and empty lookups and the rows served per request hour."""
    return (
        compute_lookup_outcomes(requests, metrics)
        .join(requests.select("request_id", "requested_at"), "request_id")
        .groupBy(floor_time("requested_at", HOUR).alias("hour_start"))
        .agg(
            count("*").alias("lookup_count"),
            count_if(col("outcome") != "ok").alias("refused_count"),
            count_if(col("matched_rows") == 0).alias("empty_count"),
            F.sum(zeroifnull("matched_rows")).alias("served_rows"),
            F.max("matched_rows").alias("largest_answer"),
        )
    )


def summarize_response_health(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Summarize unanswered lookups, retries, server errors, timeouts and latency per request hour.

    Responses are deduplicated, and those with no matching request are ignored. A server error is a
    status from 500 to 599. Negative durations are treated as null.
    """
    hour = floor_time("requested_at", HOUR).alias("hour_start")
    duration = when(col("duration_ms") >= 0, col("duration_ms"))
    deduped_responses = responses.distinct().withColumns(
        {"duration_ms": duration, "logged": lit(True)}
    )
    attempts = materialize(
        requests.select("request_id", hour).join(
            deduped_responses, "request_id", "left"
        )
    )
    sum_cols = ("attempt_count", "server_error_count", "timeout_count")
    counts = (
        attempts.groupBy("hour_start", "request_id")
        .agg(
            count("logged").alias("attempt_count"),
            count_if(col("status_code").between(500, 599)).alias("server_error_count"),
            count_if(is_timeout()).alias("timeout_count"),
        )
        .groupBy("hour_start")
        .agg(
            count("*").alias("lookup_count"),
            count_if(col("attempt_count") == 0).alias("unanswered_count"),
            count_if(col("attempt_count") > 1).alias("retried_count"),
            *[F.sum(name).alias(name) for name in sum_cols],
        )
    )
    histogram = build_histogram(attempts, ["hour_start"], "duration_ms")
    percentiles = compute_percentiles(
        histogram, ["hour_start"], "duration_ms", {"p50_ms": 50, "p95_ms": 95}
    )
    return counts.join(percentiles.drop("total"), "hour_start")
