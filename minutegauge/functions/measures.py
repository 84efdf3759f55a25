"""Reliability measures shared by batch and streaming jobs at every grain.

Averages cannot be merged without their weights. Jobs therefore aggregate events into additive
totals, re-aggregate those as needed, and derive the measures in the final step.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, try_divide

from minutegauge.schemas import TOTALS
from minutegauge.session import built_once

# Inclusive range of HTTP status codes that count as success.
SUCCESS_STATUSES = (200, 299)

# Request Timeout and Gateway Timeout.
TIMEOUT_STATUSES = (408, 504)


@built_once
def is_error() -> Column:
    """Return whether `status_code` is an error (including 1xx and 3xx), or null if it is null."""
    return ~col("status_code").between(*SUCCESS_STATUSES)


def is_timeout() -> Column:
    """Return whether `status_code` indicates a timeout, or null if it is null."""
    return col("status_code").isin(*TIMEOUT_STATUSES)


@built_once
def event_totals() -> tuple[Column, ...]:
    """Return aggregate expressions that compute additive totals from cleaned events."""
    return (
        count("*").alias("request_count"),
        count("latency_ms").alias("latency_count"),
        F.sum(col("latency_ms").cast("double")).alias("latency_sum"),
        count("status_code").alias("status_count"),
        count_if(is_error()).alias("error_count"),
    )


def sum_totals() -> list[Column]:
    """Return aggregate expressions that sum each totals column."""
    return [F.sum(name).alias(name) for name in TOTALS.names]


def mean_latency(prefix: str = "") -> Column:
    """Return the mean latency from the totals columns with `prefix`, or null if the count is 0."""
    return try_divide(f"{prefix}latency_sum", f"{prefix}latency_count")


def error_rate(prefix: str = "") -> Column:
    """Return the error rate among requests with a non-null status, or null if there are none."""
    return try_divide(f"{prefix}error_count", f"{prefix}status_count")


def measures(prefix: str = "") -> list[Column]:
    """Derive the four published measures from the totals columns with `prefix`."""
    return [
        col(f"{prefix}request_count").alias("request_count"),
        mean_latency(prefix).alias("avg_latency_ms"),
        col(f"{prefix}status_count").alias("status_count"),
        error_rate(prefix).alias("error_rate"),
    ]
