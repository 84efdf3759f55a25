"""Data quality metrics for the optional fields of each service's events."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, struct, try_divide

from minutegauge.functions.measures import is_error
from minutegauge.functions.numbers import decimal_number
from minutegauge.functions.text import is_blank
from minutegauge.operators.cleaning import (
    MIN_VALID_VALUES,
    cleaned_fields,
    filter_valid,
    tag_events,
)
from minutegauge.operators.metrics import hourly_totals
from minutegauge.schemas import OPTIONAL_FIELDS


def profile_field_quality(raw_df: DataFrame) -> DataFrame:
    """Count the values that cleaning silently sets to null, by service, optional field and cause."""
    counts = col("counts")
    return (
        filter_valid(tag_events(raw_df))
        .groupBy(cleaned_fields()["service"].alias("service"))
        .agg(
            F.count("*").alias("event_count"),
            *map(_field_quality_counts, OPTIONAL_FIELDS),
        )
        .unpivot(
            ["service", "event_count"], list(OPTIONAL_FIELDS), "field_name", "counts"
        )
        .select(
            "service",
            "field_name",
            "event_count",
            (col("event_count") - counts["present"]).alias("missing_count"),
            (counts["readable"] - counts["usable"]).alias("out_of_range_count"),
            (counts["present"] - counts["readable"]).alias("unreadable_count"),
            (counts["usable"] / col("event_count")).alias("usable_share"),
        )
    )


def statuses_by_event_type(events: DataFrame) -> DataFrame:
    """Count success, error and unknown statuses per service and event type."""
    status_counts = events.groupBy("service", "event_type").agg(
        count_if(~is_error()).alias("success_count"),
        count_if(is_error()).alias("error_count"),
        count_if(col("status_code").isNull()).alias("unknown_count"),
    )
    known_count = col("success_count") + col("error_count")
    request_count = known_count + col("unknown_count")
    # Event types are free text with unbounded cardinality, so use a join rather than a window.
    # Rebalance the totals: partitioning by service would stop Spark from splitting a skewed key.
    service_totals = status_counts.groupBy("service").agg(
        F.sum(request_count).alias("service_requests")
    )
    return status_counts.join(service_totals.hint("rebalance"), "service").select(
        *status_counts.columns,
        try_divide("error_count", known_count).alias("error_rate"),
        (request_count / col("service_requests")).alias("type_share"),
    )


def missing_latency_share(events: DataFrame, min_requests: int = 5) -> DataFrame:
    """Compare each service's hourly share of null latencies with the share in its other hours.

    An hour is flagged if it has at least `min_requests` requests and half or more have no latency.
    """
    request_count = col("request_count")
    missing_count = col("missing_count")

    def sum_other_hours(count: Column) -> Column:
        return F.sum(count).over(Window.partitionBy("service")) - count

    return (
        hourly_totals(events)
        .withColumn("missing_count", request_count - col("latency_count"))
        .select(
            "hour_start",
            "service",
            request_count,
            missing_count,
            (missing_count / request_count).alias("missing_share"),
            try_divide(
                sum_other_hours(missing_count), sum_other_hours(request_count)
            ).alias("usual_share"),
            (
                (request_count >= min_requests) & (missing_count * 2 >= request_count)
            ).alias("alert"),
        )
    )


def _field_quality_counts(name: str) -> Column:
    """Count a field's raw values that pass each successive check: non-blank, parseable, valid."""
    present_count = count_if(~is_blank(col(name)))
    parseable_count = (
        F.count(decimal_number(col(name)))
        if name in MIN_VALID_VALUES
        else present_count
    )
    valid_count = F.count(cleaned_fields()[name])
    counts = (
        present_count.alias("present"),
        parseable_count.alias("readable"),
        valid_count.alias("usable"),
    )
    return struct(*counts).alias(name)
