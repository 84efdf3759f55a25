"""Validation and normalisation of raw events.

Events without an id, a service, an event type or a parseable timestamp are dropped. An invalid
latency, status or user is set to null instead, because the event still counts as a request.
Cleaning uses only projections and filters, supports streaming, and never raises on bad values.
"""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count_if, current_timestamp, explode, when

from minutegauge.functions.numbers import parse_bounded_int
from minutegauge.functions.text import (
    first_matching_label,
    is_blank,
    normalize_key,
    trim_to_null,
)
from minutegauge.functions.times import floor_time, timestamp_literal, parse_instant
from minutegauge.schemas import DROP_REASONS, EVENTS
from minutegauge.session import built_once, require_utc

REQUIRED_KEY_FIELDS = ("event_id", "service", "event_type")

# Minimum valid value of each numeric field. The only upper bound is the 32-bit integer limit.
MIN_VALID_VALUES = {"latency_ms": 0, "status_code": 100}


@built_once
def cleaned_fields() -> Mapping[str, Column]:
    """Return the cleaning expression for each raw field that needs one."""
    return {
        **{name: normalize_key(col(name)) for name in REQUIRED_KEY_FIELDS},
        **{
            name: parse_bounded_int(col(name), min_value)
            for name, min_value in MIN_VALID_VALUES.items()
        },
        "user_id": trim_to_null(col("user_id")),
    }


@built_once
def _event_time() -> Column:
    return parse_instant(col("timestamp"))


@built_once
def _drop_reason() -> Column:
    failure_conditions = [
        *(is_blank(col(name)) for name in REQUIRED_KEY_FIELDS),
        col("event_time").isNull(),
    ]
    return first_matching_label(
        dict(zip(DROP_REASONS, failure_conditions, strict=True))
    )


def audit_timestamp(run_time: datetime | None = None) -> Column:
    """Return one audit timestamp for all rows: `run_time` if given, otherwise the current time."""
    return current_timestamp() if run_time is None else timestamp_literal(run_time)


def with_event_time(df: DataFrame) -> DataFrame:
    """Parse `timestamp` into a full-precision `event_time` column."""
    require_utc(df.sparkSession)
    return df.withColumn("event_time", _event_time())


def tag_events(raw_df: DataFrame) -> DataFrame:
    """Add `event_time` and the `drop_reason` for each row's first failed validation check."""
    return with_event_time(raw_df).withColumn("drop_reason", _drop_reason())


def filter_valid(tagged_df: DataFrame) -> DataFrame:
    """Return the tagged rows that pass validation, without normalising their fields.

    The optimizer would push a plain filter below the tagging and parse each timestamp twice.
    Exploding a null or single-element array drops the same rows and reuses the parsed value.
    """
    time_if_valid = when(col("drop_reason").isNull(), array("event_time"))
    return tagged_df.withColumn("event_time", explode(time_if_valid)).drop(
        "drop_reason"
    )


def filter_rejected(tagged_df: DataFrame) -> DataFrame:
    """Return the tagged rows that fail validation, with their raw values and `drop_reason`."""
    return tagged_df.filter(col("drop_reason").isNotNull()).drop("event_time")


def normalize_events(valid_df: DataFrame) -> DataFrame:
    """Replace raw fields with their cleaned values and add the event's minute as `event_ts`."""
    return valid_df.withColumns(
        {**cleaned_fields(), "event_ts": floor_time("event_time")}
    )


def valid_events(raw_df: DataFrame) -> DataFrame:
    """Validate and normalise events for reports, keeping `event_time` and the other raw columns."""
    return normalize_events(filter_valid(tag_events(raw_df)))


def to_cleaned_layer(events: DataFrame, run_time: datetime | None = None) -> DataFrame:
    """Project valid events to the cleaned layer's schema and add the `cleaned_at` timestamp."""
    return events.select(*EVENTS.names, audit_timestamp(run_time).alias("cleaned_at"))


def rejected_events(raw_df: DataFrame) -> DataFrame:
    """Return the rows that cleaning drops, with their raw values and `drop_reason`."""
    return filter_rejected(tag_events(raw_df))


def drop_counts() -> list[Column]:
    """Return aggregate expressions that count tagged rows, one per drop reason."""
    return [
        count_if(col("drop_reason") == reason).alias(reason) for reason in DROP_REASONS
    ]


def to_drop_report(counts: DataFrame) -> DataFrame:
    """Unpivot a row of `drop_counts` to one row per reason, in validation order, keeping zeros."""
    return counts.unpivot([], list(DROP_REASONS), "error_type", "count")


def drop_report(raw_df: DataFrame) -> DataFrame:
    """Count dropped rows by reason in a single pass."""
    return to_drop_report(tag_events(raw_df).agg(*drop_counts()))
