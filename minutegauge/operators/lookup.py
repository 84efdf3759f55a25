"""Lookup of stored metrics by service and time range, and formatting for display.

Stored metrics may be strings from CSV or typed columns from Parquet. For typed metrics, time
filters are pushed down to the scan.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    lit,
    lower,
    spark_partition_id,
    when,
)
from pyspark.sql.types import TimestampType

from minutegauge.functions.numbers import decimal_number, round_hundredths, whole_number
from minutegauge.functions.text import empty_as_null, first_matching_label
from minutegauge.functions.times import timestamp_literal, parse_instant, parse_iso_8601
from minutegauge.schemas import MEASURES, MINUTE_METRICS
from minutegauge.session import require_utc
from minutegauge.sources.tables import create_single_row_df

_INFINITY_PATTERN = r"(?i)^\s*[+-]?inf(inity)?\s*$"

_ERROR_MESSAGES = {
    "invalid_datetime": "a bound is not an ISO 8601 date or date-time",
    "reversed_range": "the range ends before it starts",
}


class InvalidLookup(ValueError):
    """Raised when a lookup's time bounds are invalid; `outcome` holds the reason."""

    def __init__(self, outcome: str, from_ts: str | None, to_ts: str | None) -> None:
        super().__init__(f"{_ERROR_MESSAGES[outcome]}: from {from_ts!r} to {to_ts!r}")
        self.outcome = outcome


def validate_bounds(requests: DataFrame) -> DataFrame:
    """Parse `from_ts` and `to_ts` into `from_time` and `to_time`, and add each row's `outcome`.

    Null or empty means unbounded. The outcome is 'invalid_datetime', 'reversed_range' or 'ok'.
    """
    bounds = {"from_time": "from_ts", "to_time": "to_ts"}
    parsed_df = requests.withColumns(
        {target: parse_iso_8601(col(source)) for target, source in bounds.items()}
    )
    invalid_start, invalid_end = (
        (col(source) != "") & col(target).isNull() for target, source in bounds.items()
    )
    outcome = first_matching_label(
        {
            "invalid_datetime": invalid_start | invalid_end,
            "reversed_range": col("to_time") < col("from_time"),
        }
    )
    return parsed_df.withColumn("outcome", outcome.otherwise("ok"))


def parse_stored_timestamp(metrics: DataFrame) -> Column:
    """Return the stored `event_ts` as a timestamp, or null if it is an unparseable string."""
    require_utc(metrics.sparkSession)
    is_timestamp = isinstance(metrics.schema["event_ts"].dataType, TimestampType)
    return col("event_ts") if is_timestamp else parse_instant(col("event_ts"))


def filter_service(metrics: DataFrame, service: str | None) -> DataFrame:
    """Filter by service, case-insensitively and without trimming. None or '' means all services."""
    if not service:
        return metrics
    return metrics.filter(lower("service") == lower(lit(service)))


def filter_time_range(
    metrics: DataFrame, from_ts: str | None, to_ts: str | None
) -> DataFrame:
    """Filter to rows within two inclusive ISO 8601 bounds. None or '' means unbounded.

    Bounds are not floored: starting at 10:00:14 excludes the minute 10:00. Raises
    `InvalidLookup` for an unparseable bound or a reversed range.
    """
    if not from_ts and not to_ts:
        return metrics
    event_ts = parse_stored_timestamp(metrics)
    start, end = _validate_literal_bounds(metrics.sparkSession, from_ts, to_ts)
    if start:
        metrics = metrics.filter(event_ts >= timestamp_literal(start))
    if end:
        metrics = metrics.filter(event_ts <= timestamp_literal(end))
    return metrics


def present(metrics: DataFrame) -> DataFrame:
    """Format metrics for display: two decimals, error rate as a percentage, and 0 where unknown."""
    string_columns = {name: col(name).cast("string") for name in MINUTE_METRICS.names}
    parsed_df = metrics.withColumns(
        {
            "event_ts": empty_as_null(string_columns["event_ts"]),
            "service": empty_as_null(string_columns["service"]),
            "request_count": count_or_zero(string_columns["request_count"]),
            "avg_latency_ms": _number_or_zero(string_columns["avg_latency_ms"]),
            "status_count": count_or_zero(string_columns["status_count"]),
            "error_rate": _number_or_zero(string_columns["error_rate"]) * 100,
        }
    )
    ratio_columns = ("avg_latency_ms", "error_rate")
    return parsed_df.withColumns(
        {name: round_hundredths(col(name)) for name in ratio_columns}
    )


def lookup(
    metrics: DataFrame,
    service: str | None = None,
    from_ts: str | None = None,
    to_ts: str | None = None,
) -> DataFrame:
    """Return all stored rows matching the filters, formatted for display and not aggregated.

    Rows are sorted by parsed timestamp, regardless of its stored format, then by service, and
    then by the other columns. Nulls and unparseable timestamps sort last.
    """
    matches = filter_time_range(filter_service(metrics, service), from_ts, to_ts)
    # Salt the sort key with the source partition id so duplicate rows can be spread across tasks.
    sort_keys = {
        "_instant": parse_stored_timestamp(matches),
        "_origin": spark_partition_id(),
    }
    sort_order = ("_instant", "service", "event_ts", *MEASURES.names, "_origin")
    formatted_df = present(matches.withColumns(sort_keys))
    return formatted_df.orderBy(*map(asc_nulls_last, sort_order)).drop(*sort_keys)


def health(metrics: DataFrame) -> DataFrame:
    """Return a single row with the status 'ok' and the stored row count."""
    return metrics.agg(lit("ok").alias("status"), count("*").alias("metrics_rows"))


def count_or_zero(text: Column) -> Column:
    """Parse a stored count as an integer for display, defaulting to 0."""
    return coalesce(whole_number(text), lit(0))


def _number_or_zero(text: Column) -> Column:
    infinity = when(text.rlike(_INFINITY_PATTERN), text.try_cast("double"))
    return coalesce(decimal_number(text), infinity, lit(0.0))


def _validate_literal_bounds(
    spark: SparkSession, from_ts: str | None, to_ts: str | None
) -> tuple[str | None, str | None]:
    """Validate a single lookup's bounds with the same expressions used for batch lookups."""
    request_df = create_single_row_df(spark, lit(from_ts or ""), lit(to_ts or "")).toDF(
        "from_ts", "to_ts"
    )
    outcome, start, end = (
        validate_bounds(request_df)
        .select(
            "outcome", col("from_time").cast("string"), col("to_time").cast("string")
        )
        .first()
    )
    if outcome != "ok":
        raise InvalidLookup(outcome, from_ts, to_ts)
    return start, end
