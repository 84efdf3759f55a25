"""Timestamp parsing and minute arithmetic. Values without a time zone are treated as UTC."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    floor,
    lit,
    regexp_replace,
    substring_index,
    timestamp_micros,
    timestamp_seconds,
    try_to_timestamp,
    unix_micros,
    unix_seconds,
    when,
)

from minutegauge.functions.numbers import floor_to_multiple

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND

# Durations in minutes.
HOUR = 60
DAY = 24 * HOUR
WEEK = 7 * DAY

# A date, a datetime, or the string form of either. Treated as UTC if it has no time zone.
Moment = date | str

_MIN_TIMESTAMP = "0001-01-01 00:00:00"
_MAX_TIMESTAMP = "9999-12-31 23:59:59.999999"

_ISO_8601_PATTERN = (
    r"^\s*(?<year>\d{4})(?<dash>-?)(?<month>\d\d)\k<dash>(?<day>\d\d)"
    r"(?:[T ](?<hour>\d\d)"
    r"(?:(?<colon>:?)(?<minute>\d\d)(?:\k<colon>(?<second>\d\d)(?:[.,](?<fraction>\d+))?)?)?"
    r"(?<zone>Z|[+-]\d\d(?::?\d\d)?)?)?\s*\z"
)
_ISO_EXTENDED_TEMPLATE = (
    "${year}-${month}-${day}T${hour}:${minute}:${second}.${fraction}${zone}"
)
_OMITTED_PART_PATTERN = r"(?<=[T:.])(?!\d)"


def timestamp_literal(value: Moment) -> Column:
    """Build a timestamp literal that is independent of the Python process's time zone."""
    return lit(value if isinstance(value, str) else value.isoformat()).cast("timestamp")


def date_literal(value: date) -> Column:
    """Build a date literal via a string so that JVM calendar conversion cannot shift it."""
    return lit(value.isoformat()).cast("date")


def parse_instant(text: Column) -> Column:
    """Parse the timestamp of an event or stored metric, returning null if it is invalid.

    The string must start with a date in years 1 to 9999. Otherwise Spark would parse a short
    number as a year and give a time-only string today's date, which is nondeterministic.
    """
    parsed = try_to_timestamp(text)
    year_and_month = substring_index(text, "-", 2)
    starts_with_date = (year_and_month != text) & ~year_and_month.contains(":")
    return when(_has_four_digit_year(parsed) & starts_with_date, parsed)


def parse_iso_8601(text: Column) -> Column:
    """Parse a user-supplied ISO 8601 calendar date or datetime, returning null if it is invalid.

    Both the basic and extended formats are accepted.
    """
    extended = regexp_replace(text, _ISO_8601_PATTERN, _ISO_EXTENDED_TEMPLATE)
    parsed = try_to_timestamp(regexp_replace(extended, _OMITTED_PART_PATTERN, "00"))
    return when(_has_four_digit_year(parsed) & text.rlike(_ISO_8601_PATTERN), parsed)


def floor_time(timestamp: Column | str, minutes: int = 1) -> Column:
    """Round a timestamp down to the start of its UTC window of length `minutes`."""
    micros = floor_to_multiple(unix_micros(timestamp), minutes * MICROS_PER_MINUTE)
    return timestamp_micros(micros)


def to_epoch_minute(timestamp: Column | str) -> Column:
    """Convert a timestamp to minutes since the Unix epoch, rounded down."""
    return floor(unix_seconds(timestamp) / 60)


def from_epoch_minute(epoch_minute: Column) -> Column:
    """Convert minutes since the Unix epoch to a timestamp. Inverse of `to_epoch_minute`."""
    return timestamp_seconds(epoch_minute * 60)


def add_minutes(timestamp: Column | str, minutes: int) -> Column:
    """Add elapsed minutes to a timestamp."""
    return timestamp_micros(unix_micros(timestamp) + minutes * MICROS_PER_MINUTE)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds from `start` to `end`, negative if `end` is earlier."""
    return unix_micros(end) - unix_micros(start)


def _has_four_digit_year(timestamp: Column) -> Column:
    return timestamp.between(
        timestamp_literal(_MIN_TIMESTAMP), timestamp_literal(_MAX_TIMESTAMP)
    )
