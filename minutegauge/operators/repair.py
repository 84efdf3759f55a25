"""Recover rejected events with truncated JSON or one of two alternative timestamp formats."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    concat,
    get,
    isnotnull,
    isnull,
    left,
    lit,
    regexp_replace,
    reverse,
    struct,
    timestamp_seconds,
    trim,
    when,
)

from minutegauge.functions.arrays import bind
from minutegauge.functions.json_values import field_end_offsets, strip_byte_order_mark
from minutegauge.functions.times import parse_instant
from minutegauge.operators import cleaning
from minutegauge.operators.records import parse_string_objects
from minutegauge.schemas import (
    BOOLEAN,
    EVENT_FIELDS,
    INGESTED_EVENTS,
    MALFORMED_COLUMN,
    REJECTED_EVENTS,
    columns,
    string_schema,
)

RECOVERED_EVENTS = columns(
    INGESTED_EVENTS, line_repaired=BOOLEAN, time_repaired=BOOLEAN
)

_EPOCH_SECONDS_PATTERN = r"^[0-9]{10}\z"
_DAY_FIRST_PATTERN = r"^([0-9]{2})/([0-9]{2})/([0-9]{4}) ([0-9]{2}:[0-9]{2})\z"


def attempt_repairs(rejected: DataFrame) -> DataFrame:
    """Repair rows and recompute `drop_reason`, keeping each original in the `rejected` struct.

    Rows with no event fields are filled from the complete fields of their truncated line. Ten-digit
    timestamps are parsed as epoch seconds and 'DD/MM/YYYY HH:MM' as UTC; `timestamp` is then
    normalized to a format that every job can parse. Missing fields are never imputed.
    """
    has_no_fields = isnull(coalesce(*EVENT_FIELDS))
    line = when(has_no_fields, strip_byte_order_mark(col(MALFORMED_COLUMN)))
    fields = {name: coalesce(name, f"salvaged.{name}") for name in EVENT_FIELDS}
    repaired = (
        rejected.withColumn("rejected", struct(*REJECTED_EVENTS.names))
        .withColumn("salvaged", bind(line, _parse_truncated_json))
        .withColumns({**fields, "line_repaired": isnotnull("salvaged")})
        .withColumn("other_time", _repair_timestamp(trim("timestamp")).cast("string"))
        .withColumn("timestamp", coalesce("other_time", "timestamp"))
        .withColumn("time_repaired", isnotnull("other_time"))
    )
    return cleaning.tag_events(
        repaired.drop("salvaged", "other_time", MALFORMED_COLUMN)
    )


def recovered(attempts: DataFrame) -> DataFrame:
    """Return the cleaned events that pass validation after `attempt_repairs`."""
    return cleaning.normalize_events(cleaning.filter_valid(attempts)).select(
        *RECOVERED_EVENTS.names
    )


def get_unrepaired_rows(attempts: DataFrame) -> DataFrame:
    """Return the rows that still fail validation, with their original values."""
    return attempts.filter(isnotnull("drop_reason")).select("rejected.*")


def _parse_truncated_json(line: Column) -> Column:
    """Parse the longest prefix ending before a comma that forms a JSON object once closed."""

    def try_parse_prefix(acc: Column, length: Column) -> Column:
        candidate_json = concat(left(line, length), lit("}"))
        return coalesce(
            acc, get(bind(candidate_json, lambda text: parse_string_objects(text)), 0)
        )

    null_record = lit(None).cast(string_schema(*EVENT_FIELDS))
    return aggregate(reverse(field_end_offsets(line)), null_record, try_parse_prefix)


def _repair_timestamp(text: Column) -> Column:
    day_first_ts = parse_instant(
        regexp_replace(text, _DAY_FIRST_PATTERN, "$3-$2-$1 $4:00")
    )
    epoch_ts = when(
        text.rlike(_EPOCH_SECONDS_PATTERN), timestamp_seconds(text.try_cast("bigint"))
    )
    return epoch_ts.when(text.rlike(_DAY_FIRST_PATTERN), day_first_ts)
