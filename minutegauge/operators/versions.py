"""Compatibility layer that maps every known event version to the current schema.

Version 1 uses different field names and units. Version 2 is the current schema and the default.
Version 3 adds `zone` and `attempt`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    timestamp_millis,
    to_date,
    when,
)

from minutegauge.functions.numbers import decimal_number, whole_number
from minutegauge.functions.text import first_matching_label
from minutegauge.operators.cleaning import valid_events
from minutegauge.operators.records import parse_string_records
from minutegauge.schemas import (
    EVENT_FIELDS,
    TIMESTAMP,
    INT,
    MALFORMED_COLUMN,
    STRING,
    columns,
)

KNOWN_VERSIONS = ("1", "2", "3")
DEFAULT_VERSION = "2"

# Maps current field names to version 1 names, for fields that need no unit conversion.
_VERSION_1_NAMES = {
    "event_id": "id",
    "service": "svc",
    "event_type": "kind",
    "status_code": "status",
    "user_id": "user",
}
VERSION_3_FIELDS = ("zone", "attempt")

ALL_VERSION_FIELDS = (
    "schema_version",
    *EVENT_FIELDS,
    *_VERSION_1_NAMES.values(),
    "epoch_ms",
    "latency_us",
    *VERSION_3_FIELDS,
)

VERSIONED_EVENTS = columns(
    schema_version=INT,
    event_id=STRING,
    service=STRING,
    event_type=STRING,
    latency_ms=INT,
    status_code=INT,
    user_id=STRING,
    event_ts=TIMESTAMP,
    zone=STRING,
    attempt=INT,
)

_MAX_EPOCH_MILLIS = 253_402_300_799_999


def upgrade_to_current_schema(records: DataFrame) -> DataFrame:
    """Upgrade and clean records of known versions. Expects `ALL_VERSION_FIELDS` as strings."""
    version = col("schema_version")
    supported = records.withColumn("schema_version", _version()).filter(
        version.isin(*KNOWN_VERSIONS)
    )
    upgraded = supported.withColumns(
        {
            **{
                name: when(version == "1", v1_value).otherwise(col(name))
                for name, v1_value in _map_version_1_fields().items()
            },
            "zone": when(version == "3", col("zone")),
            "attempt": when(version == "3", col("attempt").try_cast("int")),
            "schema_version": version.try_cast("int"),
        }
    )
    return valid_events(upgraded).select(*VERSIONED_EVENTS.names)


def find_unsupported_records(lines: DataFrame) -> DataFrame:
    """Return malformed lines and unknown-version records with the full line and a `reason`."""
    reason = first_matching_label(
        {
            "malformed_line": col(MALFORMED_COLUMN).isNotNull(),
            "unknown_version": ~_version().isin(*KNOWN_VERSIONS),
        }
    )
    records = parse_string_records(lines, ["schema_version"]).withColumn(
        "reason", reason
    )
    return records.filter(col("reason").isNotNull()).drop(MALFORMED_COLUMN)


def summarize_zones_and_retries(events: DataFrame) -> DataFrame:
    """Summarize zone coverage and retries from the version 3 fields, per date and service."""
    return events.groupBy(to_date("event_ts").alias("event_date"), "service").agg(
        count("*").alias("request_count"),
        count("zone").alias("zoned_count"),
        count_distinct("zone").alias("zone_count"),
        count_if(col("attempt") > 1).alias("retried_count"),
        F.max("attempt").alias("max_attempt"),
    )


def _version() -> Column:
    return coalesce("schema_version", lit(DEFAULT_VERSION))


def _map_version_1_fields() -> dict[str, Column]:
    """Map each current field name to its raw string value derived from a version 1 record."""
    epoch_millis = whole_number(col("epoch_ms"))
    timestamp = when(
        epoch_millis.between(0, _MAX_EPOCH_MILLIS), timestamp_millis(epoch_millis)
    )
    return {
        **{name: col(v1_name) for name, v1_name in _VERSION_1_NAMES.items()},
        "timestamp": timestamp.cast("string"),
        "latency_ms": (decimal_number(col("latency_us")) / 1000).cast("string"),
    }
