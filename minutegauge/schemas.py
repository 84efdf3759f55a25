"""Column names and schemas for the tables that the jobs read and write."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
    VariantType,
)

STRING = StringType()
BOOLEAN = BooleanType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP = TimestampType()
VARIANT = VariantType()


def columns(*base_schemas: StructType, **extra_columns: DataType) -> StructType:
    """Build a schema from the fields of `base_schemas`, followed by nullable `extra_columns`."""
    base_fields = [field for schema in base_schemas for field in schema.fields]
    return StructType(
        base_fields
        + [StructField(name, dtype) for name, dtype in extra_columns.items()]
    )


def string_schema(*names: str) -> StructType:
    """Build a schema with a string column for each name."""
    return columns(**dict.fromkeys(names, STRING))


# The event fields sent by producers, and the corrupt record column for malformed JSON lines.
EVENT_FIELDS = (
    "event_id",
    "timestamp",
    "service",
    "event_type",
    "latency_ms",
    "status_code",
    "user_id",
)
MALFORMED_COLUMN = "error_records"

# An event is still valid if these fields are missing.
OPTIONAL_FIELDS = ("latency_ms", "status_code", "user_id")

# Service name of the all-services rollup row. Cleaned names are lowercase, so they cannot collide.
ALL_SERVICES = "ALL"

# Reasons for dropping an event, in validation order.
DROP_REASONS = (
    "missing_event_id",
    "missing_service",
    "missing_event_type",
    "invalid_timestamp",
)

# Raw fields are all strings, so a wrongly typed value reaches cleaning instead of failing to parse.
RAW_EVENTS = columns(
    string_schema(*EVENT_FIELDS, MALFORMED_COLUMN), extracted_ts=TIMESTAMP
)
REJECTED_EVENTS = columns(RAW_EVENTS, drop_reason=STRING)
DROP_REPORT = columns(error_type=STRING, count=LONG)

EVENTS = columns(
    event_id=STRING,
    timestamp=STRING,
    service=STRING,
    event_type=STRING,
    latency_ms=INT,
    status_code=INT,
    user_id=STRING,
    event_ts=TIMESTAMP,
)
CLEANED_EVENTS = columns(EVENTS, cleaned_at=TIMESTAMP)
INGESTED_EVENTS = columns(EVENTS, extracted_ts=TIMESTAMP)

# Totals are additive across minutes and batches; the published measures are derived from them.
TOTALS = columns(
    request_count=LONG,
    latency_count=LONG,
    latency_sum=DOUBLE,
    status_count=LONG,
    error_count=LONG,
)
MEASURES = columns(
    request_count=LONG, avg_latency_ms=DOUBLE, status_count=LONG, error_rate=DOUBLE
)

METRIC_KEY = ("event_ts", "service")
MINUTE_TOTALS = columns(columns(event_ts=TIMESTAMP, service=STRING), TOTALS)
MINUTE_METRICS = columns(columns(event_ts=TIMESTAMP, service=STRING), MEASURES)
MERGEABLE_METRICS = columns(MINUTE_TOTALS, avg_latency_ms=DOUBLE, error_rate=DOUBLE)
STORED_METRICS = string_schema(*MINUTE_METRICS.names)

LINES = columns(file_name=STRING, line_no=LONG, landed_at=TIMESTAMP, line_text=STRING)
LOOKUP_REQUESTS = columns(
    request_id=LONG,
    requested_at=TIMESTAMP,
    service=STRING,
    from_ts=STRING,
    to_ts=STRING,
)
LOOKUP_RESPONSES = columns(
    request_id=LONG, responded_at=TIMESTAMP, status_code=INT, duration_ms=INT
)
INCIDENTS = columns(
    incident_id=LONG, service=STRING, started_at=TIMESTAMP, ended_at=TIMESTAMP
)
