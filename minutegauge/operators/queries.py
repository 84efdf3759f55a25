"""Named queries for cleaning, metrics, lookups and deduplication, both end to end and per step."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from minutegauge.archive import (
    read_archive_table,
    read_cleaned_events,
    export_metrics_csv,
)
from minutegauge.functions.measures import is_error
from minutegauge.functions.times import floor_time
from minutegauge.operators import (
    cleaning,
    dedup,
    field_types,
    history,
    lookup,
    lookup_log,
    metrics,
)
from minutegauge.scaling.ordering import with_global_position
from minutegauge.schemas import EVENTS, METRIC_KEY
from minutegauge.sources.stored_metrics import read_stored_metrics
from minutegauge.sources.tables import write_and_read_table
from minutegauge.sources.workspace import generate_temp_path

# Default lookup parameters.
LOOKUP_SERVICE = "Edge-Router"
LOOKUP_FROM = "2024-02-22T06:00:14Z"
LOOKUP_TO = "2024-02-26T20:00:00+02:00"


def normalize_keys(spark: SparkSession, archive: str) -> DataFrame:
    """Return the raw and normalized (trimmed, lowercased) event ID, service and event type."""
    return _compare_raw_and_cleaned(
        read_archive_table(spark, archive), *cleaning.REQUIRED_KEY_FIELDS
    )


def normalize_user_id(spark: SparkSession, archive: str) -> DataFrame:
    """Return the raw and trimmed user ID. Case is preserved and blank values become null."""
    return _compare_raw_and_cleaned(read_archive_table(spark, archive), "user_id")


def sanitize_latency(spark: SparkSession, archive: str) -> DataFrame:
    """Return each raw latency and its integer milliseconds (null if negative or non-numeric)."""
    return _compare_raw_and_cleaned(read_archive_table(spark, archive), "latency_ms")


def sanitize_status(spark: SparkSession, archive: str) -> DataFrame:
    """Return each raw status and its parsed code (null if below 100 or non-numeric)."""
    return _compare_raw_and_cleaned(read_archive_table(spark, archive), "status_code")


def event_minute(spark: SparkSession, archive: str) -> DataFrame:
    """Return each raw timestamp string and its UTC minute (null if unparseable)."""
    tagged = cleaning.tag_events(read_archive_table(spark, archive))
    return tagged.select("timestamp", floor_time("event_time").alias("event_ts"))


def tag_drop_reason(spark: SparkSession, archive: str) -> DataFrame:
    """Return the required fields of each raw row and the first validation check it fails."""
    tagged = cleaning.tag_events(read_archive_table(spark, archive))
    return tagged.select(*cleaning.REQUIRED_KEY_FIELDS, "timestamp", "drop_reason")


def keep_valid_events(spark: SparkSession, archive: str) -> DataFrame:
    """Return the cleaned valid events without writing them or adding audit timestamps."""
    return read_cleaned_events(spark, archive).select(*EVENTS.names)


def audit_timestamps(spark: SparkSession, archive: str) -> DataFrame:
    """Return each valid event's ingestion timestamp and this run's cleaning timestamp."""
    cleaned_at = cleaning.audit_timestamp().alias("cleaned_at")
    return read_cleaned_events(spark, archive).select(
        "event_id", "extracted_ts", cleaned_at
    )


def clean_events(spark: SparkSession, archive: str) -> DataFrame:
    """Return the cleaned layer after a CSV round trip."""
    cleaned = cleaning.to_cleaned_layer(read_cleaned_events(spark, archive))
    return write_and_read_table(
        cleaned, generate_temp_path(spark, "cleaned-events"), "csv"
    )


def drop_report(spark: SparkSession, archive: str) -> DataFrame:
    """Return the dropped event count for each of the four reasons, after a CSV round trip."""
    report = cleaning.drop_report(read_archive_table(spark, archive))
    return write_and_read_table(report, generate_temp_path(spark, "error-cases"), "csv")


def rejected_events(spark: SparkSession, archive: str) -> DataFrame:
    """Return a quarantine table of rejected raw events and their drop reasons, for repair."""
    rejected = cleaning.rejected_events(read_archive_table(spark, archive))
    return write_and_read_table(rejected, generate_temp_path(spark, "rejected-events"))


def classify_error(spark: SparkSession, archive: str) -> DataFrame:
    """Flag whether each valid event is an error. A null status is not an error."""
    error_flag = coalesce(is_error(), lit(False)).alias("is_error")
    return read_cleaned_events(spark, archive).select(
        "event_id", "status_code", error_flag
    )


def sort_metrics(spark: SparkSession, archive: str) -> DataFrame:
    """Return the minute metrics in export order: by minute, then service."""
    return metrics.sort_metrics(
        metrics.minute_metrics(read_cleaned_events(spark, archive))
    )


def minute_metrics(spark: SparkSession, archive: str) -> DataFrame:
    """Return request count, mean latency and error rate per service and minute, via CSV."""
    return write_and_read_table(
        sort_metrics(spark, archive), generate_temp_path(spark, "minute-metrics"), "csv"
    )


def request_count(spark: SparkSession, archive: str) -> DataFrame:
    """Count requests per service and minute without reading latency or status."""
    return _select_measure(read_cleaned_events(spark, archive), "request_count")


def avg_latency(spark: SparkSession, archive: str) -> DataFrame:
    """Return the mean non-null latency per service and minute."""
    return _select_measure(read_cleaned_events(spark, archive), "avg_latency_ms")


def status_count(spark: SparkSession, archive: str) -> DataFrame:
    """Count non-null statuses per service and minute."""
    return _select_measure(read_cleaned_events(spark, archive), "status_count")


def error_rate(spark: SparkSession, archive: str) -> DataFrame:
    """Return the error rate over non-null statuses per service and minute."""
    return _select_measure(read_cleaned_events(spark, archive), "error_rate")


def filter_service(
    spark: SparkSession, archive: str, *, service: str = LOOKUP_SERVICE
) -> DataFrame:
    """Filter the stored metrics by service, case-insensitively."""
    return lookup.filter_service(
        read_archive_table(spark, archive, "stored_metrics"), service
    )


def filter_time_range(
    spark: SparkSession,
    archive: str,
    *,
    from_ts: str = LOOKUP_FROM,
    to_ts: str = LOOKUP_TO,
) -> DataFrame:
    """Filter the stored metrics of all services to an inclusive time range."""
    return lookup.filter_time_range(
        read_archive_table(spark, archive, "stored_metrics"), from_ts, to_ts
    )


def present_metrics(spark: SparkSession, archive: str) -> DataFrame:
    """Format all rows of the metrics CSV for display."""
    return lookup.present(_export_and_read_metrics(spark, archive))


def query_metrics(
    spark: SparkSession,
    archive: str,
    *,
    service: str = LOOKUP_SERVICE,
    from_ts: str = LOOKUP_FROM,
    to_ts: str = LOOKUP_TO,
) -> DataFrame:
    """Filter the metrics CSV by service and time range, and format the rows for display."""
    return lookup.lookup(
        _export_and_read_metrics(spark, archive), service, from_ts, to_ts
    )


def lookup_in_time_order(
    spark: SparkSession,
    archive: str,
    *,
    service: str = "",
    from_ts: str = "",
    to_ts: str = "",
) -> DataFrame:
    """Return all lookup results numbered by time and service, regardless of timestamp format."""
    return with_global_position(
        lookup.lookup(_export_and_read_metrics(spark, archive), service, from_ts, to_ts)
    )


def metrics_health(spark: SparkSession, archive: str) -> DataFrame:
    """Return the row count of the metrics CSV as a health check."""
    return lookup.health(_export_and_read_metrics(spark, archive))


def lookup_batch_outcomes(spark: SparkSession, archive: str) -> DataFrame:
    """Return the validation outcome and result size of each logged lookup."""
    requests = read_archive_table(spark, archive, "lookup_requests")
    return lookup_log.compute_lookup_outcomes(
        requests, read_archive_table(spark, archive, "stored_metrics")
    )


def lookup_batch_rows(spark: SparkSession, archive: str) -> DataFrame:
    """Return the results of all logged single-service lookups."""
    requests = read_archive_table(spark, archive, "lookup_requests")
    return lookup_log.get_lookup_results(
        requests, read_archive_table(spark, archive, "stored_metrics")
    )


def stored_metrics_audit(spark: SparkSession, archive: str) -> DataFrame:
    """Count the stored metrics affected by each data quality issue that a lookup would mask."""
    return history.audit_stored_metrics(
        read_archive_table(spark, archive, "stored_metrics")
    )


def dedup_events(spark: SparkSession, archive: str) -> DataFrame:
    """Deduplicate valid events by ID, keeping the earliest ingested record."""
    return dedup.deduplicate(read_cleaned_events(spark, archive))


def duplicate_id_report(spark: SparkSession, archive: str) -> DataFrame:
    """Report duplicate event IDs and the number of distinct variants of each."""
    return dedup.find_duplicate_ids(read_cleaned_events(spark, archive))


def dedup_minute_metrics(spark: SparkSession, archive: str) -> DataFrame:
    """Return minute metrics over deduplicated events, with the number of duplicates removed."""
    return dedup.deduplicated_metrics(read_cleaned_events(spark, archive))


def schema_drift_report(spark: SparkSession, archive: str) -> DataFrame:
    """Report the fields and JSON types observed each day, flagging new or undeclared ones."""
    return field_types.detect_schema_drift(
        read_archive_table(spark, archive, "event_lines")
    )


def _compare_raw_and_cleaned(raw_events: DataFrame, *fields: str) -> DataFrame:
    raw_columns = [col(name).alias(f"raw_{name}") for name in fields]
    return raw_events.select(
        *raw_columns, *[cleaning.cleaned_fields()[name].alias(name) for name in fields]
    )


def _select_measure(events: DataFrame, measure: str) -> DataFrame:
    return metrics.minute_metrics(events).select(*METRIC_KEY, measure)


def _export_and_read_metrics(spark: SparkSession, archive: str) -> DataFrame:
    return read_stored_metrics(spark, export_metrics_csv(spark, archive))
