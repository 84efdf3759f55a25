"""Named monitoring queries for an archive's data feeds."""

from pyspark.sql import DataFrame, SparkSession

from minutegauge.archive import read_archive_table, read_cleaned_events
from minutegauge.monitoring import (
    alerts,
    ingestion,
    input_files,
    line_patterns,
    lookups,
    quality,
)


def input_volume(spark: SparkSession, archive: str) -> DataFrame:
    """Report events per second for each ingestion minute and its trailing hour."""
    return ingestion.input_volume(read_archive_table(spark, archive))


def ingest_lag(spark: SparkSession, archive: str) -> DataFrame:
    """Report hourly ingestion lag per service."""
    return ingestion.ingest_lag(read_archive_table(spark, archive))


def ingest_backlog(spark: SparkSession, archive: str) -> DataFrame:
    """Count the events awaiting ingestion at the start of each ingestion minute."""
    return ingestion.ingest_backlog(read_archive_table(spark, archive))


def minute_completeness(spark: SparkSession, archive: str) -> DataFrame:
    """Report how long each service's minute metrics take to become final."""
    return ingestion.minute_completeness(read_archive_table(spark, archive))


def input_file_report(spark: SparkSession, archive: str) -> DataFrame:
    """Summarise each input file's records, malformed lines, dropped rows and minutes covered."""
    return input_files.build_file_report(
        read_archive_table(spark, archive, "event_lines")
    )


def lookup_usage_by_hour(spark: SparkSession, archive: str) -> DataFrame:
    """Summarise hourly lookup usage: rejected requests, empty results and rows returned."""
    requests = read_archive_table(spark, archive, "lookup_requests")
    return lookups.summarize_lookup_usage(
        requests, read_archive_table(spark, archive, "stored_metrics")
    )


def lookup_response_health(spark: SparkSession, archive: str) -> DataFrame:
    """Summarise hourly lookup responses: retries, server errors, timeouts and durations."""
    requests = read_archive_table(spark, archive, "lookup_requests")
    return lookups.summarize_response_health(
        requests, read_archive_table(spark, archive, "lookup_responses")
    )


def drop_rate_by_hour(spark: SparkSession, archive: str) -> DataFrame:
    """Report the share of rows dropped per ingestion hour, by reason."""
    return ingestion.drop_rate_by_hour(read_archive_table(spark, archive))


def data_freshness(spark: SparkSession, archive: str) -> DataFrame:
    """Report each service's latest ingested minute and its staleness."""
    return ingestion.data_freshness(read_archive_table(spark, archive))


def field_quality_by_service(spark: SparkSession, archive: str) -> DataFrame:
    """Count missing, unparseable and out-of-range latency, status and user values per service."""
    return quality.profile_field_quality(read_archive_table(spark, archive))


def event_type_status_matrix(spark: SparkSession, archive: str) -> DataFrame:
    """Cross-tabulate each service's event types and status outcomes to check their consistency."""
    return quality.statuses_by_event_type(read_cleaned_events(spark, archive))


def missing_latency_share(spark: SparkSession, archive: str) -> DataFrame:
    """Report each service's hourly share of events without a valid latency, with an alert flag."""
    return quality.missing_latency_share(read_cleaned_events(spark, archive))


def corrupt_line_patterns(spark: SparkSession, archive: str) -> DataFrame:
    """Find recurring patterns in malformed lines, with an example and the likely producer."""
    return line_patterns.corrupt_line_patterns(read_archive_table(spark, archive))


def error_rate_spikes(spark: SparkSession, archive: str) -> DataFrame:
    """Detect minutes where a service's error rate reaches three times its trailing six-hour rate."""
    return alerts.detect_error_rate_spikes(read_cleaned_events(spark, archive))


def burn_rate_alerts(spark: SparkSession, archive: str) -> DataFrame:
    """Detect minutes where a service burns a 1% error budget fast enough to trigger a page."""
    return alerts.detect_burn_rate_alerts(read_cleaned_events(spark, archive))


def latency_spikes(spark: SparkSession, archive: str) -> DataFrame:
    """Detect minutes where a service's latency is far above its baseline for that day."""
    return alerts.latency_spikes(read_cleaned_events(spark, archive))


def silent_service_gaps(spark: SparkSession, archive: str) -> DataFrame:
    """Detect gaps of at least 30 minutes in which a service sent no events."""
    return alerts.detect_traffic_gaps(read_cleaned_events(spark, archive))


def outage_episodes(spark: SparkSession, archive: str) -> DataFrame:
    """Group each service's failing minutes into outages and report the affected users."""
    return alerts.outage_episodes(read_cleaned_events(spark, archive))
