"""Named analytics queries over the cleaned events of an archive."""

from pyspark.sql import DataFrame, SparkSession

from minutegauge.analytics import (
    change_points,
    clipping,
    dashboards,
    incidents,
    latency,
    series,
    sketches,
    spread,
    users,
)
from minutegauge.archive import read_archive_table, read_cleaned_events
from minutegauge.monitoring.ingestion import latest_ingestion_time
from minutegauge.sources.tables import write_and_read_table
from minutegauge.sources.workspace import generate_temp_path


def metrics_rollup(spark: SparkSession, archive: str) -> DataFrame:
    """Roll up metrics to five-minute, hourly and daily grains, per service and overall."""
    return dashboards.metrics_rollup(read_cleaned_events(spark, archive))


def status_class_breakdown(spark: SparkSession, archive: str) -> DataFrame:
    """Count each service's hourly requests by status class, to isolate server errors."""
    return dashboards.status_classes(read_cleaned_events(spark, archive))


def worst_services_per_hour(spark: SparkSession, archive: str) -> DataFrame:
    """Return the five services with the highest error rate in each hour."""
    return dashboards.top_services_by_error_rate(read_cleaned_events(spark, archive))


def error_budget_burn(spark: SparkSession, archive: str) -> DataFrame:
    """Compute each service's burn rate against a 1% monthly error budget."""
    return dashboards.error_budget_burn(read_cleaned_events(spark, archive))


def day_over_day_metrics(spark: SparkSession, archive: str) -> DataFrame:
    """Compare each service's hourly metrics with the same hour a day earlier."""
    as_of = latest_ingestion_time(read_archive_table(spark, archive))
    return dashboards.day_over_day(read_cleaned_events(spark, archive), as_of)


def rolling_metrics(spark: SparkSession, archive: str) -> DataFrame:
    """Compute each service's metrics over a trailing 15-minute window."""
    return series.rolling_metrics(read_cleaned_events(spark, archive))


def dense_minute_series(spark: SparkSession, archive: str) -> DataFrame:
    """Return gap-filled minute metrics for charts and models."""
    return series.dense_minutes(read_cleaned_events(spark, archive))


def service_minute_features(spark: SparkSession, archive: str) -> DataFrame:
    """Write and return a feature table per service and minute, with no look-ahead leakage."""
    features = series.minute_features(read_cleaned_events(spark, archive))
    return write_and_read_table(features, generate_temp_path(spark, "minute-features"))


def latency_percentiles(spark: SparkSession, archive: str) -> DataFrame:
    """Compute the exact median and tail latency per service and hour."""
    return latency.hourly_percentiles(read_cleaned_events(spark, archive))


def slowest_requests(spark: SparkSession, archive: str) -> DataFrame:
    """Return the ten slowest requests per service and day."""
    return latency.slowest_requests(read_cleaned_events(spark, archive))


def clipped_latency_baseline(spark: SparkSession, archive: str) -> DataFrame:
    """Compute each service's baseline latency and alert threshold, excluding high outliers."""
    return clipping.sigma_clipped_baseline(read_cleaned_events(spark, archive))


def smoothed_latency(spark: SparkSession, archive: str) -> DataFrame:
    """Compute a spike-resistant exponential moving average of each service's latency."""
    return latency.smoothed_latency(read_cleaned_events(spark, archive))


def latency_change_points(spark: SparkSession, archive: str) -> DataFrame:
    """Detect sustained shifts in each service's hourly median latency."""
    return change_points.latency_change_points(read_cleaned_events(spark, archive))


def user_sessions(spark: SparkSession, archive: str) -> DataFrame:
    """Return each user's sessions with their error count and mean latency."""
    return users.user_sessions(read_cleaned_events(spark, archive))


def error_recovery_time(spark: SparkSession, archive: str) -> DataFrame:
    """Compute the time from each failed request to the user's next success on that service."""
    return users.recovery_times(read_cleaned_events(spark, archive))


def incident_impact(spark: SparkSession, archive: str) -> DataFrame:
    """Summarize the requests, errors, latency and affected users of each reported incident."""
    tickets = read_archive_table(spark, archive, "incidents")
    return incidents.incident_impact(tickets, read_cleaned_events(spark, archive))


def incident_detection_delay(spark: SparkSession, archive: str) -> DataFrame:
    """Compute the delay from each incident's reported start to its detection, if any."""
    tickets = read_archive_table(spark, archive, "incidents")
    return incidents.detection_delays(tickets, read_cleaned_events(spark, archive))


def service_error_correlation(spark: SparkSession, archive: str) -> DataFrame:
    """Correlate each service's error rate with those of the ten busiest services."""
    return spread.error_correlation(read_cleaned_events(spark, archive))


def error_cascades(spark: SparkSession, archive: str) -> DataFrame:
    """Group failing minutes into cascades, linked across services by shared affected users."""
    return spread.error_cascades(read_cleaned_events(spark, archive))


def approx_latency_percentiles(spark: SparkSession, archive: str) -> DataFrame:
    """Estimate daily and overall latency percentiles by merging stored hourly sketches."""
    latency_sketches = sketches.build_latency_sketches(
        read_cleaned_events(spark, archive)
    )
    return sketches.estimate_percentiles(
        write_and_read_table(latency_sketches, generate_temp_path(spark, "latencies"))
    )


def approx_distinct_users(spark: SparkSession, archive: str) -> DataFrame:
    """Estimate active and affected users per service and day by merging stored daily sketches."""
    user_sketches = sketches.build_user_sketches(read_cleaned_events(spark, archive))
    return sketches.estimate_distinct_users(
        write_and_read_table(user_sketches, generate_temp_path(spark, "users"))
    )


def approx_heavy_users(spark: SparkSession, archive: str) -> DataFrame:
    """Find the users with at least 0.5% of all requests, using bounded memory."""
    return sketches.heavy_users(read_cleaned_events(spark, archive))
