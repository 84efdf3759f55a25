"""Named queries that replay an archive through a streaming job and return its output."""

from pyspark.sql import DataFrame, SparkSession

from minutegauge.archive import read_archive_table
from minutegauge.operators.history import get_valid_metrics
from minutegauge.sources.workspace import generate_temp_path
from minutegauge.streaming import layers, publishing, running
from minutegauge.streaming.job import StreamJob
from minutegauge.streaming.replay import replay_lines, replay_raw_events


def stream_refresh(spark: SparkSession, archive: str) -> DataFrame:
    """Return minute metrics from a streaming refresh of the JSON Lines files."""
    job = layers.ContinuousRefresh(spark, generate_temp_path(spark, "stream-refresh"))
    replay_lines(read_archive_table(spark, archive, "event_lines"), job)
    return job.result()


def stream_clean_events(spark: SparkSession, archive: str) -> DataFrame:
    """Return the stream's cleaned events, quarantining invalid rows."""
    return _replay_and_get_result(
        layers.ValidationJob(spark, generate_temp_path(spark, "stream-validation")),
        archive,
    )


def stream_dedup_events(spark: SparkSession, archive: str) -> DataFrame:
    """Deduplicate redelivered events, keeping the first valid record for each ID."""
    return _replay_and_get_result(
        layers.DeduplicationJob(spark, generate_temp_path(spark, "stream-dedup")),
        archive,
    )


def stream_minute_metrics(spark: SparkSession, archive: str) -> DataFrame:
    """Return minute metrics, updated as late events arrive."""
    return _replay_and_get_result(
        running.MinuteMetrics(spark, generate_temp_path(spark, "stream-metrics")),
        archive,
    )


def stream_drop_report(spark: SparkSession, archive: str) -> DataFrame:
    """Return running counts of dropped rows per ingestion date and source service."""
    return _replay_and_get_result(
        running.DropCounts(spark, generate_temp_path(spark, "stream-drops")), archive
    )


def stream_sliding_error_alerts(spark: SparkSession, archive: str) -> DataFrame:
    """Return the five-minute sliding windows in which a service's error rate is at least 50%."""
    return _replay_and_get_result(
        running.ErrorAlerts(spark, generate_temp_path(spark, "stream-alerts")), archive
    )


def stream_baseline_comparison(spark: SparkSession, archive: str) -> DataFrame:
    """Compare live hourly error rates with the historical baseline for the same hour of day."""
    history_df = get_valid_metrics(read_archive_table(spark, archive, "stored_metrics"))
    job = running.BaselineComparison(
        spark, generate_temp_path(spark, "stream-baseline"), history_df
    )
    return _replay_and_get_result(job, archive)


def stream_on_time_metrics(spark: SparkSession, archive: str) -> DataFrame:
    """Return minute metrics finalized after a ten-minute grace period, excluding late events."""
    job = publishing.OnTimeMetrics(spark, generate_temp_path(spark, "stream-on-time"))
    replay_raw_events(read_archive_table(spark, archive), job)
    job.close()
    return job.result()


def stream_latest_metrics(spark: SparkSession, archive: str) -> DataFrame:
    """Return the latest minute's metrics for each service."""
    return _replay_and_get_result(
        publishing.LatestMetrics(spark, generate_temp_path(spark, "stream-latest")),
        archive,
    )


def _replay_and_get_result(job: StreamJob, archive: str) -> DataFrame:
    replay_raw_events(read_archive_table(job.spark, archive), job)
    return job.result()
