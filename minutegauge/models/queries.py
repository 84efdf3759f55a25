"""Named queries that fit a model on an archive and apply it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from minutegauge.archive import read_archive_table, read_cleaned_events
from minutegauge.functions.measures import is_error
from minutegauge.functions.times import timestamp_literal
from minutegauge.models import anomalies, root_causes, traffic
from minutegauge.models.imputation import FailureModel, LatencyModel
from minutegauge.models.incident_classifier import predict_incident_probability

# Default train/test split date: models train on earlier data and can be evaluated on the rest.
CUTOFF = "2024-03-01"


def metric_anomaly_scores(spark: SparkSession, archive: str) -> DataFrame:
    """Compute an unsupervised anomaly score for each service and minute."""
    return anomalies.score_anomalies(read_cleaned_events(spark, archive))


def incident_classifier(
    spark: SparkSession, archive: str, *, cutoff: str = CUTOFF
) -> DataFrame:
    """Return the incident probability and ticket label for each minute from the cutoff onward."""
    tickets = read_archive_table(spark, archive, "incidents")
    return predict_incident_probability(
        read_cleaned_events(spark, archive), tickets, cutoff
    )


def incident_root_cause_ranking(spark: SparkSession, archive: str) -> DataFrame:
    """Rank the services in each multi-service incident by root cause probability."""
    tickets = read_archive_table(spark, archive, "incidents")
    return root_causes.rank_root_causes(tickets, read_cleaned_events(spark, archive))


def request_volume_forecast(
    spark: SparkSession, archive: str, *, day: str = CUTOFF
) -> DataFrame:
    """Return forecast and actual hourly request counts per service for the given day."""
    return traffic.forecast_hourly_requests(read_cleaned_events(spark, archive), day)


def service_traffic_clusters(spark: SparkSession, archive: str) -> DataFrame:
    """Group services into four clusters by daily traffic profile."""
    return traffic.cluster_services_by_traffic(read_cleaned_events(spark, archive))


def latency_imputation(
    spark: SparkSession, archive: str, *, cutoff: str = CUTOFF
) -> DataFrame:
    """Estimate latency for events with a null latency or from the cutoff onward."""
    train_df, predict_df = _split_train_predict(
        read_cleaned_events(spark, archive), "latency_ms", cutoff
    )
    estimates = LatencyModel.fit(train_df).estimate(predict_df)
    return estimates.select(
        "event_id", "service", "event_ts", "latency_ms", "estimated_ms"
    )


def unknown_status_model(
    spark: SparkSession, archive: str, *, cutoff: str = CUTOFF
) -> DataFrame:
    """Estimate the error probability for events with a null status or from the cutoff onward."""
    train_df, predict_df = _split_train_predict(
        read_cleaned_events(spark, archive), "status_code", cutoff
    )
    estimates = FailureModel.fit(train_df).estimate(predict_df)
    return estimates.select(
        "event_id",
        "service",
        "event_ts",
        is_error().alias("is_error"),
        "error_probability",
    )


def _split_train_predict(
    events: DataFrame, target_col: str, cutoff: str
) -> tuple[DataFrame, DataFrame]:
    """Split events into a training set (before the cutoff, non-null `target_col`) and the rest."""
    is_training = col(target_col).isNotNull() & (
        col("event_ts") < timestamp_literal(cutoff)
    )
    return events.filter(is_training), events.filter(~is_training)
