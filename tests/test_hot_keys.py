"""Test skewed joins where one key has a third of the rows and neither side can be broadcast.

Adaptive query execution (AQE) splits a skewed partition only if both join inputs come directly
from a shuffle, which a small change to a job can break. The skew thresholds are scaled down here
to fit the synthetic data. Jobs that materialize their result are unwrapped to expose their plan.
"""

from inspect import unwrap

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    lit,
    md5,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
    when,
)

from minutegauge import valid_events
from minutegauge.analytics.users import recovery_times
from minutegauge.models.imputation import FailureModel, LatencyModel
from minutegauge.monitoring.alerts import outage_episodes
from minutegauge.monitoring.ingestion import ingest_lag
from minutegauge.monitoring.quality import statuses_by_event_type
from minutegauge.operators.history import get_valid_metrics, get_rejected_metrics
from minutegauge.operators.lookup_log import compute_lookup_outcomes
from minutegauge.session import overridden
from minutegauge.sources.workspace import materialize
from tests.comparing import to_arrow_table, assert_same_rows, get_query_plan

LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
}


@pytest.fixture(scope="module")
def raw(spark) -> DataFrame:
    """Return raw failure events, a third of which share the same service and timestamp."""
    row_id = col("id")
    is_hot = row_id % 3 == 0
    event_ts = timestamp_seconds(1_709_121_600 + when(is_hot, 0).otherwise(row_id * 60))
    events_df = spark.range(9000, numPartitions=8).select(
        md5(row_id.cast("string")).alias("event_id"),
        event_ts.cast("string").alias("timestamp"),
        when(is_hot, "hot").otherwise(row_id.cast("string")).alias("service"),
        md5(row_id.cast("string")).alias("event_type"),
        row_id.cast("string").alias("latency_ms"),
        lit("500").alias("status_code"),
        md5(row_id.cast("string")).alias("user_id"),
        timestamp_micros(unix_micros(event_ts) + row_id * 97).alias("extracted_ts"),
    )
    return materialize(events_df)


def to_stored_metrics(raw: DataFrame) -> DataFrame:
    return raw.selectExpr(
        "timestamp AS event_ts",
        "service",
        "'1' AS request_count",
        "string(sqrt(latency_ms)) AS avg_latency_ms",
        "'1' AS status_count",
        "'0' AS error_rate",
    )


def fit_and_estimate(model_cls: type, raw: DataFrame) -> DataFrame:
    return model_cls.fit(valid_events(raw)).estimate(valid_events(raw))


def recoveries_of_one_user_per_service(raw: DataFrame) -> DataFrame:
    return unwrap(recovery_times)(
        valid_events(raw.withColumn("user_id", col("service")))
    )


def quarantined_metrics(raw: DataFrame) -> DataFrame:
    metrics_df = to_stored_metrics(raw)
    return get_rejected_metrics(metrics_df, materialize(get_valid_metrics(metrics_df)))


def outcomes_of_lookups(raw: DataFrame) -> DataFrame:
    requests_df = raw.selectExpr(
        "xxhash64(event_id) AS request_id",
        "service",
        "timestamp AS from_ts",
        "timestamp AS to_ts",
    )
    return compute_lookup_outcomes(requests_df, to_stored_metrics(raw))


JOBS = {
    "recovery times": recoveries_of_one_user_per_service,
    "ingest lag": ingest_lag,
    "outage episodes": lambda raw: unwrap(outage_episodes)(valid_events(raw)),
    "event types": lambda raw: statuses_by_event_type(valid_events(raw)),
    "latency estimates": lambda raw: fit_and_estimate(LatencyModel, raw),
    "failure estimates": lambda raw: fit_and_estimate(FailureModel, raw),
    "quarantined metrics": quarantined_metrics,
    "lookup outcomes": outcomes_of_lookups,
}


@pytest.mark.parametrize("job", JOBS)
def test_skew_join_splits_hot_key_without_changing_result(spark, raw, job):
    with overridden(spark, LARGE_SCALE_CONF):
        result_df = JOBS[job](raw)
        actual = to_arrow_table(result_df)
    assert "skew=true" in get_query_plan(result_df)
    assert_same_rows(actual, to_arrow_table(JOBS[job](raw)))
