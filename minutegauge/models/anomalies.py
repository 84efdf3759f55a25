"""Unsupervised anomaly detection: learn each service's baseline and score every minute against it.

Three signals are tracked: the error rate, the fraction of missing latencies, and the log latency
of requests that did not fail. A z-score is a signal's deviation from its baseline in standard
errors, which makes services comparable regardless of latency and traffic.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    lit,
    log1p,
    sqrt,
    try_divide,
    when,
    zeroifnull,
)

from minutegauge.functions.measures import (
    error_rate,
    event_totals,
    is_error,
    mean_latency,
)
from minutegauge.functions.times import HOUR
from minutegauge.models.shrinkage import shrunk_mean
from minutegauge.scaling.windows import RollingSum, with_rolling_sums
from minutegauge.schemas import METRIC_KEY
from minutegauge.sources.workspace import materialize

SIGNALS = ("errors", "gaps", "slowness")

# The baseline uses this trailing window, in minutes, so a sustained change stops being anomalous.
# It is shrunk toward the service's long-run mean, with the prior weight given as an event count.
_BASELINE_WINDOW = (-6 * HOUR, -30)
_LONG_RUN_PRIOR_WEIGHT = 50

# Baselines drift by about this fraction of the per-event variance, regardless of sample size.
# Without this term, every small fluctuation in a high-traffic service would be significant.
_OVERDISPERSION = 0.1

# Variance floor. Without it, a service's first error would have an infinite z-score.
_MIN_VARIANCE = 0.04


def aggregate_minute_signals(events: DataFrame) -> DataFrame:
    """Aggregate events into minute totals, with each signal's count, sum and sum of squares."""
    signal_values = {
        "errors": is_error().cast("double"),
        "gaps": col("latency_ms").isNull().cast("double"),
        "slowness": when(is_error(), None).otherwise(log1p("latency_ms")),
    }
    moments = [
        aggregate.alias(f"{signal}_{moment}")
        for signal, value in signal_values.items()
        for moment, aggregate in (
            ("count", F.count(value)),
            ("sum", F.sum(value)),
            ("squares", F.sum(value * value)),
        )
    ]
    return events.groupBy(*METRIC_KEY).agg(*event_totals(), *moments)


def fit_profiles(minute_stats: DataFrame) -> DataFrame:
    """Compute the long-run mean and variance of each signal per service."""
    estimates = []
    for signal in SIGNALS:
        count = F.sum(f"{signal}_count")
        mean = try_divide(F.sum(f"{signal}_sum"), count)
        variance = try_divide(F.sum(f"{signal}_squares"), count) - mean * mean
        estimates += [
            mean.alias(f"{signal}_mean"),
            variance.alias(f"{signal}_variance"),
        ]
    return minute_stats.groupBy("service").agg(*estimates)


def with_z_scores(
    minute_stats: DataFrame, profiles: DataFrame, windows: Mapping[str, tuple[int, int]]
) -> DataFrame:
    """Add `<signal>_<window>`, the non-null z-score of each signal over each window of minutes."""
    rolling_sums = {
        f"{signal}_{name}_{moment}": RollingSum(f"{signal}_{moment}", *bounds)
        for name, bounds in {**windows, "past": _BASELINE_WINDOW}.items()
        for signal in SIGNALS
        for moment in ("count", "sum")
    }
    z_scores = {
        f"{signal}_{name}": _z_score(signal, name)
        for signal in SIGNALS
        for name in windows
    }
    return (
        with_rolling_sums(minute_stats, ["service"], "event_ts", rolling_sums)
        .join(profiles, "service", "left")
        .withColumns(z_scores)
        .select(*minute_stats.columns, *z_scores)
    )


def score_anomalies(events: DataFrame) -> DataFrame:
    """Return per-minute metrics with an anomaly score based on each minute and its neighbours.

    Only positive z-scores count: unusually low latency or error rates need no attention.
    """
    minute_stats = materialize(aggregate_minute_signals(events))
    windows = {"now": (0, 0), "nearby": (-2, 2)}
    positive_z = [
        greatest(f"{signal}_{name}", lit(0.0)) for signal in SIGNALS for name in windows
    ]
    return with_z_scores(minute_stats, fit_profiles(minute_stats), windows).select(
        *METRIC_KEY,
        "request_count",
        mean_latency().alias("avg_latency_ms"),
        error_rate().alias("error_rate"),
        sqrt(sum(z * z for z in positive_z) / len(windows)).alias("anomaly_score"),
    )


def _z_score(signal: str, window_name: str) -> Column:
    past_sum = f"{signal}_past_sum"
    past_count = f"{signal}_past_count"
    long_run_mean = coalesce(f"{signal}_mean", try_divide(past_sum, past_count))
    baseline = shrunk_mean(past_sum, past_count, long_run_mean, _LONG_RUN_PRIOR_WEIGHT)
    count = col(f"{signal}_{window_name}_count")
    variance = greatest(f"{signal}_variance", lit(_MIN_VARIANCE))
    residual = col(f"{signal}_{window_name}_sum") - count * baseline
    return zeroifnull(
        try_divide(residual, sqrt(variance * count * (1 + count * _OVERDISPERSION)))
    )
