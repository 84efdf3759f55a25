"""Detection of service errors, outages, latency spikes and traffic gaps.

All detectors take cleaned events and pre-aggregate them by minute before applying window functions.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lag, to_date, try_divide, when

from minutegauge.functions.measures import (
    error_rate,
    event_totals,
    is_error,
    sum_totals,
)
from minutegauge.functions.times import HOUR, add_minutes, floor_time, to_epoch_minute
from minutegauge.operators.metrics import minute_totals
from minutegauge.scaling.quantiles import (
    build_histogram,
    percentile,
    compute_percentiles,
    with_cumulative_weights,
)
from minutegauge.scaling.windows import RollingSum, sessionize_slots, with_rolling_sums
from minutegauge.schemas import METRIC_KEY
from minutegauge.sources.workspace import leaving_only_its_result, materialize


def detect_error_rate_spikes(
    events: DataFrame,
    baseline_minutes: int = 360,
    factor: int = 3,
    min_errors: int = 3,
    min_baseline_statuses: int = 10,
) -> DataFrame:
    """Return minutes whose error rate is at least `factor` times the service's trailing baseline."""
    baseline_sums = {
        "baseline_statuses": RollingSum("status_count", -baseline_minutes, -1),
        "baseline_errors": RollingSum("error_count", -baseline_minutes, -1),
    }
    errors, statuses, baseline_errors, baseline_statuses = (
        col(name).cast("decimal(18, 0)")
        for name in (
            "error_count",
            "status_count",
            "baseline_errors",
            "baseline_statuses",
        )
    )
    return (
        with_rolling_sums(minute_totals(events), ["service"], "event_ts", baseline_sums)
        .filter((errors >= min_errors) & (baseline_statuses >= min_baseline_statuses))
        .filter(errors * baseline_statuses >= baseline_errors * statuses * factor)
        .select(
            *METRIC_KEY,
            "error_count",
            "status_count",
            error_rate().alias("error_rate"),
            "baseline_statuses",
            try_divide("baseline_errors", "baseline_statuses").alias("baseline_rate"),
        )
    )


def detect_burn_rate_alerts(
    events: DataFrame,
    error_budget: Fraction = Fraction(1, 100),
    burn_rate: Fraction = Fraction("14.4"),
    min_statuses: int = 20,
) -> DataFrame:
    """Return minutes where both the trailing one-hour and five-minute windows reach `burn_rate`.

    `error_budget` is the allowed error rate; an hour at 14.4 times that rate consumes 2% of the
    monthly budget. The long window avoids paging on transient spikes, and the short window clears
    the alert soon after recovery. See Beyer et al., "The Site Reliability Workbook", chapter 5.
    """
    windows = {"long_": HOUR, "short_": 5}
    rolling_sums = {
        prefix + name: RollingSum(name, 1 - minutes, 0)
        for prefix, minutes in windows.items()
        for name in ("error_count", "status_count")
    }
    threshold = error_budget * burn_rate

    def reaches_threshold(prefix: str) -> Column:
        errors = col(f"{prefix}error_count")
        statuses = col(f"{prefix}status_count")
        return (errors > 0) & (
            errors * threshold.denominator >= statuses * threshold.numerator
        )

    def compute_burn_rate(prefix: str) -> Column:
        allowed = col(f"{prefix}status_count") * error_budget.numerator
        return try_divide(
            col(f"{prefix}error_count") * error_budget.denominator, allowed
        )

    return (
        with_rolling_sums(minute_totals(events), ["service"], "event_ts", rolling_sums)
        .filter(
            (col("long_status_count") >= min_statuses)
            & reaches_threshold("long_")
            & reaches_threshold("short_")
        )
        .select(
            *METRIC_KEY,
            "long_status_count",
            *[
                compute_burn_rate(prefix).alias(f"{prefix}burn_rate")
                for prefix in windows
            ],
        )
    )


@leaving_only_its_result
def latency_spikes(
    events: DataFrame, deviations: int = 5, min_latencies: int = 3
) -> DataFrame:
    """Return minutes whose median latency is more than `deviations` MADs above the daily median.

    The MAD (median absolute deviation) is computed per service and day, and is robust to outliers.
    """
    day_keys = ["service", "event_date"]
    minute_histogram = materialize(
        build_histogram(events, METRIC_KEY, "latency_ms")
    ).filter(col("weight") > 0)
    daily_histogram = minute_histogram.groupBy(
        "service", to_date("event_ts").alias("event_date"), "latency_ms"
    ).agg(F.sum("weight").alias("weight"))
    abs_deviations = (
        with_cumulative_weights(daily_histogram, day_keys, "latency_ms")
        .withColumn(
            "day_median_ms",
            percentile("latency_ms", 50).over(Window.partitionBy(*day_keys)),
        )
        .withColumn("distance", F.abs(col("latency_ms") - col("day_median_ms")))
    )
    baseline = compute_percentiles(
        abs_deviations,
        [*day_keys, "day_median_ms"],
        "distance",
        {"day_deviation_ms": 50},
    )
    threshold = (
        col("day_median_ms") + col("day_deviation_ms").cast("bigint") * deviations
    )
    return (
        compute_percentiles(
            minute_histogram, METRIC_KEY, "latency_ms", {"median_ms": 50}
        )
        .withColumnRenamed("total", "latency_count")
        .filter(col("latency_count") >= min_latencies)
        .withColumn("event_date", to_date("event_ts"))
        .join(baseline, day_keys)
        .filter(col("median_ms") > threshold)
        .select(
            *METRIC_KEY,
            "latency_count",
            "median_ms",
            "day_median_ms",
            "day_deviation_ms",
        )
    )


def detect_traffic_gaps(events: DataFrame, min_minutes: int = 30) -> DataFrame:
    """Return gaps of at least `min_minutes` empty minutes between a service's consecutive events.

    Such a gap cannot fit inside a time slot of that length, so only the first and last active
    minute of each slot are needed.
    """
    slots = events.groupBy("service", floor_time("event_ts", min_minutes)).agg(
        F.min("event_ts").alias("resumed_at"), F.max("event_ts").alias("last_active")
    )
    last_active = lag("last_active").over(
        Window.partitionBy("service").orderBy("resumed_at")
    )
    return (
        slots.select(
            "service", add_minutes(last_active, 1).alias("gap_start"), "resumed_at"
        )
        .withColumn(
            "silent_minutes",
            to_epoch_minute("resumed_at") - to_epoch_minute("gap_start"),
        )
        .filter(col("silent_minutes") >= min_minutes)
    )


def is_failing() -> Column:
    """Return whether a minute has at least two errors and an error rate of at least 50%."""
    errors = col("error_count")
    return (errors >= 2) & (errors * 2 >= col("status_count"))


def aggregate_outage_traffic(events: DataFrame, max_gap_minutes: int = 5) -> DataFrame:
    """Aggregate totals by failing minute and affected user (`hit_user`, null for non-errors).

    Failing minutes at most `max_gap_minutes` apart form one outage, identified by `first_minute`.
    """
    affected_user = when(is_error(), col("user_id")).alias("hit_user")
    traffic = materialize(
        events.groupBy(*METRIC_KEY, affected_user).agg(*event_totals())
    )
    failing_minutes = (
        traffic.groupBy(*METRIC_KEY).agg(*sum_totals()).filter(is_failing())
    )
    outages = sessionize_slots(
        failing_minutes, "service", "event_ts", "event_ts", max_gap_minutes
    )
    outage_minutes = outages.select(*METRIC_KEY, col("run_start").alias("first_minute"))
    return traffic.join(outage_minutes, list(METRIC_KEY))


@leaving_only_its_result
def outage_episodes(events: DataFrame, max_gap_minutes: int = 5) -> DataFrame:
    """Count requests, errors and affected users over the failing minutes of each service outage."""
    return (
        aggregate_outage_traffic(events, max_gap_minutes)
        .groupBy("service", "first_minute")
        .agg(
            F.max("event_ts").alias("last_minute"),
            count_distinct("event_ts").alias("failing_minutes"),
            F.sum("request_count").alias("request_count"),
            F.sum("error_count").alias("error_count"),
            count_distinct("hit_user").alias("affected_users"),
        )
    )
