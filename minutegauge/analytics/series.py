"""Per-minute time series for each service: rolling metrics, gap filling and model features.

Windows run over minute totals, so a service has at most 1,440 rows per day regardless of traffic.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    explode,
    lag,
    last,
    lead,
    least,
    lit,
    pmod,
    sequence,
    when,
)

from minutegauge.functions.measures import (
    error_rate,
    event_totals,
    mean_latency,
    measures,
)
from minutegauge.functions.numbers import floor_to_multiple
from minutegauge.functions.times import DAY, HOUR, to_epoch_minute, from_epoch_minute
from minutegauge.operators.metrics import minute_metrics, minute_totals
from minutegauge.scaling.ordering import repartition_for_fan_out
from minutegauge.scaling.windows import RollingSum, with_rolling_sums
from minutegauge.schemas import METRIC_KEY, TOTALS


def rolling_metrics(events: DataFrame, window_minutes: int = 15) -> DataFrame:
    """Compute metrics over the trailing time window ending at each minute that has an event."""
    rolling_sums = {
        f"rolling_{name}": RollingSum(name, 1 - window_minutes, 0)
        for name in TOTALS.names
    }
    rolling_totals = with_rolling_sums(
        minute_totals(events), ["service"], "event_ts", rolling_sums
    )
    return rolling_totals.select(*METRIC_KEY, *measures("rolling_"))


def dense_minutes(events: DataFrame) -> DataFrame:
    """Return all 1,440 minutes of each date a service has events on, with forward-filled latency.

    No calendar join is needed. Each active minute generates the empty minutes up to the next one,
    and a date's first active minute also generates those since midnight.
    """
    active_minute = col("active")
    minute = col("minute")
    service_window = Window.partitionBy("service").orderBy(active_minute)
    preceding_window = service_window.rowsBetween(Window.unboundedPreceding, -1)
    day_start = floor_to_multiple(active_minute, DAY)
    has_previous_in_day = lag(active_minute).over(service_window) >= day_start
    fill_ranges = (
        minute_metrics(events)
        .withColumn("active", to_epoch_minute("event_ts"))
        .withColumns(
            {
                "first": when(has_previous_in_day, active_minute).otherwise(day_start),
                "last": least(lead(active_minute).over(service_window), day_start + DAY)
                - 1,
                "earlier_latency": last("avg_latency_ms", ignorenulls=True).over(
                    preceding_window
                ),
            }
        )
    )
    is_active = minute == active_minute
    known_latency = when(minute >= active_minute, col("avg_latency_ms"))
    repartitioned = repartition_for_fan_out(fill_ranges, "service", day_start)
    return repartitioned.withColumn(
        "minute", explode(sequence("first", "last"))
    ).select(
        from_epoch_minute(minute).alias("event_ts"),
        "service",
        when(is_active, col("request_count")).otherwise(0).alias("request_count"),
        when(is_active, col("avg_latency_ms")).alias("avg_latency_ms"),
        when(is_active, col("status_count")).otherwise(0).alias("status_count"),
        when(is_active, col("error_rate")).alias("error_rate"),
        coalesce(known_latency, "earlier_latency").alias("last_latency_ms"),
    )


def minute_features(events: DataFrame) -> DataFrame:
    """Build model features per service and minute, with no look-ahead leakage."""
    minute = col("minute")
    service_window = Window.partitionBy("service").orderBy(minute)
    preceding_window = service_window.rangeBetween(Window.unboundedPreceding, -1)
    lookback_features = {
        **{
            f"hour_{name}": RollingSum(name, -HOUR, -1).over(service_window)
            for name in TOTALS.names
        },
        "requests_prev_1": RollingSum("request_count", -1, -1).over(service_window),
        "last_error": F.max(when(col("error_count") > 0, minute)).over(
            preceding_window
        ),
    }
    missing_latencies = col("request_count") - col("latency_count")
    return (
        events.groupBy(*METRIC_KEY)
        .agg(*event_totals(), count_distinct("user_id").alias("user_count"))
        .withColumn("minute", to_epoch_minute("event_ts"))
        .withColumns(lookback_features)
        .select(
            *METRIC_KEY,
            "request_count",
            mean_latency().alias("avg_latency_ms"),
            error_rate().alias("error_rate"),
            "user_count",
            (missing_latencies / col("request_count")).alias("missing_latency_share"),
            pmod(minute, lit(DAY)).cast("int").alias("minute_of_day"),
            "requests_prev_1",
            col("hour_request_count").alias("requests_prev_60"),
            mean_latency("hour_").alias("latency_prev_60"),
            error_rate("hour_").alias("error_rate_prev_60"),
            (minute - col("last_error")).alias("minutes_since_error"),
        )
    )
