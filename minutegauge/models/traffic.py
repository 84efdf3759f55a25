"""Next-day request forecasting and service clustering based on daily traffic seasonality."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    avg,
    coalesce,
    col,
    collect_list,
    cos,
    explode,
    floor,
    greatest,
    least,
    lit,
    map_from_entries,
    sequence,
    sin,
    struct,
    transform,
    try_divide,
    when,
    zeroifnull,
)

from minutegauge.functions.times import (
    DAY,
    HOUR,
    Moment,
    timestamp_literal,
    to_epoch_minute,
    from_epoch_minute,
)
from minutegauge.models.k_means import k_means
from minutegauge.sources.workspace import materialize

HOURS_PER_DAY = DAY // HOUR

# Daily seasonality is modeled as a Fourier series with this many harmonics.
_NUM_HARMONICS = 2


def forecast_hourly_requests(
    events: DataFrame, day: Moment, history_days: int = 3
) -> DataFrame:
    """Return hourly actual, baseline and forecast requests on `day` for services seen before it.

    The baseline is the mean for the same hour over the previous `history_days`, so it reproduces
    past bursts. Smoothing decomposes it into level, daily seasonality and residual, and scales the
    last two by the fraction not explained by day-to-day noise (James-Stein shrinkage). A few days
    give a poor noise estimate, so the forecast averages the smoothed and baseline values.
    """
    baseline = col("baseline_requests")
    hour = col("hour")

    def average_over_day(value: Column) -> Column:
        return avg(value).over(Window.partitionBy("service"))

    def shrink(component: Column, degrees_of_freedom: int) -> Column:
        expected_noise = col("noise") * degrees_of_freedom / HOURS_PER_DAY
        return component * greatest(
            1 - try_divide(expected_noise, average_over_day(component * component)),
            lit(0),
        )

    angles = [
        hour * (2 * math.pi * harmonic / HOURS_PER_DAY)
        for harmonic in range(1, _NUM_HARMONICS + 1)
    ]
    fourier_terms = [trig_fn(angle) for angle in angles for trig_fn in (cos, sin)]
    variance = col("squares") / history_days - baseline * baseline
    components = {
        "level": average_over_day(baseline),
        "rhythm": sum(
            2 * average_over_day(baseline * term) * term for term in fourier_terms
        ),
        "noise": average_over_day(variance) / max(history_days - 1, 1),
    }
    level = col("level")
    seasonality = col("rhythm")
    smoothed = (
        level
        + shrink(seasonality, len(fourier_terms))
        + shrink(baseline - level - seasonality, HOURS_PER_DAY - 1 - len(fourier_terms))
    )
    day_start = to_epoch_minute(timestamp_literal(day))
    return (
        _build_hourly_history(events, day_start, history_days)
        .withColumns(components)
        .select(
            "service",
            from_epoch_minute(day_start + hour * HOUR).alias("hour_start"),
            "actual_requests",
            baseline,
            ((greatest(smoothed, lit(0.0)) + baseline) / 2).alias("forecast_requests"),
        )
    )


def cluster_services_by_traffic(
    events: DataFrame, k: int = 4, min_requests: int = 24
) -> DataFrame:
    """Cluster services with k-means on their distribution of requests by hour of day.

    `distance` is the Euclidean distance from a service's distribution to its cluster centroid.
    """
    hours = range(HOURS_PER_DAY)
    profiles = materialize(
        events.groupBy("service", F.hour("event_ts").alias("hour"))
        .count()
        .groupBy("service")
        .agg(
            F.sum("count").alias("request_count"),
            _collect_hourly_map(col("count")).alias("counts"),
        )
        .filter(col("request_count") >= min_requests)
        .withColumn("profile", transform(lit(list(hours)), _hourly_share))
        .drop("counts")
    )
    return k_means(profiles, "profile", k).select(
        "service",
        "request_count",
        (array_position("profile", array_max("profile")) - 1)
        .cast("int")
        .alias("peak_hour"),
        "cluster",
        "distance",
    )


def _build_hourly_history(
    events: DataFrame, day_start: Column, history_days: int
) -> DataFrame:
    """Build 24 hourly rows of actual and historical counts per service seen before `day_start`."""
    offset = to_epoch_minute("event_ts") - day_start
    days_back = least(-floor(offset / DAY), lit(history_days + 1)).alias("days_back")
    count = col("count")
    age_days = col("days_back")
    history_count = when(age_days.between(1, history_days), count.cast("double"))
    sums = {
        "actual_requests": F.sum(when(age_days == 0, count)),
        "baseline_requests": F.sum(history_count) / history_days,
        "squares": F.sum(history_count * history_count),
    }
    hour_stats = col("hours")[col("hour")]
    return (
        events.filter(offset < DAY)
        .groupBy("service", F.hour("event_ts").alias("hour"), days_back)
        .count()
        .groupBy("service", "hour")
        .agg(
            F.max(age_days).alias("days_back"),
            *[total.alias(name) for name, total in sums.items()]
        )
        .groupBy("service")
        .agg(
            F.max(age_days).alias("days_back"),
            _collect_hourly_map(struct(*sums)).alias("hours"),
        )
        .filter(age_days > 0)
        .withColumn("hour", explode(sequence(lit(0), lit(HOURS_PER_DAY - 1))))
        .select(
            "service",
            "hour",
            *[zeroifnull(hour_stats[name]).alias(name) for name in sums]
        )
    )


def _collect_hourly_map(value: Column) -> Column:
    """Aggregate a group into a map of hour to value, with at most 24 entries."""
    return map_from_entries(collect_list(struct("hour", value)))


def _hourly_share(hour: Column) -> Column:
    return coalesce(col("counts")[hour], lit(0)) / col("request_count")
