"""Metrics at coarser time grains, computed from totals so that all events are weighted equally."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    inline,
    lit,
    row_number,
    struct,
    trunc,
    try_divide,
    when,
)

from minutegauge.functions.measures import (
    error_rate,
    event_totals,
    is_timeout,
    mean_latency,
    measures,
    sum_totals,
)
from minutegauge.functions.numbers import sortable_ratio
from minutegauge.functions.times import DAY, HOUR, add_minutes, floor_time
from minutegauge.operators.metrics import daily_totals, hourly_totals
from minutegauge.schemas import ALL_SERVICES, TOTALS

# Length of each grain in minutes. The finest grain must evenly divide all the others.
GRAINS = {"five_minutes": 5, "hour": HOUR, "day": DAY}


def metrics_rollup(events: DataFrame) -> DataFrame:
    """Roll up metrics to every grain, per service and across all services, in a single pass."""
    finest_bucket = floor_time("event_ts", min(GRAINS.values())).alias("start")
    periods = [
        struct(
            lit(grain).alias("grain"),
            floor_time("start", minutes).alias("period_start"),
        )
        for grain, minutes in GRAINS.items()
    ]
    group_keys = ["grain", "period_start", "service"]
    return (
        events.groupBy(finest_bucket, "service")
        .agg(*event_totals())
        .select("*", inline(array(*periods)))
        .withColumn("service", explode(array("service", lit(ALL_SERVICES))))
        .groupBy(*group_keys)
        .agg(*sum_totals())
        .select(*group_keys, *measures())
    )


def status_classes(events: DataFrame) -> DataFrame:
    """Count each service's hourly requests by status class, with timeouts and the 5xx rate."""
    status = col("status_code")
    class_counts = {
        n: count_if(status.between(n * 100, n * 100 + 99)) for n in range(1, 6)
    }
    return events.groupBy(
        floor_time("event_ts", HOUR).alias("hour_start"), "service"
    ).agg(
        *[count.alias(f"count_{n}xx") for n, count in class_counts.items()],
        count_if(status >= 600).alias("count_other"),
        count_if(status.isNull()).alias("count_unknown"),
        count_if(is_timeout()).alias("timeout_count"),
        try_divide(class_counts[5], F.count(status)).alias("server_error_rate"),
    )


def top_services_by_error_rate(
    events: DataFrame, top_n: int = 5, min_statuses: int = 5
) -> DataFrame:
    """Return each hour's `top_n` services by error rate, among those with enough traffic."""
    error_count = col("error_count")
    status_count = col("status_count")
    rank_window = Window.partitionBy("hour_start").orderBy(
        sortable_ratio(error_count, status_count).desc(), error_count.desc(), "service"
    )
    return (
        hourly_totals(events)
        .filter((status_count >= min_statuses) & (error_count > 0))
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .select("hour_start", "place", "service", error_count, status_count)
        .withColumn("error_rate", error_rate())
    )


def error_budget_burn(
    events: DataFrame, statuses_per_allowed_error: int = 100
) -> DataFrame:
    """Compute each service's daily burn rate of its monthly error budget, where 1 is on target."""

    def budget_ratio(error_col: str, status_col: str) -> Column:
        return try_divide(col(error_col) * statuses_per_allowed_error, col(status_col))

    month_to_date = Window.partitionBy("service", trunc("event_date", "month")).orderBy(
        "event_date"
    )
    is_over_budget = col("month_errors") * statuses_per_allowed_error > col(
        "month_statuses"
    )
    return (
        daily_totals(events)
        .select(
            "service",
            "event_date",
            "status_count",
            "error_count",
            budget_ratio("error_count", "status_count").alias("burn_rate"),
            F.sum("status_count").over(month_to_date).alias("month_statuses"),
            F.sum("error_count").over(month_to_date).alias("month_errors"),
        )
        .withColumn("budget_used", budget_ratio("month_errors", "month_statuses"))
        .withColumn("exhausted", is_over_budget)
    )


def day_over_day(events: DataFrame, as_of: Column) -> DataFrame:
    """Compare each service's hourly metrics up to `as_of` with the same hour a day earlier.

    Each hourly row is also shifted forward by a day, so hours whose traffic dropped to zero still
    get a row.
    """
    is_previous = col("is_previous")
    aligned_hour = when(is_previous, add_minutes("hour_start", DAY)).otherwise(
        col("hour_start")
    )
    conditions_by_prefix = {"": ~is_previous, "previous_": is_previous}
    return (
        hourly_totals(events)
        .withColumn("is_previous", explode(lit([False, True])))
        .withColumn("hour_start", aligned_hour)
        .filter(col("hour_start") <= as_of)
        .groupBy("hour_start", "service")
        .agg(
            *[
                F.sum(when(condition, col(name)).otherwise(0)).alias(prefix + name)
                for prefix, condition in conditions_by_prefix.items()
                for name in TOTALS.names
            ]
        )
        .select(
            "hour_start",
            "service",
            *measures(),
            "previous_request_count",
            mean_latency("previous_").alias("previous_avg_latency_ms"),
            error_rate("previous_").alias("previous_error_rate"),
            try_divide("request_count", "previous_request_count").alias(
                "request_ratio"
            ),
        )
    )
