"""Sketches that are stored once and merged into longer periods without rereading the events."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_n_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    spark_partition_id,
    to_date,
    when,
)

from minutegauge.functions.measures import is_error
from minutegauge.functions.times import HOUR, floor_time
from minutegauge.schemas import ALL_SERVICES

ALL_DATES = "all"

# A KLL sketch is exact up to this many values. Beyond that, it retains about three times as
# many and has a rank error below 0.1%.
_KLL_SIZE = 4096

# A HyperLogLog sketch of 2^15 registers takes up to 32 KB and has a standard error of 0.6%.
_HLL_BITS = 15

# The frequent-items sketch undercounts by less than this factor * event count / sketch size.
_FREQUENT_ITEMS_ERROR = 3.5

# Number of tasks in the first merge stage of the frequent-items sketches.
_MERGE_TASKS = 256


def build_latency_sketches(events: DataFrame) -> DataFrame:
    """Build a KLL quantile sketch of the non-null latencies per service and hour."""
    return (
        events.filter(col("latency_ms").isNotNull())
        .groupBy("service", floor_time("event_ts", HOUR).alias("hour_start"))
        .agg(kll_sketch_agg_bigint("latency_ms", _KLL_SIZE).alias("sketch"))
    )


def estimate_percentiles(sketches: DataFrame) -> DataFrame:
    """Estimate daily and overall percentiles per service from `build_latency_sketches` output."""
    quantiles = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
    estimates = kll_sketch_get_quantile_bigint("sketch", lit(list(quantiles.values())))
    return (
        sketches.withColumn("period", _explode_date_rollup("hour_start"))
        .groupBy("service", "period")
        .agg(kll_merge_agg_bigint("sketch", _KLL_SIZE).alias("sketch"))
        .select(
            "service",
            "period",
            kll_sketch_get_n_bigint("sketch").alias("latency_count"),
            *[
                estimates[index].cast("double").alias(name)
                for index, name in enumerate(quantiles)
            ],
        )
    )


def build_user_sketches(events: DataFrame) -> DataFrame:
    """Build HyperLogLog sketches of all users and of users with errors, per service and date."""
    affected_user = when(is_error(), col("user_id"))
    return events.groupBy("service", to_date("event_ts").alias("event_date")).agg(
        count("*").alias("request_count"),
        hll_sketch_agg("user_id", _HLL_BITS).alias("users"),
        hll_sketch_agg(affected_user, _HLL_BITS).alias("hit_users"),
    )


def estimate_distinct_users(sketches: DataFrame) -> DataFrame:
    """Estimate distinct users from `build_user_sketches` output, cubed by service and date."""
    return (
        sketches.withColumn("period", _explode_date_rollup("event_date"))
        .withColumn("service", explode(array("service", lit(ALL_SERVICES))))
        .groupBy("service", "period")
        .agg(
            F.sum("request_count").alias("request_count"),
            hll_sketch_estimate(hll_union_agg("users")).alias("user_count"),
            hll_sketch_estimate(hll_union_agg("hit_users")).alias("affected_users"),
        )
    )


def heavy_users(
    events: DataFrame, share: float = 0.005, tolerance: float = 0.001
) -> DataFrame:
    """Return every user with at least `share` of the requests, and none below `share - tolerance`.

    Each task builds one fixed-size frequent-items sketch, which avoids a shuffle by user. The
    error is guaranteed to stay within half the tolerance, regardless of row order.
    """
    threshold = share - tolerance / 2
    sketch_size = lit(math.ceil(_FREQUENT_ITEMS_ERROR / (tolerance / 2)))
    top_n = lit(math.ceil(1 / (share - tolerance)))
    return (
        events.filter(col("user_id").isNotNull())
        .groupBy(spark_partition_id() % _MERGE_TASKS)
        .agg(
            call_function("approx_top_k_accumulate", "user_id", sketch_size).alias(
                "sketch"
            ),
            count("*").alias("requests"),
        )
        # Group by a constant, because Spark cannot merge sketches over an empty input.
        .groupBy(lit(True))
        .agg(
            call_function("approx_top_k_combine", "sketch", sketch_size).alias(
                "sketch"
            ),
            F.sum("requests").alias("total_requests"),
        )
        .select(
            inline(call_function("approx_top_k_estimate", "sketch", top_n)).alias(
                "user_id", "estimated_requests"
            ),
            "total_requests",
        )
        .filter(col("estimated_requests") >= col("total_requests") * threshold)
    )


def _explode_date_rollup(time_col: str) -> Column:
    return explode(array(to_date(time_col).cast("string"), lit(ALL_DATES)))
