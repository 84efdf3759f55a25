"""Latency percentiles, slowest requests and exponentially smoothed latency per service."""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import asc_nulls_last, col, desc, row_number, to_date

from minutegauge.functions.times import HOUR, floor_time
from minutegauge.operators.metrics import minute_metrics
from minutegauge.scaling.quantiles import build_histogram, compute_percentiles
from minutegauge.schemas import DOUBLE, columns


def hourly_percentiles(events: DataFrame) -> DataFrame:
    """Compute exact p50, p95, p99 and max latency per service and hour; null if none is known."""
    keys = ["hour_start", "service"]
    events_with_hour = events.withColumn("hour_start", floor_time("event_ts", HOUR))
    percentiles = {"p50_ms": 50, "p95_ms": 95, "p99_ms": 99, "max_ms": 100}
    result = compute_percentiles(
        build_histogram(events_with_hour, keys, "latency_ms"),
        keys,
        "latency_ms",
        percentiles,
    )
    return result.withColumnRenamed("total", "latency_count")


def slowest_requests(events: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the slowest requests per service and day. Each task shuffles only its own `top_n`."""
    tie_breakers = ("event_time", "event_id", "status_code", "user_id")
    rank_window = Window.partitionBy("service", "event_date").orderBy(
        desc("latency_ms"), *map(asc_nulls_last, tie_breakers)
    )
    return (
        events.filter(col("latency_ms").isNotNull())
        .withColumn("event_date", to_date("event_ts"))
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .select(
            "event_date",
            "service",
            "place",
            "event_id",
            "event_time",
            "latency_ms",
            "status_code",
            "user_id",
        )
    )


def smoothed_latency(
    events: DataFrame, alpha: float = 0.2, cap_factor: float = 3.0
) -> DataFrame:
    """Compute a spike-resistant exponential moving average of each service's per-minute latency.

    Each minute's mean latency is capped at `cap_factor * (level + 1)` and updates the level with
    weight `alpha`. The cap depends on the previous level, so minutes must be processed in order.
    """

    def smooth_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        prev_service = level = None
        for batch in batches:
            services = batch["service"]
            expected = []
            levels = []
            same_service = pc.equal(services[1:], services[:-1]).to_numpy(
                zero_copy_only=False
            )
            same_service = [services[0].as_py() == prev_service, *same_service.tolist()]
            for latency, has_level in zip(
                batch["avg_latency_ms"].to_numpy().tolist(), same_service
            ):
                expected.append(level if has_level else None)
                if has_level:
                    level = (1 - alpha) * level + alpha * min(
                        latency, cap_factor * (level + 1)
                    )
                else:
                    level = latency
                levels.append(level)
            prev_service = services[-1].as_py()
            batch = batch.append_column("expected_ms", pa.array(expected, pa.float64()))
            yield batch.append_column("level_ms", pa.array(levels, pa.float64()))

    latencies = (
        minute_metrics(events)
        .filter(col("avg_latency_ms").isNotNull())
        .select("service", "event_ts", "avg_latency_ms")
    )
    sorted_latencies = latencies.repartition("service").sortWithinPartitions(
        "service", "event_ts"
    )
    return sorted_latencies.mapInArrow(
        smooth_batches, columns(latencies.schema, expected_ms=DOUBLE, level_ms=DOUBLE)
    )
