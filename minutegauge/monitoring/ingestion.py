"""Ingestion volume, lag, backlog, drop rate and freshness metrics, computed from raw events."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from minutegauge.functions.numbers import floor_to_multiple
from minutegauge.functions.times import (
    DAY,
    HOUR,
    MICROS_PER_MINUTE,
    MICROS_PER_SECOND,
    WEEK,
    add_minutes,
    floor_time,
    micros_between,
    to_epoch_minute,
)
from minutegauge.operators.cleaning import drop_counts, tag_events, valid_events
from minutegauge.scaling.quantiles import compute_binned_percentiles
from minutegauge.scaling.windows import (
    RunningAggregate,
    RollingSum,
    with_running_aggregates,
    with_rolling_sums,
)
from minutegauge.schemas import DROP_REASONS, MALFORMED_COLUMN, METRIC_KEY
from minutegauge.sources.workspace import materialize


def latest_ingestion_time(raw: DataFrame) -> Column:
    """Return the latest ingestion time, used instead of the wall clock for deterministic reruns."""
    return raw.agg(F.max("extracted_ts")).scalar()


def input_volume(raw: DataFrame, trailing_minutes: int = HOUR) -> DataFrame:
    """Return row counts per ingestion minute, with current and trailing events per second."""
    minute_counts = (
        tag_events(raw)
        .groupBy(floor_time("extracted_ts").alias("ingest_minute"))
        .agg(
            count("*").alias("raw_rows"),
            count_if(col("drop_reason").isNull()).alias("valid_rows"),
            count(MALFORMED_COLUMN).alias("malformed_rows"),
        )
    )
    rolling_sums = {"trailing_rows": RollingSum("raw_rows", 1 - trailing_minutes, 0)}
    return with_rolling_sums(minute_counts, [], "ingest_minute", rolling_sums).select(
        *minute_counts.columns,
        (col("raw_rows") / 60).alias("events_per_second"),
        (col("trailing_rows") / (60 * trailing_minutes)).alias(
            "trailing_events_per_second"
        ),
    )


def ingest_lag(raw: DataFrame, late_after_seconds: int = 600) -> DataFrame:
    """Summarize ingestion lag per ingestion hour and service, with exact percentiles.

    Lag is negative if the producer's clock is ahead. Microsecond lags have high cardinality, so
    they are first counted in one-second bins, and only bins containing a percentile are sorted.
    """
    keys = ["ingest_hour", "service"]
    lag = col("lag")
    lags = (
        valid_events(raw)
        .select(
            floor_time("extracted_ts", HOUR).alias("ingest_hour"),
            "service",
            micros_between("event_time", "extracted_ts").alias("lag"),
        )
        .withColumn("band", floor_to_multiple(lag, MICROS_PER_SECOND))
    )
    bins = materialize(
        lags.groupBy(*keys, "band").agg(
            count("*").alias("weight"),
            F.max(lag).alias("longest"),
            count_if(lag > late_after_seconds * MICROS_PER_SECOND).alias("late_count"),
            count_if(lag < 0).alias("early_count"),
        )
    )
    outlier_stats = bins.groupBy(*keys).agg(
        F.max("longest").alias("max"),
        F.sum("late_count").alias("late_count"),
        F.sum("early_count").alias("early_count"),
    )
    return (
        compute_binned_percentiles(lags, bins, keys, "lag", {"median": 50, "p95": 95})
        .join(outlier_stats, keys)
        .select(
            *keys,
            col("total").alias("event_count"),
            *[
                (col(name) / MICROS_PER_SECOND).alias(f"{name}_lag_seconds")
                for name in ("median", "p95", "max")
            ],
            "late_count",
            "early_count",
        )
    )


def ingest_backlog(raw: DataFrame) -> DataFrame:
    """Count events that had occurred but not yet arrived at the start of each ingestion minute.

    Exploding an event into one row per pending minute would produce millions of rows for a clock
    stuck in 1970. Instead, each event emits deltas at the start and end of its pending interval,
    which are summed in reverse time order: the backlog at a minute is the number of events that
    arrive after it, minus those that have not yet occurred.
    """
    occurred_at = _ceil_minute_micros("event_time")
    ingested_at = _ceil_minute_micros("extracted_ts")
    is_delayed = col("drop_reason").isNull() & (occurred_at < ingested_at)
    intervals = (
        tag_events(raw)
        .groupBy(
            unix_micros(floor_time("extracted_ts")).alias("ingest_minute"),
            when(is_delayed, occurred_at).alias("since"),
            when(is_delayed, ingested_at).alias("until"),
        )
        .agg(count("*").alias("events"), F.min("event_time").alias("oldest"))
    )
    marker_type = col("mark")
    sign = when(marker_type == "until", 1).when(marker_type == "since", -1)
    timeline = materialize(
        intervals.unpivot(
            ["events", "oldest"], ["ingest_minute", "since", "until"], "mark", "minute"
        )
        .filter(col("minute").isNotNull())
        .groupBy("minute")
        .agg(
            bool_or(marker_type == "ingest_minute").alias("is_reported"),
            F.sum(sign * col("events")).alias("change"),
            F.min(when(marker_type == "until", col("oldest"))).alias("oldest"),
        )
    )
    aggregates = {
        "backlog_events": RunningAggregate("sum", "change", include_current=False),
        "oldest_to_come": RunningAggregate("min", "oldest", include_current=False),
    }
    return (
        with_running_aggregates(
            timeline, [], -col("minute"), WEEK * MICROS_PER_MINUTE, aggregates
        )
        .filter("is_reported")
        .select(
            timestamp_micros("minute").alias("as_of"),
            "backlog_events",
            when(col("backlog_events") > 0, col("oldest_to_come")).alias(
                "oldest_pending"
            ),
        )
    )


def minute_completeness(
    raw: DataFrame, waits: Sequence[int] = (0, 1, 5, 10, HOUR, DAY)
) -> DataFrame:
    """Measure each service's metric completeness at each of `waits` minutes after a minute ends.

    `arrived_share` is the fraction of events ingested by then, and `final_share` is the fraction of
    minutes that received no later events. Use them to choose a grace period for on-time publishing.
    """

    def count_arrivals(wait_minutes: int) -> Column:
        is_on_time = col("extracted_ts") < add_minutes("event_ts", 1 + wait_minutes)
        return struct(
            lit(wait_minutes).alias("wait_minutes"),
            count_if(is_on_time).alias("arrived"),
        )

    event_count = col("events")
    arrived_count = col("arrived")
    return (
        valid_events(raw)
        .groupBy(*METRIC_KEY)
        .agg(
            count("*").alias("events"),
            array(*map(count_arrivals, waits)).alias("arrivals"),
        )
        .select("service", event_count, inline("arrivals"))
        .groupBy("service", "wait_minutes")
        .agg(
            F.sum(event_count).alias("event_count"),
            (F.sum(arrived_count) / F.sum(event_count)).alias("arrived_share"),
            count("*").alias("minute_count"),
            (count_if(arrived_count == event_count) / count("*")).alias("final_share"),
        )
    )


def drop_rate_by_hour(raw: DataFrame) -> DataFrame:
    """Return the dropped row count and drop rate per ingestion hour and drop reason."""
    return (
        tag_events(raw)
        .groupBy(floor_time("extracted_ts", HOUR).alias("ingest_hour"))
        .agg(count("*").alias("raw_rows"), *drop_counts())
        .unpivot(
            ["ingest_hour", "raw_rows"],
            list(DROP_REASONS),
            "error_type",
            "dropped_rows",
        )
        .select("ingest_hour", "error_type", "raw_rows", "dropped_rows")
        .withColumn("drop_rate", col("dropped_rows") / col("raw_rows"))
    )


def data_freshness(raw: DataFrame) -> DataFrame:
    """Return each service's latest minute and staleness, counting future-dated events separately."""
    is_future = col("event_ts") > col("extracted_ts")
    staleness = to_epoch_minute(latest_ingestion_time(raw)) - to_epoch_minute(
        "latest_minute"
    )
    return (
        valid_events(raw)
        .groupBy("service")
        .agg(
            F.max(when(~is_future, col("event_ts"))).alias("latest_minute"),
            F.max("extracted_ts").alias("last_ingested"),
            count_if(is_future).alias("future_count"),
        )
        .select(
            "service",
            "latest_minute",
            "last_ingested",
            staleness.alias("stale_minutes"),
            "future_count",
        )
    )


def _ceil_minute_micros(timestamp_col: str) -> Column:
    """Round a timestamp up to a minute boundary, in epoch microseconds."""
    return -floor_to_multiple(-unix_micros(timestamp_col), MICROS_PER_MINUTE)
