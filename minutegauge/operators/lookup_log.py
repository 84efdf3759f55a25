"""Batch evaluation of a lookup request log, with the same semantics as a single lookup."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    explode,
    lit,
    lower,
    stack,
    unix_micros,
    when,
)

from minutegauge.functions.times import HOUR, MICROS_PER_MINUTE
from minutegauge.operators.lookup import (
    validate_bounds,
    count_or_zero,
    present,
    parse_stored_timestamp,
)
from minutegauge.scaling.intervals import join_intervals
from minutegauge.scaling.windows import RunningAggregate, with_running_aggregates
from minutegauge.schemas import MINUTE_METRICS
from minutegauge.sources.workspace import materialize

# Sentinel scope for lookups without a service filter. A service name is never empty.
_ALL_SERVICES = ""

# Sentinels in epoch microseconds, outside the valid timestamp range. Unparseable timestamps sort
# before an unbounded range start, so only a lookup with neither bound includes them.
_MIN_POSITION = -(2**62)
_INVALID_TIME_POSITION = _MIN_POSITION + 1
_MAX_POSITION = 2**62

# Each stored count can use all 64 bits, so the running sum needs a wider type to avoid overflow.
_DECIMAL_COUNT_TYPE = "decimal(25, 0)"


def compute_lookup_outcomes(requests: DataFrame, metrics: DataFrame) -> DataFrame:
    """Return each lookup's outcome and, if it is 'ok', the matched row and request counts.

    Counts are the difference of two running totals, which avoids joining lookups to their
    matching rows. An unbounded lookup therefore costs the same as a one-minute lookup.
    """
    validated_df = _validate_requests(requests)
    boundaries = _range_boundaries(validated_df.filter(col("outcome") == "ok"))
    counts_by_position = materialize(
        _stored_positions(metrics)
        .unionByName(boundaries.select("scope", "position"), allowMissingColumns=True)
        .groupBy("scope", "position")
        .agg(count("requests").alias("rows"), F.sum("requests").alias("requests"))
    )
    aggregates = {
        "matched_rows": RunningAggregate("sum", "rows"),
        "matched_requests": RunningAggregate("sum", "requests"),
    }
    running_totals = with_running_aggregates(
        counts_by_position,
        ["scope"],
        col("position"),
        HOUR * MICROS_PER_MINUTE,
        aggregates,
    )
    match_counts = (
        boundaries.join(running_totals, ["scope", "position"])
        .groupBy("request_id", "outcome")
        .agg(
            *[
                F.sum(col("sign") * col(name)).try_cast("bigint").alias(name)
                for name in aggregates
            ]
        )
    )
    rejected_df = validated_df.filter(col("outcome") != "ok").select(
        "request_id", "outcome"
    )
    return match_counts.unionByName(rejected_df, allowMissingColumns=True)


def get_lookup_results(requests: DataFrame, metrics: DataFrame) -> DataFrame:
    """Return one row per request and matching metric, for valid requests with a service filter."""
    service_requests = (
        _validate_requests(requests)
        .filter((col("service") != "") & (col("outcome") == "ok"))
        .select("request_id", _service_scope().alias("scope"), "from_time", "to_time")
    )
    formatted_df = present(
        metrics.withColumns(
            {"scope": _service_scope(), "time": parse_stored_timestamp(metrics)}
        )
    )
    matches = join_intervals(
        formatted_df,
        service_requests,
        "scope",
        "time",
        "from_time",
        "to_time",
        fan_out=True,
    )
    return matches.select("request_id", *MINUTE_METRICS.names)


def _validate_requests(requests: DataFrame) -> DataFrame:
    """Validate and materialize requests so that filters on `outcome` do not reparse the bounds."""
    return materialize(
        validate_bounds(requests).drop("requested_at", "from_ts", "to_ts")
    )


def _service_scope() -> Column:
    return coalesce(lower("service"), lit(_ALL_SERVICES))


def _stored_positions(metrics: DataFrame) -> DataFrame:
    """Emit each stored row's position and request count for its service and all-services scopes."""
    return metrics.select(
        coalesce(
            unix_micros(parse_stored_timestamp(metrics)), lit(_INVALID_TIME_POSITION)
        ).alias("position"),
        count_or_zero(col("request_count").cast("string"))
        .cast(_DECIMAL_COUNT_TYPE)
        .alias("requests"),
        explode(array_distinct(array(_service_scope(), lit(_ALL_SERVICES)))).alias(
            "scope"
        ),
    )


def _range_boundaries(requests: DataFrame) -> DataFrame:
    """Emit two rows per request: its inclusive end (sign +1) and exclusive start (sign -1)."""
    unbounded_start = when(col("to_time").isNull(), _MIN_POSITION).otherwise(
        _INVALID_TIME_POSITION
    )
    start_exclusive = coalesce(unix_micros("from_time") - 1, unbounded_start)
    end_inclusive = coalesce(unix_micros("to_time"), lit(_MAX_POSITION))
    signed_boundaries = stack(
        lit(2), end_inclusive, lit(1), start_exclusive, lit(-1)
    ).alias("position", "sign")
    return requests.select(
        "request_id", "outcome", _service_scope().alias("scope"), signed_boundaries
    )
