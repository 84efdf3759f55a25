"""Parsing and validation of historical metrics stored as text."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    struct,
    when,
)

from minutegauge.functions.numbers import decimal_number, whole_number
from minutegauge.functions.text import (
    empty_as_null,
    first_matching_label,
    is_blank,
    normalize_key,
)
from minutegauge.functions.times import floor_time
from minutegauge.operators.lookup import parse_stored_timestamp
from minutegauge.schemas import MEASURES, METRIC_KEY, MINUTE_METRICS


def with_typed_values(stored_df: DataFrame) -> DataFrame:
    """Add a `typed` struct of parsed values, with nulls for missing or unparseable ones."""
    typed_values = struct(
        parse_stored_timestamp(stored_df).alias("event_ts"),
        normalize_key(empty_as_null(col("service"))).alias("service"),
        whole_number(col("request_count")).alias("request_count"),
        decimal_number(col("avg_latency_ms")).alias("avg_latency_ms"),
        whole_number(col("status_count")).alias("status_count"),
        decimal_number(col("error_rate")).alias("error_rate"),
    )
    return stored_df.withColumn("typed", typed_values)


def with_validation_error(stored_df: DataFrame) -> DataFrame:
    """Add `typed` and `fault`, which holds the first validation error or null for a valid row.

    Case and surrounding whitespace in service names are normalised rather than rejected.
    """
    failure_conditions = {
        **_failed_checks(),
        "bad_service": is_blank(col("typed.service")),
        "rate_contradicts_statuses": _is_null_or_empty("error_rate")
        != (col("typed.status_count") == 0),
    }
    validated_df = with_typed_values(stored_df).withColumn(
        "fault", first_matching_label(failure_conditions)
    )
    # The explode blocks predicate pushdown, which would repeat the parsing for each check.
    return validated_df.withColumn("fault", explode(array("fault")))


def get_valid_metrics(stored_df: DataFrame) -> DataFrame:
    """Return valid, typed metrics with one row per minute and service.

    Identical valid rows are deduplicated. If valid rows for a key conflict, all are dropped
    because the correct one cannot be determined.
    """
    versions = (
        with_validation_error(stored_df)
        .filter(col("fault").isNull())
        .select("typed.*")
        .distinct()
    )
    return (
        versions.groupBy(*METRIC_KEY)
        .agg(
            count("*").alias("versions"),
            *[F.max(name).alias(name) for name in MEASURES.names],
        )
        .filter(col("versions") == 1)
        .select(*MINUTE_METRICS.names)
    )


def get_rejected_metrics(stored_df: DataFrame, valid_df: DataFrame) -> DataFrame:
    """Return invalid or conflicting rows with a `reason`, given `valid_df` from `get_valid_metrics`."""
    validated_df = with_validation_error(stored_df)
    valid_keys = valid_df.select(
        *[col(name).alias(f"kept_{name}") for name in METRIC_KEY]
    )
    join_conditions = [
        col(f"typed.{name}") == col(f"kept_{name}") for name in METRIC_KEY
    ]
    rejected_df = validated_df.join(
        valid_keys, [*join_conditions, col("fault").isNull()], "left_anti"
    )
    reason = coalesce("fault", lit("conflicting_values"))
    return rejected_df.select(*stored_df.columns, reason.alias("reason"))


def audit_stored_metrics(stored_df: DataFrame) -> DataFrame:
    """Count the stored rows that fail each check. Lookups would show them as zeros or duplicates."""
    checks = _failed_checks()
    counts_by_key = (
        with_typed_values(stored_df)
        .groupBy(
            col("typed.event_ts").alias("instant"), col("typed.service").alias("name")
        )
        .agg(
            count("*").alias("rows"),
            *[count_if(condition).alias(name) for name, condition in checks.items()],
        )
    )
    is_duplicate = (
        col("instant").isNotNull() & col("name").isNotNull() & (col("rows") > 1)
    )
    check_names = [*checks, "repeated_key"]
    return (
        counts_by_key.withColumn("repeated_key", when(is_duplicate, col("rows")))
        .agg(*[coalesce(F.sum(name), lit(0)).alias(name) for name in check_names])
        .unpivot([], check_names, "check_name", "failed_rows")
    )


def _failed_checks() -> dict[str, Column]:
    event_ts, service, request_count, latency, status_count, error_rate = (
        col(f"typed.{name}") for name in MINUTE_METRICS.names
    )
    is_valid_latency = (latency >= 0) & (latency < float("inf"))
    return {
        "bad_minute": _is_not_true(event_ts == floor_time(event_ts)),
        "bad_service": _is_not_true(col("service") == service),
        "bad_request_count": _is_not_true(request_count >= 1),
        "bad_status_count": _is_not_true(status_count >= 0),
        "statuses_exceed_requests": status_count > request_count,
        "bad_latency": _is_not_true(
            _is_null_or_empty("avg_latency_ms") | is_valid_latency
        ),
        "bad_error_rate": _is_not_true(
            _is_null_or_empty("error_rate") | error_rate.between(0, 1)
        ),
    }


def _is_not_true(condition: Column) -> Column:
    return ~condition.eqNullSafe(True)


def _is_null_or_empty(name: str) -> Column:
    return empty_as_null(col(name)).isNull()
