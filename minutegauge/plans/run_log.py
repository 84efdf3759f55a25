"""A log of refresh runs, with their durations and results."""

import time
from collections.abc import Callable
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from minutegauge.plans.refresh import RunSummary
from minutegauge.schemas import DATE, DOUBLE, TIMESTAMP, LONG, STRING, columns
from minutegauge.session import configure
from minutegauge.sources.files import exists
from minutegauge.sources.tables import (
    append_table,
    empty_table,
    create_single_row_df,
    read_table,
)

RUN_LOG = columns(
    batch_date=DATE,
    status=STRING,
    raw_count=LONG,
    clean_count=LONG,
    dropped_count=LONG,
    metric_count=LONG,
    latest_minute=TIMESTAMP,
    started_at=TIMESTAMP,
    duration_seconds=DOUBLE,
)


def run_with_logging(
    spark: SparkSession,
    log_path: str,
    run_fn: Callable[[], RunSummary],
    batch_date: date | None = None,
) -> RunSummary:
    """Run a refresh or replay and log it under `batch_date` (default: today in UTC).

    A failed run is logged as 'failed', without counts, and its exception propagates.
    """
    start_time = time.monotonic()
    now = datetime.now(timezone.utc)
    entry = {
        "batch_date": batch_date or now.date(),
        "status": "failed",
        "started_at": now,
    }
    try:
        summary = run_fn()
        entry.update(
            status="succeeded",
            raw_count=summary.raw_count,
            clean_count=summary.clean_count,
            dropped_count=sum(summary.dropped.values()),
            metric_count=summary.metric_count,
            latest_minute=summary.latest_minute,
        )
        return summary
    finally:
        entry.update(duration_seconds=time.monotonic() - start_time)
        _append_log_entry(configure(spark), entry, log_path)


def read_run_log(spark: SparkSession, log_path: str) -> DataFrame:
    """Return one row per logged run, or an empty DataFrame if the log does not exist yet."""
    if not exists(spark, log_path):
        return empty_table(spark, RUN_LOG)
    return read_table(spark, log_path, RUN_LOG)


def _append_log_entry(
    spark: SparkSession, entry: dict[str, object], log_path: str
) -> None:
    serialized = {
        name: str(value) for name, value in entry.items() if value is not None
    }
    values = [
        lit(serialized.get(f.name)).cast(f.dataType).alias(f.name) for f in RUN_LOG
    ]
    append_table(create_single_row_df(spark, *values), log_path)
