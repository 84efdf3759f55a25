"""Land and replay immutable records in a raw store partitioned by ingestion date and hour."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    hour,
    timestamp_add,
    to_date,
)

from minutegauge.functions.times import HOUR, Moment, floor_time, timestamp_literal
from minutegauge.operators.records import parse_string_records
from minutegauge.plans.refresh import Outputs, RunSummary, refresh_from_raw
from minutegauge.schemas import (
    DATE,
    INT,
    LONG,
    MALFORMED_COLUMN,
    RAW_EVENTS,
    STRING,
    columns,
)
from minutegauge.session import configure
from minutegauge.sources.files import exists
from minutegauge.sources.tables import append_table, read_table

_PARTITION_COLUMNS = ("ingest_date", "ingest_hour")
_RECORD_KEY = [*_PARTITION_COLUMNS, "file_name", "line_no", "record_no"]

RAW_STORE = columns(
    RAW_EVENTS,
    file_name=STRING,
    line_no=LONG,
    record_no=INT,
    ingest_date=DATE,
    ingest_hour=INT,
)


def land_lines(lines: DataFrame, store_path: str) -> None:
    """Append the records in `lines` to the raw store, partitioned by their file's arrival hour.

    Records already stored for the same hour, file and line are skipped. Landing is therefore
    idempotent, and a rerun completes a partial write.
    """
    configure(lines.sparkSession)
    raw_events = (
        parse_string_records(lines)
        .drop("line_text")
        .withColumnRenamed("landed_at", "extracted_ts")
    )
    incoming = _with_partition_columns(raw_events)
    existing = _read_overlapping_partitions(lines, "landed_at", store_path)
    _append(
        (
            incoming
            if existing is None
            else incoming.join(existing, _RECORD_KEY, "left_anti")
        ),
        store_path,
    )


def land_raw(raw_events: DataFrame, store_path: str) -> None:
    """Append raw events to the raw store, partitioned by the hour of `extracted_ts`.

    These events have no source metadata, so they are matched on their fields and `extracted_ts`.
    One incoming row is skipped per matching stored row, which makes landing idempotent.
    """
    configure(raw_events.sparkSession)
    incoming = raw_events.select(*RAW_EVENTS.names)
    existing = _read_overlapping_partitions(raw_events, "extracted_ts", store_path)
    if existing is not None:
        incoming = incoming.exceptAll(existing.select(*RAW_EVENTS.names))
    _append(_with_partition_columns(incoming), store_path)


def read_store(spark: SparkSession, store_path: str) -> DataFrame:
    """Read all records in the raw store."""
    return read_table(spark, store_path, RAW_STORE)


def read_ingested(
    spark: SparkSession, store_path: str, start: Moment, end: Moment
) -> DataFrame:
    """Read the raw events ingested in [`start`, `end`), pruning partitions outside that range."""
    ingestion_ts = col("extracted_ts")
    return (
        _prune_partitions(read_store(spark, store_path), start, end)
        .filter(_partition_start() < timestamp_literal(end))
        .filter(
            (ingestion_ts >= timestamp_literal(start))
            & (ingestion_ts < timestamp_literal(end))
        )
        .select(*RAW_EVENTS.names)
    )


def replay(
    spark: SparkSession, store_path: str, start: Moment, end: Moment, outputs: Outputs
) -> RunSummary:
    """Rerun cleaning and aggregation for an ingestion time range without modifying the store."""
    return refresh_from_raw(read_ingested(spark, store_path, start, end), outputs)


def summarize_store(spark: SparkSession, store_path: str) -> DataFrame:
    """Count the source files, records and malformed lines in each hourly partition."""
    return (
        read_store(spark, store_path)
        .groupBy(*_PARTITION_COLUMNS)
        .agg(
            count_distinct("file_name").alias("source_files"),
            count("*").alias("raw_rows"),
            count(MALFORMED_COLUMN).alias("malformed_rows"),
        )
    )


def _read_overlapping_partitions(
    df: DataFrame, arrival_column: str, store_path: str
) -> DataFrame | None:
    """Read the partitions in the arrival range of `df`; None if there is no store or no range."""
    if not exists(df.sparkSession, store_path):
        return None
    min_ts, max_ts = df.agg(
        F.min(arrival_column).cast("string"), F.max(arrival_column).cast("string")
    ).first()
    return (
        _prune_partitions(read_store(df.sparkSession, store_path), min_ts, max_ts)
        if min_ts
        else None
    )


def _with_partition_columns(raw_events: DataFrame) -> DataFrame:
    return raw_events.withColumns(
        {"ingest_date": to_date("extracted_ts"), "ingest_hour": hour("extracted_ts")}
    )


def _partition_start() -> Column:
    return timestamp_add("HOUR", "ingest_hour", col("ingest_date").cast("timestamp"))


def _prune_partitions(df: DataFrame, min_ts: Moment, max_ts: Moment) -> DataFrame:
    first_hour = floor_time(timestamp_literal(min_ts), HOUR)
    return df.filter(_partition_start().between(first_hour, timestamp_literal(max_ts)))


def _append(df: DataFrame, store_path: str) -> None:
    """Rebalance and append, so small partitions get one file and large ones split across tasks."""
    append_table(
        df.hint("rebalance", *_PARTITION_COLUMNS), store_path, _PARTITION_COLUMNS
    )
