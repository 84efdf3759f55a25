"""Read and write archives: directories with one Parquet table per feed, used by named queries.

File-based jobs get their input by exporting an archived table unchanged.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import md5

from minutegauge import schemas
from minutegauge.operators.cleaning import valid_events
from minutegauge.operators.records import parse_string_records
from minutegauge.sources.jsonl import read_lines
from minutegauge.sources.tables import read_table, write_table
from minutegauge.sources.workspace import generate_temp_path, scratch_folder

TABLES = {
    "raw_events": schemas.RAW_EVENTS,
    "backfill_events": schemas.RAW_EVENTS,
    "event_lines": schemas.LINES,
    "versioned_lines": schemas.LINES,
    "stored_metrics": schemas.STORED_METRICS,
    "lookup_requests": schemas.LOOKUP_REQUESTS,
    "lookup_responses": schemas.LOOKUP_RESPONSES,
    "incidents": schemas.INCIDENTS,
}


def read_archive_table(
    spark: SparkSession, archive: str, table: str = "raw_events"
) -> DataFrame:
    """Read a table from an archive, defaulting to the raw events."""
    return read_table(spark, _table_path(archive, table), TABLES[table])


def read_cleaned_events(spark: SparkSession, archive: str) -> DataFrame:
    """Return the valid, cleaned events from an archive."""
    return valid_events(read_archive_table(spark, archive))


def create_archive(spark: SparkSession, input_path: str, archive: str) -> None:
    """Create an archive's `event_lines` and `raw_events` tables from JSON Lines files.

    A record's ingestion time is its file's modification time. Fails if a table already exists.
    """
    write_table(
        read_lines(spark, input_path),
        _table_path(archive, "event_lines"),
        overwrite=False,
    )
    records = parse_string_records(read_archive_table(spark, archive, "event_lines"))
    raw = records.withColumnRenamed("landed_at", "extracted_ts").select(
        *schemas.RAW_EVENTS.names
    )
    write_table(raw, _table_path(archive, "raw_events"), overwrite=False)


def write_lines(lines: DataFrame, folder: str) -> str:
    """Append the text of `lines` to `folder` as JSON Lines files and return the folder path."""
    lines.select("line_text").write.mode("append").text(folder)
    return folder


def write_files(lines: DataFrame, folder: str) -> None:
    """Append `lines` partitioned by `file_name` hash, one file per partition unless very large."""
    by_file = lines.select(md5("file_name").alias("file"), "line_text").hint(
        "rebalance", "file"
    )
    by_file.write.mode("append").partitionBy("file").text(folder)


def export_lines(lines: DataFrame) -> str:
    """Export `lines` as JSON Lines and return a temporary path that is safe to read lazily."""
    return write_lines(lines, generate_temp_path(lines.sparkSession, "lines"))


@contextmanager
def exported_lines(lines: DataFrame) -> Iterator[str]:
    """Export `lines` as JSON Lines and yield a temporary path that is cleaned up on exit."""
    with scratch_folder(lines.sparkSession) as folder:
        yield write_lines(lines, folder)


def export_metrics_csv(spark: SparkSession, archive: str) -> str:
    """Export the archive's stored metrics to a temporary CSV table and return its path."""
    path = generate_temp_path(spark, "stored-metrics")
    write_table(read_archive_table(spark, archive, "stored_metrics"), path, "csv")
    return path


def _table_path(archive: str, table: str) -> str:
    return f"{archive}/{table}.parquet"
