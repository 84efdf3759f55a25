"""Named queries that read an archive's feeds as files or round-trip them through storage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws

from minutegauge.archive import (
    read_archive_table,
    export_lines,
    export_metrics_csv,
    exported_lines,
)
from minutegauge.session import overridden
from minutegauge.sources.jsonl import (
    pack_undeclared_fields,
    read_events,
    read_events_inferred,
)
from minutegauge.sources.stored_metrics import read_stored_metrics
from minutegauge.sources.tables import write_and_read_table
from minutegauge.sources.workspace import generate_temp_path


def jsonl_scan(spark: SparkSession, archive: str) -> DataFrame:
    """Read all records with an inferred schema, packing undeclared fields into `other_fields`."""
    with (
        exported_lines(read_archive_table(spark, archive, "event_lines")) as jsonl_path,
        overridden(spark, {"spark.sql.caseSensitive": "true"}),
    ):
        records_df = pack_undeclared_fields(read_events_inferred(spark, jsonl_path))
        return write_and_read_table(records_df, generate_temp_path(spark, "raw-events"))


def jsonl_declared_schema(spark: SparkSession, archive: str) -> DataFrame:
    """Read the declared fields as strings, capturing malformed lines in `error_records`."""
    return read_events(
        spark, export_lines(read_archive_table(spark, archive, "event_lines"))
    )


def jsonl_drop_malformed(spark: SparkSession, archive: str) -> DataFrame:
    """Read the declared fields of well-formed records, skipping malformed lines."""
    return read_events(
        spark, export_lines(read_archive_table(spark, archive, "event_lines")), "skip"
    )


def jsonl_corrupt_capture(spark: SparkSession, archive: str) -> DataFrame:
    """Return the raw rows for malformed lines, captured in a custom corrupt record column.

    Spark disallows querying only that column from JSON files, so the table is written first.
    """
    with exported_lines(
        read_archive_table(spark, archive, "event_lines")
    ) as jsonl_path:
        records_df = read_events(spark, jsonl_path, malformed_column="unparsed_line")
        stored_df = write_and_read_table(
            records_df, generate_temp_path(spark, "raw-events")
        )
    return stored_df.filter(col("unparsed_line").isNotNull())


def metrics_csv_scan(spark: SparkSession, archive: str) -> DataFrame:
    """Read the stored metrics CSV as strings, resolving columns by header name."""
    metrics_df = read_archive_table(spark, archive, "stored_metrics")
    has_line_breaks = not metrics_df.filter(
        concat_ws("", *metrics_df.columns).rlike("[\r\n]")
    ).isEmpty()
    return read_stored_metrics(
        spark, export_metrics_csv(spark, archive), line_breaks=has_line_breaks
    )


def raw_csv_sink(spark: SparkSession, archive: str) -> DataFrame:
    """Round-trip the raw events through CSV. The only change is that empty strings become null."""
    return write_and_read_table(
        read_archive_table(spark, archive),
        generate_temp_path(spark, "raw-events"),
        "csv",
    )


def parquet_sink(spark: SparkSession, archive: str) -> DataFrame:
    """Round-trip the raw events through Parquet, which distinguishes nulls from empty strings."""
    return write_and_read_table(
        read_archive_table(spark, archive),
        generate_temp_path(spark, "raw-events"),
        "parquet",
    )
