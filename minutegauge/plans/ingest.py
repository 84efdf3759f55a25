"""Load JSON Lines with alternatives to the refresh policy: strict, typed, open or versioned.

Jobs that take `lines` need the source metadata provided by `minutegauge.sources.jsonl.read_lines`.
Every job overwrites its outputs, so reruns do not create duplicates.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from minutegauge.operators import field_types, records, versions
from minutegauge.schemas import EVENT_FIELDS, MALFORMED_COLUMN
from minutegauge.session import overridden
from minutegauge.sources.jsonl import read_events, read_raw_lines
from minutegauge.sources.tables import write_and_read_table, write_table
from minutegauge.sources.workspace import materialized

# Shredding variants into typed Parquet columns would coerce a 200.0 among integers to 200.
_DISABLE_VARIANT_SHREDDING = {"spark.sql.variant.inferShreddingSchema": "false"}


def load_strict(lines: DataFrame, output_root: str) -> DataFrame:
    """Load records only from files that contain no malformed lines.

    All files are validated in one pass, so a rejected file does not block or affect the others.
    Writes `file_verdicts` and `raw_events`, and returns the per-file validation results.
    """
    validation_results = write_and_read_table(
        records.file_verdicts(lines), f"{output_root}/file_verdicts"
    )
    rejected_files = validation_results.filter(~col("accepted")).select("file_name")
    accepted_records = records.parse_string_records(
        lines.join(rejected_files, "file_name", "left_anti")
    )
    write_table(
        accepted_records.drop("line_text", MALFORMED_COLUMN),
        f"{output_root}/raw_events",
    )
    return validation_results


def quarantine_malformed(lines: DataFrame, output_root: str) -> DataFrame:
    """Write malformed lines and their source metadata to `malformed_lines`, and return them."""
    return write_and_read_table(
        records.malformed_lines(lines), f"{output_root}/malformed_lines"
    )


def load_typed(lines: DataFrame, output_root: str) -> DataFrame:
    """Load records that match the declared types and quarantine the rest with a reason.

    Writes `typed_events` and `quarantine`, and returns the typed events.
    """
    is_rejected = col("reason").isNotNull()
    rejected_line = when(is_rejected, col("line_text"))
    validated = field_types.enforce_types(lines).withColumn("line_text", rejected_line)
    with materialized(validated) as df:
        write_table(
            df.filter(is_rejected).drop(*EVENT_FIELDS), f"{output_root}/quarantine"
        )
        typed_events = df.filter(~is_rejected).select(*EVENT_FIELDS)
        return write_and_read_table(typed_events, f"{output_root}/typed_events")


def load_open(spark: SparkSession, input_path: str, output_root: str) -> DataFrame:
    """Store each record as a single variant to preserve undeclared fields.

    Unlike schema inference, this takes one pass, handles any number of field names and is
    case-sensitive (`Zone` vs. `zone`). Writes and returns `records`.
    """
    variant_records = records.parse_variant_records(
        read_raw_lines(spark, input_path)
    ).drop("line_text")
    with overridden(spark, _DISABLE_VARIANT_SHREDDING):
        return write_and_read_table(variant_records, f"{output_root}/records")


def load_versions(spark: SparkSession, input_path: str, output_root: str) -> DataFrame:
    """Clean mixed-version event files into one table and quarantine unsupported records.

    The quarantine keeps full lines because unknown versions have unknown fields. Writes
    `cleaned_events` and `quarantine`, and returns the cleaned events.
    """
    events = read_versioned_events(spark, input_path)
    unsupported_records = versions.find_unsupported_records(
        read_raw_lines(spark, input_path)
    )
    write_table(unsupported_records, f"{output_root}/quarantine")
    return write_and_read_table(events, f"{output_root}/cleaned_events")


def read_versioned_events(spark: SparkSession, input_path: str) -> DataFrame:
    """Read mixed-version files and return the cleaned valid events in the current schema."""
    raw_events = read_events(
        spark, input_path, "skip", fields=versions.ALL_VERSION_FIELDS
    )
    return versions.upgrade_to_current_schema(raw_events)
