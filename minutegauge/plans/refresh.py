"""The full refresh: JSON Lines files to raw events, cleaned events, drop report and metrics."""

import logging
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from datetime import datetime

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when
from pyspark.sql.types import StructType

from minutegauge import schemas
from minutegauge.operators import cleaning
from minutegauge.operators.metrics import minute_metrics, sort_metrics
from minutegauge.sources.jsonl import MalformedPolicy, read_events
from minutegauge.sources.replacing import replacing
from minutegauge.sources.tables import (
    TableFormat,
    create_single_row_df,
    read_table,
    write_table,
)

_log = logging.getLogger(__name__)

# Table name -> (layer directory under the output root, schema).
LAYERS: dict[str, tuple[str, StructType]] = {
    "raw_events": ("bronze", schemas.RAW_EVENTS),
    "cleaned_events": ("silver", schemas.CLEANED_EVENTS),
    "error_cases": ("silver", schemas.DROP_REPORT),
    "aggregated_metrics": ("silver", schemas.MINUTE_METRICS),
}


@dataclass(frozen=True)
class Outputs:
    """The four output tables of a refresh, sharing a root directory and file format."""

    root: str
    table_format: TableFormat = "csv"
    drafts: Mapping[str, str] = field(default_factory=dict, repr=False)

    def path(self, table: str) -> str:
        """Return the table's directory, or its staging path if it is being replaced."""
        return self.drafts.get(table) or f"{self.root}/{LAYERS[table][0]}/{table}"

    @contextmanager
    def replacing(self, spark: SparkSession, *tables: str) -> Iterator["Outputs"]:
        """Yield outputs that stage `tables`, committing only if the block completes them all."""
        with replacing(spark, *map(self.path, tables)) as staging_paths:
            yield replace(self, drafts=dict(zip(tables, staging_paths)))

    def store(self, table: str, df: DataFrame) -> DataFrame:
        """Overwrite a table with `df` and read it back."""
        write_table(
            df, self.path(table), self.table_format, overwrite=table not in self.drafts
        )
        return read_table(
            df.sparkSession, self.path(table), df.schema, self.table_format
        )

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        """Read a table with its declared schema."""
        return read_table(spark, self.path(table), LAYERS[table][1], self.table_format)

    def events(self, spark: SparkSession) -> DataFrame:
        """Read the already cleaned events with their event time, ready for reports and models."""
        return cleaning.with_event_time(self.read(spark, "cleaned_events"))


@dataclass(frozen=True)
class RunSummary:
    """Output statistics for a run. Counts are observed during writes, avoiding an extra scan."""

    raw_count: int
    clean_count: int
    dropped: dict[str, int]
    metric_count: int
    latest_minute: str | None


def refresh(
    spark: SparkSession,
    input_path: str,
    output_root: str,
    table_format: TableFormat = "csv",
    malformed: MalformedPolicy = "keep",
    run_time: datetime | None = None,
) -> RunSummary:
    """Rebuild all four tables under `output_root` from the JSON Lines files at `input_path`.

    The JSON is parsed once: each downstream table is built from the one written before it. Missing
    input fails before anything is written. Readers see the old tables until all the new ones are
    complete, and a failed run leaves them intact. `run_time` overrides the audit timestamps.
    """
    records = extract_raw_layer(spark, input_path, malformed, run_time=run_time)
    with Outputs(output_root, table_format).replacing(spark, *LAYERS) as staging:
        return _write_silver(staging.store("raw_events", records), staging, run_time)


def extract_raw_layer(
    spark: SparkSession,
    input_path: str,
    malformed: MalformedPolicy = "keep",
    malformed_column: str = schemas.MALFORMED_COLUMN,
    run_time: datetime | None = None,
) -> DataFrame:
    """Read input records in the raw layer schema, adding the `extracted_ts` audit column."""
    records = read_events(spark, input_path, malformed, malformed_column)
    if malformed_column not in records.columns:
        records = records.withColumn(malformed_column, lit(None).cast("string"))
    return records.withColumn("extracted_ts", cleaning.audit_timestamp(run_time))


def refresh_from_raw(
    raw: DataFrame, outputs: Outputs, run_time: datetime | None = None
) -> RunSummary:
    """Rebuild the cleaned events, drop report and metrics in one pass over `raw`."""
    silver_tables = [table for table, (layer, _) in LAYERS.items() if layer == "silver"]
    with outputs.replacing(raw.sparkSession, *silver_tables) as staging:
        return _write_silver(raw, staging, run_time)


def _write_silver(
    raw: DataFrame, outputs: Outputs, run_time: datetime | None
) -> RunSummary:
    validation = Observation()
    aggregation = Observation()
    tagged = cleaning.tag_events(raw).observe(
        validation, F.count("*").alias("raw_count"), *cleaning.drop_counts()
    )
    events = cleaning.normalize_events(cleaning.filter_valid(tagged))
    cleaned = outputs.store(
        "cleaned_events", cleaning.to_cleaned_layer(events, run_time)
    )

    drop_counts = dict(validation.get)
    raw_count = drop_counts.pop("raw_count")
    count_cols = [
        lit(count).cast("bigint").alias(reason) for reason, count in drop_counts.items()
    ]
    outputs.store(
        "error_cases",
        cleaning.to_drop_report(create_single_row_df(raw.sparkSession, *count_cols)),
    )

    # Observe after the sort; its sampling pass would otherwise count every row twice.
    metrics = sort_metrics(minute_metrics(cleaned)).observe(
        aggregation,
        F.count("*").alias("metric_count"),
        F.max("event_ts").cast("string").alias("latest_minute"),
    )
    outputs.store("aggregated_metrics", metrics)

    summary = RunSummary(
        raw_count, raw_count - sum(drop_counts.values()), drop_counts, **aggregation.get
    )
    _log.info("refreshed %s: %s", outputs.root, summary)
    return summary


def reconcile(spark: SparkSession, outputs: Outputs) -> DataFrame:
    """Return one row of counts from the stored tables; raw should equal cleaned plus dropped."""

    def count_rows(table: str) -> Column:
        return outputs.read(spark, table).agg(F.count("*")).scalar()

    drop_counts = outputs.read(spark, "error_cases").agg(
        *[
            F.sum(when(col("error_type") == reason, col("count"))).alias(reason)
            for reason in schemas.DROP_REASONS
        ]
    )
    return drop_counts.select(
        count_rows("raw_events").alias("raw_count"),
        count_rows("cleaned_events").alias("clean_count"),
        *schemas.DROP_REASONS,
        count_rows("aggregated_metrics").alias("metric_count"),
    )
