"""Read the metrics written by any of the jobs, for lookups and health checks."""

import re
from typing import Literal

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from minutegauge.schemas import METRIC_KEY, MINUTE_METRICS, STORED_METRICS
from minutegauge.session import configure
from minutegauge.sources.batch_tables import KeyedTable
from minutegauge.sources.replacing import resolve_table_path
from minutegauge.sources.tables import empty_table, create_table_reader

# A full refresh writes 'csv' or 'parquet'. Daily loads, backfills and streams use a 'keyed' table.
MetricsFormat = Literal["csv", "parquet", "keyed"]

_NO_DATA_ERROR_CLASSES = {"PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"}

# Spark's default name for a column with an empty header. Spark cannot validate such headers.
_UNNAMED_COLUMN_PATTERN = re.compile(r"_c\d+")


def get_keyed_metrics_table(
    spark: SparkSession, path: str, schema: StructType = MINUTE_METRICS
) -> KeyedTable:
    """Return the metrics table at `path`, keyed by minute and service for upserts."""
    return KeyedTable(configure(spark), path, schema, METRIC_KEY, dated_by="event_ts")


def read_stored_metrics(
    spark: SparkSession,
    path: str,
    table_format: MetricsFormat = "csv",
    line_breaks: bool = True,
) -> DataFrame:
    """Read the current metrics by column name, as strings for CSV and typed columns otherwise.

    Extra columns are ignored, and CSV files with inconsistent header order raise an error. A table
    that has not been written yet is read as empty. If no value contains a line break, pass
    `line_breaks=False` so that large CSV files can be split across tasks.
    """
    if table_format == "keyed":
        return get_keyed_metrics_table(spark, path).read()
    path = resolve_table_path(spark, path)
    try:
        metrics_df = create_table_reader(spark, table_format, line_breaks).load(path)
    except AnalysisException as error:
        if error.getCondition() not in _NO_DATA_ERROR_CLASSES:
            raise
        return empty_table(spark, STORED_METRICS)
    if not metrics_df.columns:
        return empty_table(spark, STORED_METRICS)
    if table_format == "csv" and not any(
        map(_UNNAMED_COLUMN_PATTERN.fullmatch, metrics_df.columns)
    ):
        validating_reader = create_table_reader(spark, "csv", line_breaks).option(
            "enforceSchema", False
        )
        metrics_df = validating_reader.schema(metrics_df.schema).load(path)
    return metrics_df.select(*STORED_METRICS.names)
