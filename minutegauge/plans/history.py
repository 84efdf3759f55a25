"""Maintain the metrics history: migrate it from CSV and upsert new metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit

from minutegauge.operators.history import get_valid_metrics, get_rejected_metrics
from minutegauge.schemas import METRIC_KEY, MINUTE_METRICS
from minutegauge.sources.batch_tables import KeyedTable
from minutegauge.sources.stored_metrics import (
    get_keyed_metrics_table,
    read_stored_metrics,
)
from minutegauge.sources.tables import write_and_read_table, write_table
from minutegauge.sources.workspace import materialized


def migrate_metrics(spark: SparkSession, csv_path: str, output_root: str) -> DataFrame:
    """Convert a metrics CSV to typed Parquet with one row per minute and service.

    Writes and returns `minute_metrics`. Invalid and conflicting rows are written to `quarantine`
    with their rejection reasons.
    """
    stored_metrics = read_stored_metrics(spark, csv_path)
    valid_metrics = write_and_read_table(
        get_valid_metrics(stored_metrics), f"{output_root}/minute_metrics"
    )
    write_table(
        get_rejected_metrics(stored_metrics, valid_metrics), f"{output_root}/quarantine"
    )
    return valid_metrics


def metrics_history(spark: SparkSession, path: str) -> KeyedTable:
    """Return the minute metrics table at `path` that serves as the merge target."""
    return get_keyed_metrics_table(spark, path)


def merge_metrics(history: KeyedTable, new_metrics: DataFrame) -> DataFrame:
    """Upsert `new_metrics` by minute and service, and return the merged history.

    Measures are overwritten rather than combined because stored means have no weights. Each row's
    `origin` records the merge action: replaced, inserted or kept.
    """
    batch = history.next_batch()
    with materialized(new_metrics) as df:
        existing_keys = history.read_dates_of(df).select(*METRIC_KEY)
        existing_keys = existing_keys.withColumn("change_type", lit("replaced"))
        changes = df.join(existing_keys, list(METRIC_KEY), "left").fillna(
            "inserted", "change_type"
        )
        history.upsert(changes, batch)
    origin = coalesce("change_type", lit("kept")).alias("origin")
    return history.read_after(batch).select(*MINUTE_METRICS.names, origin)
