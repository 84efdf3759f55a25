"""Schema evolution: add nullable columns to stored tables without rewriting existing data.

Old batches keep their original schema. The table is read with its widest schema, which fills
missing columns with null and avoids merging schemas from file footers.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from minutegauge.functions.measures import event_totals, measures
from minutegauge.operators.versions import VERSION_3_FIELDS
from minutegauge.schemas import INT, LONG, METRIC_KEY, MINUTE_METRICS, columns
from minutegauge.session import configure
from minutegauge.sources.batch_tables import BatchTable
from minutegauge.sources.workspace import materialized

WIDE_METRICS = columns(MINUTE_METRICS, latency_count=LONG, max_latency_ms=INT)


def append_compatible(
    table: BatchTable, df: DataFrame, batch: int | None = None
) -> None:
    """Append `df` if its schema is a subset of the table's, otherwise raise `ValueError`.

    Writes the next batch by default. An explicit `batch` is skipped if it is already committed.
    """
    expected_types = {field.name: field.dataType for field in table.schema}
    incompatible_columns = [
        field.name
        for field in df.schema
        if expected_types.get(field.name) != field.dataType
    ]
    if incompatible_columns:
        raise ValueError(
            f"{table.path} has no such columns of these types: {', '.join(incompatible_columns)}"
        )
    table.append(df, table.latest() + 1 if batch is None else batch)


def append_by_version(table: BatchTable, events: DataFrame, load: int = 0) -> None:
    """Append versioned events as two batches, each with only the columns its versions define.

    Loads are numbered from 0. Rerunning a load writes only its missing batches.
    """
    has_v3_fields = col("schema_version") >= 3
    with materialized(events) as df:
        append_compatible(
            table, df.filter(~has_v3_fields).drop(*VERSION_3_FIELDS), 2 * load
        )
        append_compatible(table, df.filter(has_v3_fields), 2 * load + 1)


def open_wide_metrics_table(spark: SparkSession, path: str) -> BatchTable:
    """Open the metrics table at `path`, where newer rows add `latency_count` and `max_latency_ms`."""
    return BatchTable(configure(spark), path, WIDE_METRICS)


def append_wide_metrics(table: BatchTable, events: DataFrame) -> None:
    """Append wide-schema metrics for the minutes after the latest stored minute.

    This keeps the key unique and makes reruns with the same events idempotent.
    """
    high_watermark = table.read().agg(F.max("event_ts")).scalar()
    wide_metrics = (
        events.filter(coalesce(col("event_ts") > high_watermark, lit(True)))
        .groupBy(*METRIC_KEY)
        .agg(*event_totals(), F.max("latency_ms").alias("max_latency_ms"))
        .select(*METRIC_KEY, *measures(), "latency_count", "max_latency_ms")
    )
    append_compatible(table, wide_metrics)
