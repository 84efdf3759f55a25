"""Running aggregates over a raw event stream, with no watermark so late events always count.

Totals are combined on the map side and kept in Spark's state store. Each batch upserts only the
changed rows, so its cost scales with the batch size rather than the accumulated history.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    hour,
    least,
    lit,
    to_date,
    try_divide,
    when,
)
from pyspark.sql.types import StructType

from minutegauge.functions.measures import error_rate, event_totals
from minutegauge.functions.text import empty_as_null
from minutegauge.operators.changes import join_stored_rows
from minutegauge.operators.cleaning import (
    cleaned_fields,
    drop_counts,
    tag_events,
    valid_events,
)
from minutegauge.operators.metrics import hourly_totals, minute_metrics
from minutegauge.schemas import (
    DATE,
    DOUBLE,
    DROP_REASONS,
    TIMESTAMP,
    LONG,
    METRIC_KEY,
    MINUTE_METRICS,
    STRING,
    columns,
)
from minutegauge.sources.workspace import materialized
from minutegauge.streaming.job import StreamJob

# Placeholder for rows without a service. Cleaned names are lowercase, so it cannot collide.
UNKNOWN_SERVICE = "UNKNOWN"


class RunningAggregate(StreamJob):
    """A streaming aggregate upserted into one table defined by `name`, `schema` and `key`."""

    output_mode = "update"
    name: str
    schema: StructType
    key: Sequence[str]

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        self.table = self._keyed_table(self.name, self.schema, self.key)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.upsert(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.table.read()


class MinuteMetrics(RunningAggregate):
    """Maintains minute metrics per service; a late event updates the minute it belongs to."""

    name = "minute_metrics"
    schema = MINUTE_METRICS
    key = METRIC_KEY

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return minute_metrics(valid_events(stream_df))


class DropCounts(RunningAggregate):
    """Counts dropped rows by reason for each ingestion date and source service."""

    name = "drop_counts"
    schema = columns(
        ingest_date=DATE,
        service=STRING,
        raw_rows=LONG,
        **dict.fromkeys(DROP_REASONS, LONG),
        drop_rate=DOUBLE,
    )
    key = ("ingest_date", "service")

    def transform(self, stream_df: DataFrame) -> DataFrame:
        service = coalesce(
            empty_as_null(cleaned_fields()["service"]), lit(UNKNOWN_SERVICE)
        )
        return (
            tag_events(stream_df)
            .groupBy(
                to_date("extracted_ts").alias("ingest_date"), service.alias("service")
            )
            .agg(count("*").alias("raw_rows"), *drop_counts())
            .withColumn("drop_rate", sum(map(col, DROP_REASONS)) / col("raw_rows"))
        )


class ErrorAlerts(RunningAggregate):
    """Alerts on sliding windows (one-minute slide) where a service's error rate is at least 50%.

    An alert is retracted if later events bring the rate below the threshold.
    """

    name = "alerts"
    schema = columns(
        window_start=TIMESTAMP,
        service=STRING,
        status_count=LONG,
        error_count=LONG,
        error_rate=DOUBLE,
    )
    key = ("window_start", "service")

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        window_minutes: int = 5,
        min_statuses: int = 5,
    ) -> None:
        super().__init__(spark, root)
        self.window_minutes = window_minutes
        self.min_statuses = min_statuses

    def transform(self, stream_df: DataFrame) -> DataFrame:
        window = F.window("event_ts", f"{self.window_minutes} minutes", "1 minute")
        # Counts only grow, so a window below these thresholds has no earlier alert to retract.
        can_alert = (
            least(col("status_count"), col("error_count") * 2) >= self.min_statuses
        )
        return (
            valid_events(stream_df)
            .groupBy(window, "service")
            .agg(*event_totals())
            .filter(can_alert)
            .withColumns(
                {"window_start": col("window.start"), "error_rate": error_rate()}
            )
            .select(*self.schema.names)
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        is_alert = col("error_count") * 2 >= col("status_count")
        with materialized(batch_df) as windows_df:
            changes_df = (
                join_stored_rows(
                    windows_df,
                    self.table.read_dates_of(windows_df, before=batch_id),
                    self.key,
                )
                .filter(is_alert | col("old").isNotNull())
                .withColumn(
                    "change_type", when(is_alert, "upserted").otherwise("deleted")
                )
            )
            super().store(changes_df, batch_id)


class BaselineComparison(RunningAggregate):
    """Compares each service's live hourly error rate with its baseline for that hour of day.

    `history_df` holds typed minute metrics. The baseline is computed from it and persisted when
    the job is first created, so results stay comparable across restarts.
    """

    name = "comparison"
    schema = columns(
        hour_start=TIMESTAMP,
        service=STRING,
        status_count=LONG,
        error_rate=DOUBLE,
        baseline_statuses=LONG,
        baseline_rate=DOUBLE,
        rate_ratio=DOUBLE,
    )
    key = ("hour_start", "service")

    def __init__(self, spark: SparkSession, root: str, history_df: DataFrame) -> None:
        super().__init__(spark, root)
        status_count = F.sum("status_count")
        error_count = F.sum(col("error_rate") * col("status_count"))
        baseline_df = history_df.groupBy(
            "service", hour("event_ts").alias("hour_of_day")
        ).agg(
            status_count.alias("baseline_statuses"),
            try_divide(error_count, status_count).alias("baseline_rate"),
        )
        self.baseline = self._batch_table("baseline", baseline_df.schema).append(
            baseline_df, 0
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        hourly_df = hourly_totals(valid_events(stream_df))
        return hourly_df.select(
            *self.key, "status_count", error_rate().alias("error_rate")
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        comparison_df = (
            batch_df.withColumn("hour_of_day", hour("hour_start"))
            .join(self.baseline, ["service", "hour_of_day"], "left")
            .fillna(0, "baseline_statuses")
            .withColumn("rate_ratio", try_divide("error_rate", "baseline_rate"))
        )
        super().store(comparison_df, batch_id)
