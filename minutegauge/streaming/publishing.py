"""Streaming metrics with small state: finalized minutes and the latest minute per service."""

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    when,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from minutegauge import schemas
from minutegauge.functions.measures import sum_totals
from minutegauge.functions.times import add_minutes
from minutegauge.operators.changes import join_stored_rows
from minutegauge.operators.cleaning import (
    normalize_events,
    filter_valid,
    tag_events,
    valid_events,
)
from minutegauge.operators.metrics import (
    to_minute_metrics,
    to_mergeable_metrics,
    minute_totals,
)
from minutegauge.sources.batch_tables import CommitLog
from minutegauge.sources.tables import create_single_row_df
from minutegauge.sources.workspace import cached
from minutegauge.streaming.job import StreamJob

# Event columns that are not used in any aggregate.
_NON_METRIC_COLUMNS = ("event_id", "timestamp", "event_type", "user_id")


class OnTimeMetrics(StreamJob):
    """Publishes each minute once, `grace_minutes` after it ends; late events go to a side table.

    Minutes close on an ingestion-time watermark, the maximum `extracted_ts` so far. With an
    event-time watermark, one producer with a fast clock could close minutes early for everyone.
    Input should be ordered by `extracted_ts`; an event for an already closed minute is late.
    """

    def __init__(self, spark: SparkSession, root: str, grace_minutes: int = 10) -> None:
        super().__init__(spark, root)
        self.grace_minutes = grace_minutes
        self.published = self._batch_table("minute_metrics", schemas.MINUTE_METRICS)
        self.late_events = self._batch_table("late_events", schemas.INGESTED_EVENTS)
        self._pending = self._batch_table("pending_minutes", schemas.MINUTE_TOTALS)
        self._clock = self._batch_table(
            "clock", schemas.columns(extracted_ts=schemas.TIMESTAMP)
        )
        self._closing = CommitLog(spark, f"{root}/closed")

    def start(self, stream_df: DataFrame, every: str | None = None) -> StreamingQuery:
        if self._closing.latest()[0] >= 0:
            raise ValueError(
                f"the metrics under {self.root} are closed and cannot be revised"
            )
        return super().start(stream_df, every)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        # Prune here: Spark reads every column passed to `store`, even if it is unused there.
        return stream_df.drop(schemas.MALFORMED_COLUMN)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        previous_watermark = self._clock_after(batch_id - 1)
        with cached(self._tag_late(batch_df, previous_watermark)) as tagged_df:
            watermark = greatest(
                self._set_late_aside(tagged_df, batch_id), previous_watermark
            )
            self._clock.append(
                create_single_row_df(self.spark, watermark.alias("extracted_ts")),
                batch_id,
            )

            totals_df = minute_totals(filter_valid(tagged_df).filter(~col("is_late")))
            totals_df = totals_df.unionByName(
                self._still_open(batch_id - 1, previous_watermark)
            )
            pending_df = self._pending.append(
                totals_df.groupBy(*schemas.METRIC_KEY).agg(*sum_totals()), batch_id
            )
        self.published.append(
            to_minute_metrics(pending_df.filter(self._is_closed(watermark))), batch_id
        )

    def close(self) -> None:
        """Publish all remaining open minutes. Call this only when no more input will arrive."""
        batch_id, _ = self._closing.latest()
        if batch_id < 0:
            batch_id = self.published.latest() + 1
            self._closing.write(batch_id, {})
        open_minutes_df = self._still_open(
            batch_id - 1, self._clock_after(batch_id - 1)
        )
        self.published.append(to_minute_metrics(open_minutes_df), batch_id)

    def result(self) -> DataFrame:
        return self.published.read()

    def _tag_late(self, batch_df: DataFrame, previous_watermark: Column) -> DataFrame:
        """Tag and normalize events, add `is_late`, and blank non-metric columns in on-time rows.

        Empty strings are used because they take less cache space than nulls.
        """
        is_late = self._is_closed(greatest("extracted_ts", previous_watermark)).alias(
            "is_late"
        )
        late_only_columns = {
            name: when(col("is_late"), col(name)).otherwise("")
            for name in _NON_METRIC_COLUMNS
        }
        return (
            normalize_events(tag_events(batch_df))
            .select(
                *schemas.INGESTED_EVENTS.names, "event_time", "drop_reason", is_late
            )
            .withColumns(late_only_columns)
        )

    def _set_late_aside(self, tagged_df: DataFrame, batch_id: int) -> Column:
        """Write the late events and return the maximum `extracted_ts`, including invalid rows."""
        max_extracted_micros = unix_micros(F.max("extracted_ts")).alias("last")
        if self.late_events.has(batch_id):
            # A previous attempt already wrote this batch, so there will be no write to observe.
            return _instant(tagged_df.agg(max_extracted_micros).first()["last"])
        observation = Observation()
        late_df = filter_valid(
            tagged_df.observe(observation, max_extracted_micros)
        ).filter("is_late")
        self.late_events.append(
            late_df.select(*self.late_events.schema.names), batch_id
        )
        return _instant(observation.get["last"])

    def _is_closed(self, watermark: Column) -> Column:
        return add_minutes("event_ts", 1 + self.grace_minutes) <= watermark

    def _still_open(self, batch_id: int, watermark: Column) -> DataFrame:
        return self._pending.read(_to_batch_ids(batch_id)).filter(
            ~self._is_closed(watermark)
        )

    def _clock_after(self, batch_id: int) -> Column:
        watermark_row = (
            self._clock.read(_to_batch_ids(batch_id))
            .select(unix_micros("extracted_ts"))
            .first()
        )
        return _instant(watermark_row[0] if watermark_row else None)


class LatestMetrics(StreamJob):
    """Maintains the latest minute's metrics per service. The output table is the only state.

    Events timestamped after their ingestion time are ignored, so clock skew cannot block updates.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        self.latest = self._keyed_table(
            "latest_metrics", schemas.MERGEABLE_METRICS, ["service"]
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        non_future_df = valid_events(stream_df).filter(
            col("event_ts") <= col("extracted_ts")
        )
        return non_future_df.select(*schemas.METRIC_KEY, "latency_ms", "status_code")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        latest_df = (
            minute_totals(batch_df)
            .groupBy("service")
            .agg(F.max(struct("event_ts", *schemas.TOTALS.names)).alias("newest"))
            .select("service", "newest.*")
        )
        minute = col("event_ts")
        stored_minute = col("old.event_ts")
        merged_totals = {
            name: zeroifnull(name)
            + zeroifnull(when(minute == stored_minute, col(f"old.{name}")))
            for name in schemas.TOTALS.names
        }
        updates_df = (
            join_stored_rows(latest_df, self.latest.read(before=batch_id), ["service"])
            .filter(stored_minute.isNull() | (minute >= stored_minute))
            .withColumns(merged_totals)
        )
        self.latest.upsert(to_mergeable_metrics(updates_df), batch_id)

    def result(self) -> DataFrame:
        return self.latest.read().select("service", "event_ts", *schemas.MEASURES.names)


def _to_batch_ids(batch_id: int) -> list[int]:
    """Return `[batch_id]`, or an empty list if the ID precedes the first batch."""
    return [batch_id] if batch_id >= 0 else []


def _instant(micros: int | None) -> Column:
    return timestamp_micros(lit(micros).cast("bigint"))
