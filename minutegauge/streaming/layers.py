"""Streaming jobs for the end-to-end refresh, standalone validation and deduplication."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp

from minutegauge import schemas
from minutegauge.operators import cleaning
from minutegauge.operators.dedup import dedup_rank_struct, unpack_deduplicated_events
from minutegauge.plans.incremental import compute_updated_metrics
from minutegauge.session import limit_input_split_size
from minutegauge.sources.workspace import cached
from minutegauge.streaming.job import StreamJob


class ContinuousRefresh(StreamJob):
    """Incrementally updates the four refresh tables from a stream of JSON Lines records.

    A single query writes all four, so the JSON is parsed once and the tables are consistent
    after each batch.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        self.raw_events = self._batch_table("bronze/raw_events", schemas.RAW_EVENTS)
        self.cleaned_events = self._batch_table(
            "silver/cleaned_events", schemas.CLEANED_EVENTS
        )
        self.drop_report = self._keyed_table(
            "silver/error_cases", schemas.DROP_REPORT, ["error_type"]
        )
        self.metrics = self._keyed_table(
            "silver/aggregated_metrics", schemas.MERGEABLE_METRICS, schemas.METRIC_KEY
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.withColumn("extracted_ts", cleaning.audit_timestamp())

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        raw_df = self.raw_events.append(batch_df, batch_id)
        cleaned_df = cleaning.to_cleaned_layer(cleaning.valid_events(raw_df))
        events_df = self.cleaned_events.append(cleaned_df, batch_id)
        drops_df = cleaning.drop_report(raw_df).unionByName(
            self.drop_report.read(before=batch_id)
        )
        cumulative_drops_df = drops_df.groupBy("error_type").agg(
            F.sum("count").alias("count")
        )
        self.drop_report.upsert(cumulative_drops_df, batch_id)
        self.metrics.upsert(
            compute_updated_metrics(self.metrics, events_df, batch_id), batch_id
        )

    def result(self) -> DataFrame:
        return self.metrics.read().select(*schemas.MINUTE_METRICS.names)


class ValidationJob(StreamJob):
    """Writes valid events to the cleaned table and quarantines the rest with a drop reason."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        self.cleaned_events = self._batch_table(
            "cleaned_events", schemas.INGESTED_EVENTS
        )
        self.quarantine = self._batch_table("quarantine", schemas.REJECTED_EVENTS)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(cleaning.tag_events(batch_df)) as tagged_df:
            events_df = cleaning.normalize_events(cleaning.filter_valid(tagged_df))
            self.cleaned_events.append(
                events_df.select(*schemas.INGESTED_EVENTS.names), batch_id
            )
            self.quarantine.append(cleaning.filter_rejected(tagged_df), batch_id)

    def result(self) -> DataFrame:
        return self.cleaned_events.read()


class DeduplicationJob(StreamJob):
    """Deduplicates events by ID, regardless of how far apart the duplicates arrive.

    `dropDuplicates` would shuffle all duplicates of an ID to one task and keep whichever arrived
    first. Instead, a single aggregation with map-side combine selects each ID's earliest record
    and tracks the first and last batch it appeared in. The ID is new if those are the same.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        limit_input_split_size(spark)
        self.events = self._batch_table("events", schemas.INGESTED_EVENTS)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        # In a stream this is the batch timestamp, which Spark checkpoints and reuses on retry.
        events_df = cleaning.valid_events(stream_df).withColumn(
            "batch_time", current_timestamp()
        )
        is_new = (F.min("batch_time") == F.max("batch_time")).alias("is_new")
        earliest_record = F.min(dedup_rank_struct()).alias("winner")
        return unpack_deduplicated_events(
            events_df.groupBy("event_id").agg(earliest_record, is_new).filter("is_new")
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.events.write(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.events.read()
