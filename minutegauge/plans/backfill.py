"""Upsert corrections into the stored events by ID and restate the affected metrics.

Work scales with the size of the backfill: only changed events and changed minutes are written.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from minutegauge.operators import changes
from minutegauge.operators.cleaning import valid_events
from minutegauge.operators.dedup import deduplicate
from minutegauge.operators.metrics import to_mergeable_metrics, minute_totals
from minutegauge.schemas import (
    EVENTS,
    TIMESTAMP,
    LONG,
    MEASURES,
    METRIC_KEY,
    MERGEABLE_METRICS,
    STRING,
    columns,
)
from minutegauge.session import configure
from minutegauge.sources.batch_tables import BatchTable, KeyedTable
from minutegauge.sources.stored_metrics import get_keyed_metrics_table
from minutegauge.sources.workspace import materialized

RESTATEMENTS = columns(
    columns(event_ts=TIMESTAMP, service=STRING, change_type=STRING),
    MEASURES,
    old_request_count=LONG,
)


class CorrectableEvents:
    """A table of cleaned events under `root`, keyed by ID, that supports backfill merges."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.events = KeyedTable(
            configure(spark), f"{root}/events", EVENTS, ["event_id"]
        )

    def load(self, raw_events: DataFrame) -> None:
        """Initialize the table with the earliest valid record for each ID in `raw_events`."""
        self.events.replace(deduplicate(valid_events(raw_events)), self._next_batch())

    def merge(self, backfill: DataFrame) -> int:
        """Upsert the latest valid record for each ID in the raw `backfill`.

        Returns the merge's batch number. If interrupted, retry with the same backfill.
        """
        batch = self._next_batch()
        latest_events = deduplicate(valid_events(backfill), latest_wins=True).select(
            *EVENTS.names
        )
        with materialized(latest_events) as corrections:
            self._apply(
                changes.detect_event_changes(
                    corrections, self.events.read(before=batch)
                ),
                batch,
            )
        return batch

    def merged_events(self, batch: int) -> DataFrame:
        """Return all events after a merge, with `merge_action`: inserted, updated or unchanged."""
        action = coalesce("change_type", lit("unchanged")).alias("merge_action")
        return self.events.read_after(batch).select(*EVENTS.names, action)

    def _next_batch(self) -> int:
        return self.events.next_batch()

    def _apply(self, event_changes: DataFrame, batch: int) -> None:
        self.events.upsert(event_changes, batch)


class CorrectableMetrics(CorrectableEvents):
    """Correctable events together with their minute metrics.

    Each merge also writes `restatements`, which downstream consumers can apply to their own copies.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        self.metrics = get_keyed_metrics_table(
            spark, f"{root}/minute_metrics", MERGEABLE_METRICS
        )
        self.restatements = BatchTable(spark, f"{root}/restatements", RESTATEMENTS)

    def load(self, raw_events: DataFrame) -> None:
        """Initialize events and metrics from the earliest valid record per ID in `raw_events`."""
        super().load(raw_events)
        totals = minute_totals(self.events.read())
        self.metrics.replace(to_mergeable_metrics(totals), self._next_batch())

    def _next_batch(self) -> int:
        """Return the next metrics batch number. Metrics are written last and commit the merge."""
        return self.metrics.next_batch()

    def _apply(self, event_changes: DataFrame, batch: int) -> None:
        with materialized(event_changes) as changed_events:
            super()._apply(changed_events, batch)
            delta = changes.compute_totals_delta(changed_events)
            stored_metrics = self.metrics.read_dates_of(delta, before=batch)
            totals = changes.add_to_stored_totals(delta, stored_metrics)
            restated = to_mergeable_metrics(totals).withColumn(
                "change_type", changes.metric_change_type()
            )
            with materialized(restated) as affected_metrics:
                self.restatements.write(_to_restatements(affected_metrics), batch)
                # Totals can change even when measures do not, so upsert every affected minute.
                self.metrics.upsert(
                    affected_metrics.fillna("updated", "change_type"), batch
                )


def _to_restatements(affected_metrics: DataFrame) -> DataFrame:
    is_not_deleted = col("change_type") != "deleted"
    return affected_metrics.filter(col("change_type").isNotNull()).select(
        *METRIC_KEY,
        "change_type",
        *[when(is_not_deleted, col(name)).alias(name) for name in MEASURES.names],
        col("old.request_count").alias("old_request_count"),
    )
