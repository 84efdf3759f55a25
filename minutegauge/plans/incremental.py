"""Append loads incrementally while keeping metrics correct for late-arriving events."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import greatest, zeroifnull

from minutegauge.functions.times import date_literal
from minutegauge.operators.changes import add_to_stored_totals
from minutegauge.operators.cleaning import to_cleaned_layer, valid_events
from minutegauge.operators.metrics import to_mergeable_metrics, minute_totals
from minutegauge.plans.loads import compute_fingerprint, is_new_load
from minutegauge.schemas import (
    CLEANED_EVENTS,
    DATE,
    LONG,
    MINUTE_METRICS,
    MERGEABLE_METRICS,
    columns,
)
from minutegauge.sources.batch_tables import BatchTable, KeyedTable, CommitLog
from minutegauge.sources.stored_metrics import get_keyed_metrics_table


class DailyLoads:
    """Cleaned events and minute metrics under `root`, loaded incrementally by ingestion date."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        metrics_schema = columns(MERGEABLE_METRICS, batch_count=LONG, last_batch=DATE)
        self.cleaned_events = BatchTable(
            spark, f"{root}/cleaned_events", CLEANED_EVENTS
        )
        self.metrics = get_keyed_metrics_table(
            spark, f"{root}/minute_metrics", metrics_schema
        )
        self._done = CommitLog(spark, f"{root}/loads_done")

    def append(
        self, raw_events: DataFrame, batch_date: date, additional: bool = False
    ) -> None:
        """Load a date's raw events and update the affected minutes, skipping duplicate loads.

        Different events for a committed date are rejected unless `additional` is set. The load is
        committed last, so a retry reuses its batch number and starts from the metrics as they
        were before that batch, which prevents double counting.
        """
        last_batch, fingerprints_by_date = self._done.latest()
        batch = last_batch + 1
        known_fingerprints = fingerprints_by_date.setdefault(batch_date.isoformat(), [])
        incoming_events = to_cleaned_layer(valid_events(raw_events))
        if not is_new_load(incoming_events, batch_date, known_fingerprints, additional):
            return
        self.cleaned_events.write(incoming_events, batch)
        events = self.cleaned_events.read([batch])
        updated_metrics = compute_updated_metrics(
            self.metrics, events, batch
        ).withColumns(
            {
                "batch_count": zeroifnull("old.batch_count") + 1,
                "last_batch": greatest("old.last_batch", date_literal(batch_date)),
            }
        )
        self.metrics.upsert(updated_metrics, batch)
        known_fingerprints.append(compute_fingerprint(events))
        self._done.write(batch, fingerprints_by_date)

    def result(self) -> DataFrame:
        """Return the minute metrics with each row's contributing load count and latest load date."""
        return self.metrics.read().select(
            *MINUTE_METRICS.names, "batch_count", "last_batch"
        )


def compute_updated_metrics(
    metrics: KeyedTable, events: DataFrame, batch: int
) -> DataFrame:
    """Return updated metrics for the minutes affected by a stored batch of `events`.

    Reads only the affected dates of the stored metrics and does not rescan earlier events.
    """
    stored_metrics = metrics.read_dates_of(events, before=batch)
    return to_mergeable_metrics(
        add_to_stored_totals(minute_totals(events), stored_metrics)
    )
