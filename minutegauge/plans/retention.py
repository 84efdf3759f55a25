"""Cleaned layer retention: roll up old events into minute totals and compact small files."""

from collections.abc import Collection
from dataclasses import asdict, dataclass, field
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, to_date

from minutegauge.functions.measures import measures, sum_totals
from minutegauge.operators.cleaning import to_cleaned_layer, valid_events
from minutegauge.operators.metrics import daily_totals, minute_totals
from minutegauge.plans.loads import compute_fingerprint, is_new_load
from minutegauge.schemas import CLEANED_EVENTS, METRIC_KEY, MINUTE_TOTALS
from minutegauge.session import configure
from minutegauge.sources.batch_tables import BatchTable, CommitLog
from minutegauge.sources.files import list_entry_names

BatchesByDate = dict[str, list[int]]


@dataclass
class _Manifest:
    """Fingerprints of completed loads, batch IDs per date, and dates pending compaction."""

    loads: dict[str, list[str]] = field(default_factory=dict)
    events: BatchesByDate = field(default_factory=dict)
    summaries: BatchesByDate = field(default_factory=dict)
    unmerged: list[str] = field(default_factory=list)


class EventStore:
    """Cleaned events under `root`, partitioned by event date, plus minute totals of expired events.

    Every operation writes new directories and then commits a manifest. Readers use the latest
    manifest, so an operation that fails before committing has no visible effect and can be retried.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = configure(spark)
        self._events = BatchTable(spark, f"{root}/events", CLEANED_EVENTS, "event_ts")
        self._summaries = BatchTable(
            spark, f"{root}/summaries", MINUTE_TOTALS, "event_ts"
        )
        self._ledger = CommitLog(spark, f"{root}/contents")

    def append(
        self, raw: DataFrame, batch_date: date, additional: bool = False
    ) -> None:
        """Append the valid events of a daily load, skipping a load that is already committed.

        Different events for an already loaded date are rejected unless `additional` is set.
        """
        version, manifest = self._next_step()
        fingerprints = manifest.loads.setdefault(batch_date.isoformat(), [])
        incoming = to_cleaned_layer(valid_events(raw))
        if not is_new_load(incoming, batch_date, fingerprints, additional):
            return
        self._events.write(incoming, version)
        fingerprints.append(compute_fingerprint(self._events.read([version])))
        for day in self._events.days(version):
            manifest.events.setdefault(day, []).append(version)
            manifest.unmerged.append(day)
        self._ledger.write(version, asdict(manifest))

    def maintain(self, keep_from: date) -> list[str]:
        """Roll up events dated before `keep_from` and compact the remaining partitions.

        Partitions that need neither are not read. Obsolete directories written by this instance are
        deleted. Those from earlier runs are returned instead, for their owner to delete.
        """
        version, manifest = self._next_step()
        expired_days = {day for day in manifest.events if day < keep_from.isoformat()}
        modified_days = set(manifest.unmerged) - expired_days
        days_to_compact = {
            day
            for day in modified_days
            if self._file_count(day, manifest.events[day]) > 1
        }
        if expired_days:
            totals = minute_totals(
                _read_date_partitions(self._events, manifest.events, expired_days)
            )
            totals = totals.unionByName(
                _read_date_partitions(self._summaries, manifest.summaries, expired_days)
            )
            summaries = totals.groupBy(*METRIC_KEY).agg(*sum_totals())
            self._summaries.write(summaries, version, merge_files=True)
        if days_to_compact:
            events = _read_date_partitions(
                self._events, manifest.events, days_to_compact
            )
            self._events.write(events, version, merge_files=True)
        if expired_days or days_to_compact:
            manifest.summaries |= dict.fromkeys(expired_days, [version])
            manifest.events |= dict.fromkeys(days_to_compact, [version])
            for day in expired_days:
                del manifest.events[day]
            manifest.unmerged = []
            self._ledger.write(version, asdict(manifest))
        obsolete_paths = _vacuum_partitions(self._events, manifest.events)
        return obsolete_paths + _vacuum_partitions(self._summaries, manifest.summaries)

    def events(self) -> DataFrame:
        """Return the events that have not expired."""
        return _read_date_partitions(self._events, self._next_step()[1].events)

    def summaries(self) -> DataFrame:
        """Return the totals of expired events per minute and service."""
        return _read_date_partitions(self._summaries, self._next_step()[1].summaries)

    def daily_report(self) -> DataFrame:
        """Return stored row counts and event measures per date, service and tier."""
        event_tier = daily_totals(self.events()).withColumns(
            {"stored_rows": col("request_count"), "tier": lit("events")}
        )
        summary_tier = (
            self.summaries()
            .groupBy(to_date("event_ts").alias("event_date"), "service")
            .agg(*sum_totals(), count("*").alias("stored_rows"))
            .withColumn("tier", lit("summary"))
        )
        report = event_tier.unionByName(summary_tier)
        return report.select(
            "event_date", "service", "tier", "stored_rows", *measures()
        )

    def _next_step(self) -> tuple[int, _Manifest]:
        latest_version, commit = self._ledger.latest()
        return latest_version + 1, _Manifest(**commit)

    def _file_count(self, day: str, batch_ids: list[int]) -> int:
        paths = (self._events.folder(batch_id, day) for batch_id in batch_ids)
        return sum(len(list_entry_names(self.spark, path, "part-")) for path in paths)


def _read_date_partitions(
    table: BatchTable,
    active_batches: BatchesByDate,
    days: Collection[str] | None = None,
) -> DataFrame:
    partitions = (
        (batch_id, day)
        for day in active_batches
        if days is None or day in days
        for batch_id in active_batches[day]
    )
    return table.read_parts(partitions).drop("batch")


def _vacuum_partitions(table: BatchTable, active_batches: BatchesByDate) -> list[str]:
    return [
        path
        for batch_id in table.started()
        for path in table.release(
            batch_id, [day for day in active_batches if batch_id in active_batches[day]]
        )
    ]
