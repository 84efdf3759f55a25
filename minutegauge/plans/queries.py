"""Named queries that run a batch job on an archive in a temp directory and return its output."""

from datetime import date
from functools import partial, reduce

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, zeroifnull

from minutegauge.archive import (
    read_archive_table,
    read_cleaned_events,
    export_metrics_csv,
    exported_lines,
    write_lines,
)
from minutegauge.functions.times import timestamp_literal
from minutegauge.operators import field_types, lookup, records, versions
from minutegauge.operators.history import get_valid_metrics
from minutegauge.operators.metrics import minute_metrics
from minutegauge.plans import backfill, evolution, history, incremental, ingest, landing
from minutegauge.plans.loads import for_each_load
from minutegauge.plans.refresh import (
    Outputs,
    extract_raw_layer,
    reconcile,
    refresh,
    refresh_from_raw,
)
from minutegauge.plans.repair import RepairableEvents
from minutegauge.plans.retention import EventStore
from minutegauge.plans.run_log import run_with_logging, read_run_log
from minutegauge.schemas import DROP_REASONS, MEASURES
from minutegauge.sources.batch_tables import BatchTable
from minutegauge.sources.jsonl import MalformedPolicy, is_malformed_input, read_events
from minutegauge.sources.stored_metrics import read_stored_metrics
from minutegauge.sources.tables import TableFormat
from minutegauge.sources.workspace import materialize, materialized, generate_temp_path

# Default parameters.
LOOKUP_FROM = "2024-02-28T12:00:00"
REPLAY_START = "2024-02-28T06:00:00Z"
REPLAY_END = "2024-02-29T18:00:00Z"
FIRST_RUN_UNTIL = "2024-02-29T00:00:00Z"
RETENTION_CUTOFF = "2024-02-29"


def batch_refresh(spark: SparkSession, archive: str) -> DataFrame:
    """Run a full refresh from JSON Lines to CSV and return the minute metrics."""
    return _run_full_refresh(spark, archive, "csv").read(spark, "aggregated_metrics")


def batch_refresh_parquet(spark: SparkSession, archive: str) -> DataFrame:
    """Run a full refresh to Parquet and return the reconciliation counts."""
    return reconcile(spark, _run_full_refresh(spark, archive, "parquet"))


def cleaned_csv_sink(spark: SparkSession, archive: str) -> DataFrame:
    """Run a full refresh to CSV and return the cleaned events without the audit timestamp."""
    return (
        _run_full_refresh(spark, archive, "csv")
        .read(spark, "cleaned_events")
        .drop("cleaned_at")
    )


def drop_report_csv_sink(spark: SparkSession, archive: str) -> DataFrame:
    """Run a full refresh to CSV and return the drop report."""
    return _run_full_refresh(spark, archive, "csv").read(spark, "error_cases")


def metrics_csv_sink(spark: SparkSession, archive: str) -> DataFrame:
    """Run a full refresh to CSV and return the metrics, leaving timestamps as stored strings."""
    measure_casts = {
        field.name: col(field.name).cast(field.dataType) for field in MEASURES
    }
    return _refresh_and_read_metrics(spark, archive).withColumns(measure_casts)


def refresh_then_lookup(
    spark: SparkSession,
    archive: str,
    *,
    service: str = "",
    from_ts: str = LOOKUP_FROM,
    to_ts: str = "",
) -> DataFrame:
    """Run a full refresh, then look up metrics in its CSV output."""
    return lookup.lookup(
        _refresh_and_read_metrics(spark, archive), service, from_ts, to_ts
    )


def refresh_survives_failure(
    spark: SparkSession, archive: str, *, first_run_until: str = FIRST_RUN_UNTIL
) -> DataFrame:
    """Report what readers see after each of three refreshes of one root (the second fail-fast)."""
    lines = _read_event_lines(spark, archive)
    outputs = Outputs(generate_temp_path(spark, "refresh"))
    initial_lines = lines.filter(col("landed_at") < timestamp_literal(first_run_until))
    with exported_lines(initial_lines) as initial_files, exported_lines(
        lines
    ) as all_files:
        runs = [(initial_files, "keep"), (all_files, "fail"), (all_files, "keep")]
        reports = [
            _attempt_refresh(spark, outputs, run_no, *run)
            for run_no, run in enumerate(runs, 1)
        ]
    return reduce(DataFrame.union, reports)


def run_summary(spark: SparkSession, archive: str) -> DataFrame:
    """Refresh from the raw layer and return the reconciliation counts."""
    outputs = Outputs(generate_temp_path(spark, "refresh"), "parquet")
    refresh_from_raw(
        outputs.store("raw_events", read_archive_table(spark, archive)), outputs
    )
    return reconcile(spark, outputs)


def run_log(spark: SparkSession, archive: str) -> DataFrame:
    """Run one refresh per ingestion date and return the run log."""
    root = generate_temp_path(spark, "logged-runs")

    def refresh_and_log(raw: DataFrame, batch_date: date) -> None:
        refresh_fn = partial(
            refresh_from_raw, raw, Outputs(f"{root}/{batch_date}", "parquet")
        )
        run_with_logging(spark, f"{root}/run_log", refresh_fn, batch_date)

    for_each_load(read_archive_table(spark, archive), refresh_and_log)
    return read_run_log(spark, f"{root}/run_log")


def append_refresh(spark: SparkSession, archive: str) -> DataFrame:
    """Append each daily load and return the minute metrics with each row's contributing loads."""
    loads = incremental.DailyLoads(spark, generate_temp_path(spark, "daily-loads"))
    for_each_load(read_archive_table(spark, archive), loads.append)
    return loads.result()


def repair_rejected_events(spark: SparkSession, archive: str) -> DataFrame:
    """Repair quarantined events and return those recovered into the cleaned layer."""
    events = RepairableEvents(spark, generate_temp_path(spark, "repair"))
    events.load(read_archive_table(spark, archive))
    return events.repair().drop("timestamp")


def expire_and_compact_events(
    spark: SparkSession, archive: str, *, keep_from: str = RETENTION_CUTOFF
) -> DataFrame:
    """Roll up expired events, compact the rest, and return measures per date and service."""
    store = EventStore(spark, generate_temp_path(spark, "event-store"))
    for_each_load(read_archive_table(spark, archive), store.append)
    store.maintain(date.fromisoformat(keep_from))
    return store.daily_report()


def bronze_ingest(spark: SparkSession, archive: str) -> DataFrame:
    """Write the raw layer to CSV, including malformed lines, and read it back."""
    with exported_lines(_read_event_lines(spark, archive)) as files:
        return Outputs(generate_temp_path(spark, "ingest")).store(
            "raw_events", extract_raw_layer(spark, files)
        )


def jsonl_parse_modes(spark: SparkSession, archive: str) -> DataFrame:
    """Count records under each malformed-line policy; the fail policy reads only valid files."""
    lines = _read_event_lines(spark, archive)
    temp_dir = generate_temp_path(spark, "lines")
    rejected = records.file_verdicts(lines).filter(~col("accepted")).select("file_name")
    with materialized(rejected) as rejected_names:
        write_lines(
            lines.join(rejected_names, "file_name", "left_semi"), f"{temp_dir}/faulty"
        )
        valid_files = write_lines(
            lines.join(rejected_names, "file_name", "left_anti"), f"{temp_dir}/sound"
        )
    all_files = f"{temp_dir}/*"
    counts = [
        read_events(spark, files, policy).agg(
            lit(policy).alias("policy"), count("*").alias("records")
        )
        for policy, files in (
            ("keep", all_files),
            ("skip", all_files),
            ("fail", valid_files),
        )
    ]
    return reduce(DataFrame.union, counts)


def jsonl_inferred_scan(spark: SparkSession, archive: str) -> DataFrame:
    """Load all records without a declared schema and return the inferred fields and types."""
    with exported_lines(_read_event_lines(spark, archive)) as files:
        loaded = ingest.load_open(spark, files, generate_temp_path(spark, "open-load"))
    return field_types.infer_field_types(loaded)


def jsonl_fail_fast(spark: SparkSession, archive: str) -> DataFrame:
    """Report which files a fail-fast load accepts and where each rejected file first fails."""
    return ingest.load_strict(
        _read_event_lines(spark, archive), generate_temp_path(spark, "strict-load")
    )


def corrupt_line_quarantine(spark: SparkSession, archive: str) -> DataFrame:
    """Quarantine malformed lines with their source location so they can be resent."""
    return ingest.quarantine_malformed(
        _read_event_lines(spark, archive), generate_temp_path(spark, "quarantine")
    )


def schema_enforced_ingest(spark: SparkSession, archive: str) -> DataFrame:
    """Return records that match the declared field types and quarantine the rest."""
    return ingest.load_typed(
        _read_event_lines(spark, archive), generate_temp_path(spark, "typed-load")
    )


def schema_version_compat(spark: SparkSession, archive: str) -> DataFrame:
    """Clean events of all known schema versions into one table with the current schema."""
    with exported_lines(read_archive_table(spark, archive, "versioned_lines")) as files:
        return ingest.load_versions(
            spark, files, generate_temp_path(spark, "versioned-load")
        )


def schema_additive_merge(spark: SparkSession, archive: str) -> DataFrame:
    """Summarize zones and retries per day and service when older rows lack those columns."""
    table = BatchTable(
        spark, generate_temp_path(spark, "widened-events"), versions.VERSIONED_EVENTS
    )
    with exported_lines(read_archive_table(spark, archive, "versioned_lines")) as files:
        evolution.append_by_version(table, ingest.read_versioned_events(spark, files))
    return versions.summarize_zones_and_retries(table.read())


def raw_landing_by_hour(spark: SparkSession, archive: str) -> DataFrame:
    """Land the input files in the raw store and summarize it by ingestion hour."""
    store_path = generate_temp_path(spark, "raw-store")
    landing.land_lines(_read_event_lines(spark, archive), store_path)
    return landing.summarize_store(spark, store_path)


def replay_landed_hours(
    spark: SparkSession,
    archive: str,
    *,
    start: str = REPLAY_START,
    end: str = REPLAY_END,
) -> DataFrame:
    """Replay a range of ingestion hours from the raw store and return the minute metrics."""
    store_path = generate_temp_path(spark, "raw-store")
    outputs = Outputs(generate_temp_path(spark, "replay"), "parquet")
    landing.land_raw(read_archive_table(spark, archive), store_path)
    landing.replay(spark, store_path, start, end, outputs)
    return outputs.read(spark, "aggregated_metrics")


def backfill_upsert_events(spark: SparkSession, archive: str) -> DataFrame:
    """Upsert the backfill and return the stored events with each row's merge action."""
    table = backfill.CorrectableEvents(spark, generate_temp_path(spark, "backfill"))
    table.load(read_archive_table(spark, archive))
    return table.merged_events(
        table.merge(read_archive_table(spark, archive, "backfill_events"))
    )


def backfill_refresh_metrics(spark: SparkSession, archive: str) -> DataFrame:
    """Return the minute metrics that the backfill inserts, updates or deletes."""
    table = backfill.CorrectableMetrics(spark, generate_temp_path(spark, "backfill"))
    table.load(read_archive_table(spark, archive))
    return table.restatements.read(
        [table.merge(read_archive_table(spark, archive, "backfill_events"))]
    )


def metrics_csv_to_parquet(spark: SparkSession, archive: str) -> DataFrame:
    """Migrate the metrics CSV to a typed table with one row per minute and service."""
    csv_path = export_metrics_csv(spark, archive)
    return history.migrate_metrics(
        spark, csv_path, generate_temp_path(spark, "migration")
    )


def metrics_upsert(spark: SparkSession, archive: str) -> DataFrame:
    """Upsert newly computed metrics into the history and return it with each row's origin."""
    table = history.metrics_history(spark, generate_temp_path(spark, "metrics-history"))
    table.replace(
        get_valid_metrics(read_archive_table(spark, archive, "stored_metrics")),
        table.next_batch(),
    )
    return history.merge_metrics(
        table, minute_metrics(read_cleaned_events(spark, archive))
    )


def metrics_add_column(spark: SparkSession, archive: str) -> DataFrame:
    """Return the metrics history after appending newer minutes with two additional measures."""
    table = evolution.open_wide_metrics_table(
        spark, generate_temp_path(spark, "wide-metrics")
    )
    evolution.append_compatible(
        table, get_valid_metrics(read_archive_table(spark, archive, "stored_metrics"))
    )
    evolution.append_wide_metrics(table, read_cleaned_events(spark, archive))
    return table.read()


def _read_event_lines(spark: SparkSession, archive: str) -> DataFrame:
    return read_archive_table(spark, archive, "event_lines")


def _run_full_refresh(
    spark: SparkSession, archive: str, table_format: TableFormat
) -> Outputs:
    outputs = Outputs(generate_temp_path(spark, "refresh"), table_format)
    with exported_lines(_read_event_lines(spark, archive)) as files:
        refresh(spark, files, outputs.root, table_format)
    return outputs


def _attempt_refresh(
    spark: SparkSession,
    outputs: Outputs,
    run_no: int,
    files: str,
    policy: MalformedPolicy,
) -> DataFrame:
    """Run a refresh and snapshot the served counts. Only malformed-input errors are caught."""
    status = "succeeded"
    try:
        refresh(spark, files, outputs.root, malformed=policy)
    except Py4JJavaError as error:
        if not is_malformed_input(error):
            raise
        status = "failed"
    served_metrics = lookup.lookup(
        read_stored_metrics(spark, outputs.path("aggregated_metrics"))
    )
    report = reconcile(spark, outputs).select(
        lit(run_no).alias("run_no"),
        lit(status).alias("status"),
        "raw_count",
        "clean_count",
        sum(map(col, DROP_REASONS)).alias("dropped_count"),
        col("metric_count").alias("metrics_rows"),
        served_metrics.agg(zeroifnull(F.sum("request_count")))
        .scalar()
        .alias("served_requests"),
    )
    return materialize(report)


def _refresh_and_read_metrics(spark: SparkSession, archive: str) -> DataFrame:
    return read_stored_metrics(
        spark, _run_full_refresh(spark, archive, "csv").path("aggregated_metrics")
    )
