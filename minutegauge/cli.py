"""Command-line entry point for running jobs from a scheduler or `spark-submit`."""

import csv
import inspect
import json
import sys
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import date, datetime
from typing import get_args

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from minutegauge.archive import create_archive
from minutegauge.catalog import named_queries, get_query_parameters
from minutegauge.operators.lookup import InvalidLookup, health, lookup
from minutegauge.plans import ingest, landing
from minutegauge.plans.backfill import CorrectableMetrics
from minutegauge.plans.history import migrate_metrics
from minutegauge.plans.incremental import DailyLoads
from minutegauge.plans.loads import ConflictingLoadError
from minutegauge.plans.refresh import Outputs, RunSummary, extract_raw_layer, refresh
from minutegauge.plans.repair import RepairableEvents
from minutegauge.plans.retention import EventStore
from minutegauge.plans.run_log import run_with_logging
from minutegauge.sources.jsonl import PARSE_MODES, read_lines, watch_events
from minutegauge.sources.stored_metrics import MetricsFormat, read_stored_metrics
from minutegauge.sources.tables import (
    OutputFormat,
    TableFormat,
    stringify_times_and_nested,
    write_table,
)
from minutegauge.sources.workspace import tidy_workspace
from minutegauge.streaming import layers, publishing, running
from minutegauge.streaming.job import watch_raw_events

BAD_REQUEST = 2

RAW_EVENT_STREAMS = {
    "validation": layers.ValidationJob,
    "deduplication": layers.DeduplicationJob,
    "minute-metrics": running.MinuteMetrics,
    "drop-counts": running.DropCounts,
    "error-alerts": running.ErrorAlerts,
    "on-time-metrics": publishing.OnTimeMetrics,
    "latest-metrics": publishing.LatestMetrics,
}

Command = Callable[[SparkSession, Namespace], None]


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 0 on success, 2 for an invalid request."""
    parser = _build_parser()
    arguments = parser.parse_args(argv)
    if arguments.command is None:
        _print_queries()
        return 0
    if arguments.command is _query:
        unknown = dict(arguments.set).keys() - get_query_parameters(
            named_queries()[arguments.name]
        )
        if unknown:
            parser.error(
                f"{arguments.name} has no parameter {', '.join(sorted(unknown))}"
            )
    if arguments.command is _watch and arguments.close:
        if arguments.job != "on-time-metrics" or arguments.every:
            parser.error("--close needs --job on-time-metrics, without --every")

    builder = SparkSession.builder.appName("minutegauge").config(
        "spark.ui.enabled", "false"
    )
    spark = builder.getOrCreate()
    try:
        with tidy_workspace(spark):
            arguments.command(spark, arguments)
    except (InvalidLookup, ConflictingLoadError) as error:
        print(error, file=sys.stderr)
        return BAD_REQUEST
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        print(f"no input at {error.getMessageParameters()['path']}", file=sys.stderr)
        return BAD_REQUEST
    return 0


def _refresh(spark: SparkSession, arguments: Namespace) -> None:
    """Rebuild the raw events, cleaned events, drop report and metrics from JSON Lines."""

    def run() -> RunSummary:
        return refresh(
            spark, arguments.input, arguments.root, arguments.format, arguments.policy
        )

    summary = (
        run_with_logging(spark, arguments.run_log, run) if arguments.run_log else run()
    )
    print(json.dumps(asdict(summary)))


def _append(spark: SparkSession, arguments: Namespace) -> None:
    """Append a daily load and update the metrics for the affected minutes."""
    raw = extract_raw_layer(spark, arguments.input)
    DailyLoads(spark, arguments.root).append(raw, arguments.date, arguments.additional)


def _retain(spark: SparkSession, arguments: Namespace) -> None:
    """Append a load to the event store, roll up old dates and compact small files."""
    store = EventStore(spark, arguments.root)
    store.append(
        extract_raw_layer(spark, arguments.input), arguments.date, arguments.additional
    )
    print(json.dumps({"obsolete_folders": store.maintain(arguments.keep_from)}))


def _repair(spark: SparkSession, arguments: Namespace) -> None:
    """Recover quarantined events with truncated lines or with epoch or day-first timestamps."""
    events = RepairableEvents(spark, arguments.root)
    if arguments.load:
        events.load(extract_raw_layer(spark, arguments.load))
    else:
        print(json.dumps({"recovered": events.repair().count()}))


def _stream(spark: SparkSession, arguments: Namespace) -> None:
    """Incrementally update all four tables from files that arrived since the last run."""
    job = layers.ContinuousRefresh(spark, arguments.root)
    job.start(watch_events(spark, arguments.input), arguments.every).awaitTermination()


def _watch(spark: SparkSession, arguments: Namespace) -> None:
    """Run a streaming job on raw events that arrive in a directory as Parquet files."""
    job = RAW_EVENT_STREAMS[arguments.job](spark, arguments.root)
    job.start(
        watch_raw_events(spark, arguments.input), arguments.every
    ).awaitTermination()
    if arguments.close:
        job.close()


def _backfill(spark: SparkSession, arguments: Namespace) -> None:
    """Merge corrections into stored events by ID and restate the affected metrics."""
    table = CorrectableMetrics(spark, arguments.root)
    raw = extract_raw_layer(spark, arguments.input)
    if arguments.initial:
        table.load(raw)
    else:
        batch_id = table.merge(raw)
        restated_count = table.restatements.read([batch_id]).count()
        print(json.dumps({"batch": batch_id, "restated_minutes": restated_count}))


def _load(spark: SparkSession, arguments: Namespace) -> None:
    """Load JSON Lines using a strict, type-enforced, schemaless or multi-version policy."""
    line_loaders = {"strict": ingest.load_strict, "typed": ingest.load_typed}
    file_loaders = {"open": ingest.load_open, "versions": ingest.load_versions}
    if arguments.policy in line_loaders:
        line_loaders[arguments.policy](
            read_lines(spark, arguments.input), arguments.root
        )
    else:
        file_loaders[arguments.policy](spark, arguments.input, arguments.root)


def _quarantine(spark: SparkSession, arguments: Namespace) -> None:
    """Quarantine malformed lines with their file and line number so they can be resent."""
    ingest.quarantine_malformed(read_lines(spark, arguments.input), arguments.root)


def _land(spark: SparkSession, arguments: Namespace) -> None:
    """Append input files to the raw store, partitioned by ingestion hour."""
    landing.land_lines(read_lines(spark, arguments.input), arguments.root)


def _replay(spark: SparkSession, arguments: Namespace) -> None:
    """Rerun cleaning and aggregation on the raw store for an ingestion time range."""
    outputs = Outputs(arguments.root, arguments.format)
    summary = landing.replay(
        spark, arguments.input, arguments.start, arguments.end, outputs
    )
    print(json.dumps(asdict(summary)))


def _migrate(spark: SparkSession, arguments: Namespace) -> None:
    """Convert a metrics CSV to typed Parquet and quarantine invalid rows."""
    migrate_metrics(spark, arguments.input, arguments.root)


def _lookup(spark: SparkSession, arguments: Namespace) -> None:
    """Look up stored metrics by service and time range."""
    stored = read_stored_metrics(
        spark, arguments.metrics, arguments.format, arguments.line_breaks
    )
    _output_result(
        lookup(stored, arguments.service, arguments.from_ts, arguments.to_ts), arguments
    )


def _health(spark: SparkSession, arguments: Namespace) -> None:
    """Report the row count of the stored metrics."""
    stored = read_stored_metrics(
        spark, arguments.metrics, arguments.format, arguments.line_breaks
    )
    print(json.dumps(health(stored).first().asDict()))


def _archive(spark: SparkSession, arguments: Namespace) -> None:
    """Create an archive from JSON Lines for use with the named queries."""
    create_archive(spark, arguments.input, arguments.root)


def _query(spark: SparkSession, arguments: Namespace) -> None:
    """Run a named query on an archive of Parquet tables."""
    query = named_queries()[arguments.name]
    _output_result(query(spark, arguments.archive, **dict(arguments.set)), arguments)


def _output_result(df: DataFrame, arguments: Namespace) -> None:
    if arguments.output:
        write_table(df, arguments.output, arguments.output_format, overwrite=False)
    elif arguments.show:
        df.show(arguments.show, truncate=False)
    else:
        writer = csv.writer(sys.stdout, lineterminator="\n")
        writer.writerow(df.columns)
        writer.writerows(stringify_times_and_nested(df).toLocalIterator())


def _print_queries() -> None:
    for name, query in named_queries().items():
        params = "".join(
            f" [{key}={value}]" for key, value in get_query_parameters(query).items()
        )
        print(f"{name}{params}\n    {inspect.getdoc(query).splitlines()[0]}")


def _parse_setting(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError(f"{text!r} is not of the form name=value")
    return name, value


def _build_parser() -> ArgumentParser:
    paths, interval, formats, metrics, results = (
        ArgumentParser(add_help=False) for _ in range(5)
    )
    paths.add_argument("input", help="the file, folder or pattern to read")
    paths.add_argument("root", help="the folder under which the job keeps its tables")
    interval.add_argument(
        "--every", help="keep running at this interval, such as '1 minute'"
    )
    formats.add_argument("--format", choices=get_args(TableFormat), default="csv")
    metrics.add_argument("metrics", help="the stored metrics table")
    metrics.add_argument("--format", choices=get_args(MetricsFormat), default="csv")
    metrics.add_argument(
        "--no-line-breaks",
        dest="line_breaks",
        action="store_false",
        help="no CSV value holds one, so several tasks may share a large file",
    )
    loads = ArgumentParser(add_help=False)
    loads.add_argument(
        "--date", type=date.fromisoformat, required=True, help="the load's date"
    )
    loads.add_argument(
        "--additional", action="store_true", help="it adds to a finished date"
    )
    results.add_argument("--output", help="a new folder for the whole result")
    results.add_argument(
        "--output-format", choices=get_args(OutputFormat), default="parquet"
    )
    results.add_argument(
        "--show", type=int, help="preview so many rows, not all of them as CSV"
    )

    parser = ArgumentParser(prog="minutegauge", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, command: Command, *parents: ArgumentParser
    ) -> ArgumentParser:
        doc = inspect.getdoc(command)
        subparser = subparsers.add_parser(
            name, help=doc, description=doc, parents=parents
        )
        subparser.set_defaults(command=command)
        return subparser

    subparser = add_command("refresh", _refresh, paths, formats)
    subparser.add_argument(
        "--malformed", dest="policy", choices=PARSE_MODES, default="keep"
    )
    subparser.add_argument(
        "--run-log", help="a table to which the run's time and counts are added"
    )

    add_command("append", _append, paths, loads)

    subparser = add_command("retain", _retain, paths, loads)
    subparser.add_argument(
        "--keep-from", type=date.fromisoformat, required=True, metavar="DATE"
    )

    subparser = add_command("repair", _repair)
    subparser.add_argument(
        "root", help="the folder of the cleaned events and their quarantine"
    )
    subparser.add_argument(
        "--load", metavar="INPUT", help="add these files to them instead"
    )

    add_command("stream", _stream, paths, interval)

    subparser = add_command("watch", _watch, paths, interval)
    subparser.add_argument("--job", choices=RAW_EVENT_STREAMS, required=True)
    subparser.add_argument(
        "--close", action="store_true", help="then publish the open minutes"
    )

    subparser = add_command("backfill", _backfill, paths)
    subparser.add_argument(
        "--initial", action="store_true", help="start the tables from this input"
    )

    subparser = add_command("load", _load, paths)
    subparser.add_argument(
        "--policy", choices=("strict", "typed", "open", "versions"), required=True
    )

    add_command("quarantine", _quarantine, paths)

    add_command("land", _land, paths)

    subparser = add_command("replay", _replay, paths, formats)
    subparser.add_argument(
        "--start", type=datetime.fromisoformat, required=True, help="inclusive"
    )
    subparser.add_argument(
        "--end", type=datetime.fromisoformat, required=True, help="exclusive"
    )

    add_command("migrate", _migrate, paths)

    subparser = add_command("lookup", _lookup, metrics, results)
    subparser.add_argument("--service", help="compared without regard to case")
    subparser.add_argument("--from", dest="from_ts", help="inclusive ISO 8601 bound")
    subparser.add_argument("--to", dest="to_ts", help="inclusive ISO 8601 bound")

    add_command("health", _health, metrics)

    add_command("archive", _archive, paths)

    subparser = add_command("query", _query, results)
    subparser.add_argument("name", choices=sorted(named_queries()), metavar="name")
    subparser.add_argument("archive", help="folder of Parquet tables")
    subparser.add_argument(
        "--set", type=_parse_setting, action="append", default=[], metavar="NAME=VALUE"
    )

    list_parser = subparsers.add_parser(
        "list", help="List the named queries and their parameters."
    )
    list_parser.set_defaults(command=None)
    return parser
