import csv
from datetime import datetime
from pathlib import Path
from unittest import mock

import pytest
from pyspark.errors import AnalysisException

from minutegauge import (
    Outputs,
    RunSummary,
    health,
    lookup,
    read_stored_metrics,
    refresh,
)
from minutegauge.analytics.users import user_sessions
from minutegauge.archive import read_archive_table
from minutegauge.plans.refresh import LAYERS, reconcile, refresh_from_raw
from minutegauge.schemas import DROP_REASONS
from minutegauge.session import overridden
from tests.building import (
    at,
    get_data_file_mtimes,
    make_event_line,
    inject_task_failure,
    write_file,
)
from tests.comparing import assert_same_rows, collect_rows, run_statement

RUN_TIME = datetime(2024, 3, 2, 8)

# Synthetic test data, including the malformed line.
LINES = [
    make_event_line(0, latency_ms=10),
    make_event_line(0.5, service=" API", latency_ms=25, status_code=503),
    make_event_line(1, service="db", latency_ms=-1, status_code=1),
    make_event_line(2, timestamp="soon"),
    "",
    '{"event_id": "cut off',
]
EXPECTED_DROP_COUNTS = dict(zip(DROP_REASONS, [1, 0, 0, 1]))
EXPECTED_METRICS = [(at(0), "api", 2, 17.5, 2, 0.5), (at(1), "db", 1, None, 0, None)]


@pytest.fixture
def input_file(tmp_path) -> str:
    return write_file(tmp_path / "events.jsonl", LINES)


@pytest.mark.parametrize("table_format", ["csv", "parquet"])
def test_refresh_writes_four_tables_that_reconcile(
    spark, input_file, root, table_format
):
    summary = refresh(spark, input_file, root, table_format, run_time=RUN_TIME)

    outputs = Outputs(root, table_format)
    assert summary == RunSummary(5, 3, EXPECTED_DROP_COUNTS, 2, "2024-02-28 12:01:00")
    assert collect_rows(reconcile(spark, outputs)) == [
        (5, 3, *EXPECTED_DROP_COUNTS.values(), 2)
    ]
    assert collect_rows(outputs.read(spark, "error_cases")) == list(
        EXPECTED_DROP_COUNTS.items()
    )
    assert_same_rows(outputs.read(spark, "aggregated_metrics"), EXPECTED_METRICS)
    assert (
        collect_rows(outputs.read(spark, "raw_events").select("extracted_ts"))
        == [(RUN_TIME,)] * 5
    )
    assert (
        collect_rows(outputs.read(spark, "cleaned_events").select("cleaned_at"))
        == [(RUN_TIME,)] * 3
    )


def test_missing_input_fails_before_overwriting_tables(spark, input_file, root):
    refresh(spark, input_file, root)
    mtimes_before = get_data_file_mtimes(root)
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        refresh(spark, f"{input_file}.absent", root)
    assert get_data_file_mtimes(root) == mtimes_before


def test_refresh_after_failed_run_overwrites_all_tables(
    spark, input_file, root, tmp_path
):
    refresh(spark, input_file, root)
    with pytest.raises(Exception, match="MALFORMED_RECORD_IN_PARSING"):
        refresh(spark, input_file, root, malformed="fail")

    summary = refresh(spark, write_file(tmp_path / "blank.jsonl", [""]), root)

    assert summary == RunSummary(0, 0, dict.fromkeys(DROP_REASONS, 0), 0, None)
    assert [Outputs(root).read(spark, name).count() for name in LAYERS] == [0, 0, 4, 0]


def test_skipped_lines_are_neither_stored_nor_counted(spark, input_file, root):
    summary = refresh(spark, input_file, root, malformed="skip")
    assert (summary.raw_count, summary.dropped["missing_event_id"]) == (4, 0)


def test_metrics_are_sorted_across_part_files(spark, small_archive, root):
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        refresh_from_raw(read_archive_table(spark, small_archive), Outputs(root))

    files = sorted(Path(Outputs(root).path("aggregated_metrics")).glob("*.csv"))
    keys = []
    for file in files:
        with file.open(newline="", encoding="utf-8") as csv_file:
            keys += [
                (row["event_ts"], row["service"]) for row in csv.DictReader(csv_file)
            ]
    assert len(files) > 1 and keys == sorted(keys)


def test_reports_can_be_built_from_stored_cleaned_events(spark, small_archive, root):
    refresh_from_raw(read_archive_table(spark, small_archive), Outputs(root))
    sessions_df = user_sessions(Outputs(root).events(spark))
    assert_same_rows(sessions_df, run_statement("user_sessions", small_archive))


def test_task_retries_do_not_double_count(spark, small_archive, root):
    raw_df = inject_task_failure(
        read_archive_table(spark, small_archive).repartition(2)
    )

    summary = refresh_from_raw(raw_df, Outputs(root))

    counts = (
        summary.raw_count,
        summary.clean_count,
        *summary.dropped.values(),
        summary.metric_count,
    )
    assert [counts] == collect_rows(run_statement("run_summary", small_archive))
    stored_df = Outputs(root).read(spark, "aggregated_metrics")
    assert_same_rows(stored_df, run_statement("minute_metrics", small_archive))


def test_previous_tables_are_served_during_and_after_failed_refresh(
    spark, input_file, root, tmp_path
):
    def query_metrics() -> tuple[list, list]:
        metrics_df = read_stored_metrics(
            spark, Outputs(root).path("aggregated_metrics")
        )
        return collect_rows(health(metrics_df)), collect_rows(lookup(metrics_df))

    def assert_unchanged_then_fail(cleaned_df):
        assert query_metrics() == results_before
        raise OSError("stopped for the test")

    refresh(spark, input_file, root)
    results_before = query_metrics()
    mtimes_before = get_data_file_mtimes(root)
    with mock.patch(
        "minutegauge.plans.refresh.minute_metrics", assert_unchanged_then_fail
    ):
        with pytest.raises(OSError, match="stopped for the test"):
            refresh(
                spark, write_file(tmp_path / "other.jsonl", [make_event_line(9)]), root
            )

    assert results_before[0] == [("ok", 2)]
    assert (query_metrics(), get_data_file_mtimes(root)) == (
        results_before,
        mtimes_before,
    )
