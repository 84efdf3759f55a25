import re
from collections.abc import Iterator
from unittest import mock

import pytest
from pyspark.sql import DataFrame

from minutegauge.functions.times import WEEK
from minutegauge.sources.batch_tables import BatchTable
from minutegauge.streaming.publishing import LatestMetrics, OnTimeMetrics
from tests.building import (
    at,
    get_data_file_mtimes,
    event,
    create_raw_df,
    stopping_after_storing,
    stopping_before,
)
from tests.comparing import assert_same_rows, get_query_plan, collect_rows


@pytest.fixture
def plans() -> Iterator[dict[str, str]]:
    """Capture the query plan of the last batch written to each table, keyed by table name."""
    plans_by_table = {}
    original_write = BatchTable.write

    def capture_plan_and_write(table: BatchTable, df: DataFrame, batch: int) -> None:
        plans_by_table[table.path.rpartition("/")[2]] = get_query_plan(df)
        original_write(table, df, batch)

    with mock.patch.object(BatchTable, "write", capture_plan_and_write):
        yield plans_by_table


def test_minute_is_published_once_when_ingestion_clock_passes_grace_period(
    spark, root, feed
):
    job = OnTimeMetrics(spark, root)

    def get_published_counts() -> dict:
        return dict(collect_rows(job.result().select("event_ts", "request_count")))

    clock_skewed_event = event(WEEK, extracted_ts=at(1))
    feed(job, event(0), event(1), clock_skewed_event)
    assert get_published_counts() == {}

    with stopping_before("minute_metrics"):
        feed(
            job,
            event(0, extracted_ts=at(10.99)),
            event(0, event_id="late", extracted_ts=at(11)),
        )
    feed(job)
    assert get_published_counts() == {at(0): 2}
    initial_mtimes = get_data_file_mtimes(job.published.path)

    feed(job, event(0, event_id="out of order"), event(1))
    job.close()
    assert get_published_counts() == {at(0): 2, at(1): 2, at(WEEK): 1}
    assert job.result().count() == 3
    assert initial_mtimes.items() <= get_data_file_mtimes(job.published.path).items()
    assert_same_rows(
        job.late_events.read().select("event_id"), [("late",), ("out of order",)]
    )


def test_batch_is_cleaned_once_and_not_rescanned_for_ingestion_clock(
    spark, root, feed, plans
):
    feed(OnTimeMetrics(spark, root), event())

    assert "InMemoryTableScan" not in plans["clock"]
    for table_name in ("late_events", "pending_minutes"):
        assert re.search(r"InMemoryTableScan\nOutput .*\bevent_ts#", plans[table_name])
        assert "error_records" not in plans[table_name]


@pytest.mark.parametrize("table", ["late_events", "clock", "pending_minutes"])
def test_invalid_rows_advance_ingestion_clock_and_late_events_survive_restart(
    spark, root, feed, table
):
    job = OnTimeMetrics(spark, root)
    duplicate = event(0)
    null_metrics_event = event(0, latency_ms=None, status_code="", user_id=None)
    late_event = event(
        -20, event_id=" Late", status_code=None, user_id=" ", extracted_ts=at(0)
    )
    invalid_events = [
        event(service=None, extracted_ts=at(11)),
        event(event_id=""),
        event(timestamp=None),
    ]
    with stopping_before(table):
        feed(
            job,
            duplicate,
            duplicate,
            null_metrics_event,
            event(1),
            late_event,
            late_event,
            *invalid_events
        )
    late_file_mtimes = get_data_file_mtimes(job.late_events.path)

    feed(OnTimeMetrics(spark, root))

    assert collect_rows(job.result()) == [(at(0), "api", 3, 100.0, 2, 0.0)]
    cleaned_row = (
        "late",
        late_event["timestamp"],
        "api",
        "call",
        100,
        None,
        None,
        at(-20),
        at(0),
    )
    assert collect_rows(job.late_events.read()) == [cleaned_row, cleaned_row]
    assert (
        late_file_mtimes.items() <= get_data_file_mtimes(job.late_events.path).items()
    )


def test_empty_batches_and_null_ingestion_times_leave_clock_unchanged(
    spark, root, inbox, feed
):
    job = OnTimeMetrics(spark, root)
    null_ingestion_ts_rows = [
        event(0, event_id="late", extracted_ts=None),
        event(11, extracted_ts=None),
    ]
    for rows in ([], [event(0), event(11)], [], null_ingestion_ts_rows):
        create_raw_df(spark, rows).write.mode("append").parquet(inbox)
        feed(job)
    job.close()

    assert_same_rows(
        job.result().select("event_ts", "request_count"), [(at(0), 1), (at(11), 2)]
    )
    assert collect_rows(job.late_events.read().select("event_id")) == [("late",)]


def test_closed_job_rejects_new_events(spark, root, feed):
    job = OnTimeMetrics(spark, root)
    job.close()
    with pytest.raises(ValueError, match="closed"):
        feed(job, event())


def test_latest_minute_accumulates_advances_and_ignores_stale_or_future_events(
    spark, root, feed
):
    job = LatestMetrics(spark, root)
    feed(job, *[event(5, service=name) for name in ("grows", "moves", "stays")])
    second_batch = [
        event(5, service="grows", latency_ms=300, status_code=500),
        event(5, service="moves"),
        event(6, service="moves", latency_ms=None),
        event(4, service="stays"),
        event(WEEK, service="stays", extracted_ts=at(6)),
    ]
    with stopping_after_storing(job):
        feed(job, *second_batch)
    feed(job)

    assert_same_rows(
        job.result(),
        [
            ("grows", at(5), 2, 200.0, 2, 0.5),
            ("moves", at(6), 1, None, 1, 0.0),
            ("stays", at(5), 1, 100.0, 1, 0.0),
        ],
    )
