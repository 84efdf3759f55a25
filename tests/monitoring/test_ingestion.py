from datetime import datetime

from minutegauge.monitoring import ingestion
from tests.building import at, event, create_raw_df
from tests.comparing import assert_same_rows, collect_rows


def test_backlog_counts_events_between_event_time_and_ingest_time(spark):
    rows = [
        event(timestamp="1970-01-01", extracted_ts=at(0.5)),
        event(1, extracted_ts=at(2)),
        event(9, extracted_ts=at(1)),
        event(0, service="", extracted_ts=at(3)),
    ]
    assert_same_rows(
        ingestion.ingest_backlog(create_raw_df(spark, rows)),
        [
            (at(0), 1, datetime(1970, 1, 1)),
            (at(1), 1, at(1)),
            (at(2), 0, None),
            (at(3), 0, None),
        ],
    )


def test_future_timestamps_do_not_inflate_freshness(spark):
    rows = [
        event(0),
        event(500, extracted_ts=at(1)),
        event(service="", extracted_ts=at(7.9)),
    ]
    freshness_df = ingestion.data_freshness(create_raw_df(spark, rows))
    assert collect_rows(freshness_df) == [("api", at(0), at(1), 7, 1)]


def test_single_late_event_leaves_minute_incomplete(spark):
    raw_df = create_raw_df(
        spark, [event(0), event(0), event(0, extracted_ts=at(6)), event(1)]
    )
    assert_same_rows(
        ingestion.minute_completeness(raw_df, waits=[5, 6]),
        [("api", 5, 4, 0.75, 2, 0.5), ("api", 6, 4, 1.0, 2, 1.0)],
    )
