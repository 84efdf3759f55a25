from hypothesis import given, settings
from hypothesis import strategies as st

from minutegauge import drop_report, minute_metrics, valid_events
from minutegauge.operators.metrics import sort_metrics
from tests import awkward
from tests.building import at, event, create_events_df, create_raw_df
from tests.comparing import assert_same_rows, collect_records, collect_rows


def sampled_or_random_text(samples: list[str | None]) -> st.SearchStrategy:
    return st.sampled_from(samples) | st.text(max_size=6)


RAW_EVENTS = st.builds(
    event,
    event_id=sampled_or_random_text(["a", " ", None]),
    timestamp=st.sampled_from(awkward.EDGE_CASE_TIMESTAMPS),
    service=st.sampled_from([*awkward.SERVICES, None]),
    latency_ms=sampled_or_random_text(awkward.LATENCIES + awkward.INVALID_LATENCIES),
    status_code=sampled_or_random_text(awkward.STATUSES + awkward.INVALID_STATUSES),
)


def test_each_metric_uses_its_own_denominator(spark):
    rows = [
        event(0.1, latency_ms=30, status_code=500),
        event(0.5, latency_ms=None, status_code=200),
        event(0.9, latency_ms=5, status_code=None),
    ]
    assert collect_rows(minute_metrics(create_events_df(spark, rows))) == [
        (at(0), "api", 3, 17.5, 2, 0.5)
    ]


def test_non_2xx_status_codes_count_as_errors(spark):
    expected_rates = {100: 1.0, 199: 1.0, 200: 0.0, 299: 0.0, 300: 1.0, 999: 1.0}
    rows = [
        event(service=status, status_code=status, event_type="crash")
        for status in expected_rates
    ]
    metrics_df = minute_metrics(create_events_df(spark, rows)).select(
        "service", "error_rate"
    )
    assert {
        int(service): rate for service, rate in collect_rows(metrics_df)
    } == expected_rates


def test_duplicates_with_null_latency_and_status_count_as_requests(spark):
    rows = [event(latency_ms=None, status_code=None)] * 2
    assert collect_rows(minute_metrics(create_events_df(spark, rows))) == [
        (at(0), "api", 2, None, 0, None)
    ]


def test_sorts_metrics_by_minute_then_service(spark):
    keys = [(1, "a"), (0, "ä"), (-1, "z"), (0, "b")]
    events_df = create_events_df(
        spark, [event(minutes, service=service) for minutes, service in keys]
    )
    actual_keys = [
        row[:2] for row in collect_rows(sort_metrics(minute_metrics(events_df)))
    ]
    assert actual_keys == [(at(minutes), service) for minutes, service in sorted(keys)]


@settings(max_examples=10, deadline=None, derandomize=True, database=None)
@given(rows=st.lists(RAW_EVENTS, min_size=10, max_size=40))
def test_counts_each_raw_row_once_regardless_of_partitioning(spark, rows):
    raw_df = create_raw_df(spark, rows)
    metrics = collect_records(minute_metrics(valid_events(raw_df)))
    dropped_count = sum(count for _, count in collect_rows(drop_report(raw_df)))

    assert sum(row["request_count"] for row in metrics) + dropped_count == len(rows)
    for row in metrics:
        assert row["status_count"] <= row["request_count"]
        assert (row["error_rate"] is None) == (row["status_count"] == 0)
    assert_same_rows(
        minute_metrics(valid_events(raw_df.repartition(3))),
        [tuple(row.values()) for row in metrics],
    )
