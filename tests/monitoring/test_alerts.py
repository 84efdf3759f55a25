from minutegauge.analytics.incidents import detection_delays
from minutegauge.monitoring import alerts
from tests.building import at, event, create_events_df, create_incidents_df
from tests.comparing import assert_same_rows, collect_rows


def minute(
    minutes: int, errors: int, successes: int, service: str = "api"
) -> list[dict]:
    statuses = [500] * errors + [200] * successes
    return [event(minutes, service=service, status_code=status) for status in statuses]


def test_detects_spike_at_exactly_three_times_baseline(spark):
    rows = [
        *minute(-360, 1, 9, "at the factor") + minute(0, 3, 7, "at the factor"),
        *minute(-360, 1, 9, "just below") + minute(0, 3, 8, "just below"),
        *minute(-361, 1, 9, "no baseline") + minute(0, 3, 7, "no baseline"),
    ]
    spikes_df = alerts.detect_error_rate_spikes(create_events_df(spark, rows))
    assert collect_rows(spikes_df) == [(at(0), "at the factor", 3, 10, 0.3, 10, 0.1)]


def test_burn_rate_alert_ignores_transient_errors_and_clears_after_recovery(spark):
    transient_rows = minute(-30, 0, 100, "blip") + minute(0, 5, 0, "blip")
    outage_rows = minute(0, 20, 0) + minute(4, 0, 5) + minute(5, 0, 5)
    alerts_df = alerts.detect_burn_rate_alerts(
        create_events_df(spark, transient_rows + outage_rows)
    )
    assert_same_rows(
        alerts_df, [(at(0), "api", 20, 100.0, 100.0), (at(4), "api", 25, 80.0, 80.0)]
    )


def test_traffic_gap_requires_thirty_empty_minutes(spark):
    events_df = create_events_df(spark, [event(0), event(30), event(61)])
    assert collect_rows(alerts.detect_traffic_gaps(events_df)) == [
        ("api", at(31), at(61), 30)
    ]


def test_groups_failing_minutes_up_to_five_apart_into_one_outage(spark):
    rows = minute(0, 2, 2) + minute(2, 2, 3) + minute(5, 3, 0) + minute(11, 2, 0)
    assert_same_rows(
        alerts.outage_episodes(create_events_df(spark, rows)),
        [("api", at(0), at(5), 2, 7, 5, 1), ("api", at(11), at(11), 1, 2, 2, 1)],
    )


def test_incident_is_detected_at_end_of_first_failing_minute(spark):
    events_df = create_events_df(
        spark, minute(0, 2, 0) + minute(1, 1, 0) + minute(2, 2, 0)
    )
    incidents_df = create_incidents_df(
        spark, [("API", at(0.5), at(9)), ("api", at(1), at(2))]
    )
    delays_df = detection_delays(incidents_df, events_df).select(
        "failing_minutes", "delay_seconds"
    )
    assert_same_rows(delays_df, [(2, 30.0), (0, None)])
