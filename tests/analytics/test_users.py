from minutegauge.analytics.users import recovery_times, user_sessions
from minutegauge.functions.times import WEEK
from tests.building import at, event, create_events_df
from tests.comparing import assert_same_rows


def test_session_continues_after_gap_of_exactly_30_minutes(spark):
    rows = [
        event(0.5, latency_ms=10),
        event(30.5, service="db", latency_ms=None, status_code=500),
        event(60.51),
        event(45, user_id="ann"),
        event(45, user_id=None),
    ]
    assert_same_rows(
        user_sessions(create_events_df(spark, rows)),
        [
            ("Ann", at(0.5), at(30.5), 2, 2, 1, 10.0),
            ("Ann", at(60.51), at(60.51), 1, 1, 0, 100.0),
            ("ann", at(45), at(45), 1, 1, 0, 100.0),
        ],
    )


def test_recovery_time_is_first_success_strictly_after_failure(spark):
    failures = [
        event(minutes, status_code=500) for minutes in (0, 0.25, 0.75, 0.75, WEEK)
    ]
    successes = [event(minutes) for minutes in (0.25, 0.5, WEEK)]
    unrelated = [
        event(1, service="db"),
        event(1, user_id="Bo"),
        event(1, status_code=None),
    ]

    result_df = recovery_times(
        create_events_df(spark, failures + successes + unrelated)
    )

    assert_same_rows(
        result_df.select("failed_at", "recovered_at"),
        [
            (at(0), at(0.25)),
            (at(0.25), at(0.5)),
            *[(at(0.75), at(WEEK))] * 2,
            (at(WEEK), None),
        ],
    )
