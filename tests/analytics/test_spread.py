from datetime import timedelta
from itertools import combinations_with_replacement
from random import Random

from minutegauge.analytics.spread import error_cascades
from minutegauge.archive import read_cleaned_events
from tests.brute_force import find_connected_components, group_by_key, is_error
from tests.building import event, create_events_df
from tests.comparing import assert_same_rows, collect_records, collect_rows


def make_error_events(minutes: int, service: str, *users: str | None) -> list[dict]:
    return [
        event(minutes, service=service, status_code=500, user_id=user) for user in users
    ]


def brute_force_cascades(events: list[dict]) -> list[tuple]:
    events_with_status = [row for row in events if row["status_code"] is not None]
    affected_users = {}
    for key, rows in group_by_key(
        ((row["event_ts"], row["service"]), row) for row in events_with_status
    ).items():
        error_user_ids = [row["user_id"] for row in rows if is_error(row)]
        if len(error_user_ids) >= 2 and 2 * len(error_user_ids) >= len(rows):
            affected_users[key] = set(error_user_ids) - {None}
    edges = [
        (a, b)
        for a, b in combinations_with_replacement(affected_users, 2)
        if abs(a[0] - b[0]) <= timedelta(minutes=5)
        if a[1] == b[1] or affected_users[a] & affected_users[b]
    ]
    return [
        (
            *node,
            *min(component),
            len(component),
            len({service for _, service in component}),
        )
        for component in find_connected_components(edges)
        for node in component
    ]


def test_cascade_links_services_sharing_non_null_users_within_five_minutes(spark):
    rows = [
        *make_error_events(0, "origin", "Ann", None),
        *make_error_events(5, "linked", "Ann", "Bo"),
        *make_error_events(10, "chained", "Bo", "Bo"),
        *make_error_events(16, "too late", "Bo", "Bo"),
        *make_error_events(1, "other users", "ann", None),
    ]
    cascades_df = error_cascades(create_events_df(spark, rows))
    assert dict(collect_rows(cascades_df.select("service", "first_service"))) == {
        "origin": "origin",
        "linked": "origin",
        "chained": "origin",
        "too late": "too late",
        "other users": "other users",
    }


def test_cascades_match_brute_force(spark, awkward_archive):
    rng = Random(11)
    users = [None, *(f"user-{n}" for n in range(40))]
    random_errors = [
        row
        for _ in range(400)
        for row in make_error_events(
            rng.randrange(200), f"s{rng.randrange(40)}", *rng.choices(users, k=2)
        )
    ]
    events_df = read_cleaned_events(spark, awkward_archive).unionByName(
        create_events_df(spark, random_errors)
    )
    assert_same_rows(
        error_cascades(events_df), brute_force_cascades(collect_records(events_df))
    )
