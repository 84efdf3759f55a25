from datetime import date

import pytest

from minutegauge.functions.times import DAY
from minutegauge.plans.retention import EventStore
from tests.building import get_data_file_mtimes, event, create_raw_df, stopping_before
from tests.comparing import assert_same_rows

OLD = date(2024, 2, 28)
KEPT = date(2024, 2, 29)
QUIET = date(2024, 3, 1)
LOADS = {
    OLD: [event(0, latency_ms=10), event(1, latency_ms=None), event(DAY)],
    KEPT: [event(0, latency_ms=40, status_code=500), event(DAY), event(2 * DAY)],
}
EXPECTED_RETAINED_ROWS = [
    (KEPT, "api", "events", 2, 2, 100.0, 2, 0.0),
    (QUIET, "api", "events", 1, 1, 100.0, 1, 0.0),
]
EXPECTED_REPORT = [
    (OLD, "api", "summary", 2, 3, 25.0, 3, 1 / 3),
    *EXPECTED_RETAINED_ROWS,
]


@pytest.fixture
def store(spark, root) -> EventStore:
    event_store = EventStore(spark, root)
    for day, rows in LOADS.items():
        event_store.append(create_raw_df(spark, rows), day)
    return event_store


def get_event_partition_files(root: str, day: date) -> dict:
    mtimes = get_data_file_mtimes(f"{root}/events")
    return {
        file: mtime
        for file, mtime in mtimes.items()
        if file.parent.name == f"day={day}"
    }


def test_maintain_rolls_up_expired_events_and_compacts_only_fragmented_dates(
    spark, root, store
):
    unfragmented_files = get_event_partition_files(root, QUIET)

    assert store.maintain(KEPT) == []

    assert_same_rows(store.daily_report(), EXPECTED_REPORT)
    assert [len(get_event_partition_files(root, day)) for day in (OLD, KEPT)] == [0, 1]
    assert get_event_partition_files(root, QUIET) == unfragmented_files
    mtimes_after_maintenance = get_data_file_mtimes(root)
    store.append(create_raw_df(spark, LOADS[OLD]), OLD)
    store.maintain(KEPT)
    assert get_data_file_mtimes(root) == mtimes_after_maintenance

    store.append(create_raw_df(spark, [event(1)]), QUIET)
    store.maintain(KEPT)
    summary_with_late_event = (OLD, "api", "summary", 2, 4, 50.0, 4, 0.25)
    assert_same_rows(
        store.daily_report(), [summary_with_late_event, *EXPECTED_RETAINED_ROWS]
    )


def test_maintain_recovers_from_failure_and_lists_obsolete_dirs_without_deleting(
    spark, root, store
):
    initial_mtimes = get_data_file_mtimes(root)
    for failure_point in ("events", "contents"):
        with stopping_before(failure_point):
            store.maintain(KEPT)
        assert store.events().count() == 6

    obsolete_dirs = EventStore(spark, root).maintain(KEPT)

    assert_same_rows(store.daily_report(), EXPECTED_REPORT)
    assert initial_mtimes.items() <= get_data_file_mtimes(root).items()
    assert sorted(path.removeprefix(f"{root}/events/") for path in obsolete_dirs) == [
        "batch=0",
        f"batch=1/day={OLD}",
        f"batch=1/day={KEPT}",
    ]
