"""The malformed lines in these tests are synthetic."""

import pytest

from minutegauge.plans.repair import RepairableEvents
from tests.building import (
    at,
    get_data_file_mtimes,
    event,
    create_raw_df,
    stopping_before,
)
from tests.comparing import assert_same_rows


def make_corrupt_record(
    event_id: str, suffix: str, time: str = '"2024-02-28T12:00:00Z"'
) -> dict:
    line = f'{{"event_id": "{event_id}", "timestamp": {time}, "service": "api"{suffix}'
    return {"error_records": line, "extracted_ts": at(1)}


UNRECOVERABLE_RECORDS = [
    make_corrupt_record("no comma after the type", ', "event_type": "call"'),
    make_corrupt_record("broken early", ', "x": , "event_type": "call", "y"'),
    make_corrupt_record("text after the object", ', "event_type": "call"} and, so on'),
    event(timestamp="30/02/2024 12:00"),
    event(timestamp="170912160"),
    event(timestamp="1709121600", service=""),
]
RAW_RECORDS = [
    event(event_id="valid"),
    make_corrupt_record(
        "cut", ', "event_type": "call", "latency_ms": 1.2e1, "user_id": "a, b'
    ),
    make_corrupt_record(
        "nested", ', "event_type": "call", "user_id": [1.50, 2], "tags": {"a": 1, "b'
    ),
    make_corrupt_record(
        "gap", ', "event_type": "call", "latency_ms": , "user_id": "Ann", "z": 1}'
    ),
    make_corrupt_record("both", ', "event_type": "call", ', time="1709121600"),
    *[event(event_id="day first", timestamp=" 28/02/2024 12:00 ")] * 2,
    *UNRECOVERABLE_RECORDS,
]
EXPECTED_RECOVERED_ROWS = [
    ("cut", 12, None, at(0), True, False),
    ("nested", None, "[1.50, 2]", at(0), True, False),
    ("gap", None, None, at(0), True, False),
    ("both", None, None, at(0), True, True),
    *[("day first", 100, "Ann", at(0), False, True)] * 2,
]


@pytest.mark.parametrize("stop", ["cleaned_events", "unrepaired"])
def test_repair_appends_recovered_events_once_across_failures_and_retries(
    spark, root, stop
):
    RepairableEvents(spark, root).load(create_raw_df(spark, RAW_RECORDS))
    mtimes_before = get_data_file_mtimes(root)
    with stopping_before(stop):
        RepairableEvents(spark, root).repair()

    tables = RepairableEvents(spark, root)
    recovered_df = tables.repair()
    rerun_df = tables.repair()

    columns = (
        "event_id",
        "latency_ms",
        "user_id",
        "event_ts",
        "line_repaired",
        "time_repaired",
    )
    assert_same_rows(recovered_df.select(*columns), EXPECTED_RECOVERED_ROWS)
    assert (
        rerun_df.isEmpty()
        and mtimes_before.items() <= get_data_file_mtimes(root).items()
    )
    assert tables.cleaned_events.read().count() == 1 + len(EXPECTED_RECOVERED_ROWS)
    assert_same_rows(
        tables.quarantine().drop("drop_reason"),
        create_raw_df(spark, UNRECOVERABLE_RECORDS),
    )
