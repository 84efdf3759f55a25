from datetime import datetime, timezone

from minutegauge import drop_report, rejected_events
from minutegauge.operators.cleaning import to_cleaned_layer
from minutegauge.schemas import DROP_REASONS
from tests.building import at, event, create_events_df, create_raw_df
from tests.comparing import collect_records, collect_rows


def test_trims_and_lowercases_keys_but_preserves_user_id_case(spark):
    timestamp = " 2024-02-28T14:00:59.9+02:00"
    row = event(
        event_id=" Ab",
        timestamp=timestamp,
        service="KÄSE ",
        event_type=" Call",
        user_id=" Ab",
    )
    run_time = datetime(2024, 3, 2, tzinfo=timezone.utc)

    assert collect_rows(to_cleaned_layer(create_events_df(spark, [row]), run_time)) == [
        ("ab", timestamp, "käse", "call", 100, 200, "Ab", at(0), datetime(2024, 3, 2))
    ]


def test_trims_only_ascii_spaces(spark):
    events_df = create_events_df(
        spark, [event(service=" \t "), event(service="api\u00a0")]
    )
    assert collect_rows(events_df.select("service")) == [("\t",), ("api\u00a0",)]


def test_invalid_optional_fields_become_null_without_dropping_event(spark):
    events_df = create_events_df(
        spark, [event(latency_ms=-1, status_code=99, user_id="  ")]
    )
    assert collect_rows(events_df.select("latency_ms", "status_code", "user_id")) == [
        (None, None, None)
    ]


def test_rejected_rows_are_unchanged_and_report_first_failed_check(spark):
    rows = [
        event(event_id=" ", service=None, event_type="", timestamp="soon"),
        event(service=None, event_type="", timestamp="soon"),
        event(service=" API ", event_type="", timestamp="soon"),
        event(timestamp=None, latency_ms="slow"),
    ]
    assert collect_records(rejected_events(create_raw_df(spark, [*rows, event()]))) == [
        {**row, "drop_reason": reason} for row, reason in zip(rows, DROP_REASONS)
    ]


def test_drop_report_lists_all_reasons_in_validation_order(spark):
    duplicate_row = event(timestamp="2024-02-30")
    raw_df = create_raw_df(
        spark, [event(), event(service=""), duplicate_row, duplicate_row]
    )
    assert collect_rows(drop_report(raw_df)) == [
        ("missing_event_id", 0),
        ("missing_service", 1),
        ("missing_event_type", 0),
        ("invalid_timestamp", 2),
    ]


def test_cleaned_at_is_constant_within_a_run(spark):
    events_df = create_events_df(
        spark, [event(minutes) for minutes in range(20)]
    ).repartition(4)
    assert len(set(collect_rows(to_cleaned_layer(events_df).select("cleaned_at")))) == 1
