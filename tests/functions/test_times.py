from datetime import datetime

from minutegauge.functions.times import HOUR, floor_time, parse_instant, parse_iso_8601
from minutegauge.schemas import TIMESTAMP
from tests.comparing import evaluate_column_function

MIDNIGHT = datetime(2024, 3, 1)
MORNING = datetime(2024, 3, 1, 10, 0, 5)


def test_parse_instant_converts_to_utc(spark):
    expected = {
        "2024-03-01T10:00:05Z": MORNING,
        "2024-03-01 10:00:05": MORNING,
        " 2024-03-01T15:45:05+05:45\t": MORNING,
        "2024-02-29T23:00:05-11:00": MORNING,
        "2024-03-01T10:00:05.9999999Z": MORNING.replace(microsecond=999_999),
        "2024-03-01": MIDNIGHT,
    }
    assert evaluate_column_function(spark, parse_instant, expected) == expected


def test_parse_instant_returns_null_without_valid_date(spark):
    out_of_range = [
        "2024-02-30",
        "2024-03-01T25:00:00Z",
        "0000-00-00 00:00:00",
        "12024-03-01",
    ]
    malformed = [
        "2024",
        "2024-03",
        "10:15:00",
        "86400",
        "1709287200",
        "01/03/2024",
        "01-03-2024",
    ]
    time_only = ["10:15:00 America/Port-au-Prince", "T10 America/Port-au-Prince"]
    invalid = [*out_of_range, *malformed, *time_only, "now", "today", "epoch", "", None]
    assert evaluate_column_function(spark, parse_instant, invalid) == dict.fromkeys(
        invalid
    )


def test_parse_iso_8601_accepts_basic_and_extended_calendar_formats(spark):
    expected = {
        "2024-03-01": MIDNIGHT,
        "20240301": MIDNIGHT,
        "20240301T100005": MORNING,
        "20240301T120005+0200": MORNING,
        " 2024-03-01 10:00:05Z ": MORNING,
        "2024-03-01T10:00Z": MORNING.replace(second=0),
        "2024-03-01T07:00:05,25-03": MORNING.replace(microsecond=250_000),
        **dict.fromkeys(
            [" ", "2024-0301", "2024-3-1", "2024-02-30", "2024-03-01T", "yesterday"]
        ),
    }
    assert evaluate_column_function(spark, parse_iso_8601, expected) == expected


def test_floor_time_rounds_down_before_and_after_epoch(spark):
    expected = {
        datetime(1969, 12, 31, 23, 59, 59, 999_999): datetime(1969, 12, 31, 23),
        datetime(1970, 1, 1): datetime(1970, 1, 1),
        MORNING: datetime(2024, 3, 1, 10),
    }
    assert (
        evaluate_column_function(
            spark, lambda ts: floor_time(ts, HOUR), expected, TIMESTAMP
        )
        == expected
    )
