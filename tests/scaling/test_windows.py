from datetime import datetime, timedelta
from random import Random

import pytest
from pyspark.sql.functions import col

from minutegauge.functions.times import WEEK
from minutegauge.scaling.windows import (
    RunningAggregate,
    RollingSum,
    sessionize_slots,
    with_running_aggregates,
    with_rolling_sums,
)
from minutegauge.schemas import TIMESTAMP, LONG, STRING
from tests.building import at, table
from tests.comparing import assert_same_rows, collect_rows


def minute(epoch_minute: int) -> datetime:
    return datetime(1970, 1, 1) + timedelta(minutes=epoch_minute)


def test_rolling_sums_cross_block_boundaries(spark):
    rng = Random(5)
    boundary_minutes = [
        week * WEEK + offset for week in (-1, 0, 1) for offset in range(-12, 12)
    ]
    values = {
        (key, epoch_minute): rng.choice([None, 1, 10, 100])
        for key in "ab"
        for epoch_minute in rng.sample(boundary_minutes, 40)
    }
    windows = {
        "past": RollingSum("n", -7, -1),
        "around": RollingSum("n", -2, 3),
        "far": RollingSum("n", -2 * WEEK, 0),
    }
    rows = [
        (key, minute(epoch_minute), value)
        for (key, epoch_minute), value in values.items()
    ]

    def sum_window(key: str, epoch_minute: int, window: RollingSum) -> int:
        frame = range(epoch_minute + window.first, epoch_minute + window.last + 1)
        return sum(
            value or 0 for (k, n), value in values.items() if k == key and n in frame
        )

    assert_same_rows(
        with_rolling_sums(
            table(spark, rows, key=STRING, time=TIMESTAMP, n=LONG),
            ["key"],
            "time",
            windows,
        ),
        [
            (
                key,
                minute(epoch_minute),
                value,
                *[sum_window(key, epoch_minute, window) for window in windows.values()],
            )
            for (key, epoch_minute), value in values.items()
        ],
    )


@pytest.mark.parametrize("block_size", [1, 7, 1000])
def test_running_aggregates_are_independent_of_block_size(spark, block_size):
    rng = Random(6)
    rows = [
        (key, position, rng.choice([None, None, *range(-3, 4)]))
        for key in "ab"
        for position in rng.sample(range(-50, 50), 40)
    ]
    aggregates = {
        "total": RunningAggregate("sum", "n"),
        "least": RunningAggregate("min", "n", include_current=False),
    }

    def get_non_nulls_up_to(key: str, end: int) -> list[int]:
        return [
            n
            for k, position, n in rows
            if k == key and position <= end and n is not None
        ]

    source_df = table(spark, rows, key=STRING, position=LONG, n=LONG)
    assert_same_rows(
        with_running_aggregates(
            source_df, ["key"], col("position"), block_size, aggregates
        ),
        [
            (
                key,
                p,
                n,
                sum(get_non_nulls_up_to(key, p)),
                min(get_non_nulls_up_to(key, p - 1), default=None),
            )
            for key, p, n in rows
        ],
    )


def test_new_session_starts_only_when_max_gap_is_exceeded(spark):
    intervals = [("a", 0, 2), ("a", 7, 8), ("a", 13.01, 14), ("b", 3, 4)]
    rows = [(key, at(start), at(end)) for key, start, end in intervals]
    slots_df = table(spark, rows, key=STRING, first=TIMESTAMP, last=TIMESTAMP)

    sessions_df = sessionize_slots(
        slots_df, "key", "first", "last", max_gap_minutes=5
    ).orderBy("key", "first")

    assert collect_rows(sessions_df.select("run_start")) == [
        (at(0),),
        (at(0),),
        (at(13.01),),
        (at(3),),
    ]
