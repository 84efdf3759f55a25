from random import Random

import pytest

from minutegauge.scaling.intervals import join_intervals
from minutegauge.schemas import TIMESTAMP, LONG, STRING
from tests.building import at, table
from tests.comparing import assert_same_rows, get_query_plan


@pytest.mark.parametrize(
    "broadcast_bytes, strategy", [(10**6, "BroadcastHashJoin"), (100, "SortMergeJoin")]
)
def test_both_join_strategies_match_nested_loop_join(spark, broadcast_bytes, strategy):
    rng = Random(8)
    times = [None] * 4 + [at(30 * n) for n in range(-20, 20)]
    points = [(rng.choice("ab"), rng.choice(times)) for _ in range(120)]
    intervals = [(rng.choice("abc"), n, *rng.choices(times, k=2)) for n in range(80)]
    intervals += [("a", 80, None, None), ("b", 81, at(0), at(0))]

    joined_df = join_intervals(
        table(spark, points, key=STRING, time=TIMESTAMP),
        table(
            spark, intervals, key=STRING, number=LONG, start=TIMESTAMP, end=TIMESTAMP
        ),
        "key",
        "time",
        "start",
        "end",
        wide_from_hours=4,
        broadcast_bytes=broadcast_bytes,
    )

    assert strategy in get_query_plan(joined_df)
    assert_same_rows(
        joined_df.select("key", "time", "number"),
        [
            (key, time, interval_id)
            for key, time in points
            for interval_key, interval_id, start, end in intervals
            if key == interval_key
            and (start is None or (time is not None and time >= start))
            and (end is None or (time is not None and time <= end))
        ],
    )
