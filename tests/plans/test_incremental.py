from datetime import date

import pytest

from minutegauge.functions.times import DAY
from minutegauge.plans.incremental import DailyLoads
from minutegauge.plans.loads import ConflictingLoadError
from tests.building import (
    at,
    get_data_file_mtimes,
    event,
    create_raw_df,
    stopping_before,
)
from tests.comparing import assert_same_rows

FIRST_DAY = date(2024, 2, 28)
SECOND_DAY = date(2024, 2, 29)
FIRST_LOAD = [event(0, latency_ms=10), event(0, latency_ms=None), event(1)]
SECOND_LOAD = [event(0, latency_ms=40, status_code=500), event(DAY)]
EXPECTED_METRICS = [
    (at(0), "api", 3, 25.0, 3, 1 / 3, 2, SECOND_DAY),
    (at(1), "api", 1, 100.0, 1, 0.0, 1, FIRST_DAY),
    (at(DAY), "api", 1, 100.0, 1, 0.0, 1, SECOND_DAY),
]


@pytest.mark.parametrize("stop", ["minute_metrics", "loads_done"])
def test_retry_completes_interrupted_load_without_double_counting(spark, root, stop):
    DailyLoads(spark, root).append(create_raw_df(spark, FIRST_LOAD), FIRST_DAY)
    mtimes_before = get_data_file_mtimes(root)
    with stopping_before(stop):
        DailyLoads(spark, root).append(create_raw_df(spark, SECOND_LOAD), SECOND_DAY)

    loads = DailyLoads(spark, root)
    loads.append(create_raw_df(spark, SECOND_LOAD), SECOND_DAY)

    assert_same_rows(loads.result(), EXPECTED_METRICS)
    assert loads.cleaned_events.read().count() == 5
    assert mtimes_before.items() <= get_data_file_mtimes(root).items()


def test_interrupted_load_can_be_retried_after_later_load(spark, root):
    loads = DailyLoads(spark, root)
    with stopping_before("loads_done"):
        loads.append(create_raw_df(spark, FIRST_LOAD), FIRST_DAY)
    loads.append(create_raw_df(spark, SECOND_LOAD), SECOND_DAY)
    loads.append(create_raw_df(spark, FIRST_LOAD), FIRST_DAY)
    assert_same_rows(loads.result(), EXPECTED_METRICS)


def test_rerunning_completed_load_writes_nothing(spark, root):
    loads = DailyLoads(spark, root)
    loads.append(create_raw_df(spark, FIRST_LOAD), FIRST_DAY)
    mtimes_before = get_data_file_mtimes(root)
    loads.append(create_raw_df(spark, FIRST_LOAD), FIRST_DAY)
    assert get_data_file_mtimes(root) == mtimes_before


def test_conflicting_load_requires_additional_flag_and_is_appended_once(spark, root):
    loads = DailyLoads(spark, root)
    conflicting_df = create_raw_df(spark, SECOND_LOAD)
    loads.append(create_raw_df(spark, FIRST_LOAD), FIRST_DAY)
    with pytest.raises(ConflictingLoadError):
        loads.append(conflicting_df, FIRST_DAY)

    loads.append(conflicting_df, FIRST_DAY, additional=True)
    loads.append(create_raw_df(spark, SECOND_LOAD[::-1]), FIRST_DAY, additional=True)

    assert_same_rows(
        loads.result(), [(*row[:-1], FIRST_DAY) for row in EXPECTED_METRICS]
    )
