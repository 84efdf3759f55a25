"""Test multi-stage jobs when every input task fails once and is retried."""

import pytest

from minutegauge import valid_events
from minutegauge.analytics.sketches import heavy_users
from minutegauge.analytics.users import recovery_times, user_sessions
from minutegauge.archive import read_archive_table
from minutegauge.monitoring.alerts import outage_episodes
from minutegauge.operators.dedup import deduplicate
from minutegauge.plans.landing import land_lines, summarize_store
from tests.building import inject_task_failure
from tests.comparing import assert_same_rows, run_statement


@pytest.mark.parametrize(
    "report", [deduplicate, user_sessions, recovery_times, outage_episodes, heavy_users]
)
def test_task_retries_do_not_drop_or_duplicate_report_rows(
    spark, small_archive, report
):
    raw_df = read_archive_table(spark, small_archive)
    retried_df = inject_task_failure(raw_df.repartition(2))
    assert_same_rows(report(valid_events(retried_df)), report(valid_events(raw_df)))


def test_landing_stores_each_record_once(spark, small_archive, root):
    land_lines(
        inject_task_failure(
            read_archive_table(spark, small_archive, "event_lines").repartition(2)
        ),
        root,
    )
    expected = run_statement("raw_landing_by_hour", small_archive)
    assert_same_rows(summarize_store(spark, root), expected)
