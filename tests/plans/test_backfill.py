import pytest

from minutegauge import minute_metrics
from minutegauge.plans.backfill import CorrectableEvents, CorrectableMetrics
from minutegauge.schemas import MINUTE_METRICS, RAW_EVENTS
from minutegauge.sources.tables import read_table
from tests.building import at, event, create_raw_df, stopping_before, write_raw_files
from tests.comparing import (
    assert_same_rows,
    new_job_group,
    collect_rows,
    count_tasks_per_stage,
)

EXISTING_EVENTS = [
    event(0, event_id="fixed"),
    event(1, event_id="moved"),
    event(2, event_id="resent"),
]
BACKFILL_EVENTS = [
    event(0, event_id="fixed", latency_ms=1, extracted_ts=at(100)),
    event(0, event_id="FIXED", latency_ms=None, extracted_ts=at(200)),
    event(0, event_id="fixed", service="", extracted_ts=at(300)),
    event(1, event_id="moved", service="db"),
    event(2, event_id="resent"),
    event(1, event_id="new", service="db", status_code=500),
]
EXPECTED_ACTIONS = {
    "fixed": "updated",
    "moved": "updated",
    "resent": "unchanged",
    "new": "inserted",
}
EXPECTED_RESTATEMENTS = [
    (at(0), "api", "updated", 1, None, 1, 0.0, 1),
    (at(1), "api", "deleted", None, None, None, None, 1),
    (at(1), "db", "inserted", 2, 100.0, 2, 0.5, None),
]


def assert_metrics_match_events(tables: CorrectableMetrics) -> None:
    stored_df = tables.metrics.read().select(*MINUTE_METRICS.names)
    assert_same_rows(stored_df, minute_metrics(tables.events.read()))


@pytest.mark.parametrize("stop", ["restatements", "minute_metrics"])
def test_retry_completes_interrupted_merge(spark, root, stop):
    tables = CorrectableMetrics(spark, root)
    tables.load(create_raw_df(spark, EXISTING_EVENTS))
    with stopping_before(stop):
        tables.merge(create_raw_df(spark, BACKFILL_EVENTS))

    batch_id = tables.merge(create_raw_df(spark, BACKFILL_EVENTS))

    assert (
        dict(
            collect_rows(
                tables.merged_events(batch_id).select("event_id", "merge_action")
            )
        )
        == EXPECTED_ACTIONS
    )
    assert_same_rows(tables.restatements.read(), EXPECTED_RESTATEMENTS)
    assert_metrics_match_events(tables)


def test_backfill_merge_is_idempotent(spark, root):
    tables = CorrectableMetrics(spark, root)
    tables.load(create_raw_df(spark, EXISTING_EVENTS))
    tables.merge(create_raw_df(spark, BACKFILL_EVENTS))
    events_before = collect_rows(tables.events.read())

    batch_id = tables.merge(create_raw_df(spark, BACKFILL_EVENTS))

    assert collect_rows(tables.restatements.read([batch_id])) == []
    assert_same_rows(tables.events.read(), events_before)
    assert_metrics_match_events(tables)


def test_update_without_restatement_still_affects_next_merge(spark, root):
    tables = CorrectableMetrics(spark, root)
    tables.load(
        create_raw_df(
            spark, [event(event_id="a"), event(event_id="b", latency_ms=None)]
        )
    )

    update_batch_id = tables.merge(create_raw_df(spark, [event(event_id="b")]))
    tables.merge(create_raw_df(spark, [event(event_id="c", latency_ms=400)]))

    assert collect_rows(tables.restatements.read([update_batch_id])) == []
    assert collect_rows(tables.metrics.read().select("avg_latency_ms")) == [(200.0,)]


@pytest.mark.parametrize("step, winner", [("load", at(0)), ("merge", at(29))])
def test_large_input_sort_is_split_across_tasks(
    short_of_cores, root, tmp_path, step, winner
):
    input_path = write_raw_files(
        tmp_path / "raw", [event(n, event_id="a") for n in range(30)]
    )
    table = CorrectableEvents(short_of_cores, root)

    with new_job_group(short_of_cores) as job_group:
        getattr(table, step)(read_table(short_of_cores, input_path, RAW_EVENTS))

    assert count_tasks_per_stage(short_of_cores, job_group)[0] == 2
    assert collect_rows(table.events.read().select("event_id", "event_ts")) == [
        ("a", winner)
    ]
