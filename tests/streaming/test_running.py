from minutegauge import minute_metrics
from minutegauge.functions.times import WEEK
from minutegauge.streaming.job import watch_raw_events
from minutegauge.streaming.running import BaselineComparison, ErrorAlerts, MinuteMetrics
from tests.building import (
    at,
    event,
    create_events_df,
    create_raw_df,
    stopping_after_storing,
)
from tests.comparing import assert_same_rows


def test_late_event_updates_minute_exactly_once_when_batch_is_retried(
    spark, root, feed
):
    job = MinuteMetrics(spark, root)
    feed(job, event(0), event(WEEK))
    with stopping_after_storing(job):
        feed(job, event(0, latency_ms=200, status_code=500, extracted_ts=at(2 * WEEK)))

    feed(MinuteMetrics(spark, root))

    assert_same_rows(
        job.result(),
        [(at(0), "api", 2, 150.0, 2, 0.5), (at(WEEK), "api", 1, 100.0, 1, 0.0)],
    )


def test_alerts_are_raised_then_updated_or_retracted(spark, root, feed):
    job = ErrorAlerts(spark, root)
    feed(job, *[event(0, status_code=status) for status in (500, 500, 500, 200, 200)])
    assert_same_rows(
        job.result(), [(at(start), "api", 5, 3, 0.6) for start in range(-4, 1)]
    )

    with stopping_after_storing(job):
        feed(job, event(1), event(2))
    feed(job)
    assert_same_rows(
        job.result(), [(at(-4), "api", 5, 3, 0.6), (at(-3), "api", 6, 3, 0.5)]
    )


def test_baseline_is_weighted_by_status_count_and_survives_restart(spark, root, feed):
    baseline_events = [event(-WEEK, status_code=500), *[event(1 - WEEK)] * 3]
    BaselineComparison(
        spark, root, minute_metrics(create_events_df(spark, baseline_events))
    )

    job = BaselineComparison(spark, root, minute_metrics(create_events_df(spark, [])))
    feed(job, event(5), event(6, status_code=500), event(5, service="new"))

    assert_same_rows(
        job.result(),
        [(at(0), "api", 2, 0.5, 4, 0.25, 2.0), (at(0), "new", 1, 0.0, 0, None, None)],
    )


def test_scheduled_job_can_resume_with_processing_time_trigger(
    spark, root, inbox, feed
):
    job = MinuteMetrics(spark, root)
    feed(job, event(0))

    query = job.start(watch_raw_events(spark, inbox), every="100 milliseconds")
    try:
        create_raw_df(spark, [event(0)]).write.mode("append").parquet(inbox)
        query.processAllAvailable()
    finally:
        query.stop()
    feed(job, event(0))

    assert_same_rows(job.result(), [(at(0), "api", 3, 100.0, 3, 0.0)])
