from pathlib import Path

from pyspark.sql.functions import col

from minutegauge import Outputs, refresh
from minutegauge.plans.incremental import compute_updated_metrics
from minutegauge.session import overridden
from minutegauge.sources.jsonl import watch_events
from minutegauge.streaming.job import watch_raw_events
from minutegauge.streaming.layers import (
    ContinuousRefresh,
    DeduplicationJob,
    ValidationJob,
)
from minutegauge.streaming.replay import replay_raw_events
from tests.building import (
    at,
    event,
    make_event_line,
    create_raw_df,
    stopping_after_storing,
    stopping_before,
    write_file,
    write_raw_files,
)
from tests.comparing import (
    assert_same_rows,
    get_query_plan,
    collect_rows,
    count_tasks_per_stage,
)


def test_continuous_refresh_matches_full_refresh_after_two_failures(
    spark, root, tmp_path
):
    inbox = tmp_path / "inbox"
    full_refresh_dir = str(tmp_path / "full")
    job = ContinuousRefresh(spark, root)

    def process_available() -> None:
        job.start(watch_events(spark, str(inbox))).awaitTermination()

    # The malformed lines are synthetic.
    write_file(inbox / "1.jsonl", [make_event_line(0), make_event_line(5), "{broken"])
    process_available()
    write_file(
        inbox / "2.jsonl",
        [make_event_line(0, status_code=500), make_event_line(service=""), "junk"],
    )
    with stopping_before("aggregated_metrics"):
        process_available()
    with stopping_after_storing(job):
        process_available()
    process_available()

    summary = refresh(spark, str(inbox), full_refresh_dir)
    assert_same_rows(
        job.result(), Outputs(full_refresh_dir).read(spark, "aggregated_metrics")
    )
    assert_same_rows(job.drop_report.read(), summary.dropped.items())
    assert job.raw_events.read().count() == summary.raw_count
    assert job.cleaned_events.read().count() == summary.clean_count


def test_listing_many_input_files_uses_bounded_task_count(spark, root, tmp_path):
    inbox = tmp_path / "inbox"
    job = ContinuousRefresh(spark, root)
    for i in range(200):
        write_file(inbox / f"{i}.jsonl", [make_event_line(0)])

    query = job.start(watch_events(spark, str(inbox)))
    query.awaitTermination()

    assert count_tasks_per_stage(spark, query.runId)[0] <= 64
    assert collect_rows(job.result().select("request_count")) == [(200,)]


def test_incremental_update_does_not_broadcast_stored_metrics(spark, root, tmp_path):
    inbox = tmp_path / "inbox"
    job = ContinuousRefresh(spark, root)
    write_file(
        inbox / "1.jsonl", [make_event_line(0), make_event_line(0), make_event_line(5)]
    )
    job.start(watch_events(spark, str(inbox))).awaitTermination()

    updated_df = compute_updated_metrics(
        job.metrics, job.cleaned_events.read(), batch=1
    )
    counts_df = updated_df.select("event_ts", "request_count")

    assert_same_rows(counts_df, [(at(0), 4), (at(5), 2)])
    assert "BroadcastExchange" not in get_query_plan(counts_df)


def test_validation_routes_each_row_exactly_once_across_restart(spark, root, feed):
    with stopping_before("quarantine"):
        feed(
            ValidationJob(spark, root),
            event(event_id="Good"),
            event(event_id="Bad", service=None),
        )

    job = ValidationJob(spark, root)
    feed(job)

    assert collect_rows(job.result().select("event_id")) == [("good",)]
    quarantined_df = job.quarantine.read().select("event_id", "drop_reason")
    assert collect_rows(quarantined_df) == [("Bad", "missing_service")]


def test_deduplication_emits_each_id_once_and_never_updates_it(spark, root, feed):
    job = DeduplicationJob(spark, root)
    tied_events = [event(event_id="a", latency_ms=latency) for latency in (None, 9, 5)]
    feed(job, *tied_events, event(event_id="b", timestamp="soon"))
    earlier_duplicate = event(event_id=" A", latency_ms=1, extracted_ts=at(-9000))
    with stopping_after_storing(job):
        feed(job, earlier_duplicate, event(9000, event_id="b", latency_ms=7))

    feed(DeduplicationJob(spark, root))

    assert_same_rows(
        job.result().select("event_id", "latency_ms"), [("a", 5), ("b", 7)]
    )


def test_large_replay_scales_up_state_store_partitions(spark, root):
    duplicates_df = spark.range(300_000).crossJoin(create_raw_df(spark, [event()]))
    raw_df = duplicates_df.withColumn(
        "event_id", (col("id") % 100).cast("string")
    ).drop("id")
    job = DeduplicationJob(spark, root)

    with overridden(spark, {"spark.sql.shuffle.partitions": "1"}):
        replay_raw_events(raw_df, job)
        assert spark.conf.get("spark.sql.shuffle.partitions") == "1"

    assert len(list(Path(root).glob("progress/state/0/[0-9]*"))) == 2
    assert_same_rows(job.result().select("event_id"), [(str(n),) for n in range(100)])


def test_large_batch_is_not_sorted_in_single_task(short_of_cores, root, tmp_path):
    inbox = write_raw_files(
        tmp_path / "inbox", [event(n, event_id="a") for n in range(30)]
    )
    job = DeduplicationJob(short_of_cores, root)

    query = job.start(watch_raw_events(short_of_cores, inbox))
    query.awaitTermination()

    assert count_tasks_per_stage(short_of_cores, query.runId)[0] == 2
    assert collect_rows(job.result().select("event_id", "event_ts")) == [("a", at(0))]
