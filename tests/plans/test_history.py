from minutegauge import minute_metrics
from minutegauge.plans import history
from minutegauge.schemas import STORED_METRICS
from tests.building import at, event, create_events_df, write_file
from tests.comparing import assert_same_rows, collect_rows


def test_migration_loads_or_quarantines_every_row(spark, root, tmp_path):
    equivalent_lines = [
        "2024-02-28 12:00:00, API,2,5.5,2,0.5",
        "2024-02-28T13:00:00+01:00,api,2,5.5,2,.5",
    ]
    reason_by_line = {
        "2024-02-28 12:00:00,api,2,NaN,2,0.5": "bad_latency",
        "2024-02-28 12:00:30,api,2,5.5,2,0.5": "bad_minute",
        "2024-02-28 12:01:00,api,2,5.5,0,0.5": "rate_contradicts_statuses",
        "2024-02-28 12:02:00,api,2,5.5,2,0.5": "conflicting_values",
        "2024-02-28 12:02:00,api,3,5.5,2,0.5": "conflicting_values",
    }
    path = write_file(
        tmp_path / "in.csv",
        [",".join(STORED_METRICS.names), *equivalent_lines, *reason_by_line],
    )

    assert collect_rows(history.migrate_metrics(spark, path, root)) == [
        (at(0), "api", 2, 5.5, 2, 0.5)
    ]
    assert_same_rows(
        spark.read.parquet(f"{root}/quarantine"),
        [(*line.split(","), reason) for line, reason in reason_by_line.items()],
    )


def test_merge_metrics_upserts_whole_rows_on_every_run(spark, root):
    table = history.metrics_history(spark, root)
    table.replace(
        minute_metrics(create_events_df(spark, [event(0), event(1), event(1)])), 0
    )
    updates_df = minute_metrics(
        create_events_df(spark, [event(1, latency_ms=None), event(2)])
    )

    for last_row_origin in ("inserted", "replaced"):
        assert_same_rows(
            history.merge_metrics(table, updates_df),
            [
                (at(0), "api", 1, 100.0, 1, 0.0, "kept"),
                (at(1), "api", 1, None, 1, 0.0, "replaced"),
                (at(2), "api", 1, 100.0, 1, 0.0, last_row_origin),
            ],
        )
